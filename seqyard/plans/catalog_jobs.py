"""Jobs over the run-folder listing: intake selection, parsing, layouts, sizes, clean-up.

Each job takes the session and the folder holding the tables and returns the
result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog, manifest, routing
from ..sources.sinks import write_table
from ..sources.tables import Tables
from ..session import job_dir

# Cut-off of the clean-up report: files last modified 28 days before this instant (UTC).
RETENTION_AS_OF = "2026-01-01T00:00:00Z"
RETENTION_DAYS = 28


def scan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.scan_files(Tables(spark, tables_dir).fastq_listing)


def ingestable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.ingestable_files(Tables(spark, tables_dir).fastq_listing)


def classify_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.classify_files(Tables(spark, tables_dir).fastq_listing)


def canonical_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.canonical_names(Tables(spark, tables_dir).fastq_listing)


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.name_collisions(Tables(spark, tables_dir).fastq_listing)


def orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.orphan_files(t.fastq_listing, manifest.manifest_projects(t.run_manifest, []))


def folder_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.folder_sizes(Tables(spark, tables_dir).fastq_listing)


def retention_report(spark: SparkSession, tables_dir: str, as_of: str = RETENTION_AS_OF,
                     days: int = RETENTION_DAYS) -> DataFrame:
    """Clean-up candidates; the count and GiB summary is written beside them."""
    listing = Tables(spark, tables_dir).fastq_listing
    out = job_dir(spark, "retention_report")
    write_table(catalog.retention_summary(listing, as_of, days), f"{out}/summary")
    return catalog.retention_report(listing, as_of, days)


def layout_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.layout_by_project(Tables(spark, tables_dir).fastq_listing)


def rewrite_paths(spark: SparkSession, tables_dir: str, old: str = "-", new: str = "_") -> DataFrame:
    return catalog.rewrite_paths(Tables(spark, tables_dir).fastq_listing, old, new)


def fan_out_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    per_sample = routing.select_projects(t.run_manifest, t.route_rules).filter("per_sample")
    return catalog.fan_out_files(t.fastq_listing, per_sample)


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.samples(Tables(spark, tables_dir).fastq_listing).select(
        "run_id", "project_id", "sample_id", F.col("files").cast("bigint"), F.col("mates").cast("bigint"))


def order_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.order_samples(Tables(spark, tables_dir).fastq_listing).select(
        "run_id", "project_id", "sample_id", "sort_num", "position")


def missing_mates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples whose R1 or R2 read file is absent from the run-folder listing."""
    return catalog.missing_mates(Tables(spark, tables_dir).fastq_listing)

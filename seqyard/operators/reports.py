"""Run and customer reports for operations, capacity planning and billing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import base_name
from . import catalog, manifest


def customer_volume(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Per customer and month of run: projects, samples, sample files and bytes received."""
    projects = manifest.manifest_projects(rows, ["customer", "run_date", "n_samples"]).withColumn(
        "month", F.concat(F.lit("20"), F.substring("run_date", 1, 2), F.lit("-"), F.substring("run_date", 3, 2)))
    files = (catalog.with_file_keys(catalog.sample_files(listing.select("path", "run_id", "name", "size_bytes"),
                                                         exclude_tmp=False))
             .filter(~F.col("is_control"))
             .groupBy("run_id", "project_id").agg(F.count(F.lit(1)).alias("_files"),
                                                  F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("_bytes")))
    joined = projects.join(files, ["run_id", "project_id"], "left")
    return joined.groupBy("customer", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("projects"),
        F.sum("n_samples").cast("bigint").alias("samples"),
        F.coalesce(F.sum("_files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("bytes"))


def run_health(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Per run: projects ok and in error, blocked projects, orphans, duplicate listings, empty files."""
    counts = manifest.count_reconciliation(rows, listing).groupBy("run_id").agg(
        F.count_if(F.col("status") == "ok").alias("projects_ok"),
        F.count_if(F.col("status") == "error").alias("projects_error"))
    blocked = manifest.blocked_projects(listing).groupBy("run_id").agg(F.count(F.lit(1)).alias("blocked"))
    orphans = catalog.orphan_files(listing, manifest.manifest_projects(rows, [])).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("orphans"))
    listed = listing.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows"),
                                           F.count_distinct("path").alias("_paths"))
    empty = catalog.sample_files(listing.select("path", "run_id", "name", "size_bytes")) \
        .filter(F.col("size_bytes") == 0).groupBy("run_id").agg(F.count(F.lit(1)).alias("empty_files"))
    out = (listed.join(counts, "run_id", "left").join(blocked, "run_id", "left")
           .join(orphans, "run_id", "left").join(empty, "run_id", "left"))

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select("run_id", z("projects_ok"), z("projects_error"), z("blocked"), z("orphans"),
                      (F.col("_rows") - F.col("_paths")).cast("bigint").alias("duplicate_listings"), z("empty_files"))


def project_history(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Per project across runs: runs, samples, files, first and last run, failed runs."""
    r = manifest.count_reconciliation(rows, listing)
    return r.groupBy("project_id").agg(
        F.count_distinct("run_id").cast("bigint").alias("runs"),
        F.sum(F.col("expected_files") / 2).cast("bigint").alias("samples"),
        F.sum("actual_files").cast("bigint").alias("files"),
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
        F.count_if(F.col("status") == "error").cast("bigint").alias("failed_runs"))


def run_turnaround(arrivals: DataFrame, results: DataFrame) -> DataFrame:
    """Hours from the last arrival event of each run to the end of its last delivery task.

    Runs without a finished delivery keep their row with nulls; the hours are
    negative when files still arrived after the last delivery.
    """
    arrived = arrivals.groupBy("run_id").agg(F.max("event_time").alias("last_arrival"))
    delivered = results.groupBy(F.col("run_id").alias("_run")).agg(F.max("finished_at").alias("last_delivery"))
    hours = (F.unix_micros("last_delivery") - F.unix_micros("last_arrival")) / F.lit(3_600_000_000)
    return (arrived.join(delivered, F.col("run_id").eqNullSafe(F.col("_run")), "left")
            .select("run_id", "last_arrival", "last_delivery", hours.alias("hours")))


def sample_tracker(listing: DataFrame, merges: DataFrame, results: DataFrame) -> DataFrame:
    """Where each sample is: its runs, the top-ups merged into it, and what of its last run was sent.

    Controls, files without a sample number and temporary leftovers are not
    samples.  Merges and copies are counted by file name before they are joined.
    """
    key = ["project_id", "sample_num"]
    files = catalog.with_file_keys(catalog.sample_files(listing.select("path", "run_id", "name")))
    per_run = (files.filter(~F.col("is_control") & F.col("sample_num").isNotNull())
               .groupBy(*key, "run_id").agg(F.count_distinct("mate").alias("mates")))
    samples = per_run.groupBy(*key).agg(F.count("run_id").alias("runs"), F.max("run_id").alias("last_run"),
                                        F.max_by("mates", "run_id").alias("mates"))
    name = F.concat(F.col("project_id"), F.lit("_"), F.col("sample_num").cast("string"), F.lit("_R"),
                    F.col("_mate"), F.lit(".fastq.gz"))
    named = samples.withColumn("_mate", F.explode(F.array(F.lit("1"), F.lit("2")))).withColumn("_name", name)
    merged = merges.filter(F.col("errors").isNull()).groupBy(F.col("filename").alias("_name")).agg(
        F.count(F.lit(1)).alias("_merged"))
    copied = results.filter("ok").groupBy(F.col("run_id").alias("last_run"), base_name("src").alias("_name")).agg(
        F.max("finished_at").alias("_at"), F.lit(1).alias("_sent"))
    return (named.join(merged, "_name", "left").join(copied, ["last_run", "_name"], "left")
            .groupBy(*key, "runs", "last_run", "mates")
            .agg(F.coalesce(F.sum("_merged"), F.lit(0)).cast("bigint").alias("top_ups"), F.count("_sent").alias("sent"),
                 F.max("_at").alias("sent_at")))

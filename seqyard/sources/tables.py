"""Readers for the facility's tables.

Every table lives as ``<tables_dir>/<name>.parquet``.  Readers return lazy
DataFrames: callers select the columns they need, so Catalyst prunes the scan
to those columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import lasting_dir

TABLES = (
    "route_rules", "run_manifest", "fastq_listing", "label_exports", "sheet_lines",
    "pool_events", "payloads", "merge_history", "arrival_events", "transfer_results",
    "low_reads", "file_contents", "intake_events", "demux_choices",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)


def work_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which ``job`` keeps what it has done for the table at ``source``, the same for every call.

    The oldest file belongs to the name: a table that was replaced is a new one, one that has grown is not.
    """
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_size").cast("string")
    tag = spark.read.parquet(source).select(F.md5(F.concat(F.lit(source), F.min(file))).alias("tag")).first()["tag"]
    return lasting_dir(spark, job, tag or "empty")

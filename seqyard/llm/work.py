"""Written intermediate tables and the row helpers that several operators share.

Tables that are used twice are written below the shared checkpoint folder and read back.  That cuts
lineage, fixes row order for later passes, and survives lost executors.
"""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import job_dir

FILTER_BITS = 26  # bits that tell which rows a join may need
FEW_EDGES = 1 << 18  # edges that one task handles sooner than a shuffle could deal them out


def table(tables_dir: str, name: str) -> str:
    """Path of one table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and return what was written."""
    path = f"{job_dir(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(spark: SparkSession) -> None:
    """Let Spark delete shuffle files of steps whose results are written.

    Spark deletes them once the driver has collected the plans that made them, which a driver with
    little to do may put off until the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def numbered(df: DataFrame, keys: list[str], name: str, block_rows: int = 50_000) -> DataFrame:
    """Add ``name``: gapless numbers from 0 inside each combination of ``keys``.

    ``df`` must come straight from ``written``: a row's place in its file splits every group into
    blocks of at most ``block_rows`` rows, so no task sorts a whole group.  The order is that of
    the files.
    """
    placed = df.withColumns({"_file": F.col("_metadata.file_name"), "_at": F.col("_metadata.row_index")})
    placed = placed.withColumn("_block", F.floor(F.col("_at") / block_rows))
    block = [*keys, "_file", "_block"]
    sizes = placed.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(sizes.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"), "starts")
    local = F.row_number().over(Window.partitionBy(*block).orderBy("_at")) - 1
    rows = placed.withColumn("_local", local).alias("r")
    same = F.lit(True)
    for c in block:
        same &= F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}"))
    return (rows.join(starts.alias("s"), same)
            .select("r.*", (F.col("s._start") + F.col("r._local")).cast("bigint").alias(name))
            .drop("_file", "_at", "_block", "_local"))


def whole_runs(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Sorted batches cut so that no value of ``key`` is split; only the open value waits for more rows."""
    rest: pd.DataFrame | None = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if len(batch):
            values = batch[key].to_numpy()
            cut = int(np.searchsorted(values, values[-1]))
            if cut:
                yield batch.iloc[:cut]
            rest = batch.iloc[cut:]
    if rest is not None:
        yield rest


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches into one frame for each key; only the open group is kept between batches."""
    rest: pd.DataFrame | None = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if batch.empty:
            continue
        cols = [batch[k].to_numpy() for k in keys]
        new = np.zeros(len(batch), dtype=bool)
        for c in cols:
            new[1:] |= c[1:] != c[:-1]
        cuts = np.flatnonzero(new).tolist()
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield batch.iloc[start:end]
        rest = batch.iloc[cuts[-1]:] if cuts else batch
    if rest is not None and len(rest):
        yield rest


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph with bigint columns ``a`` and ``b``.

    Returns one row for each node that has an edge: ``node`` and ``component``, its smallest
    reachable node.  Large-star and small-star steps alternate until nothing changes; every step
    is an aggregation with map-side combining and a join that Spark can split at hot nodes.
    """
    def star(df: DataFrame) -> DataFrame:
        return df.where("v > u").distinct()

    current = written(star(edges.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))), "edges")
    before = None
    while (now := _digest(current)) != before:
        before = now
        # What is in one partition needs no shuffle, and then a step is a single job.
        few = now[0] <= FEW_EDGES
        dealt = (lambda df: df.coalesce(1)) if few else (lambda df: df)
        kept = (lambda df, name: df.hint("merge")) if few else written
        both = dealt(current.union(current.select(F.col("u").alias("v"), F.col("v").alias("u"))))
        least = kept(both.groupBy(F.col("v").alias("k")).agg(F.min("u").alias("m")), "least")
        large = kept(both.join(least, F.col("v") == F.col("k")).where("u > v")
                     .select(F.col("u").alias("v"), F.least("m", "v").alias("u")).distinct(), "large")
        least = kept(large.groupBy(F.col("v").alias("k")).agg(F.min("u").alias("m")), "least")
        small = large.join(least, F.col("v") == F.col("k")).select(F.col("u").alias("v"), F.col("m").alias("u"))
        current = written(star(dealt(small.union(least))), "edges")
    roots = current.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    return current.select(F.col("v").alias("node"), F.col("u").alias("component")).union(roots)


def may_be_among(rows: DataFrame, number: Column, wanted: DataFrame, name: str) -> DataFrame:
    """Add ``name``: false only for rows whose ``number`` is certainly not in ``wanted``, one bigint column.

    Rows ruled out this way need not be shuffled for a join.  The bits of all numbers take 8 MB at most,
    whatever there is to find; the more numbers, the more rows are let through without being wanted.
    """
    def bucket(n: Column) -> Column:
        return F.shiftright(F.pmod(n, F.lit(1 << FILTER_BITS)), 15)

    def bit(n: Column) -> Column:
        return F.pmod(n, F.lit(1 << 15)).cast("int")

    found = F.col(wanted.columns[0])
    bits = wanted.groupBy(bucket(found).alias("_bucket")).agg(F.bitmap_construct_agg(bit(found).cast("bigint")).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit(number), 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, _bit) & 1") == 1
    return (rows.withColumn("_bit", F.pmod(number, F.lit(8)).cast("int"))
            .join(F.broadcast(written(bits, "bits")), bucket(number) == F.col("_bucket"), "left").withColumn("_byte", byte)
            .withColumn(name, F.coalesce(is_set, F.lit(False))).drop("_bucket", "_bits", "_byte", "_bit"))


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
    return tuple(row)


def text_or_empty(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))

"""Sinks: named CSV sheets, one text object per row, and idempotent audit logs.

Exact file names are written by executors (``mapInPandas``), each file under
a temporary name and then moved into place, so a retried task never leaves a
half-written sheet behind.  Paths may be local or any ``pyarrow.fs`` URI.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .paths import filesystem

LOG_PARTS = 16    # files that a run adds to a log in one batch, at most
WRITTEN_SCHEMA = "path string, rows long, bytes long"


def _fs(path: str):
    return filesystem(path)


def write_bytes(path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` through a temporary name in the same folder."""
    fs, p = _fs(path)
    parent = p.rsplit("/", 1)[0] if "/" in p else "."
    fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp, compression=None) as out:
        out.write(data)
    fs.move(tmp, p)


def csv_line(values: Sequence[str | None]) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\r\n", quoting=csv.QUOTE_MINIMAL).writerow(
        ["" if v is None else str(v) for v in values])
    return buf.getvalue()


def write_sheets(df: DataFrame, out_dir: str, name_col: str, order: Sequence[str],
                 columns: Sequence[str], header: Sequence[str]) -> DataFrame:
    """One CSV per distinct ``name_col`` under ``out_dir``, rows in ``order``.

    Rows of a sheet are hash-partitioned together and sorted inside the
    partition; the task streams them into the sheet's file after the header.
    Returns (path, rows, bytes) per written sheet.
    """
    base = out_dir.rstrip("/")
    cols = list(columns)
    head = csv_line(header)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = []
        st = {"name": None, "stream": None}

        def close():
            if st["stream"] is not None:
                st["stream"].close()
                st["fs"].move(st["tmp"], st["final"])
                done.append((f"{base}/{st['name']}", st["rows"], st["bytes"]))
                st["stream"] = None

        def open_(name):
            fs, p = _fs(f"{base}/{name}")
            parent = p.rsplit("/", 1)[0]
            fs.create_dir(parent, recursive=True)
            tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
            stream = fs.open_output_stream(tmp, compression=None)
            data = head.encode("utf-8")
            stream.write(data)
            st.update(name=name, fs=fs, final=p, tmp=tmp, stream=stream, rows=0, bytes=len(data))

        for b in batches:
            for rec in b.itertuples(index=False):
                if rec[0] != st["name"] or st["stream"] is None:
                    close()
                    open_(rec[0])
                data = csv_line(rec[1:]).encode("utf-8")
                st["stream"].write(data)
                st["rows"] += 1
                st["bytes"] += len(data)
        close()
        yield pd.DataFrame(done, columns=["path", "rows", "bytes"])

    sel = df.select(F.col(name_col).alias("_sheet"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    *[F.col(c).cast("string").alias(f"_c{i}") for i, c in enumerate(cols)])
    ordered = sel.repartition("_sheet").sortWithinPartitions("_sheet", *[f"_o{i}" for i in range(len(order))])
    return ordered.select("_sheet", *[f"_c{i}" for i in range(len(cols))]).mapInPandas(write, WRITTEN_SCHEMA)


def write_lines(df: DataFrame, path_col: str, order_col: str, line_col: str, line_end: str = "\n") -> DataFrame:
    """Stream the ``line_col`` rows of each ``path_col`` into that file, in ``order_col`` order.

    A file's rows are hash-partitioned into one task and sorted there; the
    task appends them to an open stream, so no file is ever held in memory.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = []
        state = {"path": None, "stream": None, "tmp": None, "fs": None, "final": None, "rows": 0, "bytes": 0}

        def close():
            if state["stream"] is not None:
                state["stream"].close()
                state["fs"].move(state["tmp"], state["final"])
                done.append((state["path"], state["rows"], state["bytes"]))
                state["stream"] = None

        def open_(path):
            fs, p = _fs(path)
            parent = p.rsplit("/", 1)[0] if "/" in p else "."
            fs.create_dir(parent, recursive=True)
            tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
            state.update(path=path, fs=fs, final=p, tmp=tmp, rows=0, bytes=0,
                         stream=fs.open_output_stream(tmp, compression=None))

        for b in batches:
            for path, line in zip(b["_p"], b["_l"]):
                if path != state["path"] or state["stream"] is None:
                    close()
                    open_(path)
                data = ((line or "") + line_end).encode("utf-8")
                state["stream"].write(data)
                state["rows"] += 1
                state["bytes"] += len(data)
        close()
        yield pd.DataFrame(done, columns=["path", "rows", "bytes"])

    sel = df.select(F.col(path_col).alias("_p"), F.col(order_col).alias("_o"), F.col(line_col).alias("_l"))
    return sel.repartition("_p").sortWithinPartitions("_p", "_o").select("_p", "_l").mapInPandas(
        write, WRITTEN_SCHEMA)


def write_texts(df: DataFrame, path_col: str, body_col: str) -> DataFrame:
    """One text object per row at ``path_col`` holding ``body_col``; returns what was written."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for path, body in zip(b["_p"], b["_b"]):
                data = (body or "").encode("utf-8") if not isinstance(body, bytes) else body
                write_bytes(path, data)
                out.append((path, 1, len(data)))
            yield pd.DataFrame(out, columns=["path", "rows", "bytes"])

    return df.select(F.col(path_col).alias("_p"), F.col(body_col).alias("_b")).mapInPandas(write, WRITTEN_SCHEMA)


def append_log(df: DataFrame, root: str, batch_id: str, partition_by: Sequence[str] = ("run_id",)) -> None:
    """Append a batch of log rows under ``root``, partitioned by run and batch.

    Dynamic partition overwrite makes a replay of the same batch replace its
    own partitions, so the log never holds a batch twice.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(LOG_PARTS))    # so a large run is written by several tasks
    (df.withColumn("batch_id", F.lit(batch_id))
     .repartition(*partition_by, part)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(root))


def read_log(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """Read a log back with its declared schema, so partition values such as '007' stay text."""
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and read it back, cutting the lineage.

    An existing ``path`` is an error rather than replaced: jobs write below a
    folder of their own run, so nothing written earlier is ever removed.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.option("basePath", path).schema(df.schema).parquet(path)

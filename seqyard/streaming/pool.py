"""Streaming top-up pool: per (pool, name) state kept across runs, with no expiry.

Pool events are joined to the payload digests (hashed once for each run of the stream) and grouped
by (pool, name) into ``applyInPandasWithState``.  Each key's state is the
waiting file and its counters; events of a key are applied in delivery
order, and an event older (by event time, then id) than the last one
applied for its key is counted as late instead of applied.  Only paths,
sizes and digests live in the state, never file bytes.

Files that are parked or used up by a merge are entered into the pool's ledger, batch by batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators import pool_ledger
from ..operators.payload import digests
from ..session import job_dir
from ..sources.sinks import write_table
from ..sources.tables import read_table
from .intake import _read, _write_batch, single_file_glob

POOL_EVENT_SCHEMA = ("event_id long, event_time timestamp, pool string, name string, kind string, "
                     "run_id string, path string")
COUNTERS = ["parks", "overwritten", "merged", "skipped", "mismatched", "passed", "late"]
STATE_SCHEMA = ("last_time long, last_id long, waiting_path string, waiting_size long, waiting_md5 string, waiting_id long, "
                + ", ".join(f"{c} long" for c in COUNTERS))
OUTPUT_SCHEMA = "pool string, name string, " + ", ".join(f"{c} long" for c in COUNTERS) + ", waiting_path string"
UPDATES_SCHEMA = OUTPUT_SCHEMA + ", batch_id long"
ENTRIES_SCHEMA = "entries array<struct<event_id: long, at: timestamp, path: string, run_id: string, parked_id: long>>"


def apply_events(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one key's new events to its state and emit the key's current counters."""
    if state.exists:
        (last_time, last_id, w_path, w_size, w_md5, w_id, *counts) = state.get
    else:
        last_time, last_id, w_path, w_size, w_md5, w_id = None, None, None, None, None, None
        counts = [0] * len(COUNTERS)
    c = dict(zip(COUNTERS, counts))
    entries = []
    events = pd.concat(list(batches), ignore_index=True).sort_values("event_id", kind="stable")
    for ev in events.itertuples(index=False):
        t = int(ev.event_time.value // 1000)
        if last_time is not None and (t, ev.event_id) < (last_time, last_id):
            c["late"] += 1
            continue
        last_time, last_id = t, int(ev.event_id)
        if ev.kind == "park":
            c["parks"] += 1
            if w_path is not None:
                c["overwritten"] += 1
            w_path, w_size, w_md5, w_id = ev.path, ev.size_bytes, ev.md5, int(ev.event_id)
            entries.append({"event_id": w_id, "at": ev.event_time, "path": w_path, "run_id": ev.run_id, "parked_id": None})
        elif w_path is None:
            c["passed"] += 1
        elif ev.size_bytes == w_size and ev.md5 == w_md5:
            c["skipped"] += 1
        elif ev.size_bytes == 0 or w_size == 0:
            c["mismatched"] += 1
        else:
            c["merged"] += 1
            entries.append({"event_id": int(ev.event_id), "at": ev.event_time, "path": w_path, "run_id": ev.run_id, "parked_id": int(w_id)})
            w_path, w_size, w_md5, w_id = None, None, None, None
    state.update((last_time, last_id, w_path, None if w_size is None else int(w_size), w_md5, None if w_id is None else int(w_id),
                  *[int(c[k]) for k in COUNTERS]))
    pool, name = key
    yield pd.DataFrame([{"pool": pool, "name": name, **{k: int(c[k]) for k in COUNTERS}, "waiting_path": w_path, "entries": entries}])


def run_pool_state(spark: SparkSession, source: str, payloads: DataFrame, root: str,
                   max_files_per_trigger: int | None = None, ledger: str | None = None) -> None:
    """Run the pool stream over everything available, checkpointed below ``root``."""
    reader = spark.readStream.schema(POOL_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source)
    d = write_table(digests(payloads), f"{job_dir(spark, 'pool_digests')}/digests")
    enriched = events.join(d, "path", "left").select(
        "pool", "name", "event_id", "event_time", "kind", "run_id", "path",
        F.coalesce("size_bytes", F.lit(-1)).alias("size_bytes"), F.coalesce("md5", F.lit("")).alias("md5"))
    updates = enriched.groupBy("pool", "name").applyInPandasWithState(
        apply_events, f"{OUTPUT_SCHEMA}, {ENTRIES_SCHEMA}", STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    root = root.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new = batch.select("pool", "name", F.inline("entries"))
        kind = F.when(F.col("parked_id").isNull(), F.lit("parked")).otherwise(F.lit("consumed"))
        pool_ledger.record(new.select("pool", "name", "path", "run_id", kind.alias("kind"), "at", pool_ledger.event_entry("event_id").alias("entry_id"),
                                      pool_ledger.event_entry("parked_id").alias("parked_entry")), ledger or f"{root}/pool_ledger")
        _write_batch(batch.drop("entries"), f"{root}/updates", batch_id)
        batch.unpersist()

    q = (updates.writeStream.foreachBatch(sink).outputMode("update")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def pool_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every key: the update of its last batch."""
    updates = _read(spark, f"{root.rstrip('/')}/updates", UPDATES_SCHEMA)
    latest = updates.groupBy("pool", "name").agg(F.max_by(F.struct(*COUNTERS, "waiting_path"), "batch_id").alias("_s"))
    return latest.select("pool", "name", *[F.col(f"_s.{c}").cast("bigint").alias(c) for c in COUNTERS],
                         F.col("_s.waiting_path").alias("waiting_path"))


def top_up_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What happened to every name of the pool; files parked and used up are in the ledger below the job's folder."""
    root = out_dir or job_dir(spark, "top_up_state")
    run_pool_state(spark, single_file_glob(f"{tables_dir.rstrip('/')}/pool_events.parquet"),
                   read_table(spark, tables_dir, "payloads"), root)
    return pool_state(spark, root)

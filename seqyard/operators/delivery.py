"""Delivery results: summaries, verdicts, retries and digests over copy results.

A copy result is one row per attempted object copy (run_id, task_key, src,
dst, ok, attempts, error, started_at, finished_at, size_bytes).  All reports
are aggregations that combine map-side; none collects a task's files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import manifest
from .routing import select_projects, split_s3

# Per-sample deliveries hold four objects per sample (two reads and their checksum sidecars).
PER_SAMPLE_OBJECTS = 4
SUCCESS, INCOMPLETE = "SUCCESS!", "INCOMPLETE?"
# A copy error holding this code needs a person (permission), so it is not retried.
PERMISSION_ERROR = "403"


def minutes_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(60_000_000.0)


def transfer_summary(results: DataFrame) -> DataFrame:
    """Per task and per run (task_key null): sent, failed, retried, bytes, start, finish, minutes."""
    agg = results.rollup("run_id", "task_key").agg(
        F.count_if("ok").cast("bigint").alias("sent"),
        F.count_if(~F.col("ok")).cast("bigint").alias("failed"),
        F.count_if(F.col("attempts") > 1).cast("bigint").alias("retried"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes_sent"),
        F.min("started_at").alias("started_at"), F.max("finished_at").alias("finished_at"),
        F.grouping_id().alias("_g"))
    return agg.filter(F.col("_g") < 3).select(
        "run_id", "task_key", "sent", "failed", "retried", "bytes_sent", "started_at", "finished_at",
        minutes_between(F.col("started_at"), F.col("finished_at")).alias("duration_min"))


def task_project(task_key: Column) -> Column:
    """Project of a task key: the text before its last '_'."""
    return F.regexp_replace(task_key, r"_[^_]*$", "")


def per_sample_status(results: DataFrame, rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Per-sample projects: distinct objects sent against four per sample."""
    sent = (results.withColumn("project_id", task_project(F.col("task_key")))
            .groupBy("run_id", "project_id")
            .agg(F.count_distinct(F.when(F.col("ok"), F.col("dst"))).cast("bigint").alias("sent")))
    chosen = select_projects(rows, rules).filter("per_sample").select("run_id", "project_id")
    samples = manifest.manifest_projects(rows, ["n_samples", "customer", "row_no"])
    out = (sent.join(chosen, ["run_id", "project_id"], "left_semi")
           .join(samples, ["run_id", "project_id"], "left"))
    expected = (F.col("n_samples").cast("bigint") * PER_SAMPLE_OBJECTS)
    return out.select("run_id", "project_id", "sent", expected.alias("expected"),
                      F.when(F.col("sent") == expected, F.lit(SUCCESS)).otherwise(F.lit(INCOMPLETE)).alias("status"),
                      "n_samples", "customer", "row_no")


def retry_list(results: DataFrame) -> DataFrame:
    """Destinations without any successful copy, with their latest failure; 403 needs a person."""
    latest_fail = F.max_by(F.struct("run_id", "task_key", "src", "attempts", "error"),
                           F.when(~F.col("ok"), F.struct("started_at", "attempts")))
    per_dst = results.groupBy("dst").agg(F.bool_or("ok").alias("_any_ok"), latest_fail.alias("_f"))
    return per_dst.filter(~F.col("_any_ok")).select(
        "dst", "_f.run_id", "_f.task_key", "_f.src", F.col("_f.attempts").cast("int").alias("attempts"),
        "_f.error", F.coalesce(F.col("_f.error").contains(PERMISSION_ERROR), F.lit(False)).alias("needs_person"))


def run_digest(status: DataFrame) -> DataFrame:
    """One row per run and customer: projects in manifest order, numbered items, redo projects last.

    ``status`` is the output of ``per_sample_status``.  A project is a redo when
    it already has a status row in a run with an earlier start date.
    """
    start = F.substring("run_id", 1, 8)
    first_start = status.groupBy("project_id").agg(F.min(start).alias("_first"))
    s = status.join(first_start, "project_id", "inner").withColumn("redo", start > F.col("_first"))
    item = F.struct(F.col("redo"), F.col("row_no"), F.col("project_id"),
                    F.col("n_samples").cast("int").alias("samples"), "sent", "expected", "status")
    grouped = s.groupBy("run_id", "customer").agg(
        F.sort_array(F.collect_list(F.struct("row_no", "project_id"))).alias("_p"),
        F.sort_array(F.collect_list(item)).alias("_i"))
    items = F.transform("_i", lambda x, i: F.struct(
        (i + 1).cast("int").alias("no"), x["project_id"].alias("project_id"), x["samples"].alias("samples"),
        x["sent"].alias("sent"), x["expected"].alias("expected"), x["status"].alias("status")))
    return grouped.select("run_id", "customer", F.transform("_p", lambda x: x["project_id"]).alias("projects"),
                          items.alias("items"))


def prefix_of(dst: Column) -> Column:
    return F.regexp_replace(dst, r"[^/]*$", "")


def destination_inventory(results: DataFrame) -> DataFrame:
    """Objects known to exist under each destination prefix: every successfully copied key.

    A prefix that no copy has reached has 0 objects.
    """
    keys = results.groupBy("dst").agg(F.bool_or("ok").alias("ok"), F.max(F.when(F.col("ok"), F.col("size_bytes"))).alias("size_bytes"))
    bucket, _ = split_s3(F.col("dst"))
    return keys.groupBy(prefix_of(F.col("dst")).alias("prefix")).agg(
        F.any_value(bucket).alias("bucket"), F.count_if("ok").cast("bigint").alias("objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"))


def delivery_verdict(expected: Column, added: Column, after: Column, is_metadata: Column) -> Column:
    """First match wins: CORRECT, SUCCESS, UPLOADED BEFORE?, FAILED UPLOAD!."""
    return (F.when((after == expected) & (added == 0) & ~is_metadata, F.lit("CORRECT"))
            .when((after == expected) | (added == expected), F.lit("SUCCESS"))
            .when(added == 0, F.lit("UPLOADED BEFORE?"))
            .otherwise(F.lit("FAILED UPLOAD!")))


def verify_delivery(results: DataFrame, expected: DataFrame | None = None,
                    initial: DataFrame | None = None) -> DataFrame:
    """Per task: expected, present before, present after and added objects under its prefix, and a verdict.

    Tasks sharing a prefix run in turn, so each new key is credited to the
    first task that delivered it and ``before`` is the running count of keys
    added by earlier tasks on that prefix, plus the objects the prefix held
    at the start when ``initial`` (prefix, objects) comes from a listing.
    Copies skipped because the object was already there (0 attempts) add
    nothing.  ``expected`` (run_id, task_key, expected) defaults to the
    number of distinct sources of the task.
    """
    r = results.withColumn("prefix", prefix_of(F.col("dst")))
    tasks = r.groupBy("run_id", "task_key", "prefix").agg(
        F.count_distinct("src").cast("bigint").alias("_sources"), F.min("started_at").alias("_start"))
    first = (r.filter(F.col("ok") & (F.col("attempts") > 0)).groupBy("dst").agg(
        F.min_by(F.struct("run_id", "task_key", "prefix"), F.struct("started_at", "run_id", "task_key")).alias("_t")))
    new_keys = first.groupBy(F.col("_t.run_id").alias("run_id"), F.col("_t.task_key").alias("task_key"),
                             F.col("_t.prefix").alias("prefix")).agg(F.count(F.lit(1)).alias("added"))
    t = tasks.join(new_keys, ["run_id", "task_key", "prefix"], "left").withColumn(
        "added", F.coalesce("added", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("prefix").orderBy("_start", "run_id", "task_key").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.lit(0)
    if initial is not None:
        t = t.join(initial.select("prefix", F.col("objects").alias("_initial")), "prefix", "left")
        start = F.coalesce(F.col("_initial"), F.lit(0))
    t = t.withColumn("before", (start + F.coalesce(F.sum("added").over(w), F.lit(0))).cast("bigint")) \
        .withColumn("after", F.col("before") + F.col("added"))
    if expected is not None:
        t = t.join(expected.select("run_id", "task_key", "expected"), ["run_id", "task_key"], "left")
    else:
        t = t.withColumn("expected", F.col("_sources"))
    is_meta = F.col("task_key").contains("_metadata_")
    return t.select("run_id", "task_key", "prefix", F.col("expected").cast("bigint").alias("expected"),
                    "before", "after", "added",
                    delivery_verdict(F.col("expected"), F.col("added"), F.col("after"), is_meta).alias("verdict"))


def delivery_throughput(results: DataFrame) -> DataFrame:
    """Per run and destination bucket: successful copies, bytes, wall-clock seconds and MiB per second.

    Wall-clock time runs from the first start to the last finish of the
    bucket's copies in that run, so overlapping copies count once; copies
    whose copier died (no finish time) count as attempted but add no bytes.
    """
    bucket = F.regexp_extract(F.col("dst"), r"^[a-z0-9]+://([^/]+)", 1)
    agg = results.withColumn("bucket", bucket).groupBy("run_id", "bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.count_if("ok").cast("bigint").alias("sent"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.min("started_at").alias("_start"), F.max("finished_at").alias("_end"))
    seconds = (F.unix_micros(F.col("_end")) - F.unix_micros(F.col("_start"))).cast("double") / F.lit(1e6)
    return agg.select(
        "run_id", "bucket", "copies", "sent", "bytes", seconds.alias("wall_seconds"),
        F.when(seconds > 0, F.col("bytes").cast("double") / F.lit(float(1 << 20)) / seconds).alias("mib_per_s"))


def delivery_gaps(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Planned tasks with no copy on record ('not_started'), and copies under unplanned task keys ('unplanned').

    Both sides are reduced to distinct (run_id, task_key) before the full
    outer join, so a task with many files joins as one row.
    """
    planned = tasks.select("run_id", "task_key", "kind").distinct().withColumn("_planned", F.lit(True))
    attempted = results.groupBy("run_id", "task_key").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    both = planned.join(attempted, ["run_id", "task_key"], "full_outer")
    status = F.when(F.col("_planned").isNull(), F.lit("unplanned")).when(F.col("copies").isNull(),
                                                                          F.lit("not_started"))
    return both.select("run_id", "task_key", "kind", F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
                       status.alias("status")).filter(F.col("status").isNotNull())


def fetch_moves(requests: DataFrame, present: DataFrame, local_root: str) -> DataFrame:
    """Bucket, object key and flat local target for each (url_prefix, name) request.

    ``present`` holds the object URLs known to exist (``url``); a request
    whose key is not among them is kept and marked absent.  Bucket and prefix
    come from a pattern, not a URL parser, so buckets with '_' and keys with
    spaces keep their text.
    """
    bucket, prefix = split_s3(F.col("url_prefix"))
    moves = requests.select("url_prefix", "name", bucket.alias("bucket"),
                            F.concat(prefix, F.col("name")).alias("key"),
                            F.concat(F.lit(local_root.rstrip("/") + "/"), F.col("name")).alias("target"),
                            F.concat(F.col("url_prefix"), F.col("name")).alias("_url"))
    known = present.select(F.col("url").alias("_url")).distinct().withColumn("present", F.lit(True))
    return moves.join(known, "_url", "left").select(
        "url_prefix", "name", "bucket", "key", "target", F.coalesce("present", F.lit(False)).alias("present"))

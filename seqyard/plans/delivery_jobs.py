"""Delivery jobs: copy results, summaries, verdicts, retries, digests and the whole delivery run."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import base_name, gib
from ..operators import catalog, delivery, reports, routing
from ..session import job_dir, lasting_dir
from ..sources import objects
from ..sources.sinks import append_log, read_log, write_table
from ..sources.tables import Tables
from .routing_jobs import delivery_plan

COPY_LOG_SCHEMA = ("src string, dst string, ok boolean, attempts int, error string, started_at timestamp, "
                   "finished_at timestamp, size_bytes long, task_key string, run_id string, batch_id string")


def transfer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.transfer_summary(Tables(spark, tables_dir).transfer_results)


def _status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return delivery.per_sample_status(t.transfer_results, t.run_manifest, t.route_rules)


def per_sample_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _status(spark, tables_dir).select("run_id", "project_id", "sent", "expected", "status")


def retry_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.retry_list(Tables(spark, tables_dir).transfer_results)


def run_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.run_digest(_status(spark, tables_dir))


def verify_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.verify_delivery(Tables(spark, tables_dir).transfer_results)


def scan_destinations(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Objects and bytes under every destination prefix of the deliveries.

    Without ``store_root`` the inventory is built from the successful copies
    on record.  With it, every prefix is mapped below that root (a mounted or
    reachable copy of the stores) and listed in full on executors, so objects
    written by anyone else count too.
    """
    results = Tables(spark, tables_dir).transfer_results
    if store_root is None:
        return delivery.destination_inventory(results)
    prefixes = results.select(delivery.prefix_of(F.col("dst")).alias("_dst_prefix")).distinct()
    listed = objects.prefix_inventory(spark, prefixes.select(objects.rebase("_dst_prefix", store_root).alias("prefix"),
                                                             "_dst_prefix"))
    bucket, _ = routing.split_s3(F.col("_dst_prefix"))
    return listed.join(prefixes.select(objects.rebase("_dst_prefix", store_root).alias("prefix"), "_dst_prefix"),
                       "prefix", "inner").select(F.col("_dst_prefix").alias("prefix"), bucket.alias("bucket"),
                                                 "objects", "bytes")


def copy_objects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Carry out the recorded (src, dst) moves into a destination root below the job folder.

    Sources that are not reachable from this session give failed result rows
    ('not found' is final, as is a permission error); nothing is retried in vain.
    """
    out = out_dir or job_dir(spark, "copy_objects")
    moves = Tables(spark, tables_dir).transfer_results.select(
        "run_id", "task_key", "src", objects.rebase("dst", f"{out}/objects").alias("dst"))
    results = objects.copy_objects(moves.select("src", "dst"), backoff_s=1.0)
    keys = moves.groupBy("src", "dst").agg(F.min("run_id").alias("run_id"), F.min("task_key").alias("task_key"))
    return write_table(results.join(keys, ["src", "dst"], "left"), f"{out}/results")


def fetch_moves(spark: SparkSession, tables_dir: str, local_root: str = "/data/fetch") -> DataFrame:
    """Turn (URL prefix, wanted name) requests into bucket, key and flat local target; absent keys flagged.

    Requests are the files each task meant to deliver; objects are the keys
    that received a successful copy.
    """
    results = Tables(spark, tables_dir).transfer_results
    requests = results.select(delivery.prefix_of(F.col("dst")).alias("url_prefix"),
                              base_name("src").alias("name")).distinct()
    present = results.filter("ok").select(F.col("dst").alias("url"))
    return delivery.fetch_moves(requests, present, local_root)


def delivery_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies, bytes and MiB per second per run and destination bucket, for sizing the copier."""
    return delivery.delivery_throughput(Tables(spark, tables_dir).transfer_results)


def delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned transfer tasks never started, and copies recorded under task keys the plan does not hold."""
    t = Tables(spark, tables_dir)
    return delivery.delivery_gaps(routing.transfer_tasks(delivery_plan(spark, tables_dir)), t.transfer_results)


def customer_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.customer_volume(t.run_manifest, t.fastq_listing)


def run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.run_health(t.run_manifest, t.fastq_listing)


def project_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.project_history(t.run_manifest, t.fastq_listing)


def delivery_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer tasks in queue order with the wave each belongs to.

    Marker projects announce that the uploads before them are complete, so
    each marker task closes a wave: tasks after it are copied only after it.
    """
    plan = delivery_plan(spark, tables_dir)
    tasks = routing.order_transfers(routing.transfer_tasks(plan)).join(
        plan.select("run_id", "project_id", "is_marker"), ["run_id", "project_id"], "left")
    w = Window.partitionBy("run_id").orderBy("queue_pos").rowsBetween(Window.unboundedPreceding, -1)
    return tasks.withColumn("wave", F.coalesce(F.sum(F.col("is_marker").cast("int")).over(w), F.lit(0)))


MARKER_TEXT = "delivery complete\n"


def copy_in_waves(spark: SparkSession, queue: DataFrame, moves: DataFrame, source_root: str, store_root: str,
                  out: str) -> DataFrame:
    """Copy every data file of the queue wave by wave; each wave ends with its marker objects.

    Sources are the listed paths below ``source_root``; destinations the
    object URIs below ``store_root``.  A marker task writes one small object
    into its destination once the data before it in its run is copied; it is
    withheld when an earlier task of its run to the same destination had a
    failed copy.  Waves run in turn (their number is the number of marker
    rules plus one); the copying inside a wave is spread over executors.
    Returns one result row per copy and per marker, with run_id and task_key.
    A record of good copies outlives the session, so a later run to the same store reads no file again
    that it has sent before.
    """
    store = store_root.rstrip("/")
    record = lasting_dir(spark, "sent", hashlib.md5(store.encode()).hexdigest())
    results_root = f"{out}/copy_results"
    waves = [r["wave"] for r in queue.select("wave").distinct().orderBy("wave").collect()]
    data = moves.select("run_id", "task_key", "src", "dst",
                        objects.rebase("src", source_root).alias("_src"), objects.rebase("dst", store).alias("_dst"))
    keyed = queue.select("run_id", "task_key", "wave", "queue_pos", "destination", "is_marker", "project_id")
    for wave in waves:
        todo = data.join(keyed.filter(F.col("wave") == wave).select("run_id", "task_key"), ["run_id", "task_key"],
                         "left_semi")
        copied = objects.copy_objects(todo.select(F.col("_src").alias("src"), F.col("_dst").alias("dst")),
                                      backoff_s=1.0, record=record)
        rows = copied.join(todo.select(F.col("_src").alias("src"), F.col("_dst").alias("dst"),
                                       F.col("src").alias("_origin"), F.col("dst").alias("_uri"), "run_id", "task_key"),
                           ["src", "dst"], "inner")
        append_log(rows.select(F.col("_origin").alias("src"), F.col("_uri").alias("dst"), "ok", "attempts", "error",
                               "started_at", "finished_at", "size_bytes", "run_id", "task_key"),
                   results_root, f"wave{wave}")
        done = read_log(spark, results_root, COPY_LOG_SCHEMA)
        failed = (done.filter(~F.col("ok")).join(keyed, ["run_id", "task_key"], "inner")
                  .groupBy("run_id", "destination").agg(F.min("queue_pos").alias("_first_failed")))
        markers = (keyed.filter((F.col("wave") == wave) & F.col("is_marker"))
                   .join(failed, ["run_id", "destination"], "left")
                   .filter(F.col("_first_failed").isNull() | (F.col("_first_failed") > F.col("queue_pos"))))
        uri = F.concat(F.col("destination"), F.col("project_id"), F.lit("_"), F.col("run_id"), F.lit(".txt"))
        marker_rows = markers.select("run_id", "task_key", uri.alias("dst"),
                                     objects.rebase_col(uri, store).alias("_p"), F.lit(MARKER_TEXT).alias("_b"))
        written = objects.put_objects(marker_rows, "_p", "_b")
        now = F.current_timestamp()
        append_log(written.join(marker_rows, F.col("path") == F.col("_p"), "inner").select(
            F.lit(None).cast("string").alias("src"), "dst", "ok", "attempts", "error", now.alias("started_at"),
            now.alias("finished_at"), "size_bytes", "run_id", "task_key"), results_root, f"wave{wave}_markers")
    return read_log(spark, results_root, COPY_LOG_SCHEMA).drop("batch_id")


def deliver_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, source_root: str | None = None,
                store_root: str | None = None) -> DataFrame:
    """Whole delivery: queue, per-file moves with policy, copies, counts, verdicts, log, waves.

    Without roots the copy results are the recorded transfer results.  With
    ``source_root`` (where the listed run folders lie) and ``store_root``
    (where destination URIs are mapped), the job lists every destination,
    copies wave by wave (``copy_in_waves``), lists again, and judges each task
    on the listing before plus what the tasks before it added.  A marker task
    is withheld when an earlier task of its run to the same destination had
    failed copies.  The delivery log is appended per run.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or job_dir(spark, "deliver_run")
    queue = write_table(delivery_queue(spark, tables_dir), f"{out}/queue")
    # One read of the listing, repeated rows dropped; the move planning reads this copy.
    listing = write_table(catalog.distinct_paths(t.fastq_listing), f"{out}/listing")
    moves = write_table(routing.object_moves(queue, t.run_manifest, listing), f"{out}/moves", ["run_id"])
    initial = None
    if source_root is not None and store_root is not None:
        prefixes = queue.select(F.col("destination").alias("_uri")).distinct()
        initial = write_table(objects.prefix_inventory(
            spark, prefixes.select(objects.rebase("_uri", store_root).alias("prefix"), "_uri")).join(
            prefixes.select(objects.rebase("_uri", store_root).alias("prefix"), "_uri"), "prefix", "inner").select(
            F.col("_uri").alias("prefix"), "objects"), f"{out}/before")
        results = copy_in_waves(spark, queue, moves, source_root, store_root, out)
    else:
        results = t.transfer_results
    summary = delivery.transfer_summary(results).filter(F.col("task_key").isNotNull())
    verdicts = delivery.verify_delivery(results, queue.select("run_id", "task_key", "expected"), initial)
    per_task = (queue.join(summary, ["run_id", "task_key"], "left")
                .join(verdicts.drop("expected"), ["run_id", "task_key"], "left"))
    earlier = Window.partitionBy("run_id", "destination").orderBy("queue_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    failed_before = F.coalesce(F.sum(F.coalesce(F.col("failed"), F.lit(0))).over(earlier), F.lit(0))
    status = (F.when(F.col("is_marker") & (failed_before > 0), F.lit("withheld"))
              .when(F.col("is_marker"), F.lit("marker")).otherwise(F.lit("data")))
    start = F.lit(0).cast("bigint")
    if initial is not None:
        per_task = per_task.join(initial.select(F.col("prefix").alias("destination"), F.col("objects").alias("_i")),
                                 "destination", "left")
        start = F.coalesce(F.col("_i"), F.lit(0)).cast("bigint")
    log = per_task.select(
        "run_id", "task_key", "project_id", "queue_pos", "wave", "kind", "priority", "destination", "expected",
        F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce("before", start).cast("bigint").alias("before"),
        F.coalesce("after", start).cast("bigint").alias("after"),
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("verdict", delivery.delivery_verdict(F.col("expected"), F.lit(0), start,
                                                        F.col("kind") == "metadata")).alias("verdict"),
        gib(F.coalesce("bytes_sent", F.lit(0)), 1).alias("gib_sent"),
        "started_at", "finished_at", "duration_min", status.alias("status"))
    append_log(log, f"{out}/delivery_log", "deliver_run")
    return log


def run_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each run's data waited between its arrival and its last delivery."""
    t = Tables(spark, tables_dir)
    return reports.run_turnaround(t.arrival_events, t.transfer_results)


def sample_tracker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, merged top-ups and sent files of every sample."""
    t = Tables(spark, tables_dir)
    return reports.sample_tracker(t.fastq_listing, t.merge_history, t.transfer_results)

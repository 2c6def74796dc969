"""Planning jobs: routes, step selection, the delivery plan, its tasks and notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import manifest, routing
from ..session import job_dir
from ..sources.sinks import write_table, write_texts
from ..sources.tables import Tables

# Secret that derives each project's link token; deployments pass their own.
DEFAULT_SECRET = "seqyard"
PLAN_COLUMNS = ["run_id", "project_id", "route_class", "priority", "expected_data", "expected_metadata",
                "dest_1", "dest_2", "dest_3", "dest_4", "link_base", "region", "token"]


def route_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return routing.route_projects(t.run_manifest, t.route_rules)


def select_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return routing.select_projects(t.run_manifest, t.route_rules)


def expected_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return routing.expected_counts(t.run_manifest, t.route_rules)


def add_marker_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return routing.add_marker_rows(t.run_manifest, t.route_rules)


def delivery_plan(spark: SparkSession, tables_dir: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    t = Tables(spark, tables_dir)
    return routing.plan_delivery(t.run_manifest, t.route_rules, secret)


def plan_delivery(spark: SparkSession, tables_dir: str, secret: str = DEFAULT_SECRET,
                  out_dir: str | None = None) -> DataFrame:
    """The delivery plan of every run, written per run with its warnings and header check."""
    t = Tables(spark, tables_dir)
    rows, rules = t.run_manifest, t.route_rules
    out = out_dir or job_dir(spark, "plan_delivery")
    write_table(manifest.header_findings(rows), f"{out}/header_findings")
    write_table(routing.route_projects(rows, rules).filter(F.col("warning").isNotNull()), f"{out}/warnings")
    plan = write_table(routing.plan_delivery(rows, rules, secret), f"{out}/plan", ["run_id"])
    return plan.select(*PLAN_COLUMNS)


def transfer_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.transfer_tasks(delivery_plan(spark, tables_dir)).select(
        "run_id", "task_key", "project_id", "slot", "kind", "priority", "expected")


def order_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    tasks = routing.transfer_tasks(delivery_plan(spark, tables_dir))
    return routing.order_transfers(tasks).select("run_id", "task_key", "priority", "queue_pos")


def object_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    tasks = routing.transfer_tasks(delivery_plan(spark, tables_dir))
    return routing.object_moves(tasks, t.run_manifest, t.fastq_listing).select(
        "run_id", "task_key", "src", "bucket", "policy")


def project_notices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One notice per notified project; each is also written as a text file."""
    notices = routing.project_notices(delivery_plan(spark, tables_dir))
    out = out_dir or job_dir(spark, "project_notices")
    body = F.concat_ws("\n", F.concat(F.lit("Subject: "), F.col("subject")),
                       F.concat(F.lit("Due after: "), F.col("due")),
                       F.concat(F.lit("Links: "), F.coalesce(F.col("url"), F.lit("-"))), F.lit(""))
    path = F.concat(F.lit(out + "/"), F.col("run_id"), F.lit("/"), F.col("project_id"), F.lit("_notice.txt"))
    write_table(write_texts(notices.select(path.alias("p"), body.alias("b")), "p", "b"), f"{out}/written")
    return notices

"""Routing: which rule a project follows, where its data goes and in what order.

The rules table (one row per customer) is configuration, not data: it is
bounded by the number of customers and is broadcast to every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import names as N
from . import catalog, manifest
from .sizing import row_count_at_most

# Region of a route without one, and the priority of a project whose customer has no rule.
DEFAULT_REGION = "eu-central-1"
UNROUTED_PRIORITY = 6
# Largest rules table we accept for broadcasting: one row per customer.
MAX_RULES = 10_000
# Task key suffix of each destination slot: data 1 and 2, metadata 1 and 2.
SLOT_TASK_SUFFIX = {1: "_1", 2: "_2", 3: "_metadata_1", 4: "_metadata_2"}
# Storage policy by object key: the first matching (bucket or None, key prefix, policy) wins.
DEFAULT_POLICIES = [
    (None, "coldstore/", "cold_private_tagged"),
    ("seqarchive-demo", "", "public_read"),
]
DEFAULT_POLICY = "default"
# Notice subjects per route class; {run_date}, {customer} and {project} are filled in.
NOTICE_SUBJECTS = {
    "no_analysis": "{run_date}_Rawdatalinks_{customer}_{project}",
    "with_analysis": "{run_date}_Bioinforeport_{customer}_{project}",
    "external": "{run_date}_Upload completed_{customer}_{project}",
    "positive_control": "{run_date}_Bioinforeport_{customer}",
}


def _rules_are_small(rules: DataFrame) -> bool:
    """Whether the rules table is within ``MAX_RULES`` rows, so it may be broadcast.

    A rules table beyond the bound (which is not configuration any more) is
    joined like any other table: shuffled, with adaptive execution free to
    broadcast it by its measured size.
    """
    return row_count_at_most(rules, MAX_RULES)


def match_rules(projects: DataFrame, rules: DataFrame) -> DataFrame:
    """Left-join each project to its customer's rule as a struct column ``rule``.

    The customer (already stripped) matches exactly; customers of per-sample
    rules also match ignoring case.  An exact match wins.
    """
    rule = F.struct(*[F.col(c) for c in rules.columns])
    exact = rules.select(F.col("customer").alias("_exact_key"), rule.alias("_exact"))
    loose = (rules.filter(F.col("route_class") == "per_sample")
             .select(F.lower("customer").alias("_loose_key"), rule.alias("_loose"))
             .dropDuplicates(["_loose_key"]))
    if _rules_are_small(rules):
        exact, loose = F.broadcast(exact), F.broadcast(loose)
    joined = (projects.join(exact, F.col("customer") == F.col("_exact_key"), "left")
              .join(loose, F.lower(F.col("customer")) == F.col("_loose_key"), "left"))
    return joined.withColumn("rule", F.coalesce("_exact", "_loose")).drop(
        "_exact_key", "_exact", "_loose_key", "_loose")


def route_projects(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Class, priority and warning per project; unknown customers get priority 6 and 'no_route'."""
    routed = match_rules(manifest.manifest_projects(rows, ["customer"]), rules)
    return routed.select(
        "run_id", "project_id", "customer",
        F.col("rule.route_class").alias("route_class"),
        F.coalesce(F.col("rule.priority"), F.lit(UNROUTED_PRIORITY)).cast("int").alias("priority"),
        F.when(F.col("rule").isNull(), F.lit("no_route")).alias("warning"))


def select_projects(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Which steps apply to each project (rename, sheets, per-sample delivery, notice)."""
    routed = match_rules(manifest.manifest_projects(
        rows, ["customer", "rename", "needs_analysis", "needs_md5", "generation"]), rules)
    has_rule = F.col("rule").isNotNull()
    cls = F.col("rule.route_class")
    checksum = F.when(F.col("generation") == "v1", F.col("needs_md5")).otherwise(cls == "per_sample")

    def routed_only(c: Column) -> Column:
        return has_rule & F.coalesce(c, F.lit(False))

    return routed.select(
        "run_id", "project_id", "rename",
        routed_only(F.col("needs_analysis") & (cls != "positive_control")).alias("analysis_sheet"),
        routed_only(checksum).alias("checksum_sheet"),
        routed_only(F.col("rule.needs_links") & ~F.col("project_id").startswith(N.CONTROL_PREFIX))
        .alias("link_sheet"),
        routed_only(cls == "per_sample").alias("per_sample"),
        routed_only(F.col("rule.notify").isNotNull()).alias("notice"))


def expected_objects(n_samples: Column) -> tuple[Column, Column]:
    """Data objects due (per_sample x samples + extra) and metadata objects, from ``rule``."""
    data = F.col("rule.per_sample").cast("bigint") * n_samples.cast("bigint") + F.col("rule.extra")
    return data.cast("bigint"), F.col("rule.metadata_objects").cast("int")


def expected_counts(rows: DataFrame, rules: DataFrame) -> DataFrame:
    routed = match_rules(manifest.manifest_projects(rows, ["customer", "n_samples"]), rules)
    data, meta = expected_objects(F.col("n_samples"))
    return routed.select("run_id", "project_id", "n_samples", data.alias("expected_data"),
                         meta.alias("expected_metadata"))


def marker_rules(rules: DataFrame) -> list[tuple[str, int]]:
    """(customer, priority) of the marker rules, lowest priority first.

    Read from the configuration table; the number of marker rules is a small
    constant (one per announcement), checked here before it enters a plan.
    """
    markers = rules.filter(F.col("route_class") == "marker").select("customer", "priority")
    found = markers.orderBy("priority", "customer").limit(MAX_RULES + 1).collect()
    if len(found) > MAX_RULES:
        raise ValueError("too many marker rules")
    return [(r["customer"], r["priority"]) for r in found]


def positioned_rows(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Manifest rows numbered per run, then the run's marker projects after them.

    The per-run window runs over manifest rows (one per project of a run),
    never over files.
    """
    typed = manifest.manifest_rows(rows).select(
        "run_id", "run_date", "source_file", "row_no", "project_id", "customer", "n_samples")
    w = Window.partitionBy("run_id").orderBy("row_no", "source_file")
    listed = typed.withColumn("position", F.row_number().over(w).cast("bigint")) \
        .withColumn("is_marker", F.lit(False))
    markers = marker_rules(rules)
    if not markers:
        return listed
    runs = typed.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows"),
                                       F.first("run_date").alias("run_date"))
    marker_list = F.array(*[F.struct(F.lit(i + 1).alias("k"), F.lit(c).alias("customer"))
                            for i, (c, _) in enumerate(markers)])
    marker_rows = (runs.select("run_id", "run_date", "_rows", F.explode(marker_list).alias("m"))
                   .select("run_id", "run_date",
                           F.col("m.customer").alias("project_id"), F.col("m.customer").alias("customer"),
                           F.lit(1).alias("n_samples"),
                           (F.col("_rows") + F.col("m.k")).cast("bigint").alias("position"),
                           F.lit(True).alias("is_marker")))
    return listed.unionByName(marker_rows, allowMissingColumns=True)


def add_marker_rows(rows: DataFrame, rules: DataFrame) -> DataFrame:
    return positioned_rows(rows, rules).select(
        "run_id", "position", "project_id", "customer", "n_samples", "is_marker")


def plan_projects(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Projects of each run with markers: the last row of a repeated project wins."""
    pos = positioned_rows(rows, rules)
    cols = [c for c in pos.columns if c not in ("run_id", "project_id")]
    last = F.max_by(F.struct(*cols), F.col("position"))
    return pos.groupBy("run_id", "project_id").agg(last.alias("_p")).select(
        "run_id", "project_id", *[F.col(f"_p.{c}").alias(c) for c in cols])


def project_token(secret: str, run_id: Column, project_id: Column) -> Column:
    """16 letters A-P from SHA-256 of (secret, run, project): stable across reruns."""
    digest = F.sha2(F.concat_ws("\u0001", F.lit(secret), run_id, project_id), 256)
    return F.translate(F.substring(digest, 1, 16), "0123456789abcdef", "ABCDEFGHIJKLMNOP")


def fill_template(template: Column, run_id: Column, project: Column, run_date: Column, token: Column) -> Column:
    out = template
    for key, value in (("{run_id}", run_id), ("{project}", project), ("{run_date}", run_date),
                       ("{token}", token)):
        # A missing value only matters to templates that ask for it.
        out = F.when(out.contains(key), F.replace(out, F.lit(key), value)).otherwise(out)
    return out


def plan_delivery(rows: DataFrame, rules: DataFrame, secret: str = "seqyard") -> DataFrame:
    """Per project: class, priority, expected objects, four destinations, link base, region, token."""
    routed = match_rules(plan_projects(rows, rules), rules)
    token = project_token(secret, F.col("run_id"), F.col("project_id"))
    routed = routed.withColumn("token", token)

    def dest(slot: Column | int) -> Column:
        slot_col = slot if isinstance(slot, Column) else F.lit(slot)
        found = F.filter(F.col("rule.destinations"), lambda d: d["slot"] == slot_col)
        template = F.get(found, 0)["template"]
        return fill_template(template, F.col("run_id"), F.col("project_id"), F.col("run_date"),
                             F.col("token"))

    data, meta = expected_objects(F.col("n_samples"))
    return routed.select(
        "run_id", "project_id", F.col("rule.route_class").alias("route_class"),
        F.coalesce(F.col("rule.priority"), F.lit(UNROUTED_PRIORITY)).cast("int").alias("priority"),
        data.alias("expected_data"), meta.alias("expected_metadata"),
        *[dest(k).alias(f"dest_{k}") for k in (1, 2, 3, 4)],
        dest(F.col("rule.link_slot")).alias("link_base"),
        F.coalesce(F.col("rule.region"), F.lit(DEFAULT_REGION)).alias("region"),
        "token", "position", "customer", "run_date", "is_marker", "n_samples",
        F.col("rule.notify").alias("notify"))


def transfer_tasks(plan: DataFrame) -> DataFrame:
    """One task per non-empty destination; slots 2 and 4 get priority plus one."""
    slots = F.array(*[F.struct(F.lit(k).alias("slot"), F.col(f"dest_{k}").alias("destination"))
                      for k in (1, 2, 3, 4)])
    tasks = plan.select("run_id", "project_id", "priority", "expected_data", "position",
                        F.inline(slots)).filter(F.col("destination").isNotNull())
    suffix = F.element_at(F.create_map(*[x for k, s in SLOT_TASK_SUFFIX.items() for x in (F.lit(k), F.lit(s))]),
                          F.col("slot"))
    is_data = F.col("slot") <= 2
    return tasks.select(
        "run_id", F.concat(F.col("project_id"), suffix).alias("task_key"), "project_id",
        F.col("slot").cast("int").alias("slot"),
        F.when(is_data, F.lit("data")).otherwise(F.lit("metadata")).alias("kind"),
        (F.col("priority") + F.when(F.col("slot") % 2 == 0, 1).otherwise(0)).cast("int").alias("priority"),
        F.when(is_data, F.col("expected_data")).otherwise(F.lit(1)).cast("bigint").alias("expected"),
        "destination", "position")


def order_transfers(tasks: DataFrame) -> DataFrame:
    """Queue position per run: priority, then manifest position, then slot (tasks, not files)."""
    w = Window.partitionBy("run_id").orderBy("priority", "position", "slot")
    return tasks.withColumn("queue_pos", F.row_number().over(w).cast("bigint"))


def split_s3(url: Column) -> tuple[Column, Column]:
    """Bucket and key prefix of 's3://bucket/prefix' (regex, so '_' in buckets is fine)."""
    return (F.regexp_extract(url, r"^s3://([^/]+)/?", 1), F.regexp_extract(url, r"^s3://[^/]+/?(.*)$", 1))


def storage_policy(bucket: Column, key: Column, policies=DEFAULT_POLICIES, default: str = DEFAULT_POLICY) -> Column:
    out = F.lit(default)
    for b, prefix, policy in reversed(policies):
        cond = key.startswith(prefix)
        if b is not None:
            cond = cond & (bucket == F.lit(b))
        out = F.when(cond, F.lit(policy)).otherwise(out)
    return out


def delivered_names(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Sample files with the name they carry after renaming.

    Files renamed by the rename plan take their target name, files already
    canonical keep theirs; others (not opted in, or blocked) are left out.
    """
    files = catalog.with_file_keys(catalog.sample_files(
        listing.select("path", "run_id", "folder", "name", "size_bytes")))
    renamed = manifest.rename_plan(rows, listing).select(F.col("src").alias("path"), F.lit(True).alias("_moved"))
    named = files.join(renamed, "path", "left")
    final = (F.when(F.col("target_name") == F.col("name"), F.col("name"))
             .when(F.col("_moved"), F.col("target_name")))
    return named.withColumn("final_name", final).filter(F.col("final_name").isNotNull()).drop("_moved")


def object_moves(tasks: DataFrame, rows: DataFrame, listing: DataFrame, policies=DEFAULT_POLICIES) -> DataFrame:
    """Per file of each data task: bucket, object key (task prefix + name) and storage policy."""
    data_tasks = tasks.filter(F.col("kind") == "data")
    bucket, prefix = split_s3(F.col("destination"))
    data_tasks = data_tasks.select("run_id", "project_id", "task_key", "slot", "priority",
                                   bucket.alias("bucket"), prefix.alias("prefix"), "destination")
    files = delivered_names(rows, listing)
    moves = files.join(data_tasks, ["run_id", "project_id"], "inner")
    key = F.concat(F.col("prefix"), F.col("final_name"))
    return moves.select(
        "run_id", "task_key", F.col("path").alias("src"), "bucket", key.alias("key"),
        storage_policy(F.col("bucket"), key, policies).alias("policy"),
        F.concat(F.lit("s3://"), F.col("bucket"), F.lit("/"), key).alias("dst"),
        "size_bytes", "project_id", "slot", "priority")


def project_notices(plan: DataFrame, subjects: dict[str, str] = NOTICE_SUBJECTS,
                    archive_region: str = DEFAULT_REGION) -> DataFrame:
    """One notice per notified project: when it is due, subject and link-sheet URL.

    ``plan`` is the output of ``plan_delivery``; the URL points at the link sheet under the metadata
    destination (slot 4) in the archive's region.
    """
    cls = F.col("route_class")
    subject = F.lit(None).cast("string")
    for c, template in subjects.items():
        filled = F.lit(template)
        for key, value in (("{run_date}", F.col("run_date")), ("{customer}", F.col("customer")),
                           ("{project}", F.col("project_id"))):
            filled = F.replace(filled, F.lit(key), value)
        subject = F.when(cls == c, filled).otherwise(subject)
    bucket, prefix = split_s3(F.col("dest_4"))
    sheet = F.concat(F.col("project_id"), F.lit("_Rawdatalinks_"), F.col("run_date"), F.lit(".csv"))
    url = F.when(F.col("dest_4").isNotNull(),
                 F.concat(F.lit("https://"), bucket, F.lit(f".s3.{archive_region}.amazonaws.com/"), prefix, sheet))
    url = F.when(cls != "positive_control", url)
    return plan.filter(F.col("notify").isNotNull()).select(
        "run_id", "project_id", "customer", F.col("notify").alias("due"), subject.alias("subject"),
        url.alias("url"))


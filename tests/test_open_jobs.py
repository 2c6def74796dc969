"""Jobs whose result carries a derived token or has no fixed form: checked by the rules they must keep."""

import csv
import io
import os
import re

import pytest

from seqyard.plans import delivery_jobs, routing_jobs, sheet_jobs, sql_statements

from .compare import duck

GIB = float(1 << 30)


def _plan_templates(tables_dir):
    """(run_id, project_id) -> destinations 1-4 and region with '{token}' still open, from plain SQL."""
    head = sql_statements.statement("transfer_tasks").split("SELECT run_id,\n  project_id || CASE slot")[0].rstrip()
    sql = head + """
SELECT run_id, project_id, slot, dest FROM filled"""
    out = {}
    for run_id, project, slot, dest in duck(tables_dir).sql(sql).fetchall():
        out.setdefault((run_id, project), {})[slot] = dest
    return out


@pytest.fixture(scope="module")
def plan(spark, sf01):
    return {(r.run_id, r.project_id): r for r in routing_jobs.delivery_plan(spark, sf01).collect()}


def test_tokens_are_stable_letters(spark, sf01, plan):
    again = {(r.run_id, r.project_id): r.token for r in routing_jobs.delivery_plan(spark, sf01).collect()}
    other = {(r.run_id, r.project_id): r.token
             for r in routing_jobs.delivery_plan(spark, sf01, secret="another").collect()}
    assert all(re.fullmatch(r"[A-Z]{16}", r.token) for r in plan.values())
    assert again == {k: r.token for k, r in plan.items()}
    assert all(other[k] != r.token for k, r in plan.items())
    assert len({r.token for r in plan.values()}) == len(plan)


def test_link_urls_point_under_the_link_base(spark, sf01, plan):
    rows = sheet_jobs.link_sheet(spark, sf01).collect()
    assert rows
    for r in rows:
        p = plan[(r.run_id, r.project_id)]
        bucket, prefix = re.match(r"^s3://([^/]+)/?(.*)$", p.link_base).groups()
        base = f"https://{bucket}.s3.{p.region}.amazonaws.com/{prefix}{r.sample_id}"
        assert (r.read1_url, r.read2_url) == (base + "_R1.fastq.gz", base + "_R2.fastq.gz")
        assert r.customer_label == ""


def test_notices_follow_their_class(spark, sf01, plan):
    notices = routing_jobs.project_notices(spark, sf01).collect()
    subjects = {"no_analysis": "{d}_Rawdatalinks_{c}_{p}", "with_analysis": "{d}_Bioinforeport_{c}_{p}",
                "external": "{d}_Upload completed_{c}_{p}", "positive_control": "{d}_Bioinforeport_{c}"}
    assert notices
    for n in notices:
        p = plan[(n.run_id, n.project_id)]
        run_date = p.dest_4.split("/")[-3] if p.dest_4 else None
        if p.route_class == "positive_control":
            assert n.url is None
            continue
        assert n.subject == subjects[p.route_class].format(d=run_date, c=n.customer, p=n.project_id)
        assert n.url == (f"https://seqarchive-demo.s3.eu-central-1.amazonaws.com/{n.project_id}/metadata/"
                         f"{run_date}/{p.token}/{n.project_id}_Rawdatalinks_{run_date}.csv")


def test_written_sheets_round_trip(spark, sf01, scratch):
    written = sheet_jobs.write_sheets_job(spark, sf01, scratch).collect()
    links = sheet_jobs.link_sheet(spark, sf01).collect()
    analysis = sheet_jobs.analysis_sheet(spark, sf01).collect()
    assert len(written) == len({(r.run_id, r.sheet_name) for r in links + analysis})
    for w in written:
        with open(w.path, "rb") as f:
            data = f.read()
        assert data.endswith(b"\r\n") and b"\n" not in data.replace(b"\r\n", b"")
        table = list(csv.reader(io.StringIO(data.decode("utf-8"), newline="")))
        assert len(table) == w.rows + 1
        run_id, name = w.path.split("/")[-3], os.path.basename(w.path)
        if "/Rawdatalinks/" in w.path:
            assert table[0] == ["sample_id", "customer_label", "Read1 Download", "Read2 Download"]
            want = sorted((r for r in links if r.run_id == run_id and r.sheet_name == name), key=lambda r: r.position)
            assert table[1:] == [[r.sample_id, "", r.read1_url, r.read2_url] for r in want]
        else:
            assert table[0] == ["#num", "projectID", "RunID", "GroupID", "SeqType", "UniqueLabel", "Subgroup1"]
            want = sorted((r for r in analysis if r.run_id == run_id and r.sheet_name == name), key=lambda r: r.num)
            assert table[1:] == [[str(r.num), r.project_id, r.run_label, r.group_id, r.seq_type, "", ""]
                                 for r in want]
            assert b',"",' not in data


def test_verdicts_follow_the_counts(spark, sf01):
    rows = delivery_jobs.verify_delivery(spark, sf01).collect()
    assert {r.verdict for r in rows} <= {"CORRECT", "SUCCESS", "UPLOADED BEFORE?", "FAILED UPLOAD!"}
    for r in rows:
        assert r.after == r.before + r.added
        meta = "_metadata_" in r.task_key
        if r.after == r.expected and r.added == 0 and not meta:
            assert r.verdict == "CORRECT"
        elif r.after == r.expected or r.added == r.expected:
            assert r.verdict == "SUCCESS"
        elif r.added == 0:
            assert r.verdict == "UPLOADED BEFORE?"
        else:
            assert r.verdict == "FAILED UPLOAD!"
    delivered = duck(sf01).sql("SELECT count(DISTINCT dst) FROM transfer_results WHERE ok").fetchall()[0][0]
    assert sum(r.added for r in rows) == delivered


def test_inventory_counts_every_delivered_key(spark, sf01):
    inv = delivery_jobs.scan_destinations(spark, sf01).collect()
    con = duck(sf01)
    n, b = con.sql("SELECT count(*), sum(size_bytes) FROM (SELECT dst, any_value(size_bytes) AS size_bytes "
                   "FROM transfer_results WHERE ok GROUP BY dst)").fetchall()[0]
    assert sum(r.objects for r in inv) == n and sum(r.bytes for r in inv) == b
    assert all(r.prefix.endswith("/") and r.prefix.startswith(f"s3://{r.bucket}/") for r in inv)


def test_fetch_moves_rebuild_each_requested_url(spark, sf01):
    moves = delivery_jobs.fetch_moves(spark, sf01, "/data/fetch").collect()
    ok = {r[0] for r in duck(sf01).sql("SELECT DISTINCT dst FROM transfer_results WHERE ok").fetchall()}
    assert moves
    for m in moves:
        assert f"s3://{m.bucket}/{m.key}" == m.url_prefix + m.name
        assert m.target == f"/data/fetch/{m.name}"
        assert m.present == (m.url_prefix + m.name in ok)


def test_quality_summary_totals(spark, sf01):
    released = {r.sheet_path: r for r in sheet_jobs.release_sheets(spark, sf01).collect()}
    notes = {}
    for f in sheet_jobs.verify_labels(spark, sf01).collect():
        if f.severity == "note":
            notes[f.sheet_path] = notes.get(f.sheet_path, 0) + 1
    summary = {r.kind: r for r in sheet_jobs.quality_summary(spark, sf01).collect()}
    for kind in ("links", "analysis"):
        paths = [p for p in released if ("_Rawdatalinks_" in p.rsplit("/", 1)[1]) == (kind == "links")]
        s = summary[kind]
        assert s.good == sum(released[p].released for p in paths)
        assert s.bad == sum(not released[p].released for p in paths)
        assert s.errors == sum(released[p].errors for p in paths)
        assert s.notes == sum(notes.get(p, 0) for p in paths)
    assert summary["all"].good == summary["links"].good + summary["analysis"].good


def test_findings_gather_every_check(spark, sf01, scratch):
    found = sheet_jobs.check_returned_sheets(spark, sf01, scratch).collect()
    by_rule = {}
    for f in found:
        by_rule[f.rule] = by_rule.get(f.rule, 0) + 1
    labels = sheet_jobs.check_labels(spark, sf01).collect()
    assert by_rule.get("blank", 0) + by_rule.get("illegal_character", 0) == len(labels)
    dups = sheet_jobs.duplicates_in_group(spark, sf01).count()
    assert by_rule.get("duplicate", 0) == dups
    verify = sheet_jobs.verify_labels(spark, sf01).collect()
    for rule in ("no_export", "not_in_export", "label_differs"):
        assert by_rule.get(rule, 0) == sum(v.rule == rule for v in verify)
    assert {f.severity for f in found} <= {"error", "note"}
    assert os.path.isdir(f"{scratch}/findings") and os.path.isdir(f"{scratch}/summary")


def test_delivery_log_follows_the_queue(spark, sf01, scratch):
    log = delivery_jobs.deliver_run(spark, sf01, scratch).collect()
    queue = {(r.run_id, r.task_key): r.queue_pos for r in routing_jobs.order_transfers(spark, sf01).collect()}
    assert {(r.run_id, r.task_key): r.queue_pos for r in log} == queue
    by_run = {}
    for r in sorted(log, key=lambda r: (r.run_id, r.queue_pos)):
        markers_before = by_run.get(r.run_id, 0)
        assert r.wave == markers_before
        if r.status in ("marker", "withheld"):
            by_run[r.run_id] = markers_before + 1
        assert r.after == r.before + r.added
    assert os.path.isdir(f"{scratch}/delivery_log")


def test_destinations_listed_from_a_store(spark, sf01, scratch):
    from seqyard.sources.objects import rebase
    recorded = {r.prefix: r for r in delivery_jobs.scan_destinations(spark, sf01).collect()}
    one = sorted(recorded)[0]
    local = spark.createDataFrame([(one,)], "p string").select(rebase("p", scratch).alias("d")).first().d
    os.makedirs(local, exist_ok=True)
    # Made-up objects in a local copy of one destination prefix.
    for name in ("a.fastq.gz", "b.fastq.gz"):
        with open(f"{local}/{name}", "wb") as f:
            f.write(b"made up")
    listed = {r.prefix: r for r in delivery_jobs.scan_destinations(spark, sf01, scratch).collect()}
    assert set(listed) == set(recorded)
    assert (listed[one].objects, listed[one].bytes) == (2, 14)
    assert all(listed[p].objects == 0 for p in listed if p != one)


def test_delivery_copies_in_waves_and_markers_close_them(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from seqyard.operators import routing as routing_ops
    from seqyard.sources.tables import Tables
    t = Tables(spark, tables)
    queue = delivery_jobs.delivery_queue(spark, tables)
    moves = routing_ops.object_moves(queue, t.run_manifest, t.fastq_listing).select("src").distinct().collect()
    # Made-up run-folder files standing in for the listed sample files.
    for m in moves:
        path = f"{scratch}/runs/{m.src.lstrip('/')}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(b"made up " + m.src.encode())
    log = delivery_jobs.deliver_run(spark, tables, f"{scratch}/job", f"{scratch}/runs", f"{scratch}/store")
    rows = log.collect()
    data = [r for r in rows if r.status == "data" and r.kind == "data"]
    assert data and all(r.failed == 0 for r in data), [r for r in data if r.failed][:2]
    assert sum(r.sent for r in data) == len(routing_ops.object_moves(
        queue, t.run_manifest, t.fastq_listing).select("dst").distinct().collect())
    markers = [r for r in rows if r.status == "marker"]
    assert markers
    for r in markers:
        obj = f"{scratch}/store/{r.destination.split('://', 1)[1]}{r.project_id}_{r.run_id}.txt"
        assert os.path.exists(obj)
        earlier = [d for d in data if d.run_id == r.run_id and d.queue_pos < r.queue_pos]
        assert all(d.wave <= r.wave for d in earlier)
    again = delivery_jobs.deliver_run(spark, tables, f"{scratch}/job2", f"{scratch}/runs", f"{scratch}/store")
    assert all(r.added == 0 and r.verdict in ("CORRECT", "UPLOADED BEFORE?", "SUCCESS") for r in again.collect())

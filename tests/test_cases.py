"""Hand-written cases: small rows built here, each with the result worked out by hand."""

import hashlib
import os
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from seqyard.operators import catalog, delivery, manifest, quality, routing, sheets

FQ = "/seq/r1/Analysis/1/Data/BCLConvert/fastq"
T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
MANIFEST_COLUMNS = ["source_file", "row_no", "num", "project_id", "n_samples", "customer", "run_date",
                    "sequencing_id", "renaming", "concat", "bi", "analysis_file", "md5", "metagenomics_bi",
                    "metatranscriptomics_bi", "epigenetics_bi", "total_rna_bi"]


def listing(spark, names, run_id="r1", folder=FQ, size=10):
    rows = [(f"{folder}/{n}", run_id, folder, n, size, T0) for n in names]
    return spark.createDataFrame(rows, "path string, run_id string, folder string, name string, "
                                       "size_bytes long, modified_at timestamp")


def manifest_rows(spark, rows):
    """rows: (project, samples, customer, renaming, md5) with older-generation flags; one file of run r1."""
    out = []
    for i, (project, n, customer, renaming, md5) in enumerate(rows):
        out.append(("m.csv", i + 2, str(i + 1), project, n, customer, "240916", "r1", renaming, "no", "no", "no",
                    md5, None, None, None, None))
    return spark.createDataFrame(out, ", ".join(f"{c} {'long' if c == 'row_no' else 'string'}"
                                                 for c in MANIFEST_COLUMNS))


@pytest.fixture(scope="module")
def rules(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "route_rules.parquet"))


NAME_CASES = [
    ("zr5_1_S1_L001_R1_001.fastq.gz", "zr5_1_R1.fastq.gz", "zr5"),
    ("zr5_1_S1_L002_R1_001.fastq.gz", "zr5_1_R1.fastq.gz", "zr5"),
    ("zr7_10_R2.fastq.gz", "zr7_10_R2.fastq.gz", "zr7"),
    ("zr7_2_S4_R1_001.fastq.gz", "zr7_2_S4_R1_001.fastq.gz", "zr7"),
    ("zr7_3_S5_L010_R1_001.fastq.gz", "zr7_3_S5_L010_R1_001.fastq.gz", "zr7"),
    ("Extra1_PZRE_S9_L002_R1_001.fastq.gz", "Extra1_PZREL002_R1.fastq.gz", "ExtraPZRE"),
    ("Extra12_N_S3_L001_R2_001.fastq.gz", "Extra12_NL001_R2.fastq.gz", "ExtraN"),
    ("Extra1_PA_S9_L002_R1_001.fastq.gz", "Extra1_PA_R1.fastq.gz", "ExtraPA"),
    ("Extra2_PL001_R1.fastq.gz", "Extra2_PL001_R1.fastq.gz", "ExtraP"),
]


def test_file_names(spark):
    names = [n for n, _, _ in NAME_CASES]
    got = {r.name: (r.target_name, r.project_id)
           for r in catalog.with_file_keys(listing(spark, names)).collect()}
    assert got == {n: (t, p) for n, t, p in NAME_CASES}


def test_intake_rejects_undetermined_reports_and_leftovers(spark):
    files = listing(spark, ["zr5_1_S1_L001_R1_001.fastq.gz", "Undetermined_S0_L001_R1_001.fastq.gz", "report.csv"])
    tmp = listing(spark, ["zr5_2_S2_L001_R1_001.fastq.gz"], folder="/seq/r1/Analysis/tmp")
    kept = [r.name for r in catalog.ingestable_files(files.unionByName(tmp)).collect()]
    assert kept == ["zr5_1_S1_L001_R1_001.fastq.gz"]


def test_collisions_block_the_whole_project(spark):
    names = ["zr5_1_S1_L001_R1_001.fastq.gz", "zr5_1_S1_L002_R1_001.fastq.gz", "zr5_2_S2_L001_R1_001.fastq.gz",
             "Extra12_N_S3_L001_R2_001.fastq.gz", "Extra12_N_S3_L002_R2_001.fastq.gz"]
    rows = manifest_rows(spark, [("zr5", "2", "Kestrel Soil Lab", "yes", "no")])
    blocked = {r.project_id for r in catalog.name_collisions(listing(spark, names)).collect()}
    assert blocked == {"zr5"}
    assert manifest.rename_plan(rows, listing(spark, names)).count() == 0


@pytest.mark.parametrize("kind,expected,before,after,verdict", [
    ("data", 10, 0, 10, "SUCCESS"), ("data", 10, 4, 10, "SUCCESS"), ("data", 10, 30, 40, "SUCCESS"),
    ("data", 10, 10, 10, "CORRECT"), ("metadata", 1, 1, 1, "SUCCESS"), ("data", 10, 0, 0, "UPLOADED BEFORE?"),
    ("data", 10, 0, 9, "FAILED UPLOAD!"),
])
def test_delivery_verdicts(spark, kind, expected, before, after, verdict):
    df = spark.createDataFrame([(expected, before, after, kind)], "e long, b long, a long, k string")
    got = df.select(delivery.delivery_verdict(F.col("e"), F.col("a") - F.col("b"), F.col("a"),
                                              F.col("k") == "metadata").alias("v")).first().v
    assert got == verdict


def test_plan_queue_order(spark, rules):
    rows = manifest_rows(spark, [("zr5", "5", "Marram External", "no", "no"), ("zr7", "7", "PosCtrl", "no", "no")])
    plan = routing.plan_delivery(rows, rules, "secret")
    assert plan.count() == 4
    queue = routing.order_transfers(routing.transfer_tasks(plan)).orderBy("queue_pos").collect()
    got = [(r.queue_pos, r.task_key, r.priority, r.expected) for r in queue]
    assert got == [(1, "zr5_1", 1, 12), (2, "zr5_metadata_1", 1, 1), (3, "zr7_1", 1, 14),
                   (4, "zr5_metadata_2", 2, 1), (5, "zr7_2", 2, 14), (6, "marker_a_1", 9, 1),
                   (7, "marker_b_1", 12, 1)]


def test_first_row_names_the_run(spark):
    rows = manifest_rows(spark, [("zr5", "1", "Acme Labs", "no", "no"), ("zr6", "1", "Acme Labs", "no", "no")])
    rows = rows.withColumn("run_date", F.when(F.col("row_no") == 3, "240917").otherwise(F.col("run_date")))
    got = {r.row_no: (r.run_date, r.differs) for r in manifest.stamp_run(rows).collect()}
    assert got == {2: ("240916", False), 3: ("240916", True)}


def test_manifest_cell_rules(spark):
    rows = manifest_rows(spark, [("zr_5", "1", "Acme Labs", "no", "no")]).withColumn("run_date", F.lit("24.09.16"))
    found = {(r.column, r.rule) for r in manifest.validate_manifest(rows).collect()}
    assert ("project_id", "project_id") in found and ("run_date", "characters") in found
    assert not any(c == "customer" for c, _ in found)


def test_flags_case(spark, rules):
    rows = manifest_rows(spark, [("zr5", "1", "Kestrel Soil Lab", "Yes", "Yes")])
    r = routing.select_projects(rows, rules).first()
    assert (r.rename, r.checksum_sheet) == (False, True)


def test_counts_against_twice_the_samples(spark):
    rows = manifest_rows(spark, [("zr5", "2", "Acme Labs", "no", "no"), ("zr6", "2", "Acme Labs", "no", "no"),
                                 ("zr8", "2", "Acme Labs", "no", "no")])
    names = ([f"zr5_{i}_R{m}.fastq.gz" for i in (1, 2) for m in (1, 2)]
             + ["zr6_1_R1.fastq.gz", "zr6_1_R2.fastq.gz", "zr6_2_R1.fastq.gz"])
    got = {r.project_id: (r.actual_files, r.status)
           for r in manifest.count_reconciliation(rows, listing(spark, names)).collect()}
    assert got == {"zr5": (4, "ok"), "zr6": (3, "error"), "zr8": (0, "error")}


def test_orphans_and_layout(spark):
    rows = manifest_rows(spark, [("zr5", "1", "Acme Labs", "no", "no")])
    files = listing(spark, ["zr9_1_R1.fastq.gz", "zr5_1_R1.fastq.gz"])
    orphans = [r.project_id for r in catalog.orphan_files(files, manifest.manifest_projects(rows, [])).collect()]
    assert orphans == ["zr9"]
    dst = {r.project_id: r.dst for r in catalog.layout_by_project(files).collect()}
    assert dst["zr9"] == "/seq/r1/fastq/zr9/zr9_1_R1.fastq.gz"


def test_rewrite_paths(spark):
    moves = catalog.rewrite_paths(listing(spark, ["zr5-1_R1.fastq.gz", "zr5_2_R1.fastq.gz"]), "-", "_").collect()
    assert [(r.dst.rsplit("/", 1)[1], r.clash) for r in moves] == [("zr5_1_R1.fastq.gz", False)]


def test_sample_order_and_link_rows(spark):
    ordered = catalog.order_samples(listing(spark, ["zr5_10_R1.fastq.gz", "zr5_2_R1.fastq.gz", "zr5_2_R2.fastq.gz",
                                                    "zr5_1_R1.fastq.gz"])).orderBy("position").collect()
    assert [r.sample_id for r in ordered] == ["zr5_1", "zr5_2", "zr5_10"]


def test_analysis_rows_and_findings(spark, rules):
    rows = manifest_rows(spark, [("zr5", "2", "Tamarind Gut Lab", "no", "no")]).withColumn(
        "analysis_file", F.lit("yes"))
    files = listing(spark, ["zr5_1_R1.fastq.gz", "zr5_1_R2.fastq.gz", "zr5_3_R1.fastq.gz", "zr5_x_R1.fastq.gz"])
    selected = routing.select_projects(rows, rules)
    assert sorted(r.num for r in sheets.analysis_sheet(files, rows, selected).collect()) == [1, 3]
    assert [r.path.rsplit("/", 1)[1] for r in sheets.analysis_findings(files, rows, selected).collect()] == [
        "zr5_x_R1.fastq.gz"]


def test_control_sheet_order(spark):
    names = ["Extra10_PZREL001_R1.fastq.gz", "Extra10_PZREL001_R2.fastq.gz", "Extra2_PL001_R1.fastq.gz",
             "Extra2_PL001_R2.fastq.gz"]
    got = [r.unique_label for r in sheets.control_sheet(listing(spark, names)).orderBy("position").collect()]
    assert got == ["Extra2.PL001", "Extra10.PZREL001"]


def exports(spark, rows):
    return spark.createDataFrame(rows, "export_file string, folder string, dialect string, row_no long, "
                                       "sample_key string, label string")


def test_last_label_wins_and_exports_match_whole_tokens(spark):
    e = exports(spark, [("exported_csv_zr5_sample_information_r1.csv", "exports", "A", 2, "zr5_1", "a"),
                        ("exported_csv_zr5_sample_information_r1.csv", "exports", "A", 3, "zr5_1", "b"),
                        ("exported_csv_zr51_sample_information_r1.csv", "exports", "A", 2, "zr51_1", "c")])
    assert [r.label for r in sheets.latest_labels(e).filter("sample_key = 'zr5_1'").collect()] == ["b"]
    projects = spark.createDataFrame([("r1", "zr5"), ("r1", "zr52")], "run_id string, project_id string")
    got = {r.project_id: r.export_file for r in sheets.match_exports(projects, e).collect()}
    assert got == {"zr5": "exported_csv_zr5_sample_information_r1.csv", "zr52": None}


def test_id_map_cleaning(spark):
    e = exports(spark, [("exported_csv_zr5_r1.csv", "exports", "B", 2, "zr5_1", "AB.12 -STOOL"),
                        ("exported_csv_zr5_r1.csv", "exports", "B", 3, "zr5_2", "0"),
                        ("exported_csv_zr5_r1.csv", "exports", "B", 4, "zr5_3", "AB12")])
    got = {r.sample_key: (r.label, r.reject_reason) for r in sheets.clean_id_map(e).collect()}
    assert got == {"zr5_1": ("AB-12-STOOL", None), "zr5_3": ("AB12", "label")}


def test_relabelling_and_label_collisions(spark):
    ids = spark.createDataFrame([("r1", "zr5", "zr5_1", "AB-12-STOOL"), ("r1", "zr5", "zr5_2", "S-9-STOOL"),
                                 ("r1", "zr5", "zr5_3", "S-9-STOOL")],
                                "run_id string, project_id string, sample_key string, label string")
    files = spark.createDataFrame([("r1", "zr5", "zr5_1_Reseq1_R1.fastq.gz"), ("r1", "zr5", "zr5_2_R1.fastq.gz"),
                                   ("r1", "zr5", "zr5_4_R1.fastq.gz")], "run_id string, project_id string, name string")
    got = {r.name: (r.outcome, r.new_name, r.folder) for r in sheets.relabel_files(files, ids).collect()}
    assert got["zr5_1_Reseq1_R1.fastq.gz"] == ("renamed", "AB-12-STOOL_Reseq1_R1.fastq.gz", "AB-12-STOOL")
    assert got["zr5_2_R1.fastq.gz"][0] == "collision" and got["zr5_2_R1.fastq.gz"][1] is None
    assert got["zr5_4_R1.fastq.gz"] == ("not_found", None, None)


def sheet(spark, path, lines):
    return spark.createDataFrame([(path, i + 1, ln) for i, ln in enumerate(lines)],
                                 "sheet_path string, line_no long, line string")


def test_label_rules(spark):
    lines = sheet(spark, "/s/zr5_Rawdatalinks_240916.csv",
                  ["sample_id,customer_label,Read1 Download,Read2 Download", "zr5_1,S.1,u,u", "zr5_2,S_1-a,u,u",
                   "zr5_3, ,u,u", "zr5_4; S.1 ;u1;u2"])
    ordered = quality.check_labels(lines).orderBy("line_no", "occurrence").collect()
    found = [(r.line_no, r.rule, r.value) for r in ordered]
    assert found == [(3, "illegal_character", "_"), (3, "illegal_character", "-"), (4, "blank", "")]
    cells = [r.value for r in quality.parse_sheets(lines).filter("line_no = 5").orderBy("col_no").collect()]
    assert cells == ["zr5_4", "S.1", "u1", "u2"]


def test_header_order_and_quoting(spark):
    lines = sheet(spark, "/s/zr5_Rawdatalinks_240916.csv",
                  ["customer_label,sample_id,Read1 Download,Read2 Download\r", '"z""r",a,b,c,d\r'])
    h = quality.check_headers(lines).first()
    assert (h.exact, h.missing, h.extra) == (False, [], [])
    assert [r.value for r in quality.parse_sheets(lines).orderBy("col_no").collect()][0] == 'z"r'
    assert quality.surplus_cells(lines).count() == 1


def test_analysis_sheet_rules(spark):
    header = "#num,projectID,RunID,GroupID,SeqType,UniqueLabel,Subgroup1"
    lines = sheet(spark, "/s/zr5.csv", [header, "1,zr5,r,g,illumina.se,L9,", "2,zr5,r,g,illuminaXpe,L8,",
                                         "3,zr5,r,g,illumina.pe,L1,", "4,zr5,r,g,illumina.pe,L1,",
                                         "5,zr5,r,g,illumina.pe,L1,", "6,zr5,r,h,illumina.pe,L1,"])
    seq = [r.line_no for r in quality.check_analysis_rows(lines).filter("rule = 'seq_type'").collect()]
    assert seq == [2]
    dups = quality.duplicates_in_group(lines).filter("column = 'UniqueLabel'").collect()
    assert sorted((r.line_no, r.first_line) for r in dups) == [(5, 4), (6, 4)]
    names = spark.createDataFrame([(f"/s/{n}", 1, header) for n in ("zr5.csv", "zr5_ADD_UNIQUE_LABELS.csv", "lab.csv")],
                                  "sheet_path string, line_no long, line string")
    got = {r.sheet_path.rsplit("/", 1)[1]: r.name_char for r in quality.check_analysis_sheets(names).collect()}
    assert got == {"zr5.csv": None, "zr5_ADD_UNIQUE_LABELS.csv": "_", "lab.csv": "a"}


def test_export_diff_is_symmetric_and_null_safe(spark):
    e = exports(spark, [("x.csv", "exports", "A", 1, "a", None), ("x.csv", "working", "A", 1, "a", None),
                        ("x.csv", "working", "A", 2, "b", "c")])
    got = sorted((r.row_no, r.column, r.left_value, r.right_value) for r in sheets.diff_exports(e).collect())
    assert got == [(2, "label", None, "c"), (2, "sample_key", None, "b")]


def test_quarter_gib_rounds_to_even(spark):
    files = listing(spark, ["a.fastq.gz"], size=268435456)
    assert catalog.folder_sizes(files).first().gib == 0.2


def test_retention_counts_a_path_once(spark):
    old = T0 - timedelta(days=60)
    rows = [("/d/a.fastq.gz", "r1", "/d", "a.fastq.gz", 5, old), ("/d/a.fastq.gz", "r1", "/d", "a.fastq.gz", 5, old),
            ("/d/b.fastq.gz", "r1", "/d", "b.fastq.gz", 5, T0), ("/d/c.md5", "r1", "/d", "c.md5", 5, old)]
    files = spark.createDataFrame(rows, "path string, run_id string, folder string, name string, size_bytes long, "
                                        "modified_at timestamp")
    assert [r.path for r in catalog.retention_report(files, "2025-01-01T00:00:00Z", 28).collect()] == ["/d/a.fastq.gz"]


def pool(spark, events, contents):
    ev = spark.createDataFrame([(i + 1, T0 + timedelta(minutes=i), "general", "s_R1.fastq.gz", kind, "r1", path)
                                for i, (kind, path) in enumerate(events)],
                               "event_id long, event_time timestamp, pool string, name string, kind string, "
                               "run_id string, path string")
    pay = spark.createDataFrame(list(contents.items()), "path string, content binary")
    return ev, pay


def test_log_keeps_run_ids_as_text_and_replays_once(spark, scratch):
    from seqyard.sources.sinks import append_log, read_log
    batch = spark.createDataFrame([("007", "zr5_1_R1.fastq.gz", 1.5)], "run_id string, filename string, size double")
    append_log(batch, f"{scratch}/log", "b1")
    append_log(batch, f"{scratch}/log", "b1")
    back = read_log(spark, f"{scratch}/log", "filename string, size double, run_id string, batch_id string").collect()
    assert [(r.run_id, r.filename) for r in back] == [("007", "zr5_1_R1.fastq.gz")]


def test_per_sample_status_and_digest_order(spark, rules):
    rows = spark.createDataFrame(
        [("m1.csv", 2, "1", "zr1", "2", "WREN", "240101", "20240101_A_0001_A123456", "no", None, None, None, None,
          None, None, None, None),
         ("m2.csv", 2, "1", "zr1", "2", "WREN", "240201", "20240201_A_0002_A123456", "no", None, None, None, None,
          None, None, None, None),
         ("m2.csv", 3, "2", "zr2", "2", "WREN", "240201", "20240201_A_0002_A123456", "no", None, None, None, None,
          None, None, None, None)],
        ", ".join(f"{c} {'long' if c == 'row_no' else 'string'}" for c in MANIFEST_COLUMNS))
    sent = [("20240101_A_0001_A123456", "zr1_2", f"s3://b/zr1/{i}", True) for i in range(8)]
    sent += [("20240201_A_0002_A123456", "zr1_2", f"s3://b/zr1/x{i}", True) for i in range(7)]
    sent += [("20240201_A_0002_A123456", "zr2_2", f"s3://b/zr2/{i}", True) for i in range(8)]
    results = spark.createDataFrame([(r, k, d, d, ok, 1, None, T0, T0, 1) for r, k, d, ok in sent],
                                    "run_id string, task_key string, src string, dst string, ok boolean, "
                                    "attempts int, error string, started_at timestamp, finished_at timestamp, "
                                    "size_bytes long")
    status = delivery.per_sample_status(results, rows, rules)
    got = {(r.run_id[:8], r.project_id): r.status for r in status.collect()}
    assert got == {("20240101", "zr1"): "SUCCESS!", ("20240201", "zr1"): "INCOMPLETE?",
                   ("20240201", "zr2"): "SUCCESS!"}
    digest = delivery.run_digest(status).filter(F.col("run_id").startswith("20240201")).first()
    assert digest.projects == ["zr1", "zr2"]
    assert [(i.no, i.project_id) for i in digest.items] == [(1, "zr2"), (2, "zr1")]


def test_project_folder_led_by_another_project(spark):
    good = listing(spark, ["zr5_1_R1.fastq.gz", "zr5_2_R1.fastq.gz"], folder="/seq/r1/fastq/zr5")
    bad = listing(spark, ["zr6_1_R1.fastq.gz", "zr7_1_R1.fastq.gz"], folder="/seq/r1/fastq/zr7")
    got = [(r.folder_project, r.first_project) for r in catalog.misplaced_folders(good.unionByName(bad)).collect()]
    assert got == [("zr7", "zr6")]


def test_fetch_moves_split_the_url(spark):
    requests = spark.createDataFrame([("s3://b/fastq/zr5/", "x.gz"), ("s3://my_bucket/a b/", "y.gz")],
                                     "url_prefix string, name string")
    present = spark.createDataFrame([("s3://b/fastq/zr5/x.gz",)], "url string")
    got = {r.name: (r.bucket, r.key, r.target, r.present)
           for r in delivery.fetch_moves(requests, present, "/local").collect()}
    assert got == {"x.gz": ("b", "fastq/zr5/x.gz", "/local/x.gz", True),
                   "y.gz": ("my_bucket", "a b/y.gz", "/local/y.gz", False)}


def test_listing_overlapping_roots_and_a_full_prefix(spark, scratch):
    from seqyard.sources import objects
    os.makedirs(f"{scratch}/root/sub")
    # Made-up files: an empty one, a name starting with '_' and 1,001 objects under one prefix.
    open(f"{scratch}/root/sub/empty.fastq.gz", "wb").close()
    with open(f"{scratch}/root/_hidden.csv", "wb") as f:
        f.write(b"x")
    os.makedirs(f"{scratch}/many")
    for i in range(1001):
        with open(f"{scratch}/many/{i:04d}.gz", "wb") as f:
            f.write(b"y")
    listed = objects.scan_folders(spark, [f"{scratch}/root", f"{scratch}/root/sub"]).collect()
    assert sorted(r.name for r in listed) == ["_hidden.csv", "empty.fastq.gz"]
    prefixes = spark.createDataFrame([(f"{scratch}/many/",), (f"{scratch}/none/",)], "prefix string")
    counts = sorted(r.objects for r in objects.prefix_inventory(spark, prefixes).collect())
    assert counts == [0, 1001]


def test_notices_only_for_notified_classes(spark, rules):
    rows = manifest_rows(spark, [("zr5", "1", "Marram External", "no", "no"),
                                 ("zr6", "1", "Corvid Genomics", "no", "no")])
    notices = routing.project_notices(routing.plan_delivery(rows, rules, "secret")).collect()
    assert [(n.project_id, n.due) for n in notices] == [("zr5", "upload")]
    assert notices[0].url.startswith("https://seqarchive-demo.s3.eu-central-1.amazonaws.com/zr5/metadata/240916/")
    assert notices[0].subject == "240916_Upload completed_Marram External_zr5"


def test_label_check_and_release_of_three_sheets(spark):
    header = "sample_id,customer_label,Read1 Download,Read2 Download"
    lines = (sheet(spark, "/s/zr5_Rawdatalinks_240916.csv", [header, "zr5_1,x,u,u", "zr5_9,y,u,u"])
             .unionByName(sheet(spark, "/s/zr6_Rawdatalinks_240916.csv", [header, "zr6_1,A.1,u,u"]))
             .unionByName(sheet(spark, "/s/zr7_Rawdatalinks_240916.csv", [header, "zr7_1,B.2,u,u"])))
    e = exports(spark, [("exported_csv_zr5_r1.csv", "exports", "A", 2, "zr5_1", "y"),
                        ("exported_csv_zr7_r1.csv", "exports", "A", 2, "zr7_1", "B.2")])
    matched = spark.createDataFrame([("r1", "zr5", "exports", "exported_csv_zr5_r1.csv"),
                                     ("r1", "zr7", "exports", "exported_csv_zr7_r1.csv")],
                                    "run_id string, project_id string, folder string, export_file string")
    found = sorted((r.sheet_path.rsplit("/", 1)[1], r.line_no, r.rule, r.severity)
                   for r in quality.verify_labels(lines, matched, e).collect())
    assert found == [("zr5_Rawdatalinks_240916.csv", 2, "label_differs", "error"),
                     ("zr5_Rawdatalinks_240916.csv", 3, "not_in_export", "error"),
                     ("zr6_Rawdatalinks_240916.csv", None, "no_export", "note")]
    released = {r.sheet_path.rsplit("/", 1)[1]: (r.released, r.dst)
                for r in quality.release_sheets(lines, matched, e).collect()}
    assert released == {"zr5_Rawdatalinks_240916.csv": (False, None),
                        "zr6_Rawdatalinks_240916.csv": (True, "/s/zr6_rawdatalinks/zr6_Rawdatalinks_240916.csv"),
                        "zr7_Rawdatalinks_240916.csv": (True, "/s/zr7_rawdatalinks/zr7_Rawdatalinks_240916.csv")}
    summary = {r.kind: (r.good, r.bad) for r in quality.quality_summary(quality.release_sheets(lines, matched, e))
               .collect()}
    assert summary == {"links": (2, 1), "all": (2, 1)}


def test_samples_without_trailing_digits_sort_last(spark):
    ordered = catalog.order_samples(listing(spark, ["zr5_x_R1.fastq.gz", "zr5_3_R1.fastq.gz", "zr5_1_R1.fastq.gz"]))
    assert [(r.sample_id, r.sort_num) for r in ordered.orderBy("position").collect()] == [
        ("zr5_1", 1), ("zr5_3", 3), ("zr5_x", None)]


def test_a_repeated_project_is_reported_and_its_last_row_wins(spark):
    rows = manifest_rows(spark, [("zr5", "1", "Acme Labs", "no", "no"), ("zr5", "3", "Acme Labs", "yes", "no")])
    found = [(r.row_no, r.rule) for r in manifest.validate_manifest(rows).collect() if r.rule == "repeated_project"]
    assert found == [(3, "repeated_project")]
    last = manifest.manifest_projects(rows, ["n_samples", "rename"]).first()
    assert (last.n_samples, last.rename) == (3, True)

"""Lane merges and checksum forms on small made-up runs: outcomes, order of bytes, reruns, and files read from disk."""

import csv
import gzip
import hashlib
import os

import pandas as pd
import pytest

from seqyard.plans import file_jobs
from seqyard.sources import objects

RUN = "20250101_LH00001_0001_A123456789"
FOLDER = f"/seq/{RUN}/Analysis/1/Data/BCLConvert/fastq"


def lane_files(sample, lanes, contents):
    """(name, content) of both mates of one sample on several lanes; contents by mate and lane."""
    return [(f"{sample}_S1_L00{lane}_R{mate}_001.fastq.gz", contents(mate, lane)) for lane in lanes for mate in (1, 2)]


def reads(*parts):
    return gzip.compress("".join(f"@made_up_{p}\nACGT\n+\nIIII\n" for p in parts).encode(), mtime=0)


def write_tables(folder, files, missing=()):
    os.makedirs(folder, exist_ok=True)
    listing = [(f"{FOLDER}/{n}", RUN, FOLDER, n, len(c), pd.Timestamp("2025-01-01", tz="UTC")) for n, c in files]
    frame = pd.DataFrame(listing + listing[:2], columns=["path", "run_id", "folder", "name", "size_bytes", "modified_at"])
    frame.astype({"modified_at": "datetime64[us, UTC]"}).to_parquet(f"{folder}/fastq_listing.parquet", index=False)
    pd.DataFrame([(f"{FOLDER}/{n}", c) for n, c in files if n not in missing], columns=["path", "content"]).to_parquet(
        f"{folder}/file_contents.parquet", index=False)


def test_lanes_are_joined_in_order_once_and_others_say_why(spark, scratch):
    files = lane_files("zr1_1", [2, 1], lambda m, n: reads(m, n))
    files += lane_files("zr1_2", [1, 2], lambda m, n: reads(m))                    # both lanes hold the same bytes
    files += lane_files("zr1_3", [1, 2], lambda m, n: reads(m, n))[:3]             # the second mate lacks a lane
    files += lane_files("zr1_4", [1, 2], lambda m, n: reads(m, n) if n == 1 else b"")
    files += lane_files("zr1_5", [1, 2], lambda m, n: reads(m, n))
    files += lane_files("zr1_6", [1], lambda m, n: reads(m, n))                    # one lane only: nothing to join
    write_tables(f"{scratch}/tables", files, missing={"zr1_5_S1_L002_R2_001.fastq.gz"})
    found = {r.sample_id: r for r in file_jobs.merge_lanes(spark, f"{scratch}/tables", f"{scratch}/out").collect()}
    assert {s: r.outcome for s, r in found.items()} == {
        "zr1_1": "merged", "zr1_2": "identical", "zr1_3": "mates_differ", "zr1_4": "size_mismatch", "zr1_5": "missing"}
    expected = reads(1, 1) + reads(1, 2)
    merged = f"{scratch}/out/files/{RUN}{FOLDER}/zr1_1_R1.fastq.gz"
    with open(merged, "rb") as f:
        assert f.read() == expected and found["zr1_1"].read1_md5 == hashlib.md5(expected).hexdigest()
    assert os.listdir(os.path.dirname(merged)) and len([n for n in os.listdir(os.path.dirname(merged)) if not n.startswith(".")]) == 2
    written = os.stat(merged).st_mtime_ns
    again = file_jobs.merge_lanes(spark, f"{scratch}/tables", f"{scratch}/out").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found.values())) and os.stat(merged).st_mtime_ns == written


def stored_names(folder):
    return sorted(name for _, _, names in os.walk(f"{folder}/contents") for name in names if not name.startswith("."))


def test_lane_merges_store_only_the_files_they_join(spark, scratch):
    files = lane_files("zr1_1", [1, 2], lambda m, n: reads(m, n)) + lane_files("zr1_2", [1], lambda m, n: reads(m, n))
    write_tables(f"{scratch}/tables", files)
    file_jobs.merge_lanes(spark, f"{scratch}/tables", f"{scratch}/out")
    assert stored_names(f"{scratch}/out") == sorted(name for name, _ in files[:4])


def test_files_are_dealt_so_that_tasks_read_alike(spark):
    sizes = [1 << 40] + [1 << 30] * 40 + [None, 0] + list(range(1000))
    files = spark.createDataFrame([(f"f{i}", s) for i, s in enumerate(sizes)], "path string, size_bytes bigint")
    tasks = objects.dealt_by_bytes(files, "path").rdd.mapPartitions(lambda rows: [[r.size_bytes or 0 for r in rows]]).collect()
    assert sum(map(len, tasks)) == len(sizes) and len(tasks) == -(-sum(s or 0 for s in sizes) // objects.TASK_BYTES)
    others = sorted(sum(t) for t in tasks)[:-1]
    assert others[-1] - others[0] <= 1 << 30


@pytest.mark.parametrize("from_disk", [False, True])
def test_forms_have_labels_and_digests_in_sample_order(spark, scratch, from_disk):
    tables = f"{scratch}/tables"
    files = [(f"zr7_{n}_S1_L001_R{m}_001.fastq.gz", reads(n, m)) for n in (10, 2) for m in (1, 2)]
    files += [("zr7_3_S1_L001_R1_001.fastq.gz", reads(3)), ("zr7_notes.fastq.gz", b"x")]
    write_tables(tables, files)
    row = {"source_file": "m.csv", "row_no": 2, "num": "1", "project_id": "zr7", "n_samples": "2", "customer": "acme", "run_date": "250101",
           "sequencing_id": RUN, "renaming": "yes", "concat": "no", "bi": "no", "analysis_file": "no", "md5": "yes"}
    columns = ["metagenomics_bi", "metatranscriptomics_bi", "epigenetics_bi", "total_rna_bi"]
    pd.DataFrame([row | dict.fromkeys(columns)]).astype(dict.fromkeys(columns, "string")).to_parquet(f"{tables}/run_manifest.parquet", index=False)
    rules = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/route_rules.parquet")
    from pyspark.sql import functions as F
    rules.limit(1).withColumn("customer", F.lit("acme")).write.parquet(f"{tables}/route_rules.parquet")
    export = f"exported_csv_zr7_{RUN}.csv"
    spark.createDataFrame([(export, "exports", "A", 2, "zr7_2", "gut;1")], "export_file string, folder string, dialect string, row_no bigint, sample_key string, label string"
                          ).write.parquet(f"{tables}/label_exports.parquet")
    if from_disk:
        for name, content in files:
            os.makedirs(f"{scratch}/disk{FOLDER}", exist_ok=True)
            with open(f"{scratch}/disk{FOLDER}/{name}", "wb") as f:
                f.write(content)
    found = file_jobs.sample_information_forms(spark, tables, f"{scratch}/out", f"{scratch}/disk" if from_disk else None).orderBy("position").collect()
    assert [(r.sample_id, r.customer_label, r.read2_md5) for r in found] == [
        (f"zr7_{n}", label, hashlib.md5(reads(n, 2)).hexdigest()) for n, label in ((2, "gut;1"), (10, ""))]
    with open(f"{scratch}/out/sheets/{RUN}/zr7_SampleInformationForm_250101.csv", newline="") as f:
        rows = list(csv.reader(f))
    assert rows[0] == file_jobs.FORM_HEADER and [r[0] for r in rows[1:]] == ["zr7_2", "zr7_10"]
    findings = {(r["item"].rsplit("/", 1)[-1], r["rule"]) for r in spark.read.parquet(f"{scratch}/out/findings").collect()}
    assert findings == {("zr7_3", "mate_missing"), ("zr7_notes.fastq.gz", "file_name")}

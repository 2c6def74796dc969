"""Jobs with side effects: a second run over the same folder changes nothing, outputs land where promised."""

import hashlib
import os

import pandas as pd
import pytest
from seqyard.plans import sheet_jobs
from seqyard.streaming import pool


def test_pool_state_survives_restart(spark, sf01, scratch):
    first = sorted(map(tuple, pool.top_up_state(spark, sf01, scratch).collect()))
    second = sorted(map(tuple, pool.top_up_state(spark, sf01, scratch).collect()))
    assert first == second


def test_the_stream_enters_parked_and_used_files_into_the_ledger(spark, sf01, scratch):
    state = pool.top_up_state(spark, sf01, scratch).collect()
    kinds = {r.kind: r["count"] for r in spark.read.parquet(f"{scratch}/pool_ledger").groupBy("kind").count().collect()}
    assert kinds == {"parked": sum(r.parks for r in state), "consumed": sum(r.merged for r in state)}


def test_link_sheets_written_in_position_order(spark, sf01, scratch):
    rows = sheet_jobs.link_sheet(spark, sf01, scratch)
    one = rows.select("run_id", "sheet_name").distinct().first()
    path = f"{scratch}/sheets/{one.run_id}/{one.sheet_name}"
    with open(path, "rb") as f:
        text = f.read().decode("utf-8")
    lines = text.split("\r\n")
    assert lines[0] == "sample_id,customer_label,Read1 Download,Read2 Download"
    want = [r.sample_id for r in rows.filter((rows.run_id == one.run_id) & (rows.sheet_name == one.sheet_name))
            .orderBy("position").collect()]
    assert [ln.split(",")[0] for ln in lines[1:] if ln] == want


def test_copier_copies_bytes_and_reports_clashes(spark, scratch):
    import os as _os
    src_dir = f"{scratch}/src"
    _os.makedirs(src_dir)
    # Made-up payloads for the test: two plain files and one empty file.
    for name, data in (("a.fastq.gz", b"\x1f\x8b made up a"), ("b.fastq.gz", b"\x1f\x8b made up b"),
                       ("e.fastq.gz", b"")):
        with open(f"{src_dir}/{name}", "wb") as f:
            f.write(data)
    from seqyard.sources import objects
    moves = spark.createDataFrame([
        (f"{src_dir}/a.fastq.gz", f"{scratch}/dst/a.fastq.gz"),
        (f"{src_dir}/a.fastq.gz", f"{scratch}/dst/a.fastq.gz"),
        (f"{src_dir}/e.fastq.gz", f"{scratch}/dst/e.fastq.gz"),
        (f"{src_dir}/a.fastq.gz", f"{scratch}/dst/same.fastq.gz"),
        (f"{src_dir}/b.fastq.gz", f"{scratch}/dst/same.fastq.gz"),
        (f"{src_dir}/missing.fastq.gz", f"{scratch}/dst/missing.fastq.gz"),
    ], "src string, dst string")
    results = {(r.src.rsplit("/", 1)[1], r.dst.rsplit("/", 1)[1]): r
               for r in objects.copy_objects(moves, backoff_s=0).collect()}
    assert len(results) == 5
    assert results[("a.fastq.gz", "a.fastq.gz")].ok
    assert results[("e.fastq.gz", "e.fastq.gz")].ok and results[("e.fastq.gz", "e.fastq.gz")].size_bytes == 0
    assert not results[("a.fastq.gz", "same.fastq.gz")].ok and not results[("b.fastq.gz", "same.fastq.gz")].ok
    assert results[("missing.fastq.gz", "missing.fastq.gz")].attempts == 1
    with open(f"{scratch}/dst/a.fastq.gz", "rb") as f:
        assert f.read() == b"\x1f\x8b made up a"
    assert not _os.path.exists(f"{scratch}/dst/same.fastq.gz")


def test_streamed_digests_and_merges_match_hashlib(spark, scratch):
    from seqyard.sources import objects
    # Made-up payloads for the test, one larger than a read chunk.
    blobs = {"big.fastq.gz": os.urandom(objects.CHUNK + 12345), "small.fastq.gz": b"\x1f\x8b made up",
             "empty.fastq.gz": b""}
    for name, data in blobs.items():
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(data)
    paths = [(f"{scratch}/{n}",) for n in blobs] + [(f"{scratch}/absent.fastq.gz",)]
    files = spark.createDataFrame(paths, "path string")
    got = {r.path.rsplit("/", 1)[1]: r for r in objects.file_digests(files).collect()}
    for name, data in blobs.items():
        assert got[name].md5 == hashlib.md5(data).hexdigest() and got[name].size_bytes == len(data)
    assert got["absent.fastq.gz"].md5 is None and got["absent.fastq.gz"].error
    pairs = spark.createDataFrame([
        (f"{scratch}/big.fastq.gz", f"{scratch}/small.fastq.gz", f"{scratch}/out/merged.fastq.gz"),
        (f"{scratch}/small.fastq.gz", f"{scratch}/empty.fastq.gz", f"{scratch}/out/refused.fastq.gz"),
    ], "first string, second string, dst string")
    res = {r.dst.rsplit("/", 1)[1]: r for r in objects.merge_files(pairs).collect()}
    want = blobs["big.fastq.gz"] + blobs["small.fastq.gz"]
    assert res["merged.fastq.gz"].ok and res["merged.fastq.gz"].md5 == hashlib.md5(want).hexdigest()
    with open(f"{scratch}/out/merged.fastq.gz", "rb") as f:
        assert f.read() == want
    assert not res["refused.fastq.gz"].ok and res["refused.fastq.gz"].error == "Warning: Size mismatch"
    assert not os.path.exists(f"{scratch}/out/refused.fastq.gz")
    assert os.path.getsize(f"{scratch}/small.fastq.gz") == len(blobs["small.fastq.gz"])


def test_run_id_shape_rule():
    import re as _re
    from seqyard.operators.manifest import RUN_ID_SHAPE
    assert _re.match(RUN_ID_SHAPE, "20250428_LH00345_0000_A220000VQO")
    assert _re.match(RUN_ID_SHAPE, "20250428_LH00345_0000_B220000")
    # Made-up malformed run ids: side C, short counter, too long a flow-cell id.
    for bad in ("20250428_LH00345_0000_C220000VQO", "20250428_LH00345_000_A220000VQO", "20250428_X_0000_A123456789012"):
        assert not _re.match(RUN_ID_SHAPE, bad)


def test_prefix_inventory_lists_the_store(spark, scratch):
    from seqyard.sources import objects
    for rel, size in (("a/x.fastq.gz", 3), ("a/sub/y.fastq.gz", 5), ("a/_z.md5", 0), ("b/w.fastq.gz", 7)):
        os.makedirs(os.path.dirname(f"{scratch}/{rel}"), exist_ok=True)
        with open(f"{scratch}/{rel}", "wb") as f:
            f.write(b"x" * size)
    prefixes = spark.createDataFrame([(f"{scratch}/a/",), (f"{scratch}/b",), (f"{scratch}/none/",)], "prefix string")
    got = {r.prefix.rstrip("/").rsplit("/", 1)[1]: (r.objects, r.bytes)
           for r in objects.prefix_inventory(spark, prefixes).collect()}
    assert got == {"a": (3, 8), "b": (1, 7), "none": (0, 0)}


def test_pool_state_does_not_depend_on_batch_boundaries(spark, sf01, scratch):
    from seqyard.sources.tables import read_table
    events = pd.read_parquet(f"{sf01}/pool_events.parquet").sort_values("event_id")
    parts = f"{scratch}/events"
    os.makedirs(parts)
    # Five slices in delivery order, streamed one file per micro-batch.
    step = len(events) // 5 + 1
    for i in range(0, len(events), step):
        events.iloc[i:i + step].to_parquet(f"{parts}/part-{i:08d}.parquet", index=False)
    pool.run_pool_state(spark, parts, read_table(spark, sf01, "payloads"), f"{scratch}/sliced", max_files_per_trigger=1)
    sliced = sorted(map(tuple, pool.pool_state(spark, f"{scratch}/sliced").collect()))
    whole = sorted(map(tuple, pool.top_up_state(spark, sf01, f"{scratch}/whole").collect()))
    assert sliced == whole and len(whole) > 0

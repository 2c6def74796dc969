"""Listing large roots, copies that resume, and destinations without objects; all files are made up."""

import os

from seqyard.operators import delivery, sheets
from seqyard.sources import objects


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_a_large_root_is_handed_on_until_all_is_listed(spark, scratch):
    expected = {f"{scratch}/root/{a}/{b}/{c}/_{a}{b}{c}" for a in range(4) for b in range(3) for c in range(3)} | {f"{scratch}/root/top"}
    for path in expected:
        write(path, "x")
    os.makedirs(f"{scratch}/root/empty/below")
    for share in (1, 7, 20_000):
        found = objects.list_roots(spark, [f"{scratch}/root", f"{scratch}/root/1", f"{scratch}/none"], share).collect()
        assert {r.path for r in found if r.root.endswith("root")} == expected
        assert len(found) == len(expected) + 9 and all(r.size_bytes == 1 and r.modified_at for r in found)


def test_copies_on_record_are_skipped_until_a_file_changes(spark, scratch):
    for name in ("a", "b", "c"):
        write(f"{scratch}/src/{name}", name)
    moves = spark.createDataFrame([(f"{scratch}/src/{n}", f"{scratch}/dst/{n}") for n in "abcd"], "src string, dst string")

    def attempts():
        found = objects.copy_objects(moves, backoff_s=0, record=f"{scratch}/record").collect()
        return {r.src[-1]: (r.ok, r.attempts) for r in found}

    assert attempts() == {"a": (True, 1), "b": (True, 1), "c": (True, 1), "d": (False, 1)}
    known = spark.read.parquet(f"{scratch}/record").count()
    # Same size and time but other bytes: a skipped copy shows that neither file was read.
    time = os.stat(f"{scratch}/src/a").st_mtime_ns
    write(f"{scratch}/src/a", "A")
    os.utime(f"{scratch}/src/a", ns=(time, time))
    write(f"{scratch}/src/b", "B")
    write(f"{scratch}/dst/c", "damaged")
    write(f"{scratch}/src/d", "d")
    assert attempts() == {"a": (True, 0), "b": (True, 1), "c": (True, 1), "d": (True, 1)}
    assert "".join(open(f"{scratch}/dst/{n}").read() for n in "abcd") == "aBcd"
    assert known == 3 and set(attempts().values()) == {(True, 0)} and spark.read.parquet(f"{scratch}/record").count() == 6


def test_a_destination_without_a_good_copy_has_no_objects(spark):
    results = spark.createDataFrame([("s3://b/p/x", True, 5), ("s3://b/p/x", False, 5), ("s3://b/p/y", True, 2), ("s3://b/q/x", False, 9)],
                                    "dst string, ok boolean, size_bytes bigint")
    found = {(r.prefix, r.bucket, r.objects, r.bytes) for r in delivery.destination_inventory(results).collect()}
    assert found == {("s3://b/p/", "b", 2, 7), ("s3://b/q/", "b", 0, 0)}


def test_the_longest_known_label_at_the_start_of_a_name_counts(spark):
    files = spark.createDataFrame([("r", "p", n) for n in ("gut-1_R1.gz", "gut-12_R1.gz", "gut", "zr1_1_R1.gz", "g")], "run_id string, project_id string, name string")
    ids = spark.createDataFrame([("r", "p", "zr1_1", "gut-1"), ("r", "p", "zr1_2", "gut-12"), ("r", "q", "zr2_1", "g")],
                                "run_id string, project_id string, sample_key string, label string")
    found = {r["name"]: (r.outcome, r.new_name, r.folder) for r in sheets.relabel_files(files, ids).collect()}
    assert found == {"gut-1_R1.gz": ("already_renamed", "gut-1_R1.gz", "gut-1"), "gut-12_R1.gz": ("already_renamed", "gut-12_R1.gz", "gut-12"),
                     "gut": ("not_found", None, None), "g": ("not_found", None, None), "zr1_1_R1.gz": ("renamed", "gut-1_R1.gz", "gut-1")}

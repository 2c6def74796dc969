"""Returned sheets, manifests and stores as they really come.  All rows are made up for these tests."""

import os

import pytest
from pyspark.sql import functions as F

from seqyard.operators import manifest, quality, routing
from seqyard.sources import objects


def test_csv_cells_keep_empty_and_quoted_ones(spark):
    lines = [',a,b', '"ab"c,d', 'a,,', '"x,""y""",z', '']
    frame = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    cells = [r[0] for r in frame.orderBy("i").select(quality.csv_cells(F.col("line"))).collect()]
    assert cells == [["", "a", "b"], ["abc", "d"], ["a", "", ""], ['x,"y"', "z"], [""]]


def test_a_sheet_without_a_column_does_not_stop_the_others(spark):
    lines = [("zr1.csv", 1, "projectID,RunID,SeqType,UniqueLabel"), ("zr1.csv", 2, "zr1,r,illumina.pe,L1"),
             ("zr2.csv", 1, "#num,projectID,RunID,GroupID,SeqType,UniqueLabel,Subgroup1"),
             ("zr2.csv", 2, "1,zr2,r,g,illumina.pe,L1,s"), ("zr2.csv", 3, "1,zr2,r,g,illumina.pe,L2,s")]
    frame = spark.createDataFrame(lines, "sheet_path string, line_no long, line string")
    found = quality.duplicates_in_group(frame).collect()
    assert [(r.sheet_path, r.line_no, r.column) for r in found] == [("zr2.csv", 3, "#num")]
    keys = {(r.sheet_path, r.line_no): r.key for r in quality.sheet_keys(frame).collect()}
    assert keys["zr1.csv", 2] is None and keys["zr2.csv", 2] == "zr2_1"


def test_line_ends_are_no_manifest_characters_and_missing_dates_spare_other_templates(spark):
    frame = spark.createDataFrame([("no\r", "a/{run_id}", None), ("no", "a/{run_date}", None)], "cell string, template string, day string")
    filled = routing.fill_template(F.col("template"), F.lit("r1"), F.lit("p"), F.col("day"), F.lit("t"))
    rows = frame.select(F.col("cell").rlike(manifest.CELL_CHARS).alias("ok"), filled.alias("path")).collect()
    assert [(r.ok, r.path) for r in rows] == [(False, "a/r1"), (True, None)]


def test_changed_content_of_equal_size_is_copied_again(scratch):
    source, target = f"{scratch}/a.gz", f"{scratch}/out/a.gz"
    for content, attempts in ((b"one", 1), (b"one", 0), (b"two", 1)):
        with open(source, "wb") as f:
            f.write(content)
        assert objects.copy_one(source, target, backoff_s=0)[:2] == (True, attempts)
        with open(target, "rb") as f:
            assert f.read() == content
    assert os.listdir(f"{scratch}/out") == ["a.gz"]


def test_file_names_do_not_decide_about_retries():
    path = "/seq/zr403_1_R1.fastq.gz"
    assert not objects._permanent(OSError(f"timeout on {path}"), path)
    assert objects._permanent(OSError(f"HTTP status 403 on {path}"), path)


def test_an_unreadable_root_is_not_empty(spark, scratch):
    with open(f"{scratch}/file", "w") as f:
        f.write("not a folder")
    assert objects.list_roots(spark, [f"{scratch}/none"]).count() == 0
    with pytest.raises(Exception, match="(?i)directory"):
        objects.list_roots(spark, [f"{scratch}/file"]).count()

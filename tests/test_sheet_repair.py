"""Repair of returned sheets against the csv module, very long cells, clashing releases and notices."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from seqyard.operators import quality
from seqyard.plans import sheet_jobs
from seqyard.sources.tables import Tables

SHEET = "sheet_path string, line_no bigint, line string"


def lower(name):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in name.strip())


def repaired(lines):
    """The rules again, with Python's csv module."""
    sheets = {}
    for path, number, line in lines:
        line = line.removesuffix("\r").replace(";", ",")
        if number == 1:
            line = line.removeprefix("﻿")
        sheets.setdefault(path, {})[number] = next(csv.reader([line]), [])
    out = []
    for path, rows in sheets.items():
        link = "_Rawdatalinks_" in path.rsplit("/", 1)[-1]
        expected, header = quality.LINK_HEADER if link else quality.ANALYSIS_HEADER, [lower(h) for h in rows.get(1, [])]
        if any(header.count(lower(e)) != 1 for e in expected):
            continue
        for number, cells in rows.items():
            if cells or number == 1:
                own = [cells[header.index(lower(e))] if header.index(lower(e)) < len(cells) else "" for e in expected]
                own = expected if number == 1 else [c.strip() for c in own] if link else own
                line = io.StringIO()
                csv.writer(line, lineterminator="").writerow(own)
                out.append((path, number, line.getvalue()))
    return sorted(out)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_repaired_sheets_equal_the_csv_module(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    lines = [tuple(r) for r in Tables(spark, tables).sheet_lines.select("sheet_path", "line_no", "line").collect()]
    found = sorted(map(tuple, sheet_jobs.repair_sheets(spark, tables, scratch).collect()))
    assert found == repaired(lines) and len(found) > 0


def test_moved_and_recased_columns_are_put_back_and_a_second_repair_changes_nothing(spark):
    lines = [("/s/a_Rawdatalinks_1.csv", 1, "﻿Note; SAMPLE_ID ;Read2 download;read1 Download;Customer_Label\r"),
             ("/s/a_Rawdatalinks_1.csv", 2, 'x;zr1_1;"u;2";u1;"say ""hi"""\r'), ("/s/a_Rawdatalinks_1.csv", 3, "\r"), ("/s/a_Rawdatalinks_1.csv", 4, "x;zr1_2"),
             ("/s/b_Rawdatalinks_1.csv", 1, "sample_id,SAMPLE_ID,customer_label,Read1 Download"), ("/s/c.csv", 2, "no header")]
    frame = spark.createDataFrame(lines, SHEET)
    once = quality.repair_sheets(frame)
    assert [r.line for r in once.orderBy("line_no").collect()] == [",".join(quality.LINK_HEADER), 'zr1_1,"say ""hi""",u1,"u,2"', "zr1_2,,,"]
    assert sorted(map(tuple, quality.repair_sheets(once).collect())) == sorted(map(tuple, once.collect()))
    assert {tuple(r) for r in quality.column_findings(frame).collect()} == {
        ("/s/b_Rawdatalinks_1.csv", "sample_id", "repeated"), ("/s/b_Rawdatalinks_1.csv", "Read2 Download", "missing")}


def test_very_long_quoted_cells_are_parsed(spark):
    long = "a" * 100_000 + '""' * 50_000
    frame = spark.createDataFrame([(1, f'"{long}",b'), (2, '"open,b'), (3, '"a""",b'), (4, '"a"x,""')], "n int, line string")
    cells = [r.c for r in frame.select("n", quality.csv_cells(F.col("line")).alias("c")).orderBy("n").collect()]
    assert cells == [["a" * 100_000 + '"' * 50_000, "b"], ["open,b"], ['a"', "b"], ["ax", ""]]


def test_two_sheets_with_one_destination_are_reported_and_not_mixed(spark, scratch):
    lines = spark.createDataFrame([("/s/x.csv", 1, "x"), ("/s/x_1.csv", 1, "y"), ("/s/z.csv", 1, "z")], SHEET)
    decided = spark.createDataFrame([("/s/x.csv", True, "/s/x.csv"), ("/s/x_1.csv", True, "/s/x.csv"), ("/s/z.csv", True, "/s/z.csv")],
                                    "sheet_path string, released boolean, dst string")
    assert [r.path.rsplit("/", 1)[1] for r in sheet_jobs.copy_released(lines, decided, scratch).collect()] == ["z.csv"]
    assert spark.read.parquet(f"{scratch}/_clashes").count() == 2

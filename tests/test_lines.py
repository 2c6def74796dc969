"""Reading sheet files into numbered lines, and sheets written then read back."""

import csv
import io
import os

from seqyard.operators import quality
from seqyard.plans import sheet_jobs
from seqyard.sources.lines import read_lines


def test_lines_keep_marks_and_order(spark, scratch):
    folder = f"{scratch}/returned sheets"
    os.makedirs(folder)
    # Made-up returned sheets: a byte-order mark with CRLF ends, a semicolon sheet, an empty file.
    files = {
        "zr1_Rawdatalinks_250101.csv": ("﻿sample_id,customer_label,Read1 Download,Read2 Download\r\n"
                                        "zr1_1,A.1,u1,u2\r\n"),
        "zr2.csv": ("#num;projectID;RunID;GroupID;SeqType;UniqueLabel;Subgroup1\n"
                    "1;zr2;r;g;illumina.pe;x;\n2;zr2;r;g;illumina.pe;y;"),
        "zr3.csv": "",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = sorted((r.sheet_path, r.line_no, r.line) for r in read_lines(spark, folder).collect())
    want = []
    for name, text in files.items():
        body = text[:-1] if text.endswith("\n") else text
        want += [(f"{folder}/{name}", i + 1, ln) for i, ln in enumerate(body.split("\n"))]
    assert got == sorted(want)
    headers = {r.sheet_path.rsplit("/", 1)[1]: r for r in quality.check_headers(read_lines(spark, folder)).collect()}
    assert headers["zr1_Rawdatalinks_250101.csv"].bom and headers["zr1_Rawdatalinks_250101.csv"].exact
    assert not headers["zr2.csv"].delimiter_ok and headers["zr2.csv"].exact
    assert not headers["zr3.csv"].exact


def test_written_sheets_read_back_to_the_same_cells(spark, sf01, scratch):
    written = sheet_jobs.write_sheets_job(spark, sf01, f"{scratch}/out").collect()
    lines = read_lines(spark, f"{scratch}/out")
    cells = quality.parse_sheets(lines)
    back = {}
    for c in cells.collect():
        back.setdefault((c.sheet_path, c.line_no), {})[c.col_no] = c.value
    for w in written:
        with open(w.path, encoding="utf-8", newline="") as f:
            rows = list(csv.reader(io.StringIO(f.read(), newline="")))
        for i, row in enumerate(rows[1:], start=2):
            assert [back[(w.path, i)][k] for k in sorted(back[(w.path, i)])] == row

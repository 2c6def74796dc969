"""Returned-sheet parsing and rules against a plain-Python restatement built on the csv module."""

import csv
import re
from collections import defaultdict

import pandas as pd
import pytest

from seqyard.plans import sheet_jobs

from .compare import rows_of_spark

LINK_MARK = "_Rawdatalinks_"
BOM = "﻿"


def _cells(line: str) -> list[str]:
    line = line[:-1] if line.endswith("\r") else line
    line = line.replace(";", ",")
    if line == "":
        return []
    return next(csv.reader([line]))


def parsed(tables_dir: str):
    lines = pd.read_parquet(f"{tables_dir}/sheet_lines.parquet")
    headers, body = {}, []
    for r in lines.itertuples(index=False):
        if r.line_no == 1:
            h = r.line[:-1] if r.line.endswith("\r") else r.line
            headers[r.sheet_path] = _cells(h.replace(BOM, "", 1) if h.startswith(BOM) else h)
    for r in lines.itertuples(index=False):
        if r.line_no == 1:
            continue
        cells = _cells(r.line)
        if LINK_MARK in r.sheet_path.rsplit("/", 1)[-1]:
            cells = [c.strip() for c in cells]
        body.append((r.sheet_path, r.line_no, cells, headers.get(r.sheet_path, [])))
    return headers, body


def expected_parse(tables_dir):
    _, body = parsed(tables_dir)
    out = []
    for path, no, cells, header in body:
        for i, v in enumerate(cells):
            out.append((path, no, i + 1, header[i] if i < len(header) else None, v))
    return sorted(out, key=repr)


def expected_labels(tables_dir):
    _, body = parsed(tables_dir)
    out = []
    for path, no, cells, header in body:
        col = "customer_label" if LINK_MARK in path.rsplit("/", 1)[-1] else "UniqueLabel"
        if col not in header:
            continue
        i = header.index(col)
        v = cells[i] if i < len(cells) else None
        if v is None or v.strip() == "":
            out.append((path, no, col, 1, "blank", v))
            continue
        for k, ch in enumerate(re.findall(r"[^A-Za-z0-9.]", v)):
            out.append((path, no, col, k + 1, "illegal_character", ch))
    return sorted(out, key=repr)


def expected_analysis_rows(tables_dir):
    _, body = parsed(tables_dir)
    out = []
    for path, no, cells, header in body:
        if LINK_MARK in path.rsplit("/", 1)[-1]:
            continue
        for i, v in enumerate(cells):
            if i >= len(header):
                continue
            col = header[i]
            if col == "SeqType" and not re.search(r"illumina.pe", v):
                out.append((path, no, col, "seq_type", v))
            if re.search(r"[^A-Za-z0-9.]", v.strip()):
                out.append((path, no, col, "characters", v))
    return sorted(out, key=repr)


def expected_analysis_sheets(tables_dir):
    headers, body = parsed(tables_dir)
    pids, extra = defaultdict(set), defaultdict(bool)
    for path, no, cells, header in body:
        if "projectID" in header:
            i = header.index("projectID")
            if i < len(cells):
                pids[path].add(cells[i])
                extra[path] |= "extra" in cells[i].lower()
    out = []
    for path, header in headers.items():
        name = path.rsplit("/", 1)[-1]
        if LINK_MARK in name:
            continue
        bad = next((c for c in name if c in "_?!#ab "), None)
        n = len(pids[path])
        ok = bad is None and len(header) >= 5 and (n <= 1 or extra[path])
        out.append((path, bad, len(header), n, ok))
    return sorted(out, key=repr)


def expected_duplicates(tables_dir):
    _, body = parsed(tables_dir)
    out = []
    for column in ("#num", "UniqueLabel"):
        first = {}
        for path, no, cells, header in sorted((b for b in body if LINK_MARK not in b[0].rsplit("/", 1)[-1]),
                                             key=lambda b: (b[0], b[1])):
            def cell(c):
                return cells[header.index(c)] if c in header and header.index(c) < len(cells) else None
            v = cell(column)
            if v is None or v == "":
                continue
            key = (path, cell("GroupID"), cell("SeqType"), v)
            if key in first:
                out.append((path, no, column, v, first[key]))
            else:
                first[key] = no
    return sorted(out, key=repr)


CASES = {
    "parse_sheets": (sheet_jobs.parse_sheets, expected_parse),
    "check_labels": (sheet_jobs.check_labels, expected_labels),
    "check_analysis_rows": (sheet_jobs.check_analysis_rows, expected_analysis_rows),
    "check_analysis_sheets": (sheet_jobs.check_analysis_sheets, expected_analysis_sheets),
    "duplicates_in_group": (sheet_jobs.duplicates_in_group, expected_duplicates),
}




def _chosen_exports(tables_dir):
    """Per project: the export chosen for it in any run, and the last label of every key of that export."""
    from seqyard.plans import sql_statements

    from .compare import duck
    con = duck(tables_dir)
    matched = con.sql(sql_statements.statement("match_exports")).fetchall()
    best = {}
    for run_id, project, folder, export_file, _ in matched:
        if export_file is None:
            continue
        rank = (0 if folder == "exports" else 1, export_file, run_id)
        if project not in best or rank < best[project][0]:
            best[project] = (rank, folder, export_file)
    labels = defaultdict(dict)
    for folder, export_file, key, label in con.sql(
            "SELECT folder, export_file, sample_key, arg_max_null(label, row_no) FROM label_exports "
            "WHERE sample_key IS NOT NULL GROUP BY ALL").fetchall():
        labels[(folder, export_file)][key] = label
    return {p: labels[(f, e)] for p, (_, f, e) in best.items()}


def expected_verify(tables_dir):
    _, body = parsed(tables_dir)
    exports = _chosen_exports(tables_dir)
    out, no_export = [], set()
    for path, no, cells, header in body:
        name = path.rsplit("/", 1)[-1]
        project = re.match(r"^([^_.]*)", name).group(1)
        if project.startswith("Extra"):
            continue

        def cell(c):
            return cells[header.index(c)] if c in header and header.index(c) < len(cells) else None
        if LINK_MARK in name:
            key, label = cell("sample_id"), cell("customer_label")
        else:
            pid, num = cell("projectID"), cell("#num")
            key, label = (None if pid is None or num is None else f"{pid}_{num}"), cell("UniqueLabel")
        if project not in exports:
            no_export.add(path)
            continue
        known = exports[project]
        if key is None or key not in known:
            out.append((path, no, "not_in_export", "error"))
        elif (label or "") != (known[key] or ""):
            out.append((path, no, "label_differs", "error"))
    out += [(p, None, "no_export", "note") for p in no_export]
    return sorted(out, key=repr)


def expected_release(tables_dir):
    _, body = parsed(tables_dir)
    errors = defaultdict(int)
    raw = pd.read_parquet(f"{tables_dir}/sheet_lines.parquet")
    for r in raw[raw["line_no"] == 1].itertuples(index=False):
        h = r.line[:-1] if r.line.endswith("\r") else r.line
        names = (h[1:] if h.startswith(BOM) else h).replace(";", ",").split(",")
        expected = (["sample_id", "customer_label", "Read1 Download", "Read2 Download"]
                    if LINK_MARK in r.sheet_path.rsplit("/", 1)[-1]
                    else ["#num", "projectID", "RunID", "GroupID", "SeqType", "UniqueLabel", "Subgroup1"])
        errors[r.sheet_path] += names != expected
    for path, _, cells, header in body:
        errors[path] += len(cells) > len(header)
    for f in expected_labels(tables_dir) + expected_analysis_rows(tables_dir):
        errors[f[0]] += 1
    for path, _, _, _, ok in expected_analysis_sheets(tables_dir):
        errors[path] += not ok
    for f in expected_verify(tables_dir):
        errors[f[0]] += f[3] == "error"
    for p in raw["sheet_path"].unique():
        errors[p] += 0
    out = []
    for path, n in errors.items():
        folder, name = path.rsplit("/", 1)
        project = re.match(r"^([^_.]*)", name).group(1)
        dst = (f"{folder}/{project}_rawdatalinks/{name}" if LINK_MARK in name else f"{folder}/{project}.csv")
        out.append((path, n == 0, n, dst if n == 0 else None))
    return sorted(out, key=repr)


CASES["verify_labels"] = (sheet_jobs.verify_labels, expected_verify)
CASES["release_sheets"] = (sheet_jobs.release_sheets, expected_release)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_sheet_job_equals_python(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    job, expected = CASES[name]
    df = job(spark, tables_dir)
    got = rows_of_spark(df, df.columns)
    want = expected(tables_dir)
    assert len(got) == len(want)
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:3]

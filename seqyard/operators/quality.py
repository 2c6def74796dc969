"""Checks on sample sheets returned by people: parsing, rules, export comparison, release.

Sheets arrive as lines (sheet_path, line_no, line).  Cells are split with a
native CSV field pattern (double-quote quoting, doubled quotes as a literal
quote) so the work stays in the JVM and partitions by sheet.  Every finding
is a row; a sheet is released only when it has no error finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import base_name, parent, strip
from .sheets import latest_labels, sheet_project

# Link sheets carry this mark in their file name; the expected headers of link and analysis sheets.
LINK_MARK = "_Rawdatalinks_"
LINK_HEADER = ["sample_id", "customer_label", "Read1 Download", "Read2 Download"]
ANALYSIS_HEADER = ["#num", "projectID", "RunID", "GroupID", "SeqType", "UniqueLabel", "Subgroup1"]
# One CSV field after a comma: quoted (with "" inside, perhaps text behind the quotes; a quote left open runs to the
# end) or bare.  The possessive parts are matched in a loop, so a field may have any length.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*|\z)|[^,]*)'
QUOTED_FIELD = r'(?s)^"([^"]*+(?:""[^"]*+)*+)(?:"(.*))?$'
# A label character other than a letter, digit or dot; the sequencing type a line must contain.
LABEL_ILLEGAL = r"[^A-Za-z0-9.]"
SEQ_TYPE_RULE = r"illumina.pe"
# Characters a returned analysis sheet's file name must not contain.
NAME_FORBIDDEN = r"[_?!#ab ]"
MIN_ANALYSIS_COLUMNS = 5
# Byte-order mark as it appears at the start of a decoded line.
BOM = "﻿"


def is_link(sheet_path: Column | str) -> Column:
    c = F.col(sheet_path) if isinstance(sheet_path, str) else sheet_path
    return base_name(c).contains(LINK_MARK)


def kind(sheet_path: Column | str) -> Column:
    return F.when(is_link(sheet_path), F.lit("links")).otherwise(F.lit("analysis"))


def _clean_line(line: Column) -> Column:
    return F.translate(F.regexp_replace(line, r"\r$", ""), ";", ",")


def csv_cells(line: Column) -> Column:
    """Array of the cells of one CSV record (quotes removed, doubled quotes undone)."""
    # With a comma before the line every field begins alike, also an empty first one.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)

    def unquote(c: Column) -> Column:
        inner = F.replace(F.regexp_extract(c, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
        return F.when(c.rlike(QUOTED_FIELD), F.concat(inner, F.regexp_extract(c, QUOTED_FIELD, 2))).otherwise(c)

    return F.transform(raw, unquote)


def headers(lines: DataFrame) -> DataFrame:
    """Parsed header of each sheet (line 1, carriage return and byte-order mark removed)."""
    first = lines.filter(F.col("line_no") == 1)
    h = F.regexp_replace(_clean_line(F.col("line")), "^" + BOM, "")
    return first.select("sheet_path", csv_cells(h).alias("header"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their cell array and the sheet header (empty lines dropped).

    Lines are hash-partitioned by sheet before the cell pattern runs, so the
    parsing spreads over tasks even when the lines arrive in a few large
    files, and every later per-sheet step finds a sheet's lines together.
    """
    body = (lines.filter(F.col("line_no") > 1)
            .repartition("sheet_path")
            .withColumn("_l", _clean_line(F.col("line")))
            .filter(F.col("_l") != ""))
    cells = csv_cells(F.col("_l"))
    cells = F.when(is_link("sheet_path"), F.transform(cells, lambda c: strip(c))).otherwise(cells)
    return (body.select("sheet_path", "line_no", cells.alias("cells"))
            .join(headers(lines), "sheet_path", "left"))


def parse_sheets(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per cell: (sheet_path, line_no, col_no, column, value).

    ``parsed`` (the output of ``parsed_lines``) may be passed by a job that
    runs several checks, so the lines are parsed once.
    """
    exploded = (parsed if parsed is not None else parsed_lines(lines)).select("sheet_path", "line_no", "header",
                                          F.posexplode("cells").alias("_pos", "value"))
    return exploded.select("sheet_path", "line_no", (F.col("_pos") + 1).cast("int").alias("col_no"),
                           F.try_element_at("header", F.col("_pos") + 1).alias("column"), "value")


def surplus_cells(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Lines with more cells than the header."""
    p = parsed if parsed is not None else parsed_lines(lines)
    return p.filter(F.size("cells") > F.coalesce(F.size("header"), F.lit(0))).select(
        "sheet_path", "line_no", F.size("cells").alias("cells"), F.size("header").alias("header_cells"))


def check_headers(lines: DataFrame) -> DataFrame:
    """Header against the expected one: exact order, missing, extra, byte-order mark, delimiter."""
    first = lines.filter(F.col("line_no") == 1).withColumn("_h", F.regexp_replace("line", r"\r$", ""))
    names = F.split(F.translate(F.regexp_replace("_h", "^" + BOM, ""), ";", ","), ",")
    expected = F.when(is_link("sheet_path"), F.array(*[F.lit(x) for x in LINK_HEADER])) \
        .otherwise(F.array(*[F.lit(x) for x in ANALYSIS_HEADER]))
    return first.select(
        "sheet_path", names.alias("_names"), expected.alias("_expected"),
        F.col("_h").startswith(BOM).alias("bom"),
        (F.col("_h").contains(",") & ~F.col("_h").contains(";")).alias("delimiter_ok"),
    ).select(
        "sheet_path", (F.col("_names") == F.col("_expected")).alias("exact"),
        F.array_sort(F.array_except("_expected", "_names")).alias("missing"),
        F.array_sort(F.array_except("_names", "_expected")).alias("extra"),
        "bom", "delimiter_ok")


def matched_columns(lines: DataFrame) -> DataFrame:
    """For every sheet and expected column, the places of the header names that stand for it.

    Names are compared without outer white space and in any ASCII case.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def plain(c: Column) -> Column:
        return F.translate(strip(c), upper, upper.lower())

    def places(name: str) -> Column:
        at = F.transform("header", lambda c, i: F.when(plain(c) == name.translate(str.maketrans(upper, upper.lower())), i + 1))
        return F.struct(F.lit(name).alias("column"), F.array_compact(at).alias("at"))

    expected = F.when(is_link("sheet_path"), F.array(*map(places, LINK_HEADER))).otherwise(F.array(*map(places, ANALYSIS_HEADER)))
    return headers(lines).select("sheet_path", expected.alias("columns"))


def column_findings(lines: DataFrame) -> DataFrame:
    """Expected columns that a sheet lacks or names more than once."""
    found = matched_columns(lines).select("sheet_path", F.inline("columns")).filter(F.size("at") != 1)
    return found.select("sheet_path", "column", F.when(F.size("at") == 0, F.lit("missing")).otherwise(F.lit("repeated")).alias("rule"))


def csv_record(cells: Column) -> Column:
    """Cells as one CSV record, quoted only where a comma, a quote or a line break asks for it."""
    quote = F.lit('"')
    return F.array_join(F.transform(cells, lambda c: F.when(
        c.rlike('[,"\\r\\n]'), F.concat(quote, F.replace(c, quote, F.lit('""')), quote)).otherwise(c)), ",")


def repair_sheets(lines: DataFrame) -> DataFrame:
    """Sheets whose columns were reordered, recased or added to, in standard form.

    A sheet is repaired when exactly one of its columns stands for each expected one; others give no row.
    """
    good = matched_columns(lines).filter(F.forall("columns", lambda c: F.size(c["at"]) == 1))
    first = good.select("sheet_path", F.lit(1).cast("bigint").alias("line_no"), csv_record(F.col("columns.column")).alias("line"))
    body = parsed_lines(lines).join(good, "sheet_path").select("sheet_path", "line_no", csv_record(
        F.transform("columns", lambda c: F.coalesce(F.try_element_at("cells", c["at"][0]), F.lit("")))).alias("line"))
    return first.unionByName(body)


def column_values(p: DataFrame, column: str) -> DataFrame:
    """Value of one named column on every parsed data line; null when the line lacks it."""
    idx = F.array_position("header", column)
    return p.filter(idx > 0).select("sheet_path", "line_no",
                                    F.try_element_at("cells", idx.cast("int")).alias("value"))


def check_labels(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Blank labels and one finding per illegal character of a label."""
    p = parsed if parsed is not None else parsed_lines(lines)
    links = column_values(p.filter(is_link("sheet_path")), "customer_label") \
        .withColumn("column", F.lit("customer_label"))
    analysis = column_values(p.filter(~is_link("sheet_path")), "UniqueLabel") \
        .withColumn("column", F.lit("UniqueLabel"))
    cells = links.unionByName(analysis)
    blank = F.col("value").isNull() | (strip("value") == "")
    bad = F.when(blank, F.array(F.struct(F.lit("blank").alias("rule"), F.col("value").alias("value")))) \
        .otherwise(F.transform(F.regexp_extract_all("value", F.lit(LABEL_ILLEGAL), 0),
                               lambda ch: F.struct(F.lit("illegal_character").alias("rule"), ch.alias("value"))))
    return cells.select("sheet_path", "line_no", "column", F.posexplode(bad).alias("_pos", "_f")).select(
        "sheet_path", "line_no", "column", (F.col("_pos") + 1).cast("int").alias("occurrence"),
        F.col("_f.rule").alias("rule"), F.col("_f.value").alias("value"))


def analysis_cells(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    p = parsed if parsed is not None else parsed_lines(lines)
    return parse_sheets(lines, p.filter(~is_link("sheet_path")))


def check_analysis_rows(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """SeqType rule and the letters-digits-dots rule on every named analysis cell."""
    cells = analysis_cells(lines, parsed).filter(F.col("column").isNotNull())
    seq = cells.filter((F.col("column") == "SeqType") & ~F.col("value").rlike(SEQ_TYPE_RULE)) \
        .withColumn("rule", F.lit("seq_type"))
    chars = cells.filter(strip("value").rlike(LABEL_ILLEGAL)).withColumn("rule", F.lit("characters"))
    return seq.unionByName(chars).select("sheet_path", "line_no", "column", "rule", "value")


def check_analysis_sheets(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per analysis sheet: forbidden name character, header width, number of project ids."""
    sheets = headers(lines.filter(~is_link("sheet_path")))
    pids = (analysis_cells(lines, parsed).filter((F.col("column") == "projectID") & F.col("value").isNotNull())
            .groupBy("sheet_path").agg(F.count_distinct("value").alias("projects"),
                                       F.bool_or(F.lower("value").contains("extra")).alias("_extra")))
    name_char = F.regexp_extract(base_name("sheet_path"), NAME_FORBIDDEN, 0)
    out = sheets.join(pids, "sheet_path", "left").select(
        "sheet_path", F.when(name_char != "", name_char).alias("name_char"),
        F.size("header").cast("int").alias("columns"),
        F.coalesce(F.col("projects"), F.lit(0)).cast("bigint").alias("projects"),
        F.coalesce(F.col("_extra"), F.lit(False)).alias("_extra"))
    ok = (F.col("name_char").isNull() & (F.col("columns") >= MIN_ANALYSIS_COLUMNS)
          & ((F.col("projects") <= 1) | F.col("_extra")))
    return out.withColumn("ok", ok).drop("_extra")


def header_cell(name: str) -> Column:
    """The line's cell below the header ``name``; null if the header lacks it."""
    return F.try_element_at("cells", F.nullif(F.array_position("header", name), F.lit(0)).cast("int"))


def line_table(lines: DataFrame, columns: list[str], parsed: DataFrame | None = None) -> DataFrame:
    """One row per analysis data line with the named cells as columns."""
    p = (parsed if parsed is not None else parsed_lines(lines)).filter(~is_link("sheet_path"))
    return p.select("sheet_path", "line_no", *[
        header_cell(c).alias(c) for c in columns])


def duplicates_in_group(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Repeats of a sample number or label within (sheet, GroupID, SeqType), after the first line."""
    t = line_table(lines, ["#num", "UniqueLabel", "GroupID", "SeqType"], parsed)
    out = None
    for column in ("#num", "UniqueLabel"):
        vals = t.select("sheet_path", "line_no", "GroupID", "SeqType", F.col(f"`{column}`").alias("value")) \
            .filter(F.col("value").isNotNull() & (F.col("value") != ""))
        firsts = vals.groupBy("sheet_path", "GroupID", "SeqType", "value").agg(F.min("line_no").alias("first_line"))
        f = firsts.select(*[F.col(c).alias(f"_f_{c}") for c in ("sheet_path", "GroupID", "SeqType", "value")],
                          "first_line")
        cond = ((F.col("sheet_path") == F.col("_f_sheet_path")) & (F.col("value") == F.col("_f_value"))
                & F.col("GroupID").eqNullSafe(F.col("_f_GroupID")) & F.col("SeqType").eqNullSafe(F.col("_f_SeqType")))
        rep = (vals.join(f, cond, "inner").filter(F.col("line_no") > F.col("first_line"))
               .select("sheet_path", "line_no", F.lit(column).alias("column"), "value", "first_line"))
        out = rep if out is None else out.unionByName(rep)
    return out


def sheet_keys(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Key and label of every data line: link sheets by sample_id, analysis by projectID_#num."""
    p = parsed if parsed is not None else parsed_lines(lines)
    cell = header_cell
    link = is_link("sheet_path")
    key = F.when(link, cell("sample_id")).otherwise(F.concat(cell("projectID"), F.lit("_"), cell("#num")))
    label = F.when(link, cell("customer_label")).otherwise(cell("UniqueLabel"))
    return p.select("sheet_path", "line_no", sheet_project("sheet_path").alias("project_id"),
                    key.alias("key"), label.alias("label"))


def project_exports(matched: DataFrame) -> DataFrame:
    """One chosen export per project over all runs (exports folder first, then name)."""
    m = matched.filter(F.col("export_file").isNotNull())
    rank = F.when(F.col("folder") == "exports", 0).otherwise(1)
    best = F.min_by(F.struct("folder", "export_file"), F.struct(rank, F.col("export_file"), F.col("run_id")))
    return m.groupBy("project_id").agg(best.alias("_b")).select(
        "project_id", F.col("_b.folder").alias("folder"), F.col("_b.export_file").alias("export_file"))


def verify_labels(lines: DataFrame, matched: DataFrame, exports: DataFrame,
                  parsed: DataFrame | None = None) -> DataFrame:
    """Sheet labels against the export: no export (note), key missing, label differs (errors)."""
    keys = sheet_keys(lines, parsed).filter(~F.col("project_id").startswith("Extra"))
    chosen = project_exports(matched)
    sheets = keys.select("sheet_path", "project_id").distinct().join(chosen, "project_id", "left")
    no_export = sheets.filter(F.col("export_file").isNull()).select(
        "sheet_path", F.lit(None).cast("bigint").alias("line_no"), F.lit("no_export").alias("rule"),
        F.lit("note").alias("severity"))
    labels = latest_labels(exports).select("folder", "export_file", F.col("sample_key").alias("key"),
                                           F.col("label").alias("_export_label"), F.lit(True).alias("_found"))
    exported = sheets.filter(F.col("export_file").isNotNull()).select("sheet_path", "folder", "export_file")
    with_export = (keys.join(exported, "sheet_path", "inner")
                   .join(labels, ["folder", "export_file", "key"], "left"))
    differs = F.coalesce(F.col("label"), F.lit("")) != F.coalesce(F.col("_export_label"), F.lit(""))
    rule = F.when(F.col("_found").isNull(), F.lit("not_in_export")).when(differs, F.lit("label_differs"))
    row_findings = with_export.select("sheet_path", "line_no", rule.alias("rule")).filter(
        F.col("rule").isNotNull()).withColumn("severity", F.lit("error"))
    return no_export.unionByName(row_findings)


def findings(lines: DataFrame, matched: DataFrame, exports: DataFrame,
             parsed: DataFrame | None = None) -> DataFrame:
    """All findings of all returned sheets: (sheet_path, line_no, column, rule, severity)."""
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("bigint")
    err = F.lit("error")
    h = check_headers(lines)
    header_rows = h.select(
        "sheet_path", F.lit(1).cast("bigint").alias("line_no"),
        F.concat(
            F.when(~F.col("exact") & (F.size("missing") == 0) & (F.size("extra") == 0),
                   F.array(F.struct(null_s.alias("column"), F.lit("header_order").alias("rule"))))
            .otherwise(F.array().cast("array<struct<column:string,rule:string>>")),
            F.transform("missing", lambda c: F.struct(c.alias("column"), F.lit("header_missing").alias("rule"))),
            F.transform("extra", lambda c: F.struct(c.alias("column"), F.lit("header_extra").alias("rule"))),
            F.when(F.col("bom"), F.array(F.struct(null_s.alias("column"), F.lit("bom").alias("rule"))))
            .otherwise(F.array().cast("array<struct<column:string,rule:string>>")),
            F.when(~F.col("delimiter_ok"), F.array(F.struct(null_s.alias("column"), F.lit("delimiter").alias("rule"))))
            .otherwise(F.array().cast("array<struct<column:string,rule:string>>")),
        ).alias("_f")).select("sheet_path", "line_no", F.inline("_f")).withColumn("severity", err)
    surplus = surplus_cells(lines, parsed).select("sheet_path", "line_no", null_s.alias("column"),
                                          F.lit("surplus_cells").alias("rule"), err.alias("severity"))
    labels = check_labels(lines, parsed).select("sheet_path", "line_no", "column", "rule", err.alias("severity"))
    rows = check_analysis_rows(lines, parsed).select("sheet_path", "line_no", "column", "rule",
                                                     err.alias("severity"))
    s = check_analysis_sheets(lines, parsed)
    sheet_rules = s.select("sheet_path", F.inline(F.filter(F.array(
        F.when(F.col("name_char").isNotNull(), F.struct(F.lit("name_char").alias("rule"))),
        F.when(F.col("columns") < MIN_ANALYSIS_COLUMNS, F.struct(F.lit("columns").alias("rule"))),
        F.when(~F.col("ok") & F.col("name_char").isNull() & (F.col("columns") >= MIN_ANALYSIS_COLUMNS),
               F.struct(F.lit("projects").alias("rule")))), lambda x: x.isNotNull()))) \
        .select("sheet_path", null_l.alias("line_no"), null_s.alias("column"), "rule", err.alias("severity"))
    dups = duplicates_in_group(lines, parsed).select("sheet_path", "line_no", "column",
                                                     F.lit("duplicate").alias("rule"), err.alias("severity"))
    verify = verify_labels(lines, matched, exports, parsed).select("sheet_path", "line_no", null_s.alias("column"),
                                                           "rule", "severity")
    return (header_rows.unionByName(surplus).unionByName(labels).unionByName(rows).unionByName(sheet_rules)
            .unionByName(dups).unionByName(verify))


def sheet_errors(lines: DataFrame, matched: DataFrame, exports: DataFrame,
                 parsed: DataFrame | None = None) -> DataFrame:
    """Error and note counts per sheet, from the checks that gate release."""
    one = F.lit(1).cast("bigint")
    header = check_headers(lines).filter(~F.col("exact")).select("sheet_path", one.alias("e"))
    surplus = surplus_cells(lines, parsed).select("sheet_path", one.alias("e"))
    labels = check_labels(lines, parsed).select("sheet_path", one.alias("e"))
    rows = check_analysis_rows(lines, parsed).select("sheet_path", one.alias("e"))
    s = check_analysis_sheets(lines, parsed)
    sheet_fail = s.filter(~F.col("ok")).select("sheet_path", one.alias("e"))
    v = verify_labels(lines, matched, exports, parsed)
    verify = v.filter(F.col("severity") == "error").select("sheet_path", one.alias("e"))
    errors = (header.unionByName(surplus).unionByName(labels).unionByName(rows).unionByName(sheet_fail)
              .unionByName(verify).groupBy("sheet_path").agg(F.sum("e").alias("errors")))
    notes = v.filter(F.col("severity") == "note").groupBy("sheet_path").agg(F.count(F.lit(1)).alias("notes"))
    sheets = lines.select("sheet_path").distinct()
    return sheets.join(errors, "sheet_path", "left").join(notes, "sheet_path", "left").select(
        "sheet_path", F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
        F.coalesce("notes", F.lit(0)).cast("bigint").alias("notes"))


def release_sheets(lines: DataFrame, matched: DataFrame, exports: DataFrame,
                   parsed: DataFrame | None = None) -> DataFrame:
    """Sheets without errors are released: links to '<project>_rawdatalinks/', analysis as '<project>.csv'."""
    e = sheet_errors(lines, matched, exports, parsed)
    project = sheet_project("sheet_path")
    folder = parent("sheet_path")
    dst = F.when(is_link("sheet_path"),
                 F.concat(folder, F.lit("/"), project, F.lit("_rawdatalinks/"), base_name("sheet_path"))) \
        .otherwise(F.concat(folder, F.lit("/"), project, F.lit(".csv")))
    released = F.col("errors") == 0
    return e.select("sheet_path", released.alias("released"), "errors",
                    F.when(released, dst).alias("dst"), "notes")


def quality_summary(released: DataFrame) -> DataFrame:
    """Good and bad sheets, errors and notes per kind, plus a total row 'all'."""
    r = released.withColumn("kind", kind("sheet_path"))
    per_kind = r.rollup("kind").agg(
        F.count_if("released").cast("bigint").alias("good"), F.count_if(~F.col("released")).cast("bigint").alias("bad"),
        F.sum("errors").cast("bigint").alias("errors"), F.sum("notes").cast("bigint").alias("notes"))
    return per_kind.select(F.coalesce("kind", F.lit("all")).alias("kind"), "good", "bad", "errors", "notes")

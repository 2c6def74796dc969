"""Sheet jobs: link, analysis and control sheets, labels, and the returned-sheet checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog, manifest, quality, routing, sheets
from ..session import job_dir
from ..sources.objects import rebase
from ..sources.sinks import write_lines, write_sheets, write_table
from ..sources.tables import Tables
from .routing_jobs import delivery_plan

LINK_HEADER = quality.LINK_HEADER
ANALYSIS_HEADER = quality.ANALYSIS_HEADER


def _link_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sheets.link_sheet(t.fastq_listing, delivery_plan(spark, tables_dir),
                             routing.select_projects(t.run_manifest, t.route_rules))


def link_sheet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link-sheet rows; one CSV per project is written in position order."""
    out = out_dir or job_dir(spark, "link_sheet")
    rows = write_table(_link_rows(spark, tables_dir), f"{out}/rows")
    named = rows.withColumn("_file", F.concat(F.col("run_id"), F.lit("/"), F.col("sheet_name")))
    write_table(write_sheets(named, f"{out}/sheets", "_file", ["position"],
                             ["sample_id", "customer_label", "read1_url", "read2_url"], LINK_HEADER),
                f"{out}/written")
    return rows


def _analysis(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    selected = routing.select_projects(t.run_manifest, t.route_rules)
    return t.fastq_listing, t.run_manifest, selected


def analysis_sheet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Analysis-sheet rows; findings for names without a sample number and one CSV per project."""
    listing, rows, selected = _analysis(spark, tables_dir)
    out = out_dir or job_dir(spark, "analysis_sheet")
    write_table(sheets.analysis_findings(listing, rows, selected), f"{out}/findings")
    result = write_table(sheets.analysis_sheet(listing, rows, selected), f"{out}/rows")
    named = result.withColumn("_file", F.concat(F.col("run_id"), F.lit("/"), F.col("sheet_name")))
    write_table(write_sheets(named, f"{out}/sheets", "_file", ["num"],
                             ["num", "project_id", "run_label", "group_id", "seq_type", "unique_label", "subgroup"],
                             ANALYSIS_HEADER), f"{out}/written")
    return result


def control_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.control_sheet(Tables(spark, tables_dir).fastq_listing)


def latest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.latest_labels(Tables(spark, tables_dir).label_exports).drop("dialect")


def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sheets.match_exports(manifest.manifest_projects(t.run_manifest, []), t.label_exports)


def match_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _matched(spark, tables_dir).drop("dialect")


def fill_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link-sheet labels filled from the matched export; counts and rewritten sheets are written."""
    t = Tables(spark, tables_dir)
    out = out_dir or job_dir(spark, "fill_labels")
    filled = write_table(sheets.fill_labels(_link_rows(spark, tables_dir), _matched(spark, tables_dir),
                                            t.label_exports), f"{out}/rows")
    write_table(sheets.fill_counts(filled), f"{out}/counts")
    named = filled.withColumn("_file", F.concat(F.col("run_id"), F.lit("/"), F.col("sheet_name")))
    write_table(write_sheets(named, f"{out}/sheets", "_file", ["position"],
                             ["sample_id", "customer_label", "read1_url", "read2_url"], LINK_HEADER),
                f"{out}/written")
    return filled.select("run_id", "project_id", "sample_id", "customer_label", "matched")


def filled_link_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link-sheet rows with the labels of the matched export."""
    return sheets.fill_labels(_link_rows(spark, tables_dir), _matched(spark, tables_dir), Tables(spark, tables_dir).label_exports)


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each linked project's samples that its matched export names."""
    return sheets.label_coverage(filled_link_rows(spark, tables_dir))


def clean_id_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.clean_id_map(Tables(spark, tables_dir).label_exports)


def accepted_id_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted labels of each project's matched dialect-B export."""
    t = Tables(spark, tables_dir)
    ids = sheets.clean_id_map(t.label_exports).filter(F.col("reject_reason").isNull())
    chosen = _matched(spark, tables_dir).filter(F.col("export_file").isNotNull()).select(
        "run_id", "project_id", "folder", "export_file")
    return chosen.join(ids, ["folder", "export_file"], "inner").select("run_id", "project_id", "sample_key", "label")


def per_sample_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample files of per-sample projects with their canonical names."""
    t = Tables(spark, tables_dir)
    per_sample = routing.select_projects(t.run_manifest, t.route_rules).filter("per_sample").select(
        "run_id", "project_id")
    files = catalog.with_file_keys(catalog.sample_files(t.fastq_listing.select("path", "run_id", "name")))
    return files.join(per_sample, ["run_id", "project_id"], "left_semi").select(
        "run_id", "project_id", F.col("target_name").alias("name"), "path")


def per_sample_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_sample_files(spark, tables_dir).drop("path").distinct()


def relabel_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.relabel_files(per_sample_names(spark, tables_dir), accepted_id_map(spark, tables_dir)).select(
        "run_id", "name", "outcome", "new_name", "folder")


def diff_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.diff_exports(Tables(spark, tables_dir).label_exports)


def write_sheets_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every link and analysis sheet as its own CSV; returns (path, rows, bytes) per file."""
    out = out_dir or job_dir(spark, "write_sheets")
    links = _link_rows(spark, tables_dir).withColumn(
        "_file", F.concat(F.col("run_id"), F.lit("/Rawdatalinks/"), F.col("sheet_name")))
    listing, rows, selected = _analysis(spark, tables_dir)
    analysis = sheets.analysis_sheet(listing, rows, selected).withColumn(
        "_file", F.concat(F.col("run_id"), F.lit("/Analysis files/"), F.col("sheet_name")))
    a = write_sheets(links, out, "_file", ["position"], ["sample_id", "customer_label", "read1_url", "read2_url"],
                     LINK_HEADER)
    b = write_sheets(analysis, out, "_file", ["num"],
                     ["num", "project_id", "run_label", "group_id", "seq_type", "unique_label", "subgroup"],
                     ANALYSIS_HEADER)
    return write_table(a.unionByName(b), f"{out}/_written")


# Returned-sheet checks.

def _sheet_inputs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.sheet_lines, _matched(spark, tables_dir), t.label_exports


def parse_sheets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    lines = Tables(spark, tables_dir).sheet_lines
    out = out_dir or job_dir(spark, "parse_sheets")
    write_table(quality.surplus_cells(lines), f"{out}/surplus_findings")
    return quality.parse_sheets(lines)


def check_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_headers(Tables(spark, tables_dir).sheet_lines)


def check_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_labels(Tables(spark, tables_dir).sheet_lines)


def check_analysis_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_analysis_rows(Tables(spark, tables_dir).sheet_lines)


def check_analysis_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_analysis_sheets(Tables(spark, tables_dir).sheet_lines)


def duplicates_in_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicates_in_group(Tables(spark, tables_dir).sheet_lines)


def verify_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.verify_labels(*_sheet_inputs(spark, tables_dir))


def release_sheets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Release decision per sheet; released sheets are copied to their destination, held ones stay."""
    lines, matched, exports = _sheet_inputs(spark, tables_dir)
    out = out_dir or job_dir(spark, "release_sheets")
    parsed = write_table(quality.parsed_lines(lines), f"{out}/parsed")
    decided = write_table(quality.release_sheets(lines, matched, exports, parsed), f"{out}/decisions")
    copy_released(lines, decided, f"{out}/released")
    return decided.select("sheet_path", "released", "errors", "dst")


def copy_released(lines: DataFrame, decided: DataFrame, root: str) -> DataFrame:
    """Rebuild each released sheet from its lines and write it at its destination below ``root``.

    Sheets that would get one destination are not written but listed in ``_clashes``, so that a person picks one.
    """
    released = decided.filter("released").select("sheet_path", "dst")
    shared = released.groupBy("dst").agg(F.count(F.lit(1)).alias("sheets")).filter("sheets > 1")
    write_table(released.join(shared, "dst"), f"{root}/_clashes")
    released = lines.join(released.join(shared, "dst", "left_anti"), "sheet_path", "inner")
    target = F.concat(F.lit(root.rstrip("/")), F.col("dst"))
    return write_table(write_lines(released.withColumn("_target", target), "_target", "line_no", "line"),
                       f"{root}/_written")


def sheet_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release decision on every returned sheet."""
    lines, matched, exports = _sheet_inputs(spark, tables_dir)
    parsed = write_table(quality.parsed_lines(lines), f"{job_dir(spark, 'sheet_decisions')}/parsed")
    return quality.release_sheets(lines, matched, exports, parsed)


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_summary(sheet_decisions(spark, tables_dir))


def repair_sheets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Returned sheets put back into standard form, written as files; the originals stay.

    Missing and repeated columns of the sheets that can't be repaired are written as findings.
    """
    lines = Tables(spark, tables_dir).sheet_lines
    out = out_dir or job_dir(spark, "repair_sheets")
    write_table(quality.column_findings(lines), f"{out}/findings")
    repaired = write_table(quality.repair_sheets(lines), f"{out}/lines")
    write_table(write_lines(repaired.withColumn("_p", rebase("sheet_path", f"{out}/sheets")), "_p", "line_no", "line"), f"{out}/written")
    return repaired


def check_returned_sheets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, validate and compare every returned sheet; write findings, release good sheets, summarize."""
    lines, matched, exports = _sheet_inputs(spark, tables_dir)
    out = out_dir or job_dir(spark, "check_returned_sheets")
    parsed = write_table(quality.parsed_lines(lines), f"{out}/parsed")
    found = write_table(quality.findings(lines, matched, exports, parsed), f"{out}/findings")
    decided = write_table(quality.release_sheets(lines, matched, exports, parsed), f"{out}/decisions")
    copy_released(lines, decided, f"{out}/released")
    write_table(quality.quality_summary(decided), f"{out}/summary")
    return found


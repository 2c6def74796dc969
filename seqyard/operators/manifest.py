"""Project manifests: typed reading, run stamping, cell rules, counts and renaming.

A manifest file lists the projects of one run; its first row (smallest
``row_no``) names the run.  A project listed twice keeps its last row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import names as N
from ..functions.text import strip, whole_number, yes
from . import catalog

OLD_FLAGS = ["concat", "bi", "analysis_file", "md5"]
NEW_FLAGS = ["metagenomics_bi", "metatranscriptomics_bi", "epigenetics_bi", "total_rna_bi"]
RUN_CELLS = ["num", "project_id", "n_samples", "customer", "run_date", "sequencing_id"]
# Shape of a run id: run date (8), instrument, run counter (4), flow-cell side A or B and its id (6-11).
RUN_ID_SHAPE = r"^.{8}_[^_]+_.{4}_[AB].{6,11}$"
# Characters allowed in manifest cells other than project_id (customer may add a space).
CELL_CHARS = r"^[A-Za-z0-9_,\-]*\z"
CUSTOMER_CHARS = r"^[A-Za-z0-9_,\- ]*\z"


def first_rows(rows: DataFrame) -> DataFrame:
    """Run id and date of each file's first row, by a map-side-combined ``min_by``."""
    first = F.min_by(F.struct("sequencing_id", "run_date"), "row_no")
    return rows.groupBy("source_file").agg(first.alias("_first")).select(
        "source_file", F.col("_first.sequencing_id").alias("run_id"),
        F.col("_first.run_date").alias("first_run_date"))


def stamp_run(rows: DataFrame) -> DataFrame:
    """Every row gets the run id and run date of its file's first row, and whether it differs."""
    stamped = rows.join(first_rows(rows), "source_file", "inner")
    differs = ~(F.col("sequencing_id").eqNullSafe(F.col("run_id"))
                & F.col("run_date").eqNullSafe(F.col("first_run_date")))
    return stamped.select("source_file", "row_no", "project_id", "run_id",
                          F.col("first_run_date").alias("run_date"), differs.alias("differs"))


def read_manifests(rows: DataFrame) -> DataFrame:
    """Typed manifest rows of both generations (older: concat/bi/analysis_file/md5 flags)."""
    is_v1 = F.greatest(*[F.col(c).isNotNull() for c in OLD_FLAGS])
    needs_analysis = F.when(is_v1, yes("analysis_file")).otherwise(
        F.greatest(*[yes(c) for c in NEW_FLAGS]))
    return rows.select(
        "source_file", "row_no",
        strip("project_id").alias("project_id"),
        strip("customer").alias("customer"),
        "run_date", "sequencing_id",
        whole_number("n_samples").alias("n_samples"),
        F.coalesce(F.col("renaming") == F.lit("yes"), F.lit(False)).alias("rename"),
        needs_analysis.alias("needs_analysis"),
        F.when(is_v1, yes("md5")).alias("needs_md5"),
        F.when(is_v1, F.lit("v1")).otherwise(F.lit("v2")).alias("generation"))


def header_findings(rows: DataFrame) -> DataFrame:
    """Header check of each manifest file: all its rows carry the flag columns of one generation.

    A file whose rows mix older and newer flag columns was written against
    two headers; its flags cannot be read reliably.
    """
    typed = read_manifests(rows)
    per_file = typed.groupBy("source_file").agg(F.count_distinct("generation").alias("generations"))
    return per_file.filter(F.col("generations") != 1).select(
        "source_file", F.lit(None).cast("bigint").alias("row_no"), F.lit(None).cast("string").alias("column"),
        F.lit("mixed_generations").alias("rule"), F.lit(None).cast("string").alias("value"))


def run_id_findings(rows: DataFrame) -> DataFrame:
    """Rows whose run id is not shaped like an instrument run id."""
    return rows.filter(F.col("sequencing_id").isNull() | ~F.col("sequencing_id").rlike(RUN_ID_SHAPE)).select(
        "source_file", "row_no", F.lit("sequencing_id").alias("column"), F.lit("run_id_shape").alias("rule"),
        F.col("sequencing_id").alias("value"))


def sample_count_findings(rows: DataFrame) -> DataFrame:
    """Rows whose sample count does not cast to a whole number."""
    return rows.filter(whole_number("n_samples").isNull()).select(
        "source_file", "row_no", F.lit("n_samples").alias("column"),
        F.lit("sample_count").alias("rule"), F.col("n_samples").alias("value"))


def manifest_rows(rows: DataFrame) -> DataFrame:
    """Typed rows with the run of their file (run_id, run_date of the first row)."""
    return read_manifests(rows).drop("run_date").join(
        first_rows(rows).withColumnRenamed("first_run_date", "run_date"), "source_file", "inner")


def manifest_projects(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (run_id, project_id): the project's last manifest row wins.

    ``columns`` names the typed columns to keep (all by default); naming them
    lets the scan read only the manifest columns the caller uses.
    """
    typed = manifest_rows(rows)
    keep = typed.columns if columns is None else list(columns)
    cols = [c for c in keep if c not in ("run_id", "project_id")]
    last = F.max_by(F.struct(*cols), F.struct("row_no", "source_file"))
    return typed.groupBy("run_id", "project_id").agg(last.alias("_last")).select(
        "run_id", "project_id", *[F.col(f"_last.{c}").alias(c) for c in cols])


def validate_manifest(rows: DataFrame) -> DataFrame:
    """Cell and row findings: white space, project id, characters, run mismatch, repeats."""
    checked = RUN_CELLS + OLD_FLAGS + NEW_FLAGS
    cells = (rows.select("source_file", "row_no", *[F.col(c).cast("string") for c in checked])
             .unpivot(["source_file", "row_no"], checked, "column", "value")
             .filter(F.col("value").isNotNull()))
    v = F.col("value")
    is_pid = F.col("column") == "project_id"
    allowed = F.when(F.col("column") == "customer", v.rlike(CUSTOMER_CHARS)).otherwise(v.rlike(CELL_CHARS))
    rules = F.array(
        F.when(strip(v) != v, F.lit("whitespace")),
        F.when(is_pid & ((strip(v) == "") | ~strip(v).rlike(r"^[A-Za-z0-9]+$")), F.lit("project_id")),
        F.when(~is_pid & ~allowed, F.lit("characters")))
    cell_findings = (cells.withColumn("rule", F.explode(F.filter(rules, lambda r: r.isNotNull())))
                     .select("source_file", "row_no", "column", "rule", "value"))

    stamped = stamp_run(rows)
    mismatch = stamped.filter("differs").select(
        "source_file", "row_no", F.lit(None).cast("string").alias("column"),
        F.lit("run_mismatch").alias("rule"), F.lit(None).cast("string").alias("value"))

    keyed = rows.select("source_file", "row_no", strip("project_id").alias("pid"))
    firsts = keyed.groupBy("source_file", "pid").agg(F.min("row_no").alias("_first"))
    repeated = (keyed.join(firsts, ["source_file", "pid"], "inner")
                .filter(F.col("row_no") > F.col("_first"))
                .select("source_file", "row_no", F.lit(None).cast("string").alias("column"),
                        F.lit("repeated_project").alias("rule"), F.lit(None).cast("string").alias("value")))
    return cell_findings.unionByName(mismatch).unionByName(repeated)


def file_counts(listing: DataFrame, repeats: bool = True) -> DataFrame:
    """Sample files per (run_id, first name token), and how many are already renamed.

    Without ``repeats`` the listing has each path once, which saves a shuffle of all paths.
    """
    files = listing.select("path", "run_id", "name").filter(F.col("name").endswith(N.SAMPLE_SUFFIX))
    files = catalog.distinct_paths(files) if repeats else files
    return files.groupBy("run_id", F.split_part("name", F.lit("_"), F.lit(1)).alias("project_id")).agg(
        F.count(F.lit(1)).alias("actual_files"),
        F.count_if(N.already_renamed("name")).alias("renamed_files"))


def count_reconciliation(rows: DataFrame, listing: DataFrame, repeats: bool = True) -> DataFrame:
    """Per manifest project: files found against twice the declared samples."""
    projects = manifest_projects(rows, ["n_samples"]).select(
        "run_id", "project_id", (F.col("n_samples").cast("bigint") * 2).alias("expected_files"))
    report = projects.join(file_counts(listing, repeats), ["run_id", "project_id"], "left")
    actual = F.coalesce(F.col("actual_files"), F.lit(0)).cast("bigint")
    return report.select(
        "run_id", "project_id", "expected_files", actual.alias("actual_files"),
        F.coalesce(F.col("renamed_files"), F.lit(0)).cast("bigint").alias("renamed_files"),
        F.when(actual == F.col("expected_files"), F.lit("ok")).otherwise(F.lit("error")).alias("status"))


def opted_in(rows: DataFrame) -> DataFrame:
    """(run_id, project_id) of projects with a renaming cell exactly 'yes'."""
    return (manifest_rows(rows).filter("rename").select("run_id", "project_id").distinct())


def rename_candidates(rows: DataFrame, listing: DataFrame, repeats: bool = True) -> DataFrame:
    """Files of opted-in projects whose name isn't canonical yet.

    Without ``repeats`` the listing has each path once, which saves a shuffle of their paths.
    """
    files = listing.select("path", "run_id", "folder", "name").filter(N.is_sample_file("name", "path") & (N.canonical_name("name") != F.col("name")))
    files = files.withColumns({"project_id": N.project_id("name"), "target_name": N.canonical_name("name")})
    found = files.join(opted_in(rows), ["run_id", "project_id"], "left_semi")
    return found.distinct() if repeats else found


def blocked_projects(listing: DataFrame, collisions: DataFrame | None = None) -> DataFrame:
    """(run_id, project_id) with a target-name collision in any of its folders.

    ``collisions`` are those of the listing, if they are known.
    """
    found = catalog.name_collisions(listing) if collisions is None else collisions
    return found.select("run_id", "project_id").distinct()


def rename_plan(rows: DataFrame, listing: DataFrame, collisions: DataFrame | None = None, repeats: bool = True) -> DataFrame:
    """Moves of opted-in, unblocked projects; canonical names and blocked projects give none."""
    return rename_candidates(rows, listing, repeats).join(blocked_projects(listing, collisions), ["run_id", "project_id"], "left_anti").select(
        "run_id", "project_id", F.col("path").alias("src"), F.concat(F.col("folder"), F.lit("/"), F.col("target_name")).alias("dst"))


def rename_check(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """After renaming: names that should have changed, and projects with a malformed name."""
    not_renamed = rename_candidates(rows, listing).select("run_id", "project_id", "path", F.lit("not_renamed").alias("rule"))
    files = listing.select("path", "run_id", "name").filter(N.is_sample_file("name", "path")).withColumn("project_id", N.project_id("name"))
    stem = F.regexp_replace(F.col("name"), r"\.fastq\.gz$", "")
    bad = (files.filter(F.regexp_count(stem, F.lit("_")) != 2)
           .join(manifest_projects(rows, []), ["run_id", "project_id"], "left_semi")
           .select("run_id", "project_id").distinct()
           .select("run_id", "project_id", F.lit(None).cast("string").alias("path"),
                   F.lit("underscores").alias("rule")))
    return not_renamed.unionByName(bad)

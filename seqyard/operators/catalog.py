"""The file catalog: one listing of run folders, parsed and re-laid-out as tables.

Renaming and grouping only change catalog columns; the bytes stay where they
are until a copy job carries out the resulting moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import names as N
from ..functions.text import gib
from .ranking import position_within


def distinct_paths(listing: DataFrame) -> DataFrame:
    """One row per path: listing rows with the same path are copies, so whole rows can be hashed without a sort."""
    return listing.distinct()


def sample_files(listing: DataFrame, exclude_tmp: bool = True, suffix: str = N.SAMPLE_SUFFIX) -> DataFrame:
    """Distinct sample read files (suffix, not undetermined, optionally not tmp leftovers)."""
    path = "path" if exclude_tmp else None
    return distinct_paths(listing.filter(N.is_sample_file("name", path, suffix)))


def with_file_keys(files: DataFrame) -> DataFrame:
    """Add the name-derived keys of each file (project, control, sample, mate, lane, target)."""
    return files.withColumns({
        "project_id": N.project_id("name"),
        "is_control": N.is_control("name"),
        "control_tag": F.when(N.is_control("name"), N.control_tag("name")),
        "sample_id": N.sample_id("name"),
        "sample_num": N.sample_num("name"),
        "mate": N.mate("name"),
        "lane": N.lane("name"),
        "keeps_lane": N.keeps_lane("name"),
        "target_name": N.canonical_name("name"),
    })


def classify_files(listing: DataFrame) -> DataFrame:
    """Parse each sample file name into project, control flag and tag, sample id and number, mate, lane."""
    files = sample_files(listing.select("path", "name"), exclude_tmp=False)
    return with_file_keys(files).select(
        "path", "name", "project_id", "is_control", "control_tag", "sample_id",
        "sample_num", "mate", "lane")


def canonical_names(listing: DataFrame) -> DataFrame:
    """Target name without instrument fields; in-house controls keep their lane."""
    files = sample_files(listing.select("path", "name"), exclude_tmp=False)
    return files.select(
        "path", "name",
        N.canonical_name("name").alias("target_name"),
        N.keeps_lane("name").alias("keeps_lane"),
        (N.canonical_name("name") == F.col("name")).alias("canonical"))


def ingestable_files(listing: DataFrame) -> DataFrame:
    """Files intake copies: '.gz' reads directly in an instrument fastq folder, not undetermined."""
    keep = (F.col("name").endswith(".gz") & N.not_undetermined("name") & N.in_intake_folder("path"))
    return distinct_paths(listing.filter(keep)).select(
        "path", "run_id", N.demux("path").alias("demux"), "name", "size_bytes", "modified_at")


def scan_files(listing: DataFrame) -> DataFrame:
    """One row per distinct path, with the number of listing rows it had."""
    return listing.groupBy("path").agg(
        F.any_value("run_id").alias("run_id"), F.any_value("folder").alias("folder"),
        F.any_value("name").alias("name"), F.any_value("size_bytes").alias("size_bytes"),
        F.any_value("modified_at").alias("modified_at"), F.count(F.lit(1)).alias("listed"))


def name_collisions(listing: DataFrame, repeats: bool = True) -> DataFrame:
    """Project folders where renaming would give two files the same target name.

    Without ``repeats`` the listing has each path once, which saves a shuffle of all paths.

    Counted in two aggregation levels (per target, then per folder) so both
    levels combine map-side; a hot project never needs a distinct set in memory.
    """
    rows = listing.select("path", "run_id", "folder", "name")
    files = with_file_keys(sample_files(rows, exclude_tmp=False) if repeats else rows.filter(N.is_sample_file("name")))
    per_target = files.groupBy("run_id", "folder", "project_id", "target_name").agg(
        F.count(F.lit(1)).alias("n"))
    per_group = per_target.groupBy("run_id", "folder", "project_id").agg(
        F.sum("n").alias("files"), F.count(F.lit(1)).alias("distinct_targets"),
        F.count_if(F.col("n") >= 2).alias("colliding_targets"))
    return per_group.filter(F.col("distinct_targets") < F.col("files")).select(
        "run_id", "folder", "project_id", F.col("files").cast("bigint"),
        F.col("distinct_targets").cast("bigint"), F.col("colliding_targets").cast("bigint"))


def orphan_files(listing: DataFrame, manifest_projects: DataFrame) -> DataFrame:
    """Sample files whose project is not in their run's manifest; controls are never orphans.

    ``manifest_projects`` has (run_id, project_id).
    """
    files = with_file_keys(sample_files(listing.select("path", "run_id", "name")))
    known = manifest_projects.select("run_id", "project_id").distinct()
    return (files.filter(~F.col("is_control"))
            .join(known, ["run_id", "project_id"], "left_anti")
            .select("path", "run_id", "project_id"))


def layout_by_project(listing: DataFrame, root: str = "/seq") -> DataFrame:
    """Every sample file of a run goes to '<root>/<run>/fastq/<project>/<target name>'."""
    files = with_file_keys(sample_files(listing.select("path", "run_id", "name")))
    dst = F.concat_ws("/", F.lit(root), "run_id", F.lit("fastq"), "project_id", "target_name")
    return files.select(F.col("path").alias("src"), "run_id", "project_id", dst.alias("dst"))


def rewrite_paths(listing: DataFrame, old: str = "-", new: str = "_") -> DataFrame:
    """Literal replace-all in file names; moves for changed names, with clashes flagged."""
    paths = distinct_paths(listing.select("path", "folder", "name"))
    moves = (paths.withColumn("new_name", F.replace(F.col("name"), F.lit(old), F.lit(new)))
             .filter(F.col("new_name") != F.col("name"))
             .select(F.col("path").alias("src"),
                     F.concat(F.col("folder"), F.lit("/"), F.col("new_name")).alias("dst")))
    dst_counts = moves.groupBy("dst").agg(F.count(F.lit(1)).alias("_dst_n"))
    listed = paths.select(F.col("path").alias("dst"), F.lit(True).alias("_listed"))
    return (moves.join(dst_counts, "dst", "left").join(listed, "dst", "left")
            .select("src", "dst",
                    ((F.col("_dst_n") > 1) | F.coalesce(F.col("_listed"), F.lit(False))).alias("clash")))


def fan_out_files(listing: DataFrame, per_sample_projects: DataFrame, root: str = "/seq") -> DataFrame:
    """Main intake target for every file, plus a staging copy for per-sample projects.

    ``per_sample_projects`` has (run_id, project_id) of the per-sample projects.
    """
    files = ingestable_files(listing).withColumn("project_id", N.project_id("name"))
    main = files.select(F.col("path").alias("src"), F.lit("main").alias("copy"),
                        F.concat_ws("/", F.lit(root), "run_id", F.lit("fastq"), "name").alias("dst"))
    staged = (files.join(per_sample_projects.select("run_id", "project_id").distinct(),
                         ["run_id", "project_id"], "left_semi")
              .select(F.col("path").alias("src"), F.lit("per_sample").alias("copy"),
                      F.concat_ws("/", F.lit(root), "run_id", F.lit("per_sample"), "project_id", "name")
                      .alias("dst")))
    return main.unionByName(staged)


def folder_sizes(listing: DataFrame) -> DataFrame:
    """Files, bytes and GiB (one decimal, half-even) per run and folder."""
    files = distinct_paths(listing.select("path", "run_id", "folder", "size_bytes"))
    agg = files.groupBy("run_id", "folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("size_bytes").isNull()).cast("bigint").alias("unknown_sizes"))
    return agg.select("run_id", "folder", "files", "bytes", gib(F.col("bytes"), 1).alias("gib"),
                      "unknown_sizes")


def past_retention(as_of: str | Column, days: int = 28) -> Column:
    """Whether a listed file is a '.fastq.gz' modified before ``as_of`` minus ``days``."""
    as_of_col = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    # Whole days of 86,400 seconds, so the cut-off does not move with the session time zone.
    cutoff = F.timestamp_micros(F.unix_micros(as_of_col) - F.lit(days * 86_400_000_000))
    return F.col("name").endswith(".fastq.gz") & (F.col("modified_at") < cutoff)


def retention_files(listing: DataFrame, as_of: str | Column, days: int = 28) -> DataFrame:
    """Distinct paths of the files past their retention time."""
    return distinct_paths(listing.select("path", "run_id", "name", "size_bytes", "modified_at").filter(past_retention(as_of, days)))


def retention_report(listing: DataFrame, as_of: str | Column, days: int = 28) -> DataFrame:
    """Clean-up candidates ranked by path; the rank is computed without a single-task sort."""
    files = retention_files(listing, as_of, days).select("path", "run_id", "size_bytes")
    return position_within(files, [], [F.col("path")], "position").select(
        "path", "run_id", "size_bytes", "position")


def retention_summary(listing: DataFrame, as_of: str | Column, days: int = 28) -> DataFrame:
    """File count and GiB total (two decimals, half-even) of the clean-up candidates."""
    files = retention_files(listing, as_of, days)
    return files.agg(F.count(F.lit(1)).alias("files"),
                     F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes")) \
        .withColumn("gib", gib(F.col("bytes"), 2))


def samples(listing: DataFrame) -> DataFrame:
    """Distinct samples per project, with their file and mate counts (mates are not required)."""
    files = with_file_keys(sample_files(listing.select("path", "run_id", "name"), suffix="gz"))
    return files.groupBy("run_id", "project_id", "sample_id").agg(
        F.count(F.lit(1)).alias("files"), F.count_distinct("mate").alias("mates"))


def sample_sort_num(sample: Column | str) -> Column:
    """Controls sort by the digits after 'Extra'; samples by their trailing digits."""
    s = F.col(sample) if isinstance(sample, str) else sample
    ctrl = F.regexp_extract(s, r"^Extra([0-9]+)", 1)
    tail = F.regexp_extract(s, r"([0-9]+)$", 1)
    digits = F.when(s.startswith(N.CONTROL_PREFIX), ctrl).otherwise(tail)
    return F.when(digits != "", digits.try_cast("bigint"))


def order_samples(listing: DataFrame) -> DataFrame:
    """Number samples within each project by trailing digits (nulls last), then by id."""
    s = samples(listing).select("run_id", "project_id", "sample_id").withColumn(
        "sort_num", sample_sort_num("sample_id"))
    return position_within(s, ["run_id", "project_id"],
                           [F.col("sort_num").asc_nulls_last(), F.col("sample_id")], "position")



def missing_mates(listing: DataFrame) -> DataFrame:
    """Samples of the run folders lacking one of their two read files (R1 or R2).

    Sample files as for counting (``.fastq.gz``, not undetermined, not tmp
    leftovers), grouped by (run, project, sample) with partial aggregation, so
    a project holding most of a run's files is still counted map-side.
    """
    files = with_file_keys(sample_files(listing.select("path", "run_id", "name")))
    per_sample = files.groupBy("run_id", "project_id", "sample_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.bool_or(F.col("mate") == 1).alias("has_r1"), F.bool_or(F.col("mate") == 2).alias("has_r2"))
    r1, r2 = F.coalesce("has_r1", F.lit(False)), F.coalesce("has_r2", F.lit(False))
    return per_sample.filter(~(r1 & r2)).select("run_id", "project_id", "sample_id", "files",
                                                r1.alias("has_r1"), r2.alias("has_r2"))


def misplaced_folders(listing: DataFrame) -> DataFrame:
    """Project folders ('.../fastq/<project>') whose first sample file, by name, belongs to another project.

    Sheets are built per project folder from its first sample, so such a
    folder would give a sheet for the wrong project.  One row per folder,
    found with a ``min_by`` aggregate (no sort of a whole folder in one task).
    """
    files = with_file_keys(listing.select("path", "run_id", "folder", "name").filter(N.is_sample_file("name", "path")))    # repeated rows change no minimum
    owner = F.regexp_extract(F.col("folder"), r"/fastq/([^/]+)$", 1)
    first = (files.withColumn("folder_project", owner).filter(F.col("folder_project") != "")
             .groupBy("run_id", "folder", "folder_project")
             .agg(F.min_by(F.struct("name", "project_id"), F.col("name")).alias("_first")))
    return first.filter(F.col("_first.project_id") != F.col("folder_project")).select(
        "run_id", "folder", "folder_project", F.col("_first.name").alias("first_name"),
        F.col("_first.project_id").alias("first_project"))

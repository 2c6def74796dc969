"""Samples sequenced on several lanes, and the checksum forms of finished samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import catalog, manifest, sheets
from .payload import MATE_NAME

ARCHIVE = "s3://seqarchive-demo/fastq"


def mate_files(files: DataFrame) -> DataFrame:
    """Files whose target name is that of a read file, with ``sample`` (the name before the mate) and ``mate``."""
    return (files.filter(F.col("target_name").rlike(MATE_NAME))
            .withColumns({"sample": F.regexp_extract("target_name", MATE_NAME, 1),
                          "mate": F.regexp_extract("target_name", MATE_NAME, 2).cast("int")}))


def split_samples(listing: DataFrame, sizes: DataFrame) -> DataFrame:
    """Samples with two or more files for a mate, and the files of both mates in the order they are joined.

    ``sizes`` has the ``path``, ``file`` and ``size_bytes`` of all files that exist.  ``outcome`` says why
    a sample can't be merged: ``mates_differ`` in their lanes, a file is ``missing``, or one is empty
    (``size_mismatch``); it is null for the others.
    """
    files = catalog.with_file_keys(catalog.sample_files(listing.select("path", "run_id", "folder", "name"), exclude_tmp=False))
    known = mate_files(files).join(sizes, "path", "left")
    place = F.struct(F.col("lane").isNull().alias("no_lane"), "lane", "name", "path", "file", "size_bytes")

    def of(mate: int) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("mate") == mate, place)))

    found = known.groupBy("run_id", "folder", "project_id", F.col("sample").alias("sample_id")).agg(
        F.count(F.lit(1)).alias("files"), of(1).alias("read1"), of(2).alias("read2"),
        F.count("file").alias("_there"), F.min("size_bytes").alias("_least"))
    outcome = (F.when(F.col("read1.lane") != F.col("read2.lane"), F.lit("mates_differ"))
               .when(F.col("_there") < F.col("files"), F.lit("missing"))
               .when(F.col("_least") == 0, F.lit("size_mismatch")))
    return found.filter((F.size("read1") > 1) | (F.size("read2") > 1)).withColumn("outcome", outcome).drop("_there", "_least")


def same_sized(samples: DataFrame) -> DataFrame:
    """Files (``file``, ``size_bytes``) of mergeable samples that have a sibling of the same mate and size.

    Only these can be copies of each other, so only these need a digest.
    """
    one = samples.filter(F.col("outcome").isNull()).select(
        *SAMPLE, F.explode(F.array("read1", "read2")).alias("_mate")).select(*SAMPLE, F.posexplode("_mate").alias("_n", "_f"), F.col("_mate").alias("_all"))
    twins = F.size(F.filter("_all", lambda f: f["size_bytes"] == F.col("_f.size_bytes"))) > 1
    return one.filter(twins).select(*SAMPLE, F.regexp_extract("_f.name", r".*_R([12])", 1).alias("mate"), "_f.file", "_f.size_bytes")


SAMPLE = ["run_id", "folder", "project_id", "sample_id"]


def copied_samples(twins: DataFrame, digests: DataFrame) -> DataFrame:
    """Samples with two files of one mate that hold the same bytes."""
    same = twins.join(digests.select(F.col("path").alias("file"), "md5"), "file").groupBy(*SAMPLE, "mate", "size_bytes", "md5").count()
    return same.filter("count > 1").select(*SAMPLE).distinct()


def information_forms(listing: DataFrame, rows: DataFrame, selected: DataFrame, digests: DataFrame, exports: DataFrame) -> DataFrame:
    """Files of projects due a checksum form, one row per sample: labels, archive addresses and digests.

    ``digests`` has ``path`` and ``md5`` of every file whose content is known.  ``finding`` is null for the
    rows of a form; else it says why the sample is left out.
    """
    due = selected.filter("checksum_sheet").select("run_id", "project_id")
    dates = manifest.first_rows(rows).select("run_id", F.col("first_run_date").alias("run_date")).distinct()
    files = catalog.with_file_keys(catalog.sample_files(listing.select("path", "run_id", "name"), suffix="gz")).join(due, ["run_id", "project_id"])
    known = mate_files(files).join(digests.select("path", "md5"), "path", "left")

    def of(mate: int, value: str | None = None) -> Column:
        own = F.col("mate") == mate
        return F.count_if(own) if value is None else F.max(F.when(own, F.col(value)))

    key = ["run_id", "project_id", "sample_id"]
    found = known.groupBy("run_id", "project_id", F.col("sample").alias("sample_id")).agg(
        of(1).alias("n1"), of(2).alias("n2"), *[of(m, c).alias(f"{c}{m}") for m in (1, 2) for c in ("target_name", "md5")])
    finding = (F.when((F.col("n1") == 0) | (F.col("n2") == 0), F.lit("mate_missing")).when((F.col("n1") > 1) | (F.col("n2") > 1), F.lit("several_files"))
               .when(F.col("md51").isNull() | F.col("md52").isNull(), F.lit("no_content")))
    labels = sheets.project_labels(sheets.match_exports(due, exports), exports).select(
        "run_id", "project_id", F.col("sample_key").alias("sample_id"), "label")

    def address(m: int) -> Column:
        return F.concat(F.lit(f"{ARCHIVE}/"), "project_id", F.lit("/"), "run_date", F.lit("/"), f"target_name{m}")

    return found.join(dates, "run_id", "left").join(labels, key, "left").select(
        *key, F.concat("project_id", F.lit("_SampleInformationForm_"), "run_date", F.lit(".csv")).alias("sheet_name"),
        F.coalesce("label", F.lit("")).alias("customer_label"), address(1).alias("read1_path"), address(2).alias("read2_path"),
        F.col("md51").alias("read1_md5"), F.col("md52").alias("read2_md5"), finding.alias("finding"))


def unnamed_files(listing: DataFrame, selected: DataFrame) -> DataFrame:
    """Files of projects due a checksum form that aren't named like a read file."""
    due = selected.filter("checksum_sheet").select("run_id", "project_id")
    files = catalog.with_file_keys(catalog.sample_files(listing.select("path", "run_id", "name"), suffix="gz"))
    return files.filter(~F.col("target_name").rlike(MATE_NAME)).join(due, ["run_id", "project_id"], "left_semi").select("run_id", "project_id", "path")

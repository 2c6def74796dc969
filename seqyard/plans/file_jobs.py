"""Jobs that hash or join read files by path, so files of any size pass and no content is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lanes, payload, reads, routing
from ..operators.ranking import position_within
from ..session import job_dir
from ..sources import objects
from ..sources.sinks import write_sheets, write_table
from ..sources.tables import Tables, table_path, work_dir

FORM_HEADER = ["LabID", "SampleID", "Read1 Path", "Read2 Path", "Read1 md5", "Read2 md5"]
JOINED_SCHEMA = "dst string, signature string, size_merged long, md5 string"


def merge_lanes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join the files of samples sequenced on several lanes into one file per mate.

    Merged files are written under their target names below the job's folder, and the lane files stay.
    Only files of one mate and equal size are hashed to find copies.  Both mates of a sample are merged
    or none.  Called again, the job merges only what is new or has changed; samples that can't be merged
    are written as findings.
    """
    t = Tables(spark, tables_dir)
    root = out_dir or work_dir(spark, "merge_lanes", table_path(tables_dir, "file_contents"))
    run = job_dir(spark, "merge_lanes")
    samples = write_table(lanes.split_samples(t.fastq_listing, objects.planned_files(t.file_contents, root)), f"{run}/samples")
    objects.store_files(t.file_contents, root, samples.filter("outcome is null").select(F.explode(F.concat("read1.file", "read2.file")).alias("file")))
    twins = write_table(lanes.same_sized(samples), f"{run}/same_sized")
    copies = write_table(lanes.copied_samples(twins, objects.file_digests(twins, "file", "size_bytes")), f"{run}/copies")
    samples = samples.join(copies.withColumn("_copy", F.lit("identical")), lanes.SAMPLE, "left").withColumn("outcome", F.coalesce("outcome", "_copy"))

    mates = samples.filter(F.col("outcome").isNull()).select(*lanes.SAMPLE, F.posexplode(F.array("read1", "read2")).alias("mate", "parts"))
    name = F.concat(F.lit(f"{root}/files/"), "run_id", F.regexp_replace("folder", "^/*", "/"), F.lit("/"), "sample_id", F.lit("_R"), F.col("mate") + 1, F.lit(".fastq.gz"))
    plan = write_table(mates.select(
        *lanes.SAMPLE, "mate", name.alias("dst"), F.col("parts.file").alias("sources"),
        F.aggregate("parts.size_bytes", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("size_bytes"),
        F.md5(F.to_json(F.struct("parts.file", "parts.size_bytes"))).alias("signature")), f"{run}/plan")
    empty = spark.createDataFrame([], JOINED_SCHEMA)
    empty.write.mode("append").parquet(f"{root}/joined")
    done = spark.read.schema(JOINED_SCHEMA).parquet(f"{root}/joined")
    new = write_table(objects.join_files(plan.join(done, ["dst", "signature"], "left_anti")), f"{run}/joined")
    new.filter("ok").join(plan.select("dst", "signature"), "dst").select("dst", "signature", "size_merged", "md5").write.mode("append").parquet(f"{root}/joined")

    done = spark.read.schema(JOINED_SCHEMA).parquet(f"{root}/joined").dropDuplicates(["dst", "signature"])
    merged = plan.join(done, ["dst", "signature"]).groupBy(*lanes.SAMPLE).agg(
        F.max(F.when(F.col("mate") == 0, F.col("md5"))).alias("read1_md5"), F.max(F.when(F.col("mate") == 1, F.col("md5"))).alias("read2_md5"))
    both = F.col("read1_md5").isNotNull() & F.col("read2_md5").isNotNull()
    result = samples.join(merged, lanes.SAMPLE, "left").select(
        *lanes.SAMPLE, "files", F.coalesce("outcome", F.when(both, F.lit("merged")).otherwise(F.lit("missing"))).alias("outcome"),
        F.when(both, F.col("read1_md5")).alias("read1_md5"), F.when(both, F.col("read2_md5")).alias("read2_md5"))
    result = write_table(result, f"{run}/results")
    write_table(result.filter("outcome <> 'merged'").select(*lanes.SAMPLE, F.col("outcome").alias("rule")), f"{run}/findings")
    return result


def sample_information_forms(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_root: str | None = None) -> DataFrame:
    """Checksum forms for customers: each sample's label, both file addresses and both MD5 digests.

    One CSV is written per project and run, in the order of the sample numbers.  With a ``files_root``
    the files are read from disk below it, whatever their size; else from the table of contents.
    Samples and files left out are written as findings, and the labelled rows of each form are counted.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or job_dir(spark, "sample_information_forms")
    selected = routing.select_projects(t.run_manifest, t.route_rules)
    if files_root is None:
        digests = payload.digests(t.file_contents)
    else:
        due = t.fastq_listing.filter(F.col("name").endswith(".gz")).select("path", objects.rebase("path", files_root).alias("file"), "size_bytes").distinct()
        digests = due.join(objects.file_digests(due, "file", "size_bytes").select(F.col("path").alias("file"), "md5"), "file")
    found = write_table(lanes.information_forms(t.fastq_listing, t.run_manifest, selected, digests, t.label_exports), f"{out}/samples")
    write_table(found.filter("finding is not null").select("run_id", "project_id", F.col("sample_id").alias("item"), F.col("finding").alias("rule"))
                .unionByName(lanes.unnamed_files(t.fastq_listing, selected).select("run_id", "project_id", F.col("path").alias("item"), F.lit("file_name").alias("rule"))),
                f"{out}/findings")
    number = F.nullif(F.regexp_extract("sample_id", r"([0-9]+)$", 1), F.lit("")).try_cast("decimal(38,0)")
    rows = position_within(found.filter("finding is null").drop("finding").withColumn("_number", number), ["run_id", "project_id"],
                           [F.col("_number").asc_nulls_last(), F.col("sample_id")])
    columns = ["sample_id", "customer_label", "read1_path", "read2_path", "read1_md5", "read2_md5"]
    rows = write_table(rows.select("run_id", "project_id", "sheet_name", "position", *columns), f"{out}/rows")
    labelled = F.col("customer_label") != ""
    write_table(rows.groupBy("run_id", "project_id", "sheet_name").agg(F.count_if(labelled).alias("labelled"), F.count_if(~labelled).alias("unmatched")), f"{out}/counts")
    named = rows.filter(F.col("sheet_name").isNotNull()).withColumn("_file", F.concat("run_id", F.lit("/"), "sheet_name"))
    write_table(write_sheets(named, f"{out}/sheets", "_file", ["position"], columns, FORM_HEADER), f"{out}/written")
    return rows


def check_read_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_root: str | None = None) -> DataFrame:
    """Check every read file before delivery: it unpacks, its reads are well-formed, and its mate has as many.

    Files are those with a content, run folders before the top-up pool.  With a ``files_root`` they are the
    listed ``.fastq.gz`` files and those of the pool, read from disk below it, whatever their size.  Files
    that must not go out are written as a list to hold back.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or job_dir(spark, "check_read_files")
    if files_root is None:
        pooled = t.payloads.select("path", "content").join(t.file_contents.select("path"), "path", "left_anti")
        checked = reads.check_contents(t.file_contents).unionByName(reads.check_contents(pooled))
    else:
        listed = t.fastq_listing.filter(F.col("name").endswith(".fastq.gz")).select("path", "size_bytes")
        files = listed.unionByName(t.pool_events.select("path", F.lit(None).cast("bigint").alias("size_bytes")))
        files = files.groupBy("path").agg(F.max("size_bytes").alias("size_bytes"))
        checked = reads.check_stored(files.withColumn("file", objects.rebase("path", files_root)))
    result = write_table(reads.with_mates(checked), f"{out}/files")
    write_table(result.filter("status <> 'ok'").select("path", "status"), f"{out}/hold_back")
    return result

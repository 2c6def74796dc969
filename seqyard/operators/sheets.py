"""Sample sheets built from the catalog, and customer labels filled into them.

Sheets are tables with a ``sheet_name`` column; ``sources.sinks.write_sheets`` writes
one ordered CSV per sheet.  Label exports are one long table of
(export_file, folder, row_no, sample_key, label) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import names as N
from ..functions.text import base_name, token
from ..session import checkpoint_root
from . import catalog, manifest
from .routing import split_s3

# Label exports are named 'exported_csv...csv'; the exports folder is preferred over the working folder.
EXPORT_PREFIX = "exported_csv"
FOLDER_RANK = {"exports": 0, "working": 1}
# Fixed cells of analysis and control sheets.
ANALYSIS_RUN_LABEL = "novaseqx"
CONTROL_RUN_LABEL = "novaseq"
ANALYSIS_GROUP = "00...AllSamples"
CONTROL_GROUP = "PositiveControls"
SEQ_TYPE = "illumina.pe"
# File names of the control sheet, and of one with files that still have their instrument names.
CONTROL_SHEET = "zr0000.ZRE.csv"
CONTROL_SHEET_NOT_RENAMED = "zr0000.ZRE_ERROR_WARNING_FILES_NOT_RENAMED.csv"
# Projects of the positive-control files that get rows in the control sheet.
POSITIVE_CONTROL_PROJECTS = ["ExtraP", "ExtraPZRE"]


def _folder_rank(folder: Column) -> Column:
    out = F.lit(len(FOLDER_RANK))
    for f, r in sorted(FOLDER_RANK.items(), key=lambda kv: -kv[1]):
        out = F.when(folder == f, F.lit(r)).otherwise(out)
    return out


def link_sheet(listing: DataFrame, plan: DataFrame, selected: DataFrame) -> DataFrame:
    """One row per sample of each linked project: empty label and two download URLs.

    ``plan`` is the delivery plan (link_base, region, run_date); ``selected``
    the step selection (link_sheet flag).
    """
    linked = (selected.filter("link_sheet").select("run_id", "project_id")
              .join(plan.filter(F.col("link_base").isNotNull())
                    .select("run_id", "project_id", "link_base", "region", "run_date"),
                    ["run_id", "project_id"], "inner"))
    ordered = catalog.order_samples(listing)
    rows = ordered.join(linked, ["run_id", "project_id"], "inner")
    bucket, prefix = split_s3(F.col("link_base"))
    base = F.concat(F.lit("https://"), bucket, F.lit(".s3."), F.col("region"), F.lit(".amazonaws.com/"),
                    prefix, F.col("sample_id"))
    return rows.select(
        "run_id", "project_id",
        F.concat(F.col("project_id"), F.lit("_Rawdatalinks_"), F.col("run_date"), F.lit(".csv")).alias("sheet_name"),
        "position", "sample_id", F.lit("").alias("customer_label"),
        F.concat(base, F.lit("_R1.fastq.gz")).alias("read1_url"),
        F.concat(base, F.lit("_R2.fastq.gz")).alias("read2_url"))


def analysis_files(listing: DataFrame, rows: DataFrame, selected: DataFrame) -> DataFrame:
    """Listed rows of projects due an analysis sheet, with sample number and canonical flag; repeated rows stay."""
    due = selected.filter("analysis_sheet").select("run_id", "project_id")
    runs = manifest.first_rows(rows).select("run_id", F.col("first_run_date").alias("run_date")).distinct()
    files = catalog.with_file_keys(listing.select("path", "run_id", "name").filter(N.is_sample_file("name", "path", "gz")))
    t2 = token("name", 2)
    return (files.join(due, ["run_id", "project_id"], "inner").join(runs, "run_id", "inner")
            .withColumn("num", F.when(t2.rlike(r"^[0-9]+$"), t2.try_cast("bigint")))
            .withColumn("canonical", F.col("target_name") == F.col("name")))


def analysis_sheet(listing: DataFrame, rows: DataFrame, selected: DataFrame) -> DataFrame:
    """One row per distinct sample number of each project due an analysis sheet."""
    files = analysis_files(listing, rows, selected)
    per_project = files.groupBy("run_id", "project_id").agg(
        F.bool_and("canonical").alias("_all_canonical"))
    nums = files.filter(F.col("num").isNotNull()).groupBy("run_id", "project_id", "num").agg(
        F.any_value("run_date").alias("run_date"))
    sheet = F.when(F.col("_all_canonical"), F.concat(F.col("project_id"), F.lit("_ADD_UNIQUE_LABELS.csv"))) \
        .otherwise(F.concat(F.col("project_id"), F.lit("_WARNING_FILES_NOT_RENAMED.csv")))
    return nums.join(per_project, ["run_id", "project_id"], "inner").select(
        "run_id", "project_id", sheet.alias("sheet_name"), "num",
        F.concat(F.lit(ANALYSIS_RUN_LABEL), F.col("run_date")).alias("run_label"),
        F.lit(ANALYSIS_GROUP).alias("group_id"), F.lit(SEQ_TYPE).alias("seq_type"),
        F.lit("").alias("unique_label"), F.lit("").alias("subgroup"))


def analysis_findings(listing: DataFrame, rows: DataFrame, selected: DataFrame) -> DataFrame:
    """File names of analysed projects that carry no sample number."""
    return (analysis_files(listing, rows, selected).filter(F.col("num").isNull())
            .select("run_id", "project_id", "path", F.lit("no_sample_number").alias("rule")).distinct())


def control_files(listing: DataFrame) -> DataFrame:
    """Listed rows of positive controls with the two name tokens that stand in the control sheet; repeated rows stay."""
    files = catalog.with_file_keys(listing.select("run_id", "name").filter(
        F.col("name").startswith(N.CONTROL_PREFIX) & F.col("name").endswith(N.SAMPLE_SUFFIX)))
    return (files.filter(F.col("project_id").isin(POSITIVE_CONTROL_PROJECTS))
            .select("run_id", token("target_name", 1).alias("token1"), token("target_name", 2).alias("token2"),
                    (F.col("target_name") == F.col("name")).alias("canonical"))
            .filter(F.col("token2").startswith("P")))


def control_sheet(listing: DataFrame) -> DataFrame:
    """Analysis rows for the positive controls of each run, ordered by control number."""
    pairs = control_files(listing).drop("canonical").distinct()
    run_date = F.substring(F.col("run_id"), 3, 6)
    ctrl_num = F.regexp_extract(F.col("token1"), r"^Extra([0-9]+)", 1).try_cast("bigint")
    w = Window.partitionBy("run_id").orderBy(ctrl_num.asc_nulls_last(), F.col("token2"), F.col("token1"))
    return pairs.select(
        "run_id", "token1", "token2", F.concat(F.lit(CONTROL_RUN_LABEL), run_date).alias("run_label"),
        F.concat(F.col("token1"), F.lit("."), F.col("token2")).alias("unique_label"),
        F.row_number().over(w).cast("bigint").alias("position"))


def analysis_package(listing: DataFrame, rows: DataFrame, selected: DataFrame, exports: DataFrame) -> DataFrame:
    """Rows of all analysis sheets with their customers' labels, and of the control sheets, each with its sheet's name.

    A sheet with a label in every row is called after its project; the others keep the name that asks for labels.
    """
    sheet = analysis_sheet(listing, rows, selected)
    labels = project_labels(match_exports(selected.filter("analysis_sheet"), exports), exports).select("run_id", "project_id", "sample_key", "label")
    key = F.concat("project_id", F.lit("_"), F.col("num").cast("string"))
    filled = (sheet.withColumn("sample_key", key).join(labels, ["run_id", "project_id", "sample_key"], "left")
              .withColumn("unique_label", F.coalesce("label", F.lit(""))).withColumn("labelled", F.col("unique_label") != ""))
    checkpoint_root(listing.sparkSession)
    filled = filled.checkpoint()    # read twice, and the listing only once for both
    whole = filled.groupBy("run_id", "project_id").agg(F.bool_and("labelled").alias("_whole"))
    name = F.when(F.col("_whole"), F.concat("project_id", F.lit(".csv"))).otherwise(F.col("sheet_name"))
    own = filled.join(whole, ["run_id", "project_id"]).withColumn("sheet_name", name).withColumn("position", F.col("num"))
    renamed = control_files(listing).groupBy("run_id").agg(F.bool_and("canonical").alias("_renamed"))
    controls = control_sheet(listing).join(renamed, "run_id").select(
        "run_id", F.when(F.col("_renamed"), F.lit(CONTROL_SHEET)).otherwise(F.lit(CONTROL_SHEET_NOT_RENAMED)).alias("sheet_name"),
        F.col("token2").alias("num"), F.col("token1").alias("project_id"), "run_label", F.lit(CONTROL_GROUP).alias("group_id"), F.lit(SEQ_TYPE).alias("seq_type"),
        "unique_label", F.lit("").alias("subgroup"), F.lit(True).alias("labelled"), "position")
    return own.withColumn("num", F.col("num").cast("string")).select(controls.columns).unionByName(controls)


def latest_labels(exports: DataFrame) -> DataFrame:
    """Per export file and sample key, the label of the last row wins (even an empty one)."""
    last = F.max_by(F.struct("label", "dialect"), "row_no")
    return (exports.filter(F.col("sample_key").isNotNull())
            .groupBy("export_file", "folder", "sample_key")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("rows"))
            .select("export_file", "folder", "sample_key", F.col("_last.label").alias("label"),
                    F.col("rows").cast("bigint").alias("rows"), F.col("_last.dialect").alias("dialect")))


def export_files(exports: DataFrame) -> DataFrame:
    return (exports.select("folder", "export_file", "dialect").filter(
        F.col("export_file").startswith(EXPORT_PREFIX) & F.col("export_file").endswith(".csv"))
        .dropDuplicates(["folder", "export_file"]))


def match_exports(projects: DataFrame, exports: DataFrame) -> DataFrame:
    """Each project's export, by whole name tokens; exports folder first, then smallest name.

    Theta matching is done as an equi-join: every export name is exploded into
    its distinct '_'/'.' tokens and joined to project ids.
    """
    files = export_files(exports)
    tokens = files.select("folder", "export_file", "dialect",
                          F.explode(F.array_distinct(F.split("export_file", r"[_.]"))).alias("project_id"))
    keys = projects.select("run_id", "project_id").distinct()
    matches = (keys.join(tokens, "project_id", "inner")
               .filter(F.col("export_file").contains(F.col("run_id"))))
    best = F.min_by(F.struct("folder", "export_file", "dialect"),
                    F.struct(_folder_rank(F.col("folder")), F.col("export_file")))
    chosen = matches.groupBy("run_id", "project_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("candidates"))
    return keys.join(chosen, ["run_id", "project_id"], "left").select(
        "run_id", "project_id", F.col("_b.folder").alias("folder"), F.col("_b.export_file").alias("export_file"),
        F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
        F.col("_b.dialect").alias("dialect"))


def project_labels(matched: DataFrame, exports: DataFrame) -> DataFrame:
    """Labels of each project's chosen export: (run_id, project_id, sample_key, label, dialect)."""
    chosen = matched.filter(F.col("export_file").isNotNull()).select("run_id", "project_id", "folder", "export_file")
    labels = latest_labels(exports.join(chosen, ["folder", "export_file"], "left_semi"))
    return (chosen
            .join(labels, ["folder", "export_file"], "inner")
            .select("run_id", "project_id", "sample_key", "label", "dialect", "folder", "export_file"))


def fill_labels(sheet: DataFrame, matched: DataFrame, exports: DataFrame) -> DataFrame:
    """Fill link-sheet labels from the matched export (dialect A skips empty labels)."""
    labels = project_labels(matched, exports).withColumnRenamed("sample_key", "sample_id")
    joined = sheet.join(labels.select("run_id", "project_id", "sample_id", "label", "dialect"),
                        ["run_id", "project_id", "sample_id"], "left")
    has_key = F.col("dialect").isNotNull()
    matched_a = has_key & (F.col("dialect") == "A") & F.col("label").isNotNull() & (F.col("label") != "")
    matched_b = has_key & (F.col("dialect") != "A")
    is_matched = matched_a | matched_b
    value = F.when(matched_a, F.col("label")).when(matched_b, F.coalesce(F.col("label"), F.lit(""))) \
        .otherwise(F.col("customer_label"))
    return joined.withColumn("customer_label", value).withColumn("matched", is_matched).drop("label", "dialect")


def fill_counts(filled: DataFrame) -> DataFrame:
    """Updated and unmatched rows per sheet."""
    return filled.groupBy("run_id", "project_id", "sheet_name").agg(
        F.count_if("matched").alias("updated"), F.count_if(~F.col("matched")).alias("unmatched"))


def clean_id_map(exports: DataFrame) -> DataFrame:
    """Per-sample id map from dialect-B exports: normalized labels and the reason a row is rejected."""
    rows = latest_labels(exports).filter(F.col("dialect") == "B")
    keep = (F.col("sample_key").isNotNull() & (F.col("sample_key") != "") & F.col("label").isNotNull()
            & (F.col("label") != "") & (F.col("label") != "0"))
    cleaned = F.translate(F.col("label"), ". \t", "-")
    reason = (F.when(~cleaned.contains("-") | ~cleaned.contains("STOOL"), F.lit("label"))
              .when(~F.col("sample_key").contains("zr") | ~F.col("sample_key").contains("_"), F.lit("id")))
    return rows.filter(keep).select("export_file", "folder", "sample_key", cleaned.alias("label"),
                                    reason.alias("reject_reason"))


def relabel_files(files: DataFrame, id_map: DataFrame) -> DataFrame:
    """Swap each file's lab id (first two name tokens) for the customer label.

    ``files`` has (run_id, project_id, name); ``id_map`` (run_id, project_id,
    sample_key, label) holds accepted labels.  A label mapped from two ids is a
    collision for both.  Names already starting with a known label are
    recognised by an equi-join on the start of the name, once for each length that
    the project's labels have; the longest label counts.
    """
    ids = id_map.select("run_id", "project_id", "sample_key", "label").distinct()
    label_ids = ids.groupBy("run_id", "project_id", "label").agg(F.count_distinct("sample_key").alias("_ids"))
    ids = ids.join(label_ids, ["run_id", "project_id", "label"], "inner")
    lab_id = F.concat_ws("_", token("name", 1), token("name", 2))
    by_id = (files.withColumn("_id", lab_id)
             .join(ids.withColumnRenamed("sample_key", "_id"), ["run_id", "project_id", "_id"], "left"))
    unmatched = by_id.filter(F.col("label").isNull()).select("run_id", "project_id", "name")
    known = ids.select("run_id", "project_id", "label").distinct()
    lengths = known.groupBy("run_id", "project_id").agg(F.collect_set(F.length("label")).alias("_lengths"))
    starts = (unmatched.join(lengths, ["run_id", "project_id"])
              .select("run_id", "project_id", "name", F.explode(F.filter("_lengths", lambda n: n <= F.length("name"))).alias("_n"))
              .withColumn("label", F.left("name", "_n")))
    already = (starts.join(known, ["run_id", "project_id", "label"], "left_semi")
               .groupBy("run_id", "project_id", "name").agg(F.max_by("label", "_n").alias("_known")))
    out = by_id.join(already, ["run_id", "project_id", "name"], "left")
    rest = F.substring(F.col("name"), F.length("_id") + 1, F.length("name"))
    outcome = (F.when(F.col("label").isNotNull() & (F.col("_ids") > 1), F.lit("collision"))
               .when(F.col("label").isNotNull(), F.lit("renamed"))
               .when(F.col("_known").isNotNull(), F.lit("already_renamed"))
               .otherwise(F.lit("not_found")))
    new_name = (F.when(outcome == "renamed", F.concat(F.col("label"), rest))
                .when(outcome == "already_renamed", F.col("name")))
    folder = F.when(outcome == "renamed", F.col("label")).when(outcome == "already_renamed", F.col("_known"))
    return out.select("run_id", "project_id", "name", outcome.alias("outcome"), new_name.alias("new_name"),
                      folder.alias("folder"))


def diff_exports(exports: DataFrame, left: str = "exports", right: str = "working") -> DataFrame:
    """Cell differences between the two copies of an export, by row position, null-safe."""
    both = (exports.filter(F.col("folder").isin(left, right)).groupBy("export_file")
            .agg(F.count_distinct("folder").alias("_f")).filter(F.col("_f") == 2).select("export_file"))
    cells = (exports.join(both, "export_file", "left_semi")
             .select("export_file", "folder", "row_no", "sample_key", "label")
             .unpivot(["export_file", "folder", "row_no"], ["sample_key", "label"], "column", "value"))
    lhs = cells.filter(F.col("folder") == left).select("export_file", "row_no", "column",
                                                       F.col("value").alias("left_value"))
    rhs = cells.filter(F.col("folder") == right).select("export_file", "row_no", "column",
                                                        F.col("value").alias("right_value"))
    return (lhs.join(rhs, ["export_file", "row_no", "column"], "full_outer")
            .filter(~F.col("left_value").eqNullSafe(F.col("right_value")))
            .select("export_file", "row_no", "column", "left_value", "right_value"))


def sheet_project(sheet_path: Column | str) -> Column:
    """Project of a returned sheet: its file name before the first '_' or '.'."""
    return F.regexp_extract(base_name(sheet_path), r"^([^_.]*)", 1)


def label_coverage(filled: DataFrame) -> DataFrame:
    """Per linked project: samples, samples labelled from the matched export, and the labelled share.

    ``filled`` is the output of ``fill_labels``.  A project whose share is
    below one still has samples the customer has not named, so its link
    sheet goes out with empty labels unless the export is chased.
    """
    per = filled.groupBy("run_id", "project_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("samples"),
        F.count_if(F.col("matched") & (F.coalesce("customer_label", F.lit("")) != "")).cast("bigint").alias("labelled"))
    return per.withColumn("share", F.round(F.col("labelled").cast("double") / F.col("samples"), 4))

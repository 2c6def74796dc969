"""From crawled documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept, and the folder of tables.  All but
the last return the columns of ``documents``.  ``run`` writes every stage's result to shared storage
and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqyard.llm.packing import pack_documents
from seqyard.llm.quality_rules import quality_rules, trusted_ids
from seqyard.llm.repeats import without_repeats
from seqyard.llm.shingle_join import similar_documents
from seqyard.llm.surrogates import with_surrogates
from seqyard.llm.work import may_be_among, table, written


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or read unlike those labelled good."""
    judged = quality_rules(docs, trusted_ids(spark.read.parquet(table(tables_dir, "labels"))))
    return judged.where("kept").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share 80 percent of their five-word shingles, keep the one with the smallest id.

    Of rows that repeat its id and text, one stays.
    """
    judged = written(similar_documents(docs).groupBy("doc_id", "text_hash")
                     .agg(F.bool_and("leads").alias("leads"), F.count(F.lit(1)).alias("n")).where("not leads or n > 1"), "judged")
    rows = may_be_among(docs.withColumn("_hash", F.xxhash64("text")), F.col("_hash"), judged.select("text_hash"), "_judged")
    gone = judged.where("not leads").select(F.col("doc_id").alias("_id"), "text_hash")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("text_hash"))
    left = rows.where("_judged").join(gone, same, "left_anti").dropDuplicates(["doc_id", "_hash"])
    return rows.where("not _judged").union(left).select(docs.columns)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of 200 bytes or more that also stand elsewhere."""
    left = without_repeats(docs, as_text=True).withColumnRenamed("kept", "text")
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def no_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return with_surrogates(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut documents into token pieces and pack them, with their token ids, into sequences of 2048 tokens."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("shingle join", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("surrogates", no_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(table(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs

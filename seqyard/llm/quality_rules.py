"""Judge documents by simple rules and by how much they read like trusted text.

Every document's words and word pairs are hashed into a fixed number of buckets.  Two multinomials
are counted over them: one over all documents, one over the trusted ones.  There are many more buckets
than common n-grams, so rare spoilt ones seldom share a bucket with them.  A document's score is the mean
log-likelihood ratio of its n-grams, so length does not matter; it is kept if the score reaches a fixed
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import U, Words, chunks
from .work import table

BUCKET_BITS = 22
SMOOTHING = 1.0        # n-grams added to the found and the expected trusted count of each bucket
MIN_SCORE = -0.35      # nats an n-gram: good text held out of the trusted stays above it, spoilt text below
MIN_WORDS = 20
MAX_REPEATED_PCT = 30  # share of words in repeated windows
WINDOW = 8
TRUSTED_DOCS = 20_000  # documents that the trusted multinomial is counted on, at most
SLICE = 1 << 16        # buckets that a task hands over at once
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document of every word and word pair."""
    pairs, at = words.windows(2)
    hashes = np.concatenate([words.hash, pairs])
    return (hashes >> U(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([words.doc, words.doc[at]])


def ngram_counts(docs: DataFrame, text: str, key: str, trusted: DataFrame) -> pa.Table:
    """N-grams in each bucket over all documents (``n``) and over the trusted ones (``good``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), dtype=np.uint32)    # a task has far fewer n-grams than that
        for batch in batches:
            good = batch.column("_good").to_numpy(zero_copy_only=False)
            for start, texts in chunks(t.as_py() for t in batch.column("_text")):
                bucket, doc = ngrams(Words(texts))
                np.add.at(total[0], bucket, 1)
                np.add.at(total[1], bucket[good[start + doc]], 1)
        for first in range(0, 1 << BUCKET_BITS, SLICE):
            n, own = total[:, first:first + SLICE]
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"bucket": first + at, "n": n[at].astype(np.int64), "good": own[at].astype(np.int64)})

    good_keys = F.broadcast(trusted.select(key).distinct().orderBy(F.xxhash64(key), key).limit(TRUSTED_DOCS)
                            .withColumn("_good", F.lit(True)))
    rows = (docs.select(key, F.col(text).alias("_text")).join(good_keys, key, "left")
            .select("_text", F.coalesce("_good", F.lit(False)).alias("_good")))
    counted = rows.mapInArrow(count, "bucket bigint, n bigint, good bigint")
    # At most one row for each bucket comes to the driver.
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).toArrow()


def log_ratios(counts: pa.Table) -> np.ndarray:
    """Log of trusted over raw probability for each bucket.

    The trusted count is compared with the one expected from the raw count.  Smoothing adds the same to
    both, whatever the number of buckets: n-grams too rare to be expected in trusted text say little, and
    without trusted documents all are 0.
    """
    share = float(pc.sum(counts["good"]).as_py() or 0) / max(float(pc.sum(counts["n"]).as_py() or 0), 1)
    out = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    for batch in counts.to_batches(SLICE):    # a few at a time, as there are millions of buckets
        bucket, n, good = (batch.column(c).to_numpy() for c in ("bucket", "n", "good"))
        out[bucket] = np.log((good + SMOOTHING) / (n * share + SMOOTHING))
    return out


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def measures(texts: list[bytes], ratios: np.ndarray) -> pd.DataFrame:
    words = Words(texts)
    docs = len(texts)
    owner = np.repeat(np.arange(docs), np.diff(words.offsets))
    letters = ~words.blank & (words.bytes & 0xC0 != 0x80)
    windows, at = words.windows(WINDOW)
    again = pd.DataFrame({"d": words.doc[at], "h": windows}).duplicated(keep=False).to_numpy()
    covered = np.zeros(len(words.hash) + 1, dtype=np.int64)
    np.add.at(covered, at[again], 1)
    np.add.at(covered, at[again] + WINDOW, -1)
    bucket, doc = ngrams(words)
    n = np.bincount(doc, minlength=docs)
    return pd.DataFrame({
        "n_words": np.diff(words.first),
        "word_chars": np.bincount(owner[letters], minlength=docs),
        "n_symbols": np.bincount(owner[SYMBOLS[words.bytes]], minlength=docs),
        "n_dup_lines": [repeated_lines(t) for t in texts],
        "n_repeat_words": np.bincount(words.doc[np.cumsum(covered[:-1]) > 0], minlength=docs),
        "score": np.bincount(doc, weights=ratios[bucket], minlength=docs) / np.maximum(n, 1),
    })


def quality_rules(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id",
                  min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with each row's measures and verdict added.

    ``trusted`` lists in ``key`` documents known to be good; of more than ``TRUSTED_DOCS`` those
    with the smallest hashes are used.  Added are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in eight-word windows that
    occur twice or more), ``score``, ``base_failed`` (under 20 words, or over 30 % of them
    repeated) and ``kept``.  Columns of ``docs`` with these names are replaced.  Null and empty
    texts have no words and fail.  Without trusted documents every score is 0 and passes.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(ngram_counts(docs, text, key, trusted)))
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, texts in chunks(batch[text]):
                own = batch.iloc[start:start + len(texts)].reset_index(drop=True)
                yield pd.concat([own, measures(texts, ratios.value)], axis=1)

    rows = docs.drop("base_failed", "kept", *made)
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    counts = ", ".join(f"{c} bigint" for c in made[:-1])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    return (rows.mapInPandas(judge, f"{own}, {counts}, score double").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents that every label they have calls good."""
    return labels.groupBy("doc_id").agg(F.min("quality").alias("q")).where("q = 1 and doc_id is not null").select("doc_id")


def documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document; documents labelled good are the trusted text."""
    docs = spark.read.parquet(table(tables_dir, "documents")).select("doc_id", "text")
    judged = quality_rules(docs, trusted_ids(spark.read.parquet(table(tables_dir, "labels"))))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")

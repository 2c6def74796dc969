"""Find near-duplicate vectors with balanced binary codes.

Rotations learned on a sample (iterative quantisation) turn each vector into bits that split the data
evenly and keep neighbours alike.  The bits are cut into several short codes, one for each Hamming
table; vectors that share a code in any table are compared by their original values.  A pair that meets
in several tables counts only in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .links import forest
from .work import components, table, whole_groups, written

SAMPLE = 20_000    # vectors the rotations are learned on, at most
CODE_BITS = 12     # bits of a code at least; a table has so many buckets for each label
BUCKET = 256       # vectors a bucket should hold on average at most; codes grow with the data to keep it
TABLES = 16
BLOCK = 512        # vectors compared with each other at once


def learn_rotations(sample: np.ndarray, bits: int, seed: int = 7, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the sample and a projection to at least ``bits`` signs.

    Each rotation starts at random on the principal axes and alternates between taking signs and
    turning the axes towards them.  A further rotation gives further, different bits.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    projected, parts = centred @ axes.T, []
    while sum(p.shape[1] for p in parts) < bits:
        turn = np.linalg.qr(rng.normal(size=(len(axes), len(axes))))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.sign(projected @ turn).T @ projected)
            turn = (u @ v).T
        parts.append(axes.T @ turn)
    return mean, np.hstack(parts)[:, :bits]


def codes(unit: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The code of each vector in every table."""
    bits = ((unit - mean) @ projection > 0).reshape(len(unit), TABLES, -1)
    return bits @ (1 << np.arange(bits.shape[2]))


def unit_vectors(vectors: pd.Series, length: int) -> np.ndarray:
    """Vectors of length 1, shorter ones filled up with zeros."""
    v = np.zeros((len(vectors), length))
    for i, x in enumerate(vectors):
        v[i, :len(x)] = x
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """For each row: ``key``, ``n_links`` and ``component_id``, the smallest ``key`` that links reach.

    Only vectors with equal, non-null labels are compared.  Null, empty and zero vectors and those
    with null or non-finite components have no links.  Equal vectors are compared as one; each of
    them is a link of the others.  Vectors of different lengths are told apart like different labels.
    """
    rows = written(vectors.select(F.col(key).alias("key"), F.col(vector).alias("v"), F.col(label).alias("label"))
                   .withColumn("node", F.xxhash64("label", "v")), "vectors")
    longest = rows.agg(F.max(F.size("v"))).first()[0]
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("good", F.coalesce(finite & F.col("label").isNotNull(), F.lit(False)))
    counted = written(rows.where("good").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("least")), "copies")
    distinct = written(rows.where("good").join(counted, "node").where(F.col("key").eqNullSafe(F.col("least")))
                       .select("node", "label", "v", "copies").dropDuplicates(["node"]), "distinct")

    sample = distinct.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("v").toPandas()["v"]
    if not len(sample):
        return rows.select(F.col("key").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("key").alias("component_id"))
    bits = max(CODE_BITS, int(np.ceil(np.log2(distinct.count() / BUCKET))))
    mean, projection = learn_rotations(unit_vectors(sample, longest), TABLES * bits)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = codes(unit_vectors(batch["v"], longest), mean, projection)
            yield batch[["node"]].assign(codes=list(own))

    coded = written(distinct.select("node", "v").mapInPandas(encode, "node bigint, codes array<int>"), "codes")
    labelled = coded.join(distinct.select("node", F.xxhash64("label", F.size("v")).alias("label")), "node")
    buckets = labelled.select("node", F.posexplode("codes").alias("t", "code"), F.col("label"))
    buckets = written(buckets.select("node", "t", F.xxhash64("label", "t", "code").alias("bucket")), "buckets")
    sizes = written(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "sizes")
    # Blocks of a large bucket meet in pairs, so a task never holds more than two blocks.
    blocks = F.ceil(F.col("n") / BLOCK)
    home, other = F.pmod(F.xxhash64("node"), blocks), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
    met = (buckets.join(sizes, "bucket").withColumn("home", home).withColumn("other", other)
           .select("node", "t", "bucket", "home", F.least("home", "other").alias("low"), F.greatest("home", "other").alias("high")))
    full = met.join(coded.join(distinct, "node"), "node").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own in whole_groups(batches, ["bucket", "low", "high"]):
            if len(own) < 2:
                continue
            v, code = np.stack(own["v"]).astype(float), np.stack(own["codes"])
            unit = v / np.linalg.norm(v, axis=1, keepdims=True)
            close = unit @ unit.T >= min_cosine
            np.fill_diagonal(close, False)
            t, block = int(own["t"].iloc[0]), own["home"].to_numpy()
            if own["low"].iloc[0] != own["high"].iloc[0]:
                close &= block[:, None] != block  # pairs in one block meet elsewhere
            for earlier in range(t):
                close &= code[:, earlier][:, None] != code[:, earlier]
            linked = np.flatnonzero(close.any(axis=1))
            if len(linked):
                node = own["node"].to_numpy()
                found = np.array(forest(len(own), lambda i, left: close[i, left]))
                yield pd.DataFrame({"a": node[linked], "n": close[linked] @ own["copies"].to_numpy()})
                yield pd.DataFrame({"a": node[found[:, 0]], "b": node[found[:, 1]]})

    pairs = written(full.mapInPandas(lambda it: (x.reindex(columns=["a", "b", "n"]).astype("Int64") for x in compare(it)),
                                     "a bigint, b bigint, n bigint"), "pairs")
    links = written(pairs.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")), "links")
    reached = written(components(pairs.where("b is not null").select("a", "b")), "reached")
    rooted = written(counted.join(reached, "node", "left").join(links, "node", "left")
                     .select("node", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                             F.coalesce("component", "node").alias("root"), "least"), "rooted")
    smallest = written(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "smallest")
    known = written(rooted.join(smallest, "root").select("node", "n_links", "component_id"), "known")
    at = F.when(F.col("good"), F.col("node"))
    return rows.withColumn("node", at).join(known, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"))


def embeddings_by_nearness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the first of each group is kept."""
    found = near_duplicates(spark.read.parquet(table(tables_dir, "embeddings")))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

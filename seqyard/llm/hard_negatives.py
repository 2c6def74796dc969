"""Mine hard negatives: rows of other labels that score almost as high as a query's own positives.

Scores are inner products.  Every vector is cut into equal segments, and each segment is summed up by
its mean and its deviation.  The product of two means, plus or minus the product of the deviations,
bounds what the segment adds to a score, so most pairs are ruled out before they are scored.  What one
level of segments cannot rule out goes to the next, finer one.

Queries are taken in blocks of a fixed size.  A block meets all rows where they lie; only the best rows
of each query leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .work import written

SEGMENTS = (1, 4, 16)     # segments of a vector, level by level
QUERIES = 50_000          # queries in a block, about
TILE = (256, 4096)        # queries and rows that are compared at once
FIRST_SHARE = 16          # one row of so many is searched first; the scores found there rule out most others


def summaries(v: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of the segments at every level, scaled so that their products add up to scores."""
    levels = []
    for n in SEGMENTS:
        parts = v.reshape(len(v), n, -1)
        scale = np.sqrt(parts.shape[2])
        levels.append((parts.mean(axis=2) * scale, parts.std(axis=2) * scale))
    return levels


def stacked(vectors: pd.Series, scale: int) -> np.ndarray:
    """Whole-number components, filled up with zeros to full segments."""
    v = np.floor(np.stack(vectors).astype(float) * scale)
    return np.pad(v, ((0, 0), (0, -v.shape[1] % SEGMENTS[-1] or (0 if v.shape[1] else SEGMENTS[-1]))))


def possible(queries: list, rows: list, allowed: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Queries and rows of a tile that still have a partner after all levels.

    A pair lives on while its score may reach the query's ``low`` without certainly passing its ``high``.
    """
    q, r = np.arange(len(allowed)), np.arange(allowed.shape[1])
    for (mean_q, dev_q), (mean_r, dev_r) in zip(queries, rows):
        keep_q, keep_r = allowed.any(axis=1), allowed.any(axis=0)
        q, r, allowed = q[keep_q], r[keep_r], allowed[keep_q][:, keep_r]
        if not len(q):
            break
        centre, radius = mean_q[q] @ mean_r[r].T, dev_q[q] @ dev_r[r].T
        radius += 1e-9 * (np.abs(centre) + radius) + 1e-6    # rounding never rules out a pair
        allowed = allowed & (centre + radius >= low[q, None]) & (centre - radius <= high[q, None])
    return q[allowed.any(axis=1)], r[allowed.any(axis=0)]


def best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The first ``k`` rows of each query and slot: higher scores first, ties by smaller id."""
    order = np.lexsort((found["id"], -found["score"], found["slot"], found["query"]))
    found = found.iloc[order]
    return found[found.groupby(["query", "slot"]).cumcount().to_numpy() < k]


class Block:
    """Queries of one vector length.  Each asks, slot by slot, for the best rows with scores from ``low`` to ``high``."""

    def __init__(self, queries: pd.DataFrame, scale: int):
        self.key, self.label = queries["key"].to_numpy(), queries["label"].to_numpy()
        self.low, self.high = np.stack(queries["low"]).astype(float), np.stack(queries["high"]).astype(float)
        self.v = stacked(queries["v"], scale)
        self.levels = summaries(self.v)

    def search(self, rows: pd.DataFrame, scale: int, same: bool, k: int) -> Iterator[pd.DataFrame]:
        """Rows of one batch that may be among the first ``k``, at most ``k`` a slot and tile but for ties."""
        for start in range(0, len(rows), TILE[1]):
            part = rows.iloc[start:start + TILE[1]]
            key, label, v = part["key"].to_numpy(), part["label"].to_numpy(), stacked(part["v"], scale)
            levels = summaries(v)
            for at in range(0, len(self.key), TILE[0]):
                own = slice(at, at + TILE[0])
                low, high = self.low[own], self.high[own]
                allowed = (self.label[own, None] == label) == same
                if same:
                    allowed &= self.key[own, None] != key
                q, r = possible([(m[own], d[own]) for m, d in self.levels], levels, allowed, low.min(axis=1), high.max(axis=1))
                if not len(q):
                    continue
                allowed, scores = allowed[q][:, r], self.v[at + q] @ v[r].T
                for slot in range(low.shape[1]):
                    fits = allowed & (scores >= low[q, slot, None]) & (scores <= high[q, slot, None])
                    if fits.shape[1] > k:
                        cut = np.partition(np.where(fits, scores, -np.inf), -k, axis=1)[:, -k, None]
                        fits &= scores >= cut
                    i, j = np.nonzero(fits)
                    if len(i):
                        yield pd.DataFrame({"query": at + q[i], "slot": slot, "score": scores[i, j], "id": key[r[j]]})

    def raise_low(self, found: pd.DataFrame, k: int) -> None:
        """Once a slot has ``k`` rows, later ones must score as high as the last of them."""
        last = found[found.groupby(["query", "slot"]).cumcount().to_numpy() == k - 1]
        at = last["query"].to_numpy(), last["slot"].to_numpy()
        self.low[at] = np.maximum(self.low[at], last["score"].to_numpy())


def best_rows(rows: DataFrame, queries: pd.DataFrame, ranges: DataFrame, scale: int, same: bool, k: int) -> DataFrame:
    """For every range its first ``k`` rows of the query's label or, if not ``same``, of other labels.

    ``ranges`` holds ``query``, ``slot``, ``low`` and ``high`` for one block of queries.  Returns
    ``query``, ``slot``, ``id`` and ``score``.
    """
    asked = ranges.toArrow().to_pandas().sort_values("slot").groupby("query").agg({"low": list, "high": list})
    slots = int(asked["low"].map(len).max()) if len(asked) else 0
    for name, none in (("low", np.inf), ("high", -np.inf)):
        asked[name] = [x + [none] * (slots - len(x)) for x in asked[name]]
    asked = rows.sparkSession.sparkContext.broadcast(queries.merge(asked, left_on="key", right_index=True))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_length = {n: Block(own, scale) for n, own in asked.value.groupby(asked.value["v"].map(len))}
        held: dict[int, pd.DataFrame] = {}
        for batch in batches:
            for n, part in batch.groupby(batch["v"].map(len)):
                if n in by_length and (new := list(by_length[n].search(part, scale, same, k))):
                    held[n] = best(pd.concat([*([held[n]] if n in held else []), *new]), k)
                    by_length[n].raise_low(held[n], k)
        for n, found in held.items():
            yield found.assign(query=by_length[n].key[found["query"].to_numpy()],
                               score=found["score"].clip(-2.0**62, 2.0**62).astype("int64"))

    return rows.mapInPandas(search, "query bigint, slot int, score bigint, id bigint")


def searched(rows: DataFrame, queries: pd.DataFrame, ranges: DataFrame, scale: int, same: bool, k: int) -> DataFrame:
    """``best_rows`` of all rows with their ``place`` from 1.  A small share of the rows comes first, as a bar for the others."""
    part = F.pmod(F.xxhash64("key"), F.lit(FIRST_SHARE))
    place = F.row_number().over(Window.partitionBy("query", "slot").orderBy(F.desc("score"), "id"))
    first = written(best_rows(rows.where(part == 0), queries, ranges, scale, same, k)
                    .withColumn("place", place).where(F.col("place") <= k), "first")
    bar = first.where(F.col("place") == k).select("query", "slot", "score")
    ranges = ranges.join(bar, ["query", "slot"], "left").select("query", "slot", F.greatest("low", "score").alias("low"), "high")
    found = first.drop("place").union(best_rows(rows.where(part != 0), queries, ranges, scale, same, k))
    return written(found.withColumn("place", place).where(F.col("place") <= k), "found")


def hard_negatives(vectors: DataFrame, is_query: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of every row for which ``is_query`` holds.

    Components become whole numbers, floor(``scale`` * x), so scores are exact (up to 2**53) and the
    same on every machine.  A query's positives are its first ``positives`` other rows with its label.
    For each of them, the first ``negatives`` rows with another label are returned whose score is
    between ``low`` and ``high`` percent of the positive's.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``, all whole numbers.  Rows with a null key, label or vector or with a null or
    non-finite component take no part.  Vectors of different lengths are not compared.  Of queries that
    repeat a key, the one with the smallest vector counts; a row is never its own positive.  An empty
    table gives an empty result, and further columns are ignored.
    """
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = written(vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
                   .select(F.col(key).cast("bigint").alias("key"), F.col(vector).alias("v"), F.xxhash64(label).alias("label"),
                           is_query.alias("asks")), "vectors")
    # Of equal vectors with one label only those with the smallest ids can be returned.
    copy = F.row_number().over(Window.partitionBy("label", "v").orderBy("key"))
    distinct = written(rows.select("key", "v", "label").withColumn("copy", copy)
                       .where(F.col("copy") <= max(positives + 1, negatives)).drop("copy"), "distinct")
    asking = rows.where("asks").groupBy("key").agg(F.min(F.struct("v", "label")).alias("own")).select("key", "own.*")
    asking = written(asking, "queries")
    blocks = -(-asking.count() // QUERIES) or 1    # keys are distinct, so their hashes fill all blocks alike

    results = []
    for block in range(blocks):
        own = asking.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block)
        queries = own.select("key", "v", "label").toArrow().to_pandas()
        anything = own.select(F.col("key").alias("query"), F.lit(0).alias("slot"),
                              F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
        near = (searched(distinct, queries, anything, scale, True, positives)
                .select("query", (F.col("place") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
        ranges = near.select("query", "slot", F.ceil(F.col("positive_score") * low / 100).cast("double").alias("low"),
                             F.floor(F.col("positive_score") * high / 100).cast("double").alias("high"))
        found = searched(distinct, queries, ranges, scale, False, negatives)
        results.append(near.join(found, ["query", "slot"]).select(
            F.col("query").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")))
    return reduce(DataFrame.union, results)

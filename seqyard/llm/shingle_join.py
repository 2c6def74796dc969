"""Group documents whose sets of word shingles are alike, by exact Jaccard similarity.

Two similar sets differ in few shingles.  Dealt by hash over more parts than that, some parts are equal in
both, so documents only meet if they share the signature of a whole part.  A document may leave out as many
parts as it has beyond those that can differ; it leaves out the parts that most others have too, so texts
that only share some phrases do not meet.  Where documents meet, shingles are
hashed into groups, and a document becomes a point of group counts.  Two documents share at most the
sum of the smaller counts; boxes around the points bound that sum for many documents at once.  Pairs that
survive the bound are verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .links import group_links
from .words import MULTIPLIER, U, Words, chunks, mixed
from .work import components, may_be_among, release, table, written

POINT_BITS = 8     # 256 coordinates: random sets of 10,000 shingles are still told apart
LEAF = 16          # points in a leaf of the tree
SPARE = 1.2        # parts for each one that may differ; as many as are spare can be left out
REMEMBERED = 200_000  # sets whose copies a task leaves unsigned


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text, A-Z lower-cased; a shorter text is one shingle."""
    words = Words([t.lower() for t in texts])
    hashes, at = words.windows(width)
    cuts = np.searchsorted(words.doc[at], np.arange(len(texts) + 1)) if len(at) else np.zeros(len(texts) + 1, dtype=int)
    out = []
    for d, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a == b and words.first[d] < words.first[d + 1]:
            whole = np.array([words.first[d + 1] - words.first[d]], dtype=U)
            for h in words.hash[words.first[d]:words.first[d + 1]]:
                whole = whole * MULTIPLIER + h
            out.append(mixed(whole))
        else:
            out.append(np.unique(hashes[a:b]))
    return out


def fingerprint(shingles: np.ndarray) -> int:
    """A number for the whole set."""
    return int(mixed(np.array([np.sum(mixed(shingles + MULTIPLIER)) + U(len(shingles))])).view(np.int64)[0])


def signed_parts(sets: list[np.ndarray], pct: int) -> list[list[np.ndarray]]:
    """Numbers for the parts of each set, the largest parts first, once for each level the set belongs to.

    A set of n shingles differs from a similar one in at most ``(100 - pct) * n / pct``.  Both are dealt
    over the same parts, whose number depends on the level, the power of two below the larger set's size.
    A set that may have larger partners beyond its power of two belongs to their level too.  In whatever
    order all sets rank parts, one part more than may differ is enough: the first part that is equal in
    both is then among those of both.  Empty parts rank last and are listed only if there are too few others.
    """
    size = np.array([len(s) for s in sets], dtype=np.int64)
    differ = (100 - pct) * size // pct
    level = np.frexp(np.maximum(size, 1))[1].astype(np.int64)
    highest = np.frexp(np.maximum(100 * size // pct, 1))[1]
    out: list[list[np.ndarray]] = [[] for _ in sets]
    while len(own := np.flatnonzero((differ > 0) & (level <= highest))):
        flat = np.concatenate([sets[d] for d in own])
        parts = (SPARE * ((100 - pct) * (1 << level[own]) // pct + 1)).astype(np.int64) + 1
        first = np.cumsum(parts) - parts
        # Sets are sorted, so the shingles of a part follow each other.
        part = ((flat >> U(32)) * np.repeat(parts, size[own]).astype(U) >> U(32)).astype(np.int64)
        at = np.repeat(first, size[own]) + part
        count = np.bincount(at, minlength=parts.sum())
        total = np.concatenate([np.zeros(1, dtype=U), np.cumsum(mixed(flat), dtype=U)])
        end = np.cumsum(count)
        doc = np.repeat(np.arange(len(own)), parts)
        number = np.arange(len(count)) - first[doc]
        signed = mixed(total[end] - total[end - count] + mixed((level[own][doc] << 40 | number).astype(U)))
        order = np.lexsort((number, -count, doc))
        listed = np.maximum(np.add.reduceat((count > 0).astype(np.int64), first), differ[own] + 1)
        for d, start, n in zip(own.tolist(), first.tolist(), listed.tolist()):
            out[d].append(signed[order[start:start + n]])
        level[own] += 1
    return out


def signatures(sets: list[np.ndarray], pct: int) -> list[np.ndarray]:
    """The largest parts of each set, as many as are enough; different sets that are similar have one in common."""
    return [np.concatenate([np.empty(0, dtype=U), *(own[:(100 - pct) * len(s) // pct + 1] for own in levels)])
            for s, levels in zip(sets, signed_parts(sets, pct))]


def meetings(described: DataFrame, pct: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all similar sets among ``described``: ``node``, ``n`` and ``signed`` parts.

    Every set leaves out its most common parts, as many as it has to spare.  Parts of no other set count as
    the rarest, so a set with more of them than may differ meets nobody.
    """
    spare = F.size("own") - F.expr(f"{100 - pct} * n div {pct}").cast("int") - 1
    parts = (described.select("node", "n", F.explode("signed").alias("own"))
             .select("node", spare.alias("spare"), F.explode("own").alias("signature")))
    same = Window.partitionBy("signature")
    shared = (parts.withColumns({"least": F.min("node").over(same), "most": F.max("node").over(same), "times": F.count("node").over(same)})
              .where("least < most").select("node", "spare", "signature", "times").distinct())
    # Levels with equally many spare parts are ranked together, which leaves out fewer of each.
    common = F.row_number().over(Window.partitionBy("node", "spare").orderBy(F.desc("times"), "signature"))
    return (shared.withColumn("rank", common).where("rank > spare").withColumn("least", F.min("node").over(same))
            .where("node > least").select(F.col("node").alias("a"), F.col("least").alias("b")))


def point(shingles: np.ndarray) -> bytes:
    """Group counts as 16-bit numbers.  A set too large for them gets the largest ones, which exclude nothing."""
    if len(shingles) > 0xFFFF:
        return b"\xff" * (2 << POINT_BITS)
    return np.bincount((shingles >> U(64 - POINT_BITS)).astype(np.int64), minlength=1 << POINT_BITS).astype("<u2").tobytes()


class PointTree:
    """Leaves of points sorted by set size, each with its upper corner and smallest size."""

    def __init__(self, rows: pd.DataFrame, pct: int):
        self.pct = pct
        self.size = rows["n"].to_numpy(dtype=np.int64)
        self.points = np.frombuffer(b"".join(rows["point"]), dtype="<u2").reshape(len(rows), -1)
        order = np.argsort(self.size, kind="stable")
        self.leaf = np.empty(len(rows), dtype=np.int64)
        self.leaf[order] = np.arange(len(rows)) // LEAF
        starts = np.arange(0, len(rows), LEAF)
        self.upper = np.maximum.reduceat(self.points[order], starts)
        self.least = np.minimum.reduceat(self.size[order], starts)

    def enough(self, i: int, corners: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the sum of the smaller counts allows the similarity."""
        shared = np.minimum(corners, self.points[i]).sum(axis=1, dtype=np.int64)
        return shared * (100 + self.pct) >= self.pct * (self.size[i] + sizes)

    def __call__(self, i: int, others: np.ndarray) -> np.ndarray:
        out = self.enough(i, self.upper, self.least)[self.leaf[others]]
        inside = others[out]
        out[out] = self.enough(i, self.points[inside], self.size[inside])
        return out


def exact(rows: pd.DataFrame, pct: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Links by the whole sets."""
    sets = [np.frombuffer(s, dtype="<u8") for s in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        out = 100 * np.minimum(sizes[others], sizes[i]) >= pct * np.maximum(sizes[others], sizes[i])
        if out.any():
            near = others[out]
            flat = np.concatenate([sets[j] for j in near])
            at = np.minimum(np.searchsorted(sets[i], flat), sizes[i] - 1)
            shared = np.add.reduceat((sets[i][at] == flat).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            out[out] = 100 * shared >= pct * (sizes[near] + sizes[i] - shared)
        return out
    return linked


def similar(rows: pd.DataFrame, pct: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Links by the whole sets of those rows that the tree does not exclude."""
    tree, linked = PointTree(rows, pct), exact(rows, pct)

    def both(i: int, others: np.ndarray) -> np.ndarray:
        out = tree(i, others)
        if out.any():
            out[out] = linked(i, others[out])
        return out
    return both


def similar_documents(docs: DataFrame, width: int = 5, pct: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each row of ``docs``: ``key``, ``text_hash``, ``n_shingles``, ``component_id`` and ``leads``.

    Two documents are linked when at least ``pct`` percent of their shingles of ``width`` words are
    common to both; ``component_id`` is the smallest ``key`` that links reach.  Null and blank texts
    have no shingles and stay alone.  Repeated rows give repeated rows; rows that share a key but
    not the text are told apart by ``text_hash``, Spark's ``xxhash64`` of the text.  ``leads`` holds for one
    pair of ``key`` and ``text_hash`` in each group, the first by ``key`` with nulls last.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for start, texts in chunks(batch["_text"]):
                sets = shingle_sets(texts, width)
                nodes = [fingerprint(s) if len(s) else 0 for s in sets]
                if len(seen) > REMEMBERED:
                    seen.clear()
                new = {node: i for i, node in enumerate(nodes) if node not in seen}
                seen.update(new)
                signed: list[list[np.ndarray]] = [[]] * len(sets)
                for i, levels in zip(new.values(), signed_parts([sets[i] for i in new.values()], pct)):
                    signed[i] = [own.view(np.int64) for own in levels]
                made = pd.DataFrame({"node": nodes, "n": [len(s) for s in sets], "signed": signed})
                yield pd.concat([batch.drop(columns="_text").iloc[start:start + len(texts)].reset_index(drop=True), made], axis=1)

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("_text"))
    described = written(rows.mapInPandas(describe, f"key {kind}, text_hash bigint, node bigint, n bigint, signed array<array<bigint>>")
                        .withColumn("node", F.when(F.col("n") > 0, F.col("node"))), "described")

    # Everything that meets belongs to one cluster; links are looked for inside clusters only.
    clusters = written(components(meetings(described, pct)).select("node", F.col("component").alias("group")), "clusters")
    release(docs.sparkSession)
    # One row stands for all copies of a set; joining by key as well spreads the copies over tasks.
    least = described.groupBy("node").agg(F.min("key").alias("_key")).join(clusters, "node").withColumnRenamed("node", "_node")
    # Keys may be null, and then the text alone tells rows apart.
    asked = written(described.select("node", "key", F.col("text_hash").alias("_hash"))
                    .join(written(least, "least"), (F.col("node") == F.col("_node")) & F.col("key").eqNullSafe(F.col("_key")))
                    .drop("_node", "key").dropDuplicates(["node"]), "asked")

    def whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # rows that repeat key and text add nothing
        for batch in batches:
            batch = batch[~batch["node"].isin(seen)].drop_duplicates("node")
            seen.update(batch["node"].tolist())
            for start, texts in chunks(batch["_text"]):
                own = batch.iloc[start:start + len(texts)]
                sets = shingle_sets(texts, width)
                same = np.array([len(s) > 0 and fingerprint(s) == n for s, n in zip(sets, own["node"])], dtype=bool)
                yield own[["group", "node"]].assign(n=[len(s) for s in sets], point=[point(s) for s in sets],
                                                    shingles=[s.tobytes() for s in sets])[same]

    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash"))
    # Most texts are in no cluster; they stay where they are.
    likely = may_be_among(rows, F.col("text_hash"), asked.select("_hash"), "_asked").where("_asked")
    sets = (likely.join(asked, same).select("group", "node", "_text")
            .mapInPandas(whole_sets, "group bigint, node bigint, n bigint, point binary, shingles binary"))
    sets = written(sets, "sets")
    release(docs.sparkSession)
    found = written(components(group_links(sets, lambda own: similar(own, pct))), "components")

    rooted = written(described.select("key", "text_hash", "node", "n").join(found, "node", "left")
                     .withColumn("root", F.coalesce("component", "node")).drop("component", "node"), "rooted")
    least = written(rooted.where("root is not null").groupBy("root").agg(
        F.min(F.struct(F.col("key").isNull().alias("unknown"), "key", "text_hash")).alias("least")), "least")
    leads = F.col("key").eqNullSafe(F.col("least.key")) & (F.col("text_hash") == F.col("least.text_hash"))
    return rooted.join(least, "root", "left").select(
        F.col("key").alias(key), "text_hash", F.col("n").alias("n_shingles"),
        F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("least.key")).alias("component_id"),
        (F.col("root").isNull() | leads).alias("leads"))


def documents_by_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    docs = spark.read.parquet(table(tables_dir, "documents"))
    return similar_documents(docs, width=4, pct=85).select("doc_id", "n_shingles", "component_id")

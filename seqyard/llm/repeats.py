"""Find and remove byte strings that occur more than once in a corpus.

Every repeated string of ``min_bytes`` holds a common anchor: of the short strings inside it, the one
with the smallest hash.  Only places with the same anchor can repeat each other.  Their surroundings
form a sparse suffix array: sorted by what follows the anchor, with common-prefix lengths between
neighbours.  A stack scan walks its intervals of common prefixes, and in each interval the text before
the anchor tells how far the occurrences agree to the left.  That gives every maximal repeat with all
its occurrences.  Anchors with very many places are compared by hashes of whole windows instead, which
Spark counts without bringing the places together.  Of windows that repeat in a row, only those go back
to the texts that the others lie between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import BYTE_CODES, MULTIPLIER, U, chunks, mixed, powers
from .work import release, table, text_or_empty, whole_runs, written

MIN_BYTES = 200
ANCHOR_BYTES = 40
MANY = 2048             # places of an anchor beyond which windows are counted by hash
SEGMENT = 1 << 22       # bytes looked at together; places in it fit in POSITION_BITS
POSITION_BITS = 24
ROWS = 500              # texts that a task holds unpacked
CODES = BYTE_CODES ^ (np.arange(256, dtype=U) + U(1))  # white space counts here
INVERSE = U(pow(int(MULTIPLIER), -1, 1 << 64))


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every string of ``width`` bytes."""
    if len(data) < width:
        return np.empty(0, dtype=U)
    sums = np.concatenate([np.zeros(1, dtype=U), np.cumsum(CODES[data] * powers(len(data)), dtype=U)])
    back = np.full(len(data) - width + 1, INVERSE, dtype=U)
    back[0] = 1
    return mixed((sums[width:] - sums[:-width]) * np.cumprod(back, dtype=U))


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, np.iinfo(U).max, dtype=U)
    rows[:len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and hash of every anchor."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    inside = np.repeat(begins[1:], np.diff(begins)) - np.arange(len(data)) >= min_bytes  # a window can start here
    at, hashes = [], []
    for start in range(0, len(data) - min_bytes + 1, SEGMENT):
        h = rolling(data[start:start + SEGMENT + min_bytes - 1], ANCHOR_BYTES)
        places = np.arange(len(h), dtype=U)
        least = window_least(h >> U(POSITION_BITS) << U(POSITION_BITS) | places, min_bytes - ANCHOR_BYTES + 1)
        own = np.unique(least[inside[start:start + len(least)]] & U((1 << POSITION_BITS) - 1)).astype(np.int64)
        at.append(own + start)
        hashes.append(h[own])
    at, hashes = (np.concatenate(x) if x else np.empty(0, dtype=U) for x in (at, hashes))
    at, first = np.unique(at.astype(np.int64), return_index=True)
    doc = np.searchsorted(begins, at, side="right") - 1
    return doc, at - begins[doc], hashes[first]


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of the rows of two arrays of byte values; -1 and -2 never agree."""
    same = np.ones((len(a), a.shape[1] + 1), dtype=bool)
    np.not_equal(a, b, out=same[:, :-1])
    return same.argmax(axis=1)


def padded(strings: list[bytes], width: int, fill: int) -> np.ndarray:
    out = np.full((len(strings), width), fill, dtype=np.int16)
    lengths = np.array([len(s) for s in strings])
    out[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(strings), dtype=np.uint8)
    return out


def intervals(lcp: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Intervals of sorted suffixes with their common prefix length: a scan with a stack.

    ``lcp[i]`` is shared by the suffixes i and i + 1.  Nested intervals come first.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*lcp.tolist(), 0]):
        start = i
        while stack and stack[-1][0] > depth:
            shared, start = stack.pop()
            yield shared, start, i + 1
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, start))


def maximal_repeats(before: list[bytes], after: list[bytes], min_bytes: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Repeats around anchors: occurrences, how far each reaches back, and how far all reach ahead.

    ``after`` starts with the anchor; ``before`` is what precedes it, backwards.
    """
    order = np.array(sorted(range(len(after)), key=after.__getitem__))
    ahead = padded([after[i] for i in order], min_bytes, -1)
    back = padded([before[i] for i in order], min_bytes - ANCHOR_BYTES, -1)
    back_rank = np.empty(len(order), dtype=np.int64)
    back_rank[sorted(range(len(order)), key=lambda i: before[order[i]])] = np.arange(len(order))
    ends = np.array([len(after[i]) for i in order])
    lcp = np.minimum(common(ahead[:-1], ahead[1:]), np.minimum(ends[:-1], ends[1:]))
    reach = np.array([len(before[i]) for i in order])
    found = []
    for shared, start, end in intervals(np.where(lcp >= ANCHOR_BYTES, lcp, 0)):
        own = start + np.argsort(back_rank[start:end])
        agree = np.minimum(common(back[own[:-1]], back[own[1:]]), np.minimum(reach[own[:-1]], reach[own[1:]]))
        far = np.maximum(np.append(agree, 0), np.append(0, agree))
        if (long := far + shared >= min_bytes).any():
            found.append((order[own[long]], far[long], shared))
    return found


def packed(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the text as zstd bytes in ``_packed`` and its hash in ``_text``, for cheap shuffles."""
    rows = docs.withColumn("_text", F.xxhash64(text_or_empty(text))).withColumnRenamed(text, "_packed")
    names = rows.columns
    at = names.index("_packed")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = ((s.as_py() or "").encode() for s in batch.column(at))
            small = pa.array([len(t).to_bytes(8, "little") + pa.compress(t, "zstd", asbytes=True) for t in data], pa.binary())
            yield pa.RecordBatch.from_arrays([small if i == at else c for i, c in enumerate(batch.columns)], names)

    schema = ", ".join(f"`{f.name}` " + ("binary" if f.name == "_packed" else f.dataType.simpleString()) for f in rows.schema.fields)
    return rows.mapInArrow(pack, schema)


def unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def repeated_spans(docs: DataFrame, text: str = "text", key: str = "doc_id", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Spans of texts that repeat elsewhere: ``_text`` (hash of the text), ``start``, ``end`` in bytes.

    Exact copies of a text count as one text here.  Together the spans cover every repeated byte; a
    repeated string that others cover may have no span of its own.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, texts in chunks(batch["body"]):
                doc, at, hashes = anchors(texts, min_bytes)
                yield pd.DataFrame({"anchor": hashes.view(np.int64), "_text": batch["_text"].to_numpy()[start + doc], "at": at})

    bodies = docs.select(F.col(text).alias("body"), F.xxhash64(text_or_empty(text)).alias("_text"))
    all_anchors = written(bodies.mapInPandas(find, "anchor bigint, _text bigint, at bigint"), "anchors")
    place = F.xxhash64("_text", "at")
    shared = written(all_anchors.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.count(F.lit(1)).alias("n"))
                     .where("a < b").select("anchor", (F.col("n") > MANY).alias("many")), "shared")
    places = (all_anchors.join(shared, "anchor").groupBy("_text")
              .agg(F.collect_set(F.struct("at", "anchor", "many")).alias("places")))
    first = docs.select(F.xxhash64(text_or_empty(text)).alias("_text"), key).groupBy("_text").agg(F.min(key).alias("_key"))
    asked = written(places.join(first, "_text").withColumnRenamed("_text", "_asked"), "places")
    release(docs.sparkSession)

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # rows that repeat key and text add nothing
        for batch in (b.iloc[at:at + ROWS] for b in batches for at in range(0, len(b), ROWS)):
            batch = batch[~batch["text_hash"].isin(seen)].drop_duplicates("text_hash")
            seen.update(batch["text_hash"].tolist())
            rows = [(r.text_hash, *row) for r in batch.itertuples(index=False) for row in around(unpacked(r.body), r.places, min_bytes)]
            yield pd.DataFrame(rows, columns=["_text", "inside", "anchor", "start", "end", "before", "after", "sides"])

    same = (F.col("_text") == F.col("_asked")) & F.col(key).eqNullSafe(F.col("_key"))
    joined = packed(docs.select(key, text), text).join(asked, same).select(
        F.col("_text").alias("text_hash"), F.col("_packed").alias("body"), "places")
    spans = "_text bigint, start bigint, end bigint"
    found = written(joined.mapInPandas(surroundings, f"inside boolean, anchor bigint, {spans}, before binary, after binary, sides int"), "surroundings")
    release(docs.sparkSession)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own in whole_runs(batches, "anchor"):
            text_hash, at = own["_text"].to_numpy(), own["start"].to_numpy()
            repeats = maximal_repeats(own["before"].tolist(), own["after"].tolist(), min_bytes) if len(own) > 1 else []
            if repeats:
                i = np.concatenate([i for i, _, _ in repeats])
                yield pd.DataFrame({"_text": text_hash[i], "start": at[i] - np.concatenate([b for _, b, _ in repeats]),
                                    "end": at[i] + np.repeat([a for _, _, a in repeats], [len(i) for i, _, _ in repeats])})

    near = found.where("after is not null").select("anchor", "_text", "start", "before", "after")
    near = near.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, spans)
    windows = found.where("after is null and not inside").select("anchor", "_text", "start", "end", "sides")
    # Where all texts agree on both sides of a window, its neighbours repeat as well and cover it.
    again = written(windows.groupBy("anchor").agg(F.min("_text").alias("a"), F.max("_text").alias("b"), F.min("sides").alias("c"), F.max("sides").alias("d"))
                    .where("a < b and (c < 0 or c < d)").select("anchor"), "again")
    often = windows.join(again, "anchor").select("_text", "start", "end")
    return near.union(often).union(found.where("inside").select("_text", "start", "end"))


def around(data: bytes, places: list[dict], min_bytes: int) -> Iterator[tuple]:
    """What has to be compared with other texts: ``inside``, ``anchor``, ``start``, ``end``, ``before``, ``after``, ``sides``.

    Spans that repeat ``inside`` this text need no comparison.  Of equal surroundings in the text, one
    stands for all.  ``sides`` holds the bytes next to a window, or -1 for the first and last window
    over an anchor.
    """
    reach = min_bytes - ANCHOR_BYTES
    seen: dict[tuple[bytes, bytes], list[int]] = {}
    starts, ends = [], []
    for p in places:
        at = p["at"]
        if p["many"]:
            starts.append(np.arange(max(0, at - reach), min(at, len(data) - min_bytes) + 1))
            ends += [max(0, at - reach), min(at, len(data) - min_bytes)]
        else:
            own = seen.setdefault((data[max(0, at - reach):at][::-1], data[at:at + min_bytes]), [])
            own.append(at)
            if len(own) == 1:
                yield False, p["anchor"], at, None, data[max(0, at - reach):at][::-1], data[at:at + min_bytes], -1
    for (before, after), own in seen.items():
        if len(own) > 1 and len(before) + len(after) >= min_bytes:
            yield from ((True, 0, at - len(before), at + len(after), None, None, -1) for at in own)
    if starts:
        starts = np.unique(np.concatenate(starts))
        codes = np.frombuffer(data, dtype=np.uint8)
        hashes = rolling(codes, min_bytes)[starts].view(np.int64)
        _, first, which, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        twice = starts[counts[which] > 1]
        if len(twice):
            yield from ((True, 0, a, b, None, None, -1) for a, b in merged(twice, twice + min_bytes))
        own = starts[first]
        sides = np.full(len(own), -1)
        inner = ~np.isin(own, ends)
        sides[inner] = codes[own[inner] - 1].astype(int) * 256 + codes[own[inner] + min_bytes]
        yield from ((False, h, s, s + min_bytes, None, None, b) for h, s, b in zip(hashes[first].tolist(), own.tolist(), sides.tolist()))


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return list(zip(starts[new].tolist(), reach[np.append(new[1:], len(starts)) - 1].tolist()))


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", min_bytes: int = MIN_BYTES,
                    as_text: bool = False) -> DataFrame:
    """``docs`` without ``text``, with what is left of it as bytes in ``kept`` and the removed spans.

    A byte goes if any string of ``min_bytes`` bytes over it also starts elsewhere, in the same text
    or another.  Added are ``n_bytes``, ``spans`` (start and end of each removed run) and ``kept``;
    columns with these names are replaced.  Null texts count as empty.  Repeated rows repeat each
    other, so texts of ``min_bytes`` or more go entirely.  With ``as_text``, ``kept`` is a string
    without the characters that a removed run has cut in half.
    """
    docs = docs.drop("n_bytes", "spans", "kept")
    copies = docs.groupBy(F.xxhash64(text_or_empty(text)).alias("_text")).count().where("count > 1").withColumn("copied", F.lit(True))
    found = repeated_spans(docs, text, key, min_bytes).distinct().groupBy("_text").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    known = written(found.join(copies.drop("count"), "_text", "full"), "spans")
    release(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[at:at + ROWS].copy() for b in batches for at in range(0, len(b), ROWS)):
            rows = []
            for body, found, copied in zip(batch.pop("_packed"), batch.pop("found"), batch.pop("copied")):
                data, spans = unpacked(body), []
                if copied is True and len(data) >= min_bytes:
                    spans = [(0, len(data))]
                elif found is not None:
                    spans = merged(*np.array([(s["start"], s["end"]) for s in found]).T)
                ends = [0, *(e for _, e in spans)]
                parts = [data[a:b] for a, b in zip(ends, [*(s for s, _ in spans), len(data)])]
                kept = "".join(p.decode(errors="ignore") for p in parts) if as_text else b"".join(parts)
                rows.append((len(data), [{"start": s, "end": e} for s, e in spans], kept))
            yield pd.concat([batch, pd.DataFrame(rows, columns=["n_bytes", "spans", "kept"], index=batch.index)], axis=1)

    rows = packed(docs, text).join(known, "_text", "left").drop("_text")
    own = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields if f.name not in ("_packed", "found", "copied"))
    return rows.mapInPandas(cut, f"{own}n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept "
                           + ("string" if as_text else "binary"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur twice are removed."""
    docs = spark.read.parquet(table(tables_dir, "documents")).select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(docs).select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                                        F.sha2("kept", 256).alias("kept_sha256"))

"""Byte-level BPE: encode texts by a table of merge ranks, and decode ids back to bytes.

Texts are split into words, and each distinct word of a partition is encoded once: it starts as an
array of single bytes, over which Spark's higher-order functions fold the merges, the neighbouring pair
with the lowest rank first, until no pair has a rank.  The commonest words are merged once for all partitions.
Decoding joins the byte string of every id.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .word_ids import MAX_WORDS, WordIds, split
from .work import table
from .words import chunks

MAPS = 65_521   # small maps that hold the ranks; a prime deals the pairs evenly
PLACE_BITS = 6  # hold the place of a part in a word
LONG = 64       # bytes; longer words are merged one by one, with a heap that keeps the work near-linear
COMMON = 200_000       # words merged once for all partitions
COMMON_ROWS = 20_000   # about as many rows tell which words are common; all other words are merged where they stand


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pair_ranks(ranks: dict[bytes, int]) -> Column:
    """The rank map as a literal: for two parts that join to a token, that token's rank,
    shifted to leave room for a place.

    Spark searches a map from end to end, so the pairs are dealt over many small ones.
    """
    maps: list[dict[int, int]] = [{} for _ in range(MAPS)]
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            if token[:i] in ranks and token[i:] in ranks:
                pair = ranks[token[:i]] << 32 | ranks[token[i:]]
                maps[pair % MAPS][pair] = rank << PLACE_BITS
    return F.from_json(F.lit(json.dumps(maps)), "array<map<string,int>>").cast("array<map<bigint,int>>")


def merged(word: Column, known: Column) -> Column:
    """Fold merges over the parts of a word: each step joins the first pair with the lowest rank."""
    def join(parts: Column, _: Column) -> Column:
        def rank_and_place(left: Column, place: Column) -> Column:
            pair = F.shiftleft(left, 32) + F.get(parts, place + 1)
            return F.get(known, pair % MAPS)[pair] + place

        def joined(least: Column) -> Column:
            place = least.bitwiseAND((1 << PLACE_BITS) - 1)
            return F.when(least.isNull(), parts).otherwise(F.concat(
                F.slice(parts, F.lit(1), place), F.array(F.shiftright(least, PLACE_BITS).cast("bigint")), F.slice(parts, place + 3, F.lit(LONG))))

        return F.transform(F.array(F.array_min(F.transform(parts, rank_and_place))), joined)[0]

    steps = F.sequence(F.lit(2), F.size(word))
    return F.when(F.size(word).between(2, LONG), F.aggregate(steps, word.cast("array<bigint>"), join).cast("array<int>")).otherwise(word)


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word of any length."""
    n = len(word)
    end = list(range(1, n + 1))     # where the part that starts here ends; 0 once it is merged away
    before = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue                # a part of this pair has changed since
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(word[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if i and (r := ranks.get(word[before[i]:stop])) is not None:
            heapq.heappush(heap, (r, before[i], stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i:end[i]]])
        i = end[i]
    return out


def common_words(texts: DataFrame, ranks: Broadcast, table_of: Column) -> tuple[dict[int, bytes], np.ndarray, np.ndarray]:
    """Numbers of common words as ``WordIds`` keeps them, the ids of these words in a row, and how many each has.

    ``texts`` has one column.  Which words are found here changes the work of ``encode_and_decode``, never its result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ranks.value
        single = single_bytes(known)
        for batch in batches:
            for _, run in chunks(batch.column(0).to_pylist(), 1 << 21):
                joined, points, starts, _ = split([t.decode() for t in run])
                words = Counter(joined[a:b].encode() for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(points)]))
                rare = [w for w in words if w not in known and len(w) <= LONG]
                yield pa.RecordBatch.from_arrays([pa.array([single[np.frombuffer(w, dtype=np.uint8)] for w in rare], pa.list_(pa.int32())),
                                                  pa.array([words[w] for w in rare], pa.int64())], ["word", "n"])

    sample = texts.sample(min(1.0, COMMON_ROWS / max(texts.count(), 1)), seed=0)
    often = (sample.mapInArrow(count, "word array<int>, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
             .where("n > 1").orderBy(F.desc("n")).limit(COMMON).select("word"))
    found = often.repartition(texts.sparkSession.sparkContext.defaultParallelism).select("word", merged(F.col("word"), table_of).alias("ids")).toArrow()
    byte_of = {int(rank): i for i, rank in enumerate(single_bytes(ranks.value))}
    ids = {bytes(map(byte_of.__getitem__, word)).decode(): own for word, own in zip(*(c.to_pylist() for c in found.columns))}
    order: list[str] = []

    def number(words: list[str]) -> list[bytes]:
        order.extend(words)
        return [n.to_bytes(4, "little") for n in range(len(order) - len(words), len(order))]

    numbers = WordIds(number)
    if ids:
        numbers.ids(list(ids))
    return (numbers.known, np.array([i for w in order for i in ids[w]], dtype=np.int32), np.array([len(ids[w]) for w in order], dtype=np.int64))


def single_bytes(ranks: dict[bytes, int]) -> np.ndarray:
    return np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int32)


def encode_and_decode(docs: DataFrame, rank_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                      with_ids: bool = True) -> DataFrame:
    """The ``keep`` columns of every row with ``n_tokens``, ``ids_sha256`` (over little-endian 32-bit
    ids), ``decoded_sha256`` (over the bytes the ids decode to) and, if asked for, the ``ids``.

    ``rank_file`` is read on the driver.  Null and empty texts have no ids.  Text that looks like a
    special token is ordinary text.
    """
    known = read_ranks(rank_file)
    ranks = docs.sparkSession.sparkContext.broadcast(known)
    rows = docs.select(*keep, F.col(text).alias("_text"))
    kept = rows.schema.fields[:-1]
    table_of = pair_ranks(known)
    common = docs.sparkSession.sparkContext.broadcast(common_words(rows.select("_text"), ranks, table_of))

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ranks.value
        single = single_bytes(known)
        new: list[np.ndarray] = []
        numbered, _, sizes = common.value

        def parts(word: bytes) -> np.ndarray:
            if (whole := known.get(word)) is not None:
                return np.array([whole], dtype=np.int32)
            return single[np.frombuffer(word, dtype=np.uint8)] if len(word) <= LONG else np.array(merge(word, known), dtype=np.int32)

        def number(words: list[str]) -> list[bytes]:
            new.extend(parts(w.encode()) for w in words)
            return [n.to_bytes(4, "little") for n in range(count, count + len(words))]

        def begun() -> tuple[WordIds, int]:
            words = WordIds(number)
            words.known.update(numbered)
            return words, len(sizes)

        words, count = begun()
        for batch in batches:
            for start, run in chunks(batch.column(len(kept)).to_pylist(), 1 << 21):
                if count >= MAX_WORDS:
                    words, count = begun()
                numbers, first = words.ids([t.decode() for t in run])
                own = [one_list(c.slice(start, len(run))) for c in batch.columns[:-1]]
                ends = np.concatenate([[0], np.cumsum([len(w) for w in new])]).astype(np.int32)
                fresh = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, dtype=np.int32), *new]))
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array([count], pa.int32()), one_list(fresh), one_list(numbers.astype(np.int32)), one_list(first.astype(np.int32))],
                    [*(f"_{i}" for i in range(len(kept))), "_known", "_words", "_numbers", "_first"])
                count += len(new)
                new.clear()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = np.empty(max(ranks.value.values(), default=0) + 1, dtype=object)
        for token, rank in ranks.value.items():
            pieces[rank] = token
        _, *first_words = common.value
        flat, sizes = first_words
        for batch in batches:
            for row in range(len(batch)):
                *own, before, words, numbers, first = (c[row] for c in batch.columns)
                if before.as_py() == len(first_words[1]):
                    flat, sizes = first_words
                flat = np.concatenate([flat, words.values.flatten().to_numpy()])
                sizes = np.concatenate([sizes, words.values.value_lengths().to_numpy()])
                which, first = numbers.values.to_numpy(), first.values.to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes[which])]).astype(np.int64)
                starts = (np.cumsum(sizes) - sizes)[which]
                ids = flat[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes[which])].astype("<u4")
                first = ends[first]
                texts = [ids[a:b] for a, b in zip(first, first[1:])]
                made = [pa.array(np.diff(first)), pa.array([hashlib.sha256(x).hexdigest() for x in texts]),
                        pa.array([hashlib.sha256(b"".join(pieces[x])).hexdigest() for x in texts])]
                if with_ids:
                    made.append(pa.ListArray.from_arrays(first.astype(np.int32), ids.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([*(c.values for c in own), *made], names)

    names = [*(f.name for f in kept), "n_tokens", "ids_sha256", "decoded_sha256", *(["ids"] if with_ids else [])]
    lists = "".join(f"_{i} array<{f.dataType.simpleString()}>, " for i, f in enumerate(kept))
    encoded = rows.mapInArrow(divide, f"{lists}_known int, _words array<array<int>>, _numbers array<int>, _first array<int>").withColumn(
        "_words", F.transform("_words", lambda w: merged(w, table_of)))
    return encoded.mapInArrow(gather, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
                              + "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<bigint>" * with_ids)


def one_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """A column with one row that holds all ``values``."""
    return pa.ListArray.from_arrays(np.array([0, len(values)], dtype=np.int32), values)


def documents_as_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the many-language vocabulary, as digests of its ids and of their text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_and_decode(spark.read.parquet(table(tables_dir, "documents")),
                             os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), with_ids=False)

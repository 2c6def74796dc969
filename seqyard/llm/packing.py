"""Pack token pieces into as few sequences of fixed length as possible.

Only lengths matter for packing, so the plan is made on a count of pieces for each length, whatever
their number.  First come dominance reductions: a set of pieces is fixed for good where no other set
holding its largest piece could do better.  What is left is packed by best fit.  The plan is a list
of patterns with their numbers of repetitions; pieces then find their places in parallel by their
number among pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .word_ids import WordIds, by_model
from .words import chunks
from .work import numbered, table, written

CAPACITY = 2048
END_ID = 0  # follows every document


def dominant(largest: int, counts: np.ndarray, capacity: int) -> list[int] | None:
    """Pieces that can be fixed together with one of length ``largest``, or None.

    ``counts`` holds the pieces left for each length, without that one.  A set with the piece can
    be exchanged for the returned one without needing more sequences, because what it held beside
    the piece fits where the returned ones came from.
    """
    room = capacity - largest
    left = np.flatnonzero(counts[:room + 1])
    if not len(left):
        return [largest]                       # nothing fits beside it
    best = int(left[-1])
    if best == room:
        return [largest, best]                 # the sequence is full
    small = [x for x in left[:3].tolist() for _ in range(min(3, int(counts[x])))][:3]
    if len(small) < 2 or sum(small[:2]) > room:
        return [largest, best]                 # one piece fits at most; take the largest
    if len(small) < 3 or sum(small) > room:    # two fit at most: the largest one may outweigh any two
        pairs = [int(a + left[i]) for a in left
                 if (i := int(np.searchsorted(left, room - a, side="right")) - 1) >= 0
                 and (left[i] != a or counts[a] > 1 or i > 0)]
        if max(pairs, default=0) <= best:
            return [largest, best]
    return None


def plan(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths with repetitions that use up ``counts`` (pieces for each length)."""
    counts = counts.copy()
    patterns: list[tuple[list[int], int]] = []

    def fix(pattern: list[int]) -> None:
        uses = Counter(pattern)
        times = min(int(counts[x]) // n for x, n in uses.items())
        for x, n in uses.items():
            counts[x] -= n * times
        patterns.append((pattern, times))

    shrinking = True
    while shrinking:
        shrinking = False
        for largest in np.flatnonzero(counts)[::-1].tolist():
            while counts[largest]:
                counts[largest] -= 1
                found = dominant(largest, counts, capacity)
                counts[largest] += 1
                if found is None:
                    break
                fix(found)
                shrinking = True
    while counts.any():
        pattern, room, free = [], capacity, counts.copy()
        while len(fits := np.flatnonzero(free[:room + 1])):
            pattern.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        fix(pattern)
    return patterns


def places(patterns: list[tuple[list[int], int]]) -> pd.DataFrame:
    """For runs of equally long pieces, in order of length and number, their sequences and offsets."""
    rows, used, sequence = [], Counter(), 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    ``length`` is between 1 and ``capacity``.  Offsets in a sequence have no gaps.  An empty table
    stays empty.  Columns of these names are replaced.
    """
    fixed = written(pieces.drop("sequence_id", "offset", "_rank"), "pieces")
    sizes = fixed.groupBy(length).count().collect()  # one row for each length, ``capacity`` at most
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for size, n in sizes:
        counts[size] = n
    where = places(plan(counts, capacity))
    first = (where["length"].to_numpy() << 48) + where["rank"].to_numpy()
    table_of = fixed.sparkSession.sparkContext.broadcast((first, where["rank"].to_numpy(),
                                                          where["sequence"].to_numpy(), where["offset"].to_numpy()))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Other columns, token ids among them, pass through as they are.
        first, rank, sequence, offset = table_of.value
        for batch in batches:
            own, size = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("_rank", length))
            at = np.searchsorted(first, (size << 48) + own, side="right") - 1
            kept = [c for c in batch.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sequence[at] + own - rank[at], pa.int64()),
                                              pa.array(offset[at], pa.int64())], names=[*kept, "sequence_id", "offset"])

    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fixed.schema.fields)
    return numbered(fixed, [length], "_rank").mapInArrow(assign, f"{own}, sequence_id bigint, offset bigint")


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                    capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Token pieces of every text: the ``keep`` columns, ``piece``, ``start``, ``length``, ``ids_crc32``
    and, if asked for, ``ids``.

    Every text ends with id 0, so null and empty texts give one piece of length 1.  Only longer
    texts are cut; their last pieces are full and the first one holds the rest.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        # Texts that spell out a token of the vocabulary's own, such as its end mark, are left to the library.
        whole = Tokenizer.from_str(model.value)
        own_tokens = [t.content.encode() for t in whole.get_added_tokens_decoder().values()]
        words = WordIds(by_model(whole.model))
        for batch in batches:
            for begin, run in chunks(batch["_text"], 1 << 21):
                ids, first = words.ids([t.decode() for t in run])
                rows = []
                for d, (a, b) in enumerate(zip(first, first[1:])):
                    marked = any(t in run[d] for t in own_tokens)
                    found = whole.encode(run[d].decode(), add_special_tokens=False).ids if marked else ids[a:b]
                    own = np.append(found, END_ID).astype("<u4")
                    cuts = [0, *range(len(own) % capacity or capacity, len(own), capacity), len(own)]
                    rows += [(begin + d, p, s, e - s, zlib.crc32(own[s:e].tobytes()), own[s:e].astype("<i4") if with_ids else None)
                             for p, (s, e) in enumerate(zip(cuts, cuts[1:]))]
                made = pd.DataFrame(rows, columns=["_row", "piece", "start", "length", "ids_crc32", "ids"])
                kept = batch.drop(columns="_text").iloc[made.pop("_row")].reset_index(drop=True)
                yield pd.concat([kept, made if with_ids else made.drop(columns="ids")], axis=1)

    rows = docs.select(*keep, F.col(text).alias("_text"))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInPandas(cut, f"{kept}piece int, start bigint, length bigint, ids_crc32 bigint"
                            + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their places in sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(cut_into_pieces(docs, os.path.join(folder, "byte_bpe_50k.json"), with_ids=with_ids))


def documents_in_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into pieces and packed into training sequences."""
    return pack_documents(spark.read.parquet(table(tables_dir, "documents")))

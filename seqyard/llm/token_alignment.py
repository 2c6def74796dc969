"""Align the tokens of two tokenizers over the same text.

A byte-level BPE (A) and a piece model (B) cut the same bytes at different places.  A chunk of documents
is aligned with Arrow: both token lists are flattened, running sums of token lengths give the byte where
each token ends, and a full outer join on these ends finds the places where both tokenizers cut.  Every
row of the join is one link, that is one A token and one B token that share bytes.

How often a pair of ids is linked depends on the whole corpus.  Each chunk therefore counts its own
pairs, Spark adds up the counts, and the sums go back to the chunks that hold the pairs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .word_ids import WordIds, by_model, byte_level
from .words import chunks
from .work import table, written

CHUNK_BYTES = 1 << 20    # text aligned at once; a longer text is a chunk of its own
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


@dataclass
class Tokenizers:
    """Both tokenizers with the bytes of every id."""

    model_a: str
    model_b: bytes

    def __post_init__(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        a = Tokenizer.from_str(self.model_a)
        self.words = WordIds(by_model(a.model))
        of, vocabulary = byte_level(), a.get_vocab()
        tokens = dict.fromkeys(range(max(vocabulary.values()) + 1), b"")
        tokens |= {i: bytes(of.get(c, 63) for c in token) for token, i in vocabulary.items()}
        self.bytes_a = pa.array(list(tokens.values()), pa.binary())

        self.b = SentencePieceProcessor(model_proto=self.model_b)
        self.bytes_b = pa.array([bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                                 else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.b))], pa.binary())

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of a blank and the text by A, and of the text by B, which adds the blank itself."""
        flat, first = self.words.ids([" " + t for t in texts])
        a = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(flat.astype(np.int32)))
        return a, pa.array(self.b.encode(texts, num_threads=1), pa.list_(pa.int32()))


def joined(lists: pa.ListArray, values: pa.Array, separator: str | bytes) -> pa.Array:
    """The values of each list, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, values), separator)


def token_ends(ids: pa.ListArray, token_bytes: pa.Array, name: str) -> pa.Table:
    """One row for each token: the byte where it ends, its id and its document.

    Both tokenizers cover the same bytes, so the running sum may go on from one document to the next.
    """
    flat = ids.flatten()
    return pa.table({"end": pc.cumulative_sum(pc.binary_length(token_bytes.take(flat)).cast(pa.int64())),
                     name: flat, f"doc_{name}": pc.list_parent_indices(ids).cast(pa.int64())})


def lists_by(ends: pa.Array, counted: pa.Array) -> pa.Array:
    """Offsets of lists that close where ``ends`` is true; a list holds the rows where ``counted`` is true."""
    upto = pc.cumulative_sum(counted.cast(pa.int32())).filter(ends)
    return pa.concat_arrays([pa.array([0], pa.int32()), upto])


def align(a: pa.ListArray, b: pa.ListArray, tokenizers: Tokenizers) -> tuple[pa.Table, pa.Array]:
    """Counts, links and groups of documents that both tokenizers cover byte by byte, and the distinct id pairs.

    ``links`` names each link's place among the pairs, which hold A's id in their upper 32 bits.
    """
    rows = token_ends(a, tokenizers.bytes_a, "a").join(token_ends(b, tokenizers.bytes_b, "b"), "end",
                                                        join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    end, id_a, id_b, doc_a, doc_b = (rows[c].combine_chunks() for c in ("end", "a", "b", "doc_a", "doc_b"))
    ends_a, ends_b = id_a.is_valid(), id_b.is_valid()
    both, doc = pc.and_(ends_a, ends_b), pc.coalesce(doc_a, doc_b)
    # A token that ends later is the one that covers this place.
    pair = pc.bit_wise_or(pc.shift_left(pc.fill_null_backward(id_a).cast(pa.int64()), 32), pc.fill_null_backward(id_b).cast(pa.int64()))
    pair = pair.dictionary_encode()

    groups = pc.binary_join_element_wise(
        *(pc.binary_join(pa.ListArray.from_arrays(lists_by(both, valid), ids.drop_null().cast(pa.string())), ",")
          for ids, valid in ((id_a, ends_a), (id_b, ends_b))), "|")
    counts = (pa.table({"doc": doc, "n_a": ends_a.cast(pa.int64()), "n_b": ends_b.cast(pa.int64()), "n_groups": both.cast(pa.int64()), "n_links": end})
              .group_by("doc", use_threads=False).aggregate([("n_a", "sum"), ("n_b", "sum"), ("n_groups", "sum"), ("n_links", "count")])
              .sort_by("doc").select(["n_a_sum", "n_b_sum", "n_groups_sum", "n_links_count"]).rename_columns(COUNTS).combine_chunks())

    def per_document(values: pa.Array, sizes: str) -> pa.ListArray:
        upto = pc.cumulative_sum(counts[sizes].combine_chunks()).cast(pa.int32())
        return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), upto]), values)

    return (counts.append_column("links", per_document(pair.indices, "n_links"))
            .append_column("groups", pc.binary_join(per_document(groups, "n_groups"), ";"))), pair.dictionary


def aligned_chunks(docs: DataFrame, tokenizer_dir: str, text: str, keep: tuple[str, ...]) -> DataFrame:
    """One row for each document: the ``keep`` columns, counts, ``links``, ``groups_sha256`` and its ``chunk``.

    The first row of a chunk also holds the chunk's distinct ``pairs`` and how often each is linked there.
    """
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f, \
            open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as g:
        models = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    rows = docs.select(*keep, F.col(text).alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, chunk = Tokenizers(*models.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            kept = batch.drop_columns("_text")
            for begin, run in chunks((t.as_py() for t in batch["_text"]), CHUNK_BYTES):
                texts = pa.array(run, pa.binary())
                a, b = tokenizers.encode([t.decode() for t in run])
                whole = pc.binary_join_element_wise(pa.scalar(b" "), texts, pa.scalar(b""))
                good = pc.and_(pc.greater(pc.binary_length(texts), 0), pc.and_(
                    pc.equal(joined(a, tokenizers.bytes_a.take(a.flatten()), b""), whole),
                    pc.equal(joined(b, tokenizers.bytes_b.take(b.flatten()), b""), whole)))
                found, pairs = align(a.filter(good), b.filter(good), tokenizers)
                place = pc.if_else(good, pc.subtract(pc.cumulative_sum(good.cast(pa.int32())), 1), None)
                times = np.bincount(found["links"].combine_chunks().flatten(), minlength=len(pairs))
                sha = pa.array([hashlib.sha256(g.as_buffer()).hexdigest() for g in found["groups"]], pa.string())
                first = [True] + [False] * (len(run) - 1)
                columns = {c: pc.fill_null(found[c].combine_chunks().take(place), 0) for c in COUNTS}
                columns |= {"groups_sha256": pc.fill_null(sha.take(place), ""), "links": found["links"].combine_chunks().take(place),
                            "chunk": pa.array([chunk] * len(run), pa.int64()),
                            "pairs": pa.array([pairs.to_numpy() if x else None for x in first], pa.list_(pa.int64())),
                            "times": pa.array([times if x else None for x in first], pa.list_(pa.int64()))}
                yield pa.RecordBatch.from_arrays([*kept.slice(begin, len(run)).columns, *columns.values()], [*kept.schema.names, *columns])
                chunk += 1
                del texts, a, b, whole, good, found, pairs, place, times, sha, columns
                pa.default_memory_pool().release_unused()

    own = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(encode, own + "".join(f"{c} bigint, " for c in COUNTS) + "groups_sha256 string, links array<int>, "
                           "chunk bigint, pairs array<bigint>, times array<bigint>")


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """How the tokens of two tokenizers line up in every text, and how usual their links are in all texts.

    Adds to the ``keep`` columns: ``n_a`` and ``n_b`` tokens, ``n_groups`` between places where both
    tokenizers cut, ``n_links`` of tokens that share bytes, ``n_best`` links to the A id that the B id
    is linked with most often in all texts (ties included), ``count_sum``, the sum of all links' counts
    in all texts, and ``groups_sha256`` of the groups, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts and those that a tokenizer does not give back byte by byte have zeros and an
    empty ``groups_sha256``.  Every row counts, repeated ones too.  A text of any length is aligned
    whole.  Columns outside ``keep`` are ignored; an empty table gives an empty result.
    """
    encoded = written(aligned_chunks(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], text, keep), "aligned")
    pairs = encoded.where("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "own"))
    pairs = pairs.select("chunk", "place", F.col("own.pairs").alias("pair"), F.col("own.times").alias("times"))
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))    # one B id has at most as many pairs as A has ids
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("best", F.col("count") == most)
    counted = pairs.join(counts, "pair").select(F.col("chunk").alias("of"), "place", "count", "best")

    def add_up(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs, links = pairs.sort_by("place"), docs["links"].combine_chunks()
        own = pa.table({"doc": pc.list_parent_indices(links)} | {c: pairs[c].cast(pa.int64()).take(links.flatten()) for c in ("best", "count")})
        sums = own.group_by("doc", use_threads=False).aggregate([("best", "sum"), ("count", "sum")])
        place = pc.index_in(pa.array(range(len(docs)), sums["doc"].type), sums["doc"])
        out = docs.drop_columns(["chunk", "links", "groups_sha256"])
        for name, c in (("n_best", "best_sum"), ("count_sum", "count_sum")):
            out = out.append_column(name, pc.fill_null(sums[c].take(place), 0))
        return out.append_column("groups_sha256", docs["groups_sha256"])

    own = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in encoded.select(*keep).schema.fields)
    return (encoded.drop("pairs", "times").groupBy("chunk").cogroup(counted.groupBy("of"))
            .applyInArrow(add_up, own + "".join(f"{c} bigint, " for c in [*COUNTS, "n_best", "count_sum"]) + "groups_sha256 string"))


def documents_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token alignment of every document."""
    return align_tokens(spark.read.parquet(table(tables_dir, "documents")))

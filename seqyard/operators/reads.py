"""Whole check of read files: do they unpack, do they hold well-formed reads, and do both mates agree.

A file is looked at in pieces, and of a line only its first byte and its length are kept.  So neither
large files nor files that unpack to far more than their size fill a task's memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.objects import chunks_of, dealt_by_bytes

GZIP = 31               # zlib's window setting for gzip members with header and checksum
PIECE_IN = 1 << 16      # small, as zlib copies what follows a member
PIECE_OUT = 1 << 20
READS_SCHEMA = "path string, status string, reads bigint, bases bigint"
MATE_PATH = r"(?s)^(.*_R)([12])([^/]*)$"    # the last _R1 or _R2 of the file name


def unpacked(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Content of a file of gzip members, in pieces.

    Raises ``zlib.error`` if a member is damaged or cut short, or if anything but zero bytes follows the
    last one.  Zero bytes between members are an error too: common tools stop there and lose the rest.
    """
    member, padded = zlib.decompressobj(GZIP), False
    for chunk in chunks:
        for start in range(0, len(chunk), PIECE_IN):
            left = chunk[start:start + PIECE_IN]
            while left:
                if member.eof:
                    padded = padded or left[0] == 0
                    if padded:
                        if left.strip(b"\0"):
                            raise zlib.error("data after zero bytes")
                        break
                    member = zlib.decompressobj(GZIP)
                yield member.decompress(left, PIECE_OUT)
                left = member.unused_data if member.eof else member.unconsumed_tail
    while not member.eof:
        rest = member.decompress(b"", PIECE_OUT)
        if not rest and not member.eof:
            raise zlib.error("cut short")
        yield rest


class ReadCounter:
    """Counts reads and bases of text given in pieces, and tells whether all lines come in proper fours."""

    def __init__(self):
        self.lines = self.reads = self.bases = 0
        self.well_formed = True
        self.open, self.first = 0, 0                  # length and first byte of the line not yet ended
        self.sequences = np.empty(0, dtype=np.int64)  # lengths still without a quality line

    def add(self, piece: bytes) -> None:
        data = np.frombuffer(piece, dtype=np.uint8)
        if not len(data):
            return
        ends = np.flatnonzero(data == ord("\n"))
        starts = np.concatenate([[0], ends + 1])
        if len(ends):
            lengths, firsts = ends - starts[:-1], data[starts[:-1]]
            if self.open:
                lengths[0] += self.open
                firsts[0] = self.first
            self._count(firsts, lengths)
            self.open = 0
        rest = len(data) - starts[-1]
        if rest:
            self.first = self.first if self.open else data[starts[-1]]
            self.open += int(rest)

    def _count(self, firsts: np.ndarray, lengths: np.ndarray) -> None:
        role = (self.lines + np.arange(len(lengths))) % 4
        sequences, qualities = np.concatenate([self.sequences, lengths[role == 1]]), lengths[role == 3]
        self.well_formed &= bool((firsts[role == 0] == ord("@")).all() and (firsts[role == 2] == ord("+")).all()
                                 and (sequences > 0).all() and (sequences[:len(qualities)] == qualities).all())
        self.sequences = sequences[len(qualities):]
        self.lines += len(lengths)
        self.reads += len(qualities)
        self.bases += int(qualities.sum())

    def close(self) -> None:
        if self.open:
            self._count(np.array([self.first]), np.array([self.open]))
            self.open = 0
        self.well_formed &= self.lines % 4 == 0


def check_one(chunks: Iterable[bytes]) -> tuple[str, int | None, int | None]:
    """Status, reads and bases of one file on its own: ``empty``, ``gzip``, ``fastq`` or ``ok``."""
    counter, stored = ReadCounter(), 0

    def counted() -> Iterator[bytes]:
        nonlocal stored
        for chunk in chunks:
            stored += len(chunk)
            yield chunk

    try:
        for piece in unpacked(counted()):
            # A malformed file is still unpacked to its end, as damage counts first.
            if counter.well_formed:
                counter.add(piece)
    except zlib.error:
        return ("gzip", None, None) if stored else ("empty", 0, 0)
    if counter.well_formed:
        counter.close()
    if not counter.well_formed:
        return "fastq", None, None
    return ("ok" if counter.reads else "empty"), counter.reads, counter.bases


def check_contents(contents: DataFrame) -> DataFrame:
    """Each file of a (path, content) table on its own."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [(p, *check_one([c or b""])) for p, c in zip(b["path"], b["content"])]
            yield _frame(found)

    return contents.select("path", "content").mapInPandas(run, READS_SCHEMA)


def check_stored(files: DataFrame) -> DataFrame:
    """Each file of a (path, file, size_bytes) table on its own, read in chunks from ``file``.

    A file that is not there or can't be read has the status ``unreadable``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, file in zip(b["path"], b["file"]):
                try:
                    found = check_one(chunks_of(file))
                except OSError:
                    found = ("unreadable", None, None)
                yield _frame([(path, *found)])

    return dealt_by_bytes(files.select("path", "file", "size_bytes"), "path").mapInPandas(run, READS_SCHEMA)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["path", "status", "reads", "bases"]).astype({"reads": "Int64", "bases": "Int64"})


def with_mates(checked: DataFrame) -> DataFrame:
    """Compare files that are right on their own with their mates: ``mate_missing``, ``mates_differ`` or ``ok``.

    Of repeated rows one stays.  At most two files share a window.
    """
    def part(i: int) -> Column:
        return F.regexp_extract("path", MATE_PATH, i)

    mated = F.col("path").rlike(MATE_PATH)
    pair = ["_before", "_after"]
    one = checked.groupBy("path").agg(F.min(F.struct("status", "reads", "bases")).alias("_own")).select("path", "_own.*")
    keyed = one.withColumns({"_before": F.when(mated, part(1)).otherwise(F.col("path")), "_after": F.when(mated, part(3))})
    both = Window.partitionBy(*pair)
    files, known = F.count(F.lit(1)).over(both), F.count("reads").over(both)
    same = F.min("reads").over(both) == F.max("reads").over(both)
    status = (F.when((F.col("status") != "ok") | F.col("_after").isNull(), F.col("status"))
              .when(files < 2, "mate_missing").when((known < 2) | ~same, "mates_differ").otherwise("ok"))
    return keyed.select("path", status.alias("status"), "reads", "bases")

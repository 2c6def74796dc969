"""Token ids of many texts, encoding each distinct word once.

A byte-level BPE vocabulary first splits a text by a pattern and then encodes every match on its
own, so a word has the same ids wherever it stands.  The split runs on arrays of code points, and
only words that a worker has not met yet are handed to an encoder.

The pattern, in order of preference:
's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import struct
import sys
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd

from .words import MIXER, MULTIPLIER, U, mixed, powers

if TYPE_CHECKING:
    from tokenizers.models import Model

LETTER, NUMBER, OTHER, SPACE, END = range(5)
# Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
MAX_WORDS = 400_000  # remembered by a worker; then it starts anew


@cache
def classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                      dtype=np.uint8, count=sys.maxunicode + 1)
    out[WHITE_SPACE] = SPACE
    return out


def split(texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """All texts joined by one character each, their code points, and the starts of all matches.

    The last array has the place in ``starts`` of each text's first match; the character that ends
    a text is a match of its own.
    """
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kind = classes()[points]
    kind[ends] = END
    before = np.concatenate([[END], kind[:-1]]).astype(np.uint8)
    after = np.concatenate([kind[1:], [END]]).astype(np.uint8)
    is_space = kind == SPACE
    start = kind != before
    start[ends] = True
    start[ends[:-1] + 1] = True
    # The last white space before other text stands alone, or leads that text if it is a blank.
    start |= is_space & (after < SPACE)
    led = np.concatenate([[False], points[:-1] == 0x20]) & (before == SPACE) & (kind < SPACE)
    start &= ~led
    # English endings follow an apostrophe that begins a match.
    for i in np.flatnonzero((points == 0x27) & start & (after == LETTER)).tolist():
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            if joined.startswith(ending, i + 1):
                start[i + 1] = False
                start[i + 1 + len(ending)] = True
                break
    starts = np.flatnonzero(start)
    return joined, points, starts, np.concatenate([[0], np.searchsorted(starts, ends) + 1])


def byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, and the characters from 256 on for the other bytes.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def by_model(model: Model) -> Callable[[list[str]], list[bytes]]:
    """Encode words by the byte-level BPE model of a tokenizer.

    The words are split already, so the tokenizer's own steps before and after the model are left out.
    """
    characters = {b: c for c, b in byte_level().items()}

    def encode(words: list[str]) -> list[bytes]:
        out = []
        for w in words:
            ids = [t.id for t in model.tokenize(w.encode().decode("latin-1").translate(characters))]
            out.append(struct.pack(f"<{len(ids)}I", *ids))
        return out
    return encode


class WordIds:
    """Ids of texts by ``encode``, which gives each word's ids as little-endian 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.known: dict[int, bytes] = {}

    def ids(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin (one entry more than texts)."""
        joined, points, starts, first = split(texts)
        lengths = np.diff(np.concatenate([starts, [len(points)]]))
        within = np.arange(len(points)) - np.repeat(starts, lengths)
        codes = (points.astype(U) + U(1)) * MIXER * powers(int(lengths.max()))[within]
        hashes = mixed(np.add.reduceat(codes, starts) + lengths.astype(U) * MULTIPLIER)
        hashes[first[1:] - 1] = 0  # the characters that end texts have no ids
        which, distinct = pd.factorize(hashes)
        place = np.empty(len(distinct), dtype=np.int64)
        place[which[::-1]] = np.arange(len(which))[::-1]
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        self.known[0] = b""
        keys = distinct.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        spans = zip(starts[place[new]].tolist(), lengths[place[new]].tolist())
        for k, made in zip(new, self.encode([joined[s:s + n] for s, n in spans]) if new else ()):
            self.known[keys[k]] = made
        parts = [self.known[h] for h in keys]
        flat = np.frombuffer(b"".join(parts), dtype="<u4")
        sizes = np.array([len(p) for p in parts], dtype=np.int64) // 4
        begins = np.cumsum(sizes) - sizes
        counts = sizes[which]
        ends = np.cumsum(counts)
        out = flat[np.arange(ends[-1]) + np.repeat(begins[which] - (ends - counts), counts)]
        return out, np.concatenate([[0], ends[first[1:] - 1]])

"""Words of many documents at once, as NumPy arrays over their UTF-8 bytes.

A word here is a run of bytes other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

U = np.uint64
MULTIPLIER = U(0x9E3779B97F4A7C15)   # odd, so powers never vanish modulo 2**64
MIXER = U(0xD6E8FEB86659FD93)
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Each byte value stands for a 64-bit number of its own; white space adds nothing to a hash.
BYTE_CODES = np.where(BLANK, 0, (np.arange(1, 257, dtype=U) * MIXER) ^ (np.arange(1, 257, dtype=U) << U(40))).astype(U)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    h = (h ^ (h >> U(32))) * MIXER
    return (h ^ (h >> U(29))) * MULTIPLIER ^ (h >> U(32))


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), MULTIPLIER, dtype=U)
    out[0] = 1
    return np.cumprod(out, dtype=U)


class Words:
    """Words of a few documents: ``hash`` and ``doc`` of each word, ``first`` word of each document.

    ``first`` has one entry more than there are documents; document d has the words
    first[d] to first[d + 1].
    """

    def __init__(self, texts: Sequence[bytes]):
        self.bytes = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
        self.blank = BLANK[self.bytes]
        before = np.concatenate([[True], self.blank[:-1]]) if len(self.blank) else self.blank
        starts = np.flatnonzero(~self.blank & before)
        self.first = np.searchsorted(starts, self.offsets)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))
        if len(starts):
            at = np.arange(len(self.bytes))
            since = at - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(at)]])))
            since[self.blank] = 0
            codes = BYTE_CODES[self.bytes] * powers(int(since.max()) + 1)[since]
            self.hash = mixed(np.add.reduceat(codes, starts))
        else:
            self.hash = np.empty(0, dtype=U)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``width`` words inside one document, and its first word."""
        n = len(self.hash) - width + 1
        if n <= 0:
            return np.empty(0, dtype=U), np.empty(0, dtype=np.int64)
        h = np.zeros(n, dtype=U)
        for k in range(width):
            h = h * MULTIPLIER + self.hash[k:k + n]
        at = np.flatnonzero(self.doc[:n] == self.doc[width - 1:])
        return mixed(h[at]), at


def chunks(texts: Iterable[str | None], limit: int = 1 << 19) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts in runs of about ``limit`` bytes, with the place of each run's first text.

    A null text counts as empty.  A text longer than the limit comes alone and whole.
    """
    run, size, start = [], 0, 0
    for i, t in enumerate(texts):
        b = t.encode() if isinstance(t, str) else b""
        if run and size + len(b) > limit:
            yield start, run
            run, size, start = [], 0, i
        run.append(b)
        size += len(b)
    if run:
        yield start, run

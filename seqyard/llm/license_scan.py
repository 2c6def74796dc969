"""Find licence notices in texts with a positional index of rare licence words.

The index holds, for every word of the known notices, where it stands in them.  In a file, the
licence words that are rarest in the corpus are looked up first; the places they point to are
intersected by relative position, so a key phrase survives only where all its words stand in a row.
A notice counts when its mandatory key phrases are verified; its score is the share of the whole
notice, weighted by rarity, that stands around them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .work import table

# Words are runs of digits, a-z after lower-casing A-Z, and all characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its words, and the phrases that must stand in a file."""

    label: str
    text: str
    phrases: tuple[str, ...]


# Phrases whose every place is counted, with their labels.
PHRASES = (
    Notice("cc-by", "cc by", ("cc by",)),
    Notice("gpl", "general public license", ("general public license",)),
    Notice("reserved", "all rights reserved", ("all rights reserved",)),
)

# Standard notices of common licences.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           ("permission is hereby granted free of charge", "any person obtaining a copy")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           ("redistribution and use in source and binary forms",)),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", ("general public license version 3",)),
    Notice("lgpl", "gnu lesser general public license", ("lesser general public license",)),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Notice("cc-by-nc", "licensed under cc by nc", ("cc by nc",)),
    Notice("cc-by-sa", "licensed under cc by sa", ("cc by sa",)),
    Notice("cc0", "no rights reserved cc0", ("cc0",)),
)


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode().lower()) if isinstance(text, str) else []


def rarity(docs: DataFrame, text: str, vocabulary: frozenset[bytes]) -> dict[bytes, float]:
    """Inverse document frequency, over all documents, of the licence words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, seen = 0, Counter()
        for batch in batches:
            for t in batch[text]:
                n += 1
                seen.update(vocabulary.intersection(words_of(t)))
        yield pd.DataFrame({"word": [b"", *seen], "n": [n, *seen.values()]})

    counted = docs.select(text).mapInPandas(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r.word): r.n for r in counted.collect()}  # one row for each licence word
    total = found.pop(b"", 0)
    return {w: float(np.log((1 + total) / (1 + found.get(w, 0))) + 1) for w in vocabulary}


class Index:
    """Places of each licence word in the notices, with the words' rarity."""

    def __init__(self, notices: tuple[Notice, ...], idf: dict[bytes, float]):
        self.notices, self.idf = notices, idf
        self.texts = [n.text.encode().split() for n in notices]
        self.phrases = {p: p.encode().split() for n in notices for p in n.phrases}
        self.vocabulary = frozenset(w for t in [*self.texts, *self.phrases.values()] for w in t)

    def places(self, phrase: str, at: dict[bytes, np.ndarray]) -> np.ndarray:
        """Starts of ``phrase``: from its rarest word on, postings meet by relative position."""
        words = self.phrases[phrase]
        order = sorted(range(len(words)), key=lambda i: (-self.idf[words[i]], i))
        starts = at[words[order[0]]] - order[0]
        for i in order[1:]:
            starts = starts[np.isin(starts, at[words[i]] - i, assume_unique=True)]
        return starts

    def scan(self, words: list[bytes]) -> list[tuple[Notice, np.ndarray, float]]:
        """Verified notices of one file: the places of the first key phrase and the score."""
        present = self.vocabulary.intersection(words)
        likely = [k for k, n in enumerate(self.notices) if all(present.issuperset(self.phrases[p]) for p in n.phrases)]
        if not likely:
            return []
        at: dict[bytes, list[int] | np.ndarray] = {w: [] for w in present}
        for i, w in enumerate(words):
            if w in present:
                at[w].append(i)
        at = {w: np.array(p) for w, p in at.items()}
        found = []
        for k in likely:
            notice, text = self.notices[k], self.texts[k]
            key = self.phrases[notice.phrases[0]]
            starts = [self.places(p, at) for p in notice.phrases]
            if all(len(s) for s in starts):
                begins = starts[0] - next(i for i in range(len(text)) if text[i:i + len(key)] == key)
                held = sum(self.idf[w] * np.isin(begins + j, at.get(w, ())) for j, w in enumerate(text))
                found.append((notice, starts[0], float(held.max() / sum(self.idf[w] for w in text))))
        return found


def license_scan(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row for each row of ``docs``: the ``keep`` columns and what the scan found.

    ``n_words``; ``phrase_starts`` (word numbers of all places of the counted phrases, ascending);
    ``phrase_labels`` and ``labels`` (distinct and sorted; the second has the notices' too);
    ``score`` from 0 to 1.  Null and empty texts have no words and no labels.  Other columns of
    ``docs`` are ignored, repeated rows stay.
    """
    blank = Index((*phrases, *notices), {})
    index = Index((*phrases, *notices), rarity(docs, text, blank.vocabulary))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t in batch["_text"]:
                words = words_of(t)
                found = index.scan(words)
                base = [f for f in found if f[0] in phrases]
                starts = np.sort(np.concatenate([s for _, s, _ in base])) if base else np.empty(0, dtype=np.int64)
                rows.append((len(words), starts, sorted({n.label for n, _, _ in base}),
                             sorted({n.label for n, _, _ in found}), max((s for _, _, s in found), default=0.0)))
            made = pd.DataFrame(rows, columns=["n_words", "phrase_starts", "phrase_labels", "labels", "score"])
            yield pd.concat([batch.drop(columns="_text").reset_index(drop=True), made], axis=1)

    rows = docs.select(*keep, F.col(text).alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInPandas(scan, f"{kept}, n_words bigint, phrase_starts array<bigint>, phrase_labels array<string>, "
                                  "labels array<string>, score double")


def documents_with_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the counted phrases."""
    found = license_scan(spark.read.parquet(table(tables_dir, "documents")))
    return found.select(
        "doc_id", "n_words", F.size("phrase_starts").cast("bigint").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"), F.array_max("phrase_starts").alias("last_word"),
        F.concat_ws(",", "phrase_labels").alias("base_labels"), F.concat_ws(",", "labels").alias("labels"), "score")

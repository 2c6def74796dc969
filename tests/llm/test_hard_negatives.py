"""Hard negatives against a search that scores all pairs, on made-up vectors with odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqyard.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"  # the last name clashes with results


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20))
    rows = [(i, (centres[i % 4] + rng.normal(size=20) * 0.6 + (i % 3) * 0.3).astype(np.float32).tolist(), i % 5) for i in range(240)]
    rows += [(1000 + i, rows[7][1], 2) for i in range(40)]                       # many copies with one label
    rows += [(1100, None, 1), (1110, [float("nan")] * 20, 1), (1120, rows[0][1], None), (1130, [None] * 20, 1),
             (1140, [1.0, 2.0], 1), (1141, [1.0, 2.0], 2), (1142, [1.5, 2.0], 1), (1150, [], 3), (1160, [0.0] * 20, 3), (None, rows[0][1], 1)]
    return [(*r, "x") for r in rows]


def expected(rows: list[tuple], every: int) -> set[tuple]:
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v, label in good:
        if i % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, w, other in good if len(w) == len(v) and j != i)
            for p, j, _ in [s for s in scored if s[2]][:5]:
                fits = [(n, m) for n, m, same in scored if not same and 50 * -p <= 100 * -n <= 95 * -p][:3]
                out |= {(i, j, k + 1, m, -p, -n) for k, (n, m) in enumerate(fits)}
    return out


@pytest.mark.parametrize("queries, tile", [(50_000, (256, 4096)), (15, (7, 11))])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, queries, tile):
    monkeypatch.setattr(hard_negatives, "QUERIES", queries)
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert len(found) > 100 and len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows, 10)


def test_tables_without_queries_or_rows_give_no_negatives(spark):
    frame = spark.createDataFrame(made_up_vectors(), SCHEMA)
    assert hard_negatives.hard_negatives(frame, F.col("vec_id") < 0).count() == 0
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_segment_bounds_never_rule_out_a_partner():
    rng = np.random.default_rng(1)
    a, b = np.floor(rng.normal(size=(60, 32)) * 256), np.floor(rng.normal(size=(80, 32)) * 256)
    scores = a @ b.T
    low = np.sort(scores, axis=1)[:, -3]
    q, r = hard_negatives.possible(hard_negatives.summaries(a), hard_negatives.summaries(b), np.ones_like(scores, dtype=bool), low, np.full(60, np.inf))
    assert set(np.nonzero(scores >= low[:, None])[1]) <= set(r) and len(q) == 60
    few = hard_negatives.possible(hard_negatives.summaries(a), hard_negatives.summaries(b), np.ones_like(scores, dtype=bool), np.full(60, 1e9), np.full(60, np.inf))
    assert len(few[0]) == len(few[1]) == 0

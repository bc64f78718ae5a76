"""Hard negatives compared with a search through all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_analytics.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    codes = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = codes @ codes[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            near = [j for j in order if labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            out += [(ids[a], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(near[:10])]
    return sorted(tuple(map(int, r)) for r in out)


def test_equals_search_through_all_rows(spark, monkeypatch):
    """Clusters, a third of the rows equal, ties, long and zero vectors; then rows that take no part."""
    monkeypatch.setattr(H, "LEAST_ROWS", 64)
    monkeypatch.setattr(H, "GROUP", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = centres[rng.integers(0, 6, 600)] + rng.normal(size=(600, 8)) * 0.2
    vectors[::3] = vectors[0]
    vectors[5], vectors[10], vectors[7] = 0, 0, vectors[7] * 1000
    rows = [(k, v.tolist(), int(x), "") for k, (v, x) in enumerate(zip(vectors, rng.integers(0, 3, 600)))]
    odd = [(1000, None, 1, ""), (1010, [0.1] * 7 + [None], 1, ""), (1020, [0.1] * 7 + [float("nan")], 1, ""),
           (1030, [0.1] * 7 + [float("inf")], 1, ""), (1040, [0.1] * 8, None, ""), (None, [0.1] * 8, 1, ""), (1050, [0.1], 1, ""),
           rows[20]]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    got = H.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_bounds_hold():
    rng = np.random.default_rng(1)
    rows, anchors = rng.normal(size=(50, 5)) + 1, rng.normal(size=(40, 5))
    references = H.spread_directions(rows, 4)

    def angles(x):
        return np.arccos(np.clip(x @ references.T / np.linalg.norm(x, axis=1)[:, None], -1, 1))
    sizes = np.linalg.norm(rows, axis=1)
    low, high = H.score_bounds(angles(anchors), np.linalg.norm(anchors, axis=1), angles(rows).min(axis=0), angles(rows).max(axis=0),
                               sizes.min(), sizes.max())
    scores = anchors @ rows.T
    assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()


@pytest.mark.parametrize("rows", [[], [(0, None, 1, "")], [(0, [1.0], 1, "")], [(0, [], 1, "")]])
def test_nothing_to_find(spark, rows):
    assert H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).count() == 0

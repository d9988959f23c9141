"""Hard negatives and the cover tree against a comparison of all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tillpoint.llm import hard_negatives
from tillpoint.llm.cover_tree import Best, CoverTree, Queries

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string, row int"


def _clustered(rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole-numbered vectors around a few centres, many of them equal, and labels."""
    r = np.random.default_rng(seed)
    centres = r.integers(-200, 200, (12, 5))
    vectors = centres[r.integers(0, 12, rows)] + r.integers(-9, 9, (rows, 5)) * (r.random((rows, 1)) < 0.6)
    return vectors.astype(float), r.integers(0, 3, rows)


def _expected(ids, vectors, labels, anchors, positives=5, negatives=10):
    found = []
    for a in np.flatnonzero(anchors):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        order = order[ids[order] != ids[a]]
        for p in order[labels[order] == labels[a]][:positives]:
            inside = (100 * score[order] >= 30 * score[p]) & (100 * score[order] <= 90 * score[p])
            for rank, n in enumerate(order[inside & (labels[order] != labels[a])][:negatives], 1):
                found.append((ids[a], ids[p], rank, ids[n], score[p], score[n]))
    return sorted(found)


@pytest.mark.parametrize("tree_rows, anchor_values", [(4096, 10**6), (150, 60)])
def test_equals_brute_force(spark, monkeypatch, tree_rows, anchor_values):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", anchor_values)
    vectors, labels = _clustered(1500, 1)
    ids = np.random.default_rng(2).permutation(1500)
    rows = spark.createDataFrame([(int(i), v.tolist(), int(c), "own", 1)
                                  for i, v, c in zip(ids, vectors, labels)], SCHEMA)
    found = hard_negatives.hard_negatives(spark, rows, rows["vec_id"] % 50 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(ids, vectors, labels, ids % 50 == 0)


def test_nodes_outside_the_window_are_skipped(monkeypatch):
    vectors, labels = _clustered(4000, 3)
    tree = CoverTree(np.arange(4000), labels, vectors)
    seen = []
    verify = CoverTree._verify
    monkeypatch.setattr(CoverTree, "_verify", lambda self, rows, *rest: (
        seen.append(len(rows)), verify(self, rows, *rest)))
    one = np.zeros(1, np.int64)
    best = Best(Queries(vectors[:1], one, one, labels[:1], one - np.inf, one + np.inf, True), 5)
    tree.search(best)
    assert 0 < sum(seen) < 2000
    score = np.where(labels == labels[0], vectors @ vectors[0], -np.inf)[1:]
    assert sorted(best.scores[0]) == sorted(np.sort(score)[-5:])


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([
        (0, [3.0, 4.0], 1, None, None), (0, [3.0, 4.0], 1, None, None), (1, [4.0, 4.0], 1, None, None),
        (2, [2.0], 2, None, None), (2, [2.0], 2, None, None), (3, None, 1, None, None),
        (4, [nan, 1.0], 2, None, None), (5, [inf, 1.0], 2, None, None), (6, [None, 1.0], 2, None, None),
        (None, [1.0, 1.0], 2, None, None), (7, [1.0, 1.0], None, None, None), (8, [], 2, None, None)], SCHEMA)
    found = hard_negatives.hard_negatives(spark, rows, rows["vec_id"] == 0, low_percent=0, high_percent=100)
    # Repeated rows count one by one; the short vector's score is 6, that of the empty one 0.
    assert sorted(map(tuple, found.collect())) == [
        (0, 1, 1, 2, 28.0, 6.0), (0, 1, 2, 2, 28.0, 6.0), (0, 1, 3, 8, 28.0, 0.0)]
    nothing = hard_negatives.hard_negatives(spark, rows.limit(0), rows["vec_id"] == 0)
    assert nothing.count() == 0 and nothing.columns == found.columns
    alone = rows.where("vec_id = 0")
    assert hard_negatives.hard_negatives(spark, alone, alone["vec_id"] == 0).count() == 0

"""Quality scores on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_ROWS, prose
from tillpoint.llm import quality


def _junk(seed: int) -> str:
    return " ".join(word.upper() + "#$"[i % 2] * 3 for i, word in enumerate(prose(seed, 60).split()))


@pytest.fixture
def trees(spark, table):
    rows = [(i, _junk(i) if i % 4 == 0 else prose(i, 60)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id bigint, quality int")
    return quality.learn(table(rows), labels)


def test_unseen_documents_are_told_apart(table, trees):
    rows = [(i, _junk(i) if i % 2 else prose(i, 60)) for i in range(1000, 1100)]
    found = quality.quality_scores(table(rows), trees).collect()
    assert sum(r.good == (r.doc_id % 2 == 0) for r in found) >= 95
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows_get_scores(table, trees):
    docs = table(ODD_ROWS).withColumn("score", F.lit("own"))
    found = quality.quality_scores(docs, trees)
    assert found.columns == [*table(ODD_ROWS).columns, "score", "good"]
    rows = found.collect()
    assert len(rows) == len(ODD_ROWS) and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if not (r.text or "").strip()}) == 1
    assert quality.quality_scores(docs.limit(0), trees).count() == 0


def test_without_labels_every_score_is_one_half(spark, table):
    labels = spark.createDataFrame([(1, None), (None, 1), (99, 1)], "doc_id bigint, quality int")
    found = quality.quality_scores(table(ODD_ROWS), quality.learn(table(ODD_ROWS), labels)).collect()
    assert {r.score for r in found} == {0.5}


def test_flat_trees_equal_a_walk_node_by_node(trees):
    rows = np.random.default_rng(1).normal(0.3, 0.5, (50, len(quality.STATISTICS)))
    for row, found in zip(rows, trees.probability(rows)):
        total = trees.start
        for features, thresholds, leaves in zip(trees.features, trees.thresholds, trees.leaves):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            total += leaves[node - len(features)]
        assert found == pytest.approx(1 / (1 + np.exp(-total)))


def test_statistics_of_a_known_text():
    found = dict(zip(quality.STATISTICS, quality.statistics("One two.\nOne two.\nTHREE 12 $")))
    assert found["distinct_words"] == pytest.approx(5 / 7)
    assert found["repeated_lines"] == pytest.approx(1 / 3)
    assert found["capitals"] == pytest.approx(7 / 17)
    assert found["n_lines"] == pytest.approx(np.log(4))

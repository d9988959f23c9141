"""Most similar posts against an exact search over all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir, duck
from tillpoint.operators import similar_texts
from tillpoint.plans import text, text_sql


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_equals_an_exact_search(spark, scale):
    found = text.newsgroup_similar_posts(spark, data_dir(scale))
    statement = text_sql.NEWSGROUP_SIMILAR_POSTS_SQL
    assert_same(found, duck(data_dir(scale)).execute(statement).fetchall())


def _exact(texts: dict[tuple[str, bool], list[str]], k: int):
    indexed = {i: t for (i, flag), t in texts.items() if flag}
    frequency = Counter(term for terms in indexed.values() for term in set(terms))

    def vector(terms):
        weights = {t: n * math.log((len(indexed) + 1) / (frequency[t] + 1))
                   for t, n in Counter(terms).items() if frequency[t]}
        length = math.sqrt(sum(w * w for w in weights.values())) or 1
        return {t: w / length for t, w in weights.items()}

    others = {i: vector(t) for i, t in indexed.items()}
    for (i, flag), terms in texts.items():
        if not flag:
            own = vector(terms)
            scores = sorted((-round(s, 9), other) for other, v in others.items()
                            if (s := sum(w * v.get(t, 0) for t, w in own.items())) > 0)
            yield from ((i, rank, other, -s) for rank, (s, other) in enumerate(scores[:k], 1))


def test_made_up_texts_of_frequent_and_rare_terms(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "PART_TEXTS", 7)
    r = random.Random(6)
    vocabulary = [f"t{i}" for i in range(60)]
    texts = {(f"x{i}", i % 3 > 0): r.choices(vocabulary, [1 / (j + 1) for j in range(60)], k=r.randint(0, 25))
             for i in range(150)}
    texts["x0", True] = ["t0", "t50"]  # the id of a text that is not indexed
    rows = spark.createDataFrame([(i, flag, terms) for (i, flag), terms in texts.items()],
                                 "id string, indexed boolean, terms array<string>")
    assert_same(similar_texts.most_similar(rows, 4), list(_exact(texts, 4)), digits=7)
    assert similar_texts.most_similar(rows.where("not indexed")).count() == 0


def test_pairs_of_texts_are_not_stored(spark, tmp_path):
    """Each of 600 texts shares a word with a tenth of 600 others, which makes 36,000 pairs for each word."""
    stored = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        r = random.Random(7)
        rows = [(f"x{i}", flag, [f"t{j}-{r.randint(0, 9)}" for j in range(8)])
                for i in range(600) for flag in (True, False)]
        frame = spark.createDataFrame(rows, "id string, indexed boolean, terms array<string>")
        assert similar_texts.most_similar(frame, 3).count() == 1800
        assert sum(p.stat().st_size for p in tmp_path.rglob("*") if p.is_file()) < 1_000_000
    finally:
        spark.sparkContext.setCheckpointDir(stored.rsplit("/", 1)[0])

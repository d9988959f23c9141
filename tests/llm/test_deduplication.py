"""Exact and near duplicates and shared passages against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_ROWS, prose
from tillpoint.llm import exact_dedup, near_dedup, passages


def test_the_largest_id_of_equal_texts_stays(spark, table):
    rows = [(1, "Same Text"), (9, "same text"), (5, "SAME TEXT"), (2, "Ünique"), (3, "ünique")]
    found = {r.doc_id: r for r in exact_dedup.duplicate_groups(spark, table(rows)).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()} == {
        1: (9, 3, False), 9: (9, 3, True), 5: (9, 3, False), 2: (2, 1, True), 3: (3, 1, True)}


def test_a_large_group_of_copies_keeps_one_row(spark, table):
    docs = table([(i, "copy") for i in range(500)] + [(1000, "other")])
    found = exact_dedup.duplicate_groups(spark, docs)
    assert sorted(r.doc_id for r in found.where("kept").collect()) == [499, 1000]
    assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(spark, docs).collect()) == [499, 1000]


def test_exact_dedup_of_odd_rows(spark, table):
    docs = table(ODD_ROWS)
    found = exact_dedup.duplicate_groups(spark, docs)
    assert found.count() == len(ODD_ROWS)
    kept = exact_dedup.drop_duplicates(spark, docs)
    assert kept.columns == docs.columns
    texts = [(r.text or "").lower() for r in kept.collect()]
    assert len(texts) == len(set(texts)) == found.where("kept").count()
    assert exact_dedup.drop_duplicates(spark, docs.limit(0)).count() == 0


def _edited(text: str, every: int) -> str:
    return " ".join("edit" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_near_copies_group_and_others_do_not(spark, table):
    base = prose(1, 300)
    rows = [(10, base), (11, _edited(base, 100)), (12, base.upper()), (13, _edited(base, 8)),
            (14, prose(2, 300)), (15, base + " " + prose(3, 10))]
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicate_groups(spark, table(rows)).collect()}
    assert found == {10: 10, 11: 10, 12: 10, 13: 13, 14: 14, 15: 10}


def test_near_dedup_of_odd_rows(spark, table):
    docs = table(ODD_ROWS)
    found = near_dedup.near_duplicate_groups(spark, docs)
    assert found.count() == len(ODD_ROWS)
    kept = near_dedup.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "6", "7", "8", "None"]
    assert near_dedup.drop_near_duplicates(spark, docs.limit(0)).count() == 0


def test_shared_passages_with_edits(spark, table):
    passage = prose(5, 80).split()
    changed = passage[:30] + ["edit"] + passage[31:60] + passage[62:]
    rows = [(1, " ".join([prose(6, 100), *passage, prose(7, 40)])),
            (2, " ".join([prose(8, 20), *changed, prose(9, 200)])),
            (3, " ".join([prose(10, 90), *passage[:30]])), (4, prose(11, 200)), (5, prose(11, 200)),
            *[(100 + i, t) for i, (_, t) in enumerate(ODD_ROWS[:6])]]
    found = {frozenset((r.doc_id, r.other_id)): r for r in
             passages.shared_passages(spark, table(rows)).collect()}
    assert set(found) == {frozenset((1, 2)), frozenset((4, 5))}
    pair = found[frozenset((1, 2))]
    starts = {pair.doc_id: pair.start_word, pair.other_id: pair.other_start_word}
    assert starts == {1: 100, 2: 20} and pair.equal_words == 77
    assert passages.shared_passages(spark, table(rows).limit(0)).count() == 0


def test_copies_of_a_text_give_its_seeds_once(spark):
    text = prose(20, 120)
    rows = spark.createDataFrame([(1, text)] * 40 + [(2, prose(21, 20) + " " + text)], "node long, text string")
    found = passages.node_seeds(rows.repartition(6)).toPandas()
    assert len(found) == len(found.drop_duplicates(["seed", "node"]))
    assert set(found["node"]) == {1, 2}


def _weighed(text: str) -> dict[tuple[str, ...], int]:
    words = text.lower().split()
    found: dict[tuple[str, ...], int] = {}
    for i in range(len(words) - 4):
        shingle = tuple(words[i:i + 5])
        found[shingle] = found.get(shingle, 0) + 1
    return found


def test_a_family_of_copies_groups_as_by_comparing_all_pairs(spark, table):
    """Half of all texts are copies of one, which must not lower the weight of what they share."""
    base = prose(30, 300).split()
    rows = []
    for i in range(40):
        words = list(base)
        for place in range(i, 300, 300 // (1 + i % 9)):
            words[place] = f"own{i}x{place}"
        rows += [(i, " ".join(words)), (100 + i, prose(100 + i, 120))]
    sets = {i: _weighed(text) for i, text in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = sum(min(n, sets[b].get(s, 0)) for s, n in sets[a].items())
            total = sum(sets[a].values()) + sum(sets[b].values()) - shared
            if a < b and shared >= 0.8 * total and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_dedup.near_duplicate_groups(spark, table(rows)).collect()
    assert len(set(group.values())) < 60
    assert {r.doc_id: r.group_id for r in found} == group


def test_texts_that_only_share_a_source_are_not_paired(spark, table, monkeypatch):
    """120 made-up edits of one text, each too far from it and from all others: what
    is left to compare must not grow with the pairs of them."""
    base = prose(40, 300).split()
    rows = []
    for i in range(120):
        words = list(base)
        for place in range(i % 20, 300, 36):
            words[place] = f"own{i}x{place}"
        rows.append((i, " ".join(words)))
    # Two edits of one of them are not similar to its source either, but to each other.
    rows += [(500, rows[7][1] + " last"), (501, rows[7][1] + " final words")]
    compared = []
    find = near_dedup._unlinked_pairs
    monkeypatch.setattr(near_dedup, "_alike", lambda a, b: F.lit(True))
    monkeypatch.setattr(near_dedup, "_unlinked_pairs", lambda *args: compared.append(find(*args)) or compared[-1])
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicate_groups(spark, table(rows)).collect()}
    assert found == {**{i: i for i in range(120)}, 500: 7, 501: 7}
    assert compared[0].count() < 120


def test_unlinked_pairs_hold_all_similar_ones(spark):
    """Made-up sets with shared and own shingles, at similarities around the limit."""
    random = np.random.default_rng(3)
    source = random.integers(-2**31, 2**31, 90)
    sets = []
    for i in range(60):
        kept = source[random.random(90) < 0.97]
        own = random.integers(-2**31, -2**31 + 40, random.integers(0, 12))
        hashes = np.unique(np.concatenate([kept, own])).astype(np.int32)
        sets.append((hashes, random.integers(1, 3, len(hashes)) if i % 5 == 0 else np.ones(len(hashes), int)))
    idf = random.uniform(0.5, 1, 1 << near_dedup.COUNTER_BITS).astype(np.float32)
    rows = [(bytes([i]), bytes([i]), [0] * near_dedup.SKETCH_LONGS, h.tolist(), n.tolist())
            for i, (h, n) in enumerate(sets)]
    apart = spark.createDataFrame(rows, "node binary, root binary, sketch array<long>, hashes array<int>, "
                                        "counts array<smallint>")
    found = {(r.a[0], r.b[0]) for r in near_dedup._unlinked_pairs(apart, idf).collect()}
    weights = [n * idf[near_dedup._counter(near_dedup._wide(h))] for h, n in sets]
    similar = {(i, j) for i in range(60) for j in range(i + 1, 60) if near_dedup.similarity(
        sets[i][0], weights[i], sets[j][0], weights[j]) >= near_dedup.SIMILARITY}
    assert 100 < len(similar) < 1700 and similar <= found

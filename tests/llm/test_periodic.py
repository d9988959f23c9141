"""Periodic runs against a search of every period."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np

from tests.llm.conftest import ODD_ROWS
from tillpoint.llm import periodic


def _brute(words: list[str], repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """Every stretch that is periodic and not continued, with its smallest period."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, repeats * q):
                found.setdefault((start, end), q)
            start = max(start + 1, end - q + 1)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _periodic_texts(r: random.Random) -> list[str]:
    texts = []
    for _ in range(300):
        words = r.choices("abcd", k=r.randint(0, 30))
        for _ in range(r.randint(0, 3)):
            unit = r.choices("abc", k=r.randint(1, 7))
            words += (unit * r.randint(1, 9))[:r.randint(1, 60)] + r.choices("abcd", k=r.randint(0, 9))
        texts.append(" ".join(words))
    return texts + ["a " * 5000, "a b c " * 700 + "a b", "x " + "y " * 6 + "x y " * 4]


def test_runs_equal_brute_force(table):
    texts = _periodic_texts(random.Random(5))
    rows = [*enumerate(texts), *[(i, t) for i, t in ODD_ROWS]]
    found = periodic.periodic_runs(table(rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (row.text or "").split(" ") if row.text in texts else periodic.WORD.findall(row.text or "")
        words = [w for w in words if w]
        runs = _brute(words)
        assert [tuple(run) for run in row.runs] == runs, row.text
        assert (row.n_words, row.n_runs, row.collapsed) == (len(words), len(runs), _collapsed(words, runs))
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_runs_do_not_cross_documents():
    codes, sizes = np.zeros(12, np.int64), np.array([4, 0, 8])
    assert periodic.runs(codes, sizes).tolist() == [[4, 8, 1]]


def test_an_empty_table_gives_an_empty_result(table):
    docs = table(ODD_ROWS).limit(0)
    found = periodic.periodic_runs(docs)
    assert found.count() == 0 and found.columns[:len(docs.columns)] == docs.columns

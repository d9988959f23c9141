"""Small documents that the tests build themselves."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, row string"


def prose(seed: int, words: int) -> str:
    """Made-up text of random syllables."""
    r = random.Random(seed)
    parts = ["ka", "lo", "mi", "ren", "tus", "vo", "éd", "shi", "qua"]
    return " ".join("".join(r.choices(parts, k=r.randint(1, 4))) for _ in range(words))


@pytest.fixture
def table(spark):
    """Builds a documents table from (doc_id, text[, source]) rows, with columns whose
    names the operators use themselves."""
    def build(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "web", None, 7, "x") for r in rows]
        return spark.createDataFrame(full, DOCS)
    return build


ODD_ROWS = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "no id"), (5, "ONE"),
            (6, "x" * 50_000), (7, "a b c d e f g h " * 500), (8, " ​ é 中文 🙂")]

"""Tokens, repetition, page texts and license notices against direct computation."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_ROWS, prose
from tillpoint.llm import licenses, main_text, page_samples, repetition, subwords


@pytest.fixture(scope="module")
def ranks():
    return subwords.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tree_encoding_equals_encoding_at_once(ranks):
    bpe, r = subwords.ByteBpe(ranks), random.Random(4)
    parts = ["a", " ", "  ", "\n", "é", "word", "'s", "9", "!", "\t", "中文", " the", " "]
    for _ in range(100):
        text = "".join(r.choice(parts) * r.choice([1, 1, 3, 40]) for _ in range(r.randint(0, 3000)))
        ids = bpe.encode(text)
        assert ids == bpe.pieces.encode_ordinary(text)
        assert bpe.decode(ids).decode() == text


@pytest.mark.parametrize("unit", [" ", "\n", "a", "é!"])
def test_long_runs_without_a_cut(ranks, unit):
    bpe = subwords.ByteBpe(ranks)
    assert bpe.decode(bpe.encode(unit * 150_000)).decode() == unit * 150_000


def test_odd_rows_survive_the_round_trip(table, ranks):
    docs = table(ODD_ROWS).select("text", subwords.encode(F.col("text"), ranks).alias("ids"))
    for row in docs.select("text", "ids", subwords.decode(F.col("ids"), ranks).alias("back")).collect():
        assert bytes(row.back).decode() == (row.text or "")


def _repeated_words(words: list[str]) -> int:
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    return len({i + n for i, w in enumerate(windows) if seen[w] > 1 for n in range(5)})


def test_repetition_equals_brute_force(table):
    r = random.Random(2)
    rows = [(i, " ".join(r.choices("abcd", k=r.randint(0, 200)))) for i in range(60)]
    found = repetition.quality_verdicts(table(rows + ODD_ROWS)).collect()
    assert len(found) == 60 + len(ODD_ROWS)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        repeated = _repeated_words(words)
        assert (row.n_words, row.n_repeat_words) == (len(words), repeated)
        assert row.word_chars == sum(map(len, words))
        assert row.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_plain_prose_is_kept_and_a_pasted_page_is_not(table):
    page = prose(3, 150)
    rows = [(1, prose(1, 400)), (2, " ".join([page, prose(2, 2000), page]))]
    assert {r.doc_id: r.kept for r in repetition.quality_verdicts(table(rows)).collect()} == {
        1: True, 2: False}


def test_page_text_on_unseen_layouts():
    model = main_text.trained()
    right = 0
    for seed in range(10_000, 10_200):
        html = page_samples.page(seed)
        wanted = " ".join(t for t in main_text.Page(html).text.values() if page_samples.MARK in t)
        right += main_text.extract([html], model)[0] == wanted
    assert right >= 180


def test_page_markup(spark):
    page = ("<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><!-- <p>no</p> --><article>"
            "<h1>A &amp;\n title</h1><p>First <b>bo</b>ld, text that goes on for a while.<p>Second&nbsp;one, "
            "also of some length.<script>if (a</p>) {}</script></article><footer>&copy; us</footer>")
    rows = spark.createDataFrame([(page,), (None,), ("",), ("<p",), ("<",)], "html string")
    assert [r[0] for r in rows.select(main_text.main_text(F.col("html"))).collect()][:3] == [
        "A & title First bold, text that goes on for a while. Second one, also of some length.", "", ""]


def test_license_notices(spark, table):
    apache = dict(licenses.TEMPLATES[::-1])["Apache-2.0"]
    edited = licenses.TEMPLATES[3][1].replace("required by", "demanded by")
    rows = [(1, prose(1, 300) + "\nReleased under the MIT license!\n" + prose(2, 30)), (2, prose(3, 50)),
            (3, apache), (4, prose(4, 33) + " " + edited), (5, "The MIT license is short."), *ODD_ROWS[5:]]
    found = {(r.doc_id, r.license) for r in licenses.license_notices(spark, table(rows)).collect()}
    assert found == {(1, "MIT"), (3, "Apache-2.0"), (4, "Apache-2.0")}


def test_related_licenses_keep_their_own_names(spark, table):
    gnu = ("This program is free software{0} you can redistribute it and/or modify it under the terms of the "
           "GNU {1}General Public License as published by the Free Software Foundation{2} either version {3} "
           "of the License, or (at your option) any later version.")
    common = "This work is licensed under a Creative Commons {} International License."
    stated = {"GPL-2.0": gnu.format(";", "", ";", 2), "GPL-3.0": gnu.format(":", "", ",", 3),
              "LGPL-2.1": gnu.format(";", "Lesser ", ";", 2.1), "LGPL-3.0": gnu.format(":", "Lesser ", ",", 3),
              "AGPL-3.0": gnu.format(":", "Affero ", ",", 3), "CC-BY-4.0": common.format("Attribution 4.0"),
              "CC-BY-SA-4.0": common.format("Attribution-ShareAlike 4.0"),
              "CC-BY-NC-4.0": common.format("Attribution-NonCommercial 4.0"),
              "CC-BY-NC-ND-4.0": common.format("Attribution-NonCommercial-NoDerivatives 4.0"),
              None: common.format("Attribution 3.0")}
    rows = [(i, f"{prose(i, 40)} {text} {prose(-i, 30)}") for i, text in enumerate(stated.values())]
    both = f"{stated['GPL-2.0']} {prose(90, 5)} {stated['CC-BY-4.0']}"
    found = {(r.doc_id, r.license) for r in
             licenses.license_notices(spark, table([*rows, (99, both)])).collect()}
    assert found == {*[(i, name) for i, name in enumerate(stated) if name], (99, "GPL-2.0"), (99, "CC-BY-4.0")}

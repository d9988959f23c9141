"""Page file and newsgroup corpus jobs: DuckDB statements, a direct Python
reading of the post format, and accuracy laws for the two classifiers."""

from __future__ import annotations

import re

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir, duck
from tillpoint.plans import text as jobs
from tillpoint.plans import text_sql as sql

CASES = [
    (jobs.page_train_ingest, sql.PAGE_TRAIN_INGEST_SQL),
    (jobs.page_category_label_rates, sql.PAGE_CATEGORY_LABEL_RATES_SQL),
    (jobs.newsgroup_split_counts, sql.NEWSGROUP_SPLIT_COUNTS_SQL),
    (jobs.newsgroup_crossposts, sql.NEWSGROUP_CROSSPOSTS_SQL),
    (jobs.newsgroup_term_counts, sql.NEWSGROUP_TERM_COUNTS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, statement, folder):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path).execute(statement).fetchall())


def parse_post(path: str, raw: str):
    """The post format read line by line in plain Python."""
    split, group, doc_id = path.split("/")
    head, sep, body = raw.partition("\n\n")
    if not sep:
        body = ""
    headers: list[str] = []
    for line in head.split("\n"):
        if line[:1] in (" ", "\t") and headers:
            headers[-1] = headers[-1] + " " + line.strip(" \t\r")
        else:
            headers.append(line)
    fields: dict[str, str] = {}
    for line in headers:
        if ":" in line:
            name, _, value = line.partition(":")
            fields.setdefault(name.lower(), value.strip(" \t\r\n"))
    lines = fields.get("lines")
    lines = int(lines) if lines is not None and re.fullmatch(r"[0-9]+", lines) and int(lines) < 2**31 else None
    return (split, group, doc_id, fields.get("from"), fields.get("subject"),
            fields.get("organization"), lines, body)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_newsgroup_ingest_matches_direct_reading(spark, folder):
    path = data_dir(folder)
    raw = duck(path).execute("SELECT path, raw FROM newsgroup_posts").fetchall()
    assert_same(jobs.newsgroup_ingest(spark, path), [parse_post(p, r) for p, r in raw])


def test_header_rules_on_hand_made_posts(spark):
    # made-up posts: folded, repeated and odd headers
    raw = ("From: a@x.invalid\nSubject: first part\n   second part  \n\tthird\n"
           "subject: repeated\nLines: many\nOrganization:  Org  \n\nbody\n\nmore")
    df = spark.createDataFrame([("train/g1/7", raw), ("test/g2/8", "Lines: 12\nno body here")],
                               "path string, raw string")
    from tillpoint.operators import newsgroups as ng

    rows = {r.doc_id: r for r in ng.parse_posts(df).collect()}
    assert rows["7"].subject == "first part second part third"
    assert rows["7"].organization == "Org" and rows["7"].lines is None
    assert rows["7"].body == "body\n\nmore"
    assert rows["8"].lines == 12 and rows["8"].body == ""


def test_page_classifier_accuracy(spark):
    path = data_dir("sf0.1")
    out = jobs.page_classifier(spark, path).collect()
    assert out and all(0.0 <= r.probability <= 1.0 for r in out)
    assert sum(r.prediction == r.label for r in out) / len(out) >= 0.85


def test_newsgroup_classifier_accuracy(spark):
    path = data_dir("sf0.1")
    out = jobs.newsgroup_classifier(spark, path).collect()
    assert out
    assert sum(r.predicted == r.newsgroup for r in out) / len(out) >= 0.80

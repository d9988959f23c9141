"""Genre lookup and catalog jobs against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir, duck
from tillpoint.plans import catalog as jobs
from tillpoint.plans import catalog_sql as sql

CASES = [
    (jobs.genre_lines_first, sql.GENRE_LINES_FIRST_SQL),
    (jobs.genre_lines_take, sql.GENRE_LINES_TAKE_SQL),
    (jobs.genre_lookup_pairs, sql.GENRE_LOOKUP_PAIRS_SQL),
    (jobs.genre_lookup, sql.GENRE_LOOKUP_SQL),
    (jobs.catalog_first_line, sql.CATALOG_FIRST_LINE_SQL),
    (jobs.catalog_ingest, sql.CATALOG_INGEST_SQL),
    (jobs.catalog_genres, sql.CATALOG_GENRES_SQL),
    (jobs.genre_item_counts, sql.GENRE_ITEM_COUNTS_SQL),
    (jobs.catalog_release_year_counts, sql.CATALOG_RELEASE_YEAR_COUNTS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, statement, folder):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path).execute(statement).fetchall())


def test_lookup_rules_on_hand_made_lines(spark):
    # made-up genre file: empty line, white-space line, redefined id, extra field
    rows = [(1, "unknown|0"), (2, "Action|1"), (3, ""), (4, "Comedy|2|extra"),
            (5, "Adventure|1"), (6, "   "), (7, "NoId"), (8, "Drama|3\r")]
    lines = spark.createDataFrame(rows, "line_no bigint, line string")
    from tillpoint.operators import lookups

    lookup = {r.key: r.value for r in lookups.build_lookup(lookups.lookup_pairs(lines)).collect()}
    assert lookup == {"0": "unknown", "1": "Adventure", "2": "Comedy", "3\r": "Drama"}
    bad = [r.line_no for r in lookups.malformed_lookup_lines(lines).collect()]
    assert sorted(bad) == [6, 7]


def test_ids_end_where_the_text_ends(spark):
    from tillpoint.operators import catalog as cat

    # made-up catalog lines: an item id followed by CR, a bad flag, a missing flag
    flags = "|".join(["0"] * 24)
    lines = spark.createDataFrame(
        [(1, f"7|a|||u|{flags}"), (2, f"7\r|a|||u|{flags}"), (3, f"8|b|||u|{flags[:-1]}2"),
         (4, f"9|c|||u|{flags[:-2]}")], "line_no bigint, line string")
    assert [r.item_id for r in cat.catalog_items(lines).collect()] == [7]
    found = {(r.line_no, r.reason) for r in cat.catalog_quarantine(lines).collect()}
    assert found == {(2, "bad_item_id"), (3, "bad_flag"), (4, "wrong_field_count")}


def test_clustering_assigns_every_item(spark):
    path = data_dir("sf0.01")
    out = jobs.item_genre_clustering(spark, path, k=4)
    items = jobs.catalog_ingest(spark, path).count()
    assert out.count() == items
    assert out.agg(F.min("cluster"), F.max("cluster")).first() == (0, 3)


def test_cluster_genre_mix_accounts_for_every_item(spark):
    path = data_dir("sf0.01")
    mix = jobs.cluster_genre_mix(spark, path, k=4).collect()
    clusters = {r.cluster: r.items for r in mix}
    assert sum(clusters.values()) == jobs.catalog_ingest(spark, path).count()
    assert all(0.0 < r.share <= 1.0 for r in mix)
    genre_total = sum(r.genre_items for r in mix if r.genre is not None)
    named = jobs.catalog_genres(spark, path).select(F.size("genre_names").alias("n")).collect()
    assert genre_total == sum(r.n for r in named)


def test_lookup_as_map_matches_lookup_rows(spark):
    path = data_dir("sf0.01")
    rows = {r.key: r.value for r in jobs.genre_lookup(spark, path).collect()}
    mapped = jobs.genre_lookup_as_map(spark, path).first()["lookup"]
    assert mapped == rows and len(rows) > 0

"""Approximate queries checked against exact values and their error laws."""

from __future__ import annotations

import math

import pytest

from tests.conftest import data_dir, duck
from tillpoint.plans import purchase_sql as sql
from tillpoint.plans import purchases as jobs

FOLDERS = ["sf0.1", "odd"]


def _exact(folder: str, body: str):
    return duck(data_dir(folder)).execute("WITH " + sql.PURCHASES_CTE + body).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_unique_users_within_two_percent(spark, folder):
    exact = _exact(folder, "SELECT count(DISTINCT user_id) FROM purchases")[0][0]
    got = jobs.approx_unique_users(spark, data_dir(folder)).first()[0]
    assert abs(got - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_error_bounds(spark, folder):
    counts = dict(_exact(folder, "SELECT product, count(*) FROM purchases GROUP BY product"))
    n = sum(counts.values())
    eps = 0.001 * n
    got = {r.product: r.est_purchases for r in jobs.approx_top_products(spark, data_dir(folder)).collect()}
    assert len(got) == min(10, len(counts))
    for product, est in got.items():
        assert abs(est - counts[product]) <= eps
    weakest = min(counts[p] for p in got)
    for product, c in counts.items():
        if c > weakest + 2 * eps:
            assert product in got


@pytest.mark.parametrize("skew", [0, 1], ids=["flat", "skewed"])
def test_top_products_with_fewer_counters_than_products(spark, skew):
    from collections import Counter
    import random

    from tillpoint.operators.sketches import approx_top_products

    names = [f"p{i}" for i in range(3000)]
    sold = random.Random(1).choices(names, [1 / (i + 1) ** skew for i in range(3000)], k=20_000)
    counts, error = Counter(sold), 0.01 * len(sold)
    rows = spark.createDataFrame([(x,) for x in sold], "product string").repartition(7)
    found = {r.product: r.est_purchases for r in approx_top_products(rows, 10, 0.01).collect()}
    assert len(found) == 10
    assert all(0 <= counts[x] - estimate <= error for x, estimate in found.items())
    assert all(x in found for x, n in counts.items() if n > min(counts[y] for y in found) + 2 * error)
    assert approx_top_products(rows.limit(0)).count() == 0


def _rank_ok(sorted_values, value, p):
    """Some position of ``value`` in the ascending order lies within 0.01*n
    of ceil(p*n) (1-based)."""
    n = len(sorted_values)
    target = math.ceil(p * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return positions and min(abs(i - target) for i in positions) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_within_rank_error(spark, folder):
    prices = sorted(float(r[0]) for r in _exact(folder, "SELECT price FROM purchases"))
    got = jobs.approx_price_quantiles(spark, data_dir(folder)).collect()
    assert sorted(r.p for r in got) == [0.01, 0.25, 0.5, 0.75, 0.99]
    for r in got:
        assert _rank_ok(prices, float(r.price), r.p), (r.p, r.price)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lag_quantiles_within_rank_error(spark, folder):
    rows = _exact(folder, """SELECT sender, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6
                              FROM purchases WHERE sent_at IS NOT NULL""")
    lags: dict[str, list[float]] = {}
    for sender, lag in rows:
        lags.setdefault(sender, []).append(lag)
    got = jobs.arrival_lag_quantiles(spark, data_dir(folder)).collect()
    assert {r.sender for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r.sender])
        assert r.n == len(values)
        assert _rank_ok(values, r.lag_p50, 0.5) and _rank_ok(values, r.lag_p99, 0.99)


def test_sketches_on_flat_products_and_an_empty_user(spark):
    from pyspark.sql import functions as F

    from tillpoint.operators import sketches

    flat = spark.range(50_000).select(F.lit("").alias("user_id"), F.concat(
        F.lit("p"), F.col("id").cast("string")).alias("product"))
    assert sketches.approx_top_products(flat).count() == 10
    assert sketches.approx_unique_users(flat).first()[0] == 1


def test_tiny_exponents_parse_at_once(spark):
    from tillpoint.functions.text import parse_decimal

    texts = ["1e-99999999", "12e-1", "-5E-0001000", "1e-3", "x1e-99999999", "1e-99999999x"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_decimal("t").alias("d"))
    assert {r.t: None if r.d is None else float(r.d) for r in found.collect()} == {
        "1e-99999999": 0, "12e-1": 1.2, "-5E-0001000": 0, "1e-3": 0, "x1e-99999999": None, "1e-99999999x": None}

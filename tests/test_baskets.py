"""Products bought together and recommendations, against brute force."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir, duck
from tillpoint.plans import purchase_sql, purchases


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, statement", [
    (purchases.products_bought_together, purchase_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (purchases.product_recommendations, purchase_sql.PRODUCT_RECOMMENDATIONS_SQL)],
    ids=["together", "recommended"])
def test_equals_brute_force(spark, scale, job, statement):
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)).execute(statement).fetchall())


@pytest.fixture(scope="module")
def bought():
    """Made-up baskets: many small ones, and some with nearly all products."""
    r = random.Random(8)
    sizes = [r.randint(1, 6) for _ in range(150)] + [60, 80, 79]
    return {(f"user{u}", f"p{x:03}") for u, n in enumerate(sizes) for x in r.sample(range(80), n)}

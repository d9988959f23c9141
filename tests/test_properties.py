"""Property and plan checks: the line rules against a plain-Python reading
on generated lines, plans without Python evaluation, results independent of
partitioning, and learning on generated regression data."""

from __future__ import annotations

import decimal
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tillpoint.operators import purchases as ops
from tillpoint.operators import regression as reg

LITERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def read_purchase(line: str):
    """The purchase-line rules in plain Python: (user, product, price, reason)."""
    fields = line.split(",")
    if len(fields) < 3:
        return None, None, None, "too_few_fields"
    text = fields[2].strip(" \t\r\n")
    price = None
    if LITERAL.fullmatch(text):
        try:
            value = decimal.Decimal(text).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
            if abs(value) < decimal.Decimal("1e16"):
                price = value
        except decimal.InvalidOperation:
            price = None
    if price is None:
        return fields[0], fields[1], None, "bad_price"
    return fields[0], fields[1], price, None


price_texts = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-10**6, max_value=10**6).map(str),
    st.floats(allow_nan=True, allow_infinity=True, width=32).map(repr),
    st.sampled_from(["", " 1.5 ", "1.5\r", "$2", "N/A", "free", "nan", "2.668e+01", "1e400", ".5", "5.",
                     "+3", "-0.005", "123456789012345678901", "9999999999999999.995", "1,50", "٣"]),
)
fields = st.text(alphabet=st.sampled_from(list("ab ,\"Éé́\t")), max_size=6)
lines = st.one_of(
    st.tuples(fields, fields, price_texts, st.lists(fields, max_size=2)).map(
        lambda t: ",".join([t[0], t[1], t[2], *t[3]])),
    fields,
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=40))
def test_line_rules_match_plain_reading(spark, sample):
    feed = spark.createDataFrame(list(enumerate(sample)), "msg_id long, line string")
    got = {r.msg_id: (r.user_id, r.product, r.price, r.reason) for r in ops.classified(feed).collect()}
    for i, line in enumerate(sample):
        want = read_purchase(line)
        g = got[i]
        if want[3] is None:
            assert g == want, (line, g, want)
        else:
            assert g[3] == want[3], (line, g, want)


def _python_nodes(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [n for n in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF") if n in plan]


def test_core_reports_run_without_python(spark):
    from tillpoint.plans import purchases as jobs

    path = data_dir("sf0.01")
    for job in (jobs.purchase_report, jobs.product_counts, jobs.user_revenue_top,
                jobs.hourly_purchase_report, jobs.sender_daily_counts):
        assert _python_nodes(job(spark, path)) == [], job.__name__


def test_results_do_not_depend_on_partitioning(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.01')}/purchase_feed.parquet")
    base = ops.purchase_report(ops.purchases(feed)).collect()
    for n in (1, 3, 17):
        assert ops.purchase_report(ops.purchases(feed.repartition(n))).collect() == base


def test_online_training_approaches_true_weights(spark):
    from tillpoint.plans import regression as jobs

    path = data_dir("sf0.1")
    distances = [r.distance for r in jobs.synthetic_online_training(spark, path).orderBy("batch_id").collect()]
    assert len(distances) >= 5
    assert distances[-1] < distances[0]
    shrink = (distances[-1] / distances[0]) ** (1 / (len(distances) - 1))
    assert 0.97 < shrink < 1.0


def test_point_rules_on_hand_made_lines(spark):
    # made-up labeled points: short, long, non-numeric, tab and padded forms
    good = ",".join(["1.5"] + ["0.25"] * 100)
    sample = [good, ",".join(["1"] * 100), ",".join(["1"] * 102), good.replace("0.25", "x", 1),
              good.replace("0.25", "NA", 1), good.replace("0.25", "", 1), good.replace(",", "\t", 1),
              good.replace("0.25", " 0.25\r", 1), "", good.replace("0.25", "1e400", 1)]
    import datetime as dt

    at = dt.datetime(2026, 2, 1)
    feed = spark.createDataFrame([(i, at, line) for i, line in enumerate(sample)],
                                 "msg_id long, received_at timestamp, line string")
    got = {r.msg_id: r.reason for r in reg.classified_points(feed).collect()}
    assert got == {0: None, 1: "wrong_field_count", 2: "wrong_field_count", 3: "not_numeric",
                   4: "not_numeric", 5: "not_numeric", 6: "wrong_field_count", 7: None,
                   8: "wrong_field_count", 9: "not_numeric"}
    assert math.isclose(reg.points(feed).where("msg_id = 7").first().features[0], 0.25)

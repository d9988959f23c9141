"""Point-feed and regression jobs: DuckDB statements where SQL states the
result, brute-force NumPy recomputation where it cannot."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tests.compare import assert_same
from tests.conftest import data_dir, duck
from tillpoint.plans import regression as jobs
from tillpoint.plans import regression_sql as sql

CASES = [
    (jobs.point_feed_ingest, sql.POINT_FEED_INGEST_SQL),
    (jobs.point_quarantine, sql.POINT_QUARANTINE_SQL),
    (jobs.point_feed_batch_sizes, sql.POINT_FEED_BATCH_SIZES_SQL),
    (jobs.sgd_step, sql.SGD_STEP_SQL),
    (jobs.linear_predict, sql.LINEAR_PREDICT_SQL),
    (jobs.online_regression_weights, sql.ONLINE_REGRESSION_WEIGHTS_SQL),
    (jobs.online_regression_final_weights, sql.ONLINE_REGRESSION_FINAL_WEIGHTS_SQL),
    (jobs.online_regression_predictions, sql.ONLINE_REGRESSION_PREDICTIONS_SQL),
    (jobs.online_regression_score_after, sql.ONLINE_REGRESSION_SCORE_AFTER_SQL),
    (jobs.online_regression_batch_error, sql.ONLINE_REGRESSION_BATCH_ERROR_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, statement, folder):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path).execute(statement).fetchall(), digits=8)


def _points_np(spark, path):
    rows = jobs.point_feed_ingest(spark, path).orderBy("msg_id").collect()
    X = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    return X, y


def test_gradient_descent_matches_direct_iteration(spark):
    path = data_dir("sf0.01")
    X, y = _points_np(spark, path)
    w = np.zeros(X.shape[1])
    for t in range(1, 101):
        w = w - (0.01 / math.sqrt(t)) * ((X @ w - y) @ X) / len(y)
    got = {r.pos: r.weight for r in jobs.sgd_iterations(spark, path).collect()}
    assert np.allclose([got[i] for i in range(100)], w, rtol=1e-9, atol=1e-12)


def test_step_rules_on_hand_made_batches(spark):
    """Two features: batch 0 {(3;1,0), (-1;0,2)}, an empty batch, batch 2
    {(2;1,1)}; step 0.01 from zero weights."""
    from pyspark.sql import functions as F

    from tillpoint.operators import regression as reg

    rows = [(0, 3.0, [1.0, 0.0]), (0, -1.0, [0.0, 2.0]), (2, 2.0, [1.0, 1.0])]
    pts = spark.createDataFrame(rows, "batch long, label double, features array<double>")
    stats = reg.sufficient_stats(pts, F.col("batch"))
    out = {r["_key"]: r for r in reg.online_weights(stats, F.col("_key"), F.lit(0), dim=2).collect()}
    assert np.allclose(out[0]["w_after"], [0.015, -0.01])
    assert np.allclose(out[2]["w_before"], [0.015, -0.01])
    assert np.allclose(out[2]["w_after"], [0.03495, 0.00995])


def test_scan_matches_sequential_steps_across_chunks(spark):
    """Many small windows spread over several chunks and groups."""
    from pyspark.sql import functions as F

    from tillpoint.operators import regression as reg

    rng = np.random.default_rng(3)
    rows = []
    for b in range(40):
        for _ in range(int(rng.integers(1, 6))):
            x = rng.normal(size=3)
            rows.append((b, float(x @ [1.0, -2.0, 0.5] + 0.3), [float(v) for v in x]))
    pts = spark.createDataFrame(rows, "batch long, label double, features array<double>")
    stats = reg.sufficient_stats(pts, F.col("batch"))
    key = F.col("_key")
    got = {r["_key"]: np.array(r["w_after"])
           for r in reg.online_weights(stats, F.floor(key / 4), F.floor(key / 16), dim=3,
                                       step=0.1).collect()}
    w = np.zeros(3)
    for b in range(40):
        batch = [r for r in rows if r[0] == b]
        X = np.array([r[2] for r in batch])
        y = np.array([r[1] for r in batch])
        w = w - 0.1 * ((X @ w - y) @ X) / len(y)
        assert np.allclose(got[b], w, rtol=1e-10, atol=1e-12)


def test_no_task_holds_the_statistics_of_many_windows(spark):
    """Every window of a busy half hour has points: chunks and frames stay small."""
    import pandas as pd
    from pyspark.sql import functions as F

    from tillpoint.operators import regression as reg

    r = np.random.default_rng(5)
    frame = pd.DataFrame({"_key": np.repeat(np.arange(180) * 10_000_000, 2), "label": r.normal(size=360),
                          "features": list(r.normal(size=(360, 3)))})
    parts = list(reg._partial_stats([frame]))
    assert max(map(len, parts)) <= 60
    assert [k for part in parts for k in part["_key"]] == sorted(set(frame["_key"]))
    assert (frame.groupby(frame["_key"] // reg.CHUNK_MICROS)["_key"].nunique() <= 60).all()
    points = spark.createDataFrame([(k, y, x.tolist()) for k, y, x in frame.itertuples(index=False)],
                                   "k long, label double, features array<double>")
    steps = reg.online_window_weights(points.select(F.timestamp_micros("k").alias("window_start"), "label", "features"),
                                      dim=3, step=0.1).orderBy("window_start").collect()
    w = np.zeros(3)
    for row, (_, batch) in zip(steps, frame.groupby("_key"), strict=True):
        X = np.stack(batch["features"].to_list())
        w = w - 0.1 * ((X @ w - batch["label"].to_numpy()) @ X) / len(X)
        assert np.allclose(row.w_after, w, rtol=1e-10, atol=1e-12)


def _u(key: str) -> float:
    return (int(hashlib.md5(key.encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32


def _n(key: str) -> float:
    return math.sqrt(-2 * math.log(_u(key + ":a"))) * math.cos(2 * math.pi * _u(key + ":b"))


def test_synthetic_rows_match_the_hash_formula(spark):
    from tillpoint.operators.synthetic import regression_table

    table = {r.row_id: r for r in regression_table(spark, 5, dim=4, seed=7).collect()}
    w = [_n(f"7:w:{j}") for j in range(4)]
    b = _n("7:b")
    for r in range(5):
        x = [_n(f"7:x:{r}:{j}") for j in range(4)]
        assert np.allclose(table[r].features, x, rtol=1e-13)
        assert math.isclose(table[r].label, sum(wj * xj for wj, xj in zip(w, x)) + b, rel_tol=1e-12)


def test_export_round_trip_is_exact(spark):
    path = data_dir("sf0.01")
    back = jobs.labeled_points_export(spark, path)
    orig = jobs.synthetic_regression(spark, path).select("label", "features")
    assert back.count() == orig.count()
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_synthetic_training_matches_sequential(spark):
    path = data_dir("sf0.01")
    from tillpoint.operators.synthetic import true_weights

    table = sorted(jobs.synthetic_regression(spark, path).collect(), key=lambda r: r.row_id)
    X = np.array([r.features for r in table])
    y = np.array([r.label for r in table])
    w_true = np.array(true_weights(spark))
    got = {r.batch_id: r.distance for r in jobs.synthetic_online_training(spark, path).collect()}
    w = np.zeros(100)
    for b in range(math.ceil(len(y) / 250)):
        Xb, yb = X[b * 250:(b + 1) * 250], y[b * 250:(b + 1) * 250]
        w = w - 0.01 * ((Xb @ w - yb) @ Xb) / len(yb)
        assert math.isclose(got[b], float(np.linalg.norm(w - w_true)), rel_tol=1e-9)

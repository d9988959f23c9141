"""Retried micro-batches: calling a batch's handler again with the same id
and rows rewrites its own outputs and never applies its rows twice."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import numpy as np
from tillpoint.streaming import regression_jobs as rj
from tillpoint.streaming.batches import BatchStore, WindowedBatches

T0 = dt.datetime(2026, 2, 1, 0, 0, 0)


def _points(spark, rows):
    """(msg_id, seconds after T0, line) -> parsed point rows with windows."""
    df = spark.createDataFrame([(m, T0 + dt.timedelta(seconds=s), line) for m, s, line in rows],
                               "msg_id long, received_at timestamp, line string")
    return rj.parse_point_stream(df, dim=2)


def test_online_steps_survive_retries(spark):
    """Two features, step 0.01: window 0 {(3;1,0), (-1;0,2)}, window 2
    {(2;1,1)}; weights after: (0.015, -0.01) then (0.03495, 0.00995)."""
    store = BatchStore(tempfile.mkdtemp(prefix="retry-"))
    sink = WindowedBatches(store, rj.online_training_handler(dim=2))
    batch0 = _points(spark, [(1, 1, "3,1,0"), (2, 2, "-1,0,2")])
    batch1 = _points(spark, [(3, 21, "2,1,1"), (4, 35, "1,2")])  # the second line is malformed
    sink(batch0, 0)
    sink(batch0, 0)  # retried
    sink(batch1, 1)
    sink(batch1, 1)  # retried
    sink.flush(spark)
    sink.flush(spark)  # retried
    model = store.read_version(spark, "model").first()["weights"]
    assert np.allclose(model, [0.03495, 0.00995])
    preds = {r.msg_id: (r.prediction, r.prediction_after)
             for r in store.read_all(spark, "predictions").collect()}
    assert len(preds) == 3
    assert np.allclose(preds[1], (0.0, 0.015)) and np.allclose(preds[2], (0.0, -0.02))
    assert np.allclose(preds[3], (0.005, 0.0449))

"""Point-feed ingest, regression and synthetic-data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.timing import window_start
from tillpoint.functions.vectors import dot
from tillpoint.operators import regression as reg
from tillpoint.operators.synthetic import regression_table, true_weights
from tillpoint.session import scratch_path
from tillpoint.sources.tables import point_feed

BATCH_ROWS = 250


def _points(spark, data_dir) -> DataFrame:
    return reg.points(point_feed(spark, data_dir))


def _windowed_points(spark, data_dir) -> DataFrame:
    return _points(spark, data_dir).withColumn("window_start", window_start("received_at"))


def point_feed_ingest(spark, data_dir):
    """Typed labeled points: one row per valid delivered message."""
    return _points(spark, data_dir)


def point_quarantine(spark, data_dir):
    """Malformed labeled-point messages with the reason."""
    return reg.point_quarantine(point_feed(spark, data_dir))


def point_feed_batch_sizes(spark, data_dir):
    """Valid and malformed points per 10-second window (whole table at once)."""
    valid = F.col("reason").isNull()
    return (reg.classified_points(point_feed(spark, data_dir))
            .groupBy(window_start("received_at").alias("window_start"))
            .agg(F.count(F.when(valid, 1)).alias("points"),
                 F.count(F.when(~valid, 1)).alias("malformed")))


def sgd_step(spark, data_dir):
    """One least-squares gradient step from zero weights over all points."""
    return reg.gradient_step(_points(spark, data_dir))


def sgd_iterations(spark, data_dir, iterations: int = 100):
    """Full-batch gradient descent for a number of iterations (step 0.01 / sqrt(t))."""
    return reg.gradient_descent(_points(spark, data_dir), iterations)


def linear_predict(spark, data_dir):
    """Every point scored with the model w[pos] = (pos + 1) / 100."""
    weights = [(pos + 1) / 100 for pos in range(reg.FEATURES)]
    return reg.predict(_points(spark, data_dir), weights)


def window_weights(spark, data_dir) -> DataFrame:
    """window_start, n_points, w_before, w_after for every window with points."""
    return reg.online_window_weights(_windowed_points(spark, data_dir)).checkpoint()


def online_regression_weights(spark, data_dir):
    """Weights after each window with points (whole table at once)."""
    return (window_weights(spark, data_dir)
            .select("window_start", F.posexplode("w_after").alias("pos", "weight"))
            .withColumn("pos", F.col("pos").cast("int")))


def _final(weights: DataFrame, spark: SparkSession) -> DataFrame:
    last = weights.orderBy(F.col("window_start").desc()).limit(1)
    exploded = last.select(F.posexplode("w_after").alias("pos", "weight"))
    zeros = spark.range(reg.FEATURES).select(F.col("id").cast("int").alias("pos"))
    return (zeros.join(exploded, "pos", "left")
            .select("pos", F.coalesce("weight", F.lit(0.0)).alias("weight")))


def online_regression_final_weights(spark, data_dir):
    """The weights after the last window with points; zeros without points."""
    return _final(window_weights(spark, data_dir), spark)


def _scored(spark, data_dir, which: str) -> DataFrame:
    weights = window_weights(spark, data_dir).select("window_start", which)
    return (_windowed_points(spark, data_dir).join(weights, "window_start")
            .select("msg_id", "window_start", "label",
                    dot(F.col(which), F.col("features")).alias("prediction")))


def online_regression_predictions(spark, data_dir):
    """Each point scored with the weights from before its window's step."""
    return _scored(spark, data_dir, "w_before")


def online_regression_score_after(spark, data_dir):
    """Each point scored with the weights after its own window's step."""
    return _scored(spark, data_dir, "w_after")


def online_regression_batch_error(spark, data_dir):
    """Mean squared error per window, before the window's step."""
    err = F.col("prediction") - F.col("label")
    return (online_regression_predictions(spark, data_dir)
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("n_points"), F.avg(err * err).alias("mse"))
            .withColumn("rmse", F.sqrt("mse")))


def _synthetic_rows(spark, data_dir) -> int:
    return point_feed(spark, data_dir).select("msg_id").distinct().count()


def synthetic_regression(spark, data_dir, seed: int = 42, dim: int = 100):
    """As many generated rows as the point feed has distinct messages."""
    return regression_table(spark, _synthetic_rows(spark, data_dir), dim, seed)


def labeled_points_export(spark, data_dir, out_dir: str | None = None):
    """Write the synthetic table as ``label,x1,...`` text lines, then read the
    lines back with the point-feed parser."""
    target = out_dir or scratch_path(spark, "labeled-points")
    reg.to_text_lines(synthetic_regression(spark, data_dir)).write.mode("error").text(target)
    back = spark.read.text(target).withColumnRenamed("value", "line")
    parsed = reg.parse_point_lines(back)
    return parsed.where(F.col("reason").isNull()).select("label", "features")


def synthetic_online_training(spark, data_dir, seed: int = 42, dim: int = 100,
                              batch_rows: int = BATCH_ROWS):
    """Online steps over generated batches of ``batch_rows`` rows; distance
    of the weights to the true weights after each batch."""
    table = synthetic_regression(spark, data_dir, seed, dim)
    stats = reg.sufficient_stats(table, F.floor(F.col("row_id") / batch_rows))
    key = F.col("_key")
    steps = reg.online_weights(stats, F.floor(key / 64), F.floor(key / 4096), dim)
    target = F.array(*[F.lit(float(x)) for x in true_weights(spark, dim, seed)])
    diff = F.zip_with("w_after", target, lambda a, b: (a - b) * (a - b))
    return steps.select(F.col("_key").alias("batch_id"),
                        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)).alias("distance"))

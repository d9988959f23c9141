"""DuckDB statements of the point-feed and regression jobs, over a view
``point_feed``."""

POINTS_CTE = r"""
point_deliveries AS (
  SELECT DISTINCT msg_id, timezone('UTC', received_at) AS received_at, line FROM point_feed),
point_values AS (
  SELECT *, string_split(line, ',') AS f,
         list_transform(string_split(line, ','), lambda x:
           CASE WHEN regexp_full_match(trim(x, ' ' || chr(9) || chr(13) || chr(10)),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(x, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END) AS vals
  FROM point_deliveries),
point_classified AS (
  SELECT *, CASE WHEN len(f) <> 101 THEN 'wrong_field_count'
                 WHEN list_count(vals) <> 101
                      OR NOT list_bool_and(list_transform(vals, lambda x: isfinite(x))) THEN 'not_numeric'
            END AS reason
  FROM point_values),
points AS (
  SELECT msg_id, received_at, vals[1] AS label, vals[2:101] AS features,
         make_timestamp((epoch_us(received_at) // 10000000) * 10000000) AS window_start
  FROM point_classified WHERE reason IS NULL)
"""


def _with(body: str) -> str:
    return "WITH RECURSIVE " + POINTS_CTE + body


POINT_FEED_INGEST_SQL = _with("SELECT msg_id, received_at, label, features FROM points")

POINT_QUARANTINE_SQL = _with(
    "SELECT msg_id, received_at, line, reason FROM point_classified WHERE reason IS NOT NULL")

POINT_FEED_BATCH_SIZES_SQL = _with("""
SELECT make_timestamp((epoch_us(received_at) // 10000000) * 10000000) AS window_start,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS points,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS malformed
FROM point_classified GROUP BY 1""")

SGD_STEP_SQL = _with("""
SELECT r.pos::INTEGER AS pos, coalesce(s.weight, 0.0) AS weight
FROM range(100) r(pos) LEFT JOIN (
  SELECT j - 1 AS pos, 0.01 * avg(label * features[j]) AS weight
  FROM points, range(1, 101) t(j) GROUP BY j) s ON s.pos = r.pos""")

LINEAR_PREDICT_SQL = _with("""
SELECT msg_id, list_dot_product(features, [(i + 1) / 100.0 FOR i IN range(100)]) AS prediction
FROM points""")

ONLINE_CTE = """,
windows AS (SELECT window_start, row_number() OVER (ORDER BY window_start) AS k
            FROM (SELECT DISTINCT window_start FROM points)),
steps AS (SELECT k, label AS y, features AS x FROM points JOIN windows USING (window_start)),
model(k, w) AS (
  SELECT 0, [0.0::DOUBLE FOR i IN range(100)]
  UNION ALL
  SELECT k, list(wj ORDER BY j) FROM (
    SELECT model.k + 1 AS k, j,
           any_value(model.w[j]) - 0.01 * avg((list_dot_product(model.w, s.x) - s.y) * s.x[j]) AS wj
    FROM model JOIN steps s ON s.k = model.k + 1, range(1, 101) r(j)
    GROUP BY model.k, j)
  GROUP BY k)
"""

ONLINE_REGRESSION_WEIGHTS_SQL = _with(ONLINE_CTE + """
SELECT windows.window_start, (j - 1)::INTEGER AS pos, model.w[j] AS weight
FROM model JOIN windows USING (k), range(1, 101) r(j)""")

ONLINE_REGRESSION_FINAL_WEIGHTS_SQL = _with(ONLINE_CTE + """
SELECT (j - 1)::INTEGER AS pos, w[j] AS weight
FROM (SELECT w FROM model ORDER BY k DESC LIMIT 1), range(1, 101) r(j)""")

ONLINE_REGRESSION_PREDICTIONS_SQL = _with(ONLINE_CTE + """
SELECT p.msg_id, p.window_start, p.label, list_dot_product(m.w, p.features) AS prediction
FROM points p JOIN windows USING (window_start) JOIN model m ON m.k = windows.k - 1""")

ONLINE_REGRESSION_SCORE_AFTER_SQL = _with(ONLINE_CTE + """
SELECT p.msg_id, p.window_start, p.label, list_dot_product(m.w, p.features) AS prediction
FROM points p JOIN windows USING (window_start) JOIN model m ON m.k = windows.k""")

ONLINE_REGRESSION_BATCH_ERROR_SQL = _with(ONLINE_CTE + """
SELECT p.window_start, count(*)::BIGINT AS n_points,
       avg(pow(list_dot_product(m.w, p.features) - p.label, 2)) AS mse,
       sqrt(avg(pow(list_dot_product(m.w, p.features) - p.label, 2))) AS rmse
FROM points p JOIN windows USING (window_start) JOIN model m ON m.k = windows.k - 1
GROUP BY p.window_start""")

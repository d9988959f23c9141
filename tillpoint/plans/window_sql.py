"""DuckDB statements of the per-window purchase jobs, over ``purchase_feed``."""

from tillpoint.plans.purchase_sql import PURCHASES_CTE

WINDOWS_CTE = PURCHASES_CTE + """,
windowed AS (
  SELECT *, make_timestamp((epoch_us(received_at) // 10000000) * 10000000) AS window_start
  FROM classified),
wp AS (SELECT * FROM windowed WHERE reason IS NULL),
ranked AS (
  SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY purchases DESC, product)::BIGINT AS rank,
         product, purchases
  FROM (SELECT window_start, product, count(*)::BIGINT AS purchases FROM wp GROUP BY 1, 2)),
updates AS (
  SELECT window_start, user_id,
         sum(n) OVER (PARTITION BY user_id ORDER BY window_start)::BIGINT AS num_purchases,
         sum(rev) OVER (PARTITION BY user_id ORDER BY window_start)::DECIMAL(28,2) AS revenue
  FROM (SELECT window_start, user_id, count(*) AS n, sum(price) AS rev FROM wp GROUP BY 1, 2))
"""


def _with(body: str) -> str:
    return "WITH " + WINDOWS_CTE + body


PURCHASE_STREAM_BATCH_REPORT_SQL = _with("""
SELECT w.window_start, w.num_purchases, w.unique_users, w.total_revenue,
       r.product AS top_product, r.purchases AS top_product_purchases
FROM (SELECT window_start, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS num_purchases,
             count(DISTINCT user_id) FILTER (WHERE reason IS NULL)::BIGINT AS unique_users,
             coalesce(sum(price) FILTER (WHERE reason IS NULL), 0)::DECIMAL(28,2) AS total_revenue
      FROM windowed GROUP BY window_start) w
LEFT JOIN ranked r ON r.window_start = w.window_start AND r.rank = 1""")

PURCHASE_STREAM_BATCH_RANKING_SQL = _with("SELECT * FROM ranked")

STREAM_BATCH_TOP_PRODUCT_SQL = _with(
    "SELECT window_start, product, purchases FROM ranked WHERE rank = 1")

PURCHASE_STREAM_BATCH_HEAD_SQL = _with("""
SELECT window_start, msg_id, user_id, product, price FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY msg_id) AS rn FROM wp)
WHERE rn <= 10""")

PURCHASE_STREAM_USER_TOTALS_SQL = _with("""
SELECT user_id, count(*)::BIGINT AS num_purchases, sum(price)::DECIMAL(28,2) AS revenue
FROM wp GROUP BY user_id""")

PURCHASE_STREAM_USER_UPDATES_SQL = _with("SELECT * FROM updates")

PURCHASE_STREAM_USER_HISTORY_SQL = _with("""
SELECT w.window_start, u.user_id, u.num_purchases, u.revenue
FROM (SELECT DISTINCT window_start FROM windowed) w
JOIN (SELECT *, lead(window_start) OVER (PARTITION BY user_id ORDER BY window_start) AS next_start
      FROM updates) u
  ON w.window_start >= u.window_start AND (u.next_start IS NULL OR w.window_start < u.next_start)""")

PURCHASE_STREAM_CUMULATIVE_USERS_SQL = _with("""
SELECT window_start, coalesce(new_users, 0)::BIGINT AS new_users,
       sum(coalesce(new_users, 0)) OVER (ORDER BY window_start)::BIGINT AS users_so_far
FROM (SELECT DISTINCT window_start FROM wp)
LEFT JOIN (SELECT first_window AS window_start, count(*) AS new_users
           FROM (SELECT user_id, min(window_start) AS first_window FROM wp GROUP BY user_id)
           GROUP BY 1) USING (window_start)""")

PURCHASE_LIVE_REPORT_SQL = _with("""
, so_far AS (
  SELECT w.window_start, wp.user_id, wp.product, wp.price
  FROM (SELECT DISTINCT window_start FROM wp) w JOIN wp ON wp.window_start <= w.window_start),
leaders AS (
  SELECT window_start, product, n FROM (
    SELECT window_start, product, count(*)::BIGINT AS n FROM so_far GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY n DESC, product) = 1)
SELECT s.window_start, count(*)::BIGINT AS num_purchases, count(DISTINCT user_id)::BIGINT AS unique_users,
       sum(price)::DECIMAL(28,2) AS total_revenue, any_value(l.product) AS top_product,
       any_value(l.n) AS top_product_purchases
FROM so_far s JOIN leaders l USING (window_start) GROUP BY s.window_start""")

"""DuckDB statements of the purchase jobs, over a view ``purchase_feed``.

``PURCHASES_CTE`` restates the ingest rules: copies of a msg_id collapse to
one delivery, the line splits at every comma, the price is the trimmed third
field read as a decimal literal rounded to two places.  Timestamps are read
as UTC wall-clock values.
"""

PURCHASES_CTE = r"""
deliveries AS (
  SELECT DISTINCT msg_id, timezone('UTC', received_at) AS received_at, sender,
         timezone('UTC', sent_at) AS sent_at, line
  FROM purchase_feed),
split_lines AS (
  SELECT *, string_split(line, ',') AS f,
         trim(string_split(line, ',')[3], ' ' || chr(9) || chr(13) || chr(10)) AS price_text
  FROM deliveries),
classified AS (
  SELECT msg_id, received_at, sender, sent_at, line, f[1] AS user_id, f[2] AS product, price,
         CASE WHEN len(f) < 3 THEN 'too_few_fields' WHEN price IS NULL THEN 'bad_price' END AS reason
  FROM (SELECT *, CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(price_text AS DECIMAL(18,2)) END AS price
        FROM split_lines)),
purchases AS (
  SELECT msg_id, received_at, sender, sent_at, user_id, product, price
  FROM classified WHERE reason IS NULL)
"""


def _with(body: str) -> str:
    return "WITH " + PURCHASES_CTE + body


PURCHASE_FEED_INGEST_SQL = _with("SELECT * FROM purchases")

PURCHASE_QUARANTINE_SQL = _with(
    "SELECT msg_id, received_at, sender, line, reason FROM classified WHERE reason IS NOT NULL")

PURCHASE_COUNT_SQL = _with("SELECT count(*)::BIGINT AS num_purchases FROM purchases")

DISTINCT_USERS_SQL = _with("SELECT DISTINCT user_id FROM purchases")

UNIQUE_USERS_SQL = _with("SELECT count(DISTINCT user_id)::BIGINT AS unique_users FROM purchases")

TOTAL_REVENUE_SQL = _with(
    "SELECT coalesce(sum(price), 0)::DECIMAL(28,2) AS total_revenue FROM purchases")

PRODUCT_COUNTS_SQL = _with(
    "SELECT product, count(*)::BIGINT AS purchases FROM purchases GROUP BY product")

PRODUCT_RANKING_SQL = _with("""
SELECT row_number() OVER (ORDER BY purchases DESC, product)::BIGINT AS rank, product, purchases
FROM (SELECT product, count(*)::BIGINT AS purchases FROM purchases GROUP BY product)""")

TOP_PRODUCT_SQL = _with("""
SELECT product, count(*)::BIGINT AS purchases FROM purchases GROUP BY product
ORDER BY purchases DESC, product LIMIT 1""")

TOP_PRODUCTS_K_SQL = _with("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY purchases DESC, product)::BIGINT AS rank, product, purchases
  FROM (SELECT product, count(*)::BIGINT AS purchases FROM purchases GROUP BY product))
WHERE rank <= 10""")

PURCHASE_REPORT_SQL = _with("""
SELECT t.num_purchases, t.unique_users, t.total_revenue,
       top.product AS top_product, top.purchases AS top_product_purchases
FROM (SELECT count(*)::BIGINT AS num_purchases, count(DISTINCT user_id)::BIGINT AS unique_users,
             coalesce(sum(price), 0)::DECIMAL(28,2) AS total_revenue FROM purchases) t
LEFT JOIN (SELECT product, count(*)::BIGINT AS purchases FROM purchases GROUP BY product
           ORDER BY purchases DESC, product LIMIT 1) top ON true""")

PRODUCT_REVENUE_SQL = _with("""
SELECT product, count(*)::BIGINT AS purchases, sum(price)::DECIMAL(28,2) AS revenue
FROM purchases GROUP BY product""")

USER_REVENUE_TOP_SQL = _with("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, user_id)::BIGINT AS rank, user_id, revenue, num_purchases
  FROM (SELECT user_id, sum(price)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS num_purchases
        FROM purchases GROUP BY user_id))
WHERE rank <= 100""")

PRODUCT_PRICE_STATS_SQL = _with("""
SELECT product, min(price) AS min_price, max(price) AS max_price, avg(price::DOUBLE) AS avg_price
FROM purchases GROUP BY product""")

REPEAT_PRODUCT_BUYERS_SQL = _with("""
SELECT user_id, product, count(*)::BIGINT AS purchases, sum(price)::DECIMAL(28,2) AS revenue
FROM purchases GROUP BY user_id, product HAVING count(*) >= 2""")

USER_FIRST_LAST_PURCHASE_SQL = _with("""
SELECT user_id, min(received_at) AS first_at, max(received_at) AS last_at,
       count(*)::BIGINT AS num_purchases, count(DISTINCT product)::BIGINT AS distinct_products
FROM purchases GROUP BY user_id""")

REFUND_REPORT_SQL = _with("""
SELECT product, count(*) FILTER (WHERE price < 0)::BIGINT AS refunds,
       sum(price) FILTER (WHERE price < 0)::DECIMAL(28,2) AS refunded,
       count(*) FILTER (WHERE price >= 0)::BIGINT AS sold
FROM purchases GROUP BY product HAVING count(*) FILTER (WHERE price < 0) > 0""")

HOURLY_PURCHASE_REPORT_SQL = _with("""
SELECT date_trunc('hour', received_at) AS hour_start, count(*)::BIGINT AS num_purchases,
       count(DISTINCT user_id)::BIGINT AS unique_users,
       coalesce(sum(price), 0)::DECIMAL(28,2) AS total_revenue
FROM purchases GROUP BY 1""")

LATE_ARRIVALS_SQL = _with("""
SELECT msg_id, sender, sent_at, received_at,
       (epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0 AS lag_seconds
FROM purchases
WHERE sent_at IS NOT NULL AND (epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0 > 600""")

EVENT_TIME_DAILY_REPORT_SQL = _with("""
SELECT day,
       count(*) FILTER (WHERE on_time)::BIGINT AS num_purchases,
       count(DISTINCT user_id) FILTER (WHERE on_time)::BIGINT AS unique_users,
       coalesce(sum(price) FILTER (WHERE on_time), 0)::DECIMAL(28,2) AS total_revenue,
       count(*) FILTER (WHERE NOT on_time)::BIGINT AS late_dropped
FROM (SELECT *, sent_at::DATE AS day,
             received_at < sent_at::DATE + INTERVAL 1 DAY + INTERVAL 1 HOUR AS on_time
      FROM purchases WHERE sent_at IS NOT NULL)
GROUP BY day""")

PRODUCT_NAME_VARIANTS_SQL = _with("""
SELECT nfc_normalize(product) AS nfc_name, list_sort(list(DISTINCT product)) AS variants,
       count(*)::BIGINT AS purchases
FROM purchases GROUP BY 1 HAVING count(DISTINCT product) >= 2""")

USER_CASE_COLLISIONS_SQL = _with("""
SELECT lower(trim(user_id, ' ' || chr(9) || chr(13) || chr(10))) AS norm_user,
       list_sort(list(DISTINCT user_id)) AS variants, count(*)::BIGINT AS purchases
FROM purchases GROUP BY 1 HAVING count(DISTINCT user_id) >= 2""")

REDELIVERY_REPORT_SQL = """
SELECT msg_id, any_value(sender) AS sender, any_value(timezone('UTC', received_at)) AS received_at,
       count(*)::BIGINT AS copies
FROM purchase_feed GROUP BY msg_id HAVING count(*) > 1"""

SENDER_DAILY_COUNTS_SQL = _with("""
SELECT sender, received_at::DATE AS day,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS purchases,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS malformed,
       coalesce(sum(price) FILTER (WHERE reason IS NULL), 0)::DECIMAL(28,2) AS revenue
FROM classified GROUP BY 1, 2""")

MALFORMED_LINE_SUMMARY_SQL = _with("""
SELECT sender, reason, lines, lines / total AS share FROM (
  SELECT sender, reason, count(*)::BIGINT AS lines,
         sum(count(*)) OVER (PARTITION BY sender) AS total
  FROM classified GROUP BY sender, reason)
WHERE reason IS NOT NULL""")

BOUGHT_TOGETHER_CTE = PURCHASES_CTE + """,
bought AS (
  SELECT DISTINCT user_id, nfc_normalize(product) AS product
  FROM purchases WHERE lower(trim(user_id, ' ')) <> 'guest'),
sizes AS (SELECT product, count(*) AS buyers FROM bought GROUP BY product),
together AS (
  SELECT a.product, b.product AS companion, count(*) AS common
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product <> b.product GROUP BY 1, 2),
companions AS (
  SELECT t.product, row_number() OVER (PARTITION BY t.product ORDER BY common::DOUBLE
           / (s.buyers + c.buyers - common) DESC, companion)::INTEGER AS rank,
         companion, common::BIGINT AS common_buyers, common::DOUBLE / (s.buyers + c.buyers - common) AS similarity
  FROM together t JOIN sizes s ON s.product = t.product JOIN sizes c ON c.product = t.companion
  QUALIFY rank <= 10)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"WITH {BOUGHT_TOGETHER_CTE} SELECT * FROM companions"

PRODUCT_RECOMMENDATIONS_SQL = f"""WITH {BOUGHT_TOGETHER_CTE},
scores AS (
  SELECT b.user_id, c.companion AS product, sum(c.similarity) AS score
  FROM bought b JOIN companions c ON c.product = b.product GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product)::INTEGER AS rank,
       product, score
FROM scores ANTI JOIN bought USING (user_id, product) QUALIFY rank <= 10"""

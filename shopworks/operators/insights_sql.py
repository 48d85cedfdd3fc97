"""DuckDB statements that state what the analyses return, as independent checks of the plans in ``insights``."""

RECONCILE_ORDERS_SQL = """
WITH goods AS (SELECT order_id, sum(quantity * price) AS goods FROM order_lines GROUP BY order_id),
     sums AS (SELECT id AS order_id, goods IS NULL AS bare, coalesce(goods, 0) AS line_total, total_amount,
                     coalesce(goods, 0) + 10 - total_amount AS discount
              FROM shop_orders LEFT JOIN goods ON order_id = id)
SELECT order_id, line_total, total_amount, discount,
       CASE WHEN bare THEN 'no_lines' WHEN discount = 0 THEN 'exact'
            WHEN discount > line_total THEN 'undercharged' WHEN discount > 0 THEN 'discounted'
            ELSE 'overcharged' END AS outcome
FROM sums
"""

BOUGHT_TOGETHER_SQL = """
WITH pairs AS (SELECT a.product_id, b.product_id AS related_id, count(DISTINCT a.order_id) AS orders_together
               FROM order_lines a JOIN order_lines b ON a.order_id = b.order_id AND a.product_id <> b.product_id
               GROUP BY 1, 2)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, related_id) AS position,
       related_id, orders_together
FROM pairs QUALIFY position <= 4
"""

CUSTOMER_COHORTS_SQL = """
WITH firsts AS (SELECT user_id, date_trunc('month', min(created_at)) AS first FROM shop_orders GROUP BY user_id),
     sizes AS (SELECT first, count(*) AS cohort_size FROM firsts GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, date_diff('month', first, created_at) AS months_since,
       any_value(cohort_size) AS cohort_size, count(DISTINCT user_id) AS customers, count(*) AS order_count,
       sum(total_amount) AS total_revenue
FROM shop_orders JOIN firsts USING (user_id) JOIN sizes USING (first) GROUP BY 1, 2
"""

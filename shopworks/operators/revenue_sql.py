"""DuckDB statements that state what the revenue reports return, as independent checks of the plans in ``revenue``."""

ALLOCATE_REVENUE_SQL = """
WITH worth AS (SELECT l.id AS line_id, order_id, product_id, quantity * price AS gross,
                      CAST(quantity * price * 100 AS HUGEINT) AS cents, CAST((total_amount - 10) * 100 AS HUGEINT) AS paid,
                      sum(CAST(quantity * price * 100 AS HUGEINT)) OVER (PARTITION BY order_id) AS total,
                      count(*) OVER (PARTITION BY order_id) AS n
               FROM order_lines l JOIN shop_orders o ON o.id = order_id),
     parts AS (SELECT *, CASE WHEN total = 0 THEN paid ELSE paid * cents END AS due, CASE WHEN total = 0 THEN n ELSE total END AS whole
               FROM worth),
     shares AS (SELECT *, (due % whole + whole) % whole AS lost, (due - lost) // whole AS share FROM parts),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, line_id) AS place,
                       paid - sum(share) OVER (PARTITION BY order_id) AS spare FROM shares)
SELECT line_id, order_id, product_id, gross,
       CAST(share + CASE WHEN place <= spare THEN 1 ELSE 0 END AS DECIMAL(18,0)) * 0.01 AS net
FROM ranked
"""

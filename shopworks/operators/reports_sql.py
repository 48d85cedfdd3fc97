"""DuckDB statements that state what each report returns, over views named after the store tables.

They serve as independent checks of the Spark plans in ``reports``.
"""

TABLE_COUNTS_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'products', count(*) FROM products
"""

DASHBOARD_KPIS_SQL = """
SELECT count(*) AS total_orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       count(*) FILTER (WHERE status = 'pending') AS pending_orders,
       count(*) FILTER (WHERE status IN ('delivered')) AS completed_orders
FROM shop_orders
"""

TRAILING_ORDER_STATS_SQL = """
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'pending') AS pending_orders,
       count(*) FILTER (WHERE status IN ('delivered')) AS completed_orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue
FROM shop_orders WHERE created_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY
"""

SALES_SUMMARY_SQL = """
SELECT count(*) AS total_orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       coalesce(CAST(sum(total_amount) AS DOUBLE) / nullif(count(*), 0), 0) AS average_order_value
FROM shop_orders
WHERE created_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:59'
"""

DAILY_SALES_SQL = """
SELECT CAST(created_at AS DATE) AS date, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM shop_orders
WHERE created_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-07-01 00:00:00'
GROUP BY 1 ORDER BY 1
"""

MONTHLY_SALES_SQL = """
SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total,
       strftime(min(created_at), '%b %Y') AS label
FROM shop_orders
WHERE created_at >= TIMESTAMP '2025-06-15 12:00:00' - INTERVAL 6 MONTH
GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC
"""

DASHBOARD_MONTHLY_SALES_SQL = """
WITH m AS (
  SELECT strftime(created_at, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
  FROM shop_orders GROUP BY 1 ORDER BY 1 LIMIT 6)
SELECT CAST(row_number() OVER (ORDER BY month) AS INT) AS position, month, revenue FROM m
"""

SALES_BY_CATEGORY_SQL = """
SELECT c.id AS category_id, c.name,
       count(DISTINCT l.order_id) AS total_orders,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.quantity * l.price) AS DECIMAL(20,2)) AS total_revenue
FROM order_lines l
JOIN shop_orders o ON o.id = l.order_id
JOIN products p ON p.id = l.product_id
JOIN categories c ON c.id = p.category_id
WHERE o.status IS NOT NULL AND o.status <> 'cancelled'
GROUP BY c.id, c.name
ORDER BY total_revenue DESC, category_id
"""

PRODUCT_MONTHLY_SALES_SQL = """
SELECT l.product_id, CAST(year(o.created_at) AS INT) AS year, CAST(month(o.created_at) AS INT) AS month,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.quantity * l.price) AS DECIMAL(20,2)) AS total_revenue
FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
WHERE o.status IN ('delivered') AND o.created_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 6 MONTH
GROUP BY 1, 2, 3 ORDER BY 2, 3, 1
"""

PRODUCT_SALES_TOTALS_SQL = """
SELECT p.id AS product_id, s.total_quantity, s.total_revenue
FROM products p LEFT JOIN (
  SELECT l.product_id, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
         CAST(sum(l.quantity * l.price) AS DECIMAL(20,2)) AS total_revenue
  FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
  WHERE o.status IN ('delivered') GROUP BY 1) s ON s.product_id = p.id
"""

USER_ROLE_STATS_SQL = """
SELECT count(*) AS total_users, count(*) FILTER (WHERE role = 'admin') AS admins,
       count(*) FILTER (WHERE role = 'user') AS customers
FROM accounts
"""

FILTERED_SALES_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total
FROM shop_orders
WHERE created_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-07-01 00:00:00'
GROUP BY 1 ORDER BY 1
"""

ACCOUNT_SUMMARY_SQL = """
SELECT a.id AS user_id, CAST(a.created_at AS DATE) AS member_since,
       (SELECT count(*) FROM shop_orders o WHERE o.user_id = a.id) AS order_count
FROM accounts a
"""

TOP_PRODUCTS_BY_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, product_id) AS INT) AS position, *
FROM (SELECT p.id AS product_id, p.name,
             (SELECT count(*) FROM order_lines l WHERE l.product_id = p.id) AS line_count
      FROM products p ORDER BY line_count DESC, product_id LIMIT 4)
"""

TOP_SELLING_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, product_id) AS INT) AS position, *
FROM (SELECT p.id AS product_id, p.name, p.image_url, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
             count(DISTINCT l.order_id) AS order_count
      FROM order_lines l JOIN products p ON p.id = l.product_id JOIN shop_orders o ON o.id = l.order_id
      WHERE o.status IN ('delivered')
      GROUP BY p.id, p.name, p.image_url ORDER BY total_quantity DESC, product_id LIMIT 5)
"""

TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, product_id) AS INT) AS position, *
FROM (SELECT p.id AS product_id, p.name, coalesce(p.image_url, '/images/products/no-image.jpg') AS image,
             count(*) AS total_orders, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
             CAST(sum(l.quantity * l.price) AS DECIMAL(20,2)) AS total_revenue
      FROM order_lines l JOIN products p ON p.id = l.product_id
      GROUP BY p.id, p.name, p.image_url ORDER BY total_quantity DESC, product_id LIMIT 5)
"""

TOP_PRODUCTS_IN_RANGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, product_id) AS INT) AS position, *
FROM (SELECT p.id AS product_id, p.name, CAST(sum(l.quantity) AS BIGINT) AS total_quantity
      FROM order_lines l JOIN products p ON p.id = l.product_id JOIN shop_orders o ON o.id = l.order_id
      WHERE o.created_at BETWEEN TIMESTAMP '2025-06-01 00:00:00' AND TIMESTAMP '2025-07-01 00:00:00'
      GROUP BY p.id, p.name ORDER BY total_quantity DESC, product_id LIMIT 5)
"""

FILTERED_PRODUCTS_SQL = """
SELECT p.id AS product_id, p.name, CAST(sum(l.quantity) AS BIGINT) AS total_quantity
FROM order_lines l JOIN products p ON p.id = l.product_id JOIN shop_orders o ON o.id = l.order_id
WHERE o.created_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-07-01 00:00:00'
GROUP BY p.id, p.name ORDER BY total_quantity DESC, product_id
"""

RECENT_ORDERS_SQL = """
WITH top AS (SELECT * FROM shop_orders ORDER BY created_at DESC, id LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY t.created_at DESC, t.id) AS INT) AS position, t.id AS order_id, t.user_id,
       a.username AS customer, t.total_amount, t.status, t.created_at
FROM top t LEFT JOIN accounts a ON a.id = t.user_id
"""

RECENT_ORDERS_WITH_ITEMS_SQL = """
WITH top AS (SELECT * FROM shop_orders ORDER BY created_at DESC, id LIMIT 5),
lines AS (
  SELECT l.order_id, count(*) AS item_count,
         string_agg(p.name, ', ' ORDER BY l.id) FILTER (WHERE p.id IS NOT NULL) AS names
  FROM order_lines l LEFT JOIN products p ON p.id = l.product_id
  WHERE l.order_id IN (SELECT id FROM top) GROUP BY l.order_id)
SELECT CAST(row_number() OVER (ORDER BY t.created_at DESC, t.id) AS INT) AS position, t.id AS order_id,
       coalesce(a.username, 'Guest') AS customer_name, coalesce(x.item_count, 0) AS item_count,
       coalesce(x.names, 'No products') AS product_names, t.total_amount
FROM top t LEFT JOIN accounts a ON a.id = t.user_id LEFT JOIN lines x ON x.order_id = t.id
"""

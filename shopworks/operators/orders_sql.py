"""DuckDB statements stating what the order and account views return."""

ORDERS_WITH_USER_SQL = """
SELECT o.id AS order_id, o.user_id, a.username, o.total_amount, o.status, o.shipping_address, o.created_at
FROM shop_orders o LEFT JOIN accounts a ON a.id = o.user_id
"""

ORDERS_WITH_CUSTOMER_SQL = """
WITH p AS (SELECT user_id, arg_min(first_name || ' ' || last_name, id) AS nm FROM profiles GROUP BY user_id)
SELECT o.id AS order_id, coalesce(p.nm, 'Guest') AS customer_name, o.total_amount, o.status,
       strftime(o.created_at, '%-m/%-d/%Y') AS date_text
FROM shop_orders o LEFT JOIN p ON p.user_id = o.user_id
"""

ORDER_LINES_DETAIL_SQL = """
SELECT l.id AS line_id, l.order_id, l.product_id,
       CASE WHEN p.id IS NULL THEN 'Unknown Product' ELSE p.name END AS product_name,
       coalesce(p.image_url, '/images/products/no-image.jpg') AS image, l.quantity, l.price,
       CAST(l.price * l.quantity AS DECIMAL(20,2)) AS line_total
FROM order_lines l LEFT JOIN products p ON p.id = l.product_id
"""

ORDER_HISTORY_SQL = """
WITH c AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id),
j AS (SELECT o.*, coalesce(c.n, 0) AS item_count,
             CASE WHEN json_valid(o.shipping_address) AND json_type(o.shipping_address) = 'OBJECT'
                    THEN o.shipping_address
                  WHEN json_valid(o.shipping_address) AND json_type(o.shipping_address) = 'VARCHAR'
                       AND json_valid(o.shipping_address ->> '$')
                       AND json_type(o.shipping_address ->> '$') = 'OBJECT'
                    THEN o.shipping_address ->> '$' END AS obj
      FROM shop_orders o LEFT JOIN c ON c.order_id = o.id)
SELECT user_id, id AS order_id, created_at, status, total_amount, item_count,
       CASE WHEN obj IS NULL THEN '' ELSE coalesce(obj ->> 'fullName', '') END AS fullName,
       CASE WHEN obj IS NULL THEN shipping_address ELSE coalesce(obj ->> 'address', '') END AS address,
       CASE WHEN obj IS NULL THEN '' ELSE coalesce(obj ->> 'city', '') END AS city
FROM j
"""

PARSE_SHIPPING_ADDRESSES_SQL = """
WITH j AS (
  SELECT id, shipping_address AS raw,
         CASE WHEN json_valid(shipping_address) AND json_type(shipping_address) = 'OBJECT' THEN shipping_address
              WHEN json_valid(shipping_address) AND json_type(shipping_address) = 'VARCHAR'
                   AND json_valid(shipping_address ->> '$') AND json_type(shipping_address ->> '$') = 'OBJECT'
                THEN shipping_address ->> '$' END AS obj
  FROM shop_orders)
SELECT id AS order_id,
       CASE WHEN obj IS NULL THEN '' ELSE coalesce(obj ->> 'fullName', '') END AS fullName,
       CASE WHEN obj IS NULL THEN raw ELSE coalesce(obj ->> 'address', '') END AS address,
       CASE WHEN obj IS NULL THEN '' ELSE coalesce(obj ->> 'city', '') END AS city,
       CASE WHEN obj IS NULL THEN '' ELSE coalesce(obj ->> 'state', '') END AS state,
       CASE WHEN obj IS NULL THEN '' ELSE coalesce(obj ->> 'zipCode', '') END AS zipCode,
       CASE WHEN obj IS NULL THEN '' ELSE coalesce(obj ->> 'phone', '') END AS phone,
       CASE WHEN obj IS NULL THEN '' ELSE coalesce(obj ->> 'email', '') END AS email,
       obj IS NOT NULL AS valid
FROM j
"""

USER_PROFILES_SQL = """
WITH p AS (SELECT user_id, arg_min(struct_pack(first_name, last_name, address, city, state, zip_code, phone), id) AS p
           FROM profiles GROUP BY user_id)
SELECT a.id AS user_id, a.username, a.email, p.p.first_name, p.p.last_name, p.p.address, p.p.city, p.p.state,
       p.p.zip_code, p.p.phone
FROM accounts a LEFT JOIN p ON p.user_id = a.id
"""

SAVED_ADDRESSES_SQL = """
WITH p AS (SELECT user_id, arg_min(phone, id) AS phone FROM profiles GROUP BY user_id)
SELECT d.id AS address_id, d.user_id, d.first_name || ' ' || d.last_name AS fullName, d.address, d.city, d.state,
       d.zip_code AS zipCode, coalesce(p.phone, '') AS phone, coalesce(a.email, '') AS email
FROM addresses d LEFT JOIN p ON p.user_id = d.user_id LEFT JOIN accounts a ON a.id = d.user_id
"""

RESOLVE_IDENTIFIERS_SQL = """
SELECT i.email AS identifier,
       (SELECT min(a.id) FROM accounts a WHERE lower(a.email) = lower(i.email) OR lower(a.username) = lower(i.email))
         AS user_id
FROM (SELECT DISTINCT email FROM addresses WHERE email IS NOT NULL) i
"""

USER_LIST_SQL = """
SELECT id, username, email, coalesce(role, 'user') AS role, coalesce(status, 'active') AS status, created_at
FROM accounts
"""

VALIDATE_REVIEWS_SQL = """
SELECT id, NOT (product_id IS NULL OR rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS valid,
       CASE WHEN product_id IS NULL OR rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'Invalid review data' END
         AS message
FROM reviews
"""

VALIDATE_FAQS_SQL = """
SELECT id, NOT (question IS NULL OR question = '' OR answer IS NULL OR answer = '') AS valid,
       CASE WHEN question IS NULL OR question = '' OR answer IS NULL OR answer = ''
            THEN 'Question and answer are required' END AS message
FROM product_faqs
"""

REVIEWS_ENRICHED_SQL = """
SELECT r.id, r.product_id, p.name AS product_name, r.user_id, a.username, r.rating, r.comment, r.created_at
FROM reviews r JOIN accounts a ON a.id = r.user_id JOIN products p ON p.id = r.product_id
"""

"""DuckDB statements stating what the catalog queries return (views named after the store tables)."""

SEARCH_PRODUCTS_SQL = r"""
SELECT id, name FROM products
WHERE lower(name) LIKE '%cotton%' ESCAPE '\' OR coalesce(lower(description) LIKE '%cotton%' ESCAPE '\', false)
"""

SEARCH_MANY_TERMS_SQL = r"""
WITH terms AS (
  SELECT lower(name) AS term FROM products UNION SELECT unnest(string_split(lower(name), ' ')) FROM products)
SELECT t.term, p.id AS product_id FROM terms t
JOIN products p ON lower(p.name) LIKE '%' || replace(t.term, '\', '\\') || '%' ESCAPE '\'
                OR coalesce(lower(p.description) LIKE '%' || replace(t.term, '\', '\\') || '%' ESCAPE '\', false)
WHERE t.term <> ''
"""

FILTER_PRODUCTS_SQL = """
SELECT id, name, price, discount_price, category_id, gender FROM products
WHERE category_id = 5 AND lower(gender) = 'women'
"""

PRODUCT_PRICING_SQL = """
SELECT id, price, discount_price, coalesce(discount_price, price) AS final_price,
       coalesce(discount_price < price, false) AS has_discount,
       CASE WHEN discount_price < price
            THEN CAST((CAST((price - discount_price) * 100 AS BIGINT) * 200 + CAST(price * 100 AS BIGINT))
                      // (2 * CAST(price * 100 AS BIGINT)) AS INT)
            ELSE 0 END AS discount_pct
FROM products
"""

NORMALIZE_IMAGE_URLS_SQL = """
SELECT id, image_url,
       CASE WHEN image_url IS NULL THEN '/images/products/no-image.jpg'
            WHEN starts_with(lower(image_url), '/images/products/') THEN image_url
            ELSE '/images/products/' || image_url END AS read_url,
       CASE WHEN image_url IS NULL OR image_url = '' THEN NULL
            WHEN starts_with(image_url, '/images/products/') OR starts_with(image_url, 'data:') THEN image_url
            ELSE '/images/products/' || image_url END AS write_url
FROM products
"""

FEATURED_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INT) AS position, id, name,
       coalesce(discount_price, price) AS final_price
FROM (SELECT * FROM products WHERE is_featured ORDER BY id LIMIT 4)
"""

PRODUCT_LISTING_SQL = """
SELECT p.id, upper(p.name) AS display_name, coalesce(c.name, 'Uncategorized') AS category_name,
       coalesce(p.gender, 'unisex') AS gender, coalesce(p.description, '') AS description,
       CAST(p.price AS VARCHAR) AS price_text,
       replace(format('{:,}', CAST(round(coalesce(p.discount_price, p.price), 0) AS BIGINT)), ',', '.')
         || chr(160) || '₫' AS final_text
FROM products p LEFT JOIN categories c ON c.id = p.category_id
"""

PRODUCT_RATINGS_SQL = """
SELECT p.id AS product_id, coalesce(avg(r.rating), 0) AS avg_rating, count(r.id) AS review_count
FROM products p LEFT JOIN reviews r ON r.product_id = p.id GROUP BY p.id
"""

RATING_STARS_SQL = """
WITH s AS (SELECT p.id AS product_id, sum(r.rating) AS total, count(r.rating) AS n
           FROM products p LEFT JOIN reviews r ON r.product_id = p.id GROUP BY p.id),
f AS (SELECT product_id, total, n, CASE WHEN n > 0 THEN total // n ELSE 0 END AS full_stars FROM s),
h AS (SELECT *, CASE WHEN n > 0 AND (total - full_stars * n) * 10 >= 4 * n
                          AND (total - full_stars * n) * 10 < 9 * n THEN 1 ELSE 0 END AS half_star FROM f)
SELECT product_id, CASE WHEN n > 0 THEN total / n ELSE 0 END AS avg_rating, CAST(full_stars AS INT) AS full_stars,
       CAST(half_star AS INT) AS half_star, CAST(5 - full_stars - half_star AS INT) AS empty_stars
FROM h
"""

RESOLVE_CART_PRODUCTS_SQL = """
SELECT k.product_id, p.id IS NOT NULL AS found, p.name, p.price, p.stock
FROM (SELECT DISTINCT product_id FROM cart_log WHERE product_id IS NOT NULL) k
LEFT JOIN products p ON p.id = k.product_id
"""

CATALOG_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY price, id) AS position, id, name, price,
         coalesce(discount_price, price) AS final_price
  FROM products) WHERE position BETWEEN 13 AND 24
"""

CATALOG_PAGE_COUNT_SQL = """
SELECT count(*) AS total, CAST(ceil(count(*) / 12) AS BIGINT) AS pages FROM products
"""

NEW_ARRIVALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INT) AS position, id, name, price,
       coalesce(discount_price, price) AS final_price,
       CASE WHEN discount_price < price
            THEN CAST((CAST((price - discount_price) * 100 AS BIGINT) * 200 + CAST(price * 100 AS BIGINT))
                      // (2 * CAST(price * 100 AS BIGINT)) AS INT)
            ELSE 0 END AS discount_pct
FROM (SELECT * FROM products ORDER BY created_at DESC, id LIMIT 8)
"""

PRODUCT_DETAILS_SQL = """
SELECT p.id, p.name, c.name AS category_name, p.price, coalesce(p.discount_price, p.price) AS final_price,
       coalesce(p.discount_price < p.price, false) AS has_discount,
       CASE WHEN p.discount_price < p.price
            THEN CAST((CAST((p.price - p.discount_price) * 100 AS BIGINT) * 200 + CAST(p.price * 100 AS BIGINT))
                      // (2 * CAST(p.price * 100 AS BIGINT)) AS INT)
            ELSE 0 END AS discount_pct,
       CASE WHEN p.image_url IS NULL THEN '/images/products/no-image.jpg'
            WHEN starts_with(lower(p.image_url), '/images/products/') THEN p.image_url
            ELSE '/images/products/' || p.image_url END AS image_url,
       p.stock
FROM products p LEFT JOIN categories c ON c.id = p.category_id
"""

PRODUCTS_BY_CATEGORY_SQL = """
SELECT row_number() OVER (ORDER BY price, id) AS position, id, name, category_id, price,
       coalesce(discount_price, price) AS final_price
FROM products WHERE category_id IN (SELECT id FROM categories WHERE lower(name) = lower('Accessories'))
"""

RELATED_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT a.id AS product_id,
         CAST(row_number() OVER (PARTITION BY a.id ORDER BY lower(b.name) COLLATE "binary", b.id) AS INT) AS position,
         b.id AS related_id
  FROM products a JOIN products b ON a.category_id = b.category_id AND a.id <> b.id)
WHERE position <= 4
"""

CATALOG_BY_CATEGORY_SQL = """
WITH named AS (SELECT p.id, p.name, c.name AS category_name FROM products p JOIN categories c ON c.id = p.category_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY lower(name) COLLATE "binary", id) AS r
           FROM named)
SELECT category_name, count(*) AS product_count,
       list(id ORDER BY r) FILTER (WHERE r <= 8) AS product_ids
FROM ranked GROUP BY category_name
"""

CATEGORY_LIST_SQL = """
SELECT id, name, description, '/images/categories/' || lower(name) || '.jpg' AS image_url FROM categories
"""

PRODUCT_GALLERIES_SQL = """
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id
                               ORDER BY CASE WHEN is_primary THEN 0 ELSE 1 END, created_at, id) AS INT) AS position,
       id AS image_id, image_path, is_primary
FROM product_images
"""

PRODUCT_FAQS_RANKED_SQL = """
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY id DESC) AS INT) AS position,
       id AS faq_id, question, answer
FROM product_faqs
"""

INVENTORY_STATS_SQL = """
SELECT count(*) AS total_products, count(*) FILTER (WHERE stock > 0) AS in_stock,
       count(*) FILTER (WHERE stock = 0) AS out_of_stock, count(DISTINCT category_id) AS categories
FROM products
"""

BUILD_CATALOG_PAGES_SQL = """
WITH listed AS (SELECT 'all' AS listing, * FROM products
                UNION ALL SELECT CAST(category_id AS VARCHAR), * FROM products WHERE category_id IS NOT NULL),
     placed AS (SELECT listing, id AS product_id,
                       row_number() OVER (PARTITION BY listing ORDER BY price NULLS FIRST, id) AS price_asc,
                       row_number() OVER (PARTITION BY listing ORDER BY price DESC NULLS LAST, id) AS price_desc,
                       row_number() OVER (PARTITION BY listing ORDER BY lower(name) NULLS FIRST, id) AS name_asc,
                       row_number() OVER (PARTITION BY listing ORDER BY lower(name) DESC NULLS LAST, id) AS name_desc,
                       row_number() OVER (PARTITION BY listing ORDER BY created_at DESC NULLS LAST, id) AS newest
                FROM listed)
SELECT listing, sort, position, (position - 1) // 12 + 1 AS page, product_id
FROM placed UNPIVOT (position FOR sort IN (price_asc, price_desc, name_asc, name_desc, newest))
"""

"""Change-set jobs, validators, carts, uploads and the strict loader on rows made up for these tests."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopworks.operators import carts, changes, images, orders, quality
from shopworks.sources.schemas import SCHEMAS, STORE_TABLES
from shopworks.sources.tables import SchemaMismatch, load_shop_tables

TS = datetime(2025, 6, 2)


def products(spark, *rows):
    """Products from (id, name, price, discount_price, stock)."""
    full = [(i, name, "text", Decimal(p), d and Decimal(d), stock, 1, f"p{i}.jpg", "men", False, TS) for i, name, p, d, stock in rows]
    return spark.createDataFrame(full, SCHEMAS["products"])


def gallery(spark, *rows):
    """Gallery images from (id, product_id, is_primary)."""
    return spark.createDataFrame([(i, p, f"g{i}.jpg", first, TS) for i, p, first in rows], SCHEMAS["product_images"])


def reviews(spark, *rows):
    """Reviews from (id, product_id, user_id, rating)."""
    return spark.createDataFrame([(*r, "text", TS) for r in rows], SCHEMAS["reviews"])


def test_sold_products_stay(spark):
    catalog = products(spark, (1, "Tee", "5", None, 1), (2, "Cap", "5", None, 1), (3, "Hat", "5", None, 1))
    lines = spark.createDataFrame([(1, 1, 2, 1, Decimal(5), TS)], SCHEMAS["order_lines"])
    faqs = spark.createDataFrame([(1, 1, "q", "a", TS), (2, 2, "q", "a", TS)], SCHEMAS["product_faqs"])
    keys = spark.createDataFrame([(1,), (1,), (2,), (9,)], "product_id long")
    result = changes.delete_products(catalog, lines, gallery(spark, (1, 1, True), (2, 2, True)), faqs, reviews(spark, (1, 1, 1, 5), (2, 3, 1, 5)), keys)
    assert sorted(map(tuple, result.output.collect())) == [(1, "deleted", 3), (2, "blocked", 0)]
    left = {name: sorted(r.id for r in t.collect()) for name, t in result.tables.items()}
    assert left == {"products": [2, 3], "product_images": [2], "product_faqs": [2], "reviews": [2]}


def test_one_primary_image(spark):
    table = gallery(spark, (1, 1, True), (2, 1, None), (3, 2, True), (4, 2, True), (5, 3, None))
    result = changes.set_primary_images(table, spark.createDataFrame([(1, 2), (2, 1), (3, 9)], "product_id long, image_id long"))
    assert {r.id: r.is_primary for r in result.output.collect()} == {1: False, 2: True, 3: True, 4: True, 5: None}
    assert sorted((r.product_id, r.image_id, r.reason) for r in result.rejected.collect()) == [(2, 1, "not_owner"), (3, 9, "not_owner")]


def test_second_review_is_a_duplicate(spark):
    found = changes.submit_reviews(reviews(spark, (1, 1, 1, None), (2, 1, 1, 6), (3, 1, 1, 4), (4, 1, 1, 5), (5, 2, 1, 1), (6, 1, 2, 1)))
    assert {r.id: r.outcome for r in found.collect()} == {1: "invalid", 2: "invalid", 3: "accepted", 4: "duplicate", 5: "accepted", 6: "accepted"}


def test_cart_lines_and_totals(spark):
    log = [(1, "add", 1, 2), (2, "add", 2, 1), (3, "set", 2, 3), (4, "add", 9, 1), (5, "add", 3, 1), (6, "remove", 3, None)]
    rows = spark.createDataFrame([(seq, TS, 1, op, p, n, None, None, None) for seq, op, p, n in [*log, log[0]]], SCHEMAS["cart_log"])
    lines = carts.cart_lines(rows, products(spark, (1, "Tee", "5.00", "4.50", 7), (2, "Cap", "2.00", None, 0), (3, "Hat", "1.00", None, 1)))
    assert sorted((r.product_id, r.quantity, r.name, r.stock, r.price) for r in lines.collect()) == [(1, 2, "Tee", 7, Decimal("4.50")), (2, 3, "Cap", 0, Decimal("2.00"))]
    accounts = spark.createDataFrame([(i, f"user{i}", "u@x.org", None, None, TS) for i in (1, 2)], SCHEMAS["accounts"])
    assert sorted(map(tuple, carts.cart_totals(accounts, lines).collect())) == [(1, Decimal("15.00"), 5, 2), (2, Decimal(0), 0, 0)]


def test_profile_and_category_rules(spark):
    accounts = spark.createDataFrame([(1, "user1", "u@x.org", None, None, TS), (2, "user2", " ", None, None, TS)], SCHEMAS["accounts"])
    profiles = spark.createDataFrame([(i, user, first, last, *[None] * 5, TS, TS) for i, user, first, last in ((1, 1, "A", "B"), (2, 2, " ", None))], SCHEMAS["profiles"])
    found = {r.id: list(r.errors) for r in quality.validate_profiles(profiles, accounts).collect()}
    assert found == {1: [], 2: ["First Name is required", "Last Name is required", "Email is required"]}
    categories = spark.createDataFrame([(1, "Hats", "text", "h.jpg"), (2, "", None, " "), (3, "H", "d" * 501, "i" * 256)], SCHEMAS["categories"])
    assert {r.id: set(r.errors or ()) for r in quality.validate_categories(categories).collect()} == {1: set(), 2: {"name", "description"}, 3: set()}
    assert {r.id: set(r.errors or ()) for r in quality.validate_categories(categories, "update").collect()} == {1: set(), 2: set(), 3: {"name", "description", "image_url"}}


def test_uploads(spark):
    asked = [  # id, product, role, name on the sender's disk, name in the store, type, size
        (1, 1, "main", "a.jpg", "x1.jpg", "image/jpeg", 5 << 20), (2, 1, "main", "b c.PNG", "x2.PNG", "IMAGE/PNG", 0),
        (3, 1, "gallery", "c.jpg", "x3.jpg", "image/jpeg", (5 << 20) + 1), (4, 1, "gallery", "d.pdf", "x4.pdf", "application/pdf", 1),
        (5, 9, "gallery", "e.jpg", "x5.jpg", "image/jpeg", 1), (6, 2, "gallery", "f", "x6", "image/webp", 1),
        (7, 1, "gallery", "g.jpg", "x7.jpg", "image/jpeg", 1), (8, 2, "main", "h.jpg", "x8.jpg", None, 1),
    ]
    uploads = spark.createDataFrame([(*u, TS) for u in asked], "id long, product_id long, role string, original_name string, stored_name string, mime_type string, size long, uploaded_at timestamp_ntz")
    report, catalog, pictures = images.ingest_product_images(uploads, products(spark, (1, "Áo 7", "5", None, 1), (2, "Cap", "5", None, 1)), gallery(spark, (40, 2, True)))
    assert {r.id: r.reason for r in report.collect()} == {1: None, 2: None, 3: "too_large", 4: "not_an_image", 5: "unknown_product", 6: None, 7: None, 8: "not_an_image"}
    assert {r.id: r.image_url for r in catalog.collect()} == {1: "/images/products/-o-7-1748822400000.PNG", 2: "p2.jpg"}
    assert sorted((r.id, r.product_id, r.image_path, r.is_primary) for r in pictures.collect()) == [
        (40, 2, "g40.jpg", True), (41, 2, "/images/products/x6", False), (42, 1, "/images/products/x7.jpg", False)]


def test_loader_is_strict(spark, tmp_path):
    for name in STORE_TABLES:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/good/{name}.parquet")
    assert {r.table_name: r.rows for r in load_shop_tables(spark, f"{tmp_path}/good", f"{tmp_path}/out").collect()} == dict.fromkeys(STORE_TABLES, 0)
    first = STORE_TABLES[0]
    table = spark.createDataFrame([], SCHEMAS[first])
    table.drop("id").write.parquet(f"{tmp_path}/missing/{first}.parquet")
    table.withColumn("id", F.col("id").cast("string")).write.parquet(f"{tmp_path}/retyped/{first}.parquet")
    for folder in ("missing", "retyped"):
        with pytest.raises(SchemaMismatch, match="column id"):
            load_shop_tables(spark, f"{tmp_path}/{folder}", f"{tmp_path}/out")


def test_order_details(spark):
    placed = [(1, 1, '{"fullName":"Ann","city":"Hue"}'), (2, 1, "12 Main St"), (3, 9, None)]
    table = spark.createDataFrame([(i, user, Decimal(20), None, address, None, TS) for i, user, address in placed], SCHEMAS["shop_orders"])
    accounts = spark.createDataFrame([(1, "user1", "u@x.org", None, None, TS)], SCHEMAS["accounts"])
    lines = spark.createDataFrame([(8, 1, 1, 2, Decimal("4.50"), TS), (7, 1, 1, 1, Decimal(5), TS), (9, 3, 6, 1, Decimal(1), TS)], SCHEMAS["order_lines"])
    catalog = products(spark, (1, "Tee", "9", None, 1))
    found = {r.order_id: r for r in orders.order_details(table, accounts, lines, catalog).collect()}
    assert [tuple(x) for x in found[1]["items"]] == [(7, 1, "Tee", 1, Decimal(5), Decimal(5)), (8, 1, "Tee", 2, Decimal("4.50"), Decimal(9))]
    assert (found[1].username, found[1].shipping.fullName, found[1].shipping.city, found[1].shipping.address) == ("user1", "Ann", "Hue", "")
    assert found[2]["items"] == [] and found[2].shipping.address == "12 Main St"
    assert found[3].username is None and [x.name for x in found[3]["items"]] == [None]
    assert {r.order_id for r in orders.order_details(table, accounts, lines, catalog, owner_id=1).collect()} == {1, 2}

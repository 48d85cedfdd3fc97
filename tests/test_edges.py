"""Hand-built rows for the rules with edge cases: pricing, search, addresses, validators, coupons."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopworks.operators import carts as K
from shopworks.operators import catalog as C
from shopworks.operators import orders as O
from shopworks.operators import changes
from shopworks.operators import quality as Q
from shopworks.sources.schemas import SCHEMAS

TS = dt.datetime(2025, 6, 1)


def products(spark, rows):
    full = [
        (i, name, desc, Decimal(p), None if d is None else Decimal(d), stock, cat, img, gender, False, TS)
        for i, name, desc, p, d, stock, cat, img, gender in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["products"])


def test_pricing_goldens(spark):
    df = products(spark, [
        (1, "Tee", "x", "19.99", "14.99", 1, 1, None, "men"),
        (2, "Cap", "x", "10.00", "0.00", 1, 1, None, "men"),
        (3, "Hat", "x", "10.00", "12.00", 1, 1, None, "men"),
        (4, "Bag", "x", "2.00", "1.99", 1, 1, None, "men"),
        (5, "Sock", "x", "5.00", None, 1, 1, None, "men"),
    ])
    got = {r.id: (r.final_price, r.has_discount, r.discount_pct) for r in C.product_pricing(df).collect()}
    assert got[1] == (Decimal("14.99"), True, 25)
    assert got[2] == (Decimal("0.00"), True, 100)
    assert got[3] == (Decimal("12.00"), False, 0)
    assert got[4] == (Decimal("1.99"), True, 1)  # 0.5 % rounds half up
    assert got[5] == (Decimal("5.00"), False, 0)


def test_search_wildcards_case_and_backslash(spark):
    df = products(spark, [
        (1, "Cotton Tee", None, "1", None, 1, 1, None, "men"),
        (2, "50% off", "promo", "1", None, 1, 1, None, "men"),
        (3, "a\\b", "slash", "1", None, 1, 1, None, "men"),
        (4, "Ète", "Écru COTTON", "1", None, 1, 1, None, "men"),
        (5, "Ete", "plain", "1", None, 1, 1, None, "men"),
    ])

    def ids(q):
        return sorted(r.id for r in C.search_products(df, q).collect())

    assert ids("COTTON") == ids("cotton") == [1, 4]
    assert ids("50%") == [2]
    assert ids("c_tton") == [1, 4]
    assert ids("a\\b") == [3]
    assert ids("ète") == [4]
    assert ids("") == [1, 2, 3, 4, 5]


def test_image_rules(spark):
    df = products(spark, [
        (1, "a", "x", "1", None, 1, 1, None, "men"),
        (2, "a", "x", "1", None, 1, 1, "p2.jpg", "men"),
        (3, "a", "x", "1", None, 1, 1, "/IMAGES/products/p3.jpg", "men"),
        (4, "a", "x", "1", None, 1, 1, "data:image/png;base64,xx", "men"),
        (5, "a", "x", "1", None, 1, 1, "", "men"),
    ])
    got = {r.id: (r.read_url, r.write_url) for r in C.normalize_image_urls(df).collect()}
    assert got[1] == ("/images/products/no-image.jpg", None)
    assert got[2] == ("/images/products/p2.jpg", "/images/products/p2.jpg")
    assert got[3] == ("/IMAGES/products/p3.jpg", "/images/products//IMAGES/products/p3.jpg")
    assert got[4] == ("/images/products/data:image/png;base64,xx", "data:image/png;base64,xx")
    assert got[5] == ("/images/products/", None)
    once = changes.backfill_image_urls(df).tables["products"]
    assert sorted(once.collect()) == sorted(changes.backfill_image_urls(once).tables["products"].collect())


def test_listing_text(spark):
    df = products(spark, [(1, "tée", None, "1234.5", "1234.50", 1, None, None, None)])
    cats = spark.createDataFrame([], SCHEMAS["categories"])
    r = C.product_listing(df, cats).first()
    assert (r.display_name, r.category_name, r.gender, r.description) == ("TÉE", "Uncategorized", "unisex", "")
    assert r.price_text == "1234.50"
    assert r.final_text == "1.235\u00a0\u20ab"


def test_rating_stars(spark):
    prods = products(spark, [(i, "p", "x", "1", None, 1, 1, None, "men") for i in (1, 2, 3)])
    reviews = spark.createDataFrame(
        [(k, 1, 1, 5, None, TS) for k in range(9)] + [(9, 1, 1, 4, None, TS)]
        + [(10, 2, 1, 4, None, TS), (11, 2, 1, 5, None, TS), (12, 2, 1, None, None, TS)],
        SCHEMAS["reviews"],
    )
    got = {r.product_id: (r.avg_rating, r.full_stars, r.half_star, r.empty_stars)
           for r in C.rating_stars(prods, reviews).collect()}
    assert got[1] == (4.9, 4, 0, 1)
    assert got[2] == (4.5, 4, 1, 0)
    assert got[3] == (0.0, 0, 0, 5)


def test_address_parsing(spark):
    # Made-up addresses, including deliberately broken JSON (cut off, plain text, empty, an array).
    orders = spark.createDataFrame([
        (1, 1, Decimal("1"), None, '{"fullName":"Ann","city":"Hà Nội","zipCode":12345}', None, TS),
        (2, 1, Decimal("1"), None, '"{\\"fullName\\":\\"Bo\\",\\"phone\\":null}"', None, TS),
        (3, 1, Decimal("1"), None, '{"fullName":"Cut', None, TS),
        (4, 1, Decimal("1"), None, "12 Main St", None, TS),
        (5, 1, Decimal("1"), None, "", None, TS),
        (6, 1, Decimal("1"), None, "[1,2]", None, TS),
        (7, 1, Decimal("1"), None, '{"fullName":"A"} xx', None, TS),
        (8, 1, Decimal("1"), None, '{"fullName":"A"}{"fullName":"B"}', None, TS),
        (9, 1, Decimal("1"), None, "{'fullName':'A'}", None, TS),
        (10, 1, Decimal("1"), None, '\n"{\\"fullName\\":\\"Cy\\"}"', None, TS),
        (11, 1, Decimal("1"), None, r'{"zipCode": 1.10, "city": "x, 12 \" 3.0", "phone": -2E+3, "state": {"a": [1.10, "5.0"]}}', None, TS),
        (12, 1, Decimal("1"), None, r'"{\"zipCode\":7.0,\"address\":\"1.10 \\\\\"}"', None, TS),
    ], SCHEMAS["shop_orders"])
    got = {r.order_id: r for r in O.parse_shipping_addresses(orders).collect()}
    assert got[1].valid and got[1].fullName == "Ann" and got[1].city == "Hà Nội" and got[1].zipCode == "12345"
    assert got[1].address == ""
    assert got[2].valid and got[2].fullName == "Bo" and got[2].phone == ""
    assert got[10].valid and got[10].fullName == "Cy"
    assert (got[11].zipCode, got[11].city, got[11].phone, got[11].state) == ("1.10", 'x, 12 " 3.0', "-2E+3", '{"a":[1.10,"5.0"]}')
    assert (got[12].zipCode, got[12].address) == ("7.0", "1.10 \\")
    for k, raw in ((3, '{"fullName":"Cut'), (4, "12 Main St"), (5, ""), (6, "[1,2]"), (7, '{"fullName":"A"} xx'),
                   (8, '{"fullName":"A"}{"fullName":"B"}'), (9, "{'fullName':'A'}")):
        assert not got[k].valid and got[k].address == raw and got[k].fullName == ""


def test_account_rules(spark):
    # Made-up user names and e-mail addresses, several deliberately malformed.
    accounts = spark.createDataFrame([
        (1, "  good_name ", "A@B.CO ", None, None, TS),
        (2, "ab", "no-at-sign", None, None, TS),
        (3, "has space", "x@y", None, None, TS),
        (4, "a" * 51, "x@y.z\n", None, None, TS),
        (5, "dots.name", "x @y.z", None, None, TS),
    ], SCHEMAS["accounts"])
    got = {r.id: r.errors for r in Q.validate_accounts(accounts).collect()}
    assert got[1] == {}
    assert got[2] == {"username": "Username must be between 3 and 50 characters",
                      "email": "Please enter a valid email"}
    assert got[3] == {"username": "Username can only contain letters, numbers and underscores",
                      "email": "Please enter a valid email"}
    assert got[4] == {"username": "Username must be between 3 and 50 characters"}
    assert got[5]["email"] == "Please enter a valid email"


def test_product_rules(spark):
    df = products(spark, [
        (1, "", None, "0", "0", -1, None, None, "Men"),
        (2, "ok", "  ", "1", None, 0, 1, None, "unisex"),
    ])
    got = {r.id: r.errors for r in Q.validate_products(df).collect()}
    assert set(got[1]) == {"name", "description", "price", "discount_price", "category_id", "stock", "gender"}
    assert got[2] == {}


def coupons(spark, rows):
    return spark.createDataFrame(
        [(i, code, t, Decimal(v), exp, lim, used) for i, code, t, v, exp, lim, used in rows], SCHEMAS["coupons"]
    )


def test_quote_goldens(spark):
    rows = [(1, "179.97", None, None), (2, "179.97", "percent", "10"), (3, "179.97", "fixed", "50"),
            (4, "12.99", "fixed", "50"), (5, "0.00", None, None)]
    df = spark.createDataFrame(
        [(u, Decimal(s), t, None if v is None else Decimal(v)) for u, s, t, v in rows],
        "user_id bigint, subtotal decimal(20,2), discount_type string, discount_value decimal(10,2)",
    )
    quotes = K.cart_quotes(df.select("user_id", "subtotal"), df.where(F.col("discount_type").isNotNull()))
    got = {r.user_id: (r.discount, r.total) for r in quotes.collect()}
    assert got[1] == (Decimal("0.00"), Decimal("189.97"))
    assert got[2] == (Decimal("18.00"), Decimal("171.97"))
    assert got[3] == (Decimal("50.00"), Decimal("139.97"))
    assert got[4] == (Decimal("12.99"), Decimal("10.00"))
    assert got[5] == (Decimal("0.00"), Decimal("10.00"))


def test_lookup_by_keys(spark):
    from shopworks.operators.customers import lookup

    accounts = spark.createDataFrame([(i, f"u{i}", f"u{i}@x.io", None, None, TS) for i in range(1, 6)],
                                     SCHEMAS["accounts"])
    keys = spark.createDataFrame([(2,), (4,), (4,), (9,)], "id bigint")
    assert sorted(r.id for r in lookup(accounts, keys, "id").collect()) == [2, 4]


def test_account_edit_rules(spark):
    rows = [(1, "ab", "a@b.c"), (2, "any name!", " a@b.c"), (3, "abc", "a@b.c\n"), (4, "abc", "A@b.c.d"), (5, None, None)]
    accounts = spark.createDataFrame(rows, "id long, username string, email string")
    got = {r.id: set(r.errors) for r in Q.validate_account_edits(accounts).collect()}
    assert got == {1: {"name"}, 2: {"email"}, 3: {"email"}, 4: set(), 5: {"name", "email"}}

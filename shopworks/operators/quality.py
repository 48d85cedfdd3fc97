"""Data-quality checks: the store's form validators as column rules, and the declared table constraints.

A validator returns one row per input row with either ``valid``/``message`` or an ``errors`` collection;
an empty collection means the row passes.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.functions.checks import error_list, error_map
from shopworks.functions.joins import BROADCAST_ROWS, counted_side
from shopworks.functions.text import JS_WHITESPACE, is_blank, is_empty, js_trim
from shopworks.sources.schemas import REQUIRED

GENDERS = ("men", "women", "kids", "unisex")
ROLES = ("user", "admin")
ACCOUNT_STATUSES = ("active", "inactive", "banned")
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
DISCOUNT_TYPES = ("percent", "fixed")

USERNAME_PATTERN = r"^[A-Za-z0-9_]+\z"
EMAIL_PATTERN = rf"^[^{JS_WHITESPACE}@]+@[^{JS_WHITESPACE}@]+\.[^{JS_WHITESPACE}@]+\z"


def validate_reviews(reviews: DataFrame) -> DataFrame:
    bad = F.col("product_id").isNull() | F.col("rating").isNull() | ~F.col("rating").between(1, 5)
    return reviews.select(
        "id", (~bad).alias("valid"), F.when(bad, F.lit("Invalid review data")).alias("message")
    )


def validate_profiles(profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    emails = accounts.select(F.col("id").alias("user_id"), F.col("email").alias("_email"))
    joined = profiles.join(emails, "user_id", "left")
    errors = error_list([
        (is_blank(F.col("first_name")), "First Name is required"),
        (is_blank(F.col("last_name")), "Last Name is required"),
        (is_blank(F.col("_email")), "Email is required"),
    ])
    return joined.select("id", "user_id", errors.alias("errors"))


def validate_products(products: DataFrame) -> DataFrame:
    errors = error_map([
        ("name", is_empty(F.col("name")), "Name is required"),
        ("description", is_empty(F.col("description")), "Description is required"),
        ("price", F.col("price").isNull() | (F.col("price") <= 0), "Valid price is required"),
        ("discount_price", F.col("discount_price") <= 0, "Valid discount price is required"),
        ("category_id", F.col("category_id").isNull(), "Category is required"),
        ("stock", F.col("stock").isNull() | (F.col("stock") < 0), "Valid stock quantity is required"),
        ("gender", F.col("gender").isNull() | ~F.col("gender").isin(*GENDERS),
         "Valid gender is required (men, women, kids, or unisex)"),
    ])
    return products.select("id", errors.alias("errors"))


def product_edit_errors() -> Column:
    """Update rules on the supplied fields of a product edit; a null or empty field isn't supplied."""
    name, gender = F.col("name"), F.col("gender")
    return error_map([
        ("name", ~is_empty(name) & (F.char_length(name) < 3), "Product name must be at least 3 characters long"),
        ("price", F.col("price") <= 0, "Price must be a positive number"),
        ("discount_price", F.col("discount_price") <= 0, "Discount price must be a positive number"),
        ("stock", F.col("stock") < 0, "Stock must be a non-negative number"),
        ("gender", ~is_empty(gender) & ~gender.isin(*GENDERS), "Gender must be men, women, or kids"),
    ])


def validate_categories(categories: DataFrame, mode: str = "create") -> DataFrame:
    return categories.select("id", category_errors(mode).alias("errors"))


def category_errors(mode: str = "create") -> Column:
    """Create or update rules on a category's name, description and image."""
    name, desc, image = F.col("name"), F.col("description"), F.col("image_url")
    if mode == "create":
        rules = [
            ("name", is_empty(name), "Category name is required"),
            ("description", is_empty(desc), "Category description is required"),
            ("image_url", is_empty(image), "Category image is required"),
        ]
    elif mode == "update":
        rules = [
            ("name", ~is_empty(name) & (F.char_length(name) < 2), "Category name must be at least 2 characters long"),
            ("description", ~is_empty(desc) & (F.char_length(desc) > 500),
             "Description must not exceed 500 characters"),
            ("image_url", ~is_empty(image) & (F.char_length(image) > 255), "Image URL must not exceed 255 characters"),
        ]
    else:
        raise ValueError("mode must be 'create' or 'update'")
    return error_map(rules)


def validate_faqs(product_faqs: DataFrame) -> DataFrame:
    bad = is_empty(F.col("question")) | is_empty(F.col("answer"))
    return product_faqs.select(
        "id", (~bad).alias("valid"), F.when(bad, F.lit("Question and answer are required")).alias("message")
    )


def username_rules(username: Column) -> list[tuple[str, Column, str]]:
    trimmed = js_trim(F.coalesce(username, F.lit("")))
    bad_length = ~F.char_length(trimmed).between(3, 50)
    return [
        ("username", bad_length, "Username must be between 3 and 50 characters"),
        ("username", ~bad_length & ~trimmed.rlike(USERNAME_PATTERN),
         "Username can only contain letters, numbers and underscores"),
    ]


def normalized_email(email: Column) -> Column:
    return F.lower(js_trim(F.coalesce(email, F.lit(""))))


def account_errors(username: Column, email: Column) -> Column:
    """Sign-up rules on a username and an e-mail as a ``field -> message`` map."""
    (_, too_short, m1), (_, bad_chars, m2) = username_rules(username)
    name_msg = F.when(too_short, F.lit(m1)).when(bad_chars, F.lit(m2))
    email_bad = ~normalized_email(email).rlike(EMAIL_PATTERN)
    return F.map_filter(
        F.create_map(F.lit("username"), name_msg, F.lit("email"),
                     F.when(email_bad, F.lit("Please enter a valid email"))),
        lambda k, v: v.isNotNull(),
    )


def validate_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select("id", account_errors(F.col("username"), F.col("email")).alias("errors"))


def validate_account_edits(accounts: DataFrame) -> DataFrame:
    """Every account against the rules of the admin's edit form, which takes values untrimmed."""
    name, email = F.col("username"), F.col("email")
    errors = error_map([
        ("name", name.isNull() | (F.char_length(name) < 3), "Name must be at least 3 characters long"),
        ("email", ~F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False)), "Please enter a valid email address"),
    ])
    return accounts.select("id", errors.alias("errors"))


# Declared rules beyond keys and NOT NULL, per table.
ENUMS = {
    "accounts": {"role": ROLES, "status": ACCOUNT_STATUSES},
    "products": {"gender": GENDERS},
    "shop_orders": {"status": ORDER_STATUSES},
    "coupons": {"discount_type": DISCOUNT_TYPES},
}
UNIQUE = {
    "accounts": [("username", True), ("email", True)],
    "coupons": [("code", True)],
    "profiles": [("user_id", False)],
}
LENGTHS = {"accounts": {"username": 50}, "products": {"name": 255}, "product_faqs": {"question": 255},
           "coupons": {"code": 50}}
FOREIGN_KEYS = {
    "profiles": {"user_id": "accounts"},
    "addresses": {"user_id": "accounts"},
    "products": {"category_id": "categories"},
    "product_images": {"product_id": "products"},
    "product_faqs": {"product_id": "products"},
    "shop_orders": {"user_id": "accounts"},
    "order_lines": {"order_id": "shop_orders", "product_id": "products"},
    "reviews": {"product_id": "products", "user_id": "accounts"},
}
AUDITED = ("accounts", "profiles", "addresses", "categories", "products", "product_images", "product_faqs",
           "shop_orders", "order_lines", "reviews", "coupons")


def _shared(df: DataFrame, key: Column, flag: str) -> DataFrame:
    """Flag rows whose non-null ``key`` also occurs in another row (aggregate, then join back)."""
    counted = df.select(key.alias("_k")).where(F.col("_k").isNotNull()).groupBy("_k").agg(
        F.count(F.lit(1)).alias("_c")
    ).where(F.col("_c") > 1).select("_k", F.lit(True).alias(flag))
    return df.withColumn("_k", key).join(counted, "_k", "left").drop("_k")


def _repeated(df: DataFrame, key: Column, nulls: bool) -> DataFrame:
    """Number of rows whose ``key`` also occurs in another row, or is null if ``nulls``; an aggregation only."""
    counts = df.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
    bad = F.when(F.col("_k").isNull(), F.lit(nulls)).otherwise(F.col("_c") > 1)
    return counts.agg(F.coalesce(F.sum(F.when(bad, F.col("_c"))), F.lit(0)).cast("bigint").alias("violations"))


def row_rules(name: str) -> dict[str, Column]:
    """The rules that a row of the table ``name`` can break by itself, each true where it is broken."""
    def either(broken: list[Column]) -> Column:
        return reduce(lambda a, b: a | F.coalesce(b, F.lit(False)), broken, F.lit(False))

    rules = {"not_null": either([F.col(c).isNull() for c in REQUIRED[name]])}
    if name in ENUMS:
        rules["enum"] = either([~F.col(c).isin(*allowed) for c, allowed in ENUMS[name].items()])
    if name == "reviews":
        rules["rating"] = either([~F.col("rating").between(1, 5)])
    if name in LENGTHS:
        rules["length"] = either([F.char_length(F.col(c)) > limit for c, limit in LENGTHS[name].items()])
    return rules


def missing_parents(tables: dict[str, DataFrame], children: Iterable[str] = tuple(FOREIGN_KEYS)) -> dict[tuple[str, str], DataFrame]:
    """The ids that a foreign key of ``children`` names but its parent table lacks, by table and column.

    Keys without any are left out. Ids are compared as bitmaps, each of 32,768 neighbouring ids, so no table is shuffled. Only in ranges whose
    bitmaps differ are single ids looked up. Each result has one column ``id`` without repeats.
    """
    links = [(child, column, parent) for child in children for column, parent in FOREIGN_KEYS[child].items()]

    def bitmaps(ids: DataFrame) -> DataFrame:
        return ids.groupBy("link", "range").agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits"))

    def ids_of(table: str, column: str, link: Column) -> DataFrame:
        ids = tables[table].select(link.alias("link"), F.col(column).cast("bigint").alias("id")).where(F.col("id").isNotNull())
        return ids.withColumn("range", F.bitmap_bucket_number("id"))

    named = reduce(DataFrame.union, [ids_of(child, column, F.lit(i)) for i, (child, column, _) in enumerate(links)])
    parents = sorted({parent for _, _, parent in links})
    known = reduce(DataFrame.union, [ids_of(parent, "id", F.lit(i)) for i, parent in enumerate(parents)])
    uses = F.array(*[F.array(*[F.lit(i) for i, x in enumerate(links) if x[2] == parent]) for parent in parents])

    def per_link(rows: DataFrame) -> DataFrame:
        return rows.withColumn("link", F.explode(uses[F.col("link")]))

    both = bitmaps(named).withColumn("known", F.lit(0).cast("bigint")).unionByName(
        per_link(bitmaps(known)).withColumn("known", F.bitmap_count("bits")))
    counts = both.groupBy("link", "range").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("all"), F.max("known").alias("known"))
    differing, n = counted_side(counts.where(F.col("all") > F.col("known")).select("link", "range"))
    if not n:
        return {}
    single = named.join(differing, ["link", "range"], "left_semi").distinct()
    missing = single.join(per_link(known).join(differing, ["link", "range"], "left_semi"), ["link", "id"], "left_anti").checkpoint()
    found = {r["link"]: r["count"] for r in missing.groupBy("link").count().collect()}
    return {
        links[i][:2]: F.broadcast(ids) if n <= BROADCAST_ROWS else ids
        for i, n in found.items() for ids in [missing.where(F.col("link") == i).select("id")]
    }


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and rule, zero counts included; each row counts once per rule."""
    reports = []
    missing = missing_parents(tables)
    for name in AUDITED:
        df = tables[name]
        flags = row_rules(name)
        keys = {"primary_key": _repeated(df, F.col("id"), True)}
        if len(UNIQUE.get(name, [])) == 1:
            (c, fold), = UNIQUE[name]
            keys["unique"] = _repeated(df, F.lower(F.col(c)) if fold else F.col(c), False)
        elif name in UNIQUE:
            cond = F.lit(False)
            for i, (c, fold) in enumerate(UNIQUE[name]):
                flag = f"_dup_{i}"
                df = _shared(df, F.lower(F.col(c)) if fold else F.col(c), flag)
                cond = cond | F.coalesce(F.col(flag), F.lit(False))
            flags["unique"] = cond
        if name in FOREIGN_KEYS:
            cond = F.lit(False)
            for c in FOREIGN_KEYS[name]:
                if (name, c) in missing:
                    df = df.join(missing[name, c].select(F.col("id").alias(f"_no_{c}")), F.col(c) == F.col(f"_no_{c}"), "left")
                    cond = cond | F.col(f"_no_{c}").isNotNull()
            flags["foreign_key"] = cond
        for rule, found in keys.items():
            reports.append(found.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), "violations"))
        counts = df.agg(*[F.count_if(cond).alias(rule) for rule, cond in flags.items()])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in flags])).alias("x")
        )
        reports.append(stacked.select(F.lit(name).alias("table_name"), "x.rule", F.col("x.violations").cast("bigint").alias("violations")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out

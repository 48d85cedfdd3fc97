"""Changes in place give the tables that whole rewrites give, and leave other ranges' files alone."""

import os

import pytest
from pyspark.sql import functions as F

from shopworks.operators import changes
from shopworks.plans.upkeep import Store, upkeep_report
from shopworks.sources.tables import read_table

TABLES = ("accounts", "profiles", "addresses", "categories", "products", "product_images", "product_faqs", "shop_orders", "order_lines", "reviews")


@pytest.fixture
def store(spark, sf001, tmp_path):
    made = Store(spark, str(tmp_path / "store"), rows_per_range=50)
    made.folder = sf001
    return made


def files(store, name):
    top = f"{store.root}/{name}.parquet"
    return {d: sorted(f for f in os.listdir(f"{top}/{d}") if f.endswith(".parquet")) for d in os.listdir(top) if d.startswith("id_range=")}


def same(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_only_touched_ranges_are_written(spark, store):
    store.load(store.folder, "products")
    old, before = read_table(spark, store.folder, "products"), files(store, "products")
    asked = spark.createDataFrame([(1, 5, 3, None), (2, 5, 4, 2), (3, 130, 9, None), (4, 10**9, 1, None), (5, -3, 1, None)], "seq long, product_id long, price int, discount_price int")
    asked = asked.withColumns({c: F.col(c).cast("decimal(10,2)") for c in ("price", "discount_price")})
    assert sorted(r["seq"] for r in store.update_products(asked).collect()) == [4, 5]
    assert same(store.read("products"), changes.update_products(old, asked).tables["products"])
    after = files(store, "products")
    assert {d for d in before if before[d] != after[d]} <= {"id_range=0", "id_range=2"} and before.keys() == after.keys() and before["id_range=1"] == after["id_range=1"]


def test_statuses_reviews_and_images(spark, store):
    store.load(store.folder, "shop_orders", "reviews", "product_images")
    old = {n: read_table(spark, store.folder, n) for n in ("shop_orders", "reviews", "product_images")}
    statuses = spark.createDataFrame([(1, 3, "shipped"), (2, 3, "lost"), (3, 220, "cancelled")], "seq long, order_id long, status string")
    assert store.set_order_statuses(statuses).count() == 1
    assert same(store.read("shop_orders"), changes.set_order_statuses(old["shop_orders"], statuses).tables["shop_orders"])
    edits = old["reviews"].where("id < 40").select(F.col("id").alias("seq"), F.col("id").alias("review_id"), (F.col("user_id") + (F.col("id") % 3 == 0).cast("int")).alias("requester"),
                                                   F.when(F.col("id") % 2 == 0, "delete").otherwise("update").alias("action"), F.lit(1).alias("rating"), F.lit("changed").alias("comment"))
    store.edit_reviews(edits)
    assert same(store.read("reviews"), changes.edit_reviews(old["reviews"], edits).tables["reviews"])
    choices = old["product_images"].where("id % 90 = 1").select((F.col("product_id") + (F.col("id") % 4 == 1).cast("int")).alias("product_id"), F.col("id").alias("image_id"))
    store.set_primary_images(choices)
    assert same(store.read("product_images"), changes.set_primary_images(old["product_images"], choices).tables["product_images"])


def test_deletions_and_new_products(spark, store):
    store.load(store.folder, *TABLES)
    old = {n: read_table(spark, store.folder, n) for n in TABLES}
    users = spark.range(1, 60).select(F.col("id").alias("user_id"))
    expected = changes.delete_accounts(*[old[n] for n in ("accounts", "shop_orders", "order_lines", "profiles", "addresses", "reviews")], users)
    assert same(store.delete_accounts(users), expected.output)
    assert all(same(store.read(n), t) for n, t in expected.tables.items())
    new = old["products"].where("id < 20").withColumn("source_id", F.col("id")).withColumn("category_id", F.when(F.col("id") > 3, F.col("category_id")).otherwise(-1))
    rejected = store.append_products(new)
    grown = changes.append_products(old["products"], old["categories"], new)
    assert same(rejected, grown.rejected) and same(store.read("products"), grown.tables["products"])
    report = {r["table_name"]: r for r in upkeep_report(store, ["products", "categories"]).collect()}
    assert report["products"]["rewritten"] <= 2 and report["categories"]["rewritten"] == 0


def test_emptied_ranges_and_misplaced_rows(spark, store):
    store.load(store.folder, "products")
    table = store.table("products")
    first = table.read([0])
    table.replace([0], first.limit(0))
    assert table.read([0]).isEmpty() and table.read().count() == read_table(spark, store.folder, "products").where("id >= 50").count()
    with pytest.raises(ValueError):
        table.replace([0], table.read([1]))

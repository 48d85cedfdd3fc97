"""Table maintenance jobs: apply a change set to the store tables in ``folder`` and write new snapshots.

Each job writes the new tables (and any rejected changes) under its run folder and returns its report
read back from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.operators import changes as M
from shopworks.operators import edits as E
from shopworks.operators.carts import apply_cart_commands
from shopworks.operators.carts import merge_carts as _merge
from shopworks.plans.output import output_root, save
from shopworks.sources.tables import StoreTables


def write_result(spark: SparkSession, result: M.ChangeResult, job: str, out_dir: str | None) -> DataFrame:
    root = output_root(spark, job, out_dir)
    for name, table in result.tables.items():
        save(spark, table, root, name)
    if result.rejected is not None:
        save(spark, result.rejected, root, "rejected")
    return save(spark, result.output, root, "report")


def append_products(spark: SparkSession, folder: str, submissions: DataFrame, out_dir: str | None = None):
    t = StoreTables(spark, folder)
    return write_result(spark, M.append_products(t.products, t.categories, submissions), "append_products", out_dir)


def update_products(spark: SparkSession, folder: str, changes: DataFrame, out_dir: str | None = None):
    t = StoreTables(spark, folder)
    return write_result(spark, M.update_products(t.products, changes), "update_products", out_dir)


def delete_products(spark: SparkSession, folder: str, keys: DataFrame, out_dir: str | None = None):
    t = StoreTables(spark, folder)
    result = M.delete_products(t.products, t.order_lines, t.product_images, t.product_faqs, t.reviews, keys)
    return write_result(spark, result, "delete_products", out_dir)


def delete_accounts(spark: SparkSession, folder: str, keys: DataFrame, out_dir: str | None = None):
    t = StoreTables(spark, folder)
    result = M.delete_accounts(t.accounts, t.shop_orders, t.order_lines, t.profiles, t.addresses, t.reviews, keys)
    return write_result(spark, result, "delete_accounts", out_dir)


def set_order_statuses(spark: SparkSession, folder: str, changes: DataFrame, out_dir: str | None = None):
    t = StoreTables(spark, folder)
    return write_result(spark, M.set_order_statuses(t.shop_orders, changes), "set_order_statuses", out_dir)


def set_account_statuses(spark: SparkSession, folder: str, changes: DataFrame, out_dir: str | None = None):
    t = StoreTables(spark, folder)
    return write_result(spark, M.set_account_statuses(t.accounts, changes), "set_account_statuses", out_dir)


def upsert_profiles(spark: SparkSession, folder: str, forms: DataFrame, out_dir: str | None = None):
    t = StoreTables(spark, folder)
    return write_result(spark, M.upsert_profiles(t.profiles, t.accounts, forms), "upsert_profiles", out_dir)


def register_users(spark: SparkSession, folder: str, signups: DataFrame, out_dir: str | None = None):
    t = StoreTables(spark, folder)
    result = M.register_users(spark, t.accounts, signups)
    root = output_root(spark, "register_users", out_dir)
    new_accounts = save(spark, result.tables.pop("new_accounts"), root, "new_accounts")
    save(spark, t.profiles.unionByName(M.empty_profiles(new_accounts, t.profiles)), root, "profiles")
    return write_result(spark, result, "register_users", root)


def submit_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return M.submit_reviews(StoreTables(spark, folder).reviews)


def edit_reviews(spark: SparkSession, folder: str, changes: DataFrame, out_dir: str | None = None):
    t = StoreTables(spark, folder)
    return write_result(spark, M.edit_reviews(t.reviews, changes), "edit_reviews", out_dir)


def edit_products(spark: SparkSession, folder: str, edits: DataFrame, out_dir: str | None = None):
    return write_result(spark, E.edit_products(StoreTables(spark, folder).products, edits), "edit_products", out_dir)


def edit_categories(spark: SparkSession, folder: str, edits: DataFrame, out_dir: str | None = None):
    t = StoreTables(spark, folder)
    return write_result(spark, E.edit_categories(t.categories, t.products, edits), "edit_categories", out_dir)


def edit_faqs(spark: SparkSession, folder: str, edits: DataFrame, out_dir: str | None = None):
    return write_result(spark, E.edit_faqs(StoreTables(spark, folder).product_faqs, edits), "edit_faqs", out_dir)


def edit_addresses(spark: SparkSession, folder: str, edits: DataFrame, out_dir: str | None = None):
    return write_result(spark, E.edit_addresses(StoreTables(spark, folder).addresses, edits), "edit_addresses", out_dir)


def set_primary_images(spark: SparkSession, folder: str, choices: DataFrame, out_dir: str | None = None):
    t = StoreTables(spark, folder)
    return write_result(spark, M.set_primary_images(t.product_images, choices), "set_primary_images", out_dir)


def backfill_image_urls(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    t = StoreTables(spark, folder)
    return write_result(spark, M.backfill_image_urls(t.products), "backfill_image_urls", out_dir)


def merge_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Account carts after the request log, merged with the carts of the guest sessions that logged in then."""
    t = StoreTables(spark, folder)
    guests = spark.read.parquet(f"{folder}/guest_carts.parquet").where("user_id IS NOT NULL AND quantity >= 1")
    guests = guests.join(t.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    return _merge(apply_cart_commands(t.cart_log, t.products), guests)

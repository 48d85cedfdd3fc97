"""Catalog jobs over the store tables in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.operators import catalog as C
from shopworks.operators import search as S
from shopworks.plans.output import output_root, save
from shopworks.sources.tables import StoreTables


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    return C.search_products(StoreTables(spark, folder).products)


def search_many_terms(spark: SparkSession, folder: str) -> DataFrame:
    """All matches of every product name and every part of a name."""
    products = StoreTables(spark, folder).products
    return S.search_terms(products, S.name_terms(products))


def filter_products(spark: SparkSession, folder: str) -> DataFrame:
    return C.filter_products(StoreTables(spark, folder).products)


def product_pricing(spark: SparkSession, folder: str) -> DataFrame:
    return C.product_pricing(StoreTables(spark, folder).products)


def normalize_image_urls(spark: SparkSession, folder: str) -> DataFrame:
    return C.normalize_image_urls(StoreTables(spark, folder).products)


def featured_products(spark: SparkSession, folder: str) -> DataFrame:
    return C.featured_products(StoreTables(spark, folder).products)


def product_listing(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return C.product_listing(t.products, t.categories)


def product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return C.product_ratings(t.products, t.reviews)


def rating_stars(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return C.rating_stars(t.products, t.reviews)


def resolve_cart_products(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return C.resolve_cart_products(t.cart_log, t.products)


def catalog_page(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_page(StoreTables(spark, folder).products)


def catalog_page_count(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_page_count(StoreTables(spark, folder).products)


def new_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return C.new_arrivals(StoreTables(spark, folder).products)


def product_details(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return C.product_details(t.products, t.categories)


def products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return C.products_by_category(t.products, t.categories)


def related_products(spark: SparkSession, folder: str) -> DataFrame:
    return C.related_products(StoreTables(spark, folder).products)


def catalog_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return C.catalog_by_category(t.products, t.categories)


def category_list(spark: SparkSession, folder: str) -> DataFrame:
    return C.category_list(StoreTables(spark, folder).categories)


def product_galleries(spark: SparkSession, folder: str) -> DataFrame:
    return C.product_galleries(StoreTables(spark, folder).product_images)


def product_faqs_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return C.product_faqs_ranked(StoreTables(spark, folder).product_faqs)


def latest_feedback(spark: SparkSession, folder: str) -> DataFrame:
    return C.latest_feedback(spark.read.parquet(f"{folder}/testimonials.parquet"))


def inventory_stats(spark: SparkSession, folder: str) -> DataFrame:
    return C.inventory_stats(StoreTables(spark, folder).products)


def build_catalog_pages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All catalog pages, stored in order of listing, sort and position.

    Files and their row groups thus hold a short stretch of pages each, so a filter on ``listing``, ``sort`` and ``page``
    reads only the row groups around that page.
    """
    order = ["listing", "sort", "position"]
    pages = C.build_catalog_pages(StoreTables(spark, folder).products)
    root = output_root(spark, "build_catalog_pages", out_dir)
    return save(spark, pages.repartitionByRange(*order).sortWithinPartitions(*order), root, "pages")

"""Data-quality jobs over the store tables in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.operators import quality as Q
from shopworks.session import run_dir
from shopworks.sources.tables import StoreTables, load_shop_tables as _load


def validate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_reviews(StoreTables(spark, folder).reviews)


def validate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return Q.validate_profiles(t.profiles, t.accounts)


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_products(StoreTables(spark, folder).products)


def validate_categories(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_categories(StoreTables(spark, folder).categories)


def validate_faqs(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_faqs(StoreTables(spark, folder).product_faqs)


def validate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_accounts(StoreTables(spark, folder).accounts)


def validate_account_edits(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_account_edits(StoreTables(spark, folder).accounts)


def audit_constraints(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Audit every table and write the violation report as a Parquet table; return the written report."""
    t = StoreTables(spark, folder)
    report = Q.audit_constraints({name: t.table(name) for name in Q.AUDITED})
    target = (out_dir or run_dir(spark, "audit_constraints")) + "/violations.parquet"
    report.coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def load_shop_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Strictly typed read of the twelve tables, a snapshot written per table, and rows read per table."""
    return _load(spark, folder, out_dir or run_dir(spark, "load_shop_tables"))

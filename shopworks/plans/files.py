"""Report export jobs and the image upload job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopworks.operators import images as IMG
from shopworks.operators import reports as R
from shopworks.plans.output import output_root, save
from shopworks.sources.files import read_csv_report, read_json_lines, write_csv_report, write_json_lines
from shopworks.sources.tables import StoreTables

DAILY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("order_count", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(20, 2)),
])
PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("total_quantity", T.LongType()),
])


def export_sales_csv(spark: SparkSession, folder: str, start="2025-01-01 00:00:00", end="2025-07-01 00:00:00",
                     out_dir: str | None = None) -> DataFrame:
    """Write the daily sales report as one CSV file with a header; return the file read back."""
    path = output_root(spark, "export_sales_csv", out_dir) + "/daily_sales.csv"
    write_csv_report(R.daily_sales(StoreTables(spark, folder).shop_orders, start, end), path, ["date"])
    return read_csv_report(spark, path, DAILY_SCHEMA)


def export_products_json(spark: SparkSession, folder: str, start="2025-01-01 00:00:00",
                         end="2025-07-01 00:00:00", category_id=None, status=None,
                         out_dir: str | None = None) -> DataFrame:
    """Write the product sales report as one JSON Lines file; return the file read back."""
    t = StoreTables(spark, folder)
    report = R.filtered_products(t.products, t.order_lines, t.shop_orders, start, end, category_id, status)
    path = output_root(spark, "export_products_json", out_dir) + "/product_sales.json"
    write_json_lines(report, path, ["product_id"])
    return read_json_lines(spark, path, PRODUCTS_SCHEMA)


def ingest_product_images(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply the ``uploads`` table; write products, gallery and a report with one row for each upload."""
    t = StoreTables(spark, folder)
    root = output_root(spark, "ingest_product_images", out_dir)
    uploads = spark.read.parquet(f"{folder}/uploads.parquet")
    report, products, gallery = IMG.ingest_product_images(uploads, t.products, t.product_images)
    save(spark, products, root, "products")
    save(spark, gallery, root, "product_images")
    return save(spark, report, root, "report")

"""Image uploads: main images set ``products.image_url``, gallery images become ``product_images`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.functions.images import PRODUCT_IMAGE_DIR
from shopworks.operators.checkout import max_id
from shopworks.operators.sequence import bucketed_rank

MAX_UPLOAD_BYTES = 5 * 1024 * 1024


def slug(name: Column) -> Column:
    """The lower-cased product name with every character that is not a letter or digit replaced by '-'."""
    return F.regexp_replace(F.lower(name), r"[^a-z0-9]", "-")


def ingest_product_images(uploads: DataFrame, products: DataFrame, product_images: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Judge every upload (an image by its type, at most 5 MiB, of a known product) and apply the accepted ones.

    A product takes its latest main image, named after the product and the time of arrival. Gallery images
    keep the name they were stored under and are appended in the order of their ids.

    Returns ``(report, products, product_images)``: one report row per upload, the products table with new
    main images, and the gallery table with the new rows.
    """
    catalog = products.select(F.col("id").alias("product_id"), F.col("name").alias("_pname"), F.lit(True).alias("_known"))
    reason = (
        F.when(~F.coalesce(F.lower("mime_type").startswith("image/"), F.lit(False)), F.lit("not_an_image"))
        .when(F.col("size") > MAX_UPLOAD_BYTES, F.lit("too_large"))
        .when(F.col("_known").isNull(), F.lit("unknown_product"))
    )
    named = F.concat(
        slug(F.col("_pname")), F.lit("-"), F.unix_millis(F.col("uploaded_at").cast("timestamp")).cast("string"),
        F.regexp_extract("original_name", r"(\.[^./]+)$", 1),
    )
    path = F.concat(F.lit(PRODUCT_IMAGE_DIR), F.when(F.col("role") == "main", named).otherwise(F.col("stored_name")))
    judged = uploads.join(catalog, "product_id", "left").withColumn("reason", reason).withColumn(
        "served_path", F.when(F.col("reason").isNull(), path)
    )
    report = judged.select("id", "product_id", "role", F.col("reason").isNull().alias("accepted"), "reason", "served_path")
    ok = judged.where(F.col("reason").isNull())
    mains = ok.where(F.col("role") == "main").groupBy(F.col("product_id").alias("id")).agg(
        F.max_by("served_path", F.struct("uploaded_at", "id")).alias("_new_url")
    )
    new_products = products.join(mains, "id", "left").withColumn(
        "image_url", F.coalesce("_new_url", "image_url")
    ).select(*products.columns)
    ranked = bucketed_rank(ok.where(F.col("role") == "gallery"), [], "id", out="_rank")
    rows = ranked.select(
        (F.lit(max_id(product_images)) + F.col("_rank")).alias("id"), "product_id",
        F.col("served_path").alias("image_path"), F.lit(False).alias("is_primary"), F.col("uploaded_at").alias("created_at"),
    )
    return report, new_products, product_images.unionByName(rows)

"""Rules that turn stored image paths into the paths the store serves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRODUCT_IMAGE_DIR = "/images/products/"
NO_IMAGE = PRODUCT_IMAGE_DIR + "no-image.jpg"
CATEGORY_IMAGE_DIR = "/images/categories/"


def read_url(c: Column) -> Column:
    """Read rule: null gives the placeholder; a served path (any case) is kept; all else is prefixed."""
    return (
        F.when(c.isNull(), F.lit(NO_IMAGE))
        .when(F.lower(c).startswith(PRODUCT_IMAGE_DIR), c)
        .otherwise(F.concat(F.lit(PRODUCT_IMAGE_DIR), c))
    )


def write_url(c: Column) -> Column:
    """Write rule: null or empty stays null; served paths (exact case) and data: URIs are kept."""
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
        .when(c.startswith(PRODUCT_IMAGE_DIR) | c.startswith("data:"), c)
        .otherwise(F.concat(F.lit(PRODUCT_IMAGE_DIR), c))
    )


def category_image(name: Column) -> Column:
    """The image a category page serves: its lower-cased name under the category folder."""
    return F.concat(F.lit(CATEGORY_IMAGE_DIR), F.lower(name), F.lit(".jpg"))

"""Price expressions: effective price, discount flag and percentage, money rounding and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopworks.sources.schemas import MONEY, WIDE_MONEY


def final_price(price: str = "price", discount: str = "discount_price") -> Column:
    """The price a buyer pays: the discount price whenever one is stored (even 0.00), else the list price."""
    return F.coalesce(F.col(discount), F.col(price)).cast(MONEY)


def has_discount(price: str = "price", discount: str = "discount_price") -> Column:
    """A discount is shown only when it is stored and below the list price."""
    return F.coalesce(F.col(discount) < F.col(price), F.lit(False))


def discount_pct(price: str = "price", discount: str = "discount_price") -> Column:
    """Whole-number percentage saved, halves rounded up; 0 without a shown discount."""
    p, d = F.col(price), F.col(discount)
    pct = F.floor(F.try_divide((p - d) * 100, p) + F.lit(0.5).cast("decimal(2,1)"))
    return F.when(has_discount(price, discount), pct.cast("int")).otherwise(F.lit(0))


def line_total(price: str = "price", quantity: str = "quantity") -> Column:
    """Exact ``price * quantity`` as decimal(20,2)."""
    return (F.col(price) * F.col(quantity)).cast(WIDE_MONEY)


def money_sum(expr: Column) -> Column:
    """Sum of money values as decimal(20,2); null when there is nothing to sum."""
    return F.sum(expr).cast(WIDE_MONEY)


def money_text(x: Column) -> Column:
    """Two decimals with '.' as decimal point and no grouping, e.g. '1234.50'."""
    return x.cast("decimal(20,2)").cast("string")


# Vietnamese dong display: '.' groups thousands, then a no-break space and the dong sign.
DONG_SUFFIX = "\u00a0\u20ab"


def dong_text(x: Column) -> Column:
    """Whole units (halves up), digits grouped by three with '.', then U+00A0 and '₫', e.g. '1.235 ₫'."""
    whole = F.round(x.cast("decimal(20,2)"), 0)
    return F.concat(F.translate(F.format_number(whole, 0), ",", "."), F.lit(DONG_SUFFIX))

"""String predicates and formatting shared by the catalog and account operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as JavaScript's String.prototype.trim and the \s class define it.
JS_WHITESPACE = "\\t\\n\\u000B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF"


def js_trim(c: Column) -> Column:
    """Strip outer white space the way the store's sign-up form does."""
    return F.regexp_replace(c, f"^[{JS_WHITESPACE}]+|[{JS_WHITESPACE}]+$", "")


def is_blank(c: Column) -> Column:
    """True for null or for a value that is empty after trimming white space."""
    return c.isNull() | (js_trim(c) == "")


def is_empty(c: Column) -> Column:
    """True for null or the empty string; a string of blanks is not empty."""
    return c.isNull() | (c == "")


def contains_pattern(c: Column, q: str) -> Column:
    """Case-insensitive substring match where '%' and '_' in ``q`` are wildcards.

    Both sides are lower-cased per Unicode; accents are significant. Every other character of ``q``,
    the backslash included, stands for itself. A null ``c`` never matches.
    """
    escaped = q.replace("\\", "\\\\")
    pattern = F.lower(F.lit("%" + escaped + "%"))
    return F.coalesce(F.like(F.lower(c), pattern, F.lit("\\")), F.lit(False))


def name_key(c: Column) -> Column:
    """Sort key for names: lower-cased, compared by code point (Spark's binary string order)."""
    return F.lower(c)

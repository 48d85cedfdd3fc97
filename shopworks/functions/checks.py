"""Validation results: a map from field name to message, holding only the failed rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_map(rules: list[tuple[str, Column, str]]) -> Column:
    """``map<string,string>`` of ``field -> message`` for each rule whose condition is true."""
    if not rules:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for field, failed, message in rules:
        pairs += [F.lit(field), F.when(F.coalesce(failed, F.lit(False)), F.lit(message))]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def error_list(rules: list[tuple[Column, str]]) -> Column:
    """``array<string>`` of the messages of the failed rules, in rule order."""
    items = [F.when(F.coalesce(failed, F.lit(False)), F.lit(message)) for failed, message in rules]
    return F.filter(F.array(*items), lambda m: m.isNotNull())

"""A store whose tables are changed in place, range by range, instead of being written anew for each change set."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.operators import changes as M
from shopworks.plans.output import output_root, save
from shopworks.sources.ranges import RangedTable
from shopworks.sources.schemas import SCHEMAS
from shopworks.sources.tables import read_table


class Store:
    """Store tables under ``root``, each a ``RangedTable``.

    A job takes a change set, applies the same rules as the job of that name in ``shopworks.plans.changes``, and
    returns the stored table of rejected changes, or of outcomes for deletions. ``rewritten`` counts the ranges
    written again, by table. Change sets must not be read from the tables that they change.
    """

    def __init__(self, spark: SparkSession, root: str, rows_per_range: int = 1_000_000):
        self.spark, self.root, self.rows_per_range = spark, root.rstrip("/"), rows_per_range
        self.rewritten: dict[str, int] = {}

    def load(self, folder: str, *names: str) -> None:
        """Take over tables from plain Parquet files."""
        for name in names:
            self.table(name).create(read_table(self.spark, folder, name))

    def table(self, name: str) -> RangedTable:
        return RangedTable(self.spark, f"{self.root}/{name}.parquet", SCHEMAS[name], self.rows_per_range)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def append_products(self, submissions: DataFrame) -> DataFrame:
        """New products go behind the highest id, so only the last range is written again."""
        result = M.append_products(self.read("products"), self.read("categories"), submissions)
        report = self._saved(result.output, "appended")
        rejected = self._saved(result.rejected, "rejected")
        ranges = self.table("products").ranges(report)
        added = result.tables["products"].join(report.select("id"), "id", "left_semi")
        self._replace("products", ranges, self.table("products").read(ranges).unionByName(added))
        return rejected

    def update_products(self, changes: DataFrame) -> DataFrame:
        return self._change("products", changes, "product_id", lambda part: M.update_products(part, changes))

    def set_order_statuses(self, changes: DataFrame) -> DataFrame:
        return self._change("shop_orders", changes, "order_id", lambda part: M.set_order_statuses(part, changes))

    def set_account_statuses(self, changes: DataFrame) -> DataFrame:
        return self._change("accounts", changes, "user_id", lambda part: M.set_account_statuses(part, changes))

    def edit_reviews(self, changes: DataFrame) -> DataFrame:
        return self._change("reviews", changes, "review_id", lambda part: M.edit_reviews(part, changes))

    def set_primary_images(self, choices: DataFrame) -> DataFrame:
        """All images of the chosen products are looked at, and the chosen ones, which may be another product's."""
        images = self.read("product_images").select("id", "product_id")
        touched = images.join(choices.select("product_id"), "product_id", "left_semi").select("id")
        touched = touched.union(choices.select("image_id"))
        return self._change("product_images", touched, "id", lambda part: M.set_primary_images(part, choices))

    def delete_products(self, keys: DataFrame) -> DataFrame:
        names = ("products", "order_lines", "product_images", "product_faqs", "reviews")
        report = self._saved(M.delete_products(*map(self.read, names), keys).output, "deleted")
        gone = report.where("outcome = 'deleted'").select("product_id")
        self._remove(gone, {"product_images": "product_id", "product_faqs": "product_id", "reviews": "product_id", "products": "id"})
        return report

    def delete_accounts(self, keys: DataFrame) -> DataFrame:
        names = ("accounts", "shop_orders", "order_lines", "profiles", "addresses", "reviews")
        report = self._saved(M.delete_accounts(*map(self.read, names), keys).output, "deleted")
        gone = report.where("outcome = 'deleted'").select("user_id")
        self._remove(gone, {**{c: "user_id" for c in ("shop_orders", "profiles", "addresses", "reviews")}, "accounts": "id"})
        return report

    def _change(self, name: str, touched: DataFrame, column: str, apply: Callable[[DataFrame], M.ChangeResult]) -> DataFrame:
        """Replace the ranges that the ids in ``touched`` belong to by what ``apply`` makes of them."""
        table = self.table(name)
        ranges = table.ranges(touched, column)
        result = apply(table.read(ranges))
        rejected = self._saved(result.rejected, "rejected")
        self._replace(name, ranges, result.tables[name])
        return rejected

    def _remove(self, gone: DataFrame, columns: dict[str, str]) -> None:
        """Delete the rows that name a key of ``gone``. Parents come last, so a broken-off job leaves no orphans."""
        for name, column in columns.items():
            keys, table = gone.toDF(column), self.table(name)
            ranges = table.ranges(table.read().join(keys, column, "left_semi"))
            self._replace(name, ranges, table.read(ranges).join(keys, column, "left_anti"))

    def _replace(self, name: str, ranges: list[int], rows: DataFrame) -> None:
        self.table(name).replace(ranges, rows)
        self.rewritten[name] = self.rewritten.get(name, 0) + len(ranges)

    def _saved(self, rows: DataFrame, name: str) -> DataFrame:
        return save(self.spark, rows, output_root(self.spark, "upkeep", None), name)


def upkeep_report(store: Store, names: list[str]) -> DataFrame:
    """Rows, ranges and ranges written again since the store was opened, for each table."""
    parts = []
    for name in names:
        ranges = F.count_distinct(F.floor(F.col("id") / store.rows_per_range))
        parts.append(store.read(name).agg(F.count("*").alias("rows"), ranges.alias("ranges")).select(
            F.lit(name).alias("table_name"), "rows", "ranges", F.lit(store.rewritten.get(name, 0)).cast("long").alias("rewritten")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report

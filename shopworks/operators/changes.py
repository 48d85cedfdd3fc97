"""Table maintenance as change-set jobs.

Each job takes the current table(s) and a table of requested changes, and returns the new rows plus the
decision for every change. Plain Parquet tables have no UPDATE or MERGE, so every change is a join or an
aggregation over keys, and the new snapshot is written to a new location by the caller.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.functions.dates import ts_literal
from shopworks.functions.images import read_url
from shopworks.functions.joins import small_side
from shopworks.functions.shipping import by_value
from shopworks.functions.text import js_trim
from shopworks.operators.checkout import max_id
from shopworks.operators.customers import PROFILE_FIELDS, one_profile_per_account
from shopworks.operators.quality import ORDER_STATUSES, account_errors, normalized_email, validate_reviews
from shopworks.operators.sequence import bucketed_rank
from shopworks.session import shared_dir

by_value(__name__)


@dataclass
class ChangeResult:
    output: DataFrame               # the rows the job reports
    tables: dict[str, DataFrame]    # new snapshots, by table name
    rejected: DataFrame | None = None


def append_products(products: DataFrame, categories: DataFrame, submissions: DataFrame,
                    as_of="2025-07-01 00:00:00") -> ChangeResult:
    """Insert submitted products with table defaults and new ids; unknown categories are rejected.

    New ids follow the highest existing id in the order of the submissions' ``source_id``.
    """
    known = small_side(categories.select(F.col("id").alias("category_id")).distinct())
    accepted = submissions.join(known, "category_id", "left_semi")
    rejected = submissions.join(known, "category_id", "left_anti").select(
        "source_id", "name", "category_id", F.lit("unknown_category").alias("reason")
    )
    ranked = bucketed_rank(accepted, [], "source_id", out="_rank")
    new = ranked.select(
        (F.lit(max_id(products)) + F.col("_rank")).alias("id"),
        "source_id", "name", "description", "price", "discount_price",
        F.coalesce("stock", F.lit(0)).cast("int").alias("stock"), "category_id", "image_url",
        F.coalesce("gender", F.lit("unisex")).alias("gender"), F.lit(False).alias("is_featured"),
        ts_literal(as_of).alias("created_at"),
    )
    table = products.unionByName(new.drop("source_id"))
    out = new.select("id", "source_id", "name", "category_id", "gender", "is_featured", "created_at")
    return ChangeResult(out, {"products": table}, rejected)


def last_change(changes: DataFrame, key: str, seq: str, columns: list[str]) -> DataFrame:
    """The change with the highest ``seq`` per ``key``, as ``key`` plus ``columns`` (nulls included)."""
    return changes.groupBy(key).agg(F.max_by(F.struct(*columns), seq).alias("_c")).select(
        key, *[F.col(f"_c.{c}").alias(c) for c in columns]
    )


def update_products(products: DataFrame, changes: DataFrame) -> ChangeResult:
    """Overwrite ``price`` and ``discount_price`` by key with the last change per product."""
    cols = ["price", "discount_price"]
    latest = last_change(changes, "product_id", "seq", cols).withColumnRenamed("product_id", "id")
    known = products.select("id")
    not_found = changes.join(known.withColumnRenamed("id", "product_id"), "product_id", "left_anti").select(
        "seq", "product_id", F.lit("not_found").alias("reason")
    )
    joined = products.join(latest.select("id", *[F.col(c).alias(f"_new_{c}") for c in cols],
                                          F.lit(True).alias("_hit")), "id", "left")
    table = joined.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in products.columns
    ])
    return ChangeResult(table.select("id", "price", "discount_price"), {"products": table}, not_found)


def delete_products(products: DataFrame, order_lines: DataFrame, product_images: DataFrame,
                    product_faqs: DataFrame, reviews: DataFrame, keys: DataFrame) -> ChangeResult:
    """Delete requested products unless an order line names them; images, questions and reviews go too."""
    requested = keys.select(F.col("product_id")).distinct().join(
        products.select(F.col("id").alias("product_id")), "product_id", "left_semi"
    )
    sold = order_lines.select("product_id").distinct()
    shared_dir(products.sparkSession)
    # The decided keys feed every new table; checkpoint them so the decision runs once.
    decided = requested.join(sold.withColumn("_sold", F.lit(True)), "product_id", "left").checkpoint()
    blocked = decided.where(F.col("_sold").isNotNull()).select("product_id")
    deleted = decided.where(F.col("_sold").isNull()).select("product_id")
    children = None
    for df in (product_images, product_faqs, reviews):
        part = df.select("product_id").join(deleted, "product_id", "left_semi")
        children = part if children is None else children.unionByName(part)
    counts = children.groupBy("product_id").agg(F.count(F.lit(1)).alias("removed_children"))
    out = deleted.join(counts, "product_id", "left").select(
        "product_id", F.lit("deleted").alias("outcome"),
        F.coalesce("removed_children", F.lit(0)).cast("bigint").alias("removed_children"),
    ).unionByName(blocked.select("product_id", F.lit("blocked").alias("outcome"),
                                 F.lit(0).cast("bigint").alias("removed_children")))
    gone = deleted.withColumnRenamed("product_id", "id")
    tables = {
        "products": products.join(gone, "id", "left_anti"),
        "product_images": product_images.join(deleted, "product_id", "left_anti"),
        "product_faqs": product_faqs.join(deleted, "product_id", "left_anti"),
        "reviews": reviews.join(deleted, "product_id", "left_anti"),
    }
    return ChangeResult(out, tables)


def delete_accounts(accounts: DataFrame, shop_orders: DataFrame, order_lines: DataFrame, profiles: DataFrame,
                    addresses: DataFrame, reviews: DataFrame, keys: DataFrame) -> ChangeResult:
    """Delete requested accounts with their orders, profile, addresses and reviews, unless one of their
    orders has lines (order lines cannot be removed)."""
    requested = keys.select("user_id").distinct().join(
        accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi"
    )
    with_lines = shop_orders.select(F.col("id").alias("order_id"), "user_id").join(
        order_lines.select("order_id"), "order_id", "left_semi"
    ).select("user_id").distinct()
    shared_dir(accounts.sparkSession)
    decided = requested.join(with_lines.withColumn("_busy", F.lit(True)), "user_id", "left").checkpoint()
    blocked = decided.where(F.col("_busy").isNotNull()).select("user_id")
    deleted = decided.where(F.col("_busy").isNull()).select("user_id")
    removed = shop_orders.join(deleted, "user_id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders_removed")
    )
    out = deleted.join(removed, "user_id", "left").select(
        "user_id", F.lit("deleted").alias("outcome"),
        F.coalesce("orders_removed", F.lit(0)).cast("bigint").alias("orders_removed"),
    ).unionByName(blocked.select("user_id", F.lit("blocked").alias("outcome"),
                                 F.lit(0).cast("bigint").alias("orders_removed")))
    tables = {
        "accounts": accounts.join(deleted.withColumnRenamed("user_id", "id"), "id", "left_anti"),
        "shop_orders": shop_orders.join(deleted, "user_id", "left_anti"),
        "profiles": profiles.join(deleted, "user_id", "left_anti"),
        "addresses": addresses.join(deleted, "user_id", "left_anti"),
        "reviews": reviews.join(deleted, "user_id", "left_anti"),
    }
    return ChangeResult(out, tables)


def set_order_statuses(shop_orders: DataFrame, changes: DataFrame) -> ChangeResult:
    """Apply status changes; only the five statuses are valid; the valid change with the highest seq wins."""
    valid = changes.where(F.col("status").isin(*ORDER_STATUSES))
    rejected = changes.where(~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))).select(
        "seq", "order_id", "status", F.lit("invalid_status").alias("reason")
    )
    latest = last_change(valid, "order_id", "seq", ["status"]).select(
        F.col("order_id").alias("id"), F.col("status").alias("_new")
    )
    table = shop_orders.join(latest, "id", "left").withColumn(
        "status", F.coalesce(F.col("_new"), F.col("status"))
    ).select(*shop_orders.columns)
    return ChangeResult(table.select("id", "status"), {"shop_orders": table}, rejected)


ACCOUNT_STATUSES = ("active", "inactive", "banned")


def set_account_statuses(accounts: DataFrame, changes: DataFrame) -> ChangeResult:
    """Apply status changes (``seq``, ``user_id``, ``status``); the valid change with the highest seq wins,
    and accounts without one keep their status, null included."""
    known = F.coalesce(F.col("status").isin(*ACCOUNT_STATUSES), F.lit(False))
    rejected = changes.where(~known).select("seq", "user_id", "status", F.lit("invalid_status").alias("reason"))
    latest = changes.where(known).groupBy(F.col("user_id").alias("id")).agg(F.max_by("status", "seq").alias("_new"))
    table = accounts.join(latest, "id", "left").withColumn("status", F.coalesce("_new", "status")).select(*accounts.columns)
    return ChangeResult(table.select("id", "status"), {"accounts": table}, rejected)


KEEP_WHEN_EMPTY = ("address", "city", "state", "zip_code")


def upsert_profiles(profiles: DataFrame, accounts: DataFrame, forms: DataFrame,
                    as_of="2025-07-01 00:00:00") -> ChangeResult:
    """Apply profile forms in ``seq`` order: names are overwritten, address details keep their current
    value when the submitted one is null or empty, and the account e-mail is overwritten. Accounts
    without a profile get one; forms for unknown accounts are ignored. ``as_of`` becomes the update time of
    profiles with a form, and the creation time of new ones."""
    forms = forms.join(accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    agg = [F.max_by(F.struct("first_name", "last_name", "email"), "seq").alias("_last")]
    for c in KEEP_WHEN_EMPTY:
        filled = F.col(c).isNotNull() & (F.col(c) != "")
        agg.append(F.max_by(F.when(filled, F.col(c)), F.when(filled, F.col("seq"))).alias(f"_new_{c}"))
    latest = forms.groupBy("user_id").agg(*agg)
    current = one_profile_per_account(profiles)
    merged = current.join(latest, "user_id", "full")
    cols = [
        F.when(F.col("_last").isNotNull(), F.col("_last.first_name")).otherwise(F.col("first_name")).alias("first_name"),
        F.when(F.col("_last").isNotNull(), F.col("_last.last_name")).otherwise(F.col("last_name")).alias("last_name"),
    ] + [F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in KEEP_WHEN_EMPTY] + [F.col("phone")]
    new_profiles = merged.select("user_id", *cols, F.col("_last").isNotNull().alias("_changed"))
    emails = latest.select(F.col("user_id").alias("id"), F.col("_last.email").alias("_new_email"),
                           F.lit(True).alias("_hit"))
    new_accounts = accounts.join(emails, "id", "left").withColumn(
        "email", F.when(F.col("_hit"), F.col("_new_email")).otherwise(F.col("email"))
    ).select(*accounts.columns)
    out = new_profiles.join(new_accounts.select(F.col("id").alias("user_id"), "email"), "user_id").select(
        "user_id", *PROFILE_FIELDS, "email"
    )
    profile_table = _profiles_table(profiles, new_profiles, ts_literal(as_of))
    return ChangeResult(out, {"profiles": profile_table, "accounts": new_accounts})


def _profiles_table(old: DataFrame, new: DataFrame, now: Column) -> DataFrame:
    """Full profile rows: existing rows keep their id and creation time, inserted rows get new ones."""
    keep = old.groupBy("user_id").agg(F.min("id").alias("id"), F.min("created_at").alias("created_at"),
                                      F.max("updated_at").alias("updated_at"))
    rows = new.join(keep, "user_id", "left").withColumns({
        "created_at": F.coalesce("created_at", now),
        "updated_at": F.when(F.col("_changed") | F.col("updated_at").isNull(), now).otherwise(F.col("updated_at")),
    })
    fresh = bucketed_rank(rows.where(F.col("id").isNull()), [], "user_id", out="_rank")
    base = max_id(old)
    inserted = fresh.withColumn("id", F.lit(base) + F.col("_rank")).drop("_rank")
    both = rows.where(F.col("id").isNotNull()).unionByName(inserted)
    return both.select(*[F.col(c) for c in old.columns])


# Most sign-ups that one task settles in order; it remembers the names and e-mails of those it accepts.
SETTLED_AT_ONCE = 1 << 18


def _settle_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names, mails = set(), set()
    for batch in batches:
        won = []
        for name, mail in zip(batch["_uname"], batch["_mail"]):
            free = name not in names and mail not in mails
            if free:
                names.add(name)
                mails.add(mail)
            won.append(free)
        yield batch[won]


def first_come(candidates: DataFrame, at_once: int = SETTLED_AT_ONCE) -> DataFrame:
    """The candidates (``seq``, ``_uname``, ``_mail``) that share no name or e-mail with an earlier one of the result.

    Up to ``at_once`` candidates are settled by one task in ``seq`` order, however they hang together. Of more, those
    that come first for both their keys win at once, and all that share a key with them go. If that leaves over half,
    as long chains of shared keys do, the earliest ``at_once`` are settled in order too: nothing later can change
    them. So n candidates never take more than about n / ``at_once`` steps.
    """
    def settled(rows: DataFrame) -> DataFrame:
        return rows.repartition(1).sortWithinPartitions("seq").mapInPandas(_settle_in_order, rows.schema).checkpoint()

    def without(rows: DataFrame, winners: DataFrame) -> DataFrame:
        return rows.join(winners.select("_uname"), "_uname", "left_anti").join(
            winners.select("_mail"), "_mail", "left_anti").select("seq", "_uname", "_mail").checkpoint()

    shared_dir(candidates.sparkSession)
    candidates = candidates.select("seq", "_uname", "_mail").checkpoint()
    left, accepted = candidates.count(), []
    while left > at_once:
        first_name = candidates.groupBy("_uname").agg(F.min("seq").alias("seq"))
        first_mail = candidates.groupBy("_mail").agg(F.min("seq").alias("seq"))
        winners = candidates.join(first_name, ["_uname", "seq"], "left_semi").join(first_mail, ["_mail", "seq"], "left_semi")
        accepted.append(winners.select("seq", "_uname", "_mail").checkpoint())
        candidates = without(candidates, accepted[-1])
        before, left = left, candidates.count()
        if left > max(at_once, before // 2):
            accepted.append(settled(candidates.orderBy("seq").limit(at_once)))
            last = accepted[-1].agg(F.max("seq")).first()[0]
            candidates = without(candidates.where(F.col("seq") > last), accepted[-1])
            left = candidates.count()
    return reduce(DataFrame.unionByName, [*accepted, settled(candidates)])


def register_users(spark: SparkSession, accounts: DataFrame, signups: DataFrame,
                   as_of="2025-07-01 00:00:00") -> ChangeResult:
    """Register sign-ups in ``seq`` order: invalid, username_taken, email_taken or accepted.

    A sign-up is accepted when no existing account and no earlier accepted sign-up shares its username
    (ignoring case and outer blanks) or its normalised e-mail.
    """
    rows = signups.select(
        "seq", "username", "email",
        F.lower(js_trim(F.col("username"))).alias("_uname"), normalized_email(F.col("email")).alias("_mail"),
        (F.size(account_errors(F.col("username"), F.col("email"))) > 0).alias("_invalid"),
    )
    taken_names = accounts.select(F.lower(js_trim(F.col("username"))).alias("_uname")).distinct()
    taken_mails = accounts.select(normalized_email(F.col("email")).alias("_mail")).distinct()
    rows = rows.join(taken_names.withColumn("_name_exists", F.lit(True)), "_uname", "left").join(
        taken_mails.withColumn("_mail_exists", F.lit(True)), "_mail", "left"
    )
    shared_dir(spark)
    rows = rows.checkpoint()
    candidates = rows.where(~F.col("_invalid") & F.col("_name_exists").isNull() & F.col("_mail_exists").isNull())
    candidates = candidates.select("seq", "_uname", "_mail")
    accepted = first_come(candidates)
    first_accepted_name = accepted.groupBy("_uname").agg(F.min("seq").alias("_name_seq"))
    decided = rows.join(accepted.select("seq", F.lit(True).alias("_accepted")), "seq", "left").join(
        first_accepted_name, "_uname", "left"
    )
    outcome = (
        F.when(F.col("_invalid"), F.lit("invalid"))
        .when(F.col("_name_exists"), F.lit("username_taken"))
        .when(F.col("_accepted"), F.lit("accepted"))
        .when(F.col("_name_seq") < F.col("seq"), F.lit("username_taken"))
        .otherwise(F.lit("email_taken"))
    )
    decided = decided.withColumn("outcome", outcome)
    new = bucketed_rank(decided.where(F.col("outcome") == "accepted"), [], "seq", out="_rank")
    base = max_id(accounts)
    new_accounts = new.select(
        (F.lit(base) + F.col("_rank")).alias("id"), js_trim(F.col("username")).alias("username"),
        F.col("_mail").alias("email"), F.lit("user").alias("role"), F.lit("active").alias("status"),
        ts_literal(as_of).alias("created_at"),
    )
    return ChangeResult(
        decided.select("seq", "username", "outcome"),
        {"accounts": accounts.unionByName(new_accounts), "new_accounts": new_accounts},
    )


def empty_profiles(new_accounts: DataFrame, profiles: DataFrame, as_of="2025-07-01 00:00:00") -> DataFrame:
    """An empty profile for each new account."""
    ranked = bucketed_rank(new_accounts.select(F.col("id").alias("user_id")), [], "user_id", out="_rank")
    base = max_id(profiles)
    return ranked.select(
        (F.lit(base) + F.col("_rank")).alias("id"), "user_id",
        *[F.lit(None).cast("string").alias(c) for c in PROFILE_FIELDS],
        ts_literal(as_of).alias("created_at"), ts_literal(as_of).alias("updated_at"),
    ).select(*profiles.columns)


def submit_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews read as submissions in id order: invalid, duplicate (an earlier accepted one for the same
    account and product) or accepted. The first valid submission per pair wins (an aggregation)."""
    checked = reviews.select("id", "user_id", "product_id").join(validate_reviews(reviews).select("id", "valid"), "id")
    first = checked.where(F.col("valid")).groupBy("user_id", "product_id").agg(F.min("id").alias("_first"))
    joined = checked.join(first, ["user_id", "product_id"], "left")
    outcome = F.when(~F.col("valid"), F.lit("invalid")).when(F.col("id") == F.col("_first"), F.lit("accepted")).otherwise(
        F.lit("duplicate")
    )
    return joined.select("id", outcome.alias("outcome"))


def edit_reviews(reviews: DataFrame, changes: DataFrame) -> ChangeResult:
    """Apply review updates and deletions requested by their author; others are rejected as not_author.

    Changes apply in seq order, so a review is gone if any authorised deletion names it, and otherwise
    takes its last authorised update.
    """
    authors = reviews.select(F.col("id").alias("review_id"), F.col("user_id").alias("_author"))
    judged = changes.join(authors, "review_id", "left")
    allowed = judged.where(F.col("requester") == F.col("_author"))
    rejected = judged.where(~F.coalesce(F.col("requester") == F.col("_author"), F.lit(False))).select(
        "seq", "review_id", "requester", "action", F.lit("not_author").alias("reason")
    )
    deleted = allowed.where(F.col("action") == "delete").select(F.col("review_id").alias("id")).distinct()
    updates = last_change(allowed.where(F.col("action") == "update"), "review_id", "seq", ["rating", "comment"])
    updates = updates.select(F.col("review_id").alias("id"), F.col("rating").alias("_r"),
                             F.col("comment").alias("_c"), F.lit(True).alias("_hit"))
    kept = reviews.join(deleted, "id", "left_anti").join(updates, "id", "left")
    table = kept.withColumn("rating", F.when(F.col("_hit"), F.col("_r")).otherwise(F.col("rating"))).withColumn(
        "comment", F.when(F.col("_hit"), F.col("_c")).otherwise(F.col("comment"))
    ).select(*reviews.columns)
    return ChangeResult(table.select("id", "rating", "comment"), {"reviews": table}, rejected)


def set_primary_images(product_images: DataFrame, choices: DataFrame) -> ChangeResult:
    """Flag the chosen image primary and its product's other images not primary.

    A choice naming an image of another product is rejected and changes nothing.
    """
    owners = product_images.select(F.col("id").alias("image_id"), F.col("product_id").alias("_owner"))
    judged = choices.join(owners, "image_id", "left")
    ok = F.coalesce(F.col("_owner") == F.col("product_id"), F.lit(False))
    accepted = judged.where(ok).groupBy("product_id").agg(F.max("image_id").alias("_chosen"))
    rejected = judged.where(~ok).select("product_id", "image_id", F.lit("not_owner").alias("reason"))
    table = product_images.join(accepted, "product_id", "left").withColumn(
        "is_primary",
        F.when(F.col("_chosen").isNotNull(), F.col("id") == F.col("_chosen")).otherwise(F.col("is_primary")),
    ).select(*product_images.columns)
    return ChangeResult(table.select("id", "product_id", "is_primary"), {"product_images": table}, rejected)


def backfill_image_urls(products: DataFrame) -> ChangeResult:
    table = products.withColumn("image_url", read_url(F.col("image_url")))
    return ChangeResult(table.select("id", "image_url"), {"products": table})

"""Account views: profiles, saved addresses, identifier lookup and the admin account list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_FIELDS = ("first_name", "last_name", "address", "city", "state", "zip_code", "phone")


def one_profile_per_account(profiles: DataFrame) -> DataFrame:
    """Profiles keyed by ``user_id``; if an account has several, the lowest profile id is used."""
    best = profiles.groupBy("user_id").agg(F.min_by(F.struct(*PROFILE_FIELDS), "id").alias("p"))
    return best.select("user_id", *[F.col(f"p.{f}").alias(f) for f in PROFILE_FIELDS])


def user_profiles(accounts: DataFrame, profiles: DataFrame, how: str = "left") -> DataFrame:
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    users = accounts.select(F.col("id").alias("user_id"), "username", "email")
    return users.join(one_profile_per_account(profiles), "user_id", how).select(
        "user_id", "username", "email", *PROFILE_FIELDS
    )


def saved_addresses(addresses: DataFrame, profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    phones = one_profile_per_account(profiles).select("user_id", "phone")
    emails = accounts.select(F.col("id").alias("user_id"), F.col("email").alias("account_email"))
    joined = addresses.join(phones, "user_id", "left").join(emails, "user_id", "left")
    return joined.select(
        F.col("id").alias("address_id"), "user_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("fullName"),
        "address", "city", "state", F.col("zip_code").alias("zipCode"),
        F.coalesce("phone", F.lit("")).alias("phone"), F.coalesce("account_email", F.lit("")).alias("email"),
    )


def resolve_identifiers(identifiers: DataFrame, accounts: DataFrame, column: str = "identifier") -> DataFrame:
    """Match each identifier to the lowest account id whose e-mail or username equals it ignoring case.

    Both account keys are unpivoted into one ``(key, id)`` table so the match is an equi-join.
    """
    keys = accounts.select(
        F.explode(F.array(F.lower("email"), F.lower("username"))).alias("_key"), F.col("id")
    ).where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("id").alias("user_id"))
    ids = identifiers.select(F.col(column).alias("identifier")).where(F.col("identifier").isNotNull()).distinct()
    return ids.join(keys, F.lower(F.col("identifier")) == F.col("_key"), "left").select("identifier", "user_id")


def address_identifiers(addresses: DataFrame) -> DataFrame:
    """Login identifiers taken from the e-mails of saved addresses."""
    return addresses.select(F.col("email").alias("identifier"))


def user_list(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "id", "username", "email", F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("status", F.lit("active")).alias("status"), "created_at",
    ).orderBy(F.desc("created_at"), "id")


def reviews_enriched(reviews: DataFrame, accounts: DataFrame, products: DataFrame, product_id=None,
                     user_id=None) -> DataFrame:
    """Reviews whose account and product both exist, with username and product name, newest first."""
    rows = reviews
    if product_id is not None:
        rows = rows.where(F.col("product_id") == product_id)
    if user_id is not None:
        rows = rows.where(F.col("user_id") == user_id)
    users = accounts.select(F.col("id").alias("user_id"), "username")
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return rows.join(users, "user_id").join(names, "product_id").select(
        "id", "product_id", "product_name", "user_id", "username", "rating", "comment", "created_at"
    ).orderBy(F.desc("created_at"), "id")


def lookup(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns match a row of ``keys`` (the store's find-by-key family, run
    for a whole table of keys at once as a semi join)."""
    cols = [on] if isinstance(on, str) else list(on)
    return df.join(keys.select(*cols).distinct(), cols, "left_semi")

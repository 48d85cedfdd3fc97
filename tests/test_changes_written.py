"""The tables that change-set jobs write, on rows made up for these tests."""

from datetime import datetime

from shopworks.operators import carts, catalog, changes
from shopworks.sources.schemas import SCHEMAS

TS = datetime(2024, 5, 1)
NOW = datetime(2025, 7, 1)


def accounts(spark):
    return spark.createDataFrame([(i, f"user{i}", f"u{i}@x.org", "user", s, TS) for i, s in ((1, "active"), (2, None), (3, "banned"))], SCHEMAS["accounts"])


def test_profile_times(spark):
    old = spark.createDataFrame([(7, 1, "A", "B", "s", "c", "t", "1", None, TS, TS), (8, 3, "C", "D", "s", "c", "t", "1", None, TS, TS)], SCHEMAS["profiles"])
    forms = spark.createDataFrame([(1, 1, "X", "Y", "x@x.org", "", None, "t2", "9"), (2, 2, "N", "M", "n@x.org", "a", "b", "c", "d")],
                                  "seq long, user_id long, first_name string, last_name string, email string, address string, city string, state string, zip_code string")
    table = changes.upsert_profiles(old, accounts(spark), forms).tables["profiles"]
    rows = {r.user_id: (r.id, r.first_name, r.address, r.created_at, r.updated_at) for r in table.collect()}
    assert rows == {1: (7, "X", "s", TS, NOW), 2: (9, "N", "a", NOW, NOW), 3: (8, "C", "s", TS, TS)}


def test_names_with_outer_blanks_are_taken(spark):
    signups = spark.createDataFrame([(1, "annlee", "a@x.org"), (2, "annlee ", "b@x.org"), (3, " User1", "c@x.org"), (4, "bobby", "A@x.org")],
                                    "seq long, username string, email string")
    result = changes.register_users(spark, accounts(spark), signups)
    assert {r.seq: r.outcome for r in result.output.collect()} == {1: "accepted", 2: "username_taken", 3: "username_taken", 4: "email_taken"}


def test_account_statuses(spark):
    asked = spark.createDataFrame([(1, 1, "banned"), (2, 1, "inactive"), (3, 1, "Active"), (4, 3, None)], "seq long, user_id long, status string")
    result = changes.set_account_statuses(accounts(spark), asked)
    assert {r.id: r.status for r in result.output.collect()} == {1: "inactive", 2: None, 3: "banned"}
    assert sorted(r.seq for r in result.rejected.collect()) == [3, 4]


def test_merging_carts_keeps_all_units(spark):
    lines = "user_id long, product_id long, quantity int"
    merged = carts.merge_carts(spark.createDataFrame([(1, 5, 2), (1, 6, 1)], lines), spark.createDataFrame([(1, 5, 3), (1, 5, 4), (2, 5, 2_000_000_000), (2, 5, 2_000_000_000)], lines))
    assert {(r.user_id, r.product_id): r.quantity for r in merged.collect()} == {(1, 5): 9, (1, 6): 1, (2, 5): 4_000_000_000}


def test_newest_testimonials(spark):
    rows = [(i, f"n{i}", 5, "text", datetime(2025, 1, 1 + i // 2)) for i in range(9)]
    found = catalog.latest_feedback(spark.createDataFrame(rows, "id long, name string, rating int, content string, created_at timestamp_ntz")).collect()
    assert [r.id for r in found] == [8, 7, 6, 5, 4, 3]

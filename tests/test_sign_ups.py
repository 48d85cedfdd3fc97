"""Sign-ups that share names and e-mails in long chains, settled in bounded steps."""

import random

import pytest

from shopworks.operators import changes


def plain(rows):
    names, mails, won = set(), set(), set()
    for seq, name, mail in sorted(rows):
        if name not in names and mail not in mails:
            names.add(name)
            mails.add(mail)
            won.add(seq)
    return won


def settled(spark, rows, at_once):
    frame = spark.createDataFrame(rows, "seq long, _uname string, _mail string")
    return [r.seq for r in changes.first_come(frame, at_once).collect()]


@pytest.mark.parametrize("at_once", [10, 90, 1 << 18])
def test_any_bound_gives_the_same_sign_ups(spark, at_once):
    draw = random.Random(3)
    # Made-up names and e-mails; one e-mail is in a third of all rows.
    rows = [(seq, f"n{draw.randrange(60)}", "hot" if draw.random() < 0.33 else f"m{draw.randrange(60)}") for seq in range(200)]
    got = settled(spark, rows, at_once)
    assert len(got) == len(set(got)) and set(got) == plain(rows)


def test_a_long_chain_takes_few_jobs(spark):
    # Each sign-up shares its e-mail with the one before and its name with the one after.
    chain = [(i, f"n{i // 2}", f"m{(i + 1) // 2}") for i in range(10_000)]
    context = spark.sparkContext
    context.setJobGroup("chain", "a chain of sign-ups")
    got = settled(spark, chain, 4_000)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert set(got) == plain(chain)
    assert len(context.statusTracker().getJobIdsForGroup("chain")) < 100


def test_no_sign_ups(spark):
    assert settled(spark, [], 10) == []

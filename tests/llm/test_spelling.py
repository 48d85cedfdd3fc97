"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import numpy as np
import pytest

from shopworks.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(seed):
    """Families of similar made-up words, some of a few letters only, so that parts of them are frequent."""
    draw = random.Random(seed)
    words = {"a" * n for n in range(7, 40)} | {"ab" * 4 + "c" * n for n in range(9)} | {"größere", "grössere", "größeres", "x" * 400, "x" * 401}
    for _ in range(25):
        letters = draw.choice(["ab", "abcdefgh", "aeioußñlrst"])
        stem = "".join(draw.choices(letters, k=draw.randrange(7, 12)))
        words.add(stem)
        for _ in range(12):
            at, by = draw.randrange(len(stem) + 1), draw.choice(letters)
            words.add(draw.choice([stem[:at] + by + stem[at:], stem[:at] + by + stem[at + 1 :], stem[:at] + stem[at + 1 :], by + stem + by]))
    return {w: draw.choice([2, 3, 20, 30, 400, 5000]) for w in words if len(w) >= 7}


@pytest.mark.parametrize("index", [{}, {"frequent": 2, "shortest": 2}, {"frequent": 1}, {"frequent": 2, "most": 20}])
def test_variants_equal_a_comparison_of_all_pairs(spark, index):
    counts = made_up_words(len(index))
    rows = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3), **index).collect()
    assert Counter(r["word"] for r in rows) == Counter(counts.keys())
    forms = {}
    for r in rows:
        near = [w for w in counts if one_edit(w, r["word"])]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[r["word"]] = best if best and counts[best] >= 10 * r["n"] else None
        assert (r["n_near"], r["form"], r["form_n"]) == (len(near), forms[r["word"]], counts.get(forms[r["word"]])), r
    for r in rows:
        root = r["word"]
        while forms[root]:
            root = forms[root]
        assert r["root"] == root


def test_keys_name_stretches():
    rings = spelling.Rings(["abcabc", "xabc"])
    starts = {w + str(p): s for w, p, s in zip(np.array(["abcabc", "xabc"])[rings.word], rings.place, rings.start)}
    three = {k: rings.keys(np.array([s]), np.array([3]))[0] for k, s in starts.items()}
    assert three["abcabc0"] == three["abcabc3"] == three["xabc1"] != three["abcabc1"]
    assert rings.keys(np.array([0]), np.array([2]))[0] != three["abcabc0"]


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Wörtlich wörtlich WÖRTLICH short eight8letters", "wörtlich " * 3, "A" * 10_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    for held in (1, 1000):
        assert {r["word"]: r["n"] for r in spelling.count_words(docs, held=held).collect()} == {"wörtlich": 5, "wÖrtlich": 1, "letters": 1, "a" * 10_000: 1}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0

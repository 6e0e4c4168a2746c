"""Spelling variants against a comparison of all words with each other."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dichot.llm.spellings import letter_runs, pivots, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def compared(counts):
    """What the operator returns, from all pairs."""
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (best if best and counts[best] >= 2 * n else None, len(near))
    rows = {}
    for word, (form, n_near) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows[word] = (form, root, counts[word], n_near, counts[form] if form else None)
    return rows


def test_all_variants_are_found(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randint(4, 8))): rng.choice([1, 2, 3, 3, 4, 6, 6, 12, 24]) for _ in range(700)}
    words |= {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "ababab": 5, "bababa": 5}
    rows = [(w, "x", 0) for w, n in words.items() for _ in range(n)] + [(None, "x", 0)] * 9
    found = spelling_variants(spark.createDataFrame(rows, "word string, gram string, n int").repartition(3))
    counts = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == compared(counts)


@given(st.lists(st.integers(0, 5), min_size=3, max_size=12), st.lists(st.integers(1, 9), min_size=6, max_size=6))
def test_pivots_are_the_cheapest_disjoint_pair(grams, cost):
    costs = [cost[g] for g in grams]
    rare, (a, b) = pivots(grams, costs)
    assert len(rare) >= 3 and {a, b} <= set(rare) and b - a >= 2
    assert costs[a] + costs[b] == min(costs[x] + costs[y] for x in rare for y in rare if y - x >= 2)


def test_letter_runs_of_odd_texts(spark):
    rows = [(1, "Été ÉTÉ x2y Don't"), (1, "Été"), (2, None), (3, ""), (None, "ß÷漢b")]
    found = letter_runs(spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, word int"))
    assert sorted(map(tuple, found.where("doc_id is not null").collect())) == sorted(
        [(1, w) for w in ("Été", "ÉtÉ", "x", "y", "don", "t", "Été")]
    )
    assert [r["word"] for r in found.where("doc_id is null").collect()] == ["ß÷", "b"]


def test_empty_table_and_short_words(spark):
    nothing = spark.createDataFrame([], "word string")
    assert spelling_variants(nothing).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(nothing, min_length=3)

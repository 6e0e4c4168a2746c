"""Spelling variants of words, found by pivotal grams.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such an edit touches at
most one of two bigrams that do not overlap. So each word picks two disjoint rare bigrams, its pivots, and looks
each up among the rarest bigrams of all other words: near words share a pivot of the one whose rare bigrams end
first. The edit stands before that pivot or behind it, so the letters on the other side, and with them the pivot's place
from there, are the same. Only words that meet like this are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dichot.llm.storage import stored

#: Bigrams of a word that are indexed: among any three, two do not overlap.
INDEXED = 3
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of letters in ``docs`` (doc_id, text), with A-Z in lower case.

    A run is as long as it can be. Null and empty texts have none, repeated rows count again, and other columns
    are not used."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER)).otherwise(F.col("word")))


def pivots(grams: list[int], costs: list[int]) -> tuple[list[int], list[int]]:
    """Places of a word's rarest bigrams, and of the two disjoint ones among them that cost least together.

    ``grams`` has each bigram's rank, rarest first, and ``costs`` how common each is. A bigram as rare as the last
    of the rarest counts as one of them, wherever it stands."""
    last = sorted(grams)[INDEXED - 1]
    rare = [place for place, gram in enumerate(grams) if gram <= last]
    # The cheapest bigram, and the cheapest pair, that end before each place.
    one: list[tuple[int, int]] = []
    pair = None
    for place in rare:
        before = min((x for x in one if x[1] <= place - 2), default=None)
        if before and (pair is None or before[0] + costs[place] < pair[0]):
            pair = before[0] + costs[place], before[1], place
        one.append((costs[place], place))
    return rare, list(pair[1:])


def index_words(words: DataFrame, common: dict[str, int]) -> DataFrame:
    """The rarest bigrams of ``words`` (word, n), each with the letters before it (``<``) and with those behind (``>``).

    Returns word, n, size, last (the highest rank among them), gram, beside and pivot. ``common`` says how often each
    bigram is found."""
    ranks = {gram: rank for rank, gram in enumerate(sorted(common, key=lambda g: (common[g], g)))}
    costs = [common[gram] for gram in ranks]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                grams = [ranks[word[i : i + 2]] for i in range(len(word) - 1)]
                rare, chosen = pivots(grams, [costs[g] for g in grams])
                last = max(grams[i] for i in rare)
                found += [(word, n, len(word), last, grams[i], side, i in chosen) for i in rare for side in ("<" + word[:i], ">" + word[i + 2 :])]
            columns = list(zip(*found, strict=True)) or [()] * 7
            types = [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.bool_()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "n", "size", "last", "gram", "beside", "pivot"])

    return words.select("word", "n").mapInArrow(index, "word string, n bigint, size int, last int, gram int, beside string, pivot boolean")


def near_pairs(indexed: DataFrame) -> DataFrame:
    """Each pair of near words once from either side: word, n, other, other_n."""
    sizes = F.explode(F.array(*(F.col("size") + change for change in (-1, 0, 1))))
    probes = indexed.where("pivot").select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"), "gram", "beside", sizes.alias("size"))
    met = indexed.join(probes, ["gram", "beside", "size"]).where(
        (F.col("other_last") <= F.col("last")) & (F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    )
    sides = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return met.select(F.explode(sides).alias("x")).select("x.*").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where the forms of ``forms`` (word, form) lead. Each turn doubles the way gone."""
    ways = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not ways.where("moved").isEmpty():
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("top"))
        ways = stored(ways.join(further, "root", "left").select("word", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved")))
    return ways.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Group the spellings found in ``words`` (word, one row for each time it is found).

    Words of at least ``min_length`` letters, found at least ``min_count`` times, are returned with ``n``, how often;
    ``n_near``, how many of the others are near; ``form``, the most frequent near word if it is found at least twice as
    often, with its ``form_n``; and ``root``, where following the forms ends. Of near words equally frequent the first by code points
    is taken. A word without a form has null there and is its own root. Null words are passed over, and an empty
    table gives an empty one. ``min_length`` must be 4 or more, so that a word has three bigrams. Other columns are
    not used.
    """
    if min_length <= INDEXED:
        raise ValueError(f"min_length must be above {INDEXED}, not {min_length}")
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counted = stored(counted)
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))
    # One row for each two letters of the alphabet.
    common = {r["gram"]: r["count"] for r in counted.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()}
    near = near_pairs(stored(index_words(counted, common)))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    found = stored(near.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.when(-F.col("best.n") >= 2 * F.col("n"), F.struct(F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))).alias("form")
    ))
    roots = follow_forms(found.where("form is not null").select("word", "form.form"))
    joined = counted.join(found, "word", "left").join(roots, "word", "left")
    return joined.select("word", "form.form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form.form_n")

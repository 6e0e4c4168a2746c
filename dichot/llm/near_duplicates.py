"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. MinHash keeps the smallest value of that set under each of many
hash functions. Bands of five minima find candidates: two documents are looked at if they share a band. Of
each minimum the two lowest bits are kept and packed, and counting equal bits, corrected for those that are
equal by chance, estimates the similarity of a pair. Pairs that may reach the threshold are confirmed on
their full sets.

Documents with equal sets are one text from the start. Groups of near copies are joined a few members at a
time: in each round a document is compared with the most similar of its bands' pivots that it is not yet
connected with, so a group of n needs some n comparisons and not n². A last round compares whatever still
shares a band without being connected, so no link between two groups is missed. Most of its pairs lie just
below the threshold; a sketch of parities, which bounds how much two sets differ, rules them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dichot.llm.components import components
from dichot.llm.storage import stored
from dichot.llm.text import Words, mix, run_hashes, slices

#: At a similarity of 0.8 a pair misses all 40 bands once in 8 million times.
BANDS, ROWS = 40, 5
HASHES = BANDS * ROWS
#: Bytes kept of each shingle's hash in full sets.
SHINGLE_BYTES = 5
#: How far the estimate may lie below the threshold, four standard deviations.
SLACK = 0.14
#: Bits of a set's parity sketch.
PARITIES = 1024
#: Pivot rounds, and partners that a document tries in each.
ROUNDS, PARTNERS = 3, 2

_random = np.random.default_rng(11)
FACTORS = _random.integers(1 << 20, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
MASKS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text in a row, and their offsets.

    A text with fewer than ``size`` words has one shingle, all its words; one without words has none.
    """
    words = Words(texts, caseless=True)
    at, hashes = words.windows(size)
    bounds = np.searchsorted(at, words.first)
    short = (words.counts > 0) & (words.counts < size)
    whole = run_hashes(words.hashes, words.first[:-1], words.first[1:]) if short.any() else None
    sets = [whole[i : i + 1] if short[i] else np.unique(hashes[a:z]) for i, (a, z) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def minima(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest value of each set, none empty, under each hash function."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    found = np.empty((HASHES, len(bounds) - 1), np.uint32)
    for k in range(HASHES):
        found[k] = np.minimum.reduceat((low ^ MASKS[k]) * FACTORS[k], bounds[:-1])
    return found.T


def packed_bits(minima: np.ndarray) -> np.ndarray:
    """The two lowest bits of each minimum: four 64-bit words of first bits, then four of second bits."""
    planes = np.zeros((len(minima), 2, 256), np.uint8)
    planes[:, 0, :HASHES], planes[:, 1, :HASHES] = minima & 1, (minima >> 1) & 1
    return np.packbits(planes.reshape(len(minima), -1), axis=1).view(np.int64)


def parities(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, whether each of 1024 classes of hashes holds an odd number of its shingles, as bits."""
    odd = np.zeros((len(bounds) - 1, PARITIES), np.uint8)
    rows = np.repeat(np.arange(len(odd)), np.diff(bounds))
    np.add.at(odd.reshape(-1), rows * PARITIES + (hashes % np.uint64(PARITIES)).astype(np.int64), np.uint8(1))
    return np.packbits(odd & 1, axis=1).view(np.int64)


def reachable(left: Column, right: Column, total: Column, percent: int) -> Column:
    """Whether two sets with ``total`` shingles between them can reach the threshold, by their parities.

    A class with unequal parities holds a shingle that only one set has. So there are at least as many such
    shingles as unequal bits, and no pair that reaches the threshold is ruled out.
    """
    unequal = sum(F.bit_count(F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i)))) for i in range(PARITIES // 64))
    return (100 + percent) * unequal <= (100 - percent) * total


def estimate(left: Column, right: Column) -> Column:
    """The similarity of two documents by their packed bits; unrelated minima agree in a quarter of cases."""
    unequal = sum(
        F.bit_count(F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i))).bitwiseOR(F.get(left, F.lit(i + 4)).bitwiseXOR(F.get(right, F.lit(i + 4)))))
        for i in range(4)
    )
    return 1 - unequal / F.lit(HASHES * 0.75)


def comparable(left: str, right: str, percent: int) -> Column:
    """Whether sets of these sizes can overlap enough at all."""
    return 100 * F.least(left, right) >= percent * F.greatest(left, right)


def rows_of(matrix: np.ndarray) -> pa.Array:
    n, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(matrix.reshape(-1)))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """For each document its set's size, key, packed bits and bands; the last three are null for an empty set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1)
            for a, z in slices(texts):
                hashes, bounds = shingle_sets(texts[a:z], size)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                starts = np.append(bounds[:-1][full], len(hashes))
                least = minima(hashes, starts) if len(full) else np.zeros((0, HASHES), np.uint32)
                bands = mix(least.astype(np.uint64).reshape(-1, BANDS, ROWS) @ np.array([3, 5, 7, 11, 13], np.uint64) ** np.uint64(17) + np.arange(BANDS, dtype=np.uint64))
                # Two sums over the set stand for it: equal sets have equal sums.
                keys = np.stack([np.add.reduceat(mix(hashes + np.uint64(k)), starts[:-1]) if len(full) else np.zeros(0, np.uint64) for k in (1, 2)], 1)
                place = np.full(len(sizes), -1)
                place[full] = np.arange(len(full))
                take = pa.array(place, mask=place < 0)
                yield pa.record_batch(
                    [doc_ids[a:z], pa.array(sizes), *(rows_of(x).take(take) for x in (keys.view(np.int64), packed_bits(least), bands.view(np.int64)))],
                    ["doc_id", "n_shingles", "key", "bits", "bands"],
                )

    made = docs.select("doc_id", "text").mapInArrow(sketch, "doc_id bigint, n_shingles bigint, key array<bigint>, bits array<bigint>, bands array<bigint>")
    return made.select("doc_id", "n_shingles", F.get("key", F.lit(0)).alias("key1"), F.get("key", F.lit(1)).alias("key2"), "bits", "bands")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``shingles``, the packed hashes of the document's set, and its ``parities``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, z in slices(batch.column(1)):
                hashes, bounds = shingle_sets(batch.column(1)[a:z], size)
                data = hashes.view(np.uint8).reshape(-1, 8)[:, 8 - SHINGLE_BYTES :].tobytes()
                sets = [data[i * SHINGLE_BYTES : k * SHINGLE_BYTES] for i, k in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.record_batch([batch.column(0)[a:z], pa.array(sets, pa.binary()), rows_of(parities(hashes, bounds))], ["id", "shingles", "parities"])

    return docs.select("doc_id", "text").mapInArrow(pack, "id bigint, shingles binary, parities array<bigint>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets share at least ``percent`` hundredths of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype(f"V{SHINGLE_BYTES}")
        padded = np.zeros
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                sides = []
                for side in (left, right):
                    data = np.frombuffer(side.as_buffer(), np.uint8).reshape(-1, kind.itemsize)
                    wide = padded((len(data), 8), np.uint8)
                    wide[:, : kind.itemsize] = data
                    sides.append(wide.view(np.uint64).ravel())
                common = len(np.intersect1d(*sides, assume_unique=True))
                keep.append(100 * common >= percent * (len(sides[0]) + len(sides[1]) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(confirm, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose word shingles overlap by ``percent`` or more.

    Returns for each row doc_id, ``n_shingles``, ``component_id`` (the smallest doc_id that links lead to, its
    own included) and ``kept`` (whether that is its own). Shingles are ``size`` words with A-Z in lower case. A
    text with fewer words is one shingle; null texts and those without words are linked with nothing. A row
    without a doc_id is linked with nothing either: its component is null and it is kept. Rows that repeat a
    doc_id and its text are kept alike. Other columns are not used.
    """
    own = stored(sketches(docs, size))
    # One row for each distinct set.
    distinct = stored(own.where("key1 is not null and doc_id is not null").groupBy("key1", "key2").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits"), F.first("bands").alias("bands")
    ))
    banded = distinct.select(F.explode("bands").alias("band"), "id")
    shared = banded.groupBy("band").agg(F.count("*").alias("times")).where("times > 1").select("band")
    members = stored(banded.join(shared, "band").join(distinct.select("id", "n", "bits"), "id"))
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(full_sets(docs.select("doc_id", "text").join(wanted, "doc_id"), size).dropDuplicates(["id"]))

    links, labels = None, None
    for turn in range(ROUNDS + 1):
        grouped = members.withColumn("label", F.col("id")) if labels is None else members.join(labels, "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")
        if turn < ROUNDS:
            pivot = F.min_by(F.struct("id", "n", "bits", "label"), F.xxhash64("id", F.lit(turn)) if turn else F.col("id"))
            pivots = grouped.groupBy("band").agg(pivot.alias("pivot"))
            near = grouped.join(pivots, "band").where((F.col("label") != F.col("pivot.label")) & comparable("n", "pivot.n", percent)).select(
                F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b"), "id", estimate(F.col("bits"), F.col("pivot.bits")).alias("near")
            ).where(F.col("near") >= percent / 100 - SLACK)
            # The most similar partners of each document; the others' turn comes later.
            best = near.groupBy("id").agg(F.slice(F.sort_array(F.collect_set(F.struct("near", "a", "b")), asc=False), 1, PARTNERS).alias("best"))
            pairs = best.select(F.explode("best").alias("x")).select("x.a", "x.b").distinct()
        else:
            mixed = grouped.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("band", "low")
            every = grouped.join(mixed, "band").join(distinct.select("id", "bands"), "id").join(sets.select("id", "parities"), "id")
            # The label of a large group is mostly the lowest of its band, so its members are not compared with each other.
            left = every.where("label != low")
            right = every.select("band", *(F.col(c).alias(f"its_{c}") for c in ("id", "n", "bits", "bands", "parities", "label")))
            # A pair is looked at in the lowest band that it shares.
            pairs = left.join(right, "band").where(
                (F.col("label") > F.col("its_label")) & comparable("n", "its_n", percent)
                & (estimate(F.col("bits"), F.col("its_bits")) >= percent / 100 - SLACK)
                & reachable(F.col("parities"), F.col("its_parities"), F.col("n") + F.col("its_n"), percent)
                & (F.col("band") == F.array_min(F.array_intersect("bands", "its_bands")))
            ).select(F.col("id").alias("a"), F.col("its_id").alias("b"))
        new = stored(confirmed(pairs, sets, percent))
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            labels = components(links)

    groups = own.where("key1 is not null and doc_id is not null").groupBy("key1", "key2").agg(F.min("doc_id").alias("id"))
    if labels is not None:
        groups = groups.join(labels, "id", "left").withColumn("id", F.coalesce("component", "id")).drop("component")
    named = own.drop("bits", "bands").join(groups, ["key1", "key2"], "left")
    component = F.when(F.col("key1").isNull() | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))

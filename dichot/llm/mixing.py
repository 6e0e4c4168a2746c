"""Mixing sources of documents to target weights.

The mix is dealt in blocks of equally many words. Sainte-Laguë's rule says whose block comes next: the source with
the highest quotient of its target and 2n + 1, where n is the number of blocks it has. Cut into shards of equally
many blocks, this order gives every source a whole number of blocks in each shard, close to its share.

A source's documents lie end to end in an order drawn by the seed, and its blocks are cut from there, going round
again when the end is reached. So no document is taken once more than another of its source by more than one time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dichot.llm.storage import stored
from dichot.llm.text import IS_WORD, slices, text_bytes

#: Words in a block, and blocks in a shard.
BLOCK, SHARD = 32, 1 << 22
#: Parts that each source is ordered in, so that no task orders a whole source.
PARTS_BITS = 12


def word_counts(column: pa.Array) -> np.ndarray:
    """The number of words of each text; null has none."""
    data, offsets = text_bytes(column)
    inside = IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    return np.diff(np.searchsorted(np.flatnonzero(begins), offsets))


def target_words(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """``total`` words shared by weight, where no source gets more than ``most`` times its size.

    What is above goes to the others by weight, until none is above."""
    targets, limits = np.zeros(len(sizes)), most * sizes
    open_ = (weights > 0) & (sizes > 0)
    while open_.any():
        shares = (total - targets[~open_].sum()) * weights / weights[open_].sum()
        above = open_ & (shares > limits)
        if not above.any():
            targets[open_] = shares[open_]
            break
        targets[above] = limits[above]
        open_ &= ~above
    return targets


@dataclass
class Apportionment:
    """Blocks dealt by highest quotient: ``quotas`` for each source, at most ``limits``."""

    targets: np.ndarray
    limits: np.ndarray
    quotas: np.ndarray

    def before(self, source: int, block: np.ndarray) -> np.ndarray:
        """How many blocks are dealt before a source's blocks with these numbers; equal quotients go by source."""
        steps = np.multiply.outer((2.0 * block + 1) / self.targets[source], self.targets)
        ahead = np.where(np.arange(len(self.targets)) < source, np.floor((steps + 1) / 2), np.ceil((steps - 1) / 2))
        ahead[..., source] = block
        return np.minimum(np.maximum(ahead, 0), self.quotas).sum(axis=-1).astype(np.int64)


def apportion(targets: np.ndarray, limits: np.ndarray, blocks: int) -> Apportionment:
    """Deal ``blocks`` blocks to sources by Sainte-Laguë's rule, as far as ``limits`` allow."""

    def dealt(divisor: float) -> np.ndarray:
        return np.minimum(limits, np.floor(targets * divisor + 0.5)).astype(np.int64)

    blocks = min(blocks, int(limits[targets > 0].sum()))
    low, high = 0.0, 1.0
    while dealt(high).sum() < blocks:
        high *= 2
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (low, middle) if dealt(middle).sum() >= blocks else (middle, high)
    quotas, more = dealt(low), dealt(high)
    for source in np.flatnonzero(more > quotas):  # equal quotients
        quotas[source] += min(more[source] - quotas[source], blocks - quotas.sum())
    return Apportionment(targets, limits, quotas)


def spans(deal: Apportionment, source: int, start: int, size: int, length: int, block: int, shard: int) -> list[dict]:
    """The parts of a document that the mix takes. It has the words from ``start`` on of its source's ``length``."""
    found, end = [], int(deal.quotas[source]) * block
    while start < end and size:
        first, stop = start, min(start + size, end)
        while first < stop:
            number, last = (int(x) // shard for x in deal.before(source, np.array([first // block, (stop - 1) // block])))
            cut = stop
            if number != last:  # find the source's first block in the next shard
                low, high = first // block, (stop - 1) // block
                while high - low > 1:
                    middle = (low + high) // 2
                    low, high = (middle, high) if int(deal.before(source, np.array([middle]))[0]) // shard == number else (low, middle)
                cut = high * block
            found.append({"shard": number, "first": first - start, "words": cut - first})
            first = cut
        start += length
    return found


def mix(docs: DataFrame, weights: dict[str | None, float], share: float = 1.5, most: float = 2.0, seed: int = 7, block: int = BLOCK, shard: int = SHARD) -> DataFrame:
    """Mix ``docs`` (doc_id, text, source) so that sources have words by ``weights``, one for each source.

    The mix has ``share`` times the words of all documents, and no document more than ``most`` times its own. Returns for each row doc_id, source, ``size`` (its words), ``source_size``, ``target`` (the words wanted
    from its source) and ``spans``, the parts taken: shard, first word and number of words. Null texts are empty.
    A null source is one like the others; sources without a weight are left out of the mix. The order depends on
    the seed, doc_id and text alone, so a rerun gives the same mix. Repeated rows each have their own place. An
    empty table gives an empty one. Other columns are not used.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, z in slices(batch.column(3), 8 << 20):
                yield pa.record_batch([*(batch.column(i)[a:z] for i in range(3)), pa.array(word_counts(batch.column(3)[a:z]), pa.int64())], ["doc_id", "source", "place", "size"])

    rows = docs.select("doc_id", "source", F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"), "text")
    sized = stored(rows.mapInArrow(measure, "doc_id bigint, source string, place bigint, size bigint")).withColumn("part", F.shiftright("place", 64 - PARTS_BITS))
    parts = stored(sized.groupBy("source", "part").agg(F.sum("size").alias("words")))
    # One row for each source that has a weight.
    found = {r["source"]: r["words"] for r in parts.where(_listed(weights)).groupBy("source").agg(F.sum("words").alias("words")).collect()}
    sources = sorted(found, key=lambda s: (s is None, s))
    sizes = np.array([found[s] for s in sources], np.int64)
    total = share * (parts.agg(F.sum("words")).first()[0] or 0)
    targets = target_words(sizes, np.array([float(weights[s]) for s in sources]), total, most)
    deal = apportion(targets, np.floor(most * sizes / block), round(targets.sum() / block))
    numbers = {s: i for i, s in enumerate(sources)}

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_sizes, wanted, taken = [], [], []
            for source, size, start in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                i = numbers.get(source)
                source_sizes.append(None if i is None else int(sizes[i]))
                wanted.append(0.0 if i is None else float(targets[i]))
                taken.append([] if i is None else spans(deal, i, start, size, int(sizes[i]), block, shard))
            kind = pa.list_(pa.struct([("shard", pa.int64()), ("first", pa.int64()), ("words", pa.int64())]))
            yield pa.record_batch([*batch.columns[:3], pa.array(source_sizes, pa.int64()), pa.array(wanted, pa.float64()), pa.array(taken, kind)], ["doc_id", "source", "size", "source_size", "target", "spans"])

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select(F.col("source").alias("its_source"), F.col("part").alias("its_part"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("source", "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(begins, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("part") == F.col("its_part")))
    schema = "doc_id bigint, source string, size bigint, source_size bigint, target double, spans array<struct<shard:bigint,first:bigint,words:bigint>>"
    return placed.select("doc_id", "source", "size", (F.col("start") + F.col("begin")).alias("start")).mapInArrow(take, schema)


def _listed(weights: dict[str | None, float]):
    named = F.col("source").isin([s for s in weights if s is not None])
    return F.coalesce(named, F.lit(None in weights))

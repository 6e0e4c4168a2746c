"""Removing word sequences that occur more than once in a corpus, by fixed-block anchors.

Any repeat of ``length`` words holds a whole block of about half as many, wherever blocks begin. So an index
takes the blocks that lie side by side in each text, and every window of that size in every text probes it. A
window that meets a block from elsewhere is an anchor. Around anchors the repeats are extended: all windows of
``length`` words that hold an anchor are compared by a 64-bit hash, and those found again are repeats.
Overlapping ones join to maximal repeats.

Windows travel as packed numbers, some six bytes each, to the task that owns their range of hashes. It reads
them as a stream and keeps one entry for each distinct value, however often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from dichot.llm.storage import stored
from dichot.llm.text import Words, slices

#: Text bytes whose windows travel together.
SLICE_BYTES = 4 << 20

ENTRIES = "bucket int, probe boolean, width int, values binary, places binary, rows binary"
TOLD = "part int, width int, rows binary, values binary"
FOUND = "row bigint, values binary"


def entries(rows: np.ndarray, place: np.ndarray, hashes: np.ndarray, buckets: int, probe: bool, width: int) -> Iterator[tuple]:
    """Rows of ENTRIES for windows of the documents ``rows[place]``.

    Of a value that a document has several times, two entries go. The bucket comes from the upper half of the
    hash, and ``width`` bytes of the hash stand for it there.
    """
    order = np.lexsort((place, hashes))
    hashes, place = hashes[order], place[order]
    again = np.zeros(len(hashes), bool)
    again[2:] = (hashes[2:] == hashes[:-2]) & (place[2:] == place[:-2])
    hashes, place = hashes[~again], place[~again]
    # Hashes are sorted, so each bucket is one run.
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    bounds = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    for b in np.flatnonzero(np.diff(bounds)):
        a, z = bounds[b], bounds[b + 1]
        values = hashes[a:z].astype(np.uint32) if width == 4 else hashes[a:z]
        if probe:
            own, at = np.unique(place[a:z], return_inverse=True)
            yield int(b), True, width, values.tobytes(), at.astype(np.uint32 if len(own) > 65_536 else np.uint16).tobytes(), rows[own].tobytes()
        else:
            yield int(b), False, width, values.tobytes(), b"", b""


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.record_batch([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows, strict=True), fields, strict=True)], [n for n, _ in fields])


class Bucket:
    """The distinct values of one range of hashes, and for each the first document it was met in."""

    def __init__(self, values: np.ndarray, fixed: bool):
        self.fixed = fixed
        self.values, self.first, self.met = values, np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        self.repeated = np.zeros(len(values), bool)

    def meet(self, values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take in sorted ``values`` of documents ``rows``; returns all (value, document) now known as repeats."""
        if not self.fixed:
            new = np.setdiff1d(values, self.values)
            at = np.searchsorted(self.values, new)
            self.values, self.first = np.insert(self.values, at, new), np.insert(self.first, at, 0)
            self.met, self.repeated = np.insert(self.met, at, False), np.insert(self.repeated, at, False)
        if not len(self.values):
            return values[:0], rows[:0]
        at = np.minimum(np.searchsorted(self.values, values), len(self.values) - 1)
        known = self.values[at] == values
        at, values, rows = at[known], values[known], rows[known]
        begins = np.ones(len(at), bool)
        begins[1:] = at[1:] != at[:-1]
        alone = begins & np.append(begins[1:], True)
        repeated = self.met[at] | ~alone
        late = at[begins & self.met[at] & ~self.repeated[at]]
        out = np.concatenate([values[repeated], self.values[late]]), np.concatenate([rows[repeated], self.first[late]])
        fresh = begins & ~self.met[at]
        self.first[at[fresh]] = rows[fresh]
        # A value whose first document has been told needs no second telling.
        self.repeated[at[repeated]] = True
        self.met[at] = True
        return out


#: Entries that a bucket takes in at once.
TOGETHER = 1 << 20


def repeated(sent: DataFrame, indexed: bool) -> DataFrame:
    """FOUND for each document: its values that occur at least twice and, if ``indexed``, are in the index."""
    parts = int(sent.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def told(values: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Repeats on their way to the part of the documents that they belong to."""
        part = rows.view(np.uint64) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        full = [(k, order[a:z]) for k, (a, z) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if z > a]
        if full:
            yield batch_of([(k, values.dtype.itemsize, rows[own].tobytes(), values[own].tobytes()) for k, own in full], TOLD)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, blocks, bucket, waiting, size = None, [], None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                kind = np.uint32 if row["width"] == 4 else np.uint64
                values = np.frombuffer(row["values"], kind)
                if waiting and (row["bucket"] != number or size >= TOGETHER):
                    yield from told(*bucket.meet(*by_value(waiting)))
                    waiting, size = [], 0
                if row["bucket"] != number:
                    number, blocks, bucket = row["bucket"], [], None
                if not row["probe"]:
                    blocks.append(np.unique(values))
                    continue
                if bucket is None:
                    bucket = Bucket(np.unique(np.concatenate([np.zeros(0, kind), *blocks])), indexed)
                rows = np.frombuffer(row["rows"], np.int64)
                places = np.frombuffer(row["places"], np.uint32 if len(rows) > 65_536 else np.uint16)
                waiting.append((values, rows[places]))
                size += len(values)
        if waiting:
            yield from told(*bucket.meet(*by_value(waiting)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each document of this part."""
        rows, values = [np.zeros(0, np.int64)], []
        for batch in batches:
            for row in batch.to_pylist():
                rows.append(np.frombuffer(row["rows"], np.int64))
                values.append(np.frombuffer(row["values"], np.uint32 if row["width"] == 4 else np.uint64))
        if values:
            rows, values = np.concatenate(rows), np.concatenate(values)
            order = np.argsort(rows, kind="stable")
            rows, values = rows[order], values[order]
            bounds = np.append(np.flatnonzero(np.append(True, rows[1:] != rows[:-1])), len(rows))
            for k in range(0, len(bounds) - 1, 1_000):
                own = bounds[k : k + 1_001]
                yield batch_of([(int(rows[a]), values[a:z].tobytes()) for a, z in zip(own[:-1], own[1:], strict=True)], FOUND)

    found = sent.repartition(parts, "bucket").sortWithinPartitions("bucket", "probe").mapInArrow(probe, TOLD)
    return found.repartition(parts, "part").mapInArrow(gather, FOUND)


def by_value(entries: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    values, rows = (np.concatenate(x) for x in zip(*entries, strict=True))
    order = np.argsort(values, kind="stable")
    return values[order], rows[order]


def joined(values: pa.Scalar, kind: type) -> np.ndarray:
    return np.unique(np.frombuffer(values.as_buffer(), kind))


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """``docs`` (doc_id, text and any others) with ``text`` rid of every run of ``length`` words found elsewhere.

    Elsewhere is any other place, in the same text too, and all places of a repeat lose it. Words are runs
    without ASCII white space and are compared as they are. Removed words go with the white space behind them.
    ``n_words`` (before) and ``n_removed`` are added, or replaced where ``docs`` has them. Null texts stay null
    and have no words; rows that are repeated whole are repeats of each other.
    """
    block = (length + 1) // 2
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop("n_words", "n_removed")
    schema, text_at = docs.schema, docs.columns.index("text")
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"))

    def sender(texts: Callable, windows: Callable) -> Callable:
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = texts(batch)
                for a, z in slices(column, SLICE_BYTES):
                    rows = batch.column(0)[a:z].to_numpy(zero_copy_only=False)
                    words = Words(column[a:z])
                    for made in windows(words, rows, batch.slice(a, z - a)):
                        yield batch_of([made], ENTRIES)
        return send

    def place_of(words: Words, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(words.first, at, side="right") - 1

    def blocks_and_windows(words: Words, rows: np.ndarray, _: pa.RecordBatch) -> Iterator[tuple]:
        at, hashes = words.windows(block)
        place = place_of(words, at)
        aligned = (at - words.first[place]) % block == 0
        yield from entries(rows, np.zeros(int(aligned.sum()), np.int64), hashes[aligned], parts, False, 4)
        yield from entries(rows, place, hashes, parts, True, 4)

    def around_anchors(words: Words, rows: np.ndarray, batch: pa.RecordBatch) -> Iterator[tuple]:
        at, hashes = words.windows(block)
        bounds = np.searchsorted(at, words.first)
        anchors = np.zeros(len(words.starts) + 1, np.int64)
        for i, values in enumerate(batch.column(2)):
            own = slice(bounds[i], bounds[i + 1])
            anchors[1:][at[own]] = np.isin(hashes[own].astype(np.uint32), joined(values, np.uint32))
        before = np.cumsum(anchors)
        at, hashes = words.windows(length)
        near = before[at + length - block + 1] > before[at]
        yield from entries(rows, place_of(words, at[near]), hashes[near], parts, True, 8)

    texts = keyed.select("row", "doc.text")
    anchors = stored(repeated(texts.mapInArrow(sender(lambda b: b.column(1), blocks_and_windows), ENTRIES), True))
    # Both joins below take whole documents, so that they read one and the same exchange.
    placed = keyed.repartition(parts, "row")
    near = placed.join(anchors, "row").select("row", "doc", "values")
    found = repeated(near.mapInArrow(sender(lambda b: b.column(1).field("text"), around_anchors), ENTRIES), False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text_at)
            for a, z in slices(column, SLICE_BYTES):
                part = batch.slice(a, z - a)
                words = Words(column[a:z])
                at, hashes = words.windows(length)
                bounds = np.searchsorted(at, words.first)
                change = np.zeros(len(words.starts) + 1, np.int64)
                for i, values in enumerate(part.column(part.num_columns - 1)):
                    if values.is_valid:
                        own = slice(bounds[i], bounds[i + 1])
                        hit = at[own][np.isin(hashes[own], joined(values, np.uint64))]
                        change[hit] += 1
                        change[hit + length] -= 1
                gone = np.cumsum(change)[:-1] > 0
                removed = np.add.reduceat(np.append(gone, False), words.first[:-1]) * (words.counts > 0) if len(part) else []
                made = part.column(text_at).to_pylist()
                for i in np.flatnonzero(removed):
                    made[i] = without(words, i, gone)
                columns = [*part.columns[:-1], pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64())]
                columns[text_at] = pa.array(made, pa.string())
                yield pa.record_batch(columns, [*schema.names, "n_words", "n_removed"])

    out = StructType([*schema.fields]).add("n_words", LongType()).add("n_removed", LongType())
    return placed.join(found, "row", "left").select("doc.*", F.col("values").alias("repeats")).mapInArrow(cut, out)


def without(words: Words, i: int, gone: np.ndarray) -> str:
    """Text ``i`` without its words in ``gone``, each up to the word behind it."""
    first, last = words.first[i], words.first[i + 1]
    edges = np.append(words.starts[first:last], words.offsets[i + 1])
    keep = np.repeat(np.append(True, ~gone[first:last]), np.diff(np.append(words.offsets[i], edges)))
    return words.data[words.offsets[i] : words.offsets[i + 1]][keep].tobytes().decode()

"""Quartile digests: short fingerprints of texts whose distance grows with the edits between them.

A text's bytes give triplets from a window that slides over them. Each triplet is hashed to one of 1,024
buckets, and each bucket's count is encoded by the quartile of the text's own counts that it falls in. The
digest is 512 hexadecimal digits for the buckets and two for the logarithm of the length. Equal texts have
equal digests; an edit moves only the buckets of the triplets that it touches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dichot.llm.storage import stored
from dichot.llm.text import BYTE_VALUES, SLICE_BYTES, slices, text_bytes

BUCKETS = 1024
#: Distances of the second and third byte of a triplet from its first.
TRIPLETS = ((1, 2),)
#: Mean difference between the quartiles of two unrelated buckets.
UNRELATED = 1.25


def digests(texts: pa.Array) -> np.ndarray:
    """The quartile (0 to 3) of each bucket and, last, the length code of each text."""
    data, offsets = text_bytes(texts)
    doc = np.repeat(np.arange(len(texts), dtype=np.int64) * BUCKETS, np.diff(offsets))
    values = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)[data]
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    for second, third in TRIPLETS:
        n = max(len(data) - third, 0)
        hashed = values[:n] * np.uint32(0x9E3779B1) + values[second : second + n]
        hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA77) + values[third:]
        bucket = ((hashed ^ (hashed >> np.uint32(13))) * np.uint32(0xC2B2AE3D)) >> np.uint32(33 - BUCKETS.bit_length())
        inside = doc[:n] == doc[third:]
        counts += np.bincount((doc[:n] + bucket)[inside], minlength=len(counts))
    counts = counts.reshape(-1, BUCKETS)
    quartiles = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    length = np.minimum(np.log2(np.diff(offsets) + 1) * 8, 255).astype(np.int64)
    return np.hstack([codes, length[:, None]]).astype(np.int16)


def as_text(codes: np.ndarray) -> list[str]:
    pairs = codes[:, :-1].reshape(len(codes), -1, 4) @ np.array([64, 16, 4, 1], np.int16)
    return [row.tobytes().hex() for row in np.hstack([pairs, codes[:, -1:]]).astype(np.uint8)]


def from_text(fingerprints: list[str]) -> np.ndarray:
    """The codes that :func:`as_text` wrote."""
    packed = np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(len(fingerprints), -1)
    codes = (packed[:, :-1, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3
    return np.hstack([codes.reshape(len(packed), -1), packed[:, -1:]]).astype(np.int16)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Score of two digests, from 1 for equal ones down to 0 for texts with nothing in common.

    Each bucket adds the difference of its quartiles, and the lengths add up to a tenth of the bound.
    """
    buckets = np.abs(left[:, :-1] - right[:, :-1]).sum(axis=1) / (UNRELATED * BUCKETS)
    lengths = np.minimum(np.abs(left[:, -1] - right[:, -1]) / 80, 0.1)
    return 1 - np.minimum(buckets + lengths, 1)


def with_successor_tail(text: str, successor: str) -> str:
    """``text`` with its last quarter replaced by as many leading characters of ``successor``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + successor[:quarter]


COMPARED = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
#: Of a partition whose last document still waits for its successor.
EDGE = "part int, first_text string, last_id bigint, last_text string"


def compared(doc_ids: list, texts: list[str]) -> list[pa.Array]:
    """The columns of COMPARED for all but the last text, each against the text behind it."""
    edited = [with_successor_tail(a, b) for a, b in zip(texts, texts[1:], strict=False)]
    own, new = (digests(pa.array(x, pa.large_string())) for x in (texts, edited))
    return [
        pa.array(doc_ids, pa.int64()),
        pa.array(map(len, texts[:-1]), pa.int64()),
        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
        pa.array(as_text(own[:-1]), pa.string()),
        pa.array(as_text(new), pa.string()),
        pa.array(likeness(own[:-1], new)),
        pa.array(likeness(own[:-1], own[1:])),
    ]


def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next; the last row leaves as an edge, for it needs the next partition."""
    names = [x.split()[0] for x in f"{COMPARED}, {EDGE}".split(", ")]
    first = last_id = last = None
    for batch in batches:
        doc_ids, texts = batch.column(0), batch.column(1)
        for a, z in slices(texts, SLICE_BYTES // 2):
            ids, own = doc_ids[a:z].to_pylist(), texts[a:z].fill_null("").to_pylist()
            if first is None:
                first = own[0]
            else:
                ids, own = [last_id, *ids], [last, *own]
            last_id, last = ids[-1], own[-1]
            if len(own) > 1:
                made = compared(ids[:-1], own)
                empty = [pa.nulls(len(own) - 1, t) for t in (pa.int32(), pa.string(), pa.int64(), pa.string())]
                yield pa.record_batch([*made, *empty], names)
    if first is not None:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        edge = [pa.array([x], t) for x, t in ((TaskContext.get().partitionId(), pa.int32()), (first, pa.string()), (last_id, pa.int64()), (last, pa.string()))]
        yield pa.record_batch([*(pa.nulls(1, t) for t in types), *edge], names)


def compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in COMPARED.split(", ")]
    for batch in batches:
        for doc_id, text, successor in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield pa.record_batch(compared([doc_id], [text, successor]), names)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document of ``docs`` (doc_id, text) and an edit of it, and score how alike they are.

    The edit replaces the last quarter of the characters with the beginning of the next document by doc_id;
    the first document follows the last. ``near_edited`` is the likeness to the edit, which should be high,
    and ``near_next`` that to the next document, which should be low unless it is a copy.

    Null texts are empty. Documents without a doc_id come first; equal doc_ids are ordered by text. A lone
    document is its own successor. No documents give no rows, and other columns are not used.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id", F.xxhash64("text"))
    ordered = rows.sortWithinPartitions("doc_id", F.xxhash64("text"))
    made = stored(ordered.mapInArrow(compare_partition, f"{COMPARED}, {EDGE}"))
    # One row for each partition, so one task can line them up.
    following = Window.orderBy("part").rowsBetween(1, 1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = made.where("part is not null").select(
        "last_id", "last_text",
        F.coalesce(F.first("first_text").over(following), F.first("first_text").over(everything)),
    )
    inner = made.where("part is null").select([x.split()[0] for x in COMPARED.split(", ")])
    return inner.unionByName(edges.mapInArrow(compare_edges, COMPARED))

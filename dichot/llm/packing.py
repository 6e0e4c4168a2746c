"""Packing tokenised documents into training sequences of several lengths.

The context sizes are a power-of-two ladder, such as 256, 512, 1024 and 2048 tokens. A document gives
sequences of the full size from its front; the rest is routed to the shortest size that holds it. Each
size's sequences are opened with their own documents, the longest first, and their gaps are filled with
the longest whole documents that fit, which come from the shorter sizes. Only a gap that no whole document
fits takes a part of one. A sequence is thus exactly as long as its size and needs no padding.

Each task packs the documents it reads, so tokens are never shuffled. What is left at the end of a task,
less than two full sequences, goes into sequences of falling powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dichot.llm.text import slices
from dichot.llm.word_tokens import encoder

#: Text bytes that are encoded and packed together.
PACKED_BYTES = 8 << 20

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, sequence_length bigint, step_group bigint"
)


class Pool:
    """Document parts that wait for a place, by length.

    ``filled`` has a bit for each length that some part has, so the longest part of at most ``n`` tokens is
    found without a search. Parts are (document, start, ids).
    """

    def __init__(self):
        self.parts: dict[int, list] = {}
        self.filled = 0
        self.tokens = 0

    def add(self, doc: int, start: int, ids: np.ndarray) -> None:
        self.parts.setdefault(len(ids), []).append((doc, start, ids))
        self.filled |= 1 << len(ids)
        self.tokens += len(ids)

    def take(self, length: int):
        parts = self.parts[length]
        part = parts.pop()
        if not parts:
            self.filled ^= 1 << length
        self.tokens -= length
        return part

    def longest(self, most: int) -> int:
        """The length of the longest part of at most ``most`` tokens, or 0."""
        return max((self.filled & ((2 << most) - 1)).bit_length() - 1, 0)

    def shortest(self) -> int:
        return (self.filled & -self.filled).bit_length() - 1


def fill(pool: Pool, size: int) -> list:
    """Parts of exactly ``size`` tokens together: the longest that fit, then a piece of the shortest."""
    parts, gap = [], size
    while gap:
        if fits := pool.longest(gap):
            part = pool.take(fits)
        else:
            doc, start, ids = pool.take(pool.shortest())
            part = doc, start, ids[:gap]
            pool.add(doc, start + gap, ids[gap:])
        parts.append(part)
        gap -= len(part[2])
    return parts


def sequences(pool: Pool, sizes: list[int], reserve: int) -> Iterator[list]:
    """Full sequences, the longest size first, while more than ``reserve`` tokens wait."""
    for size, shorter in zip(sizes[::-1], [*sizes[-2::-1], 0], strict=True):
        while pool.tokens >= max(reserve, size) and pool.longest(size) > shorter:
            yield fill(pool, size)


class Packer:
    """Packs one task's documents and numbers its sequences and step groups."""

    def __init__(self, sizes: list[int], step_tokens: int, task: int):
        self.sizes, self.step_tokens, self.pool = sorted(sizes), step_tokens, Pool()
        self.next_sequence = self.next_group = task << 33
        self.open_groups: dict[int, list[int]] = {}
        self.docs: list[tuple[int | None, int]] = []

    def group(self, size: int) -> int:
        """The step group of the next sequence: equally long sequences, ``step_tokens`` together."""
        group = self.open_groups.get(size)
        if group is None or group[1] + size > self.step_tokens:
            group = self.open_groups[size] = [self.next_group, 0]
            self.next_group += 1
        group[1] += size
        return group[0]

    def rows(self, made: Iterator[list]) -> pa.RecordBatch:
        out = []
        for parts in made:
            size, offset = sum(len(ids) for _, _, ids in parts), 0
            group = self.group(size)
            for doc, start, ids in parts:
                doc_id, tokens = self.docs[doc]
                out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), tokens, self.next_sequence, offset, size, group))
                offset += len(ids)
            self.next_sequence += 1
        columns = [list(x) for x in zip(*out, strict=True)] or [[]] * 9
        return pa.record_batch([pa.array(x, pa.int64()) for x in columns], [x.split()[0] for x in PIECES.split(", ")])

    def add(self, doc_ids: list, ids: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        """Take in documents and give the pieces of the sequences that they complete."""
        full = self.sizes[-1]
        whole = []
        for doc_id, a, z in zip(doc_ids, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            self.docs.append((doc_id, z - a))
            doc, body = len(self.docs) - 1, (z - a) // full * full
            whole += [[(doc, k, ids[a + k : a + k + full])] for k in range(0, body, full)]
            if a + body < z:
                self.pool.add(doc, body, ids[a + body : z])
        made = self.rows([*whole, *sequences(self.pool, self.sizes, 2 * full)])
        self.keep_waiting()
        return made

    def keep_waiting(self) -> None:
        """Forget the documents that are packed, and copy the waiting parts out of their batch."""
        old, docs, pool = self.pool, self.docs, Pool()
        self.docs, number = [], {}
        for parts in old.parts.values():
            for doc, start, ids in parts:
                if doc not in number:
                    number[doc] = len(self.docs)
                    self.docs.append(docs[doc])
                pool.add(number[doc], start, ids.copy())
        self.pool = pool

    def finish(self) -> pa.RecordBatch:
        """Pack what still waits: full sizes, then falling powers of two."""
        made = list(sequences(self.pool, self.sizes, 0))
        while self.pool.tokens:
            made.append(fill(self.pool, min(self.sizes[-1], 1 << self.pool.tokens.bit_length() - 1)))
        return self.rows(made)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int,
    sizes: tuple[int, ...] = (256, 512, 1024, 2048), step_tokens: int = 65_536,
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them; one row for each piece of a document.

    ``tokenizer`` is the definition of a ``tokenizers`` model and ``end_id`` closes each document. ``sizes``
    are powers of two. Null and empty texts hold ``end_id`` alone. Null and repeated doc_ids are packed like
    others. Other columns are not used. No documents give no rows.
    """
    if any(size & (size - 1) for size in sizes):
        raise ValueError("sizes must be powers of two")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(list(sizes), step_tokens, TaskContext.get().partitionId())
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1)
            for a, z in slices(texts, PACKED_BYTES):
                ids, bounds = closed(*encoder(tokenizer).encode(texts[a:z]), end_id)
                yield packer.add(doc_ids[a:z].to_pylist(), ids.astype(np.uint32), bounds)
        yield packer.finish()

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)


def closed(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents with ``end_id`` behind each."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

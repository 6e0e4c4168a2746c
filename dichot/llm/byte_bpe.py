"""Byte-level BPE over whole documents, long ones in parallel chunks.

A document of up to ``chunk`` characters is encoded where it is read. A longer one is cut into chunks that
overlap, and the chunks go to different tasks, which split them into pre-tokens. A chunk's start may lie
inside a pre-token, but the splitting rule looks only forward: once two neighbours have a boundary in common
in their overlap, they agree from there on. The chunks are stitched at these places, the resulting pieces
are encoded in parallel, and their ids are joined in order. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters in a chunk, and those that it shares with the next.
CHUNK, OVERLAP = 32_768, 1_024
#: A boundary this close to a chunk's end may move when more text follows.
UNSURE = 4
#: ASCII white space as splitting rules know it; str.isspace knows more.
WHITE = " \t\n\x0b\x0c\r"

_encodings: dict[tuple[int, str], tiktoken.Encoding] = {}


def encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """The worker's encoding for the content of a rank file, kept between tasks."""
    key = hash(ranks), pattern
    if key not in _encodings:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        _encodings[key] = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    return _encodings[key]


def boundaries(text: str, pattern: str) -> set[int]:
    """Starts of pre-tokens that hold whatever follows ``text``, and where it can be cut.

    Only those between two ASCII characters count, whose classes are the same in every Unicode version. The end
    of white space does not: its last character is a pre-token of its own only while a word follows.
    """
    last = len(text) - UNSURE
    starts = (m.start() for m in regex.finditer(pattern, text))
    inner = (p for p in starts if 0 < p <= last and text[p].isascii() and text[p - 1].isascii())
    return {p for p in inner if text[p] in WHITE or text[p - 1] not in WHITE}


def overlapping(text: str, chunk: int, overlap: int) -> list[str]:
    return [text[at : at + chunk + overlap] for at in range(0, len(text), chunk)]


def stitched(chunks: list[str], found: list[set[int]], chunk: int, pattern: str) -> Iterator[str]:
    """The pieces of the document whose overlapping ``chunks`` have the boundaries ``found``.

    Where two neighbours have no boundary in common, they are read on as one chunk.
    """
    start, begin, text, known = 0, 0, chunks[0], found[0]  # text[begin:] is not given out yet; text begins at start
    for k in range(1, len(chunks)):
        at = k * chunk
        common = [p for p in found[k] if p + at - start in known]
        if common:
            cut = min(common)
            yield text[begin : cut + at - start]
            start, begin, text, known = at, cut, chunks[k], found[k]
        else:
            text = text[: at - start] + chunks[k]
            known = {p + begin for p in boundaries(text[begin:], pattern)}
    yield text[begin:]


def encode_documents(docs: DataFrame, ranks: bytes, pattern: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """The token ids of each text of ``docs`` (doc_id, text) as ``doc_id`` and ``ids``, an integer array.

    ``ranks`` is the content of a rank file and ``pattern`` its splitting rule. Special tokens' strings are
    ordinary text. Null and empty texts have no ids. Each row is encoded for itself, also where doc_ids are
    null or repeated. Other columns are not used.
    """
    if overlap >= chunk:
        raise ValueError("chunks must be longer than their overlap")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoding(ranks, pattern)
        for batch in batches:
            for a in range(0, len(batch), 512):
                part = batch.slice(a, 512)
                ids = [own.encode_to_numpy(x.as_py(), disallowed_special=()).astype(np.int32) for x in part.column(part.num_columns - 1)]
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                arrays = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.record_batch([*part.columns[:-1], arrays], [*part.schema.names[:-1], "ids"])

    short = rows.where(F.length("text") <= chunk).mapInArrow(encode, "doc_id bigint, ids array<int>")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, row, text in zip(*batch.columns, strict=True):
                parts = overlapping(text.as_py(), chunk, overlap)
                n = len(parts)
                yield pa.record_batch([pa.repeat(doc_id, n), pa.repeat(row, n), pa.array(range(n), pa.int32()), pa.array(parts)], ["doc_id", "row", "k", "part"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [sorted(boundaries(x.as_py(), pattern)) for x in batch.column("part")]
            yield batch.append_column("starts", pa.array(starts, pa.list_(pa.int32())))

    def stitch(table: pa.Table) -> pa.Table:
        """The chunks of one document, whose whole text one row held before."""
        table = table.sort_by("k")
        pieces = list(stitched(table["part"].to_pylist(), [set(x) for x in table["starts"].to_pylist()], chunk, pattern))
        n = len(pieces)
        return pa.table({"doc_id": pa.repeat(table["doc_id"][0], n), "row": pa.repeat(table["row"][0], n), "k": pa.array(range(n), pa.int32()), "piece": pieces})

    key = "doc_id bigint, row bigint, k int"
    long = rows.where(F.length("text") > chunk).select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = (
        long.mapInArrow(chunks, f"{key}, part string").repartition(parts, "row", "k")
        .mapInArrow(split, f"{key}, part string, starts array<int>")
        .groupBy("row").applyInArrow(stitch, f"{key}, piece string").repartition(parts, "row", "k")
        .mapInArrow(encode, f"{key}, ids array<int>")
    )
    whole = pieces.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("pieces"))
    return short.unionByName(whole.select("doc_id", F.flatten("pieces.ids").alias("ids")))


def decode_documents(encoded: DataFrame, ranks: bytes, pattern: str) -> DataFrame:
    """The bytes behind each row's ``ids``: ``encoded`` with the column ``bytes``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoding(ranks, pattern)
        for batch in batches:
            texts = [own.decode_bytes(ids.values.to_pylist() if ids.is_valid else []) for ids in batch.column("ids")]
            yield batch.append_column("bytes", pa.array(texts, pa.binary()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, bytes binary")

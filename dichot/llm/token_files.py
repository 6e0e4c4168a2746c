"""Files of token ids in the fewest bits that hold the vocabulary.

A corpus is a folder of binary files. Each file is a run of blocks; a block holds whole documents:

    8 bytes   mark "TOKBITS1"
    8 x 6     little-endian 64-bit numbers: file number, block number in the file, bits for each id,
              documents, ids, bytes of packed ids
    8 x docs  doc_ids (the lowest number stands for null)
    8 x docs  ids in each document
    payload   the ids, each in the same number of bits, highest bit first
    1 byte    newline

Any id is found from its block's header by a multiplication, and a block unpacks with NumPy at once.
Spark writes and commits the files, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dichot.llm.memory import forget
from dichot.llm.packing import closed
from dichot.llm.storage import stored
from dichot.llm.text import slices
from dichot.llm.word_tokens import encoder

MARK = b"TOKBITS1"
NO_ID = np.iinfo(np.int64).min
#: Text bytes encoded at once; bytes of ids in a block, two for each, and blocks in a file.
TEXT_BYTES, BLOCK_BYTES, FILE_BLOCKS = 8 << 20, 2 << 20, 16


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2 ** bits`` as one run of bits."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    columns = (ids[:, None] >> np.arange(bits - 1, -1, -1, dtype=np.uint32)) & 1
    return np.packbits(columns.astype(np.uint8)).tobytes()


def unpack_bits(payload: bytes, bits: int, start: int, n: int) -> np.ndarray:
    """``n`` ids from the id numbered ``start`` on, reading only their bytes."""
    if bits == 16:
        return np.frombuffer(payload, ">u2", n, 2 * start).astype(np.uint32)
    first = start * bits
    data = np.frombuffer(payload, np.uint8)[first // 8 : (first + n * bits + 7) // 8]
    flags = np.unpackbits(data)[first % 8 : first % 8 + n * bits].reshape(n, bits)
    return flags @ (np.uint32(1) << np.arange(bits - 1, -1, -1, dtype=np.uint32))


def block_bytes(file: int, number: int, bits: int, doc_ids: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> bytes:
    payload = pack_bits(ids, bits)
    header = np.array([file, number, bits, len(doc_ids), len(ids), len(payload)], "<i8")
    return b"".join([MARK, header.tobytes(), doc_ids.astype("<i8").tobytes(), np.diff(bounds).astype("<i8").tobytes(), payload])


class Block:
    """One block of a file's content, from byte ``at`` on."""

    def __init__(self, content: memoryview, at: int = 0):
        if content[at : at + 8] != MARK:
            raise ValueError(f"no block begins at byte {at}")
        self.file, self.number, self.bits, n, self.size, packed = np.frombuffer(content, "<i8", 6, at + 8).tolist()
        self.doc_ids = np.frombuffer(content, "<i8", n, at + 56)
        self.lengths = np.frombuffer(content, "<i8", n, at + 56 + 8 * n)
        body = at + 56 + 16 * n
        self.payload, self.end = content[body : body + packed], body + packed + 1

    def ids(self, start: int = 0, n: int | None = None) -> np.ndarray:
        return unpack_bits(self.payload, self.bits, start, self.size - start if n is None else n)


def blocks(content: bytes) -> Iterator[Block]:
    at, view = 0, memoryview(content)
    while at < len(view):
        yield (block := Block(view, at))
        at = block.end


def range_of(doc_ids: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of each document's range: its doc_id's place among ``bounds``.

    A doc_id that is several bounds at once has as many ranges, dealt out by ``places``, a 64-bit hash."""
    low, high = (np.searchsorted(bounds, doc_ids, side) for side in ("left", "right"))
    return low + (((places >> 32) + (1 << 31)) * np.maximum(high - low, 1) >> 32)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, vocabulary: int, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text), close each with ``end_id`` and write them to ``path`` by ascending doc_id.

    ``tokenizer`` is the definition of a ``tokenizers`` model with ids below ``vocabulary``. Null texts are
    empty. Documents without a doc_id come first and repeated doc_ids side by side, ordered by a hash of the text. Other
    columns are not used. No documents give a folder without blocks.
    """
    bits = max(1, (vocabulary - 1).bit_length())
    keyed = docs.select(F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc_id"), F.xxhash64("text").alias("place"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    ranges = np.array(shares and keyed.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * parts))).first()[0] or [], np.int64)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, z in slices(batch.column(2), TEXT_BYTES):
                ids, bounds = closed(*encoder(tokenizer).encode(batch.column(2)[a:z]), end_id)
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), z - a, [None, pa.py_buffer(2 * bounds), pa.py_buffer(ids.astype("<u2"))])
                keys = [batch.column(i)[a:z] for i in (0, 1)]
                part = pa.array(range_of(*(k.to_numpy() for k in keys), ranges), pa.int32())
                yield pa.record_batch([part, *keys, packed.cast(pa.binary())], ["part", "doc_id", "place", "ids"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        file, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, every = batch.column(0).to_numpy(), batch.column(1)
            for a, z in slices(every, BLOCK_BYTES):
                part = every[a:z]
                bounds = np.concatenate([[0], np.cumsum(pc.binary_length(part).to_numpy())]) // 2
                ids = np.frombuffer(b"".join(part.to_pylist()), "<u2").astype(np.uint32)
                yield pa.record_batch([pa.array([block_bytes(file, number, bits, doc_ids[a:z], ids, bounds)], pa.binary())], ["block"])
                number += 1

    # Encoded where they are read, since ids take half the room of texts when they are dealt and ordered. The ranges are
    # known before, as finding them from the encoded rows would encode all texts twice.
    rows = keyed.mapInArrow(encoded, "part int, doc_id bigint, place bigint, ids binary")
    ordered = rows.repartitionById(parts, "part").sortWithinPartitions("doc_id", "place", "ids").select("doc_id", "ids")
    # A binary value cast to a string keeps its bytes, and the text writer copies them as they are.
    lines = ordered.mapInArrow(packed, "block binary").select(F.col("block").cast("string").alias("value"))
    lines.write.option("lineSep", "\n").option("maxRecordsPerFile", FILE_BLOCKS).text(path)


def read_documents(files: DataFrame, name: str, kind: str, column: Callable[[Block], pa.Array]) -> DataFrame:
    """One row for each document of ``files``: file, number, doc_id, start in its file, n_tokens and what
    ``column`` makes of its block, under ``name``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            for content in batch.column(0):
                before, first = 0, None
                for block in blocks(content.as_buffer()):
                    first = first or (block.file, block.number)
                    n, starts = len(block.lengths), before + np.cumsum(block.lengths) - block.lengths
                    doc_ids = pa.array(block.doc_ids, mask=block.doc_ids == NO_ID)
                    yield pa.record_batch(
                        [pa.array(np.full(n, first[0])), pa.array(np.full(n, first[1])), doc_ids, pa.array(starts), pa.array(block.lengths), column(block)],
                        ["file", "number", "doc_id", "start", "n_tokens", name],
                    )
                    before += block.size

    return files.mapInArrow(documents, f"file bigint, number bigint, doc_id bigint, start bigint, n_tokens bigint, {name} {kind}")


def in_corpus(found: DataFrame, sizes: DataFrame) -> DataFrame:
    """``found`` with ``start`` counted from the first file on; ``sizes`` has each file's ids."""
    # One row of three numbers for each file of some 50 MB: a single task adds them up, and they can be broadcast.
    order = Window.orderBy("file", "number").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("file", "number", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("before"))
    return found.join(F.broadcast(before), ["file", "number"]).withColumn("start", F.col("start") + F.col("before")).drop("file", "number", "before")


def token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select("content")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of token files: doc_id, start (ids before the document in the corpus), n_tokens and ids."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                found = list(blocks(content.as_buffer()))
                yield pa.record_batch([pa.array([x]) for x in (found[0].file, found[0].number, sum(b.size for b in found))], ["file", "number", "size"])

    def ids(block: Block) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(block.lengths)]), pa.int32()), pa.array(block.ids().astype(np.int32)))

    files = token_files(spark, path)
    return in_corpus(read_documents(files, "ids", "array<int>", ids), files.mapInArrow(sizes, "file bigint, number bigint, size bigint"))


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_tokens`, with ``ids_crc32`` in place of the ids, which do not leave the reading task.

    The checksum is that of the ids as little-endian unsigned 32-bit numbers; it tells whether a copy is whole.
    """

    def checksums(block: Block) -> pa.Array:
        ids, ends = block.ids().astype("<u4"), np.cumsum(block.lengths)
        return pa.array([zlib.crc32(ids[a:z]) for a, z in zip(ends - block.lengths, ends, strict=True)], pa.int64())

    found = stored(read_documents(token_files(spark, path), "ids_crc32", "bigint", checksums))
    return in_corpus(found, found.groupBy("file", "number").agg(F.sum("n_tokens").alias("size")))

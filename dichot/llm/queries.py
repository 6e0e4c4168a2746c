"""Ready-made corpus jobs: functions of (spark, tables folder), with the settings used in production.

Texts come from ``documents``, labels from ``labels``. Vocabulary files come from the folder that the
environment variable TOKENIZER_DIR names on the driver; executors get their content with the job.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dichot.llm import byte_bpe, fingerprints, language, lines, mixing, near_duplicates, packing, quality_classifier, quality_rules, repeats, token_files
from dichot.llm.storage import scratch_path
from dichot.session import ensure_package_on_workers
from dichot.sources.tables import read_table

#: How the byte-level rank files split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def documents(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    ensure_package_on_workers(spark)
    return read_table(spark, base, "documents", ["doc_id", "text", *columns])


def vocabulary_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(folds: int) -> Column:
    """The part of the documents that a document belongs to, for holding one part out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def fingerprint_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of an edit of each."""
    return fingerprints.fingerprint_edits(documents(spark, base))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(documents(spark, base), size=2, percent=80)


def drop_common_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of each document, those dropped for standing in ten documents, and a checksum of the rest."""
    kept = lines.drop_common_lines(documents(spark, base))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2,048 tokens."""
    return packing.pack(documents(spark, base), vocabulary_file("word_bpe_49k.json").decode(), end_id=1)


def judge_by_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of each document and the verdict of a learned decision list."""
    found, _ = quality_rules.judge(documents(spark, base), read_table(spark, base, "labels"))
    return found.select("doc_id", *quality_rules.STATISTICS, "base_failed", "kept")


def remove_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document, those removed as part of repeated passages, and a checksum of the rest."""
    kept = repeats.remove_repeats(documents(spark, base), length=35)
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def encode_and_decode(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all documents, with checksums of their ids and of the bytes decoded from them."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(documents(spark, base), ranks, SPLIT_PATTERN)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [hashlib.sha256(x.values.to_numpy().astype("<u4")).hexdigest() for x in batch.column("ids")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(map(len, batch.column("ids")), pa.int64()), pa.array(ids, pa.string()), batch.column("bytes")], ["doc_id", "n_tokens", "ids_sha256", "bytes"])

    decoded = byte_bpe.decode_documents(encoded, ranks, SPLIT_PATTERN)
    digests = decoded.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, bytes binary")
    return digests.select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    model = language.learn_languages(documents(spark, base, "lang").where(fold(5) != 0), vocabulary_file("piece_bpe_32k.model"))
    found = language.identify(documents(spark, base), model)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def write_and_read_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' tokens to packed files, read these back and give each document's place and checksum."""
    path = scratch_path(spark)
    token_files.write_tokens(documents(spark, base), path, vocabulary_file("byte_bpe_50k.json").decode(), vocabulary=50_257, end_id=0)
    return token_files.read_checksums(spark, path)


def classify_quality(spark: SparkSession, base: str) -> DataFrame:
    """The chance that each document is good, learned from two thirds of the labels."""
    docs = documents(spark, base)
    model = quality_classifier.learn_quality(docs.where(fold(3) != 1), read_table(spark, base, "labels").where(fold(3) != 1))
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document go into a mix where sources in turn weigh 3, 1 and 2."""
    docs = documents(spark, base, "source")
    sources = sorted((r["source"] for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s))
    mixed = mixing.mix(docs, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)})
    taken = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))

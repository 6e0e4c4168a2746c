"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, tables folder) that takes and returns documents; the last returns the
pieces of the sequences. ``run`` writes each stage's result to the shared checkpoint folder and reads it back,
so a lost executor or a later failure repeats one stage at most.

All stages but the last return the columns that they are given, whatever their names; only ``text``, ``n_chars`` and
missing languages change. Null and empty texts end in the first stage. No documents give no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dichot.llm import language, lines, near_duplicates, packing, repeats
from dichot.llm.queries import vocabulary_file
from dichot.llm.storage import stored
from dichot.session import ensure_package_on_workers
from dichot.sources.tables import read_table

#: The least probability of a text's likeliest language.
SURE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that ``lang`` names, and fill in missing languages.

    A document goes if two languages are as likely, or if its letters are much less likely than usual in the best one.
    Repeated rows are judged alike. If no document has a language, all go."""
    ensure_package_on_workers(spark)
    model = language.learn_languages(docs, vocabulary_file("piece_bpe_32k.model"))

    def known(docs: DataFrame) -> DataFrame:
        sure = (F.col("lang_pred") != "und") & (F.col("score") >= SURE) & F.col("fits")
        found = language.identify(docs, model).where(sure)
        return found.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return apart(docs, known, "text", "lang")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents have. Documents stay, even without a line left."""
    return counted(apart(docs, lines.drop_common_lines, "doc_id", "text"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows are told apart by a number of their own, so one of several identical rows stays, and different texts with one
    doc_id are judged each by itself. Texts without words all stay."""
    ensure_package_on_workers(spark)

    def first(docs: DataFrame) -> DataFrame:
        # Written once, so that both uses see the same numbers.
        numbered = stored(docs.withColumn("row", F.monotonically_increasing_id()))
        groups = near_duplicates.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "text"))
        return numbered.join(groups.where("not kept").select(F.col("doc_id").alias("row")), "row", "left_anti")

    return apart(docs, first, "text")


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that are found elsewhere. Documents stay, even without a word left."""
    ensure_package_on_workers(spark)
    return counted(apart(docs, repeats.remove_repeats, "doc_id", "text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences. Repeated rows are packed each by itself."""
    ensure_package_on_workers(spark)
    return packing.pack(docs, vocabulary_file("word_bpe_49k.json").decode(), end_id=1)


def apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """``stage`` over ``docs``, whose columns other than ``used`` have names meanwhile that no stage gives its own."""
    names = {c: c if c in used else f"carried_{i}" for i, c in enumerate(docs.columns)}
    done = stage(docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items())))
    return done.select(*(F.col(name).alias(c) for c, name in names.items()))


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of their texts, if they have a column for it."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", keep_known_languages),
    ("common lines", drop_common_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

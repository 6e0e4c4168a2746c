"""Dropping lines that many documents share, such as menus, licence headers and cookie notices."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without the white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), ascii_uppercase, ascii_lowercase)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` (doc_id, text and any others) with ``text`` rid of lines found in many documents.

    Lines are compared by :func:`line_key`. All lines whose key has at least ``min_chars`` characters and
    occurs in at least ``min_documents`` rows go; the others stay in order. The columns ``n_lines`` (before)
    and ``n_dropped`` are added, or replaced where ``docs`` has them. A null text is one empty line. Repeated
    rows count as documents of their own. No documents give no rows.

    Keys are compared by a 64-bit hash, which leaves a chance of about (lines x common lines) / 2**64 that
    some other line goes too.
    """
    # The document travels as one value, so its columns cannot clash with those made here.
    rows = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"),
        docs["doc_id"].alias("id"),
        F.coalesce(docs["text"], F.lit("")).alias("body"),
    ).withColumn("body_hash", F.xxhash64("body"))
    lines = F.split("body", "\n")

    keys = F.filter(F.transform(lines, line_key), lambda key: F.length(key) >= min_chars)
    own = rows.select(F.explode(F.array_distinct(F.transform(keys, lambda key: F.xxhash64(key)))).alias("hash"))
    common = own.groupBy("hash").count().where(F.col("count") >= min_documents).select("hash", F.lit(1).alias("common"))

    placed = rows.select("id", "body_hash", F.posexplode(lines).alias("at", "line")).withColumn("key", line_key(F.col("line")))
    # Lines too short to count get hashes of their own, so that blank lines do not meet in one task.
    countable = F.length("key") >= min_chars
    hashed = F.when(countable, F.xxhash64("key")).otherwise(F.xxhash64("body_hash", "id", "at"))
    placed = placed.select("id", "body_hash", "at", countable.alias("countable"), hashed.alias("hash"))
    # Each line is a number: its place, and in the lowest bit whether it goes. Sorted, they are in line order.
    goes = F.when(F.col("countable"), F.coalesce("common", F.lit(0))).otherwise(0)
    marked = placed.join(common, "hash", "left").select("id", "body_hash", (F.col("at").cast("long") * 2 + goes).alias("mark"))
    marks = (
        marked.groupBy("id", "body_hash").agg(F.collect_set("mark").alias("marks"), F.max(F.col("mark") % 2).alias("any"))
        .where(F.col("any") == 1).select(F.col("id").alias("of"), F.col("body_hash").alias("of_hash"), F.sort_array("marks").alias("marks"))
    )
    found = rows.join(marks, rows["id"].eqNullSafe(marks["of"]) & (rows["body_hash"] == marks["of_hash"]), "left")
    kept = F.filter(lines, lambda line, at: F.get("marks", at) % 2 == 0)
    text = F.when(F.col("marks").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    dropped = F.coalesce(F.aggregate("marks", F.lit(0).cast("long"), lambda total, mark: total + mark % 2), F.lit(0))
    return found.select(
        *((text.alias(c) if c == "text" else F.col(f"doc.`{c}`")) for c in docs.columns if c not in ("n_lines", "n_dropped")),
        F.size(lines).cast("long").alias("n_lines"),
        dropped.cast("long").alias("n_dropped"),
    )

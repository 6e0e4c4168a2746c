"""Parsing delivered headerless CSV files, one table row per delivered line.

Feature files (``<stem>-features.csv``) hold comma-separated numbers; label
files (``<stem>-labels.csv``) hold one class per line. Files of a stem form a
pair whose line i belongs together. Lines arrive as rows
``(file_path, line_no, text)``, so parsing, pairing and validation are plain
DataFrame work: a regular expression decides what counts as a number, and the
pairing is an equi-join on (stem, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dichot.functions.arrays import all_finite
from dichot.operators.joins import salted_join

FEATURES_SUFFIX = "-features.csv"
LABELS_SUFFIX = "-labels.csv"
# A plain or exponent decimal number with an optional sign, ASCII digits only.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of delivered text files as (file_path, line_no, text).

    ``line_no`` is the 1-based line within its file, numbered from each line's
    byte offset: text files are split into lines by the reader, and
    ``_metadata.file_path`` plus the line's rank within its file give its
    position without assuming any partitioning.
    """
    lines = spark.read.format("text").load(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_mid"),
    )
    w = Window.partitionBy("file_path", "_block").orderBy("_mid")
    ranked = lines.withColumn("_r", F.row_number().over(w))
    counts = ranked.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return ranked.join(offsets, ["file_path", "_block"]).select(
        "file_path", (F.col("_off") + F.col("_r")).cast("long").alias("line_no"), "text"
    )


def _strip_cr(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"\r\z", "")


def distinct_lines(raw_lines: DataFrame, suffix: str) -> DataFrame:
    """Lines of files ending in ``suffix``, one per (file_path, line_no), carriage return removed."""
    lines = raw_lines.where(F.col("file_path").endswith(suffix)).dropDuplicates(["file_path", "line_no"])
    return lines.select("file_path", "line_no", _strip_cr(F.col("text")).alias("text"))


def parse_number(field: F.Column) -> F.Column:
    return F.when(field.rlike(NUMBER_PATTERN), field.cast("double"))


def read_features(raw_lines: DataFrame) -> DataFrame:
    """file_path, line_no, values (null for non-numbers), n_fields, valid."""
    lines = distinct_lines(raw_lines, FEATURES_SUFFIX)
    fields = F.split(F.col("text"), ",", -1)
    values = F.transform(fields, lambda f: parse_number(F.trim(f)))
    return lines.select(
        "file_path", "line_no", values.alias("values"), F.size(fields).cast("int").alias("n_fields"), "text"
    ).select(
        "file_path", "line_no", "values", "n_fields",
        ((F.col("text") != F.lit("")) & all_finite("values")).alias("valid"),
    )


def read_labels(raw_lines: DataFrame) -> DataFrame:
    """file_path, line_no, label (0 or 1, else null), valid."""
    lines = distinct_lines(raw_lines, LABELS_SUFFIX)
    t = F.trim(F.col("text"))
    label = F.when(t == F.lit("0"), F.lit(0)).when(t == F.lit("1"), F.lit(1))
    return lines.select("file_path", "line_no", label.cast("int").alias("label"), label.isNotNull().alias("valid"))


def _stem(path: F.Column) -> F.Column:
    return F.regexp_replace(path, r"-(features|labels)\.csv$", "")


def _file_stats(lines: DataFrame, side: str) -> DataFrame:
    """Per stem: counted lines of one side (one empty last line not counted)."""
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.trim(F.col("text")), F.col("line_no")).alias("_last_text"),
        F.max("line_no").alias("_last_no"),
    )
    empty_last = F.col("_last_text") == F.lit("")
    return per_file.select(
        _stem(F.col("file_path")).alias("stem"),
        (F.col("_n") - F.when(empty_last, 1).otherwise(0)).cast("long").alias(f"n_{side}_lines"),
        F.when(empty_last, F.col("_last_no")).alias(f"_{side}_dropped"),
    )


def pair_status(raw_lines: DataFrame) -> DataFrame:
    """Per stem: counted feature and label lines and whether the pair can be ingested."""
    f = _file_stats(distinct_lines(raw_lines, FEATURES_SUFFIX), "feature")
    l = _file_stats(distinct_lines(raw_lines, LABELS_SUFFIX), "label")
    both = f.join(l, "stem", "full_outer")
    status = (
        F.when(F.col("n_feature_lines").isNull() | F.col("n_label_lines").isNull(), F.lit("missing_file"))
        .when(F.col("n_feature_lines") != F.col("n_label_lines"), F.lit("count_mismatch"))
        .otherwise(F.lit("accepted"))
    )
    return both.withColumn("status", status)


def _field_mode(features: DataFrame) -> DataFrame:
    """The most common field count of every feature file (ties: the smaller count)."""
    counts = features.groupBy("file_path", "n_fields").agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy("file_path").agg(
        F.max_by("n_fields", F.struct(F.col("_c"), (-F.col("n_fields")).alias("_neg"))).alias("mode_fields")
    )
    return best.select(_stem(F.col("file_path")).alias("stem"), "mode_fields")


def classify_line_pairs(raw_lines: DataFrame) -> DataFrame:
    """Every (stem, line_no) of either file with its parsed values and a reason (null when kept)."""
    feats = read_features(raw_lines).withColumn("stem", _stem(F.col("file_path")))
    labels = read_labels(raw_lines).withColumn("stem", _stem(F.col("file_path")))
    status = pair_status(raw_lines).select("stem", "status", "_feature_dropped", "_label_dropped")
    modes = _field_mode(feats)
    pairs = feats.select("stem", "line_no", "values", "n_fields", F.col("valid").alias("_fv")).join(
        labels.select("stem", "line_no", "label", F.col("valid").alias("_lv")), ["stem", "line_no"], "full_outer"
    )
    per_stem = status.join(modes, "stem", "left")
    joined = salted_join(pairs, per_stem, ["stem"], salt_of="line_no", how="left")
    dropped = (F.col("line_no") == F.col("_feature_dropped")) | (F.col("line_no") == F.col("_label_dropped"))
    reason = (
        F.when(F.col("status") != F.lit("accepted"), F.col("status"))
        .when(F.coalesce(dropped, F.lit(False)), F.lit("empty_last_line"))
        .when(F.col("_fv").isNull(), F.lit("no_feature_line"))
        .when(F.col("_lv").isNull(), F.lit("no_label_line"))
        .when(~F.col("_fv"), F.lit("invalid_features"))
        .when(F.col("n_fields") != F.col("mode_fields"), F.lit("wrong_field_count"))
        .when(~F.col("_lv"), F.lit("invalid_label"))
    )
    return joined.withColumn("reason", reason)


def ingest_csv_pairs(raw_lines: DataFrame) -> DataFrame:
    """Aligned, validated rows of the accepted file pairs: stem, line_no, features, label."""
    return accepted_lines(classify_line_pairs(raw_lines))


def accepted_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select("stem", "line_no", F.col("values").alias("features"), "label")


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("stem", "line_no", "reason")


def line_counts(classified: DataFrame) -> DataFrame:
    """Accepted and rejected lines of each pair, from :func:`classify_line_pairs`."""
    return classified.groupBy("stem").agg(
        F.count_if(F.col("reason").isNull()).alias("n_accepted"), F.count_if(F.col("reason").isNotNull()).alias("n_rejected")
    )


def raw_file_report(raw_lines: DataFrame) -> DataFrame:
    """Per stem: counted lines of both files, rows ingested and the pair's status."""
    status = pair_status(raw_lines)
    kept = ingest_csv_pairs(raw_lines).groupBy("stem").agg(F.count(F.lit(1)).alias("n_kept"))
    return status.join(kept, "stem", "left").select(
        "stem", "n_feature_lines", "n_label_lines",
        F.coalesce(F.col("n_kept"), F.lit(0)).cast("long").alias("n_kept"), "status",
    )

"""The labelled training table and the small per-row operators around it.

The labelled set is every clean feature row (latest copy, full width, finite)
joined one to one with its current label (newest delivery, 0 or 1), with
``pos``, the row's 0-based place within its data set in file order
(source_file, then line_no). Fits, splits and moments all start from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dichot.functions.arrays import with_bias
from dichot.operators.cleaning import clean_feature_rows, current_labels, latest_labels, valid_label
from dichot.operators.ordering import file_order_positions


def labelled_rows(feature_rows: DataFrame, label_rows: DataFrame, datasets: DataFrame, vectors: bool = True) -> DataFrame:
    """Clean rows paired with their current 0/1 label (no positions yet); without ``vectors``, no features."""
    columns = ["row_id", "dataset_id", "source_file", "line_no"] + ["features"] * vectors
    clean = clean_feature_rows(feature_rows, datasets, columns)
    labels = current_labels(label_rows).select("row_id", "label")
    return clean.join(labels, "row_id")


def labelled_set(feature_rows: DataFrame, label_rows: DataFrame, datasets: DataFrame, vectors: bool = True) -> DataFrame:
    """Labelled rows with ``pos`` and ``n`` (the data set's labelled row count).

    Columns: row_id, dataset_id, pos, features (with ``vectors``), label, n.
    """
    rows = labelled_rows(feature_rows, label_rows, datasets, vectors)
    ranked = file_order_positions(rows, total="n")
    columns = ["row_id", "dataset_id", "pos"] + ["features"] * vectors + ["label"]
    return ranked.select(*columns, F.col("n").cast("long"))


def build_training_table(feature_rows: DataFrame, label_rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per clean labelled row with its file-order position in its data set."""
    return labelled_set(feature_rows, label_rows, datasets).select("row_id", "dataset_id", "pos", "features", "label")


def number_rows(feature_rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Every clean row's 0-based position within its data set in file order."""
    clean = clean_feature_rows(feature_rows, datasets, ["row_id", "dataset_id", "source_file", "line_no"])
    return file_order_positions(clean).select("row_id", "dataset_id", "pos")


def attach_labels(feature_rows: DataFrame, label_rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Full outer pairing of clean rows with newest labels, with a match status.

    status: matched (label 0 or 1), bad_label (any other or null label),
    no_label (clean row without any label) or no_features (a label whose
    row_id has no clean row).
    """
    clean = clean_feature_rows(feature_rows, datasets, ["row_id", "dataset_id"]).withColumnRenamed("dataset_id", "_fds")
    labels = latest_labels(label_rows).select(
        "row_id", F.col("dataset_id").alias("_lds"), F.col("label").cast("int").alias("label"), F.lit(True).alias("_has_label")
    )
    paired = clean.join(labels, "row_id", "full_outer")
    status = (
        F.when(F.col("_fds").isNull(), F.lit("no_features"))
        .when(F.col("_has_label").isNull(), F.lit("no_label"))
        .when(valid_label(), F.lit("matched"))
        .otherwise(F.lit("bad_label"))
    )
    return paired.select(
        "row_id",
        F.coalesce(F.col("_fds"), F.col("_lds")).alias("dataset_id"),
        "label",
        status.alias("status"),
    )


def filter_class(labelled: DataFrame, k: int = 1) -> DataFrame:
    """Rows of one class: row_id, dataset_id and features unchanged."""
    return labelled.where(F.col("label") == F.lit(int(k))).select("row_id", "dataset_id", "features")


def add_bias(labelled: DataFrame, bias: float = 1.0) -> DataFrame:
    """Features followed by the constant bias feature, as ``design``."""
    return labelled.select("row_id", with_bias("features", bias).alias("design"))


def assemble_features(df: DataFrame, columns: list[str], key: str = "row_id") -> DataFrame:
    """Pack numeric columns, in the order given, into one ``features`` vector."""
    return df.select(key, F.array(*[F.col(c).cast("double") for c in columns]).alias("features"))


def spread_features(df: DataFrame, width: int, key: str = "row_id", prefix: str = "c") -> DataFrame:
    """The inverse of :func:`assemble_features`: one column per position."""
    return df.select(key, *[F.col("features")[i].alias(f"{prefix}{i}") for i in range(width)])

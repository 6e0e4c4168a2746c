"""Deduplicating deliveries and merging labels.

Deliveries repeat: a feature row can land several times (exact repeats and
redeliveries with a later ``loaded_at``) and a sample can be labelled again.
Both merges are aggregations keyed by ``row_id`` with map-side combining, so a
row that was delivered a huge number of times is collapsed inside each input
partition before anything is shuffled; no task ever holds all copies of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dichot.functions.arrays import all_finite

FEATURE_COLUMNS = ["row_id", "dataset_id", "source_file", "line_no", "features", "event_time", "loaded_at"]
LABEL_COLUMNS = ["row_id", "dataset_id", "label", "labeled_at"]

INVALID_REASONS = ("unknown_dataset", "null_features", "wrong_width", "non_finite")


def latest_copy(df: DataFrame, key: str, order: str, earliest: bool = False) -> DataFrame:
    """One row per ``key``: the copy with the latest (or earliest) ``order``.

    Copies equal in key and order are identical, so ties need no rule.
    """
    others = [c for c in df.columns if c != key]
    pick = F.min_by if earliest else F.max_by
    return df.groupBy(key).agg(pick(F.struct(*others), F.col(order)).alias("_r")).select(key, "_r.*")


def feature_reason(features: str = "features", width: str = "width") -> F.Column:
    """Why a feature row cannot be used, or null when it can (first failure wins)."""
    f, w = F.col(features), F.col(width)
    return (
        F.when(w.isNull(), F.lit("unknown_dataset"))
        .when(f.isNull(), F.lit("null_features"))
        .when(F.size(f) != w, F.lit("wrong_width"))
        .when(~all_finite(f), F.lit("non_finite"))
    )


def classify_feature_rows(feature_rows: DataFrame, datasets: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """``columns`` of the latest copy of every row_id, and ``reason``: why it cannot be used, or null.

    Every copy is judged where it is read. Vectors are shuffled only if ``columns`` has them.
    """
    widths = datasets.select("dataset_id", F.col("width").cast("int").alias("width"))
    kept = list(dict.fromkeys(["row_id", *columns, "loaded_at"]))
    judged = feature_rows.join(widths, "dataset_id", "left").select(*kept, feature_reason().alias("reason"))
    return latest_copy(judged, "row_id", "loaded_at").select(*columns, "reason")


def clean_feature_rows(feature_rows: DataFrame, datasets: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Latest copy per row_id, kept when its features are present, full width and finite."""
    return classify_feature_rows(feature_rows, datasets, columns).where(F.col("reason").isNull()).select(*columns)


def quarantined_feature_rows(feature_rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """The row_ids whose latest copy is unusable, with the reason."""
    classified = classify_feature_rows(feature_rows, datasets, ["row_id", "dataset_id", "loaded_at"])
    return classified.where(F.col("reason").isNotNull()).select("row_id", "dataset_id", "reason", "loaded_at")


def latest_labels(label_rows: DataFrame) -> DataFrame:
    """The newest label delivery of every row_id, whatever its value."""
    return latest_copy(label_rows.select(*LABEL_COLUMNS), "row_id", "labeled_at")


def valid_label(label: str = "label") -> F.Column:
    return F.col(label).isin(0, 1)


def current_labels(label_rows: DataFrame) -> DataFrame:
    """One row per row_id whose newest label is 0 or 1.

    A newer invalid label hides an older valid one: the sample is then left out.
    """
    return latest_labels(label_rows).where(valid_label()).select(
        "row_id", "dataset_id", F.col("label").cast("int").alias("label"), "labeled_at"
    )


def upsert_current_labels(existing: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Merge new label deliveries into a table of newest deliveries per row_id.

    ``existing`` holds the newest delivery per row_id seen so far (valid or
    not). Newer labeled_at wins; re-applying the same deliveries changes
    nothing because the merge is a max over labeled_at.
    """
    fresh = deliveries.select(*LABEL_COLUMNS)
    merged = fresh if existing is None else existing.select(*LABEL_COLUMNS).unionByName(fresh)
    return latest_copy(merged, "row_id", "labeled_at")

"""Loading the service's Parquet tables.

Each table lives in ``<base>/<name>.parquet``. Readers select the columns a
job needs so that Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dichot.session import ensure_package_on_workers

TABLE_COLUMNS = {
    "datasets": ["dataset_id", "name", "kind", "width", "description", "registered_at"],
    "feature_rows": [
        "row_id", "dataset_id", "source_file", "line_no", "features", "event_time", "loaded_at",
    ],
    "label_rows": ["row_id", "dataset_id", "label", "labeled_at", "origin"],
    "raw_lines": ["file_path", "line_no", "text"],
    "weight_files": ["check_id", "stem", "alpha", "bias_first", "weights"],
    "models": [
        "model_id", "dataset_id", "family", "solver", "alpha", "bias", "weights", "gaussian",
        "strict", "updates", "converged", "trained_at", "tag",
    ],
    "fit_traces": ["model_id", "run", "step", "elapsed_s", "weights", "logged_at"],
    "experiments": [
        "experiment_id", "dataset_id", "kind", "reps", "seed", "size_start", "n_sizes",
        "rounding", "alpha", "batch_sizes", "max_updates", "created_at",
    ],
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; ``columns`` narrows the scan to what the caller uses."""
    df = spark.read.parquet(table_path(base, name))
    if columns is not None:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy access to the tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        ensure_package_on_workers(spark)
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_COLUMNS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

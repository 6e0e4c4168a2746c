"""Published tables: committed whole, read back, unchanged by a rerun."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dichot import catalog

SCHEMA = "k bigint, `odd name` string, x array<double>, t timestamp_ntz, s struct<a:int>"
ROWS = [
    (1, "a", [1.0, float("nan"), None], dt.datetime(2026, 1, 1), (1,)), (1, None, [], None, None),
    (None, "b/=%", None, None, (None,)), (2, "c", [-0.0], None, None), (2, "c", [-0.0], None, None),
]


JOBS = {
    "clean_feature_rows": ["clean", "quarantine"], "current_labels": ["newest"], "build_training_table": [""], "validate_models": [""],
    "ingest_csv_pairs": ["rows", "quarantine", "counts"], "write_weights": [""], "score_feature_rows_batch": [""], "retrain_and_register": [""],
}


def test_newer_labels_win_and_older_deliveries_change_nothing(spark, scratch, tmp_path):
    rows = [(1, 5, 0, 1), (1, 5, 1, 3), (2, 5, 1, 2), (2, 5, 7, 4), (3, 5, 0, 1)]
    schema = "row_id bigint, dataset_id bigint, label int, day int"
    labels = spark.createDataFrame(rows, schema).withColumn("labeled_at", F.expr("timestamp_ntz'2026-01-01' + make_dt_interval(day)"))
    labels = labels.withColumn("origin", F.lit("file")).drop("day")
    for i, part in enumerate((labels.where("row_id < 3"), labels.where("label = 0"))):
        part.write.parquet(f"{tmp_path}/{i}/label_rows.parquet")
    for delivery, want in ((0, {1: 1}), (1, {1: 1, 3: 0}), (0, {1: 1, 3: 0})):
        found = catalog.current_labels(spark, f"{tmp_path}/{delivery}", scratch)
        assert {r["row_id"]: r["label"] for r in found.collect()} == want

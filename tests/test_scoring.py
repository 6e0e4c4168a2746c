"""Scoring expressions: sigmoid extremes, thresholds, Gaussian densities and log odds."""

import math
import tracemalloc

import numpy as np

from dichot.functions.arrays import all_finite, decision, dot, sigmoid
from dichot.operators.scoring import scorable, score_rows


def test_sigmoid_and_decision_edges(spark):
    df = spark.createDataFrame([(-1000.0,), (0.0,), (1000.0,), (float("nan"),)], "z double")
    out = df.select(sigmoid("z").alias("p")).select(
        "p", decision("p", False).alias("loose"), decision("p", True).alias("strict")
    ).collect()
    assert out[0]["p"] == 0.0 and out[1]["p"] == 0.5 and out[2]["p"] == 1.0
    assert [r["loose"] for r in out] == [0, 1, 1, 0]
    assert [r["strict"] for r in out] == [0, 0, 1, 0]


def test_dot_and_finite_checks(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0], [3.0, 4.0]), ([1.0], [1.0, 2.0]), ([1.0, float("inf")], [0.0, 0.0]), ([None, 1.0], [1.0, 1.0])],
        "a array<double>, b array<double>",
    )
    rows = df.select(dot("a", "b").alias("d"), all_finite("a").alias("f")).collect()
    assert rows[0]["d"] == 11.0 and rows[1]["d"] is None
    assert [r["f"] for r in rows] == [True, True, False, False]


MODELS = (
    "model_id long, dataset_id long, family string, strict boolean, bias double, weights array<double>, "
    "gaussian struct<priors: array<double>, means: array<array<double>>, cov: array<array<double>>>"
)
ROWS = "row_id long, dataset_id long, features array<double>"


def test_zero_prior_gives_infinite_log_odds(spark):
    saved = {"priors": [1.0, 0.0], "means": [[0.0], [1.0]], "cov": [[1.0]]}
    model = spark.createDataFrame([(8, 1, "gaussian", False, None, None, saved)], MODELS)
    scored = score_rows(spark.createDataFrame([(0, 1, [0.5])], ROWS), scorable(model)).first()
    assert scored["z"] == -math.inf and scored["probability"] == 0.0 and scored["prediction"] == 0


def test_scoring_with_many_models_is_dealt_out_by_pairs(spark, monkeypatch):
    monkeypatch.setattr("dichot.operators.joins.PAIRS_PER_TASK", 40)
    rows = spark.range(50).selectExpr("id AS row_id", "1L AS dataset_id", "array(id - 20D) AS features")
    models = spark.range(40).selectExpr(
        "id AS model_id", "1L AS dataset_id", "'logistic' AS family", "false AS strict", "1D AS bias", "array(1D, cast(id AS double)) AS weights"
    )
    found = score_rows(rows, models, many_models=True).selectExpr("row_id", "model_id", "z", "spark_partition_id() AS part").toPandas()
    assert len(found) == found[["row_id", "model_id"]].drop_duplicates().shape[0] == 2_000
    assert (found["z"] == found["row_id"] - 20 + found["model_id"]).all()
    assert found["part"].value_counts().max() <= 500

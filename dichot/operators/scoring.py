"""Scoring rows with saved models (JVM expressions over a salted join)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dichot.functions.arrays import decision, dot, sigmoid, with_bias
from dichot.operators.gaussian import linear_weights
from dichot.operators.joins import all_pairs_join, salted_join
from dichot.operators.models import GAUSSIAN, LOGISTIC

MODEL_COLUMNS = ["model_id", "dataset_id", "family", "strict", "bias", "weights"]


def scorable(valid: DataFrame) -> DataFrame:
    """Valid models of both families as linear forms: weights with the constant last, and what it multiplies."""
    logit = valid.where(F.col("family") == F.lit(LOGISTIC)).select(*MODEL_COLUMNS)
    gauss = valid.where(F.col("family") == F.lit(GAUSSIAN)).withColumn("weights", linear_weights()).withColumn("bias", F.lit(1.0))
    return logit.unionByName(gauss.select(*MODEL_COLUMNS))


def score_rows(rows: DataFrame, models: DataFrame, keep: list[str] | None = None, many_models: bool = False) -> DataFrame:
    """Rows joined to their data set's models with z, probability and prediction.

    ``models`` is in the :func:`scorable` shape. ``keep`` names row columns to
    carry along (row_id and dataset_id always are). With ``many_models`` for a
    data set, the work is dealt out by the number of scores.
    """
    keep = keep or []
    cols = list(dict.fromkeys(["row_id", "dataset_id", "features"] + keep))
    rows = rows.select(*cols)
    joined = all_pairs_join(rows, models, "dataset_id") if many_models else salted_join(rows, models, ["dataset_id"])
    return (
        joined.withColumn("z", dot(with_bias("features", F.col("bias")), F.col("weights")))
        .withColumn("probability", sigmoid("z"))
        .withColumn("prediction", decision("probability", F.col("strict")))
    )

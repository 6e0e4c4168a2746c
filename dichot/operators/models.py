"""Saved models: validation, current and production models, weight export.

A saved model is usable for scoring only when its parameters fit its data
set: a logistic model needs a bias constant and d + 1 finite weights; a
Gaussian model needs two finite priors, two finite means of length d and a
finite d x d covariance. Invalid models are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dichot.functions.arrays import all_finite

LOGISTIC = "logistic"
GAUSSIAN = "gaussian"


def _gaussian_reason(g: Column, w: Column) -> Column:
    pri, means, cov = g["priors"], g["means"], g["cov"]
    missing = (
        g.isNull() | pri.isNull() | means.isNull() | cov.isNull()
        | F.exists(means, lambda m: m.isNull()) | F.exists(cov, lambda r: r.isNull())
    )
    wrong = (
        (F.size(pri) != 2) | (F.size(means) != 2) | (F.size(cov) != w)
        | F.exists(means, lambda m: F.size(m) != w) | F.exists(cov, lambda r: F.size(r) != w)
    )
    finite = all_finite(pri) & F.forall(means, lambda m: all_finite(m)) & F.forall(cov, lambda r: all_finite(r))
    return F.when(missing, F.lit("missing")).when(wrong, F.lit("wrong_length")).when(~finite, F.lit("non_finite"))


def _logistic_reason(weights: Column, bias: Column, w: Column) -> Column:
    return (
        F.when(weights.isNull() | bias.isNull(), F.lit("missing"))
        .when(F.size(weights) != w + F.lit(1), F.lit("wrong_length"))
        .when(~all_finite(weights) | ~(bias.isNotNull() & ~F.isnan(bias) & (F.abs(bias) != F.lit(float("inf")))), F.lit("non_finite"))
    )


def model_reason() -> Column:
    """First validation failure of a model row joined to its data set's width."""
    w = F.col("width")
    fam = F.col("family")
    return (
        F.when(w.isNull(), F.lit("missing"))
        .when(fam == F.lit(LOGISTIC), _logistic_reason(F.col("weights"), F.col("bias"), w))
        .when(fam == F.lit(GAUSSIAN), _gaussian_reason(F.col("gaussian"), w))
        .otherwise(F.lit("unknown_family"))
    )


def classify_models(models: DataFrame, datasets: DataFrame) -> DataFrame:
    """Every model with its data set's width and its invalidity reason (null when valid)."""
    widths = datasets.select("dataset_id", F.col("width").cast("int").alias("width"))
    return models.join(widths, "dataset_id", "left").withColumn("reason", model_reason())


def validate_models(models: DataFrame, datasets: DataFrame) -> DataFrame:
    """model_id, dataset_id, family, valid, reason."""
    return classify_models(models, datasets).select(
        "model_id", "dataset_id", "family", F.col("reason").isNull().alias("valid"), "reason"
    )


def valid_models(models: DataFrame, datasets: DataFrame) -> DataFrame:
    """Models that pass validation, with ``width``."""
    return classify_models(models, datasets).where(F.col("reason").isNull()).drop("reason")


def quarantined_models(models: DataFrame, datasets: DataFrame) -> DataFrame:
    """The invalid models with their reasons, for scoring jobs to skip."""
    return validate_models(models, datasets).where(~F.col("valid")).drop("valid")


def latest_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the latest trained_at per key, ties to the smaller model_id.

    An aggregate (with map-side combining), not a window, so a data set with
    a huge number of models never lands in one task.
    """
    others = [c for c in df.columns if c not in keys]
    order = F.struct(F.col("trained_at"), (-F.col("model_id")).alias("_neg_id"))
    return df.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_m")).select(*keys, "_m.*")


def current_models(models: DataFrame, datasets: DataFrame) -> DataFrame:
    """The latest valid model of each family for every data set."""
    v = valid_models(models, datasets).select("dataset_id", "family", "model_id", "trained_at")
    return latest_per(v, ["dataset_id", "family"]).select("dataset_id", "family", "model_id", "trained_at")


def current_of_family(models: DataFrame, datasets: DataFrame, family: str) -> DataFrame:
    """The full row of each data set's latest valid model of one family."""
    v = valid_models(models, datasets).where(F.col("family") == F.lit(family))
    return latest_per(v, ["dataset_id"])


def is_prod(tag: str = "tag") -> Column:
    return F.lower(F.trim(F.col(tag))) == F.lit("prod")


def production_models(models: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each data set's production model: valid, tagged prod, latest, either family."""
    v = valid_models(models, datasets).where(is_prod())
    return latest_per(v, ["dataset_id"])


def long_weights(models: DataFrame) -> DataFrame:
    """Long form of every stored weight vector: model_id, term, weight."""
    return models.where(F.col("weights").isNotNull()).select(
        "model_id", F.posexplode("weights").alias("term", "weight")
    ).select("model_id", F.col("term").cast("int"), "weight")

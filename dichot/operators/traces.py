"""Fit traces: weight changes, timing, gaps and accuracy per checkpoint.

A trace row is one logged checkpoint (model_id, run, step) of a fit. Exact
repeats are dropped first. Windows are keyed by (model_id, run), so even the
model with a tenth of all checkpoints spreads over its many runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dichot.functions.arrays import all_finite, distance, l2_norm
from dichot.operators.beside import confusion

KEY = ["model_id", "run", "step"]


def distinct_checkpoints(fit_traces: DataFrame) -> DataFrame:
    """One row per (model_id, run, step); rows equal in those are copies."""
    return fit_traces.dropDuplicates(KEY)


def weight_change(fit_traces: DataFrame) -> DataFrame:
    """|w - w_prev| / |w_prev| between consecutive logged checkpoints of each run."""
    w = Window.partitionBy("model_id", "run").orderBy("step")
    t = distinct_checkpoints(fit_traces).select(*KEY, "weights")
    t = t.withColumn("prev_step", F.lag("step").over(w)).withColumn("_prev_w", F.lag("weights").over(w))
    den = l2_norm("_prev_w")
    change = F.when(F.col("prev_step").isNotNull() & (den != F.lit(0.0)), distance("weights", "_prev_w") / den)
    return t.select("model_id", "run", "step", F.col("prev_step").cast("int"), change.alias("change"))


def mean_elapsed(fit_traces: DataFrame) -> DataFrame:
    """Mean elapsed seconds per (model_id, step) over the runs that logged it with a time."""
    t = distinct_checkpoints(fit_traces)
    return t.groupBy("model_id", "step").agg(
        F.count("elapsed_s").alias("n_runs"), F.avg("elapsed_s").alias("mean_elapsed_s")
    )


def expected_steps(solver: F.Column, last: F.Column) -> F.Column:
    """Steps a run up to ``last`` should have logged: every step for newton, else 0, 1, 11, 21, ..."""
    every = F.sequence(F.lit(0), last)
    sparse = F.concat(
        F.array(F.lit(0)),
        F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(10))).otherwise(F.array().cast("array<int>")),
    )
    return F.when(solver == F.lit("newton"), every).otherwise(sparse)


def trace_gaps(fit_traces: DataFrame, models: DataFrame) -> DataFrame:
    """Every expected checkpoint a logged run did not log."""
    t = distinct_checkpoints(fit_traces).select(*KEY)
    runs = t.groupBy("model_id", "run").agg(F.max("step").alias("_last"))
    solvers = models.where(F.col("solver").isin("newton", "gd", "sgd")).select("model_id", "solver")
    expected = runs.join(solvers, "model_id").select(
        "model_id", "run", F.explode(expected_steps(F.col("solver"), F.col("_last"))).alias("step")
    )
    return expected.join(t, KEY, "left_anti").select("model_id", "run", F.col("step").cast("int").alias("missing_step"))


def convergence_curve(fit_traces: DataFrame, models: DataFrame, datasets: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Test accuracy of every usable logged checkpoint.

    A checkpoint is usable when its weights have the data set's width + 1
    entries, all finite, and its model has a bias constant.
    """
    widths = datasets.select("dataset_id", F.col("width").cast("int").alias("width"))
    meta = models.select("model_id", "dataset_id", "bias", "strict").join(widths, "dataset_id")
    cps = (
        distinct_checkpoints(fit_traces).select(*KEY, "weights")
        .join(meta, "model_id")
        .where(F.col("bias").isNotNull() & (F.size("weights") == F.col("width") + 1) & all_finite("weights"))
        .select(*KEY, "dataset_id", "weights", "bias", "strict")
    )
    counts = confusion(test_rows.select("row_id", "dataset_id", "features", "label"), cps, KEY)
    n_test = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return counts.select(
        "model_id", F.col("run").cast("int"), F.col("step").cast("int"), n_test.alias("n_test"), ((F.col("tp") + F.col("tn")) / n_test).alias("accuracy")
    )

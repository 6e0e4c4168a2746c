"""Ready-made jobs over a folder of the service's tables.

Each function takes a session and the folder holding the ``*.parquet``
tables and returns the job's result as a DataFrame. The functions compose
the operators of :mod:`dichot.operators`; they are the documented entry
points of the library (see the README for what each returns).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dichot.plans import backtest, experiments, holdout, jobs
from dichot.operators import beside, cleaning, gaussian, logistic, metrics, models, profiling, scoring, splits, traces, training
from dichot.operators.kernels import KernelModel, logistic_sums, unpack_triu
from dichot.session import laid_out, reliable_checkpoint
from dichot.sources import csv_lines
from dichot.sources.published import fresh_folder, publish, read_published
from dichot.sources.tables import Tables

# ---------------------------------------------------------------- shared inputs


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return training.labelled_set(t.feature_rows, t.label_rows, t.datasets)


def _labelled_unranked(spark: SparkSession, base: str) -> DataFrame:
    """The same rows without their positions, for jobs in which file order plays no part."""
    t = Tables(spark, base)
    return training.labelled_rows(t.feature_rows, t.label_rows, t.datasets)


def _keys(spark: SparkSession, base: str) -> DataFrame:
    """The labelled rows with their positions but without features, for jobs that only pick rows."""
    t = Tables(spark, base)
    return training.labelled_set(t.feature_rows, t.label_rows, t.datasets, vectors=False)


def _clean(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cleaning.clean_feature_rows(t.feature_rows, t.datasets)


def _spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster by data set before a fit scans them many times."""
    return laid_out(df, "dataset_id")


def _head_train(spark: SparkSession, base: str, rounding: str = "floor") -> DataFrame:
    """Checkpointed training rows of the head split: dataset_id, row_id, train_pos, features, label, t."""
    split = splits.with_head_split(_labelled(spark, base), rounding)
    train = split.where(~F.col("is_test")).select("dataset_id", "row_id", "train_pos", "features", "label", "t")
    return reliable_checkpoint(_spread(train), cache=True)


# ---------------------------------------------------------------- cleaning and tables


def clean_feature_rows(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean rows by data set, and the unusable ones with their reasons to ``quarantine`` beside them."""
    t, out = Tables(spark, base), out_dir or fresh_folder(spark, "feature-rows")
    publish(cleaning.quarantined_feature_rows(t.feature_rows, t.datasets), f"{out}/quarantine")
    return publish(_clean(spark, base), f"{out}/clean", ["dataset_id"])


def current_labels(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge the deliveries into the table of newest labels and return those that are 0 or 1."""
    out = f"{out_dir or fresh_folder(spark, 'labels')}/newest"
    merged = cleaning.upsert_current_labels(read_published(spark, out), Tables(spark, base).label_rows)
    return cleaning.current_labels(publish(merged, out))


def build_training_table(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled rows with their positions by data set."""
    t = Tables(spark, base)
    table = training.build_training_table(t.feature_rows, t.label_rows, t.datasets)
    return publish(table, out_dir or fresh_folder(spark, "training"), ["dataset_id"])


def attach_labels(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return training.attach_labels(t.feature_rows, t.label_rows, t.datasets)


def number_rows(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return training.number_rows(t.feature_rows, t.datasets)


def filter_class(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    return training.filter_class(_labelled_unranked(spark, base), k)


def add_bias(spark: SparkSession, base: str, bias: float = 1.0) -> DataFrame:
    return training.add_bias(_labelled_unranked(spark, base), bias)


# ---------------------------------------------------------------- splits


def head_split(spark: SparkSession, base: str) -> DataFrame:
    return splits.head_split(_keys(spark, base), "floor")


def random_split(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    return splits.random_split(_keys(spark, base), seed)


def repeated_splits(spark: SparkSession, base: str, seed: int = 7, reps: int = 30) -> DataFrame:
    return splits.repeated_splits(_keys(spark, base), seed, reps)


def take_prefix(spark: SparkSession, base: str, m: int = 100) -> DataFrame:
    return splits.take_prefix(_keys(spark, base), m)


def nested_prefixes(spark: SparkSession, base: str, start: int = 65, step: int = 50) -> DataFrame:
    return splits.nested_prefixes(_keys(spark, base), start, step)


def sample_batches(spark: SparkSession, base: str, seed: int = 11, steps: int = 501, batch: int = 10) -> DataFrame:
    return splits.sample_batches(_keys(spark, base), seed, steps, batch)


# ---------------------------------------------------------------- class statistics


def class_priors(spark: SparkSession, base: str) -> DataFrame:
    ls = _labelled_unranked(spark, base)
    counts = ls.groupBy("dataset_id", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("dataset_id").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "dataset_id").select(
        "dataset_id", F.col("label").cast("int"), "n", (F.col("n") / F.col("_total")).alias("prior")
    )


def class_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean vector per (dataset_id, label): per-position averages, re-packed in order."""
    ls = _labelled_unranked(spark, base).select("dataset_id", "label", "features")
    n = ls.groupBy("dataset_id", "label").agg(F.count(F.lit(1)).alias("n"))
    per_pos = ls.select("dataset_id", "label", F.posexplode("features").alias("i", "x")).groupBy(
        "dataset_id", "label", "i"
    ).agg(F.avg("x").alias("m"))
    packed = per_pos.groupBy("dataset_id", "label").agg(
        F.array_sort(F.collect_list(F.struct("i", "m"))).alias("_pm")
    )
    return packed.join(n, ["dataset_id", "label"]).select(
        "dataset_id", F.col("label").cast("int"), "n", F.transform("_pm", lambda s: s["m"]).alias("mean")
    )


def _covariance_rows(spark: SparkSession, base: str, ridge: float) -> DataFrame:
    ls = reliable_checkpoint(_spread(_labelled_unranked(spark, base).select("dataset_id", "row_id", "features", "label")))
    shapes = [s for s in gaussian.group_shapes(ls, ["dataset_id"]) if s[1] >= 2]
    moments = gaussian.grouped_moments(ls, ["dataset_id"], shapes)
    mats = [
        (int(ds), gaussian.params_from_moments(mom, ridge).cov.tolist()) for (ds,), mom in sorted(moments.items())
    ]
    return _matrix_rows(spark, mats, "dataset_id")


def _matrix_rows(spark: SparkSession, mats: list[tuple[int, list]], key: str) -> DataFrame:
    """(key, i, j, value) rows of one square matrix per key.

    Only the matrices leave the driver; Spark expands them to one row per entry.
    """
    packed = spark.createDataFrame(mats, f"{key} long, m array<array<double>>")
    rows = packed.select(key, F.posexplode("m").alias("i", "_row"))
    return rows.select(key, F.col("i").cast("int"), F.posexplode("_row").alias("j", "value")).select(
        key, "i", F.col("j").cast("int"), "value"
    )


def covariance(spark: SparkSession, base: str) -> DataFrame:
    return _covariance_rows(spark, base, 0.0)


def ridge_covariance(spark: SparkSession, base: str) -> DataFrame:
    return _covariance_rows(spark, base, gaussian.RIDGE)


# ---------------------------------------------------------------- fits


def fit_gaussian(spark: SparkSession, base: str) -> DataFrame:
    return gaussian.fit_gaussian(_head_train(spark, base))


def _logistic_models(train: DataFrame, bias: float = 1.0) -> tuple[list[KernelModel], dict[int, int]]:
    shapes = gaussian.group_shapes(train, ["dataset_id"])
    keys = [s[0] for s in shapes]
    ms = logistic.zero_models(keys, [s[2] for s in shapes], bias)
    return ms, {m.idx: s[1] for m, s in zip(ms, shapes)}


FIT_SCHEMA = T.StructType([
    T.StructField("dataset_id", T.LongType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("updates", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
])


def _fit_rows(states) -> list[tuple]:
    return [(int(s.model.key[0]), s.weights.tolist(), int(s.updates), bool(s.converged)) for s in states]


def fit_logistic_newton(spark: SparkSession, base: str) -> DataFrame:
    train = _head_train(spark, base)
    ms, _ = _logistic_models(train)
    states = logistic.fit_newton(train, ms, ["dataset_id"])
    return spark.createDataFrame(_fit_rows(states), FIT_SCHEMA)


def fit_logistic_newton_draft(spark: SparkSession, base: str) -> DataFrame:
    """The draft settings: test set ceil(n/3), bias constant 30, alpha 0.13, ties stop."""
    train = _head_train(spark, base, "ceil")
    ms, _ = _logistic_models(train, bias=30.0)
    states = logistic.fit_newton(train, ms, ["dataset_id"], alpha_of=lambda m: 0.13, ties_stop=True)
    schema = T.StructType(FIT_SCHEMA.fields + [T.StructField("bias", T.DoubleType())])
    return spark.createDataFrame([r + (30.0,) for r in _fit_rows(states)], schema)


def fit_logistic_gd(spark: SparkSession, base: str) -> DataFrame:
    train = _head_train(spark, base)
    ms, sizes = _logistic_models(train)
    states = logistic.fit_gd(train, ms, ["dataset_id"], rate_of=lambda s: 1.0 / sizes[s.model.idx])
    return spark.createDataFrame(_fit_rows(states), FIT_SCHEMA)


def _sgd_batches(train: DataFrame, seed: int, updates: int, batch: int, key: str = "dataset_id") -> DataFrame:
    sizes = train.groupBy(key).agg(F.first("t").alias("t"))
    plan = splits.batch_plan(sizes, key, seed, updates, batch)
    rows = train.select(key, F.col("train_pos").alias("pos"), "row_id", "features", "label")
    return plan.join(rows, [key, "pos"]).withColumn("step", (F.col("step") + 1).cast("int"))


def fit_logistic_sgd(spark: SparkSession, base: str, seed: int = 11, iterations: int = 500, batch: int = 10) -> DataFrame:
    train = _head_train(spark, base)
    updates = iterations + 1
    drawn = _sgd_batches(train, seed, updates, batch).withColumn("fit", F.col("dataset_id")).withColumn(
        "alpha", F.lit(logistic.ALPHA)
    ).withColumn("bias", F.lit(1.0))
    trace = logistic.sgd_fold(drawn, "alpha", "bias")
    last = trace.groupBy("fit").agg(F.max_by("weights", "step").alias("weights"), F.max("step").alias("updates"))
    return last.select(F.col("fit").alias("dataset_id"), "weights", F.col("updates").cast("int"))


def training_trace(spark: SparkSession, base: str) -> DataFrame:
    train = _head_train(spark, base)
    ms, _ = _logistic_models(train)
    states = logistic.fit_newton(train, ms, ["dataset_id"])
    rows = [(int(s.model.key[0]), int(step), w.tolist(), float(el)) for s in states for step, el, w in s.trace]
    return spark.createDataFrame(rows, "dataset_id long, step int, weights array<double>, elapsed_s double")


# ---------------------------------------------------------------- saved models


def validate_models(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Check every saved model and write the invalid ones with their reasons, for scoring jobs to skip."""
    t = Tables(spark, base)
    publish(models.quarantined_models(t.models, t.datasets), out_dir or fresh_folder(spark, "invalid-models"))
    return models.validate_models(t.models, t.datasets)


def current_models(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return models.current_models(t.models, t.datasets)


def write_weights(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write every saved weight vector in long form and return the rows read back."""
    return publish(models.long_weights(Tables(spark, base).models), out_dir or fresh_folder(spark, "weights"))


def _current_scored(spark: SparkSession, base: str, family: str) -> DataFrame:
    t = Tables(spark, base)
    cur = models.current_of_family(t.models, t.datasets, family)
    return scoring.score_rows(_clean(spark, base), scoring.scorable(cur))


def linear_score(spark: SparkSession, base: str) -> DataFrame:
    return _current_scored(spark, base, models.LOGISTIC).select("row_id", "model_id", "z")


def class_probability(spark: SparkSession, base: str) -> DataFrame:
    return _current_scored(spark, base, models.LOGISTIC).select("row_id", "model_id", "probability")


def apply_threshold(spark: SparkSession, base: str) -> DataFrame:
    return _current_scored(spark, base, models.LOGISTIC).select("row_id", "model_id", "prediction")


def predict_logistic(spark: SparkSession, base: str) -> DataFrame:
    return _current_scored(spark, base, models.LOGISTIC).select("row_id", "model_id", "probability", "prediction")


def posterior_log_odds(spark: SparkSession, base: str) -> DataFrame:
    return _current_scored(spark, base, models.GAUSSIAN).select("row_id", "model_id", F.col("z").alias("log_odds"))


def predict_gaussian(spark: SparkSession, base: str) -> DataFrame:
    return _current_scored(spark, base, models.GAUSSIAN).select("row_id", "model_id", "probability", "prediction")


def gaussian_density(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return beside.gaussian_log_densities(_clean(spark, base), models.current_of_family(t.models, t.datasets, models.GAUSSIAN))


# ---------------------------------------------------------------- accuracy of saved models


def _test_rows(spark: SparkSession, base: str) -> DataFrame:
    split = splits.with_head_split(_labelled(spark, base), "floor")
    return split.where(F.col("is_test")).select("row_id", "dataset_id", "features", "label")


def _confusion(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return metrics.confusion_table(_test_rows(spark, base), models.valid_models(t.models, t.datasets))


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    return metrics.accuracy(_confusion(spark, base))


def error_rate(spark: SparkSession, base: str) -> DataFrame:
    return metrics.error_rate(_confusion(spark, base))


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    return metrics.confusion_counts(_confusion(spark, base))


def curve_summary(spark: SparkSession, base: str) -> DataFrame:
    return metrics.curve_summary(metrics.accuracy(_confusion(spark, base)), Tables(spark, base).models)


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return metrics.model_leaderboard(metrics.accuracy(_confusion(spark, base)), Tables(spark, base).models)


def score_models(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    valid = models.valid_models(t.models, t.datasets).where(F.col("family") == F.lit(models.LOGISTIC))
    scored = scoring.score_rows(_test_rows(spark, base), scoring.scorable(valid), keep=["label"], many_models=True)
    return scored.select("model_id", "row_id", "probability", "prediction", "label")


# ---------------------------------------------------------------- gradient and Hessian of saved models


def _current_logistic_sums(spark: SparkSession, base: str, hessian: bool):
    t = Tables(spark, base)
    cur = models.current_of_family(t.models, t.datasets, models.LOGISTIC).select(
        "model_id", "dataset_id", "weights", "bias", "alpha"
    ).collect()
    ls = reliable_checkpoint(_spread(_labelled_unranked(spark, base).select("dataset_id", "row_id", "features", "label")))
    kms = [
        KernelModel(i, (int(r["dataset_id"]),), weights=np.array(r["weights"], dtype=float), bias=float(r["bias"]),
                    extra={"model_id": int(r["model_id"]), "alpha": None if r["alpha"] is None else float(r["alpha"])})
        for i, r in enumerate(cur)
    ]
    return kms, logistic_sums(ls, kms, ["dataset_id"], hessian=hessian)


def logistic_gradient(spark: SparkSession, base: str) -> DataFrame:
    kms, sums = _current_logistic_sums(spark, base, hessian=False)
    rows = []
    for m in kms:
        k = len(m.weights)
        vec = sums.get(m.idx, np.zeros(1 + k))
        alpha = m.extra["alpha"]
        g = vec[1:1 + k] + (alpha if alpha is not None else np.nan) * m.weights
        rows.extend((m.extra["model_id"], i, None if alpha is None else float(g[i])) for i in range(k))
    return spark.createDataFrame(rows, "model_id long, term int, value double")


def logistic_hessian(spark: SparkSession, base: str) -> DataFrame:
    kms, sums = _current_logistic_sums(spark, base, hessian=True)
    mats = []
    for m in kms:
        k = len(m.weights)
        vec = sums.get(m.idx, np.zeros(1 + k + k * (k + 1) // 2))
        alpha = m.extra["alpha"]
        h = (unpack_triu(vec[1 + k:], k) + (0.0 if alpha is None else alpha) * np.eye(k)).tolist()
        if alpha is None:
            for i in range(k):
                h[i][i] = None
        mats.append((m.extra["model_id"], h))
    return _matrix_rows(spark, mats, "model_id")


# ---------------------------------------------------------------- traces


def weight_change(spark: SparkSession, base: str) -> DataFrame:
    return traces.weight_change(Tables(spark, base).fit_traces)


def mean_elapsed(spark: SparkSession, base: str) -> DataFrame:
    return traces.mean_elapsed(Tables(spark, base).fit_traces)


def trace_gaps(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return traces.trace_gaps(t.fit_traces, t.models)


def convergence_curve(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return traces.convergence_curve(t.fit_traces, t.models, t.datasets, _test_rows(spark, base))


# ---------------------------------------------------------------- reports


def table_shape(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return profiling.table_shape(t.feature_rows, t.datasets)


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return profiling.data_quality_report(t.feature_rows, t.label_rows, t.datasets)


def late_arrivals_report(spark: SparkSession, base: str) -> DataFrame:
    return profiling.late_arrivals_report(Tables(spark, base).feature_rows)


def label_flip_report(spark: SparkSession, base: str) -> DataFrame:
    return profiling.label_flip_report(Tables(spark, base).label_rows)


def feature_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.feature_profile(Tables(spark, base).feature_rows)


def approx_feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return profiling.approx_feature_quantiles(_clean(spark, base))


def approx_distinct_samples(spark: SparkSession, base: str) -> DataFrame:
    return profiling.approx_distinct_samples(Tables(spark, base).feature_rows)


# ---------------------------------------------------------------- delivered CSV files


def read_features(spark: SparkSession, base: str) -> DataFrame:
    return csv_lines.read_features(Tables(spark, base).raw_lines)


def read_labels(spark: SparkSession, base: str) -> DataFrame:
    return csv_lines.read_labels(Tables(spark, base).raw_lines)


def ingest_csv_pairs(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the aligned rows; beside them the rejected lines with their reasons and the line counts of each pair."""
    out = out_dir or fresh_folder(spark, "csv-pairs")
    lines = reliable_checkpoint(csv_lines.classify_line_pairs(Tables(spark, base).raw_lines))
    publish(csv_lines.rejected_lines(lines), f"{out}/quarantine")
    publish(csv_lines.line_counts(lines), f"{out}/counts")
    return publish(csv_lines.accepted_lines(lines), f"{out}/rows")


def raw_file_report(spark: SparkSession, base: str) -> DataFrame:
    return csv_lines.raw_file_report(Tables(spark, base).raw_lines)


# ---------------------------------------------------------------- experiments


def _experiment_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    ls = reliable_checkpoint(_spread(_labelled(spark, base)))
    return ls, Tables(spark, base).experiments


def repeated_holdout(spark: SparkSession, base: str) -> DataFrame:
    return experiments.repeated_holdout(*_experiment_inputs(spark, base))


def learning_curve_gaussian(spark: SparkSession, base: str) -> DataFrame:
    return experiments.learning_curve_gaussian(*_experiment_inputs(spark, base))


def learning_curve_logistic(spark: SparkSession, base: str) -> DataFrame:
    return experiments.learning_curve_logistic(*_experiment_inputs(spark, base))


def compare_classifiers(spark: SparkSession, base: str) -> DataFrame:
    return experiments.compare_classifiers(*_experiment_inputs(spark, base))


def learning_curve_timing(spark: SparkSession, base: str) -> DataFrame:
    return experiments.learning_curve_timing(*_experiment_inputs(spark, base))


def compare_solvers(spark: SparkSession, base: str) -> DataFrame:
    return experiments.compare_solvers(*_experiment_inputs(spark, base))


def batch_size_sweep(spark: SparkSession, base: str) -> DataFrame:
    return experiments.batch_size_sweep(*_experiment_inputs(spark, base))


def learning_rate_sweep(spark: SparkSession, base: str) -> DataFrame:
    return experiments.learning_rate_sweep(*_experiment_inputs(spark, base))


def run_experiments(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run all registered experiments into ``out_dir`` (a fresh folder under the checkpoint folder by default)."""
    ls, exps = _experiment_inputs(spark, base)
    return experiments.run_experiments(ls, exps, out_dir or experiments.fresh_results_dir(spark))


# ---------------------------------------------------------------- fits judged on held-out rows


def _head_split(spark: SparkSession, base: str) -> DataFrame:
    """Checkpointed rows of the data sets that have test rows, with is_test and train_pos."""
    split = splits.with_head_split(_labelled(spark, base), "floor").where(F.col("n") > F.col("t"))
    return reliable_checkpoint(_spread(split.select("dataset_id", "row_id", "is_test", "train_pos", "features", "label")), cache=True)


def predict_holdout(spark: SparkSession, base: str) -> DataFrame:
    return holdout.predict_holdout(_head_split(spark, base))


def classifier_differences(spark: SparkSession, base: str) -> DataFrame:
    return holdout.classifier_differences(_head_split(spark, base), Tables(spark, base).datasets)


def suspect_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labels that both classifiers contradict when fitted without the row."""
    rows = _labelled(spark, base).select("dataset_id", "row_id", "pos", "features", "label")
    return holdout.suspect_labels(reliable_checkpoint(_spread(rows), cache=True))


def monthly_backtest(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return backtest.monthly_backtest(t.feature_rows, t.label_rows, t.datasets)


def tune_penalty(spark: SparkSession, base: str) -> DataFrame:
    return holdout.tune_penalty(_head_split(spark, base))


def evaluate_csv_pairs(spark: SparkSession, base: str) -> DataFrame:
    return holdout.evaluate_pairs(csv_lines.ingest_csv_pairs(Tables(spark, base).raw_lines))


def newton_check_weights(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return holdout.check_weights(csv_lines.ingest_csv_pairs(t.raw_lines), t.weight_files)


# ---------------------------------------------------------------- production jobs


def production_model_report(spark: SparkSession, base: str) -> DataFrame:
    """Size, calibration, accuracy and exact AUC of each production model over its data set's labelled rows."""
    t = Tables(spark, base)
    prod = scoring.scorable(models.production_models(t.models, t.datasets))
    return metrics.score_report(scoring.score_rows(_labelled_unranked(spark, base), prod, keep=["label"]))


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return profiling.feature_drift(_clean(spark, base), models.production_models(t.models, t.datasets))


def promote_models(spark: SparkSession, base: str, registry_path: str | None = None) -> DataFrame:
    """Refit the production models and register those that predict the test rows better, tagged prod."""
    t = Tables(spark, base)
    prod = models.production_models(t.models, t.datasets)
    above = t.models.agg(F.max("model_id")).first()[0] or 0
    return holdout.promote(_head_split(spark, base), prod, registry_path or fresh_folder(spark, "registry"), above)


def score_feature_rows_batch(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the production models' predictions by data set; a rerun takes the place of the previous output."""
    return publish(_production_scores(spark, base), out_dir or fresh_folder(spark, "predictions"), ["dataset_id"])


def _production_scores(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return jobs.score_with_production(_clean(spark, base), t.models, t.datasets)


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return profiling.approx_quantiles(_production_scores(spark, base), "dataset_id", "probability")


def retrain_and_register(spark: SparkSession, base: str, registry_path: str | None = None) -> DataFrame:
    """Refit both classifiers on all labelled rows and add the fits to the model registry."""
    ls = reliable_checkpoint(_spread(_labelled(spark, base)), cache=True)
    fitted = reliable_checkpoint(jobs.retrain(ls))
    above = Tables(spark, base).models.agg(F.max("model_id")).first()[0] or 0
    jobs.register(fitted, registry_path or fresh_folder(spark, "registry"), above=above)
    return fitted.select("dataset_id", "family", "n", "weights", "updates")

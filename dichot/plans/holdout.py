"""Fits that are judged on rows they have not seen.

Everything starts from rows split by position: ``is_test`` for the first third of a data set and ``train_pos`` for
the others. Both classifiers decide by a linear form of the features, so a fit is a vector with the constant last,
and rows are scored in the JVM or counted by the scoring kernel.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dichot.functions.arrays import decision, dot, sigmoid, with_bias
from dichot.operators import gaussian, logistic, splits
from dichot.operators.joins import salted_join
from dichot.operators.kernels import KernelModel, score_counts
from dichot.operators.models import GAUSSIAN, LOGISTIC
from dichot.operators.ordering import file_order_positions
from dichot.operators.scoring import scorable
from dichot.plans import jobs
from dichot.session import laid_out, reliable_checkpoint

PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)
FOLDS = 5


def _right(counts: np.ndarray | None) -> int:
    """Rows predicted right, from a model's tp, fp, tn and fn."""
    return 0 if counts is None else int(counts[0] + counts[2])


def fit_both(train: DataFrame) -> list[tuple[str, KernelModel]]:
    """Both classifiers of every data set, as linear forms with the bias constant 1."""
    shapes = gaussian.group_shapes(train, ["dataset_id"])
    newton = logistic.fit_newton(train, logistic.zero_models([k for k, _, _ in shapes], [d for _, _, d in shapes]), ["dataset_id"])
    fits = [(LOGISTIC, (s.model.key, s.weights)) for s in newton]
    fits += [(GAUSSIAN, ((k,), np.append(p.v, p.c))) for k, p in gaussian.fit_gaussian_params(train).items()]
    return [(name, KernelModel(i, key, weights=weights)) for i, (name, (key, weights)) in enumerate(fits)]


def predict_holdout(rows: DataFrame) -> DataFrame:
    """Both classifiers' probabilities and decisions for every test row.

    A Gaussian fit that saw one class has an infinite constant and gives exactly 0.0 or 1.0.
    """
    fits = fit_both(rows.where("not is_test"))
    table = rows.sparkSession.createDataFrame(
        [(name, int(m.key[0]), m.weights.tolist()) for name, m in fits], "model string, dataset_id long, weights array<double>"
    )
    test = rows.where("is_test").select("row_id", "dataset_id", "label", "features")
    scored = salted_join(test, table, ["dataset_id"]).withColumn("probability", sigmoid(dot(with_bias("features", 1.0), "weights")))
    return scored.select("model", "row_id", "dataset_id", F.col("label").cast("int"), "probability", decision("probability").alias("prediction"))


# ---------------------------------------------------------------- both classifiers on the same rows


def side_by_side(rows: DataFrame, fits: list[tuple[tuple, np.ndarray, np.ndarray]], keys: list[str]) -> DataFrame:
    """``rows`` with ``gaussian_probability`` and ``logistic_probability`` from the fits (key, Gaussian, logistic) of ``keys``."""
    table = rows.sparkSession.createDataFrame(
        [(*map(int, key), g.tolist(), w.tolist()) for key, g, w in fits],
        ", ".join(f"{k} long" for k in keys) + ", _gaussian array<double>, _logistic array<double>",
    )
    design = with_bias("features", 1.0)
    return salted_join(rows, table, keys).withColumns(
        {f"{name}_probability": sigmoid(dot(design, f"_{name}")) for name in (GAUSSIAN, LOGISTIC)}
    ).drop("_gaussian", "_logistic")


@F.pandas_udf(T.DoubleType())
def sign_test(wins: pd.Series, losses: pd.Series) -> pd.Series:
    """Two-sided p-value that wins and losses are equally likely, exact for any counts; 1 without either.

    Binomial terms are taken relative to the middle one, so none overflows. Those further than 20 roots of the count
    from it are below 1e-300 and left out."""
    out = []
    for a, b in zip(wins, losses, strict=True):
        n, least = int(a + b), int(min(a, b))
        middle = n // 2
        steps = np.arange(min(middle, math.isqrt(n) * 20 + 20))
        terms = np.append(1.0, np.cumprod((middle - steps) / (n - middle + steps + 1.0)))
        total = 2 * terms[::-1].sum() - (n % 2 == 0)
        out.append(min(1.0, 2 * terms[middle - least:][::-1].sum() / total))
    return pd.Series(out, dtype=float)


def classifier_differences(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per data set, the test rows that both, only one or neither classifier predicts right, and a sign test on them."""
    fits = {(name, m.key): m.weights for name, m in fit_both(rows.where("not is_test"))}
    table = [(key, weights, fits[LOGISTIC, key]) for (name, key), weights in fits.items() if name == GAUSSIAN]
    right = {name: decision(f"{name}_probability") == F.col("label") for name in (GAUSSIAN, LOGISTIC)}
    counts = side_by_side(rows.where("is_test"), table, ["dataset_id"]).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(right[GAUSSIAN] & right[LOGISTIC]).alias("both_right"),
        F.count_if(right[GAUSSIAN] & ~right[LOGISTIC]).alias("gaussian_only"),
        F.count_if(~right[GAUSSIAN] & right[LOGISTIC]).alias("logistic_only"),
    )
    return counts.join(datasets.select("dataset_id", "kind", "width"), "dataset_id").select(
        "dataset_id", "kind", "width", "n_test", "both_right", "gaussian_only", "logistic_only",
        sign_test("gaussian_only", "logistic_only").alias("p_value"),
    )


def suspect_labels(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Rows whose label both classifiers contradict, fitted on the other folds of the data set.

    ``rows`` has dataset_id, row_id, pos, features and label; a row's fold is the remainder of its position. The moments
    of each fold are summed once, and a Gaussian fit adds up those of the other folds. Folds whose other folds have
    fewer than 2 rows give no rows.
    """
    dealt = rows.withColumn("fold", F.col("pos") % folds)
    shapes = gaussian.group_shapes(dealt, ["dataset_id", "fold"])
    sizes, width = Counter(), {}
    for (key, _), n, d in shapes:
        sizes[key] += n
        width[key,] = d
    means = gaussian.group_means(dealt, ["dataset_id"], [(key, sizes[key[0]], d) for key, d in width.items()])
    moments = gaussian.grouped_moments(dealt, ["dataset_id", "fold"], shapes, shift_of=lambda k: means[k[:1]])
    plan = [(key, fold) for (key, fold), n, _ in shapes if sizes[key] - n >= 2]
    newton = logistic.fit_newton(
        dealt, [KernelModel(i, (key,), fold=(fold, folds), weights=np.zeros(width[key,] + 1)) for i, (key, fold) in enumerate(plan)],
        ["dataset_id"], rank_col="pos",
    )
    fits = []
    for (key, fold), state in zip(plan, newton, strict=True):
        others = [moments[key, k] for k in range(folds) if k != fold and (key, k) in moments]
        p = gaussian.params_from_moments(reduce(add, others))
        fits.append(((key, fold), np.append(p.v, p.c), state.weights))
    judged = side_by_side(dealt, fits, ["dataset_id", "fold"])
    called = [decision(f"{name}_probability") for name in (GAUSSIAN, LOGISTIC)]
    return judged.where((called[0] != F.col("label")) & (called[1] != F.col("label"))).select(
        "row_id", "dataset_id", F.col("label").cast("int"), "gaussian_probability", "logistic_probability"
    )


# ---------------------------------------------------------------- cross-validation


def tune_penalty(rows: DataFrame, penalties: tuple[float, ...] = PENALTIES, folds: int = FOLDS) -> DataFrame:
    """Rows predicted right while held out, for each penalty, and the test accuracy of the best.

    A train row's fold is the remainder of its position. The fits of all penalties and folds share every pass over the
    rows, each leaving out its fold. Equal counts go to the larger penalty.
    """
    train, test = rows.where("not is_test"), rows.where("is_test")
    shapes = gaussian.group_shapes(train, ["dataset_id"])
    plan = [(key, n, d, alpha, fold) for key, n, d in shapes for alpha in penalties for fold in range(min(folds, n))]
    models = [KernelModel(i, key, fold=(fold, folds), weights=np.zeros(d + 1)) for i, (key, _, d, _, fold) in enumerate(plan)]
    fitted = logistic.fit_newton(train, models, ["dataset_id"], rank_col="train_pos", alpha_of=lambda m: plan[m.idx][3])
    judges = [KernelModel(s.model.idx, s.model.key, fold=s.model.fold, held_out=True, weights=s.weights) for s in fitted]
    counts = score_counts(train, judges, ["dataset_id"], rank_col="train_pos")
    right: dict[tuple, int] = {}
    for i, (key, _, _, alpha, _) in enumerate(plan):
        right[key, alpha] = right.get((key, alpha), 0) + _right(counts.get(i))
    best = {key: max(penalties, key=lambda a: (right[key, a], a)) for key, _, _ in shapes}

    final = logistic.fit_newton(
        train, logistic.zero_models([k for k, _, _ in shapes], [d for _, _, d in shapes]), ["dataset_id"], alpha_of=lambda m: best[m.key]
    )
    tested = score_counts(test, [KernelModel(s.model.idx, s.model.key, weights=s.weights) for s in final], ["dataset_id"])
    accuracy = {s.model.key: _right(tested[s.model.idx]) / float(tested[s.model.idx].sum()) for s in final}
    out = [
        (int(key[0]), alpha, n, right[key, alpha], alpha == best[key], accuracy[key] if alpha == best[key] else None)
        for key, n, _ in shapes for alpha in penalties
    ]
    return rows.sparkSession.createDataFrame(
        out, "dataset_id long, alpha double, n_rows long, n_correct long, chosen boolean, test_accuracy double"
    )


# ---------------------------------------------------------------- delivered file pairs


def _numbered(aligned: DataFrame) -> tuple[DataFrame, dict[int, str]]:
    """Rows of delivered pairs with a number for each stem as ``dataset_id``; every stem is a fit, so they are few."""
    stems = dict(enumerate(sorted(r["stem"] for r in aligned.select("stem").distinct().collect())))
    numbers = aligned.sparkSession.createDataFrame([(s, i) for i, s in stems.items()], "stem string, dataset_id long")
    return salted_join(aligned, numbers, ["stem"], salt_of="line_no"), stems


def _saved(rows: DataFrame, *columns: str) -> DataFrame:
    return reliable_checkpoint(laid_out(rows, "dataset_id", "line_no").select(*columns), cache=True)


def evaluate_pairs(aligned: DataFrame) -> DataFrame:
    """Test accuracy of both classifiers on each delivered pair, whose first third of lines is the test set.

    ``aligned`` has stem, line_no, features and label. Pairs with fewer than 3 rows give no rows.
    """
    numbered, stems = _numbered(aligned)
    ranked = file_order_positions(numbered.withColumnRenamed("stem", "source_file"), total="n")
    rows = _saved(splits.with_head_split(ranked.where("n >= 3")), "dataset_id", "is_test", "features", "label")
    train, test = rows.where("not is_test"), rows.where("is_test")
    n_train = {key: n for key, n, _ in gaussian.group_shapes(train, ["dataset_id"])}
    fits = fit_both(train)
    counts = score_counts(test, [m for _, m in fits], ["dataset_id"])
    out = []
    for name, m in fits:
        n_test, right = int(counts[m.idx].sum()), _right(counts[m.idx])
        out.append((stems[m.key[0]], name, n_train[m.key], n_test, right, right / n_test))
    return aligned.sparkSession.createDataFrame(
        out, "stem string, model string, n_train long, n_test long, n_correct long, accuracy double"
    )


def check_weights(aligned: DataFrame, weight_files: DataFrame) -> DataFrame:
    """Newton weights on each delivered pair next to the expected ones, term by term with the bias last.

    ``expected`` and ``difference`` are null where the file's vector has the wrong length or no finite value.
    """
    numbered, stems = _numbered(aligned)
    rows = _saved(numbered, "dataset_id", "features", "label")
    width = {key: d for key, _, d in gaussian.group_shapes(rows, ["dataset_id"])}
    numbers = {stem: i for i, stem in stems.items()}
    files = [
        r for r in weight_files.collect()
        if r["stem"] in numbers and r["alpha"] is not None and math.isfinite(r["alpha"]) and r["alpha"] > 0
    ]
    keys = [(numbers[r["stem"]],) for r in files]
    fitted = logistic.fit_newton(
        rows, logistic.zero_models(keys, [width[k] for k in keys]), ["dataset_id"], alpha_of=lambda m: files[m.idx]["alpha"]
    )
    out = []
    for state in fitted:
        file, weights = files[state.model.idx], state.weights.tolist()
        expected = list(file["weights"] or [])
        if len(expected) != len(weights):
            expected = [None] * len(weights)
        elif file["bias_first"]:
            expected = expected[1:] + expected[:1]
        for term, (own, other) in enumerate(zip(weights, expected, strict=True)):
            known = other is not None and math.isfinite(other)
            out.append((int(file["check_id"]), term, own, other, own - other if known else None))
    return aligned.sparkSession.createDataFrame(out, "check_id long, term int, fitted double, expected double, difference double")


# ---------------------------------------------------------------- promotion


def promote(rows: DataFrame, production: DataFrame, registry_path: str, above: int = 0) -> DataFrame:
    """Refit each production model with its own settings and register the fits that predict more test rows right.

    ``production`` has at most one saved model for each data set. The new models go to the registry tagged prod, with
    ids above ``above``; a repeated run adds none. Returns both models' counts for every data set.
    """
    train, test = rows.where("not is_test"), rows.where("is_test")
    width = {key[0]: d for key, _, d in gaussian.group_shapes(train, ["dataset_id"])}
    saved = scorable(production).join(production.select("model_id", "alpha"), "model_id")
    old = [r for r in saved.collect() if r["dataset_id"] in width]
    number = {r["dataset_id"]: i for i, r in enumerate(old)}
    bias = [float(r["bias"]) for r in old]
    alpha = [r["alpha"] if r["alpha"] is not None and math.isfinite(r["alpha"]) and r["alpha"] > 0 else logistic.ALPHA for r in old]

    starts = [
        KernelModel(i, (r["dataset_id"],), weights=np.zeros(width[r["dataset_id"]] + 1), bias=bias[i])
        for i, r in enumerate(old) if r["family"] == LOGISTIC
    ]
    newton = {s.model.idx: s for s in logistic.fit_newton(train, starts, ["dataset_id"], alpha_of=lambda m: alpha[m.idx])}
    wanted = [r["dataset_id"] for r in old if r["family"] == GAUSSIAN]
    gauss = gaussian.fit_gaussian_params(train.where(F.col("dataset_id").isin(wanted))) if wanted else {}
    new = {number[k]: np.append(p.v, p.c) for k, p in gauss.items()} | {i: s.weights for i, s in newton.items()}

    n = len(old)
    judged = [
        KernelModel(i + n * refit, (r["dataset_id"],), weights=new[i] if refit else np.array(r["weights"], dtype=float), bias=bias[i], strict=bool(r["strict"]))
        for i, r in enumerate(old) for refit in (0, 1)
    ]
    counts = score_counts(test, judged, ["dataset_id"])
    out = [
        (int(r["dataset_id"]), int(r["model_id"]), r["family"], int(counts[i].sum()), _right(counts[i]), _right(counts[i + n]), _right(counts[i + n]) > _right(counts[i]))
        for i, r in enumerate(old)
    ]

    better = [i for i, row in enumerate(out) if row[-1]]
    prints = jobs.data_fingerprints(train)
    fits = []
    for i in better:
        key, p = int(old[i]["dataset_id"]), gauss.get(old[i]["dataset_id"])
        size = int(newton[i].n_rows) if i in newton else p.n
        fits.append((
            key, old[i]["family"], size, newton[i].weights.tolist() if i in newton else None, newton[i].updates if i in newton else None,
            None if p is None else jobs.gaussian_struct(p), prints[key], float(alpha[i]), bias[i], bool(old[i]["strict"]),
        ))
    spark = rows.sparkSession
    schema = jobs.RETRAIN_SCHEMA.simpleString()[7:-1] + ",alpha:double,bias:double,strict:boolean"
    jobs.register(spark.createDataFrame(fits, f"struct<{schema}>"), registry_path, tag="prod", above=above)
    return spark.createDataFrame(
        out, "dataset_id long, model_id long, family string, n_test long, production_correct long, refit_correct long, promote boolean"
    )

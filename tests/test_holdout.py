"""Jobs that judge fits on held-out rows, against NumPy written from the definitions."""

import math
import os

import numpy as np
import pytest
from test_fits import newton_numpy

from dichot import catalog
from dichot.plans import holdout

SCALES = ["sf0.001", "odd"]


def logistic_p(w, x, bias=1.0):
    return 1 / (1 + np.exp(-(x @ w[:-1] + bias * w[-1])))


def gaussian_p(x, t, rows):
    """Class-1 probability of ``rows`` from the two class densities with one shared covariance."""
    if t.min() == t.max():
        return np.full(len(rows), float(t[0]))
    cov = np.atleast_2d(np.cov(x.T, ddof=1)) + 1e-6 * np.eye(x.shape[1])
    inverse = np.linalg.inv(cov)
    far = [np.einsum("ij,jk,ik->i", rows - m, inverse, rows - m) for m in (x[t == 0].mean(axis=0), x[t == 1].mean(axis=0))]
    return 1 / (1 + (1 - t.mean()) / t.mean() * np.exp((far[1] - far[0]) / 2))


def data_sets(spark, base):
    """Train and test arrays of every data set with test rows, in file order."""
    table = catalog.build_training_table(spark, base).toPandas().sort_values("pos")
    out = {}
    for key, g in table.groupby("dataset_id"):
        h = len(g) // 3
        if h:
            x, t = np.stack(g["features"].to_numpy()), g["label"].to_numpy()
            out[int(key)] = (x[h:], t[h:], x[:h], t[:h], g["row_id"].to_numpy()[:h])
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_holdout_predictions(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    found = {(r["model"], r["row_id"]): r for r in catalog.predict_holdout(spark, base).collect()}
    n = 0
    for key, (x, t, test, labels, ids) in data_sets(spark, base).items():
        for name, p in (("logistic", logistic_p(newton_numpy(x, t)[0], test)), ("gaussian", gaussian_p(x, t, test))):
            for i, row_id in enumerate(ids):
                r = found[name, row_id]
                assert (r["dataset_id"], r["label"]) == (key, labels[i])
                assert r["probability"] == pytest.approx(p[i], abs=1e-5)
                assert r["prediction"] == (r["probability"] >= 0.5)
                n += 1
    assert n == len(found) > 0


@pytest.mark.parametrize("scale", SCALES)
def test_penalty_chosen_by_cross_validation(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    found = {(r["dataset_id"], r["alpha"]): r for r in catalog.tune_penalty(spark, base).collect()}
    sets = data_sets(spark, base)
    assert len(found) == 5 * len(sets) > 0
    for key, (x, t, test, labels, _) in sets.items():
        fold, right = np.arange(len(t)) % 5, {}
        for alpha in holdout.PENALTIES:
            right[alpha] = 0
            for k in set(fold.tolist()):
                w, _, _ = newton_numpy(x[fold != k], t[fold != k], alpha)
                right[alpha] += int(((logistic_p(w, x[fold == k]) >= 0.5) == t[fold == k]).sum())
            assert (found[key, alpha]["n_rows"], found[key, alpha]["n_correct"]) == (len(t), right[alpha])
        best = max(holdout.PENALTIES, key=lambda a: (right[a], a))
        assert [a for a in holdout.PENALTIES if found[key, a]["chosen"]] == [best]
        w, _, _ = newton_numpy(x, t, best)
        assert found[key, best]["test_accuracy"] == pytest.approx(((logistic_p(w, test) >= 0.5) == labels).mean())
        assert all(found[key, a]["test_accuracy"] is None for a in holdout.PENALTIES if a != best)


def pairs(spark):
    """Made-up delivered pairs: one of usual size, one with a single class for training, one too small."""
    rng = np.random.default_rng(4)
    rows = [("a/x", i, (v := rng.normal(size=3)).tolist(), int(v[0] + rng.normal() > 0)) for i in range(1, 61)]
    rows += [("b", i, [float(i % 3), 1.5], int(i < 3)) for i in range(1, 10)] + [("c", 1, [0.0], 1), ("c", 2, [1.0], 0)]
    return rows, spark.createDataFrame(rows, "stem string, line_no bigint, features array<double>, label int").repartition(4)


def test_delivered_pairs(spark):
    rows, aligned = pairs(spark)
    found = {(r["stem"], r["model"]): r for r in holdout.evaluate_pairs(aligned).collect()}
    assert set(found) == {(s, m) for s in ("a/x", "b") for m in ("gaussian", "logistic")}
    for stem in ("a/x", "b"):
        x, t = np.array([r[2] for r in rows if r[0] == stem]), np.array([r[3] for r in rows if r[0] == stem])
        h = len(t) // 3
        for name, p in (("logistic", logistic_p(newton_numpy(x[h:], t[h:])[0], x[:h])), ("gaussian", gaussian_p(x[h:], t[h:], x[:h]))):
            right = int(((p >= 0.5) == t[:h]).sum())
            assert tuple(found[stem, name])[2:] == (len(t) - h, h, right, pytest.approx(right / h))


def test_expected_weights_in_any_order(spark):
    rows, aligned = pairs(spark)
    files = [
        (1, "a/x", 0.1, False, [1.0, 2.0, 3.0, 4.0]), (2, "a/x", 5.0, True, [4.0, 1.0, None, float("nan")]), (3, "a/x", 0.1, True, [1.0]),
        (4, "none", 0.1, True, [1.0]), (5, "b", 0.0, True, [1.0, 2.0, 3.0]), (6, "b", float("nan"), True, [1.0, 2.0, 3.0]),
    ]
    table = spark.createDataFrame(files, "check_id bigint, stem string, alpha double, bias_first boolean, weights array<double>")
    found = {(r["check_id"], r["term"]): tuple(r)[2:] for r in holdout.check_weights(aligned, table).collect()}
    assert set(found) == {(i, term) for i in (1, 2, 3) for term in range(4)}
    x, t = np.array([r[2] for r in rows if r[0] == "a/x"]), np.array([r[3] for r in rows if r[0] == "a/x"])
    for check, alpha, expected in ((1, 0.1, [1, 2, 3, 4]), (2, 5.0, [1, None, math.nan, 4]), (3, 0.1, [None] * 4)):
        w, _, _ = newton_numpy(x, t, alpha)
        for term, other in enumerate(expected):
            fitted, stored, difference = found[check, term]
            assert fitted == pytest.approx(w[term], abs=1e-8)
            assert stored is None if other is None else stored == other or math.isnan(stored)
            if other is None or math.isnan(other):
                assert difference is None
            else:
                assert difference == pytest.approx(w[term] - other, abs=1e-8)

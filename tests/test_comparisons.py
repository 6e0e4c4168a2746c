"""Jobs that compare fits, labels and features, against plain versions written from the definitions."""

import math
import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from test_fits import newton_numpy
from test_holdout import SCALES, data_sets, gaussian_p, logistic_p

from dichot import catalog
from dichot.operators.ordering import running_sums
from dichot.plans.holdout import sign_test
from dichot.sources.tables import Tables


def exact_sign_test(a, b):
    return min(1.0, 2 * sum(math.comb(a + b, i) for i in range(min(a, b) + 1)) / 2 ** (a + b)) if a + b else 1.0


def test_sign_test_is_exact():
    counts = [(0, 0), (1, 0), (0, 1), (3, 3), (3, 4), (10, 2), (200, 260), (1500, 1300), (0, 900)]
    found = sign_test.func(pd.Series([a for a, _ in counts]), pd.Series([b for _, b in counts]))
    assert found.tolist() == pytest.approx([exact_sign_test(a, b) for a, b in counts], rel=1e-10)
    # Far beyond what the sum of binomials can do: a normal approximation is close here, and the far tail is 0.
    large = sign_test.func(pd.Series([5 * 10**8, 10**9]), pd.Series([5 * 10**8 + 63_000, 0]))
    assert large[0] == pytest.approx(math.erfc(63_000 / math.sqrt(10**9) / math.sqrt(2)), rel=1e-3)
    assert large[1] == 0


@pytest.mark.parametrize("scale", SCALES)
def test_differences_between_classifiers(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    found = {r["dataset_id"]: r for r in catalog.classifier_differences(spark, base).collect()}
    sets, kinds = data_sets(spark, base), {r["dataset_id"]: r for r in Tables(spark, base).datasets.collect()}
    assert set(found) == set(sets)
    for key, (x, t, test, labels, _) in sets.items():
        g, w = ((p >= 0.5) == labels for p in (gaussian_p(x, t, test), logistic_p(newton_numpy(x, t)[0], test)))
        only = int((g & ~w).sum()), int((w & ~g).sum())
        assert tuple(found[key]) == (
            key, kinds[key]["kind"], kinds[key]["width"], len(labels), int((g & w).sum()), *only, pytest.approx(exact_sign_test(*only))
        )


@pytest.mark.parametrize("scale", SCALES)
def test_labels_that_both_classifiers_contradict(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    found = {r["row_id"]: tuple(r)[1:] for r in catalog.suspect_labels(spark, base).collect()}
    expected = {}
    for key, g in catalog.build_training_table(spark, base).toPandas().groupby("dataset_id"):
        x, t, fold = np.stack(g["features"].to_numpy()), g["label"].to_numpy(), g["pos"].to_numpy() % 5
        for k in set(fold.tolist()):
            own, rest = fold == k, fold != k
            if rest.sum() < 2:
                continue
            p = gaussian_p(x[rest], t[rest], x[own]), logistic_p(newton_numpy(x[rest], t[rest])[0], x[own])
            for row_id, label, a, b in zip(g["row_id"][own], t[own], *p, strict=True):
                if (a >= 0.5) != label and (b >= 0.5) != label:
                    expected[row_id] = (key, label, pytest.approx(a, abs=1e-5), pytest.approx(b, abs=1e-5))
    assert found == expected and found


def gradient_fit(x, t, rate, alpha, cap):
    """Weights, updates and whether the fit stopped by itself."""
    design, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(x.shape[1] + 1)
    for step in range(1, cap + 1):
        old, w = w, w - rate * (design.T @ (1 / (1 + np.exp(-design @ w)) - t) + alpha * w)
        change = np.linalg.norm(w - old)
        if change == 0 or change < 1e-3 * np.linalg.norm(old):
            return w, step, True
    return w, cap, False


def test_learning_rates(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    found = {(r["experiment_id"], r["rate_factor"]): r for r in catalog.learning_rate_sweep(spark, base).collect()}
    table = catalog.build_training_table(spark, base).toPandas().sort_values("pos")
    n = 0
    for e in Tables(spark, base).experiments.where("kind = 'solver_comparison'").collect():
        g = table[table["dataset_id"] == e["dataset_id"]]
        h = len(g) // 3 if e["rounding"] == "floor" else math.ceil(len(g) / 3)
        if len(g) == h:
            continue
        x, t = np.stack(g["features"].to_numpy()), g["label"].to_numpy()
        for factor in (0.01, 0.1, 1.0):
            r = found[e["experiment_id"], factor]
            w, updates, converged = gradient_fit(x[h:], t[h:], factor / (len(g) - h), e["alpha"], e["max_updates"])
            z = x[h:] @ w[:-1] + w[-1]
            loss = np.logaddexp(0, np.where(t[h:] == 1, -z, z)).sum() + e["alpha"] / 2 * w @ w
            right = ((logistic_p(w, x[:h]) >= 0.5) == t[:h]).mean() if h else None
            assert tuple(r)[2:] == (updates, converged, pytest.approx(loss), pytest.approx(right))
            n += 1
    assert n == len(found) > 0


def test_running_sums_over_partitions(spark):
    rows = [(k, float(v), (v * 7 + k) % 5) for k, n in ((1, 300), (2, 1), (3, 40)) for v in range(n)]
    found = running_sums(spark.createDataFrame(rows, "k int, v double, c bigint").repartition(7), ["k"], "v", ["c"]).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r["c_below"] == sum(c for k, v, c in rows if k == r["k"] and v < r["v"])
        assert r["c_total"] == sum(c for k, _, c in rows if k == r["k"])


@pytest.mark.parametrize("scale", SCALES)
def test_drift_of_stored_rows(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    found = catalog.feature_drift(spark, base).collect()
    assert all(r["n_old"] > 0 and r["n_new"] > 0 and 0 <= r["distance"] <= 1 for r in found)
    assert len({(r["dataset_id"], r["i"]) for r in found}) == len(found)

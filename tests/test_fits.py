"""Fits against NumPy written from the definitions, on made-up seeded data."""

import math
import tracemalloc

import numpy as np
import pytest

from dichot.operators import gaussian, kernels, logistic
from dichot.operators.kernels import KernelModel


def _rows(spark, groups, parts=4):
    rows = []
    rid = 0
    for key, (x, t) in groups.items():
        for i in range(len(t)):
            rows.append((rid, key, i, x[i].tolist(), int(t[i])))
            rid += 1
    df = spark.createDataFrame(rows, "row_id long, dataset_id long, rank long, features array<double>, label int")
    return df.repartition(parts)


def _logit_data(seed, n=120, d=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d)) * 3 + 2
    w = rng.normal(size=d + 1)
    p = 1 / (1 + np.exp(-(np.hstack([x, np.ones((n, 1))]) @ w)))
    return x, (rng.random(n) < p).astype(int)


def newton_numpy(x, t, alpha=0.1, tol=1e-3, cap=101, bias=1.0, ties_stop=False):
    design = np.hstack([x, np.full((len(x), 1), bias)])
    w = np.zeros(design.shape[1])
    for k in range(1, cap + 1):
        p = 1 / (1 + np.exp(-design @ w))
        g = design.T @ (p - t) + alpha * w
        h = (design * (p * (1 - p))[:, None]).T @ design + alpha * np.eye(len(w))
        new = w - np.linalg.solve(h, g)
        num, den = np.linalg.norm(new - w), np.linalg.norm(w)
        change = (math.nan if num == 0 else math.inf) if den == 0 else num / den
        w = new
        going = (change > tol) if ties_stop else (change >= tol)
        if math.isnan(change) or not going:
            return w, k, True
    return w, cap, False


def test_newton_matches_numpy_for_many_groups(spark):
    groups = {1: _logit_data(1), 2: _logit_data(2, n=40, d=2), 3: _logit_data(3, n=9, d=6)}
    df = _rows(spark, groups)
    models = [KernelModel(i, (k,), weights=np.zeros(x.shape[1] + 1)) for i, (k, (x, _)) in enumerate(groups.items())]
    states = logistic.fit_newton(df, models, ["dataset_id"])
    for s in states:
        x, t = groups[s.model.key[0]]
        w, k, conv = newton_numpy(x, t)
        assert np.allclose(s.weights, w, atol=1e-9)
        assert (s.updates, s.converged) == (k, conv)
        assert [step for step, _, _ in s.trace] == list(range(k + 1))


def test_newton_with_prefix_limits_equals_separate_fits(spark):
    x, t = _logit_data(5, n=80)
    df = _rows(spark, {1: (x, t)})
    models = [KernelModel(i, (1,), limit=lim, weights=np.zeros(5)) for i, lim in enumerate([10, 40, 80])]
    states = logistic.fit_newton(df, models, ["dataset_id"], rank_col="rank")
    for s, lim in zip(states, [10, 40, 80]):
        w, k, _ = newton_numpy(x[:lim], t[:lim])
        assert np.allclose(s.weights, w, atol=1e-9) and s.updates == k


def test_tie_gives_zero_first_update_and_stops(spark):
    # The same x with both labels: the first gradient is zero, so 0/0 stops the fit.
    df = _rows(spark, {1: (np.array([[1.5], [1.5]]), np.array([0, 1]))}, parts=1)
    (s,) = logistic.fit_newton(df, [KernelModel(0, (1,), weights=np.zeros(2))], ["dataset_id"])
    assert s.updates == 1 and s.converged and np.allclose(s.weights, 0)


def test_draft_variant_bias_and_ties(spark):
    x, t = _logit_data(7, n=60, d=3)
    df = _rows(spark, {1: (x, t)})
    (s,) = logistic.fit_newton(df, [KernelModel(0, (1,), weights=np.zeros(4), bias=30.0)], ["dataset_id"],
                               alpha_of=lambda m: 0.13, ties_stop=True)
    w, k, _ = newton_numpy(x, t, alpha=0.13, bias=30.0, ties_stop=True)
    assert np.allclose(s.weights, w, atol=1e-8) and s.updates == k


def test_gradient_steps_match_numpy(spark):
    x, t = _logit_data(9, n=50, d=3)
    df = _rows(spark, {1: (x, t)})
    (s,) = logistic.fit_gd(df, [KernelModel(0, (1,), weights=np.zeros(4))], ["dataset_id"],
                           rate_of=lambda st: 1 / 50, max_updates_of=lambda m: 25)
    design = np.hstack([x, np.ones((50, 1))])
    w = np.zeros(4)
    for k in range(1, 26):
        old = w
        w = w - (design.T @ (1 / (1 + np.exp(-design @ w)) - t) + 0.1 * w) / 50
        if k > 1 and np.linalg.norm(w - old) / np.linalg.norm(old) < 1e-3:
            break
    assert np.allclose(s.weights, w, atol=1e-10) and s.updates == k
    assert [st for st, _, _ in s.trace][:4] == [0, 1, 11, 21]


def test_sgd_fold_matches_numpy(spark):
    x, t = _logit_data(11, n=30, d=2)
    rng = np.random.default_rng(0)
    plan = [(step, int(i)) for step in range(1, 13) for i in rng.choice(30, 4, replace=False)]
    rows = [(7, step, i, x[i].tolist(), int(t[i]), 0.1, 1.0) for step, i in plan]
    df = spark.createDataFrame(rows, "fit long, step int, row_id long, features array<double>, label int, alpha double, bias double")
    trace = {r["step"]: np.array(r["weights"]) for r in logistic.sgd_fold(df, "alpha", "bias", keep_all=True).collect()}
    w = np.zeros(3)
    design = np.hstack([x, np.ones((30, 1))])
    for step in range(1, 13):
        idx = sorted(i for s, i in plan if s == step)
        xb, tb = design[idx], t[idx]
        w = w - logistic.sgd_rate(step) * (xb.T @ (1 / (1 + np.exp(-xb @ w)) - tb) + 0.1 * w)
        assert np.allclose(trace[step], w, atol=1e-12)


def test_gaussian_fit_matches_numpy_and_one_class(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(50, 3)) * 4 + 1e4
    t = (rng.random(50) < 0.4).astype(int)
    one = rng.normal(size=(5, 2))
    df = _rows(spark, {1: (x, t), 2: (one, np.ones(5, dtype=int))})
    fits = gaussian.fit_gaussian_params(df)
    p = fits[1]
    cov = np.cov(x, rowvar=False, ddof=1) + 1e-6 * np.eye(3)
    assert np.allclose(p.cov, cov, rtol=1e-9, atol=1e-9)
    assert np.allclose(p.mean1, x[t == 1].mean(0)) and np.allclose(p.mean0, x[t == 0].mean(0))
    v = np.linalg.solve(cov, p.mean1 - p.mean0)
    assert np.allclose(p.v, v) and math.isclose(p.prior1, t.mean())
    q = fits[2]
    assert q.mean0 is None and q.c == math.inf and np.allclose(q.v, 0)


def test_waves_give_the_same_sums(spark, monkeypatch):
    x, t = _logit_data(13, n=40, d=3)
    df = _rows(spark, {1: (x, t), 2: _logit_data(14, n=30, d=3)})
    models = [KernelModel(i, (k,), weights=np.full(4, 0.01 * i)) for i, k in enumerate([1, 2, 1, 2])]
    whole = kernels.logistic_sums(df, models, ["dataset_id"])
    monkeypatch.setattr(kernels, "TOTALS_PER_PASS", 12)
    split = kernels.logistic_sums(df, models, ["dataset_id"])
    for i in whole:
        assert np.allclose(whole[i], split[i])


@pytest.mark.parametrize("strict", [False, True])
def test_score_counts_threshold(spark, strict):
    # A zero weight vector gives probability exactly 0.5 for every row.
    df = _rows(spark, {1: (np.ones((6, 1)), np.array([0, 1, 1, 0, 1, 1]))})
    counts = kernels.score_counts(df, [KernelModel(0, (1,), weights=np.zeros(2), strict=strict)], ["dataset_id"])
    tp, fp, tn, fn = counts[0]
    assert (tp, fp, tn, fn) == ((0, 0, 2, 4) if strict else (4, 2, 0, 0))


@pytest.mark.parametrize("solver", ["gd", "newton"])
def test_in_task_and_per_pass_fits_agree(spark, monkeypatch, solver):
    groups = {k: _logit_data(20 + k, n=60 + 10 * k, d=3) for k in range(3)}
    df = _rows(spark, groups, parts=5)

    def models():
        return [KernelModel(i, (k,), limit=lim, weights=np.zeros(4)) for i, (k, lim) in
                enumerate([(0, None), (1, 30), (1, None), (2, 45)])]

    def fit(in_task):
        if solver == "gd":
            return logistic.fit_gd(df, models(), ["dataset_id"], rate_of=lambda st: 0.01, rank_col="rank",
                                   max_updates_of=lambda m: 120, in_task=in_task)
        return logistic.iterate(df, logistic.new_states(models(), lambda m: 0.1), ["dataset_id"], "rank",
                                lambda m: 101, logistic.newton_step, True, in_task=in_task)

    by_task, by_pass = fit(True), fit(False)
    monkeypatch.setattr(logistic, "LOCAL_FIT_MAX_VALUES", 100)
    over_bound = fit(True)
    for a, b, c in zip(by_task, by_pass, over_bound):
        assert np.allclose(a.weights, b.weights, atol=1e-9) and np.allclose(b.weights, c.weights, atol=1e-12)
        assert a.updates == b.updates == c.updates and a.converged == b.converged == c.converged
        assert [s for s, _, _ in a.trace] == [s for s, _, _ in b.trace]
        assert all(np.allclose(x, y, atol=1e-9) for (_, _, x), (_, _, y) in zip(a.trace, b.trace))


def test_newton_agrees_with_spark_ml(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors

    x, t = _logit_data(31, n=150, d=3)
    (s,) = logistic.fit_newton(_rows(spark, {1: (x, t)}), [KernelModel(0, (1,), weights=np.zeros(4))], ["dataset_id"])
    # Spark ML drops the weight of a constant column when fitIntercept is off, so every other row is
    # replaced by (-x, 1 - t): the log-loss is the same and the ones column is no longer constant.
    design = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(np.arange(len(x)) % 2 == 0, 1.0, -1.0)
    flipped = [(Vectors.dense((sign[i] * design[i]).tolist()), float(t[i] if sign[i] > 0 else 1 - t[i]))
               for i in range(len(x))]
    lr = LogisticRegression(regParam=0.1 / len(x), elasticNetParam=0.0, standardization=False,
                            fitIntercept=False, tol=1e-12, maxIter=500)
    ml = lr.fit(spark.createDataFrame(flipped, ["features", "label"])).coefficients.toArray()
    assert np.allclose(s.weights, ml, rtol=1e-4, atol=1e-5)


def test_gradient_fit_makes_many_updates_per_pass(spark, monkeypatch):
    """Steps too long for these features make the weights swing for ever, so the fit runs up to its cap."""
    x, t = _logit_data(28, n=60, d=2)
    passes, run = [], kernels._run
    monkeypatch.setattr(kernels, "_run", lambda *args: passes.append(1) or run(*args))
    (s,) = logistic.fit_gd(_rows(spark, {1: (x, t)}, parts=2), [KernelModel(0, (1,), weights=np.zeros(3))], ["dataset_id"],
                           rate_of=lambda st: 1 / 60, max_updates_of=lambda m: 300, in_task=False)
    design, w = np.hstack([x, np.ones((60, 1))]), np.zeros(3)
    for _ in range(300):
        w = w - 1 / 60 * (design.T @ (1 / (1 + np.exp(-design @ w)) - t) + 0.1 * w)
    assert np.allclose(s.weights, w, rtol=1e-8) and (s.updates, s.converged) == (300, False)
    assert [step for step, _, _ in s.trace] == [0, *range(1, 300, 10)]
    assert all(a[1] <= b[1] for a, b in zip(s.trace, s.trace[1:]))
    assert len(passes) < 75


def test_in_task_fit_holds_its_rows_in_little_memory(spark):
    rows = spark.range(1_200_000).selectExpr("1L AS dataset_id", "array(id / 7D, 1D) AS features", "cast(id % 2 AS int) AS label")

    def held(state, vec):  # the worker's memory in MB, in place of new weights
        with open("/proc/self/statm") as f:
            return np.full(3, int(f.read().split()[1]) * 4096 / 1e6)

    states = logistic.new_states([KernelModel(0, (1,), weights=np.zeros(3))], lambda m: 0.1)
    (s,) = logistic.iterate(rows, states, ["dataset_id"], None, lambda m: 1, held, False)
    assert s.n_rows == 1_200_000 and s.weights[0] < 400


def test_update_in_a_task_needs_little_memory_beside_the_rows(spark):
    rows = spark.range(300_000).selectExpr("1L AS dataset_id", "array(id / 7D, 1D) AS features", "cast(id % 2 AS int) AS label")

    def needed(state, vec):  # the second update's memory in MB, in place of new weights
        if state.updates == 0:
            tracemalloc.start()
            return np.ones(3)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return np.full(3, peak / 1e6)

    states = logistic.new_states([KernelModel(0, (1,), weights=np.zeros(3))], lambda m: 0.1)
    (s,) = logistic.iterate(rows, states, ["dataset_id"], None, lambda m: 2, needed, True)
    assert s.n_rows == 300_000 and 0 < s.weights[0] < 3


def test_fits_do_not_depend_on_how_rows_are_cut(spark):
    x, t = _logit_data(33, n=90, d=3)
    df = _rows(spark, {1: (x, t)}, parts=2)

    def fit(in_task):
        models = [KernelModel(i, (1,), limit=lim, weights=np.zeros(4), bias=bias) for i, (lim, bias) in enumerate([(None, 1.0), (40, 30.0), (5, 1.0)])]
        return logistic.fit_newton(df, models, ["dataset_id"], rank_col="rank", in_task=in_task)

    whole = fit(True)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "16")
    try:
        cut = [fit(True), fit(False)]
    finally:
        spark.conf.set(name, before)
    for fits in cut:
        for a, b in zip(whole, fits, strict=True):
            assert np.allclose(a.weights, b.weights, atol=1e-9) and (a.n_rows, a.updates) == (b.n_rows, b.updates)


def test_wide_rows_are_summed_in_pieces(spark):
    x, t = _logit_data(34, n=9000, d=30)
    assert 9000 * 31 > kernels.DESIGN_VALUES
    w = np.full(31, 0.01)
    models = [KernelModel(0, (1,), weights=w), KernelModel(1, (1,), limit=8500, weights=w)]
    sums = kernels.logistic_sums(_rows(spark, {1: (x, t)}, parts=1), models, ["dataset_id"], "rank")
    design = np.hstack([x, np.ones((9000, 1))])
    for m, n in zip(models, (9000, 8500), strict=True):
        assert np.allclose(sums[m.idx], kernels.design_sums(design[:n], t[:n], w, True), rtol=1e-9, atol=1e-6)

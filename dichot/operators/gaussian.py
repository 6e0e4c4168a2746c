"""The Gaussian classifier with one shared covariance matrix.

Fit: class priors n_k / n (unsmoothed), class means, and the sample covariance
(divisor n - 1) of all rows regardless of class (the total, not the pooled
within-class covariance) plus a small ridge on the diagonal. Because the
covariance is shared, the posterior log odds are linear in x:

    log_odds(x) = v . x + c,  v = C^-1 (m1 - m0),
    c = -v . (m1 + m0) / 2 + ln(prior1 / prior0),

so scoring is a dot product, computed in the JVM. Densities are computed in
log space, so rows far from both means never underflow to 0/0.

Moments come from two passes of the partial-sum kernel: the first finds each
group's mean, the second sums (x - mean) and its outer products, which keeps
the covariance free of cancellation error at any row count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dichot.operators.kernels import KernelModel, moment_layout, moment_sums, unpack_triu

RIDGE = 1e-6


@dataclass
class Moments:
    n: float
    n1: float
    sum: np.ndarray
    sum1: np.ndarray
    gram: np.ndarray
    shift: np.ndarray
    seconds: float = 0.0

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.n1 + other.n1, self.sum + other.sum, self.sum1 + other.sum1,
                       self.gram + other.gram, self.shift, self.seconds + other.seconds)


def moments_from_slots(vec: np.ndarray, d: int, shift: np.ndarray) -> Moments:
    lay = moment_layout(d)
    return Moments(
        float(vec[lay["n"]][0]), float(vec[lay["n1"]][0]), vec[lay["sum"]], vec[lay["sum1"]],
        unpack_triu(vec[lay["gram"]], d), shift, float(vec[lay["seconds"]][0]),
    )


def empty_moments(d: int, shift: np.ndarray) -> Moments:
    return Moments(0.0, 0.0, np.zeros(d), np.zeros(d), np.zeros((d, d)), shift)


@dataclass
class GaussianParams:
    n: int
    n1: int
    prior1: float
    mean0: np.ndarray | None
    mean1: np.ndarray | None
    cov: np.ndarray
    v: np.ndarray
    c: float


def params_from_moments(m: Moments, ridge: float = RIDGE) -> GaussianParams:
    """Priors, means, ridged total covariance and the linear log-odds (v, c)."""
    n, n1 = m.n, m.n1
    n0 = n - n1
    d = len(m.shift)
    mean_c = m.sum / n
    if n >= 2:
        cov = (m.gram - n * np.outer(mean_c, mean_c)) / (n - 1) + ridge * np.eye(d)
    else:
        cov = np.full((d, d), np.nan)
    mean1 = m.sum1 / n1 + m.shift if n1 > 0 else None
    mean0 = (m.sum - m.sum1) / n0 + m.shift if n0 > 0 else None
    if mean0 is None or mean1 is None:
        v = np.zeros(d)
        c = math.inf if mean0 is None else -math.inf
    else:
        v = solve_spd(cov, mean1 - mean0)
        c = float(-v @ (mean1 + mean0) / 2.0 + math.log(n1 / n0))
    return GaussianParams(int(n), int(n1), n1 / n, mean0, mean1, cov, v, c)


def solve_spd(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    try:
        l = np.linalg.cholesky(a)
        return np.linalg.solve(l.T, np.linalg.solve(l, b))
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, b, rcond=None)[0]


def group_shapes(train: DataFrame, key_cols: list[str]) -> list[tuple[tuple, int, int]]:
    """(key, rows, width) of every group: a small aggregate brought to the driver."""
    rows = (
        train.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("d"))
        .collect()
    )
    return [(tuple(int(r[k]) for k in key_cols), int(r["n"]), int(r["d"])) for r in rows]


def group_means(train: DataFrame, key_cols: list[str], shapes: list[tuple[tuple, int, int]]) -> dict[tuple, np.ndarray]:
    """Mean feature vector of every group (the first, O(n d) pass)."""
    models = [KernelModel(i, key, extra={"d": d}) for i, (key, _, d) in enumerate(shapes)]
    sums = moment_sums(train, models, key_cols, gram=False)
    out = {}
    for m in models:
        d = m.extra["d"]
        vec = sums.get(m.idx)
        if vec is not None and vec[0] > 0:
            out[m.key] = vec[2:2 + d] / vec[0]
    return out


def grouped_moments(
    train: DataFrame,
    key_cols: list[str],
    shapes: list[tuple[tuple, int, int]],
    shift_of=None,
) -> dict[tuple, Moments]:
    """Moments about a per-group shift (the group mean unless ``shift_of`` maps a key to one)."""
    shifts = group_means(train, key_cols, shapes) if shift_of is None else {k: shift_of(k) for k, _, _ in shapes}
    models = []
    for i, (key, _, d) in enumerate(shapes):
        models.append(KernelModel(i, key, shift=shifts.get(key, np.zeros(d)), extra={"d": d}))
    sums = moment_sums(train, models, key_cols, gram=True)
    out = {}
    for m in models:
        d = m.extra["d"]
        vec = sums.get(m.idx)
        out[m.key] = moments_from_slots(vec, d, m.shift) if vec is not None else empty_moments(d, m.shift)
    return out


FIT_SCHEMA = T.StructType([
    T.StructField("dataset_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("prior1", T.DoubleType()),
    T.StructField("mean0", T.ArrayType(T.DoubleType())),
    T.StructField("mean1", T.ArrayType(T.DoubleType())),
    T.StructField("cov", T.ArrayType(T.ArrayType(T.DoubleType()))),
])


def fit_gaussian_params(train: DataFrame, ridge: float = RIDGE, min_rows: int = 2) -> dict[int, GaussianParams]:
    """Fit one classifier per data set of ``train`` (needs dataset_id, features, label)."""
    shapes = [s for s in group_shapes(train, ["dataset_id"]) if s[1] >= min_rows]
    moments = grouped_moments(train, ["dataset_id"], shapes)
    return {key[0]: params_from_moments(mom, ridge) for key, mom in moments.items()}


def fit_gaussian(train: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """One row per data set with at least 2 rows: n, prior1, mean0, mean1, cov."""
    spark = train.sparkSession
    fits = fit_gaussian_params(train, ridge)
    rows = [
        (int(k), p.n, float(p.prior1),
         None if p.mean0 is None else p.mean0.tolist(),
         None if p.mean1 is None else p.mean1.tolist(),
         p.cov.tolist())
        for k, p in sorted(fits.items())
    ]
    return spark.createDataFrame(rows, FIT_SCHEMA)


# ---------------------------------------------------------------- saved models


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def linear_form(priors: pd.Series, means: pd.Series, cov: pd.Series) -> pd.Series:
    """Per saved model: v followed by c, so that the log odds are a dot product with (features, 1).

    One row per model (a d x d matrix each), never per data row.
    """
    out = []
    for pr, ms, cv in zip(priors, means, cov):
        c_mat = np.array([np.asarray(r, dtype=float) for r in cv])
        m0, m1 = np.asarray(ms[0], dtype=float), np.asarray(ms[1], dtype=float)
        v = solve_spd(c_mat, m1 - m0)
        with np.errstate(divide="ignore", invalid="ignore"):
            c = -v @ (m1 + m0) / 2.0 + np.log(float(pr[1])) - np.log(float(pr[0]))
        out.append([*v.tolist(), float(c)])
    return pd.Series(out)


def linear_weights(gaussian: str = "gaussian") -> F.Column:
    g = F.col(gaussian)
    return linear_form(g["priors"], g["means"], g["cov"])

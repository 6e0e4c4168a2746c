"""L2-penalised logistic regression: Newton, full-batch and mini-batch fits.

Objective: the summed log-loss plus (alpha / 2) |w|^2 over the design
x = (features, bias), bias term last and penalised too. With p = sigmoid(x.w)

    g = sum (p - t) x + alpha w,    H = sum p (1 - p) x x' + alpha I.

Newton and full-batch fits of a row group small enough for one task (a
checked bound) run whole in that task after one shuffle. Larger groups make
Spark passes over a checkpointed training table: the kernel
folds each partition's rows into model-sized partial sums, which are merged
on the cluster, and the update is solved on the driver from the
(d + 1)-sized totals. All live models (data sets, splits, training prefixes)
share each pass; converged models drop out. A Newton fit makes one update per
pass. A gradient fit may take thousands of small updates, so each of its passes
finds the gradients at a whole run of points that it will probably come by
(see :class:`KnownGradients`).
Mini-batch fits fold a pre-drawn plan of batches per model: the plan has
updates x batch rows, so it is bounded by the fit's parameters, not the data.

Stop rule: after each update, stop unless
|w_new - w_old| / |w_old| >= tol. A zero |w_old| with a non-zero change gives
infinity and continues; 0/0 stops. ``ties_stop`` makes a change equal to tol
stop as well.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dichot.operators.kernels import KernelModel, design_sums, gradient_runs, logistic_sums, triu_size, unpack_triu

ALPHA = 0.1
TOL = 1e-3
NEWTON_MAX_UPDATES = 101
GD_MAX_UPDATES = 6001
SGD_FIRST_RATE = 1e-3


@dataclass
class FitState:
    """A fit in progress, and its result once ``done``."""

    model: KernelModel
    alpha: float
    updates: int = 0
    converged: bool = False
    done: bool = False
    n_rows: int = 0
    trace: list[tuple[int, float, np.ndarray]] = field(default_factory=list)

    @property
    def weights(self) -> np.ndarray:
        return self.model.weights


def relative_change(w_new: np.ndarray, w_old: np.ndarray) -> float:
    num = float(np.linalg.norm(w_new - w_old))
    den = float(np.linalg.norm(w_old))
    if den == 0.0:
        return math.nan if num == 0.0 else math.inf
    return num / den


def keeps_going(change: float, tol: float, ties_stop: bool) -> bool:
    if math.isnan(change):
        return False
    return change > tol if ties_stop else change >= tol


def new_states(models: list[KernelModel], alpha_of) -> list[FitState]:
    states = []
    for m in models:
        st = FitState(m, float(alpha_of(m)))
        st.trace.append((0, 0.0, m.weights.copy()))
        states.append(st)
    return states


LOCAL_FIT_MAX_VALUES = 4_000_000
"""Largest rows x (d + 1) of one row group (all rows of one key) that is fitted
inside a single task: about 32 MB of doubles. Groups above it are fitted by
distributed passes."""


LOCAL_FIT_SCHEMA = (
    "model int, step int, elapsed_s double, weights array<double>, final boolean, "
    "updates int, converged boolean, n_rows long"
)
LOCAL_FIT_FIELDS = pa.schema({
    "model": pa.int32(), "step": pa.int32(), "elapsed_s": pa.float64(), "weights": pa.list_(pa.float64()), "final": pa.bool_(),
    "updates": pa.int32(), "converged": pa.bool_(), "n_rows": pa.int64(),
})


def _local_groups(train: DataFrame, live: list[FitState], key_cols: list[str]) -> set[tuple]:
    """Keys whose whole row group, times the model width, is within :data:`LOCAL_FIT_MAX_VALUES`."""
    width: dict[tuple, int] = {}
    for s in live:
        key = tuple(int(k) for k in s.model.key)
        width[key] = max(width.get(key, 0), len(s.model.weights))
    counts = train.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n")).collect()
    small = set()
    for r in counts:
        key = tuple(int(r[c]) for c in key_cols)
        if key in width and int(r["_n"]) * width[key] <= LOCAL_FIT_MAX_VALUES:
            small.add(key)
    return small


def _design_part(batch: pa.RecordBatch, rank_col: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """The batch's features with a free last column for the bias constant, its labels and its ranks.

    All are copies, so the batch can go.
    """
    feats = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    design = np.empty((len(feats), feats.shape[1] + 1))
    design[:, :-1] = feats
    ranks = np.array(batch.column(rank_col)) if rank_col else None
    return design, batch.column("label").to_numpy(zero_copy_only=False).astype(float), ranks


def _iterate_in_tasks(
    train: DataFrame, live: list[FitState], key_cols: list[str], rank_col: str | None, max_updates: dict[int, int],
    step_fn, hessian: bool, tol: float, ties_stop: bool, keep_step,
) -> None:
    """Run every fit of ``live`` to its end inside the task that holds its key's rows.

    Same updates, stop rule and checkpoints as the pass-per-update loop, but
    the rows are grouped by key once and each group's fits loop in NumPy, so a
    fit of a few thousand updates costs one shuffle instead of thousands of
    jobs. A task holds its group once, in the batches in which the rows came,
    and an update adds up their sums. Only keys checked by :func:`_local_groups`
    come here.
    """
    by_key: dict[tuple, list[FitState]] = {}
    for s in live:
        by_key.setdefault(tuple(int(k) for k in s.model.key), []).append(s)

    def fit_group(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = by_key.get(tuple(int(k.as_py()) for k in key), [])
        parts = [_design_part(batch, rank_col) for batch in batches]
        out = []
        for st in states:
            m = st.model
            taken = []
            for design, t, ranks in parts:
                design[:, -1] = m.bias
                keep = m.takes(ranks, len(design))
                if keep.any():
                    taken.append((design, t) if keep.all() else (design[keep], t[keep]))
            if not taken:
                continue
            n_rows = sum(len(t) for _, t in taken)
            local = FitState(replace(m, weights=m.weights.copy()), st.alpha, n_rows=n_rows)
            updates, converged = 0, False
            start = time.perf_counter()
            while True:
                w_old = local.model.weights
                vec = sum(design_sums(design, t, w_old, hessian) for design, t in taken)
                w_new = step_fn(local, vec)
                updates += 1
                local.updates = updates
                local.model.weights = w_new
                if keep_step(updates):
                    out.append((m.idx, updates, time.perf_counter() - start, w_new.tolist(), False, None, None, None))
                going = keeps_going(relative_change(w_new, w_old), tol, ties_stop)
                if not going:
                    converged = True
                if not going or updates >= max_updates[m.idx]:
                    break
            out.append((m.idx, updates, None, local.model.weights.tolist(), True, updates, converged, n_rows))
        yield pa.record_batch([pa.array([r[i] for r in out], f.type) for i, f in enumerate(LOCAL_FIT_FIELDS)], schema=LOCAL_FIT_FIELDS)

    cols = list(dict.fromkeys(key_cols + ["features", "label"] + ([rank_col] if rank_col else [])))
    # Only the checked keys' rows are grouped; the key list is model metadata, as small as the model list.
    keys = train.sparkSession.createDataFrame(
        sorted(by_key), ", ".join(f"{c} long" for c in key_cols)
    )
    rows = train.select(*cols).join(F.broadcast(keys), key_cols, "left_semi")
    result = rows.groupBy(*key_cols).applyInArrow(fit_group, LOCAL_FIT_SCHEMA).toPandas()
    by_idx = {s.model.idx: s for s in live}
    for row in result.sort_values(["model", "final", "step"]).itertuples(index=False):
        s = by_idx[int(row.model)]
        if row.final:
            s.model.weights = np.asarray(row.weights, dtype=float)
            s.updates, s.converged, s.n_rows = int(row.updates), bool(row.converged), int(row.n_rows)
        else:
            s.trace.append((int(row.step), float(row.elapsed_s), np.asarray(row.weights, dtype=float)))
    for s in live:
        s.done = True


#: Points of one fit in a pass, and numbers in them.
AHEAD_POINTS, AHEAD_VALUES = 256, 20_000
#: Points nearer than this, relative to their length, have the same gradient but for its linear part.
SAME_POINT = 1e-10


class KnownGradients:
    """The gradient sums that a fit's passes have found, and Hessians at some of the points.

    Near a known point the gradient follows from the Hessian. Far from all of them that is only a guess, good enough to
    say where the fit will go, so that the next pass can find the true gradients there.
    """

    def __init__(self, k: int):
        self.most = 2 * max(4, min(AHEAD_POINTS, AHEAD_VALUES // k))
        self.points, self.gradients, self.centres = (np.zeros((0, k)) for _ in range(3))
        self.hessians: list[np.ndarray] = []

    def learn(self, points: np.ndarray, vec: np.ndarray) -> None:
        """Add what :func:`gradient_runs` found at ``points``; the oldest points give way."""
        n, k = points.shape
        ends = vec[1 + n * k:].reshape(2, triu_size(k))
        self.hessians = [*self.hessians, *(unpack_triu(h, k) for h in ends)][-8:]
        self.centres = np.concatenate([self.centres, points[[0, -1]]])[-8:]
        self.points = np.concatenate([self.points, points])[-self.most:]
        self.gradients = np.concatenate([self.gradients, vec[1:1 + n * k].reshape(n, k)])[-self.most:]
        self.hessian_of = np.stack([((self.points - c) ** 2).sum(axis=1) for c in self.centres]).argmin(axis=0)

    def at(self, w: np.ndarray) -> tuple[np.ndarray, bool]:
        """The gradient at ``w`` from the nearest known point, and whether that is the same point."""
        far = ((self.points - w) ** 2).sum(axis=1)
        i = int(far.argmin())
        gradient = self.gradients[i] + self.hessians[self.hessian_of[i]] @ (w - self.points[i])
        return gradient, not far[i] > SAME_POINT**2 * (w @ w)


def _points_ahead(state: FitState, known: KnownGradients, step_fn, n: int) -> np.ndarray:
    """The fit's weights and where its next ``n - 1`` updates will probably take them."""
    here, points = state.weights, [state.weights]
    while len(points) < min(n, known.most // 2):
        state.model.weights = step_fn(state, np.append(state.n_rows, known.at(points[-1])[0]))
        if not state.weights @ state.weights < 1e12 * (1.0 + here @ here):  # a useless guess
            break
        points.append(state.weights)
    state.model.weights = here
    return np.stack(points)


def _iterate_ahead(
    train: DataFrame, live: list[FitState], key_cols: list[str], rank_col: str | None, max_updates_of, step_fn,
    tol: float, ties_stop: bool, keep_step,
) -> None:
    """Run gradient fits to their end with several updates per pass.

    A pass finds the gradients over all rows at the points where each fit is expected next. The fit then makes its
    updates as long as it comes by points whose gradient is known, at least one, and corrects its expectation. Updates
    are those of one pass each, but for rounding. Each counts an equal share of its pass's time.
    """
    start, before = time.perf_counter(), 0.0
    known = {s.model.idx: KnownGradients(len(s.weights)) for s in live}
    for s in live:
        s.model.points = s.weights[None, :]
    while live:
        sums = gradient_runs(train, [s.model for s in live], key_cols, rank_col)
        now = time.perf_counter() - start
        for s in live:
            vec, near = sums.get(s.model.idx), known[s.model.idx]
            if vec is None or vec[0] == 0:
                s.done = True
                continue
            s.n_rows = int(vec[0])
            near.learn(s.model.points, vec)
            made = []
            while not s.done:
                w_old = s.weights
                gradient, same = near.at(w_old)
                if not same:
                    break
                s.model.weights = step_fn(s, np.append(s.n_rows, gradient))
                s.updates += 1
                made.append((s.updates, s.weights))
                s.converged = not keeps_going(relative_change(s.weights, w_old), tol, ties_stop)
                s.done = s.converged or s.updates >= int(max_updates_of(s.model))
            s.trace += [(step, before + (now - before) * i / len(made), w) for i, (step, w) in enumerate(made, 1) if keep_step(step)]
            if not s.done:
                s.model.points = _points_ahead(s, near, step_fn, max(4, 2 * len(made) + 2))
        live = [s for s in live if not s.done]
        before = now


def iterate(
    train: DataFrame,
    states: list[FitState],
    key_cols: list[str],
    rank_col: str | None,
    max_updates_of,
    step_fn,
    hessian: bool,
    tol: float = TOL,
    ties_stop: bool = False,
    keep_step=lambda step: True,
    in_task: bool = True,
) -> list[FitState]:
    """Run every fit until it stops. ``step_fn(state, vec) -> w_new``.

    With ``in_task``, fits whose key's rows are small enough (checked against
    :data:`LOCAL_FIT_MAX_VALUES`) run whole inside one task per key: the rows
    cross from the JVM to Python once instead of once per update, and no job
    is scheduled per update. All other fits share distributed passes, with one
    update per pass if they need a Hessian, else with as many as
    :func:`_iterate_ahead` can make.
    """
    live = [s for s in states if not s.done]
    small = _local_groups(train, live, key_cols) if live and in_task else set()
    local = [s for s in live if tuple(int(k) for k in s.model.key) in small]
    if local:
        max_updates = {s.model.idx: int(max_updates_of(s.model)) for s in local}
        _iterate_in_tasks(train, local, key_cols, rank_col, max_updates, step_fn, hessian, tol, ties_stop, keep_step)
    start = time.perf_counter()
    live = [s for s in live if not s.done]
    if not hessian:
        _iterate_ahead(train, live, key_cols, rank_col, max_updates_of, step_fn, tol, ties_stop, keep_step)
        return states
    while live:
        sums = logistic_sums(train, [s.model for s in live], key_cols, rank_col, hessian=hessian)
        now = time.perf_counter() - start
        still = []
        for s in live:
            vec = sums.get(s.model.idx)
            if vec is None or vec[0] == 0:
                s.done = True
                continue
            s.n_rows = int(vec[0])
            w_old = s.model.weights
            w_new = step_fn(s, vec)
            s.updates += 1
            s.model.weights = w_new
            if keep_step(s.updates):
                s.trace.append((s.updates, now, w_new.copy()))
            going = keeps_going(relative_change(w_new, w_old), tol, ties_stop)
            if not going:
                s.converged = True
            if not going or s.updates >= int(max_updates_of(s.model)):
                s.done = True
            else:
                still.append(s)
        live = still
    return states


def newton_step(state: FitState, vec: np.ndarray) -> np.ndarray:
    w = state.model.weights
    k = len(w)
    g = vec[1:1 + k] + state.alpha * w
    h = unpack_triu(vec[1 + k:], k) + state.alpha * np.eye(k)
    try:
        return w - np.linalg.solve(h, g)
    except np.linalg.LinAlgError:
        return w - np.linalg.lstsq(h, g, rcond=None)[0]


def gradient_step(rate_of):
    def step(state: FitState, vec: np.ndarray) -> np.ndarray:
        w = state.model.weights
        k = len(w)
        g = vec[1:1 + k] + state.alpha * w
        return w - rate_of(state) * g

    return step


def fit_newton(
    train: DataFrame,
    models: list[KernelModel],
    key_cols: list[str],
    rank_col: str | None = None,
    alpha_of=lambda m: ALPHA,
    max_updates_of=lambda m: NEWTON_MAX_UPDATES,
    tol: float = TOL,
    ties_stop: bool = False,
    in_task: bool = True,
) -> list[FitState]:
    """Newton (IRLS) fits of all ``models``: in one task per small row group, else sharing passes."""
    states = new_states(models, alpha_of)
    return iterate(train, states, key_cols, rank_col, max_updates_of, newton_step, True, tol, ties_stop, in_task=in_task)


def gd_checkpoint(step: int) -> bool:
    """Trace checkpoints of the gradient fits: steps 0, 1, 11, 21, ..."""
    return step <= 1 or step % 10 == 1


def fit_gd(
    train: DataFrame,
    models: list[KernelModel],
    key_cols: list[str],
    rate_of,
    rank_col: str | None = None,
    alpha_of=lambda m: ALPHA,
    max_updates_of=lambda m: GD_MAX_UPDATES,
    tol: float = TOL,
    in_task: bool = True,
) -> list[FitState]:
    """Full-batch gradient fits: w <- w - rate * g.

    Small row groups run whole in one task each (see :func:`iterate`); larger
    ones make many updates per distributed pass.
    """
    states = new_states(models, alpha_of)
    return iterate(
        train, states, key_cols, rank_col, max_updates_of, gradient_step(rate_of), False, tol,
        keep_step=gd_checkpoint, in_task=in_task,
    )


def zero_models(keys: list[tuple], widths: list[int], bias: float = 1.0, limits=None) -> list[KernelModel]:
    out = []
    for i, (key, d) in enumerate(zip(keys, widths)):
        lim = None if limits is None else limits[i]
        out.append(KernelModel(i, key, limit=lim, weights=np.zeros(d + 1), bias=bias))
    return out


# ---------------------------------------------------------------- mini-batch


def sgd_rate(k: int, first_rate: float = SGD_FIRST_RATE) -> float:
    """Rate of update k (from 1): first_rate, then 1, 1/2, 1/3, ..."""
    return first_rate if k == 1 else 1.0 / (k - 1)


SGD_TRACE_SCHEMA = T.StructType([
    T.StructField("fit", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("elapsed_s", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])


def sgd_fold(batches: DataFrame, alpha_col: str, bias_col: str, keep_all: bool = False) -> DataFrame:
    """Fold pre-drawn batches in step order, one group per fit.

    ``batches`` has one row per (fit, step, drawn row) with features and label;
    steps run from 1. Each group holds updates x batch rows (the fit's own
    plan, not the data). Returns the weights at steps 0, 1, 11, 21, ... and at
    the last step (every step when ``keep_all``).
    """

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        t0 = time.perf_counter()
        pdf = pdf.sort_values(["step", "row_id"], kind="stable")
        alpha = float(pdf[alpha_col].iloc[0])
        bias = float(pdf[bias_col].iloc[0])
        fit = int(pdf["fit"].iloc[0])
        feats = np.stack(pdf["features"].to_numpy())
        design = np.hstack([feats, np.full((len(feats), 1), bias)])
        labels = pdf["label"].to_numpy(dtype=float)
        steps = pdf["step"].to_numpy()
        bounds = np.flatnonzero(np.diff(steps)) + 1
        starts = np.concatenate([[0], bounds])
        ends = np.concatenate([bounds, [len(steps)]])
        w = np.zeros(design.shape[1])
        out = [(fit, 0, 0.0, w.tolist())]
        last = int(steps[-1]) if len(steps) else 0
        for a, b in zip(starts, ends):
            k = int(steps[a])
            x, t = design[a:b], labels[a:b]
            with np.errstate(over="ignore"):
                p = 1.0 / (1.0 + np.exp(-(x @ w)))
            w = w - sgd_rate(k) * (x.T @ (p - t) + alpha * w)
            if keep_all or gd_checkpoint(k) or k == last:
                out.append((fit, k, time.perf_counter() - t0, w.tolist()))
        return pd.DataFrame(out, columns=["fit", "step", "elapsed_s", "weights"])

    cols = ["fit", "step", "row_id", "features", "label", alpha_col, bias_col]
    return batches.select(*cols).groupBy("fit").applyInPandas(fold, SGD_TRACE_SCHEMA)


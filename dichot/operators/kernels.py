"""Per-partition partial sums for fits and scoring, merged on the cluster.

A fit needs sums over rows of vectors and d x d matrices (class sums, Gram
matrices, gradients, Hessians). Spark has no element-wise array sum, and one
aggregate per matrix entry breaks codegen past a dozen features, so each
partition folds its rows with NumPy inside ``mapInArrow`` and emits long-form
partials ``(model, slot, value)``. A ``groupBy(model, slot).sum`` then merges
them with map-side combining: the shuffle carries partitions x models x slots
numbers, independent of the row count, and no group holds more than one
model-slot. Only the merged, model-sized totals are collected.

Rows are matched to models by a row key (for example a data set, or an
experiment and rep) and, optionally, a rank limit: a model with limit L only
takes rows whose ``rank`` is below L, which is how nested training prefixes
share one pass.
"""

from __future__ import annotations

import time
from collections import defaultdict
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTIAL_SCHEMA = "model int, slot int, value double"
#: Numbers that one pass brings to the driver at most; more models take further passes.
TOTALS_PER_PASS = 4_000_000
#: Numbers of a design matrix that a task works on at once.
DESIGN_VALUES = 250_000
#: A rank that stands for the times a, a + 1, ..., b - 1 is a * SPAN + b.
SPAN = 100_000


@dataclass
class KernelModel:
    """One model of a kernel pass: which rows it takes and its current weights.

    Of its key's rows a model takes those ranked below ``limit``. With ``fold`` = (k, folds), it leaves out every
    row whose rank has the remainder k, or takes only these if ``held_out``. With ``at``, ranks are spans of time
    (see :data:`SPAN`), and the model takes the rows whose span has that time. ``points`` are several weight vectors
    whose gradients one pass finds.
    """

    idx: int
    key: tuple
    limit: int | None = None
    fold: tuple[int, int] | None = None
    held_out: bool = False
    at: int | None = None
    weights: np.ndarray | None = None
    points: np.ndarray | None = None
    bias: float = 1.0
    strict: bool = False
    shift: np.ndarray | None = None
    extra: dict = field(default_factory=dict)

    def takes(self, ranks: np.ndarray | None, n: int) -> np.ndarray:
        """Which of ``n`` rows with these ranks the model takes."""
        taken = np.ones(n, dtype=bool) if self.limit is None else ranks < self.limit
        if self.fold is not None:
            taken &= (ranks % self.fold[1] == self.fold[0]) == self.held_out
        if self.at is not None:
            taken &= (ranks // SPAN <= self.at) & (self.at < ranks % SPAN)
        return taken


def _features_matrix(col: pa.ListArray, rows: np.ndarray) -> np.ndarray:
    """Gather the feature vectors of ``rows`` into an (m, d) matrix."""
    offsets = col.offsets.to_numpy()
    values = col.values.to_numpy(zero_copy_only=False)
    start = offsets[rows]
    d = int(offsets[rows[0] + 1] - start[0]) if len(rows) else 0
    return values[start[:, None] + np.arange(d)[None, :]]


@dataclass
class SplitRows:
    """Rows that are stored once and take part in many random splits.

    ``df`` has experiment_id, features, label and ``splits``, an array of (rep, code) where a train row's code is its
    place and a test row's is -place - 1. A kernel gets each row once and finds its splits in Python, so its key is
    (experiment_id, rep). ``grids`` maps an experiment to the start and step of its training sizes and adds to the
    key the first size that takes the row in.
    """

    df: DataFrame
    test: bool = False
    grids: dict[int, tuple[int, int]] | None = None

    columns = ("experiment_id", "splits", "features", "label")

    def groups(self, batch: pa.RecordBatch) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
        lists = batch.column("splits")
        rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        rep, code = (np.asarray(c) for c in lists.flatten().flatten())
        side = np.flatnonzero((code < 0) == self.test)
        rows, rep, code = rows[side], rep[side], code[side]
        place = -code - 1 if self.test else code
        keys = [batch.column("experiment_id").to_numpy()[rows], rep]
        if self.grids is not None:
            start, step = (np.array([self.grids.get(int(e), (0, 1))[i] for e in keys[0]], dtype=np.int64) for i in (0, 1))
            keys.append(np.where(place < start, 0, (place - start) // step + 1))
        return {key: (rows[at], place[at]) for key, at in _grouped(keys).items()}


def _grouped(cols: list[np.ndarray]) -> dict[tuple, np.ndarray]:
    """The places of each combination of values."""
    if not cols or len(cols[0]) == 0:
        return {}
    stacked = np.stack([c.astype(np.int64) for c in cols], axis=1)
    uniq, inverse = np.unique(stacked, axis=0, return_inverse=True)
    inverse = inverse.reshape(-1)
    order = np.argsort(inverse, kind="stable")
    bounds = np.searchsorted(inverse[order], np.arange(len(uniq) + 1))
    return {tuple(int(v) for v in uniq[g]): order[bounds[g]:bounds[g + 1]] for g in range(len(uniq))}


def _sigmoid(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return 1.0 / (1.0 + np.exp(-z))


def _emit(acc: dict[int, np.ndarray]) -> pa.RecordBatch:
    models, slots, values = [], [], []
    for idx, vec in acc.items():
        models.append(np.full(len(vec), idx, dtype=np.int32))
        slots.append(np.arange(len(vec), dtype=np.int32))
        values.append(vec)
    if not models:
        return pa.RecordBatch.from_arrays(
            [pa.array([], pa.int32()), pa.array([], pa.int32()), pa.array([], pa.float64())],
            names=["model", "slot", "value"],
        )
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(models)), pa.array(np.concatenate(slots)), pa.array(np.concatenate(values))],
        names=["model", "slot", "value"],
    )


def _by_key(models: list[KernelModel]) -> dict[tuple, list[KernelModel]]:
    grouped: dict[tuple, list[KernelModel]] = defaultdict(list)
    for m in models:
        grouped[tuple(int(k) for k in m.key)].append(m)
    return dict(grouped)


def _run(
    df: DataFrame | SplitRows, key_cols: list[str], rank_col: str | None, fold, models: list[KernelModel]
) -> dict[int, np.ndarray]:
    """Fold every partition with ``fold(batch, groups, acc, models_by_key)`` and merge the sums on the cluster.

    ``groups`` has the rows of each key and their ranks.
    """
    by_key = _by_key(models)

    def groups(batch: pa.RecordBatch) -> dict[tuple, tuple[np.ndarray, np.ndarray | None]]:
        ranks = batch.column(rank_col).to_numpy(zero_copy_only=False) if rank_col else None
        found = _grouped([batch.column(c).to_numpy(zero_copy_only=False) for c in key_cols])
        return {key: (rows, None if ranks is None else ranks[rows]) for key, rows in found.items()}

    cols = list(dict.fromkeys([*key_cols, "features", "label", *([rank_col] if rank_col else [])]))
    if isinstance(df, SplitRows):
        groups, cols, df = replace(df, df=None).groups, df.columns, df.df

    def per_partition(batches):
        acc: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                rows = {k: v for k, v in groups(batch).items() if k in by_key}
                if rows:
                    fold(batch, rows, acc, by_key)
        yield _emit(acc)

    # Rows of finished models stay where they are.
    wanted = df.where(F.col(key_cols[0]).isin(sorted({key[0] for key in by_key})))
    partials = wanted.select(*cols).mapInArrow(per_partition, PARTIAL_SCHEMA)
    return collect_slots(partials.groupBy("model", "slot").agg(F.sum("value").alias("value")))


def collect_slots(merged: DataFrame) -> dict[int, np.ndarray]:
    """Bring long-form totals to the driver as one vector per model (summing repeats)."""
    pdf = merged.toPandas()
    out: dict[int, np.ndarray] = {}
    if pdf.empty:
        return out
    pdf = pdf.groupby(["model", "slot"], as_index=False)["value"].sum()
    for idx, part in pdf.groupby("model", sort=False):
        vec = np.zeros(int(part["slot"].max()) + 1)
        vec[part["slot"].to_numpy()] = part["value"].to_numpy()
        out[int(idx)] = vec
    return out


def waves(models: list[KernelModel], slots_per_model) -> list[list[KernelModel]]:
    """Split models into waves whose collected totals stay within :data:`TOTALS_PER_PASS` numbers."""
    out, cur, used = [], [], 0
    for m in models:
        s = slots_per_model(m)
        if cur and used + s > TOTALS_PER_PASS:
            out.append(cur)
            cur, used = [], 0
        cur.append(m)
        used += s
    if cur:
        out.append(cur)
    return out


def triu_size(d: int) -> int:
    return d * (d + 1) // 2


def unpack_triu(vec: np.ndarray, d: int) -> np.ndarray:
    m = np.zeros((d, d))
    iu = np.triu_indices(d)
    m[iu] = vec
    m[(iu[1], iu[0])] = vec
    return m


# ---------------------------------------------------------------- moments


def moment_layout(d: int) -> dict[str, slice]:
    """Slots of a moments vector: n, n1, sum, class-1 sum, upper-triangle Gram, seconds that the tasks took for it."""
    end = 2 + 2 * d + triu_size(d)
    return {
        "n": slice(0, 1),
        "n1": slice(1, 2),
        "sum": slice(2, 2 + d),
        "sum1": slice(2 + d, 2 + 2 * d),
        "gram": slice(2 + 2 * d, end),
        "seconds": slice(end, end + 1),
    }


def moment_sums(
    df: DataFrame | SplitRows,
    models: list[KernelModel],
    key_cols: list[str],
    rank_col: str | None = None,
    gram: bool = True,
) -> dict[int, np.ndarray]:
    """Counts, sums and Gram matrices of (features - shift) for every model.

    ``df`` needs the key columns, ``features`` and ``label`` (and ``rank_col``
    when models carry limits); ``extra["d"]`` holds each model's width. Each
    model's ``shift`` (a vector close to the
    rows' mean) is subtracted before squaring, so the covariance formed from
    these sums does not lose precision to cancellation.
    """
    def fold(batch, groups, acc, by_key):
        feats = batch.column("features")
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for key, (rows, ranks) in groups.items():
            for m in by_key.get(key, ()):
                sel = rows[m.takes(ranks, len(rows))]
                if len(sel) == 0:
                    continue
                start = time.perf_counter()
                x = _features_matrix(feats, sel)
                d = x.shape[1]
                if m.shift is not None:
                    x = x - m.shift[None, :]
                one = labels[sel] == 1
                parts = [np.array([len(sel), one.sum()], dtype=float), x.sum(axis=0), x[one].sum(axis=0)]
                if gram:
                    parts.append((x.T @ x)[np.triu_indices(d)])
                vec = np.concatenate([*parts, [time.perf_counter() - start]])
                acc[m.idx] = acc[m.idx] + vec if m.idx in acc else vec

    def size(m: KernelModel) -> int:
        d = int(m.extra["d"])
        return 3 + 2 * d + (triu_size(d) if gram else 0)

    out: dict[int, np.ndarray] = {}
    for wave in waves(models, size):
        out.update(_run(df, key_cols, rank_col, fold, wave))
    return out


# ---------------------------------------------------------------- logistic


def design_sums(design: np.ndarray, t: np.ndarray, w: np.ndarray, hessian: bool) -> np.ndarray:
    """Slots of one model over some rows: n, sum of (p - t) x, then the upper triangle of sum p(1 - p) x x'."""
    p = _sigmoid(design @ w)
    parts = [np.array([len(design)], dtype=float), design.T @ (p - t)]
    if hessian:
        wgt = p * (1.0 - p)
        parts.append(((design * wgt[:, None]).T @ design)[np.triu_indices(design.shape[1])])
    return np.concatenate(parts)


def _designs(batch: pa.RecordBatch, groups: dict, by_key: dict[tuple, list[KernelModel]]):
    """Every model with the design matrix and the labels of the rows that it takes, in pieces of :data:`DESIGN_VALUES` numbers."""
    feats = batch.column("features")
    labels = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
    for key, (all_rows, all_ranks) in groups.items():
        step = max(1, DESIGN_VALUES // len(by_key[key][0].weights))
        for a in range(0, len(all_rows), step):
            rows, ranks = all_rows[a:a + step], None if all_ranks is None else all_ranks[a:a + step]
            x_all = _features_matrix(feats, rows)
            for m in by_key[key]:
                mask = m.takes(ranks, len(rows))
                if mask.any():
                    x, t = (x_all, labels[rows]) if mask.all() else (x_all[mask], labels[rows][mask])
                    yield m, np.hstack([x, np.full((len(x), 1), m.bias)]), t


def logistic_sums(
    df: DataFrame | SplitRows,
    models: list[KernelModel],
    key_cols: list[str],
    rank_col: str | None = None,
    hessian: bool = True,
) -> dict[int, np.ndarray]:
    """Log-loss gradient (and Hessian) sums of every model at its current weights.

    Slots: n, then the gradient sum of (p - t) x over the design x = (features,
    bias), then the upper triangle of sum p(1 - p) x x'. The penalty terms are
    added by the caller, once, after the merge.
    """
    def fold(batch, groups, acc, by_key):
        for m, design, t in _designs(batch, groups, by_key):
            vec = design_sums(design, t, m.weights, hessian)
            acc[m.idx] = acc[m.idx] + vec if m.idx in acc else vec

    def size(m: KernelModel) -> int:
        k = len(m.weights)
        return 1 + k + (triu_size(k) if hessian else 0)

    out: dict[int, np.ndarray] = {}
    for wave in waves(models, size):
        out.update(_run(df, key_cols, rank_col, fold, wave))
    return out


def gradient_runs(
    df: DataFrame | SplitRows, models: list[KernelModel], key_cols: list[str], rank_col: str | None = None
) -> dict[int, np.ndarray]:
    """Log-loss gradient sums of every model at all its ``points``, and Hessians at the first and the last of them.

    Slots: n, then the gradient of each point, then the upper triangles of both Hessians.
    """
    def fold(batch, groups, acc, by_key):
        for m, design, t in _designs(batch, groups, by_key):
            p = _sigmoid(design @ m.points.T)
            upper = np.triu_indices(design.shape[1])
            parts = [np.array([len(design)], dtype=float), ((p - t[:, None]).T @ design).ravel()]
            for end in (p[:, 0], p[:, -1]):
                parts.append(((design * (end * (1.0 - end))[:, None]).T @ design)[upper])
            vec = np.concatenate(parts)
            acc[m.idx] = acc[m.idx] + vec if m.idx in acc else vec

    out: dict[int, np.ndarray] = {}
    for wave in waves(models, lambda m: 1 + m.points.size + 2 * triu_size(m.points.shape[1])):
        out.update(_run(df, key_cols, rank_col, fold, wave))
    return out


# ---------------------------------------------------------------- scoring


def score_counts(
    df: DataFrame | SplitRows,
    models: list[KernelModel],
    key_cols: list[str],
    rank_col: str | None = None,
) -> dict[int, np.ndarray]:
    """Confusion counts of every model on its rows: slots tp, fp, tn, fn.

    A model scores z = (features, bias) . weights; class 1 at sigmoid(z) >= 0.5
    (> 0.5 when strict), NaN gives 0.
    """
    def fold(batch, groups, acc, by_key):
        feats = batch.column("features")
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for key, (rows, ranks) in groups.items():
            ms = by_key.get(key, ())
            if not ms:
                continue
            x_all = _features_matrix(feats, rows)
            t_all = labels[rows]
            for m in ms:
                mask = m.takes(ranks, len(rows))
                x, t = (x_all, t_all) if mask.all() else (x_all[mask], t_all[mask])
                if len(x) == 0:
                    continue
                with np.errstate(invalid="ignore"):
                    z = x @ m.weights[:-1] + m.bias * m.weights[-1]
                p = _sigmoid(z)
                with np.errstate(invalid="ignore"):
                    pred = np.where(np.isnan(p), 0, np.where(p > 0.5 if m.strict else p >= 0.5, 1, 0))
                vec = np.array(
                    [
                        np.sum((pred == 1) & (t == 1)),
                        np.sum((pred == 1) & (t == 0)),
                        np.sum((pred == 0) & (t == 0)),
                        np.sum((pred == 0) & (t == 1)),
                    ],
                    dtype=float,
                )
                acc[m.idx] = acc[m.idx] + vec if m.idx in acc else vec

    def size(m: KernelModel) -> int:
        return 4

    out: dict[int, np.ndarray] = {}
    for wave in waves(models, size):
        out.update(_run(df, key_cols, rank_col, fold, wave))
    return out


def loss_sums(df: DataFrame, models: list[KernelModel], key_cols: list[str]) -> dict[int, np.ndarray]:
    """Slots of every model: its rows and their summed log-loss, finite also where a probability rounds to 0 or 1."""
    def fold(batch, groups, acc, by_key):
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for key, (rows, _) in groups.items():
            x = _features_matrix(batch.column("features"), rows)
            for m in by_key[key]:
                z = x @ m.weights[:-1] + m.bias * m.weights[-1]
                loss = np.logaddexp(0.0, np.where(labels[rows] == 1, -z, z)).sum()
                acc[m.idx] = acc.get(m.idx, 0.0) + np.array([len(rows), loss])

    out: dict[int, np.ndarray] = {}
    for wave in waves(models, lambda m: 2):
        out.update(_run(df, key_cols, None, fold, wave))
    return out

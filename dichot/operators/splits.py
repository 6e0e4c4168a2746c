"""Exact, repeatable splits, prefixes and mini-batches of the labelled set.

All splits are exact in size and depend only on their seed and the rows'
keys, never on partitioning: a seeded shuffle is a ranking by a 64-bit hash
of (seed, rep, dataset_id, row_id), computed with the bucketed ranking of
:mod:`dichot.operators.ordering`, so no task ever sees a whole data set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dichot.operators.ordering import hash_order_positions, seeded_hash

STEPS_PER_BUCKET = 1 << 12


def holdout_size(n: str | Column, rounding: str | Column = "floor") -> Column:
    """Rows held out as test from n rows: floor(n/3) or ceil(n/3)."""
    n = F.col(n) if isinstance(n, str) else n
    third = n.cast("double") / F.lit(3.0)
    if isinstance(rounding, Column):
        return F.when(rounding == F.lit("ceil"), F.ceil(third)).otherwise(F.floor(third)).cast("long")
    if rounding not in ("floor", "ceil"):
        raise ValueError(f"rounding must be floor or ceil, not {rounding!r}")
    return (F.ceil(third) if rounding == "ceil" else F.floor(third)).cast("long")


def with_head_split(ls: DataFrame, rounding: str | Column = "floor") -> DataFrame:
    """Add is_test (the first third in file order), train_pos and ``t``, the train count.

    ``ls`` needs ``pos`` and ``n`` as produced by the labelled set.
    """
    h = holdout_size("n", rounding)
    return (
        ls.withColumn("_h", h)
        .withColumn("is_test", F.col("pos") < F.col("_h"))
        .withColumn("train_pos", F.when(~F.col("is_test"), F.col("pos") - F.col("_h")))
        .withColumn("t", F.col("n") - F.col("_h"))
        .drop("_h")
    )


def head_split(ls: DataFrame, rounding: str = "floor") -> DataFrame:
    """row_id, dataset_id, is_test, train_pos (null for test rows)."""
    return with_head_split(ls, rounding).select("row_id", "dataset_id", "is_test", "train_pos")


def with_random_split(
    rows: DataFrame,
    seed: int | Column,
    group_cols: list[str],
    rep: int | Column = 0,
) -> DataFrame:
    """Add is_test and side_pos: a seeded shuffle holding out exactly ceil(n/3) rows.

    ``rows`` needs row_id, dataset_id and ``n``, the size of the group named by
    ``group_cols``. Test rows are the first ceil(n/3) in hash order; each side
    is numbered 0..size-1 in that order.
    """
    seed_c = seed if isinstance(seed, Column) else F.lit(int(seed)).cast("long")
    rep_c = rep if isinstance(rep, Column) else F.lit(int(rep))
    hashed = rows.withColumn("_h", seeded_hash(seed_c, rep_c.cast("int"), F.col("dataset_id"), F.col("row_id")))
    ranked = hash_order_positions(hashed, group_cols, "_h", "n", out="_rank")
    n_test = holdout_size("n", "ceil")
    return (
        ranked.withColumn("_nt", n_test)
        .withColumn("is_test", F.col("_rank") < F.col("_nt"))
        .withColumn("side_pos", F.when(F.col("is_test"), F.col("_rank")).otherwise(F.col("_rank") - F.col("_nt")))
        .drop("_h", "_rank", "_nt")
    )


def random_split(ls: DataFrame, seed: int = 7) -> DataFrame:
    """row_id, dataset_id, is_test, side_pos for one seeded split per data set."""
    split = with_random_split(ls.select("row_id", "dataset_id", "n"), seed, ["dataset_id"])
    return split.select("row_id", "dataset_id", "is_test", "side_pos")


def explode_reps(rows: DataFrame, reps: int | Column) -> DataFrame:
    reps_c = reps if isinstance(reps, Column) else F.lit(int(reps))
    return rows.withColumn("rep", F.explode(F.sequence(F.lit(0), reps_c - F.lit(1))))


def repeated_splits(ls: DataFrame, seed: int = 7, reps: int = 30) -> DataFrame:
    """``reps`` independent random splits: one row per (rep, labelled row)."""
    rows = explode_reps(ls.select("row_id", "dataset_id", "n"), reps)
    split = with_random_split(rows, seed, ["dataset_id", "rep"], rep=F.col("rep"))
    return split.select("dataset_id", F.col("rep").cast("int"), "row_id", "is_test", "side_pos")


def take_prefix(ls: DataFrame, m: int = 100, rounding: str = "floor") -> DataFrame:
    """The first m training rows of every data set after the head split."""
    split = with_head_split(ls, rounding)
    return split.where(~F.col("is_test") & (F.col("train_pos") < F.lit(int(m)))).select(
        "row_id", "dataset_id", "train_pos"
    )


def running_sum(df: DataFrame, group_cols: list[str], order_col: str, value_col: str, out: str) -> DataFrame:
    """Inclusive running sum of ``value_col`` within groups ordered by an integer column.

    Like the bucketed ranking, the sum is built from bucket totals and a
    within-bucket window, so a long group never lands in one task.
    """
    b = F.floor(F.col(order_col) / F.lit(STEPS_PER_BUCKET))
    with_b = df.withColumn("_sb", b)
    totals = with_b.groupBy(*group_cols, "_sb").agg(F.sum(value_col).alias("_st"))
    before = Window.partitionBy(*group_cols).orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_so", F.coalesce(F.sum("_st").over(before), F.lit(0))).drop("_st")
    inside = Window.partitionBy(*group_cols, "_sb").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        with_b.withColumn("_si", F.sum(value_col).over(inside))
        .join(offsets, group_cols + ["_sb"])
        .withColumn(out, F.col("_so") + F.col("_si"))
        .drop("_sb", "_si", "_so")
    )


def grid_index(pos: Column, start: int | Column, step: int | Column) -> Column:
    """Index of the first grid size start + k*step that is above ``pos``."""
    start_c = start if isinstance(start, Column) else F.lit(int(start))
    step_c = step if isinstance(step, Column) else F.lit(int(step))
    return F.when(pos < start_c, F.lit(0)).otherwise(F.floor((pos - start_c) / step_c) + F.lit(1)).cast("long")


def nested_prefixes(ls: DataFrame, start: int = 65, step: int = 50, rounding: str = "floor") -> DataFrame:
    """Class counts of every training prefix on the grid start, start+step, ... below t."""
    split = with_head_split(ls, rounding).where(~F.col("is_test"))
    bands = split.groupBy("dataset_id", grid_index(F.col("train_pos"), start, step).alias("k")).agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("band_ones")
    )
    sizes = split.groupBy("dataset_id").agg(F.first("t").alias("t")).where(F.col("t") > F.lit(start))
    n_grid = F.ceil((F.col("t") - F.lit(start)) / F.lit(step))
    grid = sizes.select("dataset_id", F.explode(F.sequence(F.lit(0).cast("long"), n_grid - 1)).alias("k"))
    joined = grid.join(bands, ["dataset_id", "k"], "left").fillna(0, ["band_ones"])
    cum = running_sum(joined, ["dataset_id"], "k", "band_ones", "n_class1")
    return cum.select(
        "dataset_id",
        (F.lit(start) + F.col("k") * F.lit(step)).cast("int").alias("train_size"),
        (F.lit(start) + F.col("k") * F.lit(step)).cast("long").alias("n_rows"),
        F.col("n_class1").cast("long"),
    )


@F.pandas_udf(T.ArrayType(T.LongType()))
def batch_positions(seed: pd.Series, key: pd.Series, step: pd.Series, t: pd.Series, b: pd.Series) -> pd.Series:
    """min(b, t) distinct positions in [0, t), drawn from a generator seeded by (seed, key, step)."""
    out = []
    for s, k, st, tt, bb in zip(seed, key, step, t, b):
        rng = np.random.default_rng([int(s) % 2**64, int(k) % 2**64, int(st) % 2**64])
        size = int(min(bb, tt))
        out.append(rng.choice(int(tt), size=size, replace=False).astype(np.int64) if size > 0 else np.empty(0, np.int64))
    return pd.Series(out)


def batch_plan(sizes: DataFrame, key: str, seed: int | Column, steps: int | Column, batch: int | Column) -> DataFrame:
    """(key, step, pos): the positions of each step's batch, one row each.

    ``sizes`` holds one row per key with ``t``, the number of rows to draw
    from. The plan has steps x batch rows per key whatever the data size.
    """
    seed_c = seed if isinstance(seed, Column) else F.lit(int(seed)).cast("long")
    batch_c = batch if isinstance(batch, Column) else F.lit(int(batch))
    steps_c = steps if isinstance(steps, Column) else F.lit(int(steps))
    per_step = sizes.where(steps_c > 0).select(
        key, "t", seed_c.alias("_seed"), batch_c.alias("_b"),
        F.explode(F.sequence(F.lit(0), steps_c - F.lit(1))).alias("step"),
    )
    return per_step.select(
        key, "step",
        F.explode(batch_positions(F.col("_seed"), F.col(key).cast("long"), F.col("step").cast("long"), F.col("t"), F.col("_b").cast("long"))).alias("pos"),
    )


def sample_batches(ls: DataFrame, seed: int = 11, steps: int = 501, batch: int = 10, rounding: str = "floor") -> DataFrame:
    """A fresh batch of min(batch, t) distinct training rows for every step."""
    train = with_head_split(ls, rounding).where(~F.col("is_test"))
    sizes = train.groupBy("dataset_id").agg(F.first("t").alias("t"))
    plan = batch_plan(sizes, "dataset_id", seed, steps, batch)
    rows = train.select("dataset_id", F.col("train_pos").alias("pos"), "row_id")
    return plan.join(rows, ["dataset_id", "pos"]).select("dataset_id", F.col("step").cast("int"), "row_id")

"""Positions, splits, prefixes and batches: exact sizes, no gaps, independent of partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dichot import catalog
from dichot.operators import ordering, splits


def _ls(spark, sizes, parts=3, seed=0):
    """Made-up labelled rows: per data set, files of lines with scattered line numbers."""
    rng = np.random.default_rng(seed)
    rows = []
    rid = 1000
    for ds, n in sizes.items():
        for k in range(n):
            rid += int(rng.integers(1, 50))
            rows.append((rid, ds, f"f{k % 3}", int(k * 7 + rng.integers(0, 3)), [float(k), 1.0], int(rng.integers(0, 2))))
    df = spark.createDataFrame(rows, "row_id long, dataset_id long, source_file string, line_no long, features array<double>, label int")
    return df.repartition(parts)


def _brute_positions(pdf):
    pdf = pdf.sort_values(["dataset_id", "source_file", "line_no"])
    pdf["expect"] = pdf.groupby("dataset_id").cumcount()
    return pdf


@pytest.mark.parametrize("bucket", [2, 5, 1 << 16])
def test_file_order_positions_match_a_sort(spark, monkeypatch, bucket):
    monkeypatch.setattr(ordering, "LINES_PER_BUCKET", bucket)
    df = _ls(spark, {1: 40, 2: 7, 3: 1})
    got = ordering.file_order_positions(df, total="n").toPandas()
    want = _brute_positions(got.copy())
    assert (want["pos"] == want["expect"]).all()
    assert (got.groupby("dataset_id")["n"].first() == got.groupby("dataset_id").size()).all()


def _labelled(spark, sizes, parts=3):
    df = _ls(spark, sizes, parts)
    return ordering.file_order_positions(df, total="n").select("row_id", "dataset_id", "pos", "features", "label", "n")


@pytest.mark.parametrize("rounding", ["floor", "ceil"])
def test_head_split_sizes(spark, rounding):
    ls = _labelled(spark, {1: 40, 2: 7, 3: 1})
    got = splits.head_split(ls, rounding).toPandas()
    for ds, n in {1: 40, 2: 7, 3: 1}.items():
        part = got[got.dataset_id == ds]
        h = n // 3 if rounding == "floor" else -(-n // 3)
        assert part.is_test.sum() == h
        train = part[~part.is_test].train_pos.sort_values().tolist()
        assert train == list(range(n - h))


def test_random_split_exact_and_partition_independent(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_HASH_BUCKET", 4)
    a = splits.random_split(_labelled(spark, {1: 40, 2: 7}, parts=2), 7).toPandas().sort_values("row_id")
    b = splits.random_split(_labelled(spark, {1: 40, 2: 7}, parts=5), 7).toPandas().sort_values("row_id")
    c = splits.random_split(_labelled(spark, {1: 40, 2: 7}, parts=5), 8).toPandas().sort_values("row_id")
    assert a.reset_index(drop=True).equals(b.reset_index(drop=True))
    assert not a.is_test.reset_index(drop=True).equals(c.is_test.reset_index(drop=True))
    for ds, n in {1: 40, 2: 7}.items():
        part = a[a.dataset_id == ds]
        assert part.is_test.sum() == -(-n // 3)
        for side in (True, False):
            pos = sorted(part[part.is_test == side].side_pos)
            assert pos == list(range(len(pos)))


def test_repeated_splits_differ_per_rep(spark):
    got = splits.repeated_splits(_labelled(spark, {1: 30}), 7, 5).toPandas()
    assert len(got) == 150
    tests = [frozenset(got[(got.rep == r) & got.is_test].row_id) for r in range(5)]
    assert all(len(t) == 10 for t in tests)
    assert len(set(tests)) > 1


def test_nested_prefixes_against_brute_force(spark):
    ls = _labelled(spark, {1: 300, 2: 90, 3: 20})
    got = splits.nested_prefixes(ls, 65, 50).toPandas()
    head = splits.with_head_split(ls).where(~F.col("is_test")).toPandas()
    for ds, part in head.groupby("dataset_id"):
        t = len(part)
        sizes = list(range(65, t, 50))
        g = got[got.dataset_id == ds].sort_values("train_size")
        assert g.train_size.tolist() == sizes
        for size, n1 in zip(g.train_size, g.n_class1):
            assert n1 == int(part[(part.train_pos < size) & (part.label == 1)].shape[0])


def test_sample_batches_distinct_and_repeatable(spark):
    ls = _labelled(spark, {1: 60, 2: 8})
    a = splits.sample_batches(ls, 11, 20, 10).toPandas()
    b = splits.sample_batches(_labelled(spark, {1: 60, 2: 8}, parts=7), 11, 20, 10).toPandas()
    key = ["dataset_id", "step", "row_id"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    per = a.groupby(["dataset_id", "step"]).row_id.agg(["count", "nunique"])
    assert (per["count"] == per["nunique"]).all()
    assert set(per.loc[1]["count"]) == {10}
    assert set(per.loc[2]["count"]) == {min(10, 8 - 8 // 3)}


def test_rows_of_a_data_set_lie_side_by_side(spark):
    rows = spark.range(3_000).selectExpr("id AS row_id", "id % 30 AS dataset_id")
    laid = catalog._spread(rows).selectExpr("dataset_id", "spark_partition_id() AS part").toPandas()
    parts = laid["part"].nunique()
    assert parts > 1 and len(laid) == 3_000
    assert len(laid.drop_duplicates()) < 30 + parts

"""The monthly replay against pandas and NumPy, which rebuild the tables as they stood at each month's start."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from test_fits import newton_numpy
from test_holdout import gaussian_p, logistic_p

from dichot import catalog
from dichot.plans.backtest import monthly_backtest
from dichot.sources.tables import Tables


def newest(copies, arrival, before=None):
    """The newest copy of each row_id among those that arrived before a time."""
    if before is not None:
        copies = copies[copies[arrival] < before]
    return copies.sort_values(arrival, kind="stable").drop_duplicates("row_id", keep="last")


def replay(features, labels, datasets):
    """Train and test arrays of every data set and month."""
    width = dict(zip(datasets["dataset_id"], datasets["width"], strict=True))
    features = features.assign(ok=[
        f is not None and len(f) == width.get(d) and all(v is not None and np.isfinite(v) for v in f)
        for f, d in zip(features["features"], features["dataset_id"], strict=True)
    ])

    def labelled(before=None):
        rows, marks = newest(features, "loaded_at", before), newest(labels, "labeled_at", before)
        return rows[rows["ok"]].merge(marks[marks["label"].isin([0, 1])][["row_id", "label"]], on="row_id")

    now = labelled()
    now["month"] = now["event_time"].dt.to_period("M")
    for month, tests in now.dropna(subset="event_time").groupby("month"):
        start = month.to_timestamp()
        then = labelled(start)
        then = then[then["event_time"] < start]
        for key, test in tests.groupby("dataset_id"):
            train = then[then["dataset_id"] == key]
            if len(train) >= 2:
                yield (key, start.date()), *(
                    a for rows in (train, test) for a in (np.stack(rows["features"].to_numpy()).astype(float), rows["label"].to_numpy(dtype=int))
                )


def check(found, expected):
    found = {(r["dataset_id"], r["month"], r["model"]): tuple(r)[3:] for r in found.collect()}
    seen = 0
    for (key, month), x, t, test, labels in expected:
        for name, p in (("logistic", logistic_p(newton_numpy(x, t)[0], test)), ("gaussian", gaussian_p(x, t, test))):
            right = int(((p >= 0.5) == labels).sum())
            assert found[key, month, name] == (len(t), len(labels), right, pytest.approx(right / len(labels)))
            seen += 1
    assert seen == len(found) > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fits_see_only_what_was_known(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    t = Tables(spark, base)
    check(catalog.monthly_backtest(spark, base), replay(t.feature_rows.toPandas(), t.label_rows.toPandas(), t.datasets.toPandas()))


def test_late_changed_and_withdrawn_rows(spark):
    """Made-up deliveries around month starts, a third of them for one row."""
    def day(month, d=1, hour=0):
        return dt.datetime(2026, month, d, hour)

    rng = np.random.default_rng(3)
    rows = [(i, 1, rng.normal(size=2).tolist(), day(1 + i % 3, 5), day(1 + i % 3, 6)) for i in range(1, 25)]
    labels = [(i, int(rows[i - 1][2][0] > 0), day(1 + i % 3, 7)) for i in range(1, 25)]
    rows += [(1, 1, [5.0, float(k)], day(2, 5), day(3, 1 + k)) for k in range(12)]  # first of them at the month's very start
    rows += [(2, 1, None, day(3, 5), day(4, 2)), (3, 1, [9.0, 9.0], None, day(2, 3)), (30, 2, [1.0], day(1), day(1))]
    labels += [(4, 1 - labels[3][1], day(3, 9)), (5, None, day(4, 1)), (6, 2, day(3, 2)), (6, 1, day(3, 30)), (30, 1, day(1)), (99, 1, day(1))]
    features = spark.createDataFrame(
        rows, "row_id long, dataset_id long, features array<double>, event_time timestamp_ntz, loaded_at timestamp_ntz"
    )
    marks = spark.createDataFrame(labels, "row_id long, label int, labeled_at timestamp_ntz")
    tables = features, marks.selectExpr("row_id", "1L dataset_id", "label", "labeled_at"), spark.createDataFrame([(1, 2), (2, 1)], "dataset_id long, width int")
    check(monthly_backtest(*tables), replay(*(t.toPandas() for t in tables)))
    empty = monthly_backtest(tables[0].limit(0), *tables[1:])
    assert isinstance(empty.toPandas(), pd.DataFrame) and empty.count() == 0

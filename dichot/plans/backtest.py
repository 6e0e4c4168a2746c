"""Monthly retraining, replayed on what was known at the time.

Rows are delivered again, labels come late and change. A fit made at the start of a month saw only the copies and labels
that had arrived by then, so judging it needs the tables as they stood. Each copy of a row or label is in force from the
first month start after its arrival until a later copy replaces it. A row with its label thus has a span of months, and
the fits of all months share the passes over the rows, each taking those whose span has its month.
"""

from __future__ import annotations

import datetime
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dichot.operators import gaussian, logistic
from dichot.operators.cleaning import clean_feature_rows, current_labels, feature_reason, valid_label
from dichot.operators.kernels import SPAN, KernelModel, moment_sums, score_counts, triu_size, waves
from dichot.operators.models import GAUSSIAN, LOGISTIC
from dichot.session import laid_out, reliable_checkpoint


def month_number(time: str) -> F.Column:
    """Months since the year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def in_force(deliveries: DataFrame, arrival: str) -> DataFrame:
    """The newest copy of each row_id at every month start, as one row per copy with the months ``since`` to ``until``.

    ``until`` is the first month that has a newer copy. A copy that arrives at a month's very start counts from the
    next month. Copies that arrive in one month are merged before they are shuffled.
    """
    others = [F.col(c) for c in deliveries.columns if c != "row_id"]
    newest = deliveries.groupBy("row_id", (month_number(arrival) + 1).alias("since")).agg(
        F.max_by(F.struct(*others), F.col(arrival)).alias("_copy")
    )
    replaced = F.lead("since", 1, SPAN - 1).over(Window.partitionBy("row_id").orderBy("since"))
    return newest.select("row_id", "since", replaced.alias("until"), "_copy.*")


def known_rows(feature_rows: DataFrame, label_rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Every usable row with a valid label and ``span``, the month starts at which both were in force and the sample taken."""
    judged = feature_rows.join(datasets.select("dataset_id", F.col("width").cast("int").alias("width")), "dataset_id", "left").select(
        "row_id", "dataset_id", "event_time", "loaded_at", feature_reason().alias("reason"), "features"
    )
    rows = in_force(judged, "loaded_at").where("reason is null and event_time is not null")
    labels = in_force(label_rows.select("row_id", "label", "labeled_at"), "labeled_at").where(valid_label())
    both = rows.join(labels.withColumnsRenamed({"since": "_since", "until": "_until"}), "row_id")
    since, until = F.greatest("since", "_since", month_number("event_time") + 1), F.least("until", "_until")
    return both.where(since < until).select(
        "row_id", "dataset_id", "features", F.col("label").cast("int").alias("label"), (since.cast("long") * SPAN + until).alias("span")
    )


def _saved(rows: DataFrame) -> DataFrame:
    return reliable_checkpoint(laid_out(rows, "dataset_id"), cache=True)


def monthly_backtest(feature_rows: DataFrame, label_rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """How many of each month's rows both classifiers predict right when fitted on what was known at its start.

    Test rows carry their newest label, and their month is that of ``event_time``. Months with fewer than 2 train rows
    or without test rows are left out.
    """
    known = _saved(known_rows(feature_rows, label_rows, datasets))
    clean = clean_feature_rows(feature_rows, datasets, ["row_id", "dataset_id", "features", "event_time"]).where("event_time is not null")
    test = _saved(
        clean.withColumn("month", month_number("event_time")).drop("event_time").join(current_labels(label_rows).select("row_id", "label"), "row_id")
    )
    plan = gaussian.group_shapes(test, ["dataset_id", "month"])
    starts = [KernelModel(i, key[:1], at=key[1], weights=np.zeros(d + 1), extra={"d": d}) for i, (key, _, d) in enumerate(plan)]

    sums = moment_sums(known, starts, ["dataset_id"], "span", gram=False)
    n_train = {i: int(vec[0]) for i, vec in sums.items() if vec[0] >= 2}
    starts = [m for m in starts if m.idx in n_train]
    fits = [(LOGISTIC, s.model.idx, s.weights) for s in logistic.fit_newton(known, [replace(m) for m in starts], ["dataset_id"], rank_col="span")]
    centred = [replace(m, shift=sums[m.idx][2:2 + m.extra["d"]] / n_train[m.idx]) for m in starts]
    for some in waves(centred, lambda m: triu_size(m.extra["d"])):
        moments = moment_sums(known, some, ["dataset_id"], "span")
        for m in some:
            p = gaussian.params_from_moments(gaussian.moments_from_slots(moments[m.idx], m.extra["d"], m.shift))
            fits.append((GAUSSIAN, m.idx, np.append(p.v, p.c)))

    counts = score_counts(test, [KernelModel(j, plan[i][0], weights=w) for j, (_, i, w) in enumerate(fits)], ["dataset_id", "month"])
    out = []
    for j, (name, i, _) in enumerate(fits):
        (dataset, month), n_test, _ = plan[i]
        right = int(counts[j][0] + counts[j][2])
        out.append((dataset, datetime.date(month // 12, month % 12 + 1, 1), name, n_train[i], n_test, right, right / n_test))
    return known.sparkSession.createDataFrame(
        out, "dataset_id long, month date, model string, n_train long, n_test long, n_correct long, accuracy double"
    )

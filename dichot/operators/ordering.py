"""Dense 0-based positions within groups, without a whole-group window.

``row_number()`` over ``partitionBy(group)`` moves every row of a group into
one task; a data set holding a third of all rows would then sit in a single
task. Instead rows are cut into buckets that respect the order (a bucket's
rows all sort before the next bucket's), ranked within each bucket, and
shifted by the running count of the earlier buckets. Buckets hold at most a
few tens of thousands of rows whatever the group size, and the bucket count
table has one row per bucket, so it stays small next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dichot.session import reliable_checkpoint

LINES_PER_BUCKET = 1 << 16
ROWS_PER_HASH_BUCKET = 1 << 15
TWO_POW_63 = float(2**63)
TWO_POW_64 = float(2**64)


def rank_in_buckets(
    df: DataFrame,
    group_cols: list[str],
    bucket_cols: list[str],
    order_cols: list[Column],
    out: str = "pos",
    total: str | None = None,
) -> DataFrame:
    """Add ``out``, each row's 0-based rank within ``group_cols`` by ``order_cols``.

    ``bucket_cols`` must already be on ``df`` and be monotone in the order:
    sorting by (bucket_cols, order_cols) equals sorting by order_cols. When
    ``total`` is given, the group's row count is added under that name.
    """
    keys = group_cols + bucket_cols
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bucket_n"))
    before = Window.partitionBy(*group_cols).orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_bucket_off", F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)))
    if total is not None:
        offsets = offsets.withColumn(total, F.sum("_bucket_n").over(Window.partitionBy(*group_cols)))
    offsets = offsets.drop("_bucket_n")
    local = df.withColumn("_bucket_r", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)))
    return (
        local.join(offsets, keys)
        .withColumn(out, (F.col("_bucket_off") + F.col("_bucket_r") - 1).cast("long"))
        .drop("_bucket_off", "_bucket_r")
    )


def file_order_positions(df: DataFrame, group: str = "dataset_id", out: str = "pos", total: str | None = None) -> DataFrame:
    """Rank rows by (source_file, line_no) within each group."""
    bucketed = df.withColumn("_line_bucket", F.floor(F.col("line_no") / F.lit(LINES_PER_BUCKET)))
    ranked = rank_in_buckets(
        bucketed,
        [group],
        ["source_file", "_line_bucket"],
        [F.col("line_no").asc()],
        out=out,
        total=total,
    )
    return ranked.drop("_line_bucket")


def seeded_hash(*cols: str | Column) -> Column:
    """A 64-bit hash of the given values: the seeded shuffle order."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_order_positions(
    df: DataFrame,
    group_cols: list[str],
    hash_col: str,
    group_size: str,
    out: str = "pos",
) -> DataFrame:
    """Rank rows by (``hash_col``, row_id) within each group.

    ``group_size`` is a column holding the group's row count; it sets how many
    equal-width hash ranges the group is cut into.
    """
    n_buckets = F.greatest(F.lit(1), F.ceil(F.col(group_size) / F.lit(ROWS_PER_HASH_BUCKET)))
    unit = (F.col(hash_col).cast("double") + F.lit(TWO_POW_63)) / F.lit(TWO_POW_64)
    bucketed = df.withColumn("_hash_bucket", F.floor(unit * n_buckets))
    ranked = rank_in_buckets(
        bucketed, group_cols, ["_hash_bucket"], [F.col(hash_col).asc(), F.col("row_id").asc()], out=out
    )
    return ranked.drop("_hash_bucket")


def running_sums(counts: DataFrame, keys: list[str], order: str, names: list[str]) -> DataFrame:
    """Add ``<name>_below`` and ``<name>_total`` for each of ``names``: its sum over the rows of ``keys`` before this one
    by ``order``, and over all of them.

    No two rows may have equal keys and order. The rows are ordered over many partitions; each partition is summed by
    itself and shifted by the sums of the earlier ones, so no task holds a whole key.
    """
    ordered = reliable_checkpoint(counts.repartitionByRange(*keys, order).withColumn("_part", F.spark_partition_id()))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(*keys, "_part").agg(*(F.sum(c).alias(c) for c in names)).select(
        *keys, "_part",
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in names),
        *(F.sum(c).over(whole).alias(f"{c}_total") for c in names),
    )
    lower = Window.partitionBy(*keys, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = ordered.select("*", *(F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"_{c}_within") for c in names))
    sums = {f"{c}_below": F.col(f"_{c}_before") + F.col(f"_{c}_within") for c in names}
    return within.join(parts, [*keys, "_part"]).withColumns(sums).drop("_part", *(f"_{c}_{s}" for c in names for s in ("before", "within")))

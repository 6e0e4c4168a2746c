"""Joining data rows to small per-key tables without a hot task.

Rows join models and settings on ``dataset_id``, and one data set may hold a
third of all rows. A plain shuffle join would send that whole data set to one
task, so the row side is salted by a hash of its row key and the small side
is replicated once per salt value. When the small side turns out small at run
time, adaptive execution broadcasts it anyway; the salt then costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dichot.session import default_parallelism, reliable_checkpoint

SALTS = 16
#: Pairs that a task of :func:`all_pairs_join` makes, about.
PAIRS_PER_TASK = 10_000_000


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], salt_of: str = "row_id", salts: int = SALTS, how: str = "inner") -> DataFrame:
    """``big`` joined to ``small`` on ``keys``, spreading each key over ``salts`` tasks."""
    b = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salts)).cast("int"))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return b.join(s, keys + ["_salt"], how).drop("_salt")


def all_pairs_join(big: DataFrame, small: DataFrame, key: str, salt_of: str = "row_id") -> DataFrame:
    """``big`` joined to ``small`` on ``key`` where both have many rows of a key.

    The number of tasks follows the number of pairs, not the size of the input, so no task makes very many of them.
    """
    big = reliable_checkpoint(big)
    sizes = big.groupBy(key).agg(F.count(F.lit(1)).alias("_big")).join(small.groupBy(key).agg(F.count(F.lit(1)).alias("_small")), key)
    salts = reliable_checkpoint(sizes.select(key, F.ceil(F.col("_big") * F.col("_small") / PAIRS_PER_TASK).cast("int").alias("_salts")))
    tasks = max(salts.agg(F.sum("_salts")).first()[0] or 0, default_parallelism(big.sparkSession))
    b = big.join(F.broadcast(salts), key).withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.col("_salts")).cast("int")).drop("_salts")
    s = small.join(F.broadcast(salts), key).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
    return b.repartition(tasks, key, "_salt").join(s.repartition(tasks, key, "_salt"), [key, "_salt"]).drop("_salt")

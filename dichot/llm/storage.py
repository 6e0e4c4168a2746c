"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dichot.session import checkpoint_dir


def scratch_path(spark) -> str:
    """A new path under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back, which cuts its lineage: a lost executor's
    part is read again and not computed again."""
    path = scratch_path(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

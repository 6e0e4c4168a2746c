"""Session helpers: recommended settings and a reliable checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "dichot", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh folder of its own; on a cluster the setting must name
    a folder every executor can reach, so its absence is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running iterative fits"
            )
        configured = tempfile.mkdtemp(prefix="dichot-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``file`` or ``folder``, or None if nothing is there; other errors of the store are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not store.exists(place):
        return None
    return "folder" if store.getFileStatus(place).isDirectory() else "file"


def reliable_checkpoint(df: DataFrame, cache: bool = False) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Iterative fits scan their training rows many times; checkpointing once
    keeps every later job short and lets a lost executor's partitions be
    re-read from shared storage instead of recomputed from the raw tables.

    With ``cache``, the rows are also kept in executor memory.
    """
    checkpoint_dir(df.sparkSession)
    saved = df.checkpoint(eager=True)
    if cache:
        # Memory copy for fits that scan the rows many times; a lost block is
        # re-read from the checkpoint files, not recomputed from the sources.
        saved = saved.persist(StorageLevel.MEMORY_AND_DISK)
        saved.count()
    return saved


def laid_out(df: DataFrame, group: str, row: str = "row_id") -> DataFrame:
    """Spread ``df`` evenly over the cluster with the rows of a group side by side.

    A partition then holds few groups, so a pass that sums by group brings few sums out of it, and a pass over some of
    the groups reads few partitions. Large groups take many partitions.
    """
    return df.repartitionByRange(default_parallelism(df.sparkSession), group, row)


def default_parallelism(spark: SparkSession) -> int:
    """Partitions to spread a training table over before an iterative fit."""
    try:
        shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        shuffle = 0
    return max(shuffle, spark.sparkContext.defaultParallelism, 1)



def ensure_package_on_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per Spark context.

    Operators run NumPy kernels and pandas UDFs defined in this package, so
    the workers must import it even when it is not installed on the
    executors; ``addPyFile`` distributes a zip of the package with the job.
    """
    sc = spark.sparkContext
    if getattr(sc, "_dichot_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="dichot-pkg-"), "dichot.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    sc._dichot_shipped = True

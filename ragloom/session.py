"""Session helpers: building a session and finding shared scratch space.

Jobs that cut lineage (graph traversal, dense numbering) or write side
outputs (quarantine, sinks, stream checkpoints) need a folder every executor
can reach. That folder is the cluster's ``spark.checkpoint.dir``; it is only
invented here when the session has none, which is the case in local runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

# Largest number of rows a job may broadcast when it sizes a side itself.
# Spark's own join planning applies spark.sql.autoBroadcastJoinThreshold.
BROADCAST_ROW_LIMIT = 1_000_000


def build_session(app_name: str = "ragloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for these jobs (AQE on, UTC, no UI, checkpoints cleaned)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Checkpoints written by a job (crawl levels, numbering, embedded
        # stores) are removed by Spark once nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is set.

    On a cluster the folder comes from ``spark.checkpoint.dir``. A local
    session without one gets a fresh folder of its own under the system
    temporary directory; a cluster session must name one that all machines share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="ragloom-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def spread_scan(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy step (a model, many regular expressions) one input partition per core.

    ``df`` is a table as read (scan, filter, projection; no shuffle), so
    counting its partitions plans the scan and runs nothing. A small table
    stored as one large row group is read by one task, which would leave
    every other core idle while a model runs; such a scan is spread
    round-robin (Spark sorts before a round-robin exchange, so a retried
    task sees the same rows). The shuffle is only paid for when it at least
    doubles the tasks: a scan with half a partition per core or more, as
    any large table has, is returned untouched.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except PySparkNotImplementedError:
        # A Spark Connect session exposes no partitions; the scan is left as read.
        return df
    if 2 * parts > cores:
        return df
    return df.repartition(cores)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Clusters normally install the package on every node; this covers
    sessions where only the driver has it, by sending a zip of the package
    with ``addPyFile``. Spark runs one task per core, so matrix products in
    Python workers use one thread each; more would only wait for one another.
    """
    import zipfile

    sc = spark.sparkContext
    sc.environment.setdefault("OPENBLAS_NUM_THREADS", "1")
    sc.environment.setdefault("MKL_NUM_THREADS", "1")
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="ragloom-pyfiles-"), "ragloom.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)

"""Session helpers: the shared work folder and a local session for tests and scripts.

Jobs that stage tables, checkpoint loops or keep streaming state write below one
shared folder.  On a cluster that folder is the one named in
``spark.checkpoint.dir``; only a local session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_lock = threading.Lock()
# Folders made for local sessions that have no checkpoint setting, by application id.
_local_dirs: dict[str, str] = {}


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    if sc.applicationId in _local_dirs:
        return _local_dirs[sc.applicationId]
    current = sc.getCheckpointDir()
    if current:
        # The context adds a per-application folder below the configured one.
        return os.path.dirname(current.rstrip("/"))
    return None


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for staged tables, checkpoints and streaming state.

    Reads ``spark.checkpoint.dir`` (or the folder a checkpoint directory was set
    below).  A local session without one gets a new folder under the system
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.  The same folder is
    returned on every call, so restarted runs find their saved stages.
    """
    with _lock:
        configured = _configured_dir(spark)
        if configured is None:
            master = spark.sparkContext.master
            if not master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a shared folder before running staged jobs"
                )
            configured = tempfile.mkdtemp(prefix="civitas-work-")
            _local_dirs[spark.sparkContext.applicationId] = configured
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the work folder, unique to this call."""
    return os.path.join(work_dir(spark), *parts, f"run-{uuid.uuid4().hex[:12]}")


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "civitas") -> SparkSession:
    """A local session configured like the tests and the benchmark expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark

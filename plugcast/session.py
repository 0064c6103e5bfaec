"""Session settings and shared storage locations.

Calendar features are defined on UTC, so every job runs with the session time
zone set to UTC. Jobs that write tables, models or stream checkpoints put them
under the shared folder named by ``spark.checkpoint.dir``; on a cluster that is
a distributed file system path that survives the loss of any executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "plugcast", shared_folder: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, Arrow).

    ``shared_folder`` is where jobs keep checkpoints and outputs. Spark reads it
    only when the session starts.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shared_folder:
        builder = builder.config(CHECKPOINT_CONF, shared_folder)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Hours, weekdays and dates of readings are UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir``) or from the context's
    checkpoint directory. Only a local session without the setting gets a
    fresh folder of its own; on a cluster a machine-local folder would not
    survive, so the setting is required there.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder before "
                "running jobs that write tables, models or checkpoints")
        # A local session runs every task on this machine, so a fresh folder
        # of its own is shared by all of them.
        root = tempfile.mkdtemp(prefix="plugcast-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
        # Spark makes a folder of its own below the given one; without the setting,
        # later calls can only read that one back.
        if not spark.conf.get(CHECKPOINT_CONF, None):
            root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in whatever file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/plugcast/{job}/{uuid.uuid4().hex}"

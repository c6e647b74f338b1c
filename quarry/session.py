"""Session and working-folder helpers.

Jobs that write (layouts, snapshots, exported text) write under the shared
folder the cluster names in ``spark.checkpoint.dir``, each run in a fresh
subfolder of its own. Only in a local session without that setting, as on a
laptop or in tests, is a private temporary folder created and installed as the
checkpoint folder; on a cluster its absence is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "quarry", driver_memory: str = "8g"
) -> SparkSession:
    """A local session with adaptive execution, for development and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared working folder: the session's checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="quarry-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the working folder (not yet created)."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

"""Session helpers: building a session and finding shared scratch space.

Jobs that write intermediate or output tables put them under the folder named by
``spark.checkpoint.dir``: on a cluster that is shared storage every executor can
reach. Only when the setting is missing (a local run or a test) do we create a
private folder and set it.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "tagpulse",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution on."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Keep small shuffles parallel: partitioned writes (one folder per hour or run)
        # otherwise collapse into one task that creates every folder's file in turn.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256KB")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All keys and folders are derived in UTC (the data's stated zone)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only have the setting.
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a new private folder. On a cluster the setting is
    required: executors can't read each other's disks.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None) or _context_checkpoint_dir(spark)
    if not root:
        if spark.conf.get("spark.master", "").split("[")[0] != "local":
            raise ValueError(f"set {_CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tagpulse-ckpt-")
        try:
            spark.conf.set(_CHECKPOINT_CONF, root)
        except Exception:
            pass
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "tagpulse", f"{job}-{uuid.uuid4().hex[:12]}")


def table_name_for(prefix: str, folder: str) -> str:
    """A catalog table name tied to one job folder, so runs never collide."""
    return f"{prefix}_{re.sub(r'[^A-Za-z0-9_]', '_', os.path.basename(folder.rstrip('/')))}"

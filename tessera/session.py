"""Session settings and shared storage locations.

All jobs work in UTC: the raw tables hold UTC instants and every derived date
or hour is a UTC calendar value, so jobs pin the session zone.

Intermediate results and tables written by jobs live under the shared folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must point at
shared storage; only a local session without the setting gets a temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (dates and hours are UTC values)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset and
    the session runs in local mode is a private temporary folder created and
    registered; a cluster session without the setting is an error.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{checkpoint_root(spark)}/work/{label}-{uuid.uuid4().hex[:12]}"


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    """A timezone-aware UTC instant."""
    return datetime(year, month, day, hour, minute, tzinfo=timezone.utc)


# The data's "now": the instant the scheduled daily jobs run as.
DATA_NOW = utc(2026, 7, 1, 6)
# The earlier run used by the two-run incremental scenarios.
FIRST_RUN = utc(2026, 6, 28, 6)

"""Service-wide defaults and the shared working folder.

The service zone and the baseline cutoff are properties of the data set (one city's
fleet in January 2013); every function takes them as arguments and only falls back to
these values.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

SERVICE_ZONE = "Europe/Dublin"
BASELINE_CUTOFF = dt.date(2013, 1, 16)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the session setting ``spark.checkpoint.dir``, or else the folder given to
    ``setCheckpointDir``. Without either, a local session, which has one machine only,
    works below its warehouse folder; on a cluster that is an error, because a folder of
    one machine would lose what other machines need.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_avlkit_work"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_subdir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"

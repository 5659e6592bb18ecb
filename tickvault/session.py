"""Session settings every job relies on.

Calendar days are UTC days and casts must fail loudly on bad text, so each
entry point pins the session time zone to UTC and turns ANSI mode on.  Jobs
that need durable scratch space (stream checkpoints, staged writes) take it
from ``spark.checkpoint.dir``, the shared folder the cluster names.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin UTC and ANSI casts for the current session and return it.

    An object that repeats a key is valid JSON; its last value counts.  Tables with a
    folder for each day are listed by a few tasks for each core, not by one for each day.
    """
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism)
    )
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staged writes.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Where that
    is unset, a folder beside the session's warehouse is used and set as the
    checkpoint folder: like the tables there, every executor can reach it.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")

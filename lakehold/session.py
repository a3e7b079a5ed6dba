"""Where the warehouse lives, taken from the Spark session.

Tables are written under a shared folder every executor can reach. The
location is ``spark.lakehold.warehouse`` when set, else a ``lakehold``
folder inside the session's checkpoint directory (``spark.checkpoint.dir``),
which a cluster points at shared storage. Only a local session with neither
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.lakehold.warehouse"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder)")
        configured = tempfile.mkdtemp(prefix="lakehold-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession, source: str | None = None) -> str:
    """Root folder of the warehouse; one sub-folder per source folder when given.

    Keeping warehouses of different source folders apart lets the same
    session load several deliveries without mixing their tables.
    """
    base = _conf(spark, WAREHOUSE_CONF)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/lakehold"
    base = base.rstrip("/")
    if source is None:
        return base
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/wh-{tag}"

"""Spark session defaults and the shared folders jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every pricelab job relies on: UTC calendar arithmetic, adaptive
# query execution (coalescing and skew splitting at run time) and Arrow for
# the few grouped pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pricelab",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with pricelab's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Uses the folder the session already names (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Only a local session without one gets
    a fresh folder of its own; a cluster session must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricelab-ckpt-"))
    return sc.getCheckpointDir()


def tables_dir(spark: SparkSession) -> str:
    """Root folder for the tables jobs write.

    ``pricelab.tables.dir`` wins when set; otherwise tables go under the
    shared checkpoint folder, which every executor can reach.
    """
    root = spark.conf.get("pricelab.tables.dir", None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tables"

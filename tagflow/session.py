"""Spark session settings the library relies on, and the shared work folder.

All sample times are UTC, so every entry point pins the session time zone to
UTC before it parses or prints a timestamp. Adaptive query execution stays on:
it coalesces small shuffle partitions, turns joins against small dimension
tables into broadcast joins only once their real size is known, and splits
skewed join partitions (one recording may hold a large share of all samples).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tagflow") -> SparkSession:
    """A session for local runs and tests; a cluster passes its own session instead."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; raw times carry no zone and are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage tables write below it. Only a local session
    that names none (a local run or a test) gets a fresh folder; on a cluster
    a folder on one machine would not be shared, so the setting is required.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        found = tempfile.mkdtemp(prefix="tagflow-ckpt-")
        spark.sparkContext.setCheckpointDir(found)
    return found


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/tagflow-runs/{name}-{uuid.uuid4().hex[:12]}"

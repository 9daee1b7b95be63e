"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from towerlens import __version__

OUTPUT_DIR_KEY = "spark.towerlens.output.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "towerlens", driver_memory: str = "4g"
) -> SparkSession:
    """A session with the settings every job assumes (UTC, AQE, Arrow, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Takes effect where this call starts the JVM; its default of 1 GB is too small for a long session.
        .config("spark.driver.memory", driver_memory)
        # Finished plans are kept in memory even without the web page.
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    Taken from ``spark.towerlens.output.dir``, else a folder under the
    cluster's ``spark.checkpoint.dir``, else, in local mode only, under the SQL warehouse.
    """
    explicit = _conf(spark, OUTPUT_DIR_KEY)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/towerlens-output"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"no folder that all executors share: set {OUTPUT_DIR_KEY} or spark.checkpoint.dir")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/towerlens-output"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one under the output root only if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or output_root(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for one job over one input location.

    Keyed by the job, the absolute input path and the library version, so a
    rerun over the same input reuses its state and a different input never does.
    """
    key = hashlib.sha1(f"{os.path.abspath(source)}|{__version__}".encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{key}"

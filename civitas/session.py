"""Session helpers and the shared work area that jobs write their tables into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "civitas.work.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "civitas") -> SparkSession:
    """A local session with the settings the jobs are designed around (AQE, skew joins, unused checkpoints deleted, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``. Only a local
    session without one gets a fresh private folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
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
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="civitas-checkpoint-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write.

    ``civitas.work.dir`` wins when set; otherwise a ``civitas`` folder beside the sessions' own checkpoint
    folders, which is the same in every session with that ``spark.checkpoint.dir``.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/civitas"


def table_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_dir(spark), *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate results of one run (iteration rounds, lineage cuts)."""
    return table_path(spark, "_scratch", f"{name}-{uuid.uuid4().hex[:12]}")

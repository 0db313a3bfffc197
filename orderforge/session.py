"""Session settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and splits
# skewed partitions at runtime; ANSI mode makes bad casts fail loudly, which
# is why every conversion here uses try_* functions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session was started with, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


WORK_DIR_CONF = "spark.orderforge.workDir"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write: ``spark.orderforge.workDir`` if set,
    else a folder beside the session's checkpoints."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError(
            f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder for job output"
        )
    return ckpt.rstrip("/") + "/orderforge"

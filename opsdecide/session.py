"""Spark session construction and shared-storage helpers."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "opsdecide", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    The operators only rely on a UTC session time zone (timestamps in the data
    are zone-less) and on adaptive execution being on; everything else is a
    tuning knob for the cluster at hand.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in shared storage where a job always leaves what it makes of the tables in ``data_dir``."""
    return os.path.join(_storage(spark), f"{job}-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory."""
    return os.path.join(_storage(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def _storage(spark: SparkSession) -> str:
    """The cluster's shared checkpoint directory.

    Jobs that must cut lineage or keep state write below
    ``spark.checkpoint.dir``, which a cluster points at shared storage.  The
    setting is read from the session.  A local-mode session without it gets
    a folder of its own (its disk is the only storage there); on a cluster a
    missing setting is a misconfiguration and raises.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        base = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="opsdecide-"))
    return base


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint directory, setting ``default`` only if unset."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set("spark.checkpoint.dir", default)
    spark.sparkContext.setCheckpointDir(default)
    return default


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint directory and read it back.

    Jobs that reuse an expensive intermediate in several branches use this
    to compute it once and to cut its lineage: a lost executor then costs a
    re-read of the written files, not a recomputation from the raw extracts.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

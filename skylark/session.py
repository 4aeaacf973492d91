"""Spark session settings and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Times are UTC throughout; adaptive execution
# re-plans joins and coalesces shuffle partitions from runtime sizes and splits
# skewed join partitions (one station can send a large share of all frames).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "skylark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session that names none gets a private folder, so
    ``DataFrame.checkpoint`` and the jobs below work. On a cluster the folder
    must be set: executors and driver share no local one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="skylark-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/skylark/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Cut the lineage of a small, reused intermediate result: a reliable
    checkpoint into the shared folder, so later branches read it instead of
    re-running (for example) document parsing, and a lost executor does not
    force a recomputation from the source tables."""
    shared_dir(df.sparkSession)
    # Without a persisted copy the checkpoint job would compute the lineage a
    # second time after the counting job.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()

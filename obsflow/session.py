"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime settings every job sets on the session it is given.
JOB_CONF = {
    # Month labels and report times are UTC wall-clock values.
    "spark.sql.session.timeZone": "UTC",
    # A load replaces only the (month, batch) partitions it writes.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Parquet min/max statistics on ts work only with an INT64 encoding.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need; returns the same session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app: str = "obsflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or get a session with the job settings applied.

    ``checkpoint_dir`` is the shared folder for checkpoints and work tables; see ``shared_root``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and it
    must be set when the session starts. A session within one process that has
    no checkpoint folder gets a fresh one, which later calls see too.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir, or build_session's checkpoint_dir, to storage that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="obsflow-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def workspace(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/obsflow/{purpose}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, purpose: str) -> str:
    """Create a fresh database located in the shared root; returns its name."""
    name = f"obsflow_{purpose}_{uuid.uuid4().hex[:10]}"
    location = workspace(spark, purpose)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name

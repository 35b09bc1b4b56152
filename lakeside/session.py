"""Session helpers: a shared scratch folder, fresh databases and a local session builder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "lakeside", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew handling, no web UI.

    Master and shuffle partitions are set only if given; otherwise what the job was submitted with
    holds.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return spark.conf.get("spark.master", "").startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a local session
    without one gets a fresh temporary folder; a cluster session must name a shared one.
    """
    current = None
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            try:
                spark.sparkContext.setCheckpointDir(current)
            except Exception:
                pass
    if not current:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        try:
            context = spark.sparkContext
        except Exception as exc:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this session") from exc
        current = tempfile.mkdtemp(prefix="lakeside-")
        context.setCheckpointDir(current)
    return current.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the scratch root that no earlier call has used; Spark creates it on write."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, prefix: str) -> str:
    """Create a database with a fresh name, stored under the scratch root."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    location = new_folder(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name

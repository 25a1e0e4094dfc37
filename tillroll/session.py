"""Session construction and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Spark removes the files of a reliable checkpoint once nothing refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tillroll", master: str | None = None,
                  conf: dict[str, str] | None = None, log_level: str = "WARN") -> SparkSession:
    """Start (or join) a session with the library defaults, then quieten its log."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


def sized_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partition settings for jobs reading about ``input_bytes`` of compressed input.

    Scans read ``partition_bytes`` per task, and shuffles start with enough
    partitions for that size per reducer; adaptive execution then merges
    small ones, so over-estimating is cheap while under-estimating spills.
    For 100 TB of input this gives about 400,000 initial shuffle partitions.
    """
    partitions = max(8, -(-int(input_bytes) // int(partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs may use for intermediate and default output data.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder, so a cluster
    job never writes to a machine-local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-work-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tillroll jobs")


def dataset_tag(path: str) -> str:
    """Short, stable folder name for an input folder: its base name plus a hash of the full path."""
    norm = os.path.normpath(path)
    digest = hashlib.sha1(norm.encode()).hexdigest()[:8]
    return f"{os.path.basename(norm)}-{digest}"


def job_output(spark: SparkSession, sf_dir: str, job: str, *parts: str) -> str:
    """Default output folder of ``job`` run over the tables in ``sf_dir``."""
    return "/".join([work_dir(spark), "tillroll", dataset_tag(sf_dir), job, *parts])

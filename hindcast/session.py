"""Session settings and the shared folder for lineage cuts and job outputs."""

from __future__ import annotations

import gc
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Python tells the JVM about once a second which objects it has dropped.
GATEWAY_S = 1.5

# Settings the jobs rely on: UTC session time, adaptive execution with skew
# handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Settings sized for an input of ``input_bytes`` on ``cores`` cores.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input and at least three per core; adaptive execution then coalesces
    small ones and splits skewed ones, so the number is an upper bound
    rather than a guess that must be exact. Scan splits stay at 128 MiB so
    every core has work on large inputs.
    """
    partitions = max(3 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def build_session(master: str | None = None, app_name: str = "hindcast", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the engine's settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When the session names none (a local run), a fresh folder is made and
    registered as the checkpoint folder, so that later calls agree.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = sc.getCheckpointDir()
    if not d:
        d = tempfile.mkdtemp(prefix="hindcast-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "hindcast", f"{name}-{uuid.uuid4().hex[:12]}")


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    It does so once the driver's memory has been cleared of their plans, which may
    otherwise happen long after a job with many steps has filled the disks.
    """
    gc.collect()
    time.sleep(GATEWAY_S)
    spark.sparkContext._jvm.System.gc()

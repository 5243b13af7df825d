"""Session helpers: where shared intermediate data lives, and the settings the
jobs are tuned for."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time; skew-join splitting protects
# joins on a hot account. Sessions created by tests or benchmarks apply these.
# Input splits and shuffle partitions of about 256 MB keep tasks few enough
# on very large tables while each still fits comfortably in executor memory;
# set spark.sql.shuffle.partitions to roughly the shuffled bytes / 256 MB and
# let adaptive execution coalesce what turns out smaller.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and written intermediate tables go there so that every
    executor can read them after another one is lost. When the setting is
    unset on a local session (as in tests), a fresh folder is created and
    registered; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="txrisk-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/txrisk-runs/{name}-{uuid.uuid4().hex[:12]}"

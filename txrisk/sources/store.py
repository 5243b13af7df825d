"""Writing and reading back stored tables with explicit write modes.

Tables are Parquet folders. ``overwrite`` replaces a table as a whole, so a
rerun after a failure leaves no partial result behind; ``ignore`` keeps an
existing table untouched; partitioned tables can replace only the partitions
a run writes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("txrisk")


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    dynamic_partitions: bool = False,
) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    if mode not in ("overwrite", "ignore", "append", "error", "errorifexists"):
        raise ValueError(f"unsupported write mode {mode!r}")
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
        if dynamic_partitions:
            w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
    return path


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a complete table is stored at ``path``. A write that stopped
    halfway leaves files but not the marker that Spark writes last."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)

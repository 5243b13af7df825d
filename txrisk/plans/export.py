"""Exports: the transactions as a time-ordered CSV folder, and the scored
transactions as a dataset partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from txrisk.sources import csv_io, store


def export_csv(txns: DataFrame, path: str) -> DataFrame:
    """Write the CSV export (replacing any previous one) and read it back
    with the declared schema."""
    csv_io.write_csv(txns, path, mode="overwrite")
    return csv_io.read_csv(txns.sparkSession, path)


def export_by_date(scored: DataFrame, path: str, max_records_per_file: int = 5_000_000, replace_all: bool = False, gathered: bool = False) -> DataFrame:
    """Write scored rows partitioned by ``event_date``; a rerun replaces only
    the dates it writes, or with ``replace_all`` the whole dataset.

    Rows are range-partitioned by date and then id before the write, so each
    task holds a contiguous stretch of dates and writes few, large files; a
    busy day is split across several tasks because the range boundaries can
    fall inside a date. With ``gathered`` the rows of a date are in few tasks
    already and are written from there."""
    spark: SparkSession = scored.sparkSession
    dated = scored.withColumn("event_date", F.to_date("timestamp"))
    if not gathered:
        dated = dated.repartitionByRange("event_date", "transaction_id").sortWithinPartitions("event_date")
    (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("event_date")
        .parquet(path)
    )
    schema = StructType(list(scored.schema.fields) + [StructField("event_date", DateType())])
    return store.read_back(spark, path, schema)

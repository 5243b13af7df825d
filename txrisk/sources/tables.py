"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schema import FEED_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded transactions, in the declared eight-column schema."""
    return _conform(read_table(spark, data_dir, "account_txns"), TRANSACTION_SCHEMA)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered feed records as text, in the declared feed schema."""
    return _conform(read_table(spark, data_dir, "txn_feed"), FEED_SCHEMA)


def bank_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_accounts")


def merchant_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchant_registry")


__all__ = [
    "TRANSACTION_COLUMNS",
    "bank_accounts",
    "feed",
    "merchant_registry",
    "read_table",
    "table_path",
    "transactions",
]

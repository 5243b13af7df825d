"""Delivered feed records: typing, validation and quarantine.

Records arrive as text. Typing trims every field, turns blanks into nulls
and parses each field with an explicit set of accepted forms; validation
names the first failing check so invalid records can be quarantined with
their reason instead of silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.parsing import blank_to_null, parse_amount, parse_label, parse_timestamp
from txrisk.schema import FEED_SCHEMA, FEED_TEXT_COLUMNS, TRANSACTION_COLUMNS

# Transaction types a valid record may carry, after upper-casing.
VALID_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT")


def read_feed_folder(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Read delivered files with the declared feed schema (never inferred):
    the delivery offset and time, the source file and the eight text fields,
    as Parquet or as CSV with a header and microsecond delivery times."""
    if fmt == "parquet":
        return spark.read.schema(FEED_SCHEMA).parquet(folder)
    if fmt != "csv":
        raise ValueError("fmt must be 'parquet' or 'csv'")
    return (
        spark.read.schema(FEED_SCHEMA)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(folder)
    )


def type_records(feed: DataFrame, keep_delivery: bool = False) -> DataFrame:
    """One typed row per record, nothing deduplicated.

    Text is trimmed and blanks become nulls; the id is lower-cased; time,
    amount and label are parsed; other fields keep their case.
    """
    delivery = ["feed_offset", *(["received_at", "source_file"] if keep_delivery else [])]
    # trimmed in a step of its own, since parsing looks at a field several times
    trimmed = feed.select(*delivery, *[blank_to_null(F.col(c)).alias(c) for c in FEED_TEXT_COLUMNS])
    return trimmed.select(
        *delivery,
        F.lower("transaction_id").alias("transaction_id"),
        parse_timestamp(F.col("timestamp")).alias("timestamp"),
        "account_number",
        "transaction_type",
        parse_amount(F.col("amount")).alias("amount"),
        "merchant_code",
        "recipient_account",
        parse_label(F.col("is_flagged")).alias("is_flagged"),
    )


def validate(feed: DataFrame) -> DataFrame:
    """Typed records with the type upper-cased, ``reject_reason`` (the first
    failing check, null when all pass) and ``is_valid``."""
    typed = type_records(feed, keep_delivery=True).withColumn("transaction_type", F.upper("transaction_type"))
    reason = (
        F.when(F.col("transaction_id").isNull(), F.lit("missing_id"))
        .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col("account_number").isNull(), F.lit("missing_account"))
        .when(
            F.col("transaction_type").isNull() | ~F.col("transaction_type").isin(*VALID_TYPES),
            F.lit("bad_type"),
        )
        .when(F.col("amount").isNull(), F.lit("bad_amount"))
    )
    return typed.withColumn("reject_reason", reason).select(
        "feed_offset",
        "received_at",
        "source_file",
        *TRANSACTION_COLUMNS,
        F.col("reject_reason").isNull().alias("is_valid"),
        "reject_reason",
    )


def valid_records(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("is_valid"))


def rejected_records(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("is_valid"))


def reject_counts(checked: DataFrame) -> DataFrame:
    return rejected_records(checked).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("count"))


def latest_per_id(valid: DataFrame) -> DataFrame:
    """The winning record per transaction id: latest ``received_at``, ties to
    the highest ``feed_offset``. An aggregate with map-side combining, so a
    much-redelivered id never gathers in one task."""
    order = F.struct("received_at", "feed_offset")
    payload = F.struct(*TRANSACTION_COLUMNS)
    return (
        valid.groupBy("transaction_id")
        .agg(F.max_by(payload, order).alias("_w"))
        .select(*[F.col(f"_w.{c}").alias(c) for c in TRANSACTION_COLUMNS])
    )


def first_per_id(valid: DataFrame) -> DataFrame:
    """The first delivery per transaction id (lowest ``feed_offset``)."""
    cols = ["feed_offset", "received_at", *TRANSACTION_COLUMNS]
    rest = [c for c in cols if c != "transaction_id"]
    firsts = valid.groupBy("transaction_id").agg(F.min(F.struct(*rest)).alias("_w"))
    return firsts.select(*["transaction_id" if c == "transaction_id" else F.col(f"_w.{c}").alias(c) for c in cols])

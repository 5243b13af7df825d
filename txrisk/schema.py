"""Declared schemas of the input and derived tables."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRANSACTION_COLUMNS = (
    "transaction_id",
    "timestamp",
    "account_number",
    "transaction_type",
    "amount",
    "merchant_code",
    "recipient_account",
    "is_flagged",
)

TRANSACTION_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("account_number", StringType()),
        StructField("transaction_type", StringType()),
        StructField("amount", DoubleType()),
        StructField("merchant_code", StringType()),
        StructField("recipient_account", StringType()),
        StructField("is_flagged", BooleanType()),
    ]
)

FEED_TEXT_COLUMNS = (
    "transaction_id",
    "timestamp",
    "account_number",
    "transaction_type",
    "amount",
    "merchant_code",
    "recipient_account",
    "is_flagged",
)

# Delivered records: three delivery columns, then every field as text.
FEED_SCHEMA = StructType(
    [
        StructField("feed_offset", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("source_file", StringType()),
    ]
    + [StructField(c, StringType()) for c in FEED_TEXT_COLUMNS]
)

ASSESSMENT_COLUMNS = (
    "transaction_id",
    "timestamp",
    "account_number",
    "transaction_type",
    "amount",
    "merchant_code",
    "recipient_account",
    "large_amount_flag",
    "odd_hours_flag",
    "suspicious_merchant_flag",
    "known_fraud",
    "rapid_tx_flag",
    "risk_score",
    "risk_level",
)

ENRICHED_COLUMNS = (
    "transaction_id",
    "timestamp",
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "account_number",
    "transaction_type",
    "amount",
    "merchant_code",
    "recipient_account",
    "known_fraud",
)

VELOCITY_COLUMNS = ("transaction_id", "account_number", "timestamp", "tx_count_1h")

ALERT_COLUMNS = (
    "transaction_id",
    "timestamp",
    "account_number",
    "transaction_type",
    "amount",
    "risk_score",
    "large_amount_flag",
    "odd_hours_flag",
    "suspicious_merchant_flag",
    "rapid_tx_flag",
    "known_fraud",
)

"""Enrichment: calendar parts, cleaned counterparties, label renamed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.calendar import calendar_parts
from txrisk.functions.cleaning import clean_merchant, clean_recipient


def label_column(df: DataFrame, label: str = "is_flagged"):
    """The known-fraud label, or a null boolean when the table has none, so
    scoring works on unlabelled data."""
    if label in df.columns:
        return F.col(label).cast("boolean")
    return F.lit(None).cast("boolean")


def with_calendar(df: DataFrame) -> DataFrame:
    return df.select("transaction_id", "timestamp", *calendar_parts("timestamp"))


def clean_counterparties(df: DataFrame) -> DataFrame:
    return df.select(
        "transaction_id",
        "transaction_type",
        clean_merchant().alias("merchant_code"),
        clean_recipient().alias("recipient_account"),
    )


def enrich(df: DataFrame) -> DataFrame:
    """One row per input row: calendar parts, cleaned merchant and recipient,
    and ``is_flagged`` renamed ``known_fraud``; every row kept."""
    return df.select(
        "transaction_id",
        "timestamp",
        *calendar_parts("timestamp"),
        "account_number",
        "transaction_type",
        "amount",
        clean_merchant().alias("merchant_code"),
        clean_recipient().alias("recipient_account"),
        label_column(df).alias("known_fraud"),
    )

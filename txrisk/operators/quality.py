"""Data quality: standardisation, duplicate removal, profiling and checks
against the registries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.cleaning import standardize_code
from txrisk.operators.joins import lookup_join
from txrisk.schema import TRANSACTION_COLUMNS
from txrisk.sources.staging import stage

CODE_COLUMNS = ("account_number", "transaction_type", "merchant_code", "recipient_account")


def standardize_codes(df: DataFrame) -> DataFrame:
    """Trim and upper-case account, type, merchant and recipient; empty
    becomes null. Idempotent."""
    return df.select(
        *[standardize_code(F.col(c)).alias(c) if c in CODE_COLUMNS else F.col(c) for c in df.columns]
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column (nulls equal).
    Rows sharing an id but differing anywhere are all kept. Idempotent.
    The aggregate combines map-side, so repeats collapse before the shuffle."""
    return df.dropDuplicates()


def known_fraud(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_flagged") == F.lit(True))


def self_transfers(df: DataFrame) -> DataFrame:
    return df.where(
        (F.col("transaction_type") == "TRANSFER")
        & F.col("recipient_account").isNotNull()
        & (F.col("recipient_account") == F.col("account_number"))
    )


def data_quality_summary(df: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column, one
    output row per column in table order. One aggregation computes all
    columns; the distinct counts run as a two-level aggregate."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_dist{i}"))
    one = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("pos"),
                    F.lit(c).alias("column_name"),
                    F.col(f"_null{i}").alias("null_count"),
                    F.col(f"_dist{i}").alias("distinct_count"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return (
        one.select("_rows", rows.alias("r"))
        .select(
            F.col("r.column_name").alias("column_name"),
            F.col("_rows").cast("bigint").alias("row_count"),
            F.col("r.null_count").cast("bigint").alias("null_count"),
            F.col("r.distinct_count").cast("bigint").alias("distinct_count"),
            F.col("r.pos").alias("_pos"),
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def duplicate_id_report(df: DataFrame) -> DataFrame:
    """Ids occurring in more than one row, with the number of distinct
    versions among them.

    Only the id column is shuffled to find the repeated ids (with map-side
    counting); the full rows of those few ids are then picked out by a
    semi-join and collapsed into versions, so the wide rows of the vast
    majority of unique ids never cross the network."""
    repeated = stage(
        df.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("transaction_id")
    )
    rows = lookup_join(df.select(*TRANSACTION_COLUMNS), repeated, "transaction_id", "left_semi")
    versions = rows.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy("transaction_id").agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("version_count"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def unknown_merchants(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Payment merchant codes, as written, that the registry does not know.
    Payments are aggregated per code before the anti-join."""
    fraud = F.coalesce(F.col("is_flagged") == F.lit(True), F.lit(False))
    per_code = (
        df.where((F.col("transaction_type") == "PAYMENT") & F.col("merchant_code").isNotNull())
        .groupBy("merchant_code")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.sum("amount").alias("total_amount"),
            F.count_if(fraud).alias("known_fraud_count"),
        )
    )
    known = registry.select("merchant_code")
    return lookup_join(per_code, known, "merchant_code", "left_anti").select(
        "merchant_code", "payment_count", "total_amount", "known_fraud_count"
    )


def unknown_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sender and transfer-recipient values matching no registered account.
    Values are counted per role first, so the anti-join sees each distinct
    value once."""
    senders = df.select(F.lit("sender").alias("role"), F.col("account_number").alias("account_value"))
    recipients = df.where(F.col("transaction_type") == "TRANSFER").select(
        F.lit("recipient").alias("role"), F.col("recipient_account").alias("account_value")
    )
    per_value = (
        senders.unionByName(recipients)
        .where(F.col("account_value").isNotNull())
        .groupBy("role", "account_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    registered = accounts.select(F.col("account_number").alias("account_value"))
    return lookup_join(per_value, registered, "account_value", "left_anti").select("role", "account_value", "row_count")


def inactive_account_activity(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions on registered accounts that were not yet open, or are
    closed or frozen; the first matching reason is given.

    Only registry rows that can give a reason take part: closed or frozen
    accounts, and accounts opened after the earliest transaction date (one
    scalar aggregate). That usually shrinks the registry enough to broadcast."""
    first_day = df.agg(F.min(F.to_date("timestamp"))).first()[0]
    can_flag = F.col("status").isin("CLOSED", "FROZEN")
    if first_day is not None:
        can_flag = can_flag | (F.col("opened_on") > F.lit(first_day))
    reg = accounts.where(can_flag).select("account_number", "status", "opened_on")
    joined = lookup_join(
        df.select("transaction_id", "timestamp", "account_number", "transaction_type", "amount"),
        reg,
        "account_number",
        "inner",
    )
    reason = (
        F.when(F.to_date("timestamp") < F.col("opened_on"), F.lit("before_opening"))
        .when(F.col("status") == "CLOSED", F.lit("closed"))
        .when(F.col("status") == "FROZEN", F.lit("frozen"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "transaction_id", "timestamp", "account_number", "transaction_type", "amount", "status", "opened_on", "reason"
    )

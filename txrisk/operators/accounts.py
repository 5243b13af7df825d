"""Per-account, per-recipient and per-merchant aggregates.

All aggregate with partial (map-side) combining, so an account holding a
large share of all rows is reduced inside each task before the shuffle.
Registry lookups happen after the aggregation, on one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.evaluation import is_true, level_count_columns, ratio
from txrisk.operators.joins import lookup_join


def account_totals(txns: DataFrame) -> DataFrame:
    return txns.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.count_if(is_true(F.col("is_flagged"))).alias("known_fraud_count"),
    )


def account_daily_totals(txns: DataFrame) -> DataFrame:
    return (
        txns.where(F.col("account_number").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("account_number", F.to_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
            F.count_if(is_true(F.col("is_flagged"))).alias("known_fraud_count"),
        )
    )


def account_risk_profile(scored: DataFrame) -> DataFrame:
    c = level_count_columns()
    return scored.groupBy("account_number").agg(
        *[c[n].alias(n) for n in ("transaction_count", "high_count", "medium_count", "low_count")],
        F.max("risk_score").alias("max_risk_score"),
        F.sum("risk_score").cast("bigint").alias("total_risk_score"),
        *[c[n].alias(n) for n in ("known_fraud_count", "true_positive_count")],
    )


def top_risky_accounts(profile: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with the most HIGH rows; ties by total score, then
    account. The sort is a distributed top-k; only k rows are ranked."""
    order = [F.desc("high_count"), F.desc("total_risk_score"), F.asc_nulls_last("account_number")]
    top = profile.where(F.col("high_count") >= 1).orderBy(*order).limit(k)
    ranked = top.withColumn("account_rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    return ranked.select(
        F.col("account_rank").cast("int"),
        "account_number",
        "high_count",
        "total_risk_score",
        "transaction_count",
        "known_fraud_count",
    )


def recipient_inflows(txns: DataFrame) -> DataFrame:
    """Per receiving account: transfers, amount, distinct senders and self
    transfers. The distinct count runs as a two-level aggregate."""
    given = F.coalesce(F.col("recipient_account"), F.lit("UNKNOWN")) != F.lit("UNKNOWN")
    transfers = txns.where((F.col("transaction_type") == "TRANSFER") & given)
    return transfers.groupBy("recipient_account").agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("account_number").alias("distinct_senders"),
        F.count_if(F.col("account_number") == F.col("recipient_account")).alias("self_transfer_count"),
    )


def rapid_accounts(counted: DataFrame) -> DataFrame:
    """Accounts with at least one row that fired the rapid rule. ``counted``
    carries ``tx_count_1h`` and ``rapid_tx_flag``."""
    flagged_ts = F.when(F.col("rapid_tx_flag"), F.col("timestamp"))
    return (
        counted.groupBy("account_number")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_if(F.col("rapid_tx_flag")).alias("rapid_tx_count"),
            F.max("tx_count_1h").alias("max_tx_count_1h"),
            F.min(flagged_ts).alias("first_rapid_at"),
        )
        .where(F.col("rapid_tx_count") > 0)
    )


def account_type_risk_summary(scored: DataFrame, accounts: DataFrame) -> DataFrame:
    """Levels, fraud and detection per registered account type and status.
    Rows are first reduced to one per account, then looked up."""
    per_account = scored.groupBy("account_number").agg(*[c.alias(n) for n, c in level_count_columns().items()])
    reg = accounts.select("account_number", "account_type", "status")
    joined = lookup_join(per_account, reg, "account_number", "left")
    summed = joined.groupBy("account_type", "status").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in (
            "transaction_count", "high_count", "medium_count", "known_fraud_count", "true_positive_count"
        )]
    )
    return summed.withColumn("fraud_rate", ratio(F.col("known_fraud_count"), F.col("transaction_count")))


def merchant_risk_summary(scored: DataFrame, registry: DataFrame) -> DataFrame:
    """Per cleaned merchant code on payments: volume, alerts and fraud, with
    the registry's category and name."""
    payments = scored.where(F.col("transaction_type") == "PAYMENT")
    per_code = payments.groupBy("merchant_code").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_count"),
        F.count_if(is_true(F.col("known_fraud"))).alias("known_fraud_count"),
    )
    reg = registry.select("merchant_code", "category", "merchant_name")
    joined = lookup_join(per_code, reg, "merchant_code", "left")
    return joined.select(
        "merchant_code",
        "category",
        "merchant_name",
        "payment_count",
        "total_amount",
        "high_count",
        "known_fraud_count",
        F.coalesce(F.col("merchant_code").startswith("SUSPICIOUS"), F.lit(False)).alias("suspicious"),
    )


def category_fraud_rates(scored: DataFrame, registry: DataFrame) -> DataFrame:
    """Fraud rate and HIGH alerts of payments per registered category; codes
    the registry lacks form one null category."""
    payments = scored.where(F.col("transaction_type") == "PAYMENT")
    per_code = payments.groupBy("merchant_code").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_if(is_true(F.col("known_fraud"))).alias("known_fraud_count"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_count"),
    )
    reg = registry.select("merchant_code", "category")
    joined = lookup_join(per_code, reg, "merchant_code", "left")
    per_cat = joined.groupBy("category").agg(
        F.sum("payment_count").cast("bigint").alias("payment_count"),
        F.sum("known_fraud_count").cast("bigint").alias("known_fraud_count"),
        F.sum("high_count").cast("bigint").alias("high_count"),
    )
    return per_cat.select(
        "category",
        "payment_count",
        "known_fraud_count",
        ratio(F.col("known_fraud_count"), F.col("payment_count")).alias("fraud_rate"),
        "high_count",
    )


def account_velocity_profile(counted: DataFrame) -> DataFrame:
    """Per account, how its trailing-hour counts are spread: largest count,
    mean count, rows at 2 or more, 3 or more (the rapid rule) and 5 or more,
    and the share of rows the rapid rule flags. ``counted`` carries
    ``tx_count_1h``; a partial aggregate, so busy accounts reduce map-side."""
    c = F.col("tx_count_1h")
    per = counted.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.max(c).alias("max_tx_count_1h"),
        F.avg(c).alias("avg_tx_count_1h"),
        F.count_if(c >= 2).alias("rows_at_2_or_more"),
        F.count_if(c >= 3).alias("rows_at_3_or_more"),
        F.count_if(c >= 5).alias("rows_at_5_or_more"),
    )
    return per.withColumn("rapid_share", ratio(F.col("rows_at_3_or_more"), F.col("transaction_count")))

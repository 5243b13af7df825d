"""Report datasets: alerts, explained alerts, the one-row summary report and
the chart datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import formatting as T
from txrisk.operators import evaluation as EV
from txrisk.schema import ALERT_COLUMNS


def high_risk(scored: DataFrame) -> DataFrame:
    """Every HIGH row with its score, fired rules and label. The level filter
    sits above the velocity window, so counts use all rows."""
    return scored.where(F.col("risk_level") == "HIGH").select(*ALERT_COLUMNS)


def alert_order():
    """Score descending, then time (nulls last), id, amount descending."""
    return [
        F.desc("risk_score"),
        F.asc_nulls_last("timestamp"),
        F.asc("transaction_id"),
        F.desc_nulls_last("amount"),
    ]


def top_alerts(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring HIGH rows in a deterministic order, ranked 1..k.
    Planned as a distributed top-k; only k rows are ranked."""
    top = high_risk(scored).orderBy(*alert_order()).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*alert_order())).cast("int")
    return top.select(rank.alias("alert_rank"), *ALERT_COLUMNS)


def explain_alerts(alerts: DataFrame) -> DataFrame:
    """Readable alerts: short id, time text, money text, score, the names of
    the fired rules and a Yes/No label."""
    return alerts.select(
        "alert_rank",
        T.short_id(F.col("transaction_id")).alias("short_id"),
        T.time_text(F.col("timestamp")).alias("time_text"),
        "account_number",
        "transaction_type",
        T.money_text(F.col("amount")).alias("amount_text"),
        "risk_score",
        T.fired_rule_names(
            F.col("large_amount_flag"), F.col("odd_hours_flag"), F.col("suspicious_merchant_flag"), F.col("rapid_tx_flag")
        ).alias("reasons"),
        T.yes_no(F.col("known_fraud")).alias("known_fraud_text"),
    )


def summary_report(scored: DataFrame, target: float = 0.8) -> DataFrame:
    """All figures of the summary report in one row, from one aggregation:
    totals, level counts and shares, confusion counts, metrics, verdicts."""
    lvl = F.col("risk_level")
    one = scored.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(EV.is_true(F.col("known_fraud"))).alias("known_fraud_count"),
        F.count_if(lvl == "HIGH").alias("high_count"),
        F.count_if(lvl == "MEDIUM").alias("medium_count"),
        F.count_if(lvl == "LOW").alias("low_count"),
        *EV.confusion_columns(lvl, F.col("known_fraud")),
    )
    total = F.col("total_transactions")

    def pct(c):
        return EV.ratio(F.col(c) * F.lit(100), total)

    shares = one.select(
        "total_transactions",
        "known_fraud_count",
        pct("known_fraud_count").alias("fraud_percentage"),
        "high_count",
        "medium_count",
        "low_count",
        pct("high_count").alias("high_percentage"),
        pct("medium_count").alias("medium_percentage"),
        pct("low_count").alias("low_percentage"),
        "true_positives",
        "false_negatives",
        "false_positives",
        "true_negatives",
    )
    return EV.with_metrics(shares, target)


def daily_volume(txns: DataFrame) -> DataFrame:
    """Daily count and mean amount over the raw table; null-time rows form
    one null-date row."""
    return (
        txns.groupBy(F.to_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.avg("amount").alias("avg_amount"))
        .orderBy(F.asc_nulls_last("date"))
    )


def dashboard_datasets(txns: DataFrame, scored: DataFrame) -> DataFrame:
    """The three chart datasets as one long table (dataset, label, count,
    avg_amount)."""
    daily = daily_volume(txns).select(
        F.lit("daily_volume").alias("dataset"),
        F.date_format("date", "yyyy-MM-dd").alias("label"),
        F.col("transaction_count").alias("count"),
        "avg_amount",
    )
    levels = EV.risk_level_counts(scored).select(
        F.lit("risk_levels").alias("dataset"),
        F.col("risk_level").alias("label"),
        "count",
        F.lit(None).cast("double").alias("avg_amount"),
    )
    outcomes = EV.detection_counts(scored).select(
        F.lit("detection_results").alias("dataset"),
        F.col("detection_result").alias("label"),
        "count",
        F.lit(None).cast("double").alias("avg_amount"),
    )
    return daily.unionByName(levels).unionByName(outcomes)

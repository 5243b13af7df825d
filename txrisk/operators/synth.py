"""Labelled synthetic transaction tables of any size, generated by Spark.

For load tests and for measuring a rule set on data whose fraud is known.
Normal traffic has a uniform type and a uniform amount in a per-type range;
exactly ``int(n * fraud_ratio)`` rows are fraud, drawn with equal odds from
five scenarios. Every draw is a hash of the seed, the row number and the
field, so the same seed gives the same rows at any partition count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.hashing import uuid_text
from txrisk.operators.bursts import MERCHANT_CATEGORIES
from txrisk.schema import TRANSACTION_COLUMNS

# Transaction types of normal traffic, drawn uniformly.
NORMAL_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT")
# Amount range of normal traffic per type.
NORMAL_AMOUNTS = {"DEPOSIT": (50, 5000), "WITHDRAWAL": (20, 500), "TRANSFER": (10, 2000), "PAYMENT": (5, 1000)}
# Fraud scenarios, drawn with equal odds.
FRAUD_SCENARIOS = ("large_withdrawal", "large_transfer", "unusual_merchant", "rapid_succession", "odd_hours_activity")

_RES = 1_000_000_007


def _u(seed: int, field: str) -> Column:
    """A deterministic uniform draw in [0, 1) for the row and field."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)), F.lit(_RES)).cast("double") / F.lit(float(_RES))


def _pick(seed: int, field: str, n: int) -> Column:
    return F.floor(_u(seed, field) * F.lit(n)).cast("int")


def _between(seed: int, field: str, lo: float, hi: float) -> Column:
    return F.round(F.lit(float(lo)) + _u(seed, field) * F.lit(float(hi - lo)), 2)


def _choice(values, idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def synthesize_transactions(
    spark: SparkSession,
    num_transactions: int = 1000,
    fraud_ratio: float = 0.05,
    seed: int = 42,
    end: dt.datetime | None = None,
    days: int = 90,
    accounts: int = 100,
    partitions: int | None = None,
) -> DataFrame:
    """A labelled transactions table in the eight-column schema."""
    if not 0.0 <= fraud_ratio <= 1.0:
        raise ValueError("fraud_ratio must lie in [0, 1]")
    if accounts < 2:
        raise ValueError("at least two accounts are needed for transfers")
    end = end or dt.datetime(2025, 1, 1)
    start_us = int((end - dt.timedelta(days=days) - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    span_s = days * 86_400
    n_fraud = int(num_transactions * fraud_ratio)
    rows = spark.range(0, num_transactions, numPartitions=partitions) if partitions else spark.range(num_transactions)

    def account(idx: Column) -> Column:
        return F.concat(F.lit("ACCT-"), F.lpad((F.lit(10_000_000) + idx).cast("string"), 8, "0"))

    sender = _pick(seed, "sender", accounts)
    recipient = F.pmod(sender + F.lit(1) + _pick(seed, "recipient", accounts - 1), F.lit(accounts))
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    base_ts = F.timestamp_add(
        "SECOND", _pick(seed, "time", span_s), F.timestamp_add("MICROSECOND", F.lit(start_us), epoch)
    )
    is_fraud = F.col("id") < F.lit(n_fraud)
    scenario = _choice(FRAUD_SCENARIOS, _pick(seed, "scenario", len(FRAUD_SCENARIOS)))
    normal_type = _choice(NORMAL_TYPES, _pick(seed, "type", len(NORMAL_TYPES)))
    tx_type = (
        F.when(~is_fraud, normal_type)
        .when(scenario == "large_withdrawal", F.lit("WITHDRAWAL"))
        .when(scenario == "large_transfer", F.lit("TRANSFER"))
        .when(scenario == "unusual_merchant", F.lit("PAYMENT"))
        .when(scenario == "rapid_succession", _choice(NORMAL_TYPES[1:], _pick(seed, "rapid_type", 3)))
        .otherwise(_choice(("WITHDRAWAL", "TRANSFER"), _pick(seed, "odd_type", 2)))
    )
    normal_amount = F.lit(None).cast("double")
    for t, (lo, hi) in NORMAL_AMOUNTS.items():
        normal_amount = F.when(normal_type == t, _between(seed, "amount", lo, hi)).otherwise(normal_amount)
    amount = (
        F.when(~is_fraud, normal_amount)
        .when(scenario == "large_withdrawal", _between(seed, "amount", 5000, 50000))
        .when(scenario == "large_transfer", _between(seed, "amount", 10000, 100000))
        .when(scenario == "unusual_merchant", _between(seed, "amount", 500, 5000))
        .when(scenario == "rapid_succession", _between(seed, "amount", 100, 1000))
        .otherwise(_between(seed, "amount", 100, 2000))
    )
    digits = F.lpad(_pick(seed, "merchant", 10_000).cast("string"), 4, "0")
    category = _choice(MERCHANT_CATEGORIES, _pick(seed, "category", len(MERCHANT_CATEGORIES)))
    merchant = F.when(is_fraud & (scenario == "unusual_merchant"), F.concat(F.lit("SUSPICIOUS-"), digits)).otherwise(
        F.concat(category, F.lit("-"), digits)
    )
    # odd-hours fraud keeps its date and seconds and moves to hour 0-4, any minute
    odd_ts = F.timestamp_add(
        "MINUTE",
        _pick(seed, "odd_hour", 5) * F.lit(60) + _pick(seed, "odd_minute", 60) - F.hour(base_ts) * F.lit(60) - F.minute(base_ts),
        base_ts,
    )
    ts = F.when(is_fraud & (scenario == "odd_hours_activity"), odd_ts).otherwise(base_ts)
    tx_id = uuid_text(F.lit(seed), F.col("id"))
    typed = rows.withColumn("_type", tx_type)
    return typed.select(
        tx_id.alias("transaction_id"),
        ts.alias("timestamp"),
        account(sender).alias("account_number"),
        F.col("_type").alias("transaction_type"),
        amount.alias("amount"),
        F.when(F.col("_type") == "PAYMENT", merchant).alias("merchant_code"),
        F.when(F.col("_type") == "TRANSFER", account(recipient)).alias("recipient_account"),
        is_fraud.alias("is_flagged"),
    ).select(*TRANSACTION_COLUMNS)

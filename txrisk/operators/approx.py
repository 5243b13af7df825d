"""Approximate statistics for very large tables: mergeable sketches that
aggregate map-side, so no group is ever gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the quantile sketch: the error is at most 1/accuracy of
# the group's size, well inside a 0.01 rank tolerance.
QUANTILE_ACCURACY = 10_000

# log2 of the HyperLogLog register count; 2^14 registers give about 0.8%
# relative standard error, and small sets are counted exactly.
HLL_LG_K = 14


def amount_quantiles(txns: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of non-null amounts per transaction type,
    with the exact count of non-null amounts."""
    q = F.percentile_approx("amount", list(quantiles), accuracy)
    per_type = (
        txns.where(F.col("amount").isNotNull())
        .groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("amount_count"), q.alias("_q"))
    )
    return per_type.select(
        "transaction_type",
        "amount_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def daily_active_accounts(txns: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact row count and estimated distinct sending accounts per day.

    The estimate comes from a HyperLogLog sketch; sketches of days can be
    stored and merged later for weekly or monthly figures."""
    rows = txns.where(F.col("timestamp").isNotNull() & F.col("account_number").isNotNull())
    per_day = rows.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.hll_sketch_agg("account_number", lg_k).alias("_sketch"),
    )
    return per_day.select(
        "date", "transaction_count", F.hll_sketch_estimate("_sketch").cast("bigint").alias("active_accounts")
    ).orderBy("date")

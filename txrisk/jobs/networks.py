"""Jobs on how accounts and merchants are connected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import fraud_sources, merchant_sets, money_flow
from txrisk.sources.tables import transactions


def money_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that pass money on within a day, with their place in a chain."""
    return money_flow.money_chains(transactions(spark, data_dir))


def pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer with the latest one that its sender received before."""
    return money_flow.pass_through_transfers(transactions(spark, data_dir))


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by how much of the transfer network leads to them."""
    return money_flow.account_influence(transactions(spark, data_dir))


def merchants_paid_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of merchants that at least a twentieth of all accounts paid."""
    return merchant_sets.merchants_paid_together(transactions(spark, data_dir))


def fraud_source_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants by how many accounts had known fraud soon after paying there."""
    return fraud_sources.fraud_source_merchants(transactions(spark, data_dir))


FRAUD_SOURCE_MERCHANTS_SQL = """
WITH visits AS (
  SELECT DISTINCT merchant_code, account_number, timestamp FROM account_txns
  WHERE transaction_type = 'PAYMENT' AND merchant_code IS NOT NULL AND account_number IS NOT NULL
    AND timestamp IS NOT NULL AND is_flagged IS NOT TRUE
),
accounts AS (
  SELECT v.merchant_code, v.account_number, count(f.timestamp) > 0 AS hit
  FROM visits v LEFT JOIN account_txns f
    ON f.is_flagged AND f.account_number = v.account_number
   AND f.timestamp > v.timestamp AND f.timestamp <= v.timestamp + INTERVAL 30 DAY
  GROUP BY 1, 2
),
merchants AS (
  SELECT merchant_code, count(*) AS account_count, count(*) FILTER (WHERE hit) AS hit_count FROM accounts GROUP BY 1
)
SELECT merchant_code, account_count, hit_count,
       account_count * CAST(sum(hit_count) OVER () AS DOUBLE) / CAST(sum(account_count) OVER () AS DOUBLE) AS expected_hits
FROM merchants
"""

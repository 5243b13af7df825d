"""Data quality jobs: cleaning, duplicates, profiles and registry checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import quality as Q
from txrisk.operators.misspellings import suggest_codes
from txrisk.sources.tables import bank_accounts, merchant_registry, transactions

DEDUPLICATE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM account_txns"

STANDARDIZE_CODES_SQL = """
SELECT transaction_id, timestamp,
       nullif(upper(regexp_replace(account_number, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')), '') AS account_number,
       nullif(upper(regexp_replace(transaction_type, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')), '') AS transaction_type,
       amount,
       nullif(upper(regexp_replace(merchant_code, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')), '') AS merchant_code,
       nullif(upper(regexp_replace(recipient_account, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')), '') AS recipient_account,
       is_flagged
FROM account_txns
"""

DATA_QUALITY_SUMMARY_SQL = """
SELECT 'transaction_id' AS column_name, count(*) AS row_count, count(*) - count(transaction_id) AS null_count, count(DISTINCT transaction_id) AS distinct_count FROM account_txns
UNION ALL SELECT 'timestamp', count(*), count(*) - count(timestamp), count(DISTINCT timestamp) FROM account_txns
UNION ALL SELECT 'account_number', count(*), count(*) - count(account_number), count(DISTINCT account_number) FROM account_txns
UNION ALL SELECT 'transaction_type', count(*), count(*) - count(transaction_type), count(DISTINCT transaction_type) FROM account_txns
UNION ALL SELECT 'amount', count(*), count(*) - count(amount), count(DISTINCT amount) FROM account_txns
UNION ALL SELECT 'merchant_code', count(*), count(*) - count(merchant_code), count(DISTINCT merchant_code) FROM account_txns
UNION ALL SELECT 'recipient_account', count(*), count(*) - count(recipient_account), count(DISTINCT recipient_account) FROM account_txns
UNION ALL SELECT 'is_flagged', count(*), count(*) - count(is_flagged), count(DISTINCT is_flagged) FROM account_txns
"""

DUPLICATE_ID_REPORT_SQL = """
WITH versions AS (
  SELECT transaction_id, timestamp, count(*) AS copies FROM account_txns
  GROUP BY transaction_id, timestamp, account_number, transaction_type, amount, merchant_code,
           recipient_account, is_flagged
)
SELECT transaction_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS version_count,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
FROM versions GROUP BY 1 HAVING sum(copies) > 1
"""

SELF_TRANSFERS_SQL = """
SELECT * FROM account_txns
WHERE transaction_type = 'TRANSFER' AND recipient_account IS NOT NULL AND recipient_account = account_number
"""

UNKNOWN_MERCHANTS_SQL = """
SELECT t.merchant_code, count(*) AS payment_count, sum(t.amount) AS total_amount,
       count(*) FILTER (WHERE t.is_flagged) AS known_fraud_count
FROM account_txns t
WHERE t.transaction_type = 'PAYMENT' AND t.merchant_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM merchant_registry r WHERE r.merchant_code = t.merchant_code)
GROUP BY 1
"""

UNKNOWN_ACCOUNTS_SQL = """
WITH roles AS (
  SELECT 'sender' AS role, account_number AS account_value FROM account_txns
  UNION ALL
  SELECT 'recipient', recipient_account FROM account_txns WHERE transaction_type = 'TRANSFER'
)
SELECT role, account_value, count(*) AS row_count FROM roles
WHERE account_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_accounts b WHERE b.account_number = roles.account_value)
GROUP BY 1, 2
"""

INACTIVE_ACCOUNT_ACTIVITY_SQL = """
SELECT * FROM (
  SELECT t.transaction_id, t.timestamp, t.account_number, t.transaction_type, t.amount, b.status, b.opened_on,
         CASE WHEN CAST(t.timestamp AS DATE) < b.opened_on THEN 'before_opening'
              WHEN b.status = 'CLOSED' THEN 'closed'
              WHEN b.status = 'FROZEN' THEN 'frozen' END AS reason
  FROM account_txns t JOIN bank_accounts b ON t.account_number = b.account_number
) x WHERE reason IS NOT NULL
"""


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of rows equal in all eight columns."""
    return Q.deduplicate(transactions(spark, data_dir))


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account, type, merchant and recipient trimmed and upper-cased."""
    return Q.standardize_codes(transactions(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.data_quality_summary(transactions(spark, data_dir))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_id_report(transactions(spark, data_dir))


def self_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.self_transfers(transactions(spark, data_dir))


def unknown_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unknown_merchants(transactions(spark, data_dir), merchant_registry(spark, data_dir))


def unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unknown_accounts(transactions(spark, data_dir), bank_accounts(spark, data_dir))


def inactive_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.inactive_account_activity(transactions(spark, data_dir), bank_accounts(spark, data_dir))


def misspelt_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered merchants and accounts that unknown ones likely stand for."""
    merchants = unknown_merchants(spark, data_dir).select(
        F.lit("merchant").alias("kind"), F.col("merchant_code").alias("value"), F.col("payment_count").alias("row_count")
    )
    accounts = unknown_accounts(spark, data_dir).groupBy(F.lit("account").alias("kind"), F.col("account_value").alias("value"))
    known = merchant_registry(spark, data_dir).select(F.lit("merchant").alias("kind"), F.col("merchant_code").alias("code"))
    known = known.unionByName(
        bank_accounts(spark, data_dir).select(F.lit("account").alias("kind"), F.col("account_number").alias("code"))
    )
    return suggest_codes(merchants.unionByName(accounts.agg(F.sum("row_count").alias("row_count"))), known)

"""Scoring jobs: enrichment, velocity, the four rules and the assessment."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import rules as R
from txrisk.functions.cleaning import clean_merchant
from txrisk.operators import enrich as E
from txrisk.operators import quality as Q
from txrisk.operators.scoring import score, with_velocity
from txrisk.session import new_run_dir
from txrisk.settings import DEFAULT_RULES, RuleSet
from txrisk.sources import store
from txrisk.sources.tables import transactions

log = logging.getLogger("txrisk")

# Shared SQL building blocks: the counterparty cleaning and the scored table.
CLEANED_TRANSACTIONS_SQL = """
SELECT transaction_id, timestamp, account_number, transaction_type, amount,
       CASE WHEN transaction_type IS NULL THEN merchant_code
            WHEN transaction_type <> 'PAYMENT' THEN 'N/A'
            ELSE coalesce(merchant_code, 'UNKNOWN') END AS merchant_code,
       CASE WHEN transaction_type IS NULL THEN recipient_account
            WHEN transaction_type <> 'TRANSFER' THEN 'N/A'
            ELSE coalesce(recipient_account, 'UNKNOWN') END AS recipient_account,
       is_flagged
FROM account_txns
"""

VELOCITY_SQL = """
SELECT transaction_id, account_number, timestamp,
       CAST(count(*) OVER (PARTITION BY account_number ORDER BY timestamp
            RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS BIGINT) AS tx_count_1h
FROM account_txns
"""

RISK_ASSESSMENT_SQL = """
WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY account_number ORDER BY timestamp
            RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS tx_count_1h
  FROM account_txns
), flagged AS (
  SELECT transaction_id, timestamp, account_number, transaction_type, amount,
         CASE WHEN transaction_type IS NULL THEN merchant_code
              WHEN transaction_type <> 'PAYMENT' THEN 'N/A'
              ELSE coalesce(merchant_code, 'UNKNOWN') END AS merchant_code,
         CASE WHEN transaction_type IS NULL THEN recipient_account
              WHEN transaction_type <> 'TRANSFER' THEN 'N/A'
              ELSE coalesce(recipient_account, 'UNKNOWN') END AS recipient_account,
         coalesce((transaction_type = 'WITHDRAWAL' AND amount > 2000)
               OR (transaction_type = 'TRANSFER' AND amount > 3000)
               OR (transaction_type = 'PAYMENT' AND amount > 5000), false) AS large_amount_flag,
         coalesce(hour(timestamp) < 4, false) AS odd_hours_flag,
         is_flagged AS known_fraud,
         tx_count_1h >= 3 AS rapid_tx_flag,
         tx_count_1h
  FROM counted
), marked AS (
  SELECT *, coalesce(starts_with(merchant_code, 'SUSPICIOUS'), false) AS suspicious_merchant_flag
  FROM flagged
), scored AS (
  SELECT *, CAST(CASE WHEN large_amount_flag THEN 30 ELSE 0 END
               + CASE WHEN odd_hours_flag THEN 25 ELSE 0 END
               + CASE WHEN suspicious_merchant_flag THEN 40 ELSE 0 END
               + CASE WHEN rapid_tx_flag THEN 20 ELSE 0 END AS INTEGER) AS risk_score
  FROM marked
)
SELECT transaction_id, timestamp, account_number, transaction_type, amount, merchant_code,
       recipient_account, large_amount_flag, odd_hours_flag, suspicious_merchant_flag,
       known_fraud, rapid_tx_flag, risk_score,
       CASE WHEN risk_score >= 50 THEN 'HIGH' WHEN risk_score >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM scored
"""

CALENDAR_FEATURES_SQL = """
SELECT transaction_id, timestamp,
       CAST(year(timestamp) AS BIGINT) AS year, CAST(month(timestamp) AS BIGINT) AS month,
       CAST(day(timestamp) AS BIGINT) AS day, CAST(hour(timestamp) AS BIGINT) AS hour,
       CAST(minute(timestamp) AS BIGINT) AS minute
FROM account_txns
"""

CLEAN_COUNTERPARTIES_SQL = """
SELECT transaction_id, transaction_type, merchant_code, recipient_account
FROM (""" + CLEANED_TRANSACTIONS_SQL + """) c
"""

ENRICHED_TRANSACTIONS_SQL = """
SELECT transaction_id, timestamp,
       CAST(year(timestamp) AS BIGINT) AS year, CAST(month(timestamp) AS BIGINT) AS month,
       CAST(day(timestamp) AS BIGINT) AS day, CAST(hour(timestamp) AS BIGINT) AS hour,
       CAST(minute(timestamp) AS BIGINT) AS minute,
       account_number, transaction_type, amount, merchant_code, recipient_account,
       is_flagged AS known_fraud
FROM (""" + CLEANED_TRANSACTIONS_SQL + """) c
"""

RULE_LARGE_AMOUNT_SQL = """
SELECT transaction_id, transaction_type, amount,
       coalesce((transaction_type = 'WITHDRAWAL' AND amount > 2000)
             OR (transaction_type = 'TRANSFER' AND amount > 3000)
             OR (transaction_type = 'PAYMENT' AND amount > 5000), false) AS large_amount_flag
FROM account_txns
"""

RULE_ODD_HOURS_SQL = """
SELECT transaction_id, timestamp, coalesce(hour(timestamp) < 4, false) AS odd_hours_flag
FROM account_txns
"""

RULE_SUSPICIOUS_MERCHANT_SQL = """
SELECT transaction_id, transaction_type, merchant_code,
       coalesce(starts_with(merchant_code, 'SUSPICIOUS'), false) AS suspicious_merchant_flag
FROM (""" + CLEANED_TRANSACTIONS_SQL + """) c
"""

RULE_RAPID_TRANSACTIONS_SQL = """
SELECT transaction_id, account_number, timestamp, tx_count_1h, tx_count_1h >= 3 AS rapid_tx_flag
FROM (""" + VELOCITY_SQL + """) v
"""

# Codes trimmed and upper-cased (empty becomes null), exact repeats dropped,
# then scored.
CLEAN_AND_SCORE_SQL = RISK_ASSESSMENT_SQL.replace(
    "  FROM account_txns\n",
    """  FROM (SELECT DISTINCT transaction_id, timestamp,
          nullif(upper(regexp_replace(account_number, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')), '') AS account_number,
          nullif(upper(regexp_replace(transaction_type, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')), '') AS transaction_type,
          amount,
          nullif(upper(regexp_replace(merchant_code, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')), '') AS merchant_code,
          nullif(upper(regexp_replace(recipient_account, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')), '') AS recipient_account,
          is_flagged
        FROM account_txns) standardized\n""",
)

SCORE_MERCHANT_CONTAINS_SQL = RISK_ASSESSMENT_SQL.replace(
    "starts_with(merchant_code, 'SUSPICIOUS')", "contains(merchant_code, 'SUSPICIOUS')"
)


def _stored(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    path = f"{output_dir or new_run_dir(spark, name)}/{name}"
    store.write_table(df, path, mode="overwrite")
    return store.read_back(spark, path)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, hour and minute of each transaction's wall-clock time."""
    return E.with_calendar(transactions(spark, data_dir))


def clean_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant and recipient replaced by type: N/A where the field does not
    apply, UNKNOWN where it applies but is missing."""
    return E.clean_counterparties(transactions(spark, data_dir))


def enrich_transactions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Enrich every loaded transaction and store it as ``enriched_transactions``
    (replacing any previous table); returns the stored table."""
    stored = _stored(spark, E.enrich(transactions(spark, data_dir)), "enriched_transactions", output_dir)
    log.info("enriched rows: %d", stored.count())
    return stored


def transaction_velocity(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each transaction's trailing-hour count for its account, stored as
    ``transaction_velocity``."""
    txns = transactions(spark, data_dir).select("transaction_id", "account_number", "timestamp")
    return _stored(spark, with_velocity(txns), "transaction_velocity", output_dir)


def rule_large_amount(spark: SparkSession, data_dir: str, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    t = transactions(spark, data_dir)
    return t.select(
        "transaction_id",
        "transaction_type",
        "amount",
        R.large_amount(F.col("transaction_type"), F.col("amount"), rules).alias("large_amount_flag"),
    )


def rule_odd_hours(spark: SparkSession, data_dir: str, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    t = transactions(spark, data_dir)
    return t.select("transaction_id", "timestamp", R.odd_hours(F.col("timestamp"), rules).alias("odd_hours_flag"))


def rule_suspicious_merchant(spark: SparkSession, data_dir: str, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    t = transactions(spark, data_dir)
    code = clean_merchant()
    return t.select(
        "transaction_id",
        "transaction_type",
        code.alias("merchant_code"),
        R.suspicious_merchant(code, rules).alias("suspicious_merchant_flag"),
    )


def rule_rapid_transactions(spark: SparkSession, data_dir: str, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    t = transactions(spark, data_dir).select("transaction_id", "account_number", "timestamp")
    counted = with_velocity(t, rules)
    return counted.withColumn("rapid_tx_flag", R.rapid(F.col("tx_count_1h"), rules))


def risk_assessment(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every transaction and store it as ``risk_assessment``."""
    return _stored(spark, score(transactions(spark, data_dir)), "risk_assessment", output_dir)


def score_merchant_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring with the merchant marker matched anywhere in the cleaned code."""
    return score(transactions(spark, data_dir), DEFAULT_RULES.with_changes(merchant_match="contains"))


def configurable_scoring(spark: SparkSession, data_dir: str, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Scoring with every limit, hour range, marker, window, weight and cut-off
    taken from ``rules``; the defaults reproduce ``risk_assessment``."""
    return score(transactions(spark, data_dir), rules)


def clean_and_score(spark: SparkSession, data_dir: str, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Standardize the codes, drop exact repeats, then score."""
    cleaned = Q.deduplicate(Q.standardize_codes(transactions(spark, data_dir)))
    return score(cleaned, rules)

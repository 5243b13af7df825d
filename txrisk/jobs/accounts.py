"""Account, recipient, merchant and distribution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.jobs.scoring import RISK_ASSESSMENT_SQL, VELOCITY_SQL
from txrisk.operators import accounts as A
from txrisk.operators import alert_groups
from txrisk.operators import approx as AP
from txrisk.operators import spending
from txrisk.operators import velocity as V
from txrisk.operators.behaviour import behaviour_features
from txrisk.operators.joins import lookup_join
from txrisk.operators.scoring import score
from txrisk.sources.staging import stage
from txrisk.sources.tables import bank_accounts, merchant_registry, transactions

_SCORED = "WITH scored AS (" + RISK_ASSESSMENT_SQL + ")\n"

ACCOUNT_TOTALS_SQL = """
SELECT account_number, count(*) AS transaction_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       count(*) FILTER (WHERE is_flagged) AS known_fraud_count
FROM account_txns GROUP BY 1
"""

AMOUNT_ZSCORES_SQL = """
WITH stats AS (
  SELECT transaction_type, avg(amount) AS type_mean, stddev_samp(amount) AS type_stddev
  FROM account_txns GROUP BY 1
)
SELECT t.transaction_id, t.transaction_type, t.amount, s.type_mean, s.type_stddev,
       CASE WHEN s.type_stddev IS NULL OR s.type_stddev = 0 THEN NULL
            ELSE (t.amount - s.type_mean) / s.type_stddev END AS amount_zscore
FROM account_txns t JOIN stats s ON t.transaction_type IS NOT DISTINCT FROM s.transaction_type
"""

RAPID_ACCOUNTS_SQL = """
WITH v AS (SELECT *, tx_count_1h >= 3 AS rapid_tx_flag FROM (""" + VELOCITY_SQL + """) x)
SELECT account_number, count(*) AS transaction_count,
       count(*) FILTER (WHERE rapid_tx_flag) AS rapid_tx_count,
       max(tx_count_1h) AS max_tx_count_1h,
       min(timestamp) FILTER (WHERE rapid_tx_flag) AS first_rapid_at
FROM v GROUP BY 1 HAVING count(*) FILTER (WHERE rapid_tx_flag) > 0
"""

ACCOUNT_RISK_PROFILE_SQL = _SCORED + """
SELECT account_number, count(*) AS transaction_count,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high_count,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_count,
       count(*) FILTER (WHERE risk_level = 'LOW') AS low_count,
       max(risk_score) AS max_risk_score, CAST(sum(risk_score) AS BIGINT) AS total_risk_score,
       count(*) FILTER (WHERE known_fraud) AS known_fraud_count,
       count(*) FILTER (WHERE risk_level = 'HIGH' AND known_fraud) AS true_positive_count
FROM scored GROUP BY 1
"""

ACCOUNT_BEHAVIOUR_FEATURES_SQL = """
SELECT transaction_id, timestamp, account_number, amount,
       CASE WHEN placed THEN count(*) OVER day END AS count_24h,
       CASE WHEN placed THEN avg(amount) OVER month END AS mean_amount_30d,
       CASE WHEN placed THEN max(amount) OVER month END AS max_amount_30d,
       CASE WHEN placed THEN (epoch_us(timestamp) - epoch_us(max(timestamp) OVER past)) / 1e6 END AS seconds_since_previous,
       CASE WHEN placed AND transaction_type = 'PAYMENT' AND merchant_code IS NOT NULL
            THEN timestamp = min(timestamp) OVER (PARTITION BY account_number, transaction_type, merchant_code) END AS new_merchant,
       CASE WHEN placed AND transaction_type = 'TRANSFER' AND recipient_account IS NOT NULL
            THEN timestamp = min(timestamp) OVER (PARTITION BY account_number, transaction_type, recipient_account) END AS new_recipient
FROM (SELECT *, account_number IS NOT NULL AND timestamp IS NOT NULL AS placed FROM account_txns) t
WINDOW day AS (PARTITION BY account_number, placed ORDER BY timestamp
               RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       month AS (PARTITION BY account_number, placed ORDER BY timestamp
                 RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       past AS (PARTITION BY account_number, placed ORDER BY timestamp
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

ALERT_ACCOUNT_GROUPS_SQL = "WITH RECURSIVE scored AS (" + RISK_ASSESSMENT_SQL + """),
alerts AS (
  SELECT account_number AS a, recipient_account AS b FROM scored
  WHERE risk_level = 'HIGH' AND transaction_type = 'TRANSFER' AND account_number IS NOT NULL AND recipient_account <> 'UNKNOWN'
),
links AS (SELECT a, b FROM alerts UNION SELECT b, a FROM alerts UNION SELECT a, a FROM alerts UNION SELECT b, b FROM alerts),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS account_number, min(b) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM alerts s WHERE s.a = r.a) AS sent_count,
       (SELECT count(*) FROM alerts s WHERE s.b = r.a) AS received_count
FROM reached r GROUP BY r.a
"""

TOP_RISKY_ACCOUNTS_SQL = "WITH profile AS (" + ACCOUNT_RISK_PROFILE_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY high_count DESC, total_risk_score DESC, account_number ASC NULLS LAST) AS INTEGER) AS account_rank,
       account_number, high_count, total_risk_score, transaction_count, known_fraud_count
FROM profile WHERE high_count >= 1
ORDER BY account_rank LIMIT 20
"""

ACCOUNT_RUNNING_TOTALS_SQL = """
SELECT transaction_id, account_number, timestamp, amount,
       CASE WHEN timestamp IS NULL THEN NULL ELSE count(*) OVER w END AS running_count,
       CASE WHEN timestamp IS NULL THEN NULL ELSE sum(amount) OVER w END AS running_amount
FROM account_txns
WINDOW w AS (PARTITION BY account_number, timestamp IS NULL ORDER BY timestamp
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ACCOUNT_DAILY_TOTALS_SQL = """
SELECT account_number, CAST(timestamp AS DATE) AS date, count(*) AS transaction_count,
       sum(amount) AS total_amount, max(amount) AS max_amount,
       count(*) FILTER (WHERE is_flagged) AS known_fraud_count
FROM account_txns WHERE account_number IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
"""

RECIPIENT_INFLOWS_SQL = """
SELECT recipient_account, count(*) AS transfer_count, sum(amount) AS total_amount,
       count(DISTINCT account_number) AS distinct_senders,
       count(*) FILTER (WHERE account_number = recipient_account) AS self_transfer_count
FROM account_txns
WHERE transaction_type = 'TRANSFER' AND coalesce(recipient_account, 'UNKNOWN') <> 'UNKNOWN'
GROUP BY 1
"""

MERCHANT_RISK_SUMMARY_SQL = _SCORED + """
, per_code AS (
  SELECT merchant_code, count(*) AS payment_count, sum(amount) AS total_amount,
         count(*) FILTER (WHERE risk_level = 'HIGH') AS high_count,
         count(*) FILTER (WHERE known_fraud) AS known_fraud_count
  FROM scored WHERE transaction_type = 'PAYMENT' GROUP BY 1
)
SELECT p.merchant_code, r.category, r.merchant_name, p.payment_count, p.total_amount, p.high_count,
       p.known_fraud_count, coalesce(starts_with(p.merchant_code, 'SUSPICIOUS'), false) AS suspicious
FROM per_code p LEFT JOIN merchant_registry r ON p.merchant_code = r.merchant_code
"""

CATEGORY_FRAUD_RATES_SQL = _SCORED + """
SELECT r.category, count(*) AS payment_count,
       count(*) FILTER (WHERE s.known_fraud) AS known_fraud_count,
       CAST(count(*) FILTER (WHERE s.known_fraud) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS fraud_rate,
       count(*) FILTER (WHERE s.risk_level = 'HIGH') AS high_count
FROM scored s LEFT JOIN merchant_registry r ON s.merchant_code = r.merchant_code
WHERE s.transaction_type = 'PAYMENT'
GROUP BY 1
"""

ACCOUNT_TYPE_RISK_SUMMARY_SQL = _SCORED + """
SELECT b.account_type, b.status, count(*) AS transaction_count,
       count(*) FILTER (WHERE s.risk_level = 'HIGH') AS high_count,
       count(*) FILTER (WHERE s.risk_level = 'MEDIUM') AS medium_count,
       count(*) FILTER (WHERE s.known_fraud) AS known_fraud_count,
       count(*) FILTER (WHERE s.risk_level = 'HIGH' AND s.known_fraud) AS true_positive_count,
       CAST(count(*) FILTER (WHERE s.known_fraud) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS fraud_rate
FROM scored s LEFT JOIN bank_accounts b ON s.account_number = b.account_number
GROUP BY 1, 2
"""


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count, amount total and mean, and known fraud per account."""
    return A.account_totals(transactions(spark, data_dir))


def amount_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amount's z-score against its transaction type's mean and sample
    standard deviation. The per-type statistics are a partial aggregate with
    one row per type, joined back with a checked broadcast."""
    txns = transactions(spark, data_dir)
    # one row per type, materialised once so its size check and the join
    # do not aggregate the table twice
    stats = stage(
        txns.groupBy("transaction_type").agg(
            F.avg("amount").alias("type_mean"), F.stddev_samp("amount").alias("type_stddev")
        )
    )
    # null-safe key so the null type forms its own group
    key = F.coalesce(F.concat(F.lit("#"), F.col("transaction_type")), F.lit(""))
    joined = lookup_join(
        txns.select("transaction_id", "transaction_type", "amount", key.alias("_k")),
        stats.select(key.alias("_k"), "type_mean", "type_stddev"),
        "_k",
        "left",
    )
    sd = F.col("type_stddev")
    z = F.when(sd.isNull() | (sd == 0), F.lit(None).cast("double")).otherwise((F.col("amount") - F.col("type_mean")) / sd)
    return joined.select("transaction_id", "transaction_type", "amount", "type_mean", "type_stddev", z.alias("amount_zscore"))


def rapid_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with at least one transaction that fired the velocity rule."""
    scored = score(transactions(spark, data_dir), keep_count=True)
    return A.rapid_accounts(scored)


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.account_risk_profile(score(transactions(spark, data_dir)))


def top_risky_accounts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return A.top_risky_accounts(A.account_risk_profile(score(transactions(spark, data_dir))), k)


def account_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's account count and amount up to and including its time."""
    txns = transactions(spark, data_dir).select("transaction_id", "account_number", "timestamp", "amount")
    return V.running_totals(txns)


def account_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.account_daily_totals(transactions(spark, data_dir))


def recipient_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.recipient_inflows(transactions(spark, data_dir))


def merchant_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.merchant_risk_summary(score(transactions(spark, data_dir)), merchant_registry(spark, data_dir))


def category_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_fraud_rates(score(transactions(spark, data_dir)), merchant_registry(spark, data_dir))


def account_type_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.account_type_risk_summary(score(transactions(spark, data_dir)), bank_accounts(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.amount_quantiles(transactions(spark, data_dir))


def approx_daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.daily_active_accounts(transactions(spark, data_dir))


ACCOUNT_VELOCITY_PROFILE_SQL = """
WITH v AS (""" + VELOCITY_SQL + """)
SELECT account_number, count(*) AS transaction_count, max(tx_count_1h) AS max_tx_count_1h,
       avg(tx_count_1h) AS avg_tx_count_1h,
       count(*) FILTER (WHERE tx_count_1h >= 2) AS rows_at_2_or_more,
       count(*) FILTER (WHERE tx_count_1h >= 3) AS rows_at_3_or_more,
       count(*) FILTER (WHERE tx_count_1h >= 5) AS rows_at_5_or_more,
       CAST(count(*) FILTER (WHERE tx_count_1h >= 3) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS rapid_share
FROM v GROUP BY 1
"""


def account_velocity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the spread of its trailing-hour counts, to tune the
    rapid rule's minimum count."""
    txns = transactions(spark, data_dir).select("transaction_id", "account_number", "timestamp")
    return A.account_velocity_profile(V.trailing_count(txns, 3_600_000_000))


def account_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction against its account's own past: recent activity, usual
    and largest amounts, time since the last one, and new counterparties."""
    return behaviour_features(transactions(spark, data_dir))


def alert_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts connected by HIGH-risk transfers, to investigate
    accounts that act together as one case."""
    return alert_groups.alert_account_groups(score(transactions(spark, data_dir)))


def spending_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day from which each account's daily spending changed most lastingly."""
    return spending.spending_shifts(transactions(spark, data_dir))


def amount_quantiles_by_period(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Median and high percentiles of amounts over the ``days`` that end with
    each day, from stored daily summaries."""
    stored = stage(spending.daily_amount_summaries(transactions(spark, data_dir)))
    ranges = stored.select(F.date_sub("date", days - 1).alias("from_date"), F.col("date").alias("to_date"))
    return spending.amount_quantiles(stored, ranges)

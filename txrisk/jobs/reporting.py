"""Evaluation and reporting jobs over the scored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.scoring import RISK_ASSESSMENT_SQL
from txrisk.operators import evaluation as EV
from txrisk.operators import quality as Q
from txrisk.operators.scoring import score
from txrisk.plans import reports as RP
from txrisk.session import new_run_dir
from txrisk.sources.staging import stage, temporary_tables
from txrisk.sources import store
from txrisk.sources.tables import transactions

_SCORED = "WITH scored AS (" + RISK_ASSESSMENT_SQL + ")\n"
_OUTCOME = """CASE WHEN risk_level = 'HIGH' AND known_fraud THEN 'True Positive'
            WHEN risk_level <> 'HIGH' AND known_fraud THEN 'False Negative'
            WHEN risk_level = 'HIGH' AND NOT known_fraud THEN 'False Positive'
            ELSE 'True Negative' END"""

DETECTION_OUTCOMES_SQL = _SCORED + f"""
SELECT transaction_id, risk_level, known_fraud, {_OUTCOME} AS detection_result FROM scored
"""

DETECTION_COUNTS_SQL = _SCORED + f"""
SELECT {_OUTCOME} AS detection_result, count(*) AS count FROM scored GROUP BY 1
"""

_CONFUSION = f"""
confusion AS (
  SELECT count(*) FILTER (WHERE o = 'True Positive') AS true_positives,
         count(*) FILTER (WHERE o = 'False Negative') AS false_negatives,
         count(*) FILTER (WHERE o = 'False Positive') AS false_positives,
         count(*) FILTER (WHERE o = 'True Negative') AS true_negatives
  FROM (SELECT {_OUTCOME} AS o FROM scored) x
), metrics AS (
  SELECT *,
         CASE WHEN true_positives + false_positives = 0 THEN 0.0
              ELSE CAST(true_positives AS DOUBLE) / CAST(true_positives + false_positives AS DOUBLE) END AS precision,
         CASE WHEN true_positives + false_negatives = 0 THEN 0.0
              ELSE CAST(true_positives AS DOUBLE) / CAST(true_positives + false_negatives AS DOUBLE) END AS recall
  FROM confusion
)"""

DETECTION_METRICS_SQL = _SCORED + "," + _CONFUSION + """
SELECT true_positives, false_negatives, false_positives, true_negatives, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2.0 * precision * recall / (precision + recall) END AS f1_score,
       precision > 0.8 AS precision_above_target, recall > 0.8 AS recall_above_target
FROM metrics
"""

RISK_LEVEL_COUNTS_SQL = _SCORED + "SELECT risk_level, count(*) AS count FROM scored GROUP BY 1"

RISK_LEVEL_SUMMARY_SQL = _SCORED + """
SELECT risk_level, count(*) AS count,
       CAST(count(*) AS DOUBLE) * 100.0 / CAST(sum(count(*)) OVER () AS DOUBLE) AS percentage
FROM scored GROUP BY 1
"""

FRAUD_TOTALS_SQL = """
SELECT count(*) AS total_transactions,
       count(*) FILTER (WHERE is_flagged) AS known_fraud_count,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE CAST(count(*) FILTER (WHERE is_flagged) * 100 AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS fraud_percentage
FROM account_txns
"""

KNOWN_FRAUD_TRANSACTIONS_SQL = "SELECT * FROM account_txns WHERE is_flagged"

HIGH_RISK_TRANSACTIONS_SQL = _SCORED + """
SELECT transaction_id, timestamp, account_number, transaction_type, amount, risk_score,
       large_amount_flag, odd_hours_flag, suspicious_merchant_flag, rapid_tx_flag, known_fraud
FROM scored WHERE risk_level = 'HIGH'
"""

TOP_ALERTS_SQL = _SCORED + """
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, timestamp ASC NULLS LAST, transaction_id ASC,
                               amount DESC NULLS LAST) AS INTEGER) AS alert_rank,
       transaction_id, timestamp, account_number, transaction_type, amount, risk_score,
       large_amount_flag, odd_hours_flag, suspicious_merchant_flag, rapid_tx_flag, known_fraud
FROM scored WHERE risk_level = 'HIGH'
ORDER BY alert_rank LIMIT 10
"""

EXPLAINED_ALERTS_SQL = "WITH top AS (" + TOP_ALERTS_SQL + """)
SELECT alert_rank, substr(transaction_id, 1, 8) || '...' AS short_id,
       strftime(timestamp, '%Y-%m-%d %H:%M:%S')
         || CASE WHEN microsecond(timestamp) % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(microsecond(timestamp) % 1000000 AS VARCHAR), 6, '0') END AS time_text,
       account_number, transaction_type,
       '$' || printf('%.2f', amount) AS amount_text,
       risk_score,
       concat_ws(', ', CASE WHEN large_amount_flag THEN 'Large Amount' END,
                       CASE WHEN odd_hours_flag THEN 'Odd Hours' END,
                       CASE WHEN suspicious_merchant_flag THEN 'Suspicious Merchant' END,
                       CASE WHEN rapid_tx_flag THEN 'Rapid Transactions' END) AS reasons,
       CASE WHEN known_fraud THEN 'Yes' ELSE 'No' END AS known_fraud_text
FROM top
"""

RULE_HIT_RATES_SQL = _SCORED + """
, fired AS (
  SELECT 1 AS pos, 'Large Amount' AS rule_name, count(*) FILTER (WHERE large_amount_flag) AS fired_count,
         count(*) FILTER (WHERE large_amount_flag AND known_fraud) AS fraud_fired_count,
         count(*) AS n, count(*) FILTER (WHERE known_fraud) AS f FROM scored
  UNION ALL
  SELECT 2, 'Odd Hours', count(*) FILTER (WHERE odd_hours_flag),
         count(*) FILTER (WHERE odd_hours_flag AND known_fraud), count(*), count(*) FILTER (WHERE known_fraud) FROM scored
  UNION ALL
  SELECT 3, 'Suspicious Merchant', count(*) FILTER (WHERE suspicious_merchant_flag),
         count(*) FILTER (WHERE suspicious_merchant_flag AND known_fraud), count(*), count(*) FILTER (WHERE known_fraud) FROM scored
  UNION ALL
  SELECT 4, 'Rapid Transactions', count(*) FILTER (WHERE rapid_tx_flag),
         count(*) FILTER (WHERE rapid_tx_flag AND known_fraud), count(*), count(*) FILTER (WHERE known_fraud) FROM scored
)
SELECT rule_name, fired_count,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST(fired_count * 100 AS DOUBLE) / CAST(n AS DOUBLE) END AS fired_percentage,
       fraud_fired_count,
       CASE WHEN fired_count = 0 THEN 0.0 ELSE CAST(fraud_fired_count AS DOUBLE) / CAST(fired_count AS DOUBLE) END AS rule_precision,
       CASE WHEN f = 0 THEN 0.0 ELSE CAST(fraud_fired_count AS DOUBLE) / CAST(f AS DOUBLE) END AS rule_recall
FROM fired
"""

SCORE_THRESHOLD_CURVE_SQL = _SCORED + """
, per_score AS (
  SELECT risk_score AS threshold,
         count(*) FILTER (WHERE coalesce(known_fraud, false)) AS pos,
         count(*) FILTER (WHERE NOT coalesce(known_fraud, false)) AS neg
  FROM scored GROUP BY 1
), counts AS (
  SELECT threshold,
         sum(pos) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER () AS p, sum(neg) OVER () AS n
  FROM per_score
)
SELECT threshold, CAST(tp AS BIGINT) AS true_positives, CAST(fp AS BIGINT) AS false_positives,
       CAST(p - tp AS BIGINT) AS false_negatives, CAST(n - fp AS BIGINT) AS true_negatives,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) END AS precision,
       CASE WHEN p = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / CAST(p AS DOUBLE) END AS recall
FROM counts
"""

FLAG_COMBINATION_COUNTS_SQL = _SCORED + """
SELECT large_amount_flag, odd_hours_flag, suspicious_merchant_flag, rapid_tx_flag, risk_score, risk_level,
       count(*) AS transaction_count, count(*) FILTER (WHERE known_fraud) AS known_fraud_count
FROM scored GROUP BY ALL
"""

TYPE_LEVEL_MATRIX_SQL = _SCORED + "SELECT transaction_type, risk_level, count(*) AS count FROM scored GROUP BY ALL"

DAILY_RISK_TREND_SQL = _SCORED + """
SELECT CAST(timestamp AS DATE) AS date, count(*) AS transaction_count,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high_count,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_count,
       count(*) FILTER (WHERE risk_level = 'LOW') AS low_count,
       count(*) FILTER (WHERE known_fraud) AS known_fraud_count,
       count(*) FILTER (WHERE risk_level = 'HIGH' AND known_fraud) AS true_positive_count
FROM scored GROUP BY 1
"""

HOURLY_ACTIVITY_PROFILE_SQL = _SCORED + """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS transaction_count, avg(amount) AS avg_amount,
       count(*) FILTER (WHERE known_fraud) AS known_fraud_count,
       CAST(count(*) FILTER (WHERE known_fraud) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS fraud_rate,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high_count
FROM scored GROUP BY 1
"""

DAILY_VOLUME_SQL = """
SELECT CAST(timestamp AS DATE) AS date, count(*) AS transaction_count, avg(amount) AS avg_amount
FROM account_txns GROUP BY 1
"""

RISK_REPORT_SQL = _SCORED + "," + _CONFUSION.replace(
    "FROM (SELECT", """, count(*) AS total_transactions,
         count(*) FILTER (WHERE known_fraud) AS known_fraud_count,
         count(*) FILTER (WHERE risk_level = 'HIGH') AS high_count,
         count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_count,
         count(*) FILTER (WHERE risk_level = 'LOW') AS low_count
  FROM (SELECT risk_level, known_fraud,"""
) + """
SELECT total_transactions, known_fraud_count,
       CASE WHEN total_transactions = 0 THEN 0.0 ELSE CAST(known_fraud_count * 100 AS DOUBLE) / CAST(total_transactions AS DOUBLE) END AS fraud_percentage,
       high_count, medium_count, low_count,
       CASE WHEN total_transactions = 0 THEN 0.0 ELSE CAST(high_count * 100 AS DOUBLE) / CAST(total_transactions AS DOUBLE) END AS high_percentage,
       CASE WHEN total_transactions = 0 THEN 0.0 ELSE CAST(medium_count * 100 AS DOUBLE) / CAST(total_transactions AS DOUBLE) END AS medium_percentage,
       CASE WHEN total_transactions = 0 THEN 0.0 ELSE CAST(low_count * 100 AS DOUBLE) / CAST(total_transactions AS DOUBLE) END AS low_percentage,
       true_positives, false_negatives, false_positives, true_negatives, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2.0 * precision * recall / (precision + recall) END AS f1_score,
       precision > 0.8 AS precision_above_target, recall > 0.8 AS recall_above_target
FROM metrics
"""

DASHBOARD_DATASETS_SQL = _SCORED + f"""
SELECT 'daily_volume' AS dataset, strftime(CAST(timestamp AS DATE), '%Y-%m-%d') AS label,
       count(*) AS count, avg(amount) AS avg_amount
FROM account_txns GROUP BY 2
UNION ALL
SELECT 'risk_levels', risk_level, count(*), CAST(NULL AS DOUBLE) FROM scored GROUP BY 2
UNION ALL
SELECT 'detection_results', {_OUTCOME}, count(*), CAST(NULL AS DOUBLE) FROM scored GROUP BY 2
"""


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(transactions(spark, data_dir))


def detection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """True/false positive/negative per scored row; only HIGH is a detection."""
    return EV.detection_outcomes(_scored(spark, data_dir))


def detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.detection_counts(_scored(spark, data_dir))


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and the verdicts, one row."""
    return EV.detection_metrics(_scored(spark, data_dir))


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.risk_level_counts(_scored(spark, data_dir))


def risk_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of scored rows per level, HIGH first."""
    return EV.risk_level_summary(_scored(spark, data_dir))


def fraud_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.fraud_totals(transactions(spark, data_dir))


def known_fraud_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.known_fraud(transactions(spark, data_dir))


def high_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.high_risk(_scored(spark, data_dir))


def top_alerts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return RP.top_alerts(_scored(spark, data_dir), k)


def explained_alerts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return RP.explain_alerts(RP.top_alerts(_scored(spark, data_dir), k))


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.rule_hit_rates(_scored(spark, data_dir))


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.score_threshold_curve(_scored(spark, data_dir))


def flag_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.flag_combination_counts(_scored(spark, data_dir))


def type_level_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.type_level_matrix(_scored(spark, data_dir))


def daily_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.daily_risk_trend(_scored(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.hourly_activity_profile(_scored(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.daily_volume(transactions(spark, data_dir))


def risk_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The one-row summary report. Also writes the level table, the detection
    table, the ten explained alerts and the summary as report datasets."""
    out = output_dir or new_run_dir(spark, "risk_report")
    with temporary_tables():
        # scored once and shared by the four report datasets
        scored = stage(_scored(spark, data_dir))
        store.write_table(EV.risk_level_summary(scored), f"{out}/risk_levels")
        store.write_table(EV.detection_counts(scored), f"{out}/detection_results")
        store.write_table(RP.explain_alerts(RP.top_alerts(scored, 10)), f"{out}/explained_alerts")
        summary = store.write_table(RP.summary_report(scored), f"{out}/summary")
    return store.read_back(spark, summary)


def dashboard_datasets(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The three chart datasets in one long table, each also written where
    the charts read it."""
    txns = transactions(spark, data_dir)
    out = output_dir or new_run_dir(spark, "charts")
    with temporary_tables():
        long = RP.dashboard_datasets(txns, stage(score(txns)))
        store.write_table(long, f"{out}/chart_datasets", partition_by=["dataset"])
    return store.read_back(spark, f"{out}/chart_datasets").select("dataset", "label", "count", "avg_amount")


RULE_OVERLAP_MATRIX_SQL = _SCORED + """
, pairs AS (
  SELECT * FROM (VALUES
    (1, 'Large Amount', 'Large Amount'), (2, 'Large Amount', 'Odd Hours'),
    (3, 'Large Amount', 'Suspicious Merchant'), (4, 'Large Amount', 'Rapid Transactions'),
    (5, 'Odd Hours', 'Odd Hours'), (6, 'Odd Hours', 'Suspicious Merchant'),
    (7, 'Odd Hours', 'Rapid Transactions'), (8, 'Suspicious Merchant', 'Suspicious Merchant'),
    (9, 'Suspicious Merchant', 'Rapid Transactions'), (10, 'Rapid Transactions', 'Rapid Transactions')
  ) p(pos, rule_a, rule_b)
), fired AS (
  SELECT p.rule_a, p.rule_b,
         count(s.transaction_id) AS fired_count,
         count(s.transaction_id) FILTER (WHERE s.known_fraud) AS fraud_fired_count
  FROM pairs p LEFT JOIN scored s ON
       (CASE p.rule_a WHEN 'Large Amount' THEN s.large_amount_flag WHEN 'Odd Hours' THEN s.odd_hours_flag
                      WHEN 'Suspicious Merchant' THEN s.suspicious_merchant_flag ELSE s.rapid_tx_flag END)
   AND (CASE p.rule_b WHEN 'Large Amount' THEN s.large_amount_flag WHEN 'Odd Hours' THEN s.odd_hours_flag
                      WHEN 'Suspicious Merchant' THEN s.suspicious_merchant_flag ELSE s.rapid_tx_flag END)
  GROUP BY p.rule_a, p.rule_b
)
SELECT rule_a, rule_b, fired_count, fraud_fired_count,
       CASE WHEN fired_count = 0 THEN 0.0 ELSE CAST(fraud_fired_count AS DOUBLE) / CAST(fired_count AS DOUBLE) END AS fraud_share
FROM fired
"""


def rule_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where each rule and each pair of rules fire together, with the
    known-fraud share among them."""
    return EV.rule_overlap_matrix(_scored(spark, data_dir))

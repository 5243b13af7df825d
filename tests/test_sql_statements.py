"""Each job with an exact SQL statement against that statement, run in an
embedded engine over the same tables (the small copy with nulls, repeats and
repeated keys)."""

import pytest

from tests.conftest import assert_same_rows, duck_for
from txrisk.jobs import accounts, feed, networks, quality, reporting, scoring, tables

CASES = [
    (accounts.account_totals, accounts.ACCOUNT_TOTALS_SQL),
    (accounts.amount_zscores, accounts.AMOUNT_ZSCORES_SQL),
    (accounts.rapid_accounts, accounts.RAPID_ACCOUNTS_SQL),
    (accounts.account_risk_profile, accounts.ACCOUNT_RISK_PROFILE_SQL),
    (accounts.top_risky_accounts, accounts.TOP_RISKY_ACCOUNTS_SQL),
    (accounts.account_running_totals, accounts.ACCOUNT_RUNNING_TOTALS_SQL),
    (accounts.account_daily_totals, accounts.ACCOUNT_DAILY_TOTALS_SQL),
    (accounts.recipient_inflows, accounts.RECIPIENT_INFLOWS_SQL),
    (accounts.merchant_risk_summary, accounts.MERCHANT_RISK_SUMMARY_SQL),
    (accounts.category_fraud_rates, accounts.CATEGORY_FRAUD_RATES_SQL),
    (accounts.account_type_risk_summary, accounts.ACCOUNT_TYPE_RISK_SUMMARY_SQL),
    (reporting.rule_hit_rates, reporting.RULE_HIT_RATES_SQL),
    (reporting.score_threshold_curve, reporting.SCORE_THRESHOLD_CURVE_SQL),
    (reporting.daily_risk_trend, reporting.DAILY_RISK_TREND_SQL),
    (reporting.hourly_activity_profile, reporting.HOURLY_ACTIVITY_PROFILE_SQL),
    (reporting.type_level_matrix, reporting.TYPE_LEVEL_MATRIX_SQL),
    (reporting.flag_combination_counts, reporting.FLAG_COMBINATION_COUNTS_SQL),
    (reporting.detection_outcomes, reporting.DETECTION_OUTCOMES_SQL),
    (reporting.detection_counts, reporting.DETECTION_COUNTS_SQL),
    (reporting.detection_metrics, reporting.DETECTION_METRICS_SQL),
    (reporting.risk_level_counts, reporting.RISK_LEVEL_COUNTS_SQL),
    (reporting.risk_level_summary, reporting.RISK_LEVEL_SUMMARY_SQL),
    (reporting.fraud_totals, reporting.FRAUD_TOTALS_SQL),
    (reporting.known_fraud_transactions, reporting.KNOWN_FRAUD_TRANSACTIONS_SQL),
    (reporting.high_risk_transactions, reporting.HIGH_RISK_TRANSACTIONS_SQL),
    (reporting.risk_report, reporting.RISK_REPORT_SQL),
    (reporting.daily_volume, reporting.DAILY_VOLUME_SQL),
    (reporting.dashboard_datasets, reporting.DASHBOARD_DATASETS_SQL),
    (tables.run_risk_analysis, scoring.RISK_ASSESSMENT_SQL),
    (tables.export_transactions_csv, tables.EXPORT_TRANSACTIONS_CSV_SQL),
    (tables.scored_export_by_date, tables.SCORED_EXPORT_BY_DATE_SQL),
    (tables.table_schema, tables.TABLE_SCHEMA_SQL),
    (quality.deduplicate_transactions, quality.DEDUPLICATE_TRANSACTIONS_SQL),
    (quality.standardize_codes, quality.STANDARDIZE_CODES_SQL),
    (quality.data_quality_summary, quality.DATA_QUALITY_SUMMARY_SQL),
    (quality.duplicate_id_report, quality.DUPLICATE_ID_REPORT_SQL),
    (quality.self_transfers, quality.SELF_TRANSFERS_SQL),
    (quality.unknown_merchants, quality.UNKNOWN_MERCHANTS_SQL),
    (quality.unknown_accounts, quality.UNKNOWN_ACCOUNTS_SQL),
    (quality.inactive_account_activity, quality.INACTIVE_ACCOUNT_ACTIVITY_SQL),
    (scoring.score_merchant_contains, scoring.SCORE_MERCHANT_CONTAINS_SQL),
    (scoring.enrich_transactions, scoring.ENRICHED_TRANSACTIONS_SQL),
    (scoring.calendar_features, scoring.CALENDAR_FEATURES_SQL),
    (scoring.clean_counterparties, scoring.CLEAN_COUNTERPARTIES_SQL),
    (scoring.transaction_velocity, scoring.VELOCITY_SQL),
    (scoring.rule_large_amount, scoring.RULE_LARGE_AMOUNT_SQL),
    (scoring.rule_odd_hours, scoring.RULE_ODD_HOURS_SQL),
    (scoring.rule_suspicious_merchant, scoring.RULE_SUSPICIOUS_MERCHANT_SQL),
    (scoring.rule_rapid_transactions, scoring.RULE_RAPID_TRANSACTIONS_SQL),
    (scoring.risk_assessment, scoring.RISK_ASSESSMENT_SQL),
    (scoring.configurable_scoring, scoring.RISK_ASSESSMENT_SQL),
    (reporting.rule_overlap_matrix, reporting.RULE_OVERLAP_MATRIX_SQL),
    (scoring.clean_and_score, scoring.CLEAN_AND_SCORE_SQL),
    (reporting.top_alerts, reporting.TOP_ALERTS_SQL),
    (reporting.explained_alerts, reporting.EXPLAINED_ALERTS_SQL),
    (tables.preview_transactions, tables.PREVIEW_TRANSACTIONS_SQL),
    (feed.ingest_feed, feed.INGEST_FEED_SQL),
    (feed.parse_feed_with_rejects, feed.PARSE_FEED_WITH_REJECTS_SQL),
    (feed.load_transactions_if_absent, feed.LOAD_TRANSACTIONS_IF_ABSENT_SQL),
    (feed.merge_feed_into_transactions, feed.MERGE_FEED_INTO_TRANSACTIONS_SQL),
    (feed.incremental_rescore, feed.INCREMENTAL_RESCORE_SQL),
    (feed.end_to_end_run, feed.END_TO_END_RUN_SQL),
    (accounts.account_velocity_profile, accounts.ACCOUNT_VELOCITY_PROFILE_SQL),
    (accounts.account_behaviour_features, accounts.ACCOUNT_BEHAVIOUR_FEATURES_SQL),
    (accounts.alert_account_groups, accounts.ALERT_ACCOUNT_GROUPS_SQL),
    (feed.delivery_reconciliation, feed.DELIVERY_RECONCILIATION_SQL),
    (feed.alert_changes, feed.ALERT_CHANGES_SQL),
    (networks.fraud_source_merchants, networks.FRAUD_SOURCE_MERCHANTS_SQL),
]


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, odd_con, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_con, sql)


def test_flagship_counts_at_small_scale(spark, small_dir):
    con = duck_for(small_dir)
    assert_same_rows(reporting.risk_level_summary(spark, small_dir), con, reporting.RISK_LEVEL_SUMMARY_SQL)
    assert_same_rows(scoring.risk_assessment(spark, small_dir), con, scoring.RISK_ASSESSMENT_SQL)

"""Report and quality jobs over ten transactions, with results worked out by hand."""

import datetime as dt

import pytest

from tests.conftest import assert_rows_close
from txrisk.jobs import accounts, quality, reporting
from txrisk.schema import TRANSACTION_SCHEMA


def at(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


DAY5, DAY6, DAY7, DAY8 = (dt.date(2024, 3, day) for day in (5, 6, 7, 8))
LONG_AGO = dt.date(2020, 1, 1)

TRANSACTIONS = [
    ("t1", at(5, 1), "A", "PAYMENT", 6000.0, "SUSPICIOUS-1", None, True),  # 95 points, HIGH
    ("t2", at(5, 1, 30), "A", "PAYMENT", 50.0, "SHOP", None, False),  # 25, LOW
    ("t3", at(5, 2), "A", "TRANSFER", 100.0, None, "B", None),  # 45, MEDIUM: an hour after t1
    ("t3", at(5, 2), "A", "TRANSFER", 100.0, None, "B", None),
    ("t4", at(5, 12), "B", "WITHDRAWAL", 2500.0, None, None, True),  # 30, MEDIUM
    ("t5", at(6, 12), "B", "TRANSFER", 3500.0, None, "B", False),  # 30, MEDIUM
    ("t6", None, "C", "PAYMENT", None, "shop ", None, None),  # the rest 0, LOW
    ("t7", at(6, 13), None, "PAYMENT", 10.0, None, None, True),
    ("t1", at(7, 9), "A", "PAYMENT", 70.0, "SHOP", None, False),
    ("t8", at(7, 10), "C", "TRANSFER", 20.0, None, None, False),
]
ACCOUNTS = [
    ("A", "CHECKING", DAY6, "ACTIVE"),
    ("B", "SAVINGS", LONG_AGO, "FROZEN"),
    ("C", "CHECKING", DAY8, "CLOSED"),
    ("D", "SAVINGS", LONG_AGO, "CLOSED"),
]
MERCHANTS = [("SHOP", "RETAIL", "The Shop"), ("CAFE", "FOOD", "The Cafe")]

EXPECTED = {
    accounts.account_totals: [
        ("A", 5, 6320.0, 1264.0, 1), ("B", 2, 6000.0, 3000.0, 1), ("C", 2, 20.0, 20.0, 0), (None, 1, 10.0, 10.0, 1),
    ],
    accounts.account_daily_totals: [
        ("A", DAY5, 4, 6250.0, 6000.0, 1), ("A", DAY7, 1, 70.0, 70.0, 0), ("B", DAY5, 1, 2500.0, 2500.0, 1),
        ("B", DAY6, 1, 3500.0, 3500.0, 0), ("C", DAY7, 1, 20.0, 20.0, 0),
    ],
    accounts.account_running_totals: [
        ("t1", "A", at(5, 1), 6000.0, 1, 6000.0), ("t2", "A", at(5, 1, 30), 50.0, 2, 6050.0),
        *[("t3", "A", at(5, 2), 100.0, 4, 6250.0)] * 2, ("t1", "A", at(7, 9), 70.0, 5, 6320.0),
        ("t4", "B", at(5, 12), 2500.0, 1, 2500.0), ("t5", "B", at(6, 12), 3500.0, 2, 6000.0),
        ("t6", "C", None, None, None, None), ("t7", None, at(6, 13), 10.0, 1, 10.0), ("t8", "C", at(7, 10), 20.0, 1, 20.0),
    ],
    accounts.account_risk_profile: [
        ("A", 5, 1, 2, 2, 95, 210, 1, 1), ("B", 2, 0, 2, 0, 30, 60, 1, 0), ("C", 2, 0, 0, 2, 0, 0, 0, 0),
        (None, 1, 0, 0, 1, 0, 0, 1, 0),
    ],
    accounts.recipient_inflows: [("B", 3, 3700.0, 2, 1)],
    accounts.merchant_risk_summary: [
        ("SUSPICIOUS-1", None, None, 1, 6000.0, 1, 1, True), ("SHOP", "RETAIL", "The Shop", 2, 120.0, 0, 0, False),
        ("shop ", None, None, 1, None, 0, 0, False), ("UNKNOWN", None, None, 1, 10.0, 0, 1, False),
    ],
    accounts.category_fraud_rates: [("RETAIL", 2, 0, 0.0, 0), (None, 3, 2, 2 / 3, 1)],
    accounts.account_type_risk_summary: [
        ("CHECKING", "ACTIVE", 5, 1, 2, 1, 1, 0.2), ("SAVINGS", "FROZEN", 2, 0, 2, 1, 0, 0.5),
        ("CHECKING", "CLOSED", 2, 0, 0, 0, 0, 0.0), (None, None, 1, 0, 0, 1, 0, 1.0),
    ],
    reporting.score_threshold_curve: [
        (95, 1, 0, 2, 7, 1.0, 1 / 3), (45, 1, 2, 2, 5, 1 / 3, 1 / 3), (30, 2, 3, 1, 4, 0.4, 2 / 3),
        (25, 2, 4, 1, 3, 1 / 3, 2 / 3), (0, 3, 7, 0, 0, 0.3, 1.0),
    ],
    reporting.daily_risk_trend: [
        (DAY5, 5, 1, 3, 1, 2, 1), (DAY6, 2, 0, 1, 1, 1, 0), (DAY7, 2, 0, 0, 2, 0, 0), (None, 1, 0, 0, 1, 0, 0),
    ],
    reporting.hourly_activity_profile: [
        (1, 2, 3025.0, 1, 0.5, 1), (2, 2, 100.0, 0, 0.0, 0), (9, 1, 70.0, 0, 0.0, 0), (10, 1, 20.0, 0, 0.0, 0),
        (12, 2, 3000.0, 1, 0.5, 0), (13, 1, 10.0, 1, 1.0, 0), (None, 1, None, 0, 0.0, 0),
    ],
    reporting.rule_hit_rates: [
        ("Large Amount", 3, 30.0, 2, 2 / 3, 2 / 3), ("Odd Hours", 4, 40.0, 1, 0.25, 1 / 3),
        ("Suspicious Merchant", 1, 10.0, 1, 1.0, 1 / 3), ("Rapid Transactions", 2, 20.0, 0, 0.0, 0.0),
    ],
    reporting.flag_combination_counts: [
        (True, True, True, False, 95, "HIGH", 1, 1), (False, True, False, True, 45, "MEDIUM", 2, 0),
        (True, False, False, False, 30, "MEDIUM", 2, 1), (False, True, False, False, 25, "LOW", 1, 0),
        (False, False, False, False, 0, "LOW", 4, 1),
    ],
    reporting.type_level_matrix: [
        ("PAYMENT", "HIGH", 1), ("PAYMENT", "LOW", 4), ("TRANSFER", "MEDIUM", 3), ("TRANSFER", "LOW", 1),
        ("WITHDRAWAL", "MEDIUM", 1),
    ],
    quality.inactive_account_activity: [
        ("t1", at(5, 1), "A", "PAYMENT", 6000.0, "ACTIVE", DAY6, "before_opening"),
        ("t2", at(5, 1, 30), "A", "PAYMENT", 50.0, "ACTIVE", DAY6, "before_opening"),
        *[("t3", at(5, 2), "A", "TRANSFER", 100.0, "ACTIVE", DAY6, "before_opening")] * 2,
        ("t4", at(5, 12), "B", "WITHDRAWAL", 2500.0, "FROZEN", LONG_AGO, "frozen"),
        ("t5", at(6, 12), "B", "TRANSFER", 3500.0, "FROZEN", LONG_AGO, "frozen"),
        ("t6", None, "C", "PAYMENT", None, "CLOSED", DAY8, "closed"),
        ("t8", at(7, 10), "C", "TRANSFER", 20.0, "CLOSED", DAY8, "before_opening"),
    ],
    quality.duplicate_id_report: [("t1", 2, 2, at(5, 1), at(7, 9)), ("t3", 2, 1, at(5, 2), at(5, 2))],
    quality.data_quality_summary: [
        ("transaction_id", 10, 0, 8), ("timestamp", 10, 1, 8), ("account_number", 10, 1, 3), ("transaction_type", 10, 0, 3),
        ("amount", 10, 1, 8), ("merchant_code", 10, 6, 3), ("recipient_account", 10, 7, 1), ("is_flagged", 10, 3, 2),
    ],
    quality.self_transfers: [TRANSACTIONS[5]],
    quality.unknown_merchants: [("SUSPICIOUS-1", 1, 6000.0, 1), ("shop ", 1, None, 0)],
    quality.deduplicate_transactions: [row for i, row in enumerate(TRANSACTIONS) if i != 3],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    spark.createDataFrame(TRANSACTIONS, TRANSACTION_SCHEMA).write.parquet(f"{folder}/account_txns.parquet")
    registered = "account_number string, account_type string, opened_on date, status string"
    spark.createDataFrame(ACCOUNTS, registered).write.parquet(f"{folder}/bank_accounts.parquet")
    registered = "merchant_code string, category string, merchant_name string"
    spark.createDataFrame(MERCHANTS, registered).write.parquet(f"{folder}/merchant_registry.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_worked_example(spark, data_dir, job):
    assert_rows_close(job(spark, data_dir).collect(), EXPECTED[job])

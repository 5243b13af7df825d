"""Edge rows of every threshold, null path and window boundary, scored as
one table, with the expected cleaning, counts, scores, levels and outcomes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txrisk.operators import evaluation as EV
from txrisk.operators.scoring import score
from txrisk.schema import TRANSACTION_SCHEMA
from txrisk.settings import DEFAULT_RULES


def t(day, h, m=0, s=0, us=0):
    return dt.datetime(2024, 1, day, h, m, s, us)


# id, time, account, type, amount, merchant, recipient, label,
# expected: clean merchant, clean recipient, count 1h, score, level, outcome
EDGE_ROWS = [
    ("e01", t(1, 12), "a1", "WITHDRAWAL", 2000.00, None, None, False, "N/A", "N/A", 1, 0, "LOW", "True Negative"),
    ("e02", t(2, 12), "a1", "WITHDRAWAL", 2000.01, None, None, True, "N/A", "N/A", 1, 30, "MEDIUM", "False Negative"),
    ("e03", t(3, 12), "a1", "TRANSFER", 3000.00, None, "a2", False, "N/A", "a2", 1, 0, "LOW", "True Negative"),
    ("e04", t(4, 12), "a1", "TRANSFER", 3000.01, None, None, False, "N/A", "UNKNOWN", 1, 30, "MEDIUM", "True Negative"),
    ("e05", t(5, 12), "a1", "PAYMENT", 5000.00, "RETAIL-1000", None, False, "RETAIL-1000", "N/A", 1, 0, "LOW", "True Negative"),
    ("e06", t(6, 12), "a1", "PAYMENT", 5000.01, None, "a2", False, "UNKNOWN", "N/A", 1, 30, "MEDIUM", "True Negative"),
    ("e07", t(7, 0), "a1", "DEPOSIT", 99999.00, None, None, False, "N/A", "N/A", 1, 25, "LOW", "True Negative"),
    ("e08", t(8, 3, 59, 59, 999999), "a1", "WITHDRAWAL", 2500.00, None, None, True, "N/A", "N/A", 1, 55, "HIGH", "True Positive"),
    ("e09", t(9, 4), "a1", "DEPOSIT", 10.00, None, None, False, "N/A", "N/A", 1, 0, "LOW", "True Negative"),
    ("e10", t(10, 12), "a1", "PAYMENT", 10.00, "NOT-SUSPICIOUS-1", None, False, "NOT-SUSPICIOUS-1", "N/A", 1, 0, "LOW", "True Negative"),
    ("e11", t(11, 12), "a1", "PAYMENT", 10.00, "suspicious-1", None, False, "suspicious-1", "N/A", 1, 0, "LOW", "True Negative"),
    ("e12", t(12, 12), "a1", "TRANSFER", 10.00, "SUSPICIOUS-1", "a2", False, "N/A", "a2", 1, 0, "LOW", "True Negative"),
    ("e13", t(13, 12), "a1", None, 9000.00, "SUSPICIOUS-1", None, False, "SUSPICIOUS-1", None, 1, 40, "MEDIUM", "True Negative"),
    ("e14", t(14, 1), "a1", "PAYMENT", None, "SUSPICIOUS-1", None, None, "SUSPICIOUS-1", "N/A", 1, 65, "HIGH", "True Negative"),
    ("e15", t(1, 23, 30), "a2", "DEPOSIT", 10.00, None, None, False, "N/A", "N/A", 1, 0, "LOW", "True Negative"),
    ("e16", t(1, 23, 50), "a2", "DEPOSIT", 10.00, None, None, False, "N/A", "N/A", 2, 0, "LOW", "True Negative"),
    ("e17", t(2, 0, 30), "a2", "DEPOSIT", 10.00, None, None, False, "N/A", "N/A", 3, 45, "MEDIUM", "True Negative"),
    ("e18", t(2, 0, 50, 0, 1), "a2", "DEPOSIT", 10.00, None, None, False, "N/A", "N/A", 2, 25, "LOW", "True Negative"),
    ("e19", t(1, 12), "a3", "DEPOSIT", 10.00, None, None, False, "N/A", "N/A", 3, 20, "LOW", "True Negative"),
    ("e20", t(1, 12), "a3", "DEPOSIT", 10.00, None, None, False, "N/A", "N/A", 3, 20, "LOW", "True Negative"),
    ("e21", t(1, 12), "a3", "WITHDRAWAL", 2500.00, None, None, False, "N/A", "N/A", 3, 50, "HIGH", "False Positive"),
    ("e22", t(1, 12), None, "DEPOSIT", 10.00, None, None, False, "N/A", "N/A", 1, 0, "LOW", "True Negative"),
    ("e23", t(1, 12, 10), None, "DEPOSIT", 10.00, None, None, False, "N/A", "N/A", 2, 0, "LOW", "True Negative"),
    ("e24", None, "a3", "DEPOSIT", 10.00, None, None, False, "N/A", "N/A", 2, 0, "LOW", "True Negative"),
    ("e25", None, "a3", "DEPOSIT", 10.00, None, None, False, "N/A", "N/A", 2, 0, "LOW", "True Negative"),
]


@pytest.fixture(scope="module")
def edge_df(spark):
    return spark.createDataFrame([r[:8] for r in EDGE_ROWS], TRANSACTION_SCHEMA)


@pytest.fixture(scope="module")
def scored(edge_df):
    rows = score(edge_df, keep_count=True).collect()
    return {r["transaction_id"]: r for r in rows}


@pytest.mark.parametrize("row", EDGE_ROWS, ids=[r[0] for r in EDGE_ROWS])
def test_edge_row(scored, row):
    got = scored[row[0]]
    merchant, recipient, count, points, level, _ = row[8:]
    assert got["merchant_code"] == merchant
    assert got["recipient_account"] == recipient
    assert got["tx_count_1h"] == count
    assert got["risk_score"] == points
    assert got["risk_level"] == level
    for flag in ("large_amount_flag", "odd_hours_flag", "suspicious_merchant_flag", "rapid_tx_flag"):
        assert got[flag] in (True, False)


def test_edge_outcomes(edge_df):
    outcomes = {
        r["transaction_id"]: r["detection_result"]
        for r in EV.detection_outcomes(score(edge_df)).collect()
    }
    assert outcomes == {r[0]: r[13] for r in EDGE_ROWS}


def test_scoring_keeps_rows_and_ignores_partitioning(edge_df):
    base = sorted(score(edge_df).collect())
    for n in (1, 3, 7):
        shuffled = edge_df.repartition(n).orderBy(F.rand(n))
        assert sorted(score(shuffled).collect()) == base
    assert len(base) == len(EDGE_ROWS)


def test_velocity_grain_does_not_change_counts(edge_df):
    from txrisk.operators.velocity import trailing_count

    w = DEFAULT_RULES.window_micros
    base = sorted(trailing_count(edge_df, w).collect())
    for grain in (w // 4, w // 3 + 7, w * 2, w * 24):
        assert sorted(trailing_count(edge_df, w, bucket_micros=grain).collect()) == base


def test_daylight_saving_dates_change_nothing(spark):
    # the session zone skips 02:00-03:00 on 2024-03-10 and repeats 01:00-02:00
    # on 2024-11-03; wall-clock windows must ignore both
    rows = [
        ("s1", dt.datetime(2024, 3, 10, 1, 30), "a", "DEPOSIT", 1.0, None, None, False),
        ("s2", dt.datetime(2024, 3, 10, 2, 0), "a", "DEPOSIT", 1.0, None, None, False),
        ("s3", dt.datetime(2024, 3, 10, 2, 30), "a", "DEPOSIT", 1.0, None, None, False),
        ("s4", dt.datetime(2024, 3, 10, 3, 0), "a", "DEPOSIT", 1.0, None, None, False),
        ("f1", dt.datetime(2024, 11, 3, 0, 45), "b", "DEPOSIT", 1.0, None, None, False),
        ("f2", dt.datetime(2024, 11, 3, 1, 15), "b", "DEPOSIT", 1.0, None, None, False),
        ("f3", dt.datetime(2024, 11, 3, 1, 45), "b", "DEPOSIT", 1.0, None, None, False),
    ]
    got = {r["transaction_id"]: r["tx_count_1h"] for r in score(spark.createDataFrame(rows, TRANSACTION_SCHEMA), keep_count=True).collect()}
    assert got == {"s1": 1, "s2": 2, "s3": 3, "s4": 3, "f1": 1, "f2": 2, "f3": 3}


def test_empty_table(spark):
    empty = spark.createDataFrame([], TRANSACTION_SCHEMA)
    assert score(empty).count() == 0
    m = EV.detection_metrics(score(empty)).collect()
    assert len(m) == 1 and m[0]["precision"] == 0.0 and m[0]["f1_score"] == 0.0
    totals = EV.fraud_totals(empty).collect()[0]
    assert totals["total_transactions"] == 0 and totals["fraud_percentage"] == 0.0


def test_repeated_id_scores_every_row(spark):
    rows = [("same", t(1, 12), "a1", "DEPOSIT", 10.0, None, None, False)] * 3
    out = score(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()
    assert len(out) == 3 and all(r["rapid_tx_flag"] for r in out)


# (large, odd, suspicious, rapid) -> score, level
COMBINATIONS = {
    (0, 0, 0, 0): (0, "LOW"), (0, 0, 0, 1): (20, "LOW"), (0, 1, 0, 0): (25, "LOW"),
    (1, 0, 0, 0): (30, "MEDIUM"), (0, 0, 1, 0): (40, "MEDIUM"), (0, 1, 0, 1): (45, "MEDIUM"),
    (1, 0, 0, 1): (50, "HIGH"), (1, 1, 0, 0): (55, "HIGH"), (0, 0, 1, 1): (60, "HIGH"),
    (0, 1, 1, 0): (65, "HIGH"), (1, 0, 1, 0): (70, "HIGH"), (1, 1, 0, 1): (75, "HIGH"),
    (0, 1, 1, 1): (85, "HIGH"), (1, 0, 1, 1): (90, "HIGH"), (1, 1, 1, 0): (95, "HIGH"),
    (1, 1, 1, 1): (115, "HIGH"),
}


def test_all_flag_combinations(spark):
    from txrisk.functions import rules as R

    rows = [tuple(bool(x) for x in k) for k in COMBINATIONS]
    df = spark.createDataFrame(rows, "l boolean, o boolean, s boolean, r boolean")
    s = R.risk_score(F.col("l"), F.col("o"), F.col("s"), F.col("r"))
    got = {
        (int(r["l"]), int(r["o"]), int(r["s"]), int(r["r"])): (r["sc"], r["lv"])
        for r in df.select("*", s.alias("sc"), R.risk_level(s).alias("lv")).collect()
    }
    assert got == COMBINATIONS


def test_running_totals_do_not_depend_on_bucket_size(spark, odd_dir):
    from txrisk.operators.velocity import running_totals
    from txrisk.sources.tables import transactions

    txns = transactions(spark, odd_dir).select("transaction_id", "account_number", "timestamp", "amount")

    def rows(grain):
        out = running_totals(txns, bucket_micros=grain).collect()
        return sorted(
            (
                (r["transaction_id"], r["timestamp"], r["running_count"],
                 None if r["running_amount"] is None else round(r["running_amount"], 4))
                for r in out
            ),
            key=repr,
        )

    hourly = rows(3_600_000_000)
    assert rows(60_000_000) == hourly
    assert rows(86_400_000_000) == hourly

"""Behaviour features, alert groups, rule search and delivery reconciliation on
small tables with hand-worked results."""

import datetime
import random

import pytest

from txrisk.jobs.modeling import rule_settings_search
from txrisk.operators.alert_groups import alert_account_groups
from txrisk.operators.behaviour import behaviour_features
from txrisk.operators.evaluation import detection_metrics
from txrisk.operators.rule_search import compare_rule_settings
from txrisk.operators.scoring import score
from txrisk.plans.feed_merge import reconcile_deliveries
from txrisk.schema import TRANSACTION_SCHEMA
from txrisk.settings import RuleSet
from txrisk.sources.tables import transactions

START = datetime.datetime(2024, 3, 9, 23, 30)
DAY, MONTH = datetime.timedelta(days=1), datetime.timedelta(days=30)
TICK = datetime.timedelta(microseconds=1)


def txn(i, time, account="A", kind="PAYMENT", amount=10.0, merchant="M", recipient=None, label=False):
    return (f"t{i}", time, account, kind, amount, merchant, recipient, label)


def features(spark, rows):
    return {r.transaction_id: tuple(r)[4:] for r in behaviour_features(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()}


def test_behaviour_at_window_edges(spark):
    got = features(
        spark,
        [
            txn(0, START, amount=5.0),
            txn(1, START, amount=None, merchant="N"),
            txn(2, START + DAY, amount=9.0),
            txn(3, START + DAY + TICK, merchant=None),
            txn(4, START + MONTH, kind="TRANSFER", recipient="B"),
            txn(5, START + MONTH + TICK, kind="TRANSFER", recipient="B"),
            txn(6, None),
            txn(7, START, account=None),
        ],
    )
    assert got["t0"] == (0, None, None, None, True, None)
    assert got["t1"] == (0, None, None, None, True, None)
    assert got["t2"] == (2, 5.0, 5.0, 86400.0, False, None)
    assert got["t3"] == (1, 7.0, 9.0, 1e-6, None, None)
    assert got["t4"] == (0, 8.0, 10.0, 29 * 86400 - 1e-6, None, True)
    assert got["t5"] == (1, pytest.approx(29 / 3), 10.0, 1e-6, None, False)
    assert got["t6"] == got["t7"] == (None,) * 6


def test_behaviour_shuffles_full_rows_once(spark):
    """The other two shuffles hold one row per account and hour."""
    txns = spark.createDataFrame([txn(0, START)], TRANSACTION_SCHEMA)
    plan = behaviour_features(txns)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 3


def test_repeated_first_contacts_are_all_new(spark):
    same = [txn(0, START), txn(1, START), txn(2, START, merchant="N"), txn(3, START, merchant=None), txn(4, START, account="B")]
    got = features(spark, [*same, txn(5, START + TICK), txn(6, START + TICK, merchant="m"), txn(7, START, kind="TRANSFER", recipient="M")])
    assert [got[f"t{i}"][4] for i in range(8)] == [True, True, True, None, True, False, True, None]
    assert got["t7"][5] is True


def test_behaviour_matches_a_plain_scan(spark):
    pick = random.Random(5)
    rows = [
        txn(
            i,
            START + datetime.timedelta(minutes=30 * pick.randrange(48 * 40)),
            pick.choice("AAB"),
            pick.choice(["PAYMENT", "TRANSFER", "DEPOSIT"]),
            pick.choice([None, 1.0, 2.5, 40.0]),
            pick.choice([None, "M", "N"]),
            pick.choice([None, "M", "C"]),
        )
        for i in range(300)
    ]
    got = features(spark, rows)
    for i, (name, time, account, kind, _, merchant, recipient, _) in enumerate(rows):
        past = [r for r in rows if r[2] == account and r[1] < time]
        amounts = [r[4] for r in past if r[1] >= time - MONTH and r[4] is not None]

        def new(wanted, place):
            party = rows[i][place]
            return all(r[3] != kind or r[place] != party for r in past) if kind == wanted and party else None

        assert got[name] == (
            sum(r[1] >= time - DAY for r in past),
            pytest.approx(sum(amounts) / len(amounts)) if amounts else None,
            max(amounts, default=None),
            (time - max(r[1] for r in past)).total_seconds() if past else None,
            new("PAYMENT", 5),
            new("TRANSFER", 6),
        )


def test_alert_groups(spark):
    def transfer(a, b, level="HIGH", kind="TRANSFER"):
        return (a, b, kind, level)

    rows = [
        *[transfer("D", "C"), transfer("B", "C"), transfer("B", "C"), transfer("E", "D")],
        *[transfer("X", "X"), transfer(None, "X"), transfer("Y", "UNKNOWN"), transfer("B", "X", "LOW"), transfer("B", "X", kind="PAYMENT")],
    ]
    columns = "account_number string, recipient_account string, transaction_type string, risk_level string"
    got = {tuple(r) for r in alert_account_groups(spark.createDataFrame(rows, columns)).collect()}
    assert got == {("B", "B", 4, 2, 0), ("C", "B", 4, 0, 3), ("D", "B", 4, 1, 1), ("E", "B", 4, 1, 0), ("X", "X", 1, 1, 1)}
    assert alert_account_groups(spark.createDataFrame([], columns)).count() == 0


def test_rule_search_adds_up_to_separate_scoring(spark, odd_dir):
    txns = transactions(spark, odd_dir)
    found = rule_settings_search(spark, odd_dir).collect()
    assert len(found) == 54
    assert {r.is_best for r in found if r.tuning_f1 == max(r.tuning_f1 for r in found)} == {True}
    for setting, rules in {
        (100, 4, 3, 50): RuleSet(),
        (50, 5, 4, 40): RuleSet(
            amount_limits={"WITHDRAWAL": 1000, "TRANSFER": 1500, "PAYMENT": 2500}, odd_hours=(0, 5), rapid_min_count=4, high_cutoff=40
        ),
    }.items():
        row = next(r for r in found if tuple(r)[:4] == setting)
        whole = detection_metrics(score(txns, rules)).first()
        sums = (row.tuning_tp + row.check_tp, row.tuning_fp + row.check_fp, row.tuning_fn + row.check_fn)
        assert sums == (whole.true_positives, whole.false_positives, whole.false_negatives)


def test_rule_search_over_nothing(spark):
    row = compare_rule_settings(spark.createDataFrame([], TRANSACTION_SCHEMA), [RuleSet()], START).first()
    assert (row.tuning_tp, row.check_fn, row.tuning_f1, row.is_best) == (0, 0, 0.0, True)


def test_every_delivered_record_has_one_fate(spark):
    target = spark.createDataFrame([("a",), ("a",), ("b",)], "transaction_id string")
    records = [(1, "f1", "a", True), (2, "f2", "a", True), (3, "f2", "c", True), (4, "f1", None, False), (5, "f3", "a", False)]
    checked = spark.createDataFrame(
        [(n, START + n * DAY, *rest) for n, *rest in records],
        "feed_offset long, received_at timestamp_ntz, source_file string, transaction_id string, is_valid boolean",
    )
    got = {r.source_file: tuple(r)[3:] for r in reconcile_deliveries(target, checked).collect()}
    assert got == {"f1": (2, 1, 1, 0, 0, 0), "f2": (2, 0, 0, 1, 1, 2), "f3": (1, 1, 0, 0, 0, 0)}


def test_periods_are_cut_by_wall_clock_time(spark):
    # the session's zone is hours away from that of this process
    cut = datetime.datetime(2024, 12, 1)
    hour = datetime.timedelta(hours=1)
    rows = [txn(i, cut + i * hour, label=True) for i in range(-6, 3)]
    found = compare_rule_settings(spark.createDataFrame(rows, TRANSACTION_SCHEMA), [RuleSet()], cut).first()
    assert (found.tuning_tp + found.tuning_fn, found.check_tp + found.check_fn) == (6, 3)

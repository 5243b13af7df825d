"""Account sessions, merchants before fraud, and scores of unusual
transactions, on small made-up tables and on the given transactions."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_close, bag, data_root
from txrisk.operators.fraud_sources import fraud_source_merchants
from txrisk.operators.isolation import unusual_transactions
from txrisk.operators.sessions import merge_sessions, single_sessions
from txrisk.schema import FEED_SCHEMA, TRANSACTION_SCHEMA
from txrisk.sources.tables import transactions
from txrisk.streaming import feed_stream as FS

START = datetime.datetime(2024, 3, 9, 22, 0)  # the clocks change on the next day
DAY, HOUR, TICK = datetime.timedelta(days=1), datetime.timedelta(hours=1), datetime.timedelta(microseconds=1)


def plain_sessions(rows):
    found = []
    for account, time, amount in sorted(rows):
        if found and found[-1][0] == account and time - found[-1][2] <= HOUR:
            found[-1][2:] = [time, found[-1][3] + 1, found[-1][4] + amount]
        else:
            found.append([account, time, time, 1, amount])
    return found


@pytest.fixture(scope="module")
def activity():
    pick = random.Random(5)
    rows = [(pick.choice("AB"), START + 20 * datetime.timedelta(minutes=pick.randrange(400)) + TICK * pick.randrange(2), 1.5 * i) for i in range(150)]
    # steps of exactly an hour, then one of a microsecond more
    return rows + [("C", START + i * HOUR + (i == 5) * TICK, 1.0) for i in range(7)] + [("C", START, 2.0)]


def test_sessions_equal_a_plain_scan(spark, activity):
    txns = spark.createDataFrame(activity, "account_number string, timestamp timestamp_ntz, amount double")
    got = merge_sessions(single_sessions(txns))
    assert_rows_close(got.collect(), plain_sessions(activity))
    assert_rows_close(merge_sessions(got).collect(), plain_sessions(activity))


def test_streamed_sessions_after_restarts_and_late_records(spark, activity, tmp_path):
    layout, folder = FS.StreamLayout(f"{tmp_path}/state"), f"{tmp_path}/deliveries"
    order = random.Random(6).sample(activity, len(activity))
    # the last deliveries come weeks after most sessions were closed
    for part, arrival in enumerate((START + DAY, START + 12 * DAY, START + 30 * DAY)):
        records = [
            (i, arrival, "made-up", f"t{i}", str(time), account, "PAYMENT", str(amount), "M", None, "false")
            for i, (account, time, amount) in enumerate(order) if i % 3 == part
        ]
        spark.createDataFrame(records, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        FS.run_to_completion(spark, folder, layout, processor=FS.AccountSessionProcessor)
        so_far = [row for i, row in enumerate(order) if i % 3 <= part]
        assert_rows_close(FS.account_sessions(spark, layout).collect(), plain_sessions(so_far))
    # nothing can change any more, so no state but its mark is left
    assert spark.read.parquet(f"{layout.sink('open_sessions')}/turn=0").count() == 1


def test_merchants_before_fraud_equal_a_plain_scan(spark):
    pick = random.Random(8)
    rows = []
    for i in range(400):
        time = START + pick.randrange(70) * DAY + pick.choice([TICK, 0 * TICK, -TICK, 5 * HOUR])
        flag = pick.choice([True, False, False, False, False, None])
        account = pick.choice([*"ABCDEFGHIJKLMNOPQRSTUVWXYZ", None])
        rows.append((f"t{i}", pick.choice([time] * 9 + [None]), account, pick.choice(["PAYMENT", "PAYMENT", "TRANSFER"]), 1.0, pick.choice(["M1", "M2", "M3", None]), None, flag))
    rows = [r for r in rows if not r[7] or r[2] is None or r[2] < "P"]
    frauds = [(r[2], r[1]) for r in rows if r[7] and r[1] and r[2]]
    hits = {}
    for _, time, account, kind, _, merchant, _, flag in rows:
        if kind == "PAYMENT" and merchant and account and time and not flag:
            hit = any(a == account and datetime.timedelta(0) < t - time <= 30 * DAY for a, t in frauds)
            hits[merchant, account] = hits.get((merchant, account), False) or hit
    share = sum(hits.values()) / len(hits)
    want = []
    for merchant in ("M1", "M2", "M3"):
        own = [hit for (m, _), hit in hits.items() if m == merchant]
        want.append((merchant, len(own), sum(own), len(own) * share))
    got = fraud_source_merchants(spark.createDataFrame(rows + rows[:50], TRANSACTION_SCHEMA))
    assert_rows_close(got.collect(), want)
    assert fraud_source_merchants(spark.createDataFrame([], TRANSACTION_SCHEMA)).collect() == []


def test_unusual_scores_find_fraud_without_its_label(spark):
    txns = transactions(spark, f"{data_root()}/sf0.01")
    scored = unusual_transactions(txns.withColumn("transaction_id", F.to_json(F.struct("transaction_id", "is_flagged"))))
    rows = scored.select("unusual_score", F.get_json_object("transaction_id", "$.is_flagged").alias("flag")).collect()
    assert len(rows) == txns.count()
    top = sorted(rows, key=lambda r: -r["unusual_score"])[: len(rows) // 100]
    share = [sum(r["flag"] == "true" for r in part) / len(part) for part in (top, rows)]
    assert share[0] >= 5 * share[1]


def test_unusual_scores_of_odd_rows(spark, odd_dir):
    odd = transactions(spark, odd_dir)
    strange = [("s1", None, None, None, None, None, None, None), ("s2", START, "A", "", float("nan"), "", "", True), ("s3", START, "A", "PAYMENT", float("inf"), "-", None, False)]
    txns = odd.unionByName(spark.createDataFrame(strange, TRANSACTION_SCHEMA))
    scored = unusual_transactions(txns)
    first = scored.collect()
    assert len(first) == txns.count() and all(0 <= r["unusual_score"] <= 1 for r in first)
    flipped = unusual_transactions(txns.withColumn("is_flagged", ~F.col("is_flagged")))
    assert bag(flipped.collect()) == bag(first)
    assert unusual_transactions(txns.limit(0)).collect() == []

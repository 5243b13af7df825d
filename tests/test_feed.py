"""Typing, validation, merging and incremental rescoring of delivered records."""

import datetime as dt
import pathlib
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import bag
from txrisk.operators.scoring import score
from txrisk.plans import feed_merge as M
from txrisk.plans.analysis import load_if_absent
from txrisk.plans.export import export_by_date
from txrisk.schema import FEED_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from txrisk.settings import DEFAULT_RULES
from txrisk.sources import feed as FD
from txrisk.sources.tables import feed, transactions


def py_timestamp(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?Z?", text)
    try:
        if m:
            y, mo, d, h, mi, s, frac = m.groups()
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0")))
        m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})", text)
        if m:
            d, mo, y, h, mi = m.groups()
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi))
    except ValueError:
        return None
    return None


def py_amount(text):
    if text is None or not re.fullmatch(r"-?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?", text):
        return None
    return float(text.replace(",", ""))


def py_label(text):
    if text is None:
        return None
    t = text.lower()
    return True if t in ("true", "1", "yes") else False if t in ("false", "0", "no") else None


def blank(text):
    if text is None:
        return None
    t = text.strip(" ")
    return t or None


TEXT_CASES = [
    "2024-10-05 13:04:11.123456", "2024-10-05 13:04:11", "2024-10-05T13:04:11Z", "2024-10-05T13:04:11.5Z",
    "05/10/2024 13:04", "31/02/2024 10:00", "2024-02-30 10:00:00", "2024-10-05 24:00:00", "2024-10-05 13:04:60",
    "", "N/A", None, "  2024-10-05 13:04:11  ", "2024-10-05 13:04:11.1234567", "1,234.50", "1234.50", " 12.5 ",
    "12,34.5", "-3.25", "1.2.3", "true", "TRUE", "1", "0", "yes", "No", "maybe",
]


def test_parsers_match_plain_python_rules(spark):
    rows = [(i, dt.datetime(2024, 1, 1), "f", None, c, None, None, c, None, None, c) for i, c in enumerate(TEXT_CASES)]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    got = {r["feed_offset"]: r for r in FD.type_records(df).collect()}
    for i, c in enumerate(TEXT_CASES):
        assert got[i]["timestamp"] == py_timestamp(blank(c)), c
        assert got[i]["amount"] == py_amount(blank(c)), c
        assert got[i]["is_flagged"] == py_label(blank(c)), c


def test_typing_the_delivered_feed(spark, odd_dir):
    raw = {r["feed_offset"]: r for r in feed(spark, odd_dir).collect()}
    typed = FD.type_records(feed(spark, odd_dir)).collect()
    assert len(typed) == len(raw)
    for r in typed:
        src = raw[r["feed_offset"]]
        assert r["timestamp"] == py_timestamp(blank(src["timestamp"]))
        assert r["amount"] == py_amount(blank(src["amount"]))
        assert r["is_flagged"] == py_label(blank(src["is_flagged"]))
        tid = blank(src["transaction_id"])
        assert r["transaction_id"] == (tid.lower() if tid else None)
        assert r["account_number"] == blank(src["account_number"])


def test_validation_reasons(spark, odd_dir):
    checked = FD.validate(feed(spark, odd_dir)).collect()
    for r in checked:
        if r["transaction_id"] is None:
            want = "missing_id"
        elif r["timestamp"] is None:
            want = "bad_timestamp"
        elif r["account_number"] is None:
            want = "missing_account"
        elif r["transaction_type"] not in ("DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT"):
            want = "bad_type"
        elif r["amount"] is None:
            want = "bad_amount"
        else:
            want = None
        assert r["reject_reason"] == want
        assert r["is_valid"] == (want is None)
    assert {r["reject_reason"] for r in checked} >= {None, "bad_timestamp"}


def brute_force_merge(target_rows, checked_rows):
    winners = {}
    for r in checked_rows:
        if not r["is_valid"]:
            continue
        key = (r["received_at"], r["feed_offset"])
        cur = winners.get(r["transaction_id"])
        if cur is None or key > cur[0]:
            winners[r["transaction_id"]] = (key, tuple(r[c] for c in TRANSACTION_COLUMNS))
    kept = [tuple(r) for r in target_rows if r["transaction_id"] not in winners]
    return kept + [w[1] for w in winners.values()]


@pytest.fixture(scope="module")
def merged_setup(spark, odd_dir):
    target = transactions(spark, odd_dir)
    checked = FD.validate(feed(spark, odd_dir))
    valid = FD.valid_records(checked)
    merged = M.merge_feed(target, valid)
    return target, checked, valid, merged


def test_merge_equals_brute_force(merged_setup):
    target, checked, _, merged = merged_setup
    want = brute_force_merge(target.collect(), checked.collect())
    assert bag(merged.collect()) == bag(want)


def test_merge_is_idempotent(spark, merged_setup):
    _, _, valid, merged = merged_setup
    again = M.merge_feed(merged, valid)
    assert bag(again.collect()) == bag(merged.collect())
    ids = [r["transaction_id"] for r in valid.select("transaction_id").distinct().collect()]
    counts = {r["transaction_id"]: r["n"] for r in merged.groupBy("transaction_id").agg(F.count("*").alias("n")).collect()}
    assert all(counts[i] == 1 for i in ids)


def test_updated_assessment_equals_full_rescore(spark, merged_setup, scratch):
    target, _, valid, merged = merged_setup
    path = f"{scratch}/assessment"
    export_by_date(score(target), path, replace_all=True)
    merged_path = f"{scratch}/merged"
    merged.write.parquet(merged_path)
    merged_back = spark.read.schema(TRANSACTION_SCHEMA).parquet(merged_path)
    want = bag(score(merged_back).collect())
    for _ in range(2):  # a second run after a stop changes nothing
        M.update_assessment(path, merged_back, M.changed_rows(target, FD.latest_per_id(valid)))
        assert bag(spark.read.parquet(path).drop("event_date").collect()) == want


def test_only_reached_dates_are_rewritten(spark, scratch):
    def row(i, *time, account="A"):
        return (i, dt.datetime(2024, 3, *time) if time else None, account, "PAYMENT", 5.0, "M", None, False)

    def files():
        return {f.name for f in pathlib.Path(path).glob("event_date=*/*.parquet")}

    path = f"{scratch}/assessment"
    kept = [row("a", 1, 12), row("b", 5, 0, 10), row("c", 5, 0, 20), row("d", 9, 9)]
    before = spark.createDataFrame([*kept, row("x", 7, 1), row("y")], TRANSACTION_SCHEMA)
    export_by_date(score(before), path, replace_all=True)
    old = files()
    # x moves to the hour before b and c, where it completes a rapid series; y gets a time
    moved = [row("x", 4, 23, 30), row("y", 9, 10)]
    after = spark.createDataFrame([*kept, *moved], TRANSACTION_SCHEMA)
    changes = spark.createDataFrame([row("x", 7, 1), row("y"), *moved], TRANSACTION_SCHEMA)
    M.update_assessment(path, after, changes)
    got = spark.read.parquet(path)
    assert bag(got.drop("event_date").collect()) == bag(score(after).collect())
    assert {r["transaction_id"] for r in got.where("rapid_tx_flag").collect()} == {"c"}
    assert len(old & files()) == 1  # the first of March


def test_assessment_loses_the_last_row_without_a_time(spark, scratch):
    def rows(*given):
        return spark.createDataFrame([(i, t, "A", "PAYMENT", 5.0, "M", None, False) for i, t in given], TRANSACTION_SCHEMA)

    path, noon = f"{scratch}/assessment", dt.datetime(2024, 3, 1, 12)
    before, after = rows(("a", noon), ("y", None)), rows(("a", noon), ("y", noon))
    export_by_date(score(before), path, replace_all=True)
    M.update_assessment(path, after, rows(("y", None), ("y", noon)))
    assert bag(spark.read.parquet(path).drop("event_date").collect()) == bag(score(after).collect())


def test_an_update_counts_the_rows_of_its_days_once(spark, scratch):
    start = F.lit("2024-03-01 23:30:00").cast("timestamp_ntz")
    given = {c: F.col("id") for c in ("transaction_id", "account_number", "amount")}
    given["timestamp"] = F.when(F.col("id") > 0, start + F.make_dt_interval(hours=(F.col("id") % 50).cast("int")))
    txns = spark.range(200).select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA.fields]
    )
    path = f"{scratch}/assessment"
    export_by_date(score(txns), path, replace_all=True)
    read = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    M.update_assessment(path, txns.mapInArrow(passed, TRANSACTION_SCHEMA), txns)
    assert read.value == 4 * 200  # once to count the days, three times to score
    assert bag(spark.read.parquet(path).drop("event_date").collect()) == bag(score(txns).collect())


@pytest.mark.parametrize("hours", [1, 24, 60])
def test_rows_reaching_a_day_are_those_whose_window_touches_it(spark, hours):
    start = dt.datetime(2024, 3, 8)
    times = [start + dt.timedelta(hours=h, microseconds=us) for h in range(-80, 30) for us in (-1, 0)] + [None]
    txns = spark.createDataFrame([(str(i), t, "A", None, None, None, None, None) for i, t in enumerate(times)], TRANSACTION_SCHEMA)
    rules = DEFAULT_RULES.with_changes(rapid_window_seconds=hours * 3600)
    day = (start - dt.datetime(1970, 1, 1)).days
    timed = {t for t in times if t and t < start + dt.timedelta(days=1) and t + dt.timedelta(hours=hours) >= start}
    for days, want in (([day], timed), ([day, None], timed | {None}), ([None], {None}), ([], set())):
        assert {r["timestamp"] for r in M.rows_reaching(txns, days, rules).collect()} == want


def test_load_if_absent_keeps_the_first_load(spark, odd_dir, scratch):
    typed = FD.type_records(feed(spark, odd_dir))
    path = f"{scratch}/transactions"
    load_if_absent(typed, path)
    first = bag(spark.read.parquet(path).collect())
    load_if_absent(typed.limit(3), path)
    assert bag(spark.read.parquet(path).collect()) == first
    assert sum(first.values()) == typed.count()
    load_if_absent(typed.limit(3), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 3


def test_scores_are_gathered_by_day_in_one_shuffle(spark):
    day = F.make_interval(days=(F.col("id") % 20).cast("int"))
    given = {c: F.col("id") for c in ("transaction_id", "account_number", "amount")}
    given["timestamp"] = F.lit("2024-03-01 23:30:00").cast("timestamp_ntz") + day
    txns = spark.range(2000).select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA.fields]
    )
    scored = M.score_by_day(txns)
    placed = scored.select(F.to_date("timestamp").alias("day"), F.spark_partition_id().alias("task")).distinct()
    assert placed.count() == 20
    assert bag(scored.collect()) == bag(score(txns).collect())

"""The feed stream against the batch jobs it must agree with, across a stop
and restart in the middle of the deliveries."""

import datetime
import threading

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_close, bag
from txrisk.operators import evaluation as EV
from txrisk.operators.scoring import score
from txrisk.plans import reports as RP
from txrisk.schema import FEED_SCHEMA
from txrisk.settings import RuleSet
from txrisk.sources import feed as FD
from txrisk.sources.tables import feed
from txrisk.streaming import feed_stream as FS


def deliver(records, folder, lo, hi, files):
    width = max(1, (hi - lo + files) // files)
    for start in range(lo, hi + 1, width):
        chunk = records.where((F.col("feed_offset") >= start) & (F.col("feed_offset") < start + width))
        chunk.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def streamed(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    folder = f"{root}/deliveries"
    records = feed(spark, odd_dir)
    lo, hi = records.agg(F.min("feed_offset"), F.max("feed_offset")).first()
    mid = (lo + hi) // 2
    layout = FS.StreamLayout(f"{root}/state")
    deliver(records.where(F.col("feed_offset") <= mid), folder, lo, mid, 3)
    FS.run_to_completion(spark, folder, layout, files_per_batch=2)
    # the stream stopped; more deliveries arrive and it is started again
    deliver(records.where(F.col("feed_offset") > mid), folder, mid + 1, hi, 3)
    FS.run_to_completion(spark, folder, layout, files_per_batch=2)
    firsts = FD.first_per_id(FD.valid_records(FD.validate(records)))
    expected = score(firsts.drop("feed_offset", "received_at"), keep_count=True)
    return layout, firsts, expected


def test_ingested_is_first_valid_delivery_per_id(spark, streamed):
    layout, firsts, _ = streamed
    got = FS.ingested_rows(spark, layout)
    assert bag(got.collect()) == bag(firsts.collect())
    assert got.select("transaction_id").distinct().count() == got.count()


def test_latest_scores_equal_batch_scoring(spark, streamed):
    layout, _, expected = streamed
    assert bag(FS.latest_scores(spark, layout).collect()) == bag(expected.drop("tx_count_1h").collect())


def test_summaries_equal_batch(spark, streamed):
    layout, _, expected = streamed
    txns = expected.select("timestamp", "amount")
    assert_rows_close(FS.daily_volume(spark, layout).collect(), RP.daily_volume(txns).collect())
    assert_rows_close(FS.risk_level_summary(spark, layout).collect(), EV.risk_level_summary(expected).collect())


def test_alerts_once_with_final_values(spark, streamed):
    layout, _, expected = streamed
    rapid = FS.rapid_alerts(spark, layout)
    want = expected.where("rapid_tx_flag").select("transaction_id", "account_number", "timestamp", "tx_count_1h")
    assert bag(rapid.collect()) == bag(want.collect())
    high = FS.high_risk_alerts(spark, layout)
    assert bag(high.collect()) == bag(RP.high_risk(expected).collect())


def test_quarantine_holds_every_invalid_record(spark, odd_dir, streamed):
    layout, _, _ = streamed
    q = spark.read.option("basePath", layout.sink("quarantine")).parquet(layout.sink("quarantine"))
    want = FD.rejected_records(FD.validate(feed(spark, odd_dir)))
    assert q.count() == want.count()
    assert q.where(F.col("reject_reason").isNull()).count() == 0


def test_csv_deliveries(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("csvstream"))
    records = feed(spark, odd_dir)
    lo, hi = records.agg(F.min("feed_offset"), F.max("feed_offset")).first()
    width = (hi - lo + 3) // 3
    for start in range(lo, hi + 1, width):
        chunk = records.where((F.col("feed_offset") >= start) & (F.col("feed_offset") < start + width))
        (
            chunk.coalesce(1)
            .write.mode("append")
            .option("header", "true")
            .option("escape", '"')
            .option("timestampNTZFormat", FS.CSV_TIME_FORMAT)
            .csv(f"{root}/deliveries")
        )
    layout = FS.StreamLayout(f"{root}/state")
    FS.run_to_completion(spark, f"{root}/deliveries", layout, files_per_batch=2, file_format="csv")
    firsts = FD.first_per_id(FD.valid_records(FD.validate(records)))
    assert bag(FS.ingested_rows(spark, layout).collect()) == bag(firsts.collect())
    # the batch reader sees the same records (text blanks and nulls both type to null)
    typed = FD.type_records(FD.read_feed_folder(spark, f"{root}/deliveries", "csv"), keep_delivery=True)
    assert bag(typed.collect()) == bag(FD.type_records(records, keep_delivery=True).collect())


def test_long_rule_window_and_extreme_dates(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("longwindow"))
    times = ["2024-03-01 10:00:00", "9999-12-31 23:30:00", "2024-03-03 10:00:00", "0000-01-01 00:10:00", "2024-03-05 10:00:00"]
    received = datetime.datetime(2024, 3, 6)
    for i, time in enumerate(times):
        record = (i, received, "f", f"id{i}", time, "A", "PAYMENT", "10.00", "M", None, "false")
        spark.createDataFrame([record], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/deliveries")
    layout, rules = FS.StreamLayout(f"{root}/state"), RuleSet(rapid_window_seconds=5 * 86400)
    FS.run_to_completion(spark, f"{root}/deliveries", layout, files_per_batch=2, rules=rules)
    scores = FS.latest_scores(spark, layout, with_count=True).select("transaction_id", "tx_count_1h", "rapid_tx_flag")
    assert {tuple(r) for r in scores.collect()} == {
        ("id0", 1, False), ("id1", 1, False), ("id2", 2, False), ("id3", 1, False), ("id4", 3, True)
    }


def test_a_batch_writes_each_date_in_one_small_file(spark, tmp_path):
    layout = FS.StreamLayout(str(tmp_path))
    day = F.date_add(F.lit("2024-03-01").cast("date"), (F.col("id") % 20).cast("int"))
    FS._write_batch(spark.range(0, 4000, 1, 8).withColumn("event_date", day), layout, "ingested", 0, ["event_date"])
    files = list(tmp_path.glob("ingested/batch_id=0/event_date=*/*.parquet"))
    assert len(files) == 20
    assert spark.read.parquet(f"{tmp_path}/ingested/batch_id=0").count() == 4000


def test_a_late_record_rescores_only_the_rows_that_count_it(spark, tmp_path):
    received = datetime.datetime(2024, 3, 1, 12)
    layout = FS.StreamLayout(f"{tmp_path}/state")
    for i, times in enumerate((["10:05", "10:50", "11:40"], ["10:20"])):
        rows = [(10 * i + k, received, "f", t, f"2024-03-01 {t}:00", "A", "PAYMENT", "1", "M", None, "0") for k, t in enumerate(times)]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/deliveries")
        FS.run_to_completion(spark, f"{tmp_path}/deliveries", layout)
    second = spark.read.parquet(f"{layout.sink('scored')}/batch_id=1")
    assert {tuple(r) for r in second.select("transaction_id", "tx_count_1h").collect()} == {("10:20", 2), ("10:50", 3)}


def test_alerts_and_level_changes_are_written_at_the_same_time(spark, tmp_path, monkeypatch):
    write, sinks = FS._write_batch, {"rapid_alerts", "high_alerts", "level_changes"}
    together = threading.Barrier(len(sinks), timeout=60)

    def write_once_all_wait(df, layout, name, *args, **kwargs):
        if name in sinks:
            together.wait()
        write(df, layout, name, *args, **kwargs)

    monkeypatch.setattr(FS, "_write_batch", write_once_all_wait)
    record = (0, datetime.datetime(2024, 3, 1, 12), "f", "id0", "2024-03-01 10:00:00", "A", "PAYMENT", "1", "M", None, "0")
    spark.createDataFrame([record], FEED_SCHEMA).write.parquet(f"{tmp_path}/deliveries")
    layout = FS.StreamLayout(f"{tmp_path}/state")
    FS.run_to_completion(spark, f"{tmp_path}/deliveries", layout)
    assert FS.risk_level_summary(spark, layout).first()["count"] == 1

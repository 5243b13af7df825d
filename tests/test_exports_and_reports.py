"""CSV round trip, partitioned export, report formatting and golden values."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from tests.conftest import bag
from txrisk.operators import evaluation as EV
from txrisk.plans import export as EX
from txrisk.plans import reports as RP
from txrisk.schema import TRANSACTION_SCHEMA
from txrisk.sources import csv_io

# Made-up rows for the test: text with commas, quotes, line breaks,
# non-ASCII letters, empty strings next to nulls, microseconds and doubles.
TRICKY = [
    ("a,1", dt.datetime(2024, 1, 1, 0, 0, 0, 1), 'ACCT-"7"', "PAYMENT", 0.1 + 0.2, 'Café "Zoë", Ltd', "", True),
    ("b\n2", dt.datetime(2024, 1, 1, 0, 0, 0), " ACCT-1 ", "transfer", -12.3456, None, "ACCT-2", False),
    ("c", None, None, None, None, "", None, None),
    ("d", dt.datetime(2024, 12, 31, 23, 59, 59, 999999), "ACCT-3", "DEPOSIT", 99999999.99, "x" * 500, "\\", None),
    ("d", dt.datetime(2024, 12, 31, 23, 59, 59, 999999), "ACCT-3", "DEPOSIT", 99999999.99, "x" * 500, "\\", None),
]


def test_csv_round_trip_is_lossless(spark, scratch):
    df = spark.createDataFrame(TRICKY, TRANSACTION_SCHEMA)
    back = EX.export_csv(df, f"{scratch}/csv")
    assert bag(back.collect()) == bag(df.collect())
    again = EX.export_csv(df.limit(1), f"{scratch}/csv")
    assert again.count() == 1


def test_csv_files_are_in_time_order(spark, scratch):
    rows = [(str(i), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=(i * 37) % 500), "A", "DEPOSIT", 1.0, None, None, False)
            for i in range(200)]
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA).repartition(5)
    csv_io.write_csv(df, f"{scratch}/ordered")
    times = []
    for f in sorted(glob.glob(f"{scratch}/ordered/part-*.csv")):
        with open(f, encoding="utf-8") as fh:
            times += [line.split(",")[1] for line in fh.read().splitlines()[1:]]
    assert times == sorted(times) and len(times) == 200


def test_export_by_date_replaces_only_written_dates(spark, scratch):
    from txrisk.operators.scoring import score

    rows = [(str(i), dt.datetime(2024, 1, 1 + i % 3, 12), "A", "DEPOSIT", 1.0, None, None, False) for i in range(9)]
    rows.append(("n", None, "A", "DEPOSIT", 1.0, None, None, False))
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    path = f"{scratch}/by_date"
    first = EX.export_by_date(score(df), path)
    assert first.count() == 10
    assert first.where(F.col("event_date").isNull()).count() == 1
    day1 = df.where(F.col("timestamp") < dt.datetime(2024, 1, 2)).limit(1)
    second = EX.export_by_date(score(day1), path)
    assert second.count() == 1 + 3 + 3 + 1
    assert {r["event_date"] for r in second.collect()} == {dt.date(2024, 1, d) for d in (1, 2, 3)} | {None}


# Six high-risk alerts with known scores and fired rules: time, type, amount, score, reasons.
GOLDEN = [
    (dt.datetime(2025, 1, 30, 2, 31, 27, 867541), "PAYMENT", 2672.35, 65, "Odd Hours, Suspicious Merchant"),
    (dt.datetime(2024, 12, 28, 1, 28, 58, 867541), "TRANSFER", 74335.19, 55, "Large Amount, Odd Hours"),
    (dt.datetime(2025, 1, 1, 1, 14, 53, 867541), "TRANSFER", 80209.08, 55, "Large Amount, Odd Hours"),
    (dt.datetime(2025, 2, 9, 3, 53, 10, 867541), "TRANSFER", 15231.78, 55, "Large Amount, Odd Hours"),
    (dt.datetime(2025, 2, 10, 3, 15, 33, 867541), "WITHDRAWAL", 31570.87, 55, "Large Amount, Odd Hours"),
    (dt.datetime(2025, 3, 11, 2, 24, 23, 867541), "TRANSFER", 34508.48, 55, "Large Amount, Odd Hours"),
]


def test_golden_alerts(spark):
    from txrisk.operators.scoring import score

    rows = [
        (f"{i:08d}-0000-0000-0000-000000000000", ts, f"ACCT-{i:08d}", typ, amt,
         "SUSPICIOUS-0001" if typ == "PAYMENT" else None, "ACCT-99999999" if typ == "TRANSFER" else None, True)
        for i, (ts, typ, amt, _, _) in enumerate(GOLDEN)
    ]
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    out = RP.explain_alerts(RP.top_alerts(score(df), 10)).orderBy("alert_rank").collect()
    assert [(r["risk_score"], r["reasons"], r["known_fraud_text"]) for r in out] == [(g[3], g[4], "Yes") for g in GOLDEN]
    assert out[0]["time_text"] == "2025-01-30 02:31:27.867541"
    assert out[0]["amount_text"] == "$2672.35"
    assert out[0]["short_id"] == "00000000..."


def test_golden_metrics(spark):
    rows = [("HIGH", True)] * 6 + [("LOW", True)] * 44 + [("LOW", False)] * 950
    df = spark.createDataFrame(rows, "risk_level string, known_fraud boolean")
    m = EV.detection_metrics(df).collect()[0]
    assert (m["true_positives"], m["false_positives"], m["false_negatives"], m["true_negatives"]) == (6, 0, 44, 950)
    assert round(m["precision"], 2) == 1.0 and round(m["recall"], 2) == 0.12 and round(m["f1_score"], 2) == 0.21
    assert m["precision_above_target"] and not m["recall_above_target"]
    outcomes = {r["detection_result"] for r in EV.detection_counts(df).collect()}
    assert "False Positive" not in outcomes


def test_text_formats(spark):
    from txrisk.functions import formatting as T

    df = spark.createDataFrame(
        [(2.675, dt.datetime(2024, 1, 1, 0, 0, 0)), (-0.125, dt.datetime(2024, 1, 1, 0, 0, 0, 120000)),
         (1234567.5, None), (None, dt.datetime(2024, 3, 10, 2, 30))],
        "a double, ts timestamp_ntz",
    )
    out = df.select(T.money_text(F.col("a")).alias("m"), T.time_text(F.col("ts")).alias("t")).collect()
    assert [r["m"] for r in out] == ["$2.67", "$-0.12", "$1234567.50", None]
    assert [r["t"] for r in out] == ["2024-01-01 00:00:00", "2024-01-01 00:00:00.120000", None, "2024-03-10 02:30:00"]


def test_csv_schema_inference_is_opt_in(spark, scratch):
    df = spark.createDataFrame(TRICKY[:2], TRANSACTION_SCHEMA)
    csv_io.write_csv(df, f"{scratch}/infer")
    inferred = csv_io.read_csv(spark, f"{scratch}/infer", schema=None)
    types = dict(inferred.dtypes)
    assert types["amount"] == "double" and types["is_flagged"] == "boolean"
    assert inferred.count() == 2


def test_scoring_run_stores_tables_and_sql_reads_them(spark, odd_dir, scratch):
    from txrisk.jobs.tables import adhoc_sql
    from txrisk.plans.analysis import run_risk_analysis
    from txrisk.sources.tables import transactions

    txns = transactions(spark, odd_dir)
    tables = run_risk_analysis(spark, txns, scratch, show_summaries=False)
    n = txns.count()
    assert tables.enriched_rows == n
    counts = adhoc_sql(
        spark,
        odd_dir,
        "SELECT (SELECT count(*) FROM risk_assessment) AS a, (SELECT count(*) FROM transaction_velocity) AS v, "
        "(SELECT count(*) FROM enriched_transactions) AS e",
        stored_dir=scratch,
    ).first()
    assert (counts["a"], counts["v"], counts["e"]) == (n, n, n)

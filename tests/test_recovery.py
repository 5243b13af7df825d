"""Stopped writes, extreme dates and long rule windows."""

import datetime

from pyspark.sql import functions as F

from txrisk.functions.parsing import parse_amount, parse_timestamp
from txrisk.operators.velocity import running_totals, trailing_count
from txrisk.plans.analysis import load_if_absent
from txrisk.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from txrisk.sources.csv_io import read_outside_csv


def rows(spark, n):
    t = datetime.datetime(2024, 5, 1)
    return spark.createDataFrame(
        [(f"t{i}", t, "A", "PAYMENT", 1.0 * i, None, None, False) for i in range(n)], TRANSACTION_SCHEMA
    )


def test_half_written_table_is_loaded_again(spark, scratch):
    for left_behind in ("_temporary/0/x", "part-00000.parquet"):
        path = f"{scratch}/{left_behind[:5]}"
        rows(spark, 2).coalesce(1).write.parquet(path)
        # made up: the state in which a stopped write leaves its folder
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(marker, False)
        load_if_absent(rows(spark, 5), path)
        assert spark.read.parquet(path).count() == 5
        load_if_absent(rows(spark, 7), path)
        assert spark.read.parquet(path).count() == 5


def test_text_ending_in_a_line_break_is_no_number_or_time(spark):
    df = spark.createDataFrame([("12.5", "2024-01-01 10:00:00"), ("12.5\n", "2024-01-01 10:00:00\n")], "a string, t string")
    got = df.select(parse_amount(F.col("a")), parse_timestamp(F.col("t"))).collect()
    assert None not in tuple(got[0]) and tuple(got[1]) == (None, None)


def test_rows_without_time_are_counted_and_spread(spark):
    df = spark.range(1000).select(
        F.lit("A").alias("account_number"), F.lit(None).cast("timestamp_ntz").alias("timestamp"), F.col("id").cast("double").alias("amount")
    )
    counted = trailing_count(df, 3_600_000_000)
    assert {r["tx_count_1h"] for r in counted.collect()} == {1000} and counted.count() == 1000
    totals = running_totals(df).select("running_count", "running_amount").distinct().collect()
    assert [tuple(r) for r in totals] == [(None, None)]


def test_csv_of_another_program(spark, scratch):
    path = f"{scratch}/a.csv"
    # made up: two records as another program might write them
    text = (
        "transaction_id,timestamp,amount,account_number,transaction_type,merchant_code,recipient_account,is_flagged\n"
        't1,2025-01-30T02:31:27.867541,12.5,A,PAYMENT,"x ""y"", z",,true\n'
        't2,2025-01-30 02:31:27,,A,,"",B ,\n'
    )
    spark.createDataFrame([(text.rstrip("\n"),)], "value string").coalesce(1).write.text(path)
    got = {r.transaction_id: r for r in read_outside_csv(spark, path).collect()}
    assert got["t1"].timestamp == datetime.datetime(2025, 1, 30, 2, 31, 27, 867541)
    assert got["t1"].merchant_code == 'x "y", z' and got["t1"].is_flagged is True and got["t1"].recipient_account is None
    assert got["t2"].timestamp == datetime.datetime(2025, 1, 30, 2, 31, 27)
    assert got["t2"].merchant_code is None and got["t2"].recipient_account == "B " and got["t2"].amount is None


def test_csv_files_with_columns_in_different_order(spark, scratch):
    # made up: three files of one folder, two orders of columns
    orders = [TRANSACTION_COLUMNS, TRANSACTION_COLUMNS[::-1], TRANSACTION_COLUMNS]
    row = dict(zip(TRANSACTION_COLUMNS, ("", "2025-01-30 02:31:27", "A", "PAYMENT", "12.5", "M", "B", "true")))
    for i, columns in enumerate(orders):
        fields = row | {"transaction_id": f"t{i}"}
        text = ",".join(columns) + "\n" + ",".join(fields[c] for c in columns)
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(f"{scratch}/two orders")
    got = read_outside_csv(spark, f"{scratch}/two orders").collect()
    time = datetime.datetime(2025, 1, 30, 2, 31, 27)
    assert sorted(map(tuple, got)) == [(f"t{i}", time, "A", "PAYMENT", 12.5, "M", "B", True) for i in range(3)]


def test_time_text_is_parsed_once(spark):
    plan = spark.range(1).select(parse_timestamp(F.col("id").cast("string")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("timestamp_ntz") == 1 and "regexp_extract" not in plan


def test_rows_that_count_a_marked_row(spark):
    rows = [("A", 0, False), ("A", 30, True), ("A", 90, False), ("A", 91, False), ("B", 30, False), ("C", None, False), ("C", None, True), ("D", None, False)]
    df = spark.createDataFrame(rows, "account_number string, minute int, changed boolean").withColumn(
        "timestamp", F.expr("timestamp_ntz'2024-03-01 03:30:00' + make_dt_interval(0, 0, minute)")
    )
    got = trailing_count(df, 3_600_000_000, reached_by="changed").select("account_number", "minute", "tx_count_1h")
    assert sorted(map(tuple, got.collect()), key=str) == [("A", 30, 2), ("A", 90, 2), ("C", None, 2), ("C", None, 2)]

"""Continuous ingestion and scoring of delivered records.

One streaming query reads the delivery folder with the declared feed schema
and, per micro-batch, does all of the following with ordinary DataFrame
operations:

1. type and validate the records; invalid ones go to the quarantine sink;
2. keep the first delivery (lowest offset) of each transaction id not seen
   in an earlier batch, and append it to the ingested sink;
3. score the new rows, and once more the rows that have a new one in their
   trailing window, and append them to the scored sink; a late record thus
   raises the velocity of the rows after it, and flags only ever turn on;
4. append first-time rapid and HIGH alerts to their alert sinks;
5. append per-level count changes (each updated row leaves its previous
   level and joins its new one) and per-day volume changes.

Every sink is a Parquet folder partitioned by ``batch_id`` (and, for the
ingested, scored and alert sinks, by event date); each batch overwrites only
its own partition, and earlier state is read with ``batch_id < current``.
Reads of earlier rows, scores and alerts are pruned to the event dates the
batch touches, so a batch's work follows its own size, not the history's;
only the id check of step 2 reads one column of the whole ingested sink. A batch re-run after a failure therefore replaces
its partial output, and the checkpoint makes a restarted query continue with
the next unprocessed files, so nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions.calendar import epoch_micros
from txrisk.functions.rules import level_rank
from txrisk.operators.evaluation import ratio
from txrisk.operators.joins import MAX_BROADCAST_ROWS, has_at_most, lookup_join
from txrisk.operators.scoring import score
from txrisk.operators.sessions import GAP_MICROS, SESSION_COLUMNS, merge_sessions, single_sessions
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from txrisk.schema import ALERT_COLUMNS, ASSESSMENT_COLUMNS, FEED_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from txrisk.settings import DEFAULT_RULES, RuleSet
from txrisk.sources import feed as FD

_DAY_MICROS = 86_400_000_000
# How long after their event time records are expected to arrive.
LATEST_ARRIVAL_MICROS = 7 * _DAY_MICROS
# Time format of the delivery columns in CSV deliveries.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_BATCH = StructField("batch_id", LongType())


def _ddl(fields) -> StructType:
    return StructType(list(fields) + [_BATCH])


def _sink_schemas() -> dict:
    """Declared schemas of the sinks, partition column ``batch_id`` last."""
    txn = {f.name: f for f in TRANSACTION_SCHEMA.fields}
    delivery = list(FEED_SCHEMA.fields)[:3]
    assessed = [txn[c] if c in txn else StructField(c, BooleanType()) for c in ASSESSMENT_COLUMNS[:12]]
    alert = [txn["transaction_id"], txn["account_number"], txn["timestamp"]]
    session = [
        txn["account_number"],
        StructField("session_start", TimestampNTZType()),
        StructField("session_end", TimestampNTZType()),
        StructField("transaction_count", LongType()),
        StructField("total_amount", DoubleType()),
    ]
    return {
        "quarantine": _ddl(
            delivery + list(txn.values()) + [StructField("is_valid", BooleanType()), StructField("reject_reason", StringType())]
        ),
        "ingested": _ddl(delivery[:2] + list(txn.values()) + [StructField("event_date", DateType())]),
        "scored": _ddl(
            assessed
            + [
                StructField("risk_score", IntegerType()),
                StructField("risk_level", StringType()),
                StructField("tx_count_1h", LongType()),
                StructField("is_new", BooleanType()),
                StructField("event_date", DateType()),
            ]
        ),
        "rapid_alerts": _ddl(alert + [StructField("event_date", DateType())]),
        "high_alerts": _ddl(alert + [StructField("event_date", DateType())]),
        "closed_sessions": _ddl(session),
        "open_sessions": _ddl(session),
        "level_changes": _ddl([StructField("risk_level", StringType()), StructField("delta", LongType())]),
        "daily_changes": _ddl(
            [
                StructField("date", DateType()),
                StructField("transaction_count", LongType()),
                StructField("amount_sum", DecimalType(38, 10)),
                StructField("amount_count", LongType()),
            ]
        ),
    }


@dataclass(frozen=True)
class StreamLayout:
    """Where one streaming job keeps its checkpoint and sinks."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}"


def _write_batch(df: DataFrame, layout: StreamLayout, name: str, batch_id: int, partition_by=None) -> None:
    if partition_by:
        # the rows of a partition meet first (a large one in several tasks), so that
        # not every task writes a small file into every partition
        df = df.hint("rebalance", *map(F.col, partition_by))
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{layout.sink(name)}/batch_id={batch_id}")


def _read_sink(spark: SparkSession, layout: StreamLayout, name: str, before: int | None = None) -> DataFrame:
    """A sink's rows (all batches, or those before ``before``); empty when
    nothing was written yet. Read with the declared schema, never inferred."""
    path = layout.sink(name)
    schema = _sink_schemas()[name]
    try:
        df = spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], schema)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def _at_once(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run steps that don't need each other at the same time, so that the small
    ones use cores that others leave idle. Fails if one of them does."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


class FeedStreamProcessor:
    """The per-batch logic of the feed stream (see the module docstring)."""

    def __init__(self, layout: StreamLayout, rules: RuleSet = DEFAULT_RULES):
        self.layout = layout
        self.rules = rules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # parsed once, used by the quarantine and the ingest step
        checked = FD.validate(batch).persist()
        try:
            self._process(spark, checked, batch_id)
        finally:
            checked.unpersist()

    def _ingest(self, spark: SparkSession, checked: DataFrame, batch_id: int) -> DataFrame:
        """Steps 1 and 2; returns the stored new rows."""
        lay = self.layout
        valid = FD.valid_records(checked)
        # counted first, which parses the records for both steps
        few = has_at_most(valid, MAX_BROADCAST_ROWS)

        # 2. first delivery per id, unless an earlier batch already had the id
        seen = _read_sink(spark, lay, "ingested", before=batch_id).select("transaction_id")
        if few:
            # the history is only scanned: the few ids of the batch go to it
            seen = seen.join(F.broadcast(valid.select("transaction_id")), "transaction_id", "left_semi")
        firsts = FD.first_per_id(valid).join(seen, "transaction_id", "left_anti")
        new_rows = firsts.withColumn("event_date", F.to_date("timestamp"))
        _at_once(
            spark,
            lambda: _write_batch(FD.rejected_records(checked), lay, "quarantine", batch_id),
            lambda: _write_batch(new_rows, lay, "ingested", batch_id, partition_by=["event_date"]),
        )
        return _read_sink(spark, lay, "ingested").where(F.col("batch_id") == batch_id)

    def _process(self, spark: SparkSession, checked: DataFrame, batch_id: int) -> None:
        lay = self.layout
        new_rows = self._ingest(spark, checked, batch_id)

        # 3. rescore the rows that count a new one. They lie at most one window
        # after it and count rows up to one window before them, so the days that
        # far from a new row are read from the date-partitioned sinks.
        # Plain day numbers, since Python has no dates outside years 1 to 9999
        days = [r[0] for r in new_rows.select(F.unix_date("event_date")).distinct().collect()]
        reach = -(-self.rules.window_micros // _DAY_MICROS)
        span = sorted({d + delta for d in days for delta in range(-reach, reach + 1)})
        ingested = self._within(_read_sink(spark, lay, "ingested").where(F.col("batch_id") <= batch_id), span)
        inputs = ingested.select(*TRANSACTION_COLUMNS, (F.col("batch_id") == batch_id).alias("is_new"))
        dated = F.to_date("timestamp").alias("event_date")
        rescored = score(inputs, self.rules, keep_count=True, reached_by="is_new")
        daily = new_rows.groupBy(F.to_date("timestamp").alias("date")).agg(
            F.count(F.lit(1)).alias("transaction_count"),
            # exact decimal sums, so the mean does not depend on batching
            F.sum(F.col("amount").cast("decimal(38,10)")).alias("amount_sum"),
            F.count("amount").alias("amount_count"),
        )
        _at_once(
            spark,
            lambda: _write_batch(rescored.select("*", dated), lay, "scored", batch_id, partition_by=["event_date"]),
            lambda: _write_batch(daily, lay, "daily_changes", batch_id),
        )
        updated = (
            _read_sink(spark, lay, "scored").where(F.col("batch_id") == batch_id).drop("batch_id", "event_date")
        )
        # earlier versions of the updated rows share their dates: prune by them
        earlier = self._within(_read_sink(spark, lay, "scored", before=batch_id), span)

        # 4. first-time alerts
        def alert(sink: str, cond: Column) -> None:
            fresh = updated.where(cond).select("transaction_id", "account_number", "timestamp", dated)
            before = self._within(_read_sink(spark, lay, sink, before=batch_id), span)
            fresh = fresh.join(before.select("transaction_id"), "transaction_id", "left_anti")
            _write_batch(fresh, lay, sink, batch_id, partition_by=["event_date"])

        # 5. level changes; the volume changes are stored with the scores
        plus = updated.groupBy("risk_level").agg(F.count(F.lit(1)).alias("delta"))
        previous = (
            earlier.join(updated.where("not is_new").select("transaction_id"), "transaction_id", "left_semi")
            .groupBy("transaction_id")
            .agg(F.max_by("risk_level", "batch_id").alias("risk_level"))
        )
        minus = previous.groupBy("risk_level").agg((-F.count(F.lit(1))).alias("delta"))
        changes = plus.unionByName(minus).groupBy("risk_level").agg(F.sum("delta").cast("bigint").alias("delta"))
        _at_once(
            spark,
            lambda: alert("rapid_alerts", F.col("rapid_tx_flag")),
            lambda: alert("high_alerts", F.col("risk_level") == "HIGH"),
            lambda: _write_batch(changes, lay, "level_changes", batch_id),
        )

    @staticmethod
    def _within(df: DataFrame, days: list[int]) -> DataFrame:
        """Rows of the event-date partitions with the given day numbers only."""
        return df.where(F.unix_date("event_date").isin(days)) if days else df.where(F.lit(False))


class AccountSessionProcessor(FeedStreamProcessor):
    """Groups each account's ingested rows into sessions of activity.

    The state are the open sessions: those that a record arriving at most a
    week after its event time can still extend. Each batch merges its rows with
    the state of the batch before, appends the sessions that can't change any
    more to the closed ones and stores the rest. Two folders take turns, so a
    batch that is run again finds the state it started from. One row without an
    account is stored with each state, since even an empty one must be known as
    the latest.

    A record that arrives later than expected isn't lost: it forms a session
    that :func:`account_sessions` joins to the closed ones around it.
    """

    def _process(self, spark: SparkSession, checked: DataFrame, batch_id: int) -> None:
        rows = single_sessions(self._ingest(spark, checked, batch_id))
        if batch_id > 0:
            before = spark.read.schema(_sink_schemas()["open_sessions"]).parquet(self._state(batch_id - 1))
            rows = rows.unionByName(before.where("account_number is not null").select(*SESSION_COLUMNS))
        arrived = checked.agg(F.max(epoch_micros("received_at"))).first()[0]
        final = F.lit(False)
        if arrived is not None:
            final = epoch_micros("session_end") < arrived - LATEST_ARRIVAL_MICROS - GAP_MICROS
        merged = merge_sessions(rows).withColumn("final", final).persist()
        try:
            _write_batch(merged.where("final").drop("final"), self.layout, "closed_sessions", batch_id)
            mark = spark.createDataFrame([(None,) * len(SESSION_COLUMNS)], merged.drop("final").schema)
            state = merged.where("not final").drop("final").unionByName(mark)
            state.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(self._state(batch_id))
        finally:
            merged.unpersist()

    def _state(self, batch_id: int) -> str:
        return f"{self.layout.sink('open_sessions')}/turn={batch_id % 2}"


def start(
    spark: SparkSession,
    delivery_folder: str,
    layout: StreamLayout,
    rules: RuleSet = DEFAULT_RULES,
    files_per_batch: int = 4,
    available_now: bool = True,
    file_format: str = "parquet",
    processor: type[FeedStreamProcessor] = FeedStreamProcessor,
):
    """Start the feed stream over ``delivery_folder``; returns the query.

    Delivered files carry the feed schema (the delivery offset and time, the
    source file and the eight text fields), as Parquet or as CSV with a
    header; they are read with that declared schema, never an inferred one.
    Files are taken in arrival order, ``files_per_batch`` per micro-batch.
    With ``available_now`` the query processes every file present and stops,
    which suits scheduled runs; otherwise it keeps watching the folder.
    ``processor`` says what is done with each batch.
    """
    if file_format not in ("parquet", "csv"):
        raise ValueError("file_format must be 'parquet' or 'csv'")
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv":
        reader = (
            reader.option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("timestampNTZFormat", CSV_TIME_FORMAT)
        )
    source = reader.format(file_format).load(delivery_folder)
    writer = source.writeStream.foreachBatch(processor(layout, rules)).option(
        "checkpointLocation", layout.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_completion(spark: SparkSession, delivery_folder: str, layout: StreamLayout, **kwargs) -> None:
    q = start(spark, delivery_folder, layout, available_now=True, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# Final views of the sinks.


def ingested_rows(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    df = _read_sink(spark, layout, "ingested")
    return df.select("feed_offset", "received_at", *TRANSACTION_COLUMNS)


def latest_scores(spark: SparkSession, layout: StreamLayout, with_count: bool = False) -> DataFrame:
    """The latest emitted state of each transaction id."""
    df = _read_sink(spark, layout, "scored")
    cols = list(ASSESSMENT_COLUMNS) + (["tx_count_1h"] if with_count else [])
    # few rows are scored again, so only those are looked up
    again = df.where("is_new is not true").groupBy("transaction_id").agg(F.max("batch_id").alias("latest"))
    return lookup_join(df, again, "transaction_id").where("latest is null or batch_id = latest").select(*cols)


def daily_volume(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    df = _read_sink(spark, layout, "daily_changes")
    return (
        df.groupBy("date")
        .agg(
            F.sum("transaction_count").cast("bigint").alias("transaction_count"),
            F.sum("amount_sum").alias("_s"),
            F.sum("amount_count").alias("_n"),
        )
        .select(
            "date",
            "transaction_count",
            F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n").cast("double")).alias("avg_amount"),
        )
        .orderBy("date")
    )


def rapid_alerts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    alerts = _read_sink(spark, layout, "rapid_alerts").select("transaction_id")
    final = latest_scores(spark, layout, with_count=True)
    return final.join(alerts, "transaction_id", "left_semi").select(
        "transaction_id", "account_number", "timestamp", "tx_count_1h"
    )


def high_risk_alerts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    alerts = _read_sink(spark, layout, "high_alerts").select("transaction_id")
    return latest_scores(spark, layout).join(alerts, "transaction_id", "left_semi").select(*ALERT_COLUMNS)


def risk_level_summary(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    df = _read_sink(spark, layout, "level_changes")
    counts = df.groupBy("risk_level").agg(F.sum("delta").cast("bigint").alias("count")).where(F.col("count") > 0)
    # the total runs over the at most three level rows
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        "risk_level", "count", ratio(F.col("count") * F.lit(100), total).alias("percentage")
    ).orderBy(level_rank(F.col("risk_level")))


def account_sessions(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """All sessions so far, closed and open, of an
    :class:`AccountSessionProcessor` stream."""
    states = _read_sink(spark, layout, "open_sessions")
    latest = states.agg(F.max("batch_id")).first()[0]
    still_open = states.where((F.col("batch_id") == latest) & F.col("account_number").isNotNull())
    closed = _read_sink(spark, layout, "closed_sessions")
    return merge_sessions(closed.select(*SESSION_COLUMNS).unionByName(still_open.select(*SESSION_COLUMNS)))

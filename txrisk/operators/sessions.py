"""Sessions of account activity, in a form that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.calendar import epoch_micros

SESSION_COLUMNS = ("account_number", "session_start", "session_end", "transaction_count", "total_amount")
GAP_MICROS = 3_600_000_000


def single_sessions(txns: DataFrame) -> DataFrame:
    """Each transaction as a session of its own."""
    return txns.select(
        "account_number", F.col("timestamp").alias("session_start"), F.col("timestamp").alias("session_end"),
        F.lit(1).cast("bigint").alias("transaction_count"), F.col("amount").alias("total_amount"),
    )


def merge_sessions(sessions: DataFrame, gap_micros: int = GAP_MICROS) -> DataFrame:
    """Join the sessions of an account that lie at most ``gap_micros`` apart.

    The result doesn't depend on how transactions were grouped before, as long
    as each group belongs to one session. Sessions that start in the same
    stretch of ``gap_micros`` always belong together, so they are summed up
    first and the window holds one row per account and stretch at most.
    """
    sums = (
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("transaction_count").alias("transaction_count"), F.sum("total_amount").alias("total_amount"),
    )
    stretch = F.floor(epoch_micros("session_start") / gap_micros).alias("stretch")
    summed = sessions.groupBy("account_number", stretch).agg(*sums)
    in_order = Window.partitionBy("account_number").orderBy("stretch")
    latest_end = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = epoch_micros("session_start") - epoch_micros("latest_end")
    starts = F.coalesce(pause > gap_micros, F.lit(True)).cast("int")
    numbered = summed.withColumn("latest_end", latest_end).withColumn("starts", starts)
    numbered = numbered.withColumn("session", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("account_number", "session").agg(*sums).select(*SESSION_COLUMNS)

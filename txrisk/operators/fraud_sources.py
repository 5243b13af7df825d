"""Merchants at which payment details may have been stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.calendar import epoch_micros
from txrisk.sources.staging import stage

DAY_MICROS = 86_400_000_000


def fraud_source_merchants(txns: DataFrame, days_after: int = 30) -> DataFrame:
    """Per merchant, how many of its paying accounts had known fraud soon after.

    A visit is an unflagged payment with merchant, account and time. It is
    followed by fraud if its account has a flagged row of any type later, at
    most ``days_after`` days. ``account_count`` are the accounts with a visit,
    ``hit_count`` those with one that was followed by fraud, and
    ``expected_hits`` what the merchant would have at the share of all merchants
    together. Repeated rows change nothing.

    Visits and frauds are first summed up by day: of an account's visits to a
    merchant on one day, the earliest is the one before most of that day's
    frauds, and the latest the one nearest to the next. No window or join key
    then holds more than an account's days or one day's merchants.
    """
    rows = txns.where("account_number is not null and timestamp is not null").withColumn("time", epoch_micros("timestamp"))
    rows = rows.withColumn("day", F.floor(F.col("time") / DAY_MICROS))
    visits = (
        rows.where("transaction_type = 'PAYMENT' and merchant_code is not null and not coalesce(is_flagged, false)")
        .groupBy("merchant_code", "account_number", "day")
        .agg(F.min("time").alias("earliest"), F.max("time").alias("latest"))
    )
    fraud_time = F.when(F.col("is_flagged"), F.col("time"))
    days = rows.groupBy("account_number", "day").agg(F.min(fraud_time).alias("first"), F.max(fraud_time).alias("last"))
    later_days = Window.partitionBy("account_number").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("next", F.min("first").over(later_days)).where("last is not null or next is not null")

    same_day = F.col("last") > F.col("earliest")
    later_day = F.col("next") - F.col("latest") <= days_after * DAY_MICROS
    followed = F.coalesce(same_day, F.lit(False)) | F.coalesce(later_day, F.lit(False))
    accounts = (
        visits.join(days, ["account_number", "day"], "left")
        .groupBy("merchant_code", "account_number")
        .agg(F.bool_or(followed).alias("hit"))
    )
    merchants = stage(
        accounts.groupBy("merchant_code").agg(F.count("*").alias("account_count"), F.count_if("hit").alias("hit_count"))
    )
    total = merchants.agg(F.sum("hit_count").alias("hits"), F.sum("account_count").alias("accounts")).first()
    share = (total["hits"] or 0) / (total["accounts"] or 1)
    return merchants.withColumn("expected_hits", F.col("account_count") * F.lit(float(share)))

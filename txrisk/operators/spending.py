"""Changes and levels of amounts over days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPENDING_TYPES = ("WITHDRAWAL", "TRANSFER", "PAYMENT")
#: Keeps ranks within half a percent with near certainty, at some 10 KB a summary.
SKETCH_SIZE = 800
#: Ranks that are read from a summary. Groups of up to this many amounts have one
#: for every amount, and elsewhere it is near enough.
RANKS = 500


def spending_shifts(txns: DataFrame) -> DataFrame:
    """The day from which each account's daily spending differs most lastingly.

    Daily spending is the sum of withdrawals, transfers and payments, 0 on days
    without any, from the first such day to the last. Its deviations from the
    mean are added up; the day after the one where this sum is farthest from 0
    (ties: the earliest) is ``shift_date``. ``mean_before`` and ``mean_after``
    are the means on both sides, and ``strength`` is that distance in standard
    deviations, divided by the square root of the days. Accounts that spend the
    same every day have no row; rows without account, time or amount don't count.

    Between two days with rows the sum changes evenly, so only those days and
    the ones just before them are looked at. Rows are summed by account and day
    first, so the windows hold at most one row per day of an account.
    """
    spent = txns.where(
        F.col("transaction_type").isin(*SPENDING_TYPES)
        & F.col("account_number").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("amount").isNotNull()
    )
    daily = spent.groupBy("account_number", F.to_date("timestamp").alias("date")).agg(F.sum("amount").alias("spent"))
    account = Window.partitionBy("account_number")
    so_far = account.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.withColumns(
        {
            "first": F.min("date").over(account), "last": F.max("date").over(account), "total": F.sum("spent").over(account),
            "filled": F.count("*").over(account), "least": F.min("spent").over(account), "most": F.max("spent").over(account),
            "through": F.sum("spent").over(so_far), "next": F.lead("date").over(account.orderBy("date")),
        }
    ).withColumn("days", F.date_diff("last", "first") + 1)
    mean, empty = F.col("total") / F.col("days"), F.col("days") - F.col("filled")
    varies = (F.col("least") != F.col("most")) | ((empty > 0) & (F.col("most") != 0))
    daily = daily.where(varies).withColumn("mean", mean)
    squares = F.sum((F.col("spent") - F.col("mean")) ** 2).over(account) + empty * F.col("mean") ** 2
    # the sum is 0 again on the last day
    places = F.explode(F.array_distinct(F.array("date", F.date_sub("next", 1)))).alias("day")
    placed = daily.withColumn("deviation", F.sqrt(squares / F.col("days"))).where("next is not null").select("*", places)
    passed = F.date_diff("day", "first") + 1
    distance = F.abs(F.col("through") - F.col("mean") * passed)
    placed = placed.select(
        "account_number", "deviation", "days",
        F.struct(distance.alias("distance"), (-passed).alias("sooner"), "day", "through", "total").alias("place"),
    )
    best = placed.groupBy("account_number", "deviation", "days").agg(F.max("place").alias("p"))
    before = -F.col("p.sooner")
    return best.select(
        "account_number",
        F.date_add("p.day", 1).alias("shift_date"),
        (F.col("p.through") / before).alias("mean_before"),
        ((F.col("p.total") - F.col("p.through")) / (F.col("days") - before)).alias("mean_after"),
        (F.col("p.distance") / (F.col("deviation") * F.sqrt("days"))).alias("strength"),
    )


def daily_amount_summaries(txns: DataFrame) -> DataFrame:
    """(date, transaction_type, amount_count, sketch): what is kept of each
    day's amounts to answer for any range of days. Rows without a time or
    amount don't count; a null type is one group."""
    known = txns.where(F.col("timestamp").isNotNull() & F.col("amount").isNotNull())
    return known.groupBy(F.to_date("timestamp").alias("date"), "transaction_type").agg(
        F.count("*").alias("amount_count"), F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("sketch")
    )


def amount_quantiles(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per type over each range.

    ``ranges`` has (from_date, to_date), both included. Each value is an amount
    that occurs, and its rank is off by at most a hundredth of the count; small
    groups are exact. Ranges and types without amounts have no row. Only the
    stored summaries are read, one per day and type, whatever the number of
    transactions.
    """
    days = ranges.distinct().select("*", F.explode(F.sequence("from_date", "to_date")).alias("day"))
    merged = (
        days.join(summaries, F.col("day") == F.col("date"))
        .groupBy("from_date", "to_date", "transaction_type")
        .agg(F.sum("amount_count").alias("amount_count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )

    ranks = F.array(*[F.lit((k + 0.5) / RANKS) for k in range(RANKS)])
    merged = merged.withColumn("amounts", F.kll_sketch_get_quantile_double("sketch", ranks))

    def amount_at(share: float) -> Column:
        place = F.greatest(F.round(F.col("amount_count") * share), F.lit(1)) - 0.5
        return F.get("amounts", F.floor(place * RANKS / F.col("amount_count")).cast("int"))

    return merged.select(
        "from_date", "to_date", "transaction_type", "amount_count",
        amount_at(0.5).alias("p50"), amount_at(0.9).alias("p90"), amount_at(0.99).alias("p99"),
    )

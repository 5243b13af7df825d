"""Features that compare each transaction with its account's own past.

Windows of a day and of 30 days per account would put a busy account into one
task. Time is cut into hours instead, and a trailing window is put together from
three pieces: the rows of its own hour, whole hours before that, summed up
beforehand, and the last part of the hour in which the window begins. Rows of
that hour are sent ahead by the length of the window, so they meet the rows they
count for. The time of an account's first dealing with a counterparty goes to the
hour of that time in the same way. A task holds one account's rows of three hours
and nothing more, and the full rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.calendar import epoch_micros
from txrisk.sources.staging import stage

HOUR = 3_600_000_000
COUNT_HOURS, AMOUNT_HOURS = 24, 30 * 24
FEATURES = {
    "count_24h": "bigint",
    "mean_amount_30d": "double",
    "max_amount_30d": "double",
    "seconds_since_previous": "double",
    "new_merchant": "boolean",
    "new_recipient": "boolean",
}
ROW = ["transaction_id", "timestamp", "account_number", "amount"]
#: What a piece is: a transaction itself, a first contact, a row sent ahead by the
#: day or the month, or the sums over whole hours. Numbers keep sorted rows small.
ITSELF, FIRST, DAY, MONTH, HOURS = range(5)


def behaviour_features(txns: DataFrame) -> DataFrame:
    """Id, time, account and amount of every transaction with ``FEATURES``.

    A row's past is every row of its account with an earlier time; rows of the
    same instant are not past. Counterparties are new if no earlier payment
    (transfer) went to the same merchant code (recipient). Rows without an
    account or a time have null features and are nobody's past. The label is
    never read.
    """
    placed = F.col("account_number").isNotNull() & F.col("timestamp").isNotNull()
    unplaced = txns.where(~placed).select(*ROW, *[F.lit(None).cast(t).alias(c) for c, t in FEATURES.items()])
    pays, transfers = F.col("transaction_type") == "PAYMENT", F.col("transaction_type") == "TRANSFER"
    party = F.when(pays, F.concat(F.lit("m"), "merchant_code")).when(transfers, F.concat(F.lit("r"), "recipient_account"))
    rows = txns.where(placed).select(*ROW, party.alias("party"))
    return _features(_pieces(rows, _first_contacts(rows))).unionByName(unplaced)


def _first_contacts(rows: DataFrame) -> DataFrame:
    """When each account first dealt with each of its counterparties."""
    contacts = rows.where(F.col("party").isNotNull()).groupBy("account_number", "party")
    return stage(contacts.agg(F.min("timestamp").alias("timestamp")))


def _pieces(rows: DataFrame, first: DataFrame) -> DataFrame:
    """``rows`` and all that adds to their features, each under the account and
    hour where it counts, with its ``kind``."""
    def placed(source: DataFrame) -> DataFrame:
        return source.withColumn("us", epoch_micros("timestamp")).withColumn("hour", F.floor(F.col("us") / HOUR))

    narrow = placed(rows.select("account_number", "timestamp", "amount")).drop("timestamp")

    def ahead(kind: int, source: DataFrame, hours: int) -> DataFrame:
        return source.withColumns({"us": F.col("us") + hours * HOUR, "hour": F.col("hour") + hours, "kind": F.lit(kind)})

    hourly = narrow.groupBy("account_number", "hour").agg(
        F.count("*").alias("n"),
        F.count("amount").alias("amounts"),
        F.sum("amount").alias("total"),
        F.max("amount").alias("largest"),
        F.max("us").alias("latest"),
    )
    hours = Window.partitionBy("account_number").orderBy("hour")
    day, month = hours.rangeBetween(1 - COUNT_HOURS, -1), hours.rangeBetween(1 - AMOUNT_HOURS, -1)
    whole_hours = hourly.select(
        "account_number",
        "hour",
        (F.col("hour") * HOUR - 1).alias("us"),
        F.lit(HOURS).alias("kind"),
        F.sum("n").over(day).alias("n"),
        F.sum("amounts").over(month).alias("amounts"),
        F.sum("total").over(month).alias("amount"),
        F.max("largest").over(month).alias("largest"),
        F.max("latest").over(hours.rowsBetween(Window.unboundedPreceding, -1)).alias("latest"),
    )
    pieces = placed(rows).withColumn("kind", F.lit(ITSELF))
    for more in (
        placed(first).drop("timestamp").withColumn("kind", F.lit(FIRST)),
        ahead(DAY, narrow.drop("amount"), COUNT_HOURS),
        ahead(MONTH, narrow.where(F.col("amount").isNotNull()), AMOUNT_HOURS),
        whole_hours,
    ):
        pieces = pieces.unionByName(more, allowMissingColumns=True)
    return pieces


def _features(pieces: DataFrame) -> DataFrame:
    """The rows among ``pieces`` with their features."""
    kind = F.col("kind")
    # what a single row adds follows from its time and amount, so it's not shuffled
    gathered = pieces.repartition("account_number", "hour").withColumns({
        "n": F.when(kind.isin(ITSELF, DAY), 1).otherwise(F.col("n")),
        "amounts": F.when(kind.isin(ITSELF, MONTH), F.col("amount").isNotNull().cast("bigint")).otherwise(F.col("amounts")),
        "largest": F.when(kind.isin(ITSELF, MONTH), F.col("amount")).otherwise(F.col("largest")),
        "latest": F.when(kind == ITSELF, F.col("us")).otherwise(F.col("latest")),
    })
    instant = Window.partitionBy("account_number", "hour", "us", "party")
    is_new = F.bool_or(kind == FIRST).over(instant)
    known = gathered.withColumn("is_new", is_new).where(kind != FIRST).select(
        *[c for c in gathered.columns if c != "party"],
        F.when(F.col("party").startswith("m"), F.col("is_new")).alias("new_merchant"),
        F.when(F.col("party").startswith("r"), F.col("is_new")).alias("new_recipient"),
    )

    cell = Window.partitionBy("account_number", "hour")
    earlier = cell.orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    # from the latest row down, so each value is added once
    within = cell.orderBy(F.desc("us")).rangeBetween(Window.unboundedPreceding, 0)

    def both(aggregate, column: str) -> tuple[Column, Column]:
        tail = kind.isin(DAY, MONTH)
        return aggregate(F.when(~tail, F.col(column))).over(earlier), aggregate(F.when(tail, F.col(column))).over(within)

    def added(column: str) -> Column:
        return sum((F.coalesce(part, F.lit(0)) for part in both(F.sum, column)), F.lit(0))

    counted = known.select(
        *ROW, "new_merchant", "new_recipient", "kind", "us",
        added("n").alias("count_24h"), added("amounts").alias("amounts"), added("amount").alias("total"),
        F.greatest(*both(F.max, "largest")).alias("max_amount_30d"), F.max("latest").over(earlier).alias("latest"),
    )
    return counted.where(kind == ITSELF).select(
        *ROW,
        F.col("count_24h").cast("bigint").alias("count_24h"),
        F.when(F.col("amounts") > 0, F.col("total") / F.col("amounts")).alias("mean_amount_30d"),
        "max_amount_30d",
        ((F.col("us") - F.col("latest")) / 1_000_000).alias("seconds_since_previous"),
        "new_merchant",
        "new_recipient",
    )

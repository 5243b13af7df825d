"""How money moves on over transfers: chains, pass-through and influence."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.calendar import epoch_micros
from txrisk.sources.staging import Staging

DAY_MICROS = 86_400_000_000
#: The least part of an amount that is passed on in a chain.
LEAST_SHARE = 0.9
#: Amounts in one class differ by less than ``LEAST_SHARE``; those that continue
#: each other lie at most two classes apart.
CLASS_RATIO = 0.91
INCOMING = ("transaction_id", "timestamp", "account", "amount")


def transfers_between_accounts(txns: DataFrame) -> DataFrame:
    """Transfers with a time, a sender and another account as recipient."""
    return txns.where(
        (F.col("transaction_type") == "TRANSFER")
        & F.col("timestamp").isNotNull()
        & (F.col("account_number") != F.col("recipient_account"))
    ).select("transaction_id", "timestamp", "account_number", "recipient_account", "amount")


def money_chains(txns: DataFrame) -> DataFrame:
    """Transfers that pass money on, with their place in the longest chain.

    A transfer continues another if its sender received that one at most a day
    before (not at the same instant) and passes on at least nine tenths of the
    amount, and no more than it. One row per transfer that continues another or
    is continued: ``transfers_before`` and ``transfers_after`` in the longest
    chains that end and start with it, and ``chain_length``. Amounts that are
    null or not above 0 take no part; repeated rows count as rows of their own.

    There is one round of joins for each link of the longest chain, and each
    takes only the transfers that the round before found. Pairs of transfers
    are never formed: see :func:`_linked`.
    """
    staging = Staging(txns.sparkSession, "money-chains")
    transfers = transfers_between_accounts(txns).where("amount > 0")
    transfers = staging.table(transfers.withColumn("row", F.monotonically_increasing_id()))
    amount, time = F.col("amount"), epoch_micros("timestamp")
    amount_class = F.floor(F.log("amount") / -F.log(F.lit(CLASS_RATIO))).cast("long")
    sender, recipient = F.col("account_number"), F.col("recipient_account")
    # in time order a transfer looks back for one that it continues, and in
    # reverse order for one that continues it
    forward = _sides(recipient, sender, time, amount_class, (amount, amount), (amount * LEAST_SHARE, amount))
    backward = _sides(sender, recipient, -time, -amount_class, (-amount, -amount), (-amount, -amount * LEAST_SHARE))
    found = []
    for name, columns in (("before", forward), ("after", backward)):
        rows = staging.table(transfers.select("row", *columns))
        while not (rows := staging.table(_linked(rows))).isEmpty():
            found.append(rows.select("row", F.lit(name).alias("side")))
    if not found:
        found = [transfers.limit(0).select("row", F.lit("").alias("side"))]
    counts = reduce(DataFrame.unionByName, found).groupBy(F.col("row").alias("of")).agg(
        F.count_if(F.col("side") == "before").alias("transfers_before"),
        F.count_if(F.col("side") == "after").alias("transfers_after"),
    )
    length = F.col("transfers_before") + F.col("transfers_after") + 1
    return transfers.join(counts, F.col("row") == F.col("of")).select(
        *[c for c in transfers.columns if c != "row"], "transfers_before", "transfers_after", length.alias("chain_length")
    )


def _sides(
    gives: Column, asks: Column, time: Column, amount_class: Column, same: tuple[Column, Column], other: tuple[Column, Column]
) -> list[Column]:
    """What a transfer offers to others and what it asks of them. In the same
    amount class the offer has to reach what is asked, in the next two it must
    not exceed it."""
    return [
        gives.alias("gives"), asks.alias("asks"), time.alias("time"), amount_class.alias("class"),
        same[0].alias("offer"), same[1].alias("asked"), other[0].alias("other_offer"), other[1].alias("other_asked"),
    ]


def _linked(rows: DataFrame) -> DataFrame:
    """The rows for which another row gives to the account they ask for, at
    most a day earlier and with a fitting amount.

    Time is cut into days and amounts into classes. Then for every pair of
    cells only one limit of each range is left to check, so running extremes
    over the cell's offers say whether one fits, and each row is compared with
    those alone. A busy account is spread over its days and amounts.
    """
    day = F.floor(F.col("time") / DAY_MICROS)
    offers = [
        F.struct(F.lit(d).alias("days"), F.lit(c).alias("classes")) for d in (0, 1) for c in (0, 1, 2)
    ]
    nothing = F.lit(None).cast("double")
    given = rows.select("*", F.inline(F.array(*offers))).select(
        F.col("gives").alias("account"), (day + F.col("days")).alias("day"), (F.col("class") - F.col("classes")).alias("class"),
        # an offer of the day before is good until its hour
        (F.col("time") + F.col("days") * DAY_MICROS).alias("time"), (F.col("days") == 0).alias("same_day"),
        F.when(F.col("classes") == 0, F.col("offer")).alias("offer"),
        F.when(F.col("classes") > 0, F.col("other_offer")).alias("other_offer"),
        nothing.alias("asked"), F.lit(None).alias("kept"),
    )
    kept = F.struct(*rows.columns)
    asking = rows.select(
        F.col("asks").alias("account"), day.alias("day"), "class", "time", F.lit(None).cast("boolean").alias("same_day"),
        nothing.alias("offer"), nothing.alias("other_offer"), "asked", kept.alias("kept"),
    )
    cell = Window.partitionBy("account", "day", "class")
    earlier = cell.orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    still_good = cell.orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, 0)
    today, before = F.col("same_day"), ~F.col("same_day")
    fits = [
        F.max(F.when(own, F.col("offer"))).over(frame) >= F.col("kept.asked")
        for own, frame in ((today, earlier), (before, still_good))
    ] + [
        F.min(F.when(own, F.col("other_offer"))).over(frame) <= F.col("kept.other_asked")
        for own, frame in ((today, earlier), (before, still_good))
    ]
    linked = reduce(lambda a, b: a | b, [F.coalesce(f, F.lit(False)) for f in fits])
    return given.unionByName(asking).withColumn("linked", linked).where("kept is not null and linked").select("kept.*")


def pass_through_transfers(txns: DataFrame) -> DataFrame:
    """Every transfer with the latest one that its sender received before it.

    ``incoming_*`` describe that transfer and ``seconds_held`` the time between
    them; null if there is none. A transfer at the same instant doesn't count.
    Of several at the latest time, the one with the smallest id is taken, then
    the largest amount (null last), then the smallest sender.

    An account's time is cut into days. The last transfer received before each
    day comes from one row per account and day, and is put at the day's start,
    so a busy account is spread over its days.
    """
    transfers = transfers_between_accounts(txns).withColumn("time", epoch_micros("timestamp"))
    day = F.floor(F.col("time") / DAY_MICROS)
    first = F.min(
        F.struct("transaction_id", F.col("amount").isNull().alias("unknown"), (-F.col("amount")).alias("less"), F.col("account_number").alias("sender"))
    )
    received = transfers.groupBy(F.col("recipient_account").alias("account"), "time", "timestamp").agg(first.alias("first"))
    incoming = F.struct("time", "first.transaction_id", "timestamp", F.col("first.sender").alias("account"), (-F.col("first.less")).alias("amount"))
    received = received.select("account", day.alias("day"), "time", incoming.alias("incoming"))

    days = received.groupBy("account", "day").agg(F.max("incoming").alias("last"))
    asked = transfers.select(F.col("account_number").alias("account"), day.alias("day")).distinct()
    days = days.unionByName(asked.withColumn("last", F.lit(None).cast(days.schema["last"].dataType)))
    days = days.groupBy("account", "day").agg(F.max("last").alias("last"))
    earlier_days = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("account", "day", F.max("last").over(earlier_days).alias("incoming")).where("incoming is not null")
    carried = carried.select("account", "day", F.col("incoming.time").alias("time"), "incoming")

    sent = transfers.select(F.col("account_number").alias("account"), day.alias("day"), "time", F.struct(*transfers.columns).alias("sent"))
    rows = sent.unionByName(received.unionByName(carried), allowMissingColumns=True)
    before = Window.partitionBy("account", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max("incoming").over(before)
    matched = rows.select("sent", latest.alias("incoming")).where("sent is not null")
    held = (F.col("sent.time") - F.col("incoming.time")) / 1_000_000
    return matched.select(
        *[F.col(f"sent.{c}").alias(c) for c in transfers.columns if c != "time"],
        *[F.col(f"incoming.{c}").alias(f"incoming_{c}") for c in INCOMING],
        held.cast("double").alias("seconds_held"),
    )


def account_influence(txns: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, rounds_at_once: int = 8) -> DataFrame:
    """How much of the transfer network leads to each account.

    An account passes its influence on to its recipients in proportion to the
    transfers sent, damped by ``damping``; the rest, and what accounts without
    transfers hold, goes to all alike. Influences add up to 1. Transfers count
    each time, without regard to amount or time; those to the sender itself or
    without one of the accounts don't. Returns (account_number, sent_count,
    received_count, influence).

    The flow over the links is repeated until what is still missing anywhere
    is below ``tolerance`` of the account's influence. Sharing the rest out
    equally only scales the result, so that is done once at the end.

    Each round shrinks an error in the total only by ``damping``, but moves an
    error in how it is spread towards the truth much faster. So the first flow
    already has the total that it has if every account sends.
    """
    staging = Staging(txns.sparkSession, "influence")
    sent = txns.where((F.col("transaction_type") == "TRANSFER") & (F.col("account_number") != F.col("recipient_account")))
    links = staging.table(
        sent.groupBy(F.col("account_number").alias("a"), F.col("recipient_account").alias("b")).agg(F.count("*").alias("n"))
    )
    roles = links.select(F.col("a").alias("account_number"), F.col("n").alias("sent"), F.lit(0).alias("received"))
    roles = roles.unionByName(links.select(F.col("b").alias("account_number"), F.lit(0).alias("sent"), F.col("n").alias("received")))
    accounts = staging.table(
        roles.groupBy("account_number").agg(F.sum("sent").alias("sent_count"), F.sum("received").alias("received_count"))
    )
    totals = accounts.select("account_number", "sent_count")
    shares = staging.table(
        links.join(totals, F.col("a") == F.col("account_number")).select("a", "b", (F.col("n") / F.col("sent_count")).alias("share"))
    )

    receivers = accounts.where("received_count > 0")
    count, n_receivers = accounts.count(), receivers.count()
    first = count / (1 - damping) / max(n_receivers, 1)
    flow = staging.table(receivers.select(F.col("account_number").alias("to"), F.lit(first).alias("flow")))
    while True:
        further = flow
        for _ in range(rounds_at_once):
            held = 1 + damping * F.coalesce("flow", F.lit(0.0))
            further = shares.join(further, F.col("a") == F.col("to"), "left").groupBy(F.col("b").alias("to")).agg(F.sum(F.col("share") * held).alias("flow"))
        further = staging.table(further)
        change = further.join(flow.select(F.col("to").alias("same"), F.col("flow").alias("old")), F.col("to") == F.col("same"))
        gained = change.agg(F.sum(F.abs(F.col("flow") - F.col("old")))).first()[0] or 0.0
        staging.drop(flow)
        flow = further
        # later rounds add at most this in all, and no account holds less than 1
        left = damping**rounds_at_once
        if gained * damping * left / (1 - left) <= tolerance:
            break
    held = staging.table(
        accounts.join(flow, F.col("account_number") == F.col("to"), "left").select(
            "account_number", "sent_count", "received_count", (1 + damping * F.coalesce("flow", F.lit(0.0))).alias("held")
        )
    )
    total = held.agg(F.sum("held")).first()[0] or 1.0
    return held.select("account_number", "sent_count", "received_count", (F.col("held") / total).alias("influence"))

"""Rapid-succession burst injection: add labelled bursts of several rows of
one account, minutes apart, so the velocity rule meets real bursts.

Every random draw is a hash of the seed and the row's position, so the same
seed gives the same rows at any partition count or cluster size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.calendar import epoch_micros
from txrisk.functions.hashing import draw, uuid_text
from txrisk.schema import TRANSACTION_COLUMNS
from txrisk.sources.staging import stage

# Merchant categories of ordinary payments.
MERCHANT_CATEGORIES = ("RETAIL", "GROCERY", "DINING", "TRAVEL", "ENTERTAINMENT", "UTILITY", "OTHER")
# Types a burst row can take.
BURST_TYPES = ("WITHDRAWAL", "TRANSFER", "PAYMENT")


def inject_bursts(
    txns: DataFrame,
    bursts: int = 10,
    rows_per_burst: int = 4,
    gap_minutes: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Every input row unchanged (``injected`` false) plus ``bursts`` x
    ``rows_per_burst`` labelled fraud rows (``injected`` true).

    Each burst takes a sending account of the input, chosen by a seeded hash
    among its distinct non-null accounts, and a start time inside the input's
    time range; its rows fall ``gap_minutes`` apart. Since the whole burst
    fits in one hour, every row from the third on fires the velocity rule.
    """
    if rows_per_burst < 3:
        raise ValueError("rows_per_burst must be at least 3")
    if gap_minutes < 0 or (rows_per_burst - 1) * gap_minutes > 60:
        raise ValueError("a burst must fit in one hour: (rows_per_burst - 1) * gap_minutes <= 60")
    if bursts < 0:
        raise ValueError("bursts must not be negative")
    spark = txns.sparkSession
    base = txns.select(*TRANSACTION_COLUMNS).withColumn("injected", F.lit(False))
    if bursts == 0:
        return base

    # The sample of accounts is a distributed top-k by seeded hash; one more than
    # there are bursts, so that every sender has another account to send to.
    picked = (
        txns.where(F.col("account_number").isNotNull())
        .select("account_number")
        .distinct()
        .withColumn("_h", F.xxhash64(F.lit(seed), F.col("account_number")))
        .orderBy("_h", "account_number")
        .limit(bursts + 1)
    )
    numbered = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("_h", "account_number")) - 1
    slots = stage(picked.select(numbered.cast("bigint").alias("_slot"), "account_number"))
    n_slots = slots.count()
    t0, t1 = txns.agg(F.min(epoch_micros("timestamp")), F.max(epoch_micros("timestamp"))).first()
    if n_slots == 0 or t0 is None:
        return base
    burst_len_us = (rows_per_burst - 1) * gap_minutes * 60_000_000
    rows = spark.range(bursts * rows_per_burst).select(
        (F.col("id") / F.lit(rows_per_burst)).cast("bigint").alias("_burst"),
        F.pmod(F.col("id"), F.lit(rows_per_burst)).alias("_i"),
    )
    slotted = rows.withColumn("_slot", F.pmod(F.col("_burst"), F.lit(n_slots)))
    receivers = slots.select(F.pmod(F.col("_slot") - 1, F.lit(n_slots)).alias("_slot"), F.col("account_number").alias("_receiver"))
    with_acct = slotted.join(slots, "_slot").join(receivers, "_slot")

    room = max(t1 - t0 - burst_len_us, 0)
    start_draw = draw(seed, F.col("_burst"), F.lit("start"), n=1_000_000_007)
    offset = (start_draw.cast("double") / F.lit(1_000_000_007.0) * F.lit(float(room))).cast("bigint")
    start = F.timestamp_add("MICROSECOND", F.lit(t0) + offset, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    ts = F.timestamp_add("MINUTE", F.col("_i") * F.lit(gap_minutes), start)
    tx_type = F.element_at(F.array(*[F.lit(t) for t in BURST_TYPES]), (draw(seed, F.col("_burst"), F.col("_i"), F.lit("type"), n=3) + 1).cast("int"))
    amount = F.round(F.lit(100.0) + draw(seed, F.col("_burst"), F.col("_i"), F.lit("amount"), n=90_001).cast("double") / F.lit(100.0), 2)
    category = F.element_at(
        F.array(*[F.lit(c) for c in MERCHANT_CATEGORIES]),
        (draw(seed, F.col("_burst"), F.col("_i"), F.lit("cat"), n=len(MERCHANT_CATEGORIES)) + 1).cast("int"),
    )
    merchant = F.concat(category, F.lit("-"), F.lpad(draw(seed, F.col("_burst"), F.col("_i"), F.lit("code"), n=10_000).cast("string"), 4, "0"))
    # null if the input has only one account
    recipient = F.nullif(F.col("_receiver"), F.col("account_number"))
    injected = with_acct.select(
        uuid_text(F.lit(seed), F.col("_burst"), F.col("_i")).alias("transaction_id"),
        ts.alias("timestamp"),
        F.col("account_number"),
        tx_type.alias("transaction_type"),
        amount.alias("amount"),
        F.when(tx_type == "PAYMENT", merchant).alias("merchant_code"),
        F.when(tx_type == "TRANSFER", recipient).alias("recipient_account"),
        F.lit(True).alias("is_flagged"),
        F.lit(True).alias("injected"),
    )
    return base.unionByName(injected)

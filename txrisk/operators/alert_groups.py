"""Groups of accounts connected by high-risk transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.components import connected_components
from txrisk.sources.staging import stage


def alert_account_groups(scored: DataFrame) -> DataFrame:
    """One row per account that sends or receives a HIGH-risk transfer, with
    its group, the group's size and the transfers it sent and received.

    Accounts are in one group if a chain of such transfers joins them, in
    whatever direction; the group is named after its smallest account.
    Transfers without a sender or with an unknown recipient link nothing.
    """
    alerts = scored.where(
        (F.col("risk_level") == "HIGH")
        & (F.col("transaction_type") == "TRANSFER")
        & F.col("account_number").isNotNull()
        & (F.col("recipient_account") != "UNKNOWN")
    )
    # one row per pair of accounts, however often money went between them
    pairs = stage(
        alerts.groupBy(F.col("account_number").alias("a"), F.col("recipient_account").alias("b")).agg(
            F.count("*").alias("transfers")
        )
    )
    none = F.lit(0).cast("bigint")
    sides = pairs.select(F.col("a").alias("account_number"), F.col("transfers").alias("sent"), none.alias("received"))
    sides = sides.unionByName(pairs.select(F.col("b").alias("account_number"), none.alias("sent"), F.col("transfers").alias("received")))
    accounts = sides.groupBy("account_number").agg(F.sum("sent").alias("sent_count"), F.sum("received").alias("received_count"))
    placed = accounts.join(connected_components(pairs), F.col("account_number") == F.col("node"), "left")
    # an account that only sends to itself has no links and is its own group
    placed = stage(placed.withColumn("group_id", F.coalesce("component", "account_number")).drop("node", "component"))
    sizes = stage(placed.groupBy("group_id").agg(F.count("*").alias("group_size")))
    return placed.join(sizes, "group_id").select("account_number", "group_id", "group_size", "sent_count", "received_count")

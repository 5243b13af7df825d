"""Contiguous shards of near-equal size.

Documents are put in one global order, and the order is cut where the running
total of sizes passes equal targets. The running total comes from totals per
partition, so no task sees more than its own partition and the few totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.sources.staging import Staging


def assign_shards(docs: DataFrame, n_shards: int, size: Column, order_by: Column) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (the position within
    the shard, gapless from 0) to every row.

    A row belongs to the shard in which its middle byte falls, so a shard's
    total differs from the target by less than the largest row. Rows that are
    equal in ``order_by`` are ordered by a hash of the whole row; identical
    rows take neighbouring slots in any order and may be cut between shards.
    Null order keys come first, null sizes count as zero, and existing columns
    named ``shard`` or ``slot`` are replaced. An empty table stays empty.

    The rows are moved once, by range; everything after that is map-side or
    works on one number per row. ``monotonically_increasing_id`` numbers the
    sorted rows and the result is stored, which fixes the order for all later
    steps and for tasks that are rerun.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    staging = Staging(docs.sparkSession, "shards")
    keyed = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        order_by.alias("key"),
    ).withColumns({"tie": F.xxhash64("row"), "spread": F.monotonically_increasing_id()})
    order = ["key", "tie", "spread"]
    ordered = staging.table(
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("row", "size", F.monotonically_increasing_id().alias("position"))
    )
    sizes = ordered.select("position", "size", _part("position").alias("part"))

    # one row per partition
    every_part = Window.partitionBy(F.lit(0))
    totals = sizes.groupBy("part").agg(F.sum("size").alias("part_size")).select(
        "part",
        (F.sum("part_size").over(every_part.orderBy("part")) - F.col("part_size")).alias("before"),
        F.sum("part_size").over(every_part).alias("total"),
    )
    within = Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    shard = F.coalesce(F.floor(F.try_divide(middle * n_shards, F.col("total"))), F.lit(0))
    # one row per shard and partition that share rows
    pieces = (
        sizes.join(totals, "part")
        .select("part", "position", F.least(shard, F.lit(n_shards - 1)).cast("int").alias("shard"))
        .groupBy("part", "shard")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"), F.count("*").alias("rows"))
    )
    earlier = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    pieces = staging.table(pieces.select("part", "shard", "first", "last", earlier.alias("slots_before")))

    placed = ordered.join(
        pieces, (_part("position") == pieces["part"]) & F.col("position").between(F.col("first"), F.col("last"))
    )
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(
        *[F.col("row").getField(c).alias(c) for c in kept],
        "shard",
        (F.col("position") - F.col("first") + F.col("slots_before")).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=N``, its files and rows in
    slot order. Large shards are several files."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _part(position: str) -> Column:
    # the upper bits of a generated id are the partition's number
    return F.shiftright(F.col(position), 33)

"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue. A document's virtual finish
time is the number of tokens its source has served once it is through, divided
by the source's target. Taking documents by finish time serves all sources in
proportion to their targets, and the queue is cut where the budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.sources.staging import Staging

#: Slices of a source's queue and of virtual time that are summed separately,
#: so that even one source with most rows is spread over this many groups.
SLICE_BITS = 12


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The targets share the sum of all sizes by weight. None exceeds
    ``max_repeats`` times its source's size; what a source can't use goes to
    the others by weight. In order of size per weight, the sources that reach
    their limit come first, and the share per weight left for the others is
    the largest that any cut in this order leaves. ``sources`` has one row per
    source, and all of them are ordered in one task.
    """
    limit = F.col("source_size") * max_repeats
    by_limit = Window.partitionBy(F.lit(0)).orderBy(limit / F.col("weight"), "source")
    every = Window.partitionBy(F.lit(0))
    used = F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) - limit
    weights_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    share = (F.sum("source_size").over(every) - used) / weights_left
    return (
        sources.withColumn("share", share)
        .withColumn("target", F.least(limit.cast("double"), F.max("share").over(every) * F.col("weight")))
        .drop("share")
    )


def mix_sources(
    docs: DataFrame, size: Column, weigh: Column, source: str = "source", max_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes
    the document, from 0 to ``max_repeats``) to every row.

    ``weigh`` is the weight of a source, over rows of (source, source_size,
    source_rank); the rank counts from 0 by code point, null last. The budget
    is the sum of all sizes. The queue order is a hash of the seed and the
    whole row, so reruns agree; identical rows are taken together. A source
    without tokens is not taken. Null sizes count as zero, a null source is a
    source of its own, and existing columns of the added names are replaced.

    Only (source, hash, size) is moved between tasks. The outcome per source
    is the last place served in its queue, which is joined back to the
    documents where they are.
    """
    staging = Staging(docs.sparkSession, "mix")
    place = F.xxhash64(F.lit(seed), F.struct(*[docs[f"`{c}`"] for c in docs.columns]))
    queue = staging.table(
        docs.select(
            docs[source].alias("source"), place.alias("place"), F.coalesce(size, F.lit(0)).cast("long").alias("size")
        )
    )
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    sources = queue.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumns(
        {
            "source_rank": F.row_number().over(by_name) - 1,
            "budget": F.sum("source_size").over(Window.partitionBy(F.lit(0))),
        }
    ).withColumn("weight", weigh)
    sources = staging.table(source_targets(sources, max_repeats))

    served = _served_within_source(queue).join(
        sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))
    )
    served = served.filter("target > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    finish = (F.col("copy") * F.col("source_size") + F.col("served")) / F.col("target")
    # at time 1 every source has served its target; only a document on its way may finish later
    queued = served.withColumn("finish", finish).filter(F.col("finish") - F.col("size") / F.col("target") <= 1)
    taken = _within_budget(queued)
    last = taken.groupBy("source").agg(F.max(F.struct("copy", "place")).alias("last"))
    ends = staging.table(
        sources.join(last.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").select(
            F.col("source").alias("mixed_source"), "source_size", "target", "last"
        )
    )
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), place.alias("place"))
    mixed = rows.join(ends, F.col("row").getField(source).eqNullSafe(F.col("mixed_source")), "left")
    copies = F.col("last.copy") + F.when(F.col("place") <= F.col("last.place"), 1).otherwise(0)
    mixed = mixed.withColumn("copies", F.coalesce(copies, F.lit(0)))
    added = ["source_size", "target", "copies"]
    kept = [c for c in docs.columns if c.lower() not in added]
    return mixed.select(*[F.col("row").getField(c).alias(c) for c in kept], *added)


def _served_within_source(queue: DataFrame) -> DataFrame:
    """Tokens of the source served when each document is through, in order of
    place: the totals of earlier slices plus the running total of its own."""
    sliced = queue.withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    totals = sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    totals = totals.select(F.col("source").alias("s"), F.col("slice").alias("k"), before.alias("before"))
    own = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("place"))
    return (
        sliced.withColumn("own", own)
        .join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
        .select("source", "place", "size", (F.col("before") + F.col("own")).alias("served"))
    )


def _within_budget(queued: DataFrame) -> DataFrame:
    """The copies that finish before the budget is spent. Virtual time is cut
    into equal slices, which hold about equally many tokens each; only the
    slice in which the budget runs out is sorted row by row."""
    slices = 1 << SLICE_BITS
    timed = queued.withColumn("time", F.least(F.floor(F.col("finish") * slices), F.lit(slices)))
    through = F.sum("tokens").over(Window.partitionBy(F.lit(0)).orderBy("time"))
    totals = timed.groupBy("time").agg(F.sum("size").alias("tokens"))
    totals = totals.withColumn("through", through).select(
        F.col("time").alias("t"), (F.col("through") - F.col("tokens")).alias("before"), "through"
    )
    # one row per slice of time, a fixed number
    timed = timed.join(F.broadcast(totals), F.col("time") == F.col("t")).filter(F.col("before") < F.col("budget"))
    whole = timed.filter(F.col("through") <= F.col("budget")).select("source", "copy", "place")
    in_order = Window.partitionBy("time").orderBy("finish", F.asc_nulls_last("source"), "copy", "place")
    last = (
        timed.filter(F.col("through") > F.col("budget"))
        .withColumn("spent", F.col("before") + F.sum("size").over(in_order))
        .filter(F.col("spent") <= F.col("budget"))
    )
    return whole.unionByName(last.select("source", "copy", "place"))

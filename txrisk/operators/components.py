"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.sources.staging import Staging


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` of (a, b); the component
    is named after its smallest node.

    Each round points every node at its smallest neighbour if that is smaller,
    follows the pointers to their ends, and replaces the nodes in the links by
    where they point. Every node that isn't the smallest around it disappears,
    so the number of rounds grows with the logarithm of the largest component.
    All steps are joins and aggregates of stored tables; nothing is gathered
    per component.
    """
    staging = Staging(links.sparkSession, "components")
    links = staging.table(links.select("a", "b").filter("a <> b"))
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointers = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        pointers = staging.table(pointers.select("node", F.least("node", "to").alias("to")))
        pointers = _follow(staging, pointers)
        rounds.append(pointers)
        moved = _replace(_replace(links, "a", pointers), "b", pointers).filter("a <> b")
        smaller, larger = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        previous, links = links, staging.table(moved.select(smaller, larger).distinct())
        staging.drop(previous)
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0].withColumnRenamed("to", "component")
    for pointers in rounds[1:]:
        found = _replace(found, "component", pointers)
    return staging.table(found)


def _follow(staging: Staging, pointers: DataFrame) -> DataFrame:
    """Pointers that lead to the end of their chain, by repeated doubling."""
    while True:
        further = staging.table(
            _replace(pointers.withColumn("before", F.col("to")), "to", pointers).select(
                "node", "to", (F.col("to") != F.col("before")).alias("changed")
            )
        )
        staging.drop(pointers)
        pointers = further.select("node", "to")
        if further.filter("changed").isEmpty():
            return pointers
        pointers = further


def _replace(table: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """``table`` with the nodes in ``column`` replaced by where they point."""
    to = pointers.select(F.col("node").alias("_node"), F.col("to").alias("_to"))
    return (
        table.join(to, F.col(column) == F.col("_node"), "left")
        .withColumn(column, F.coalesce("_to", column))
        .drop("_node", "_to")
    )

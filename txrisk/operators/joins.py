"""Joining facts to registry tables with a checked broadcast."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("txrisk")

# Largest registry, in rows, that is broadcast to every task. Registry rows
# used in lookups carry a key and two or three short fields (tens of bytes),
# so this bounds a broadcast to some tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows. Tasks count their own
    rows, from the file footers alone where ``df`` is a stored table."""
    return df.count() <= max_rows


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "left", max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a registry.

    The registry is broadcast only when a bounded count proves it small;
    otherwise both sides shuffle on the key and adaptive execution's
    skew-join handling splits a hot key's partition (enable
    ``spark.sql.adaptive.skewJoin.enabled``). Callers aggregate the fact side
    by key first wherever the output allows, which removes the skew entirely.
    """
    if has_at_most(dim, max_broadcast_rows):
        return fact.join(F.broadcast(dim), on, how)
    conf = fact.sparkSession.conf
    if conf.get("spark.sql.adaptive.skewJoin.enabled", "true") != "true":
        log.warning("skew-join handling is off; a hot key will run as one task")
    return fact.join(dim, on, how)

"""Comparing many rule settings on one pass over the transactions."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import rules as R
from txrisk.functions.cleaning import clean_merchant
from txrisk.operators.evaluation import ratio
from txrisk.operators.velocity import trailing_count
from txrisk.settings import RuleSet

COUNTS = ("tp", "fp", "fn")


def compare_rule_settings(txns: DataFrame, candidates: Sequence[RuleSet], check_from: datetime.datetime) -> DataFrame:
    """Detection counts and F1 of each candidate before ``check_from`` (the
    tuning period, rows without a time included) and from then on.

    Returns one row per candidate, numbered by ``setting``, with ``is_best``
    for the highest F1 of the tuning period, ties included. Trailing windows
    reach across the boundary, so the candidates must share one window length.

    Candidates differ in few flags, so rows are first counted per combination
    of flags, label and period; only those few counts meet the candidates.
    """
    windows = {c.window_micros for c in candidates}
    if len(windows) != 1:
        raise ValueError("candidates must be given and share one rapid_window_seconds")
    counted = trailing_count(txns, windows.pop())

    columns: dict[str, Column] = {}

    def flag(kind: str, setting: object, value: Column) -> str:
        """The column of a flag; candidates with equal settings share it."""
        name = f"{kind} {setting}".replace(".", "_")
        columns.setdefault(name, value.alias(name))
        return name

    high = []
    for rules in candidates:
        flags = [
            flag("large", sorted(rules.amount_limits.items()), R.large_amount(F.col("transaction_type"), F.col("amount"), rules)),
            flag("odd", rules.odd_hours, R.odd_hours(F.col("timestamp"), rules)),
            flag("merchant", (rules.merchant_marker, rules.merchant_match), R.suspicious_merchant(clean_merchant(), rules)),
            flag("rapid", rules.rapid_min_count, R.rapid(F.col("tx_count_1h"), rules)),
        ]
        high.append(R.risk_score(*[F.col(f"`{name}`") for name in flags], rules) >= rules.high_cutoff)

    checked = F.coalesce(F.col("timestamp") >= F.lit(str(check_from)).cast("timestamp_ntz"), F.lit(False))
    combinations = (
        counted.select(*columns.values(), F.col("is_flagged").alias("label"), checked.alias("checked"))
        .groupBy(*[f"`{name}`" for name in columns], "label", "checked")
        .agg(F.count("*").alias("rows"))
    )
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("setting"), h.alias("high")) for i, h in enumerate(high)]))
    judged = combinations.select("label", "checked", "rows", each.alias("s")).select("label", "checked", "rows", "s.*")
    outcome = {"tp": F.col("high") & F.col("label"), "fp": F.col("high") & ~F.col("label"), "fn": ~F.col("high") & F.col("label")}
    periods = {"tuning": ~F.col("checked"), "check": F.col("checked")}
    sums = [
        F.sum(F.when(period & outcome[c], F.col("rows")).otherwise(0)).alias(f"{name}_{c}")
        for name, period in periods.items()
        for c in COUNTS
    ]
    # every candidate has a row, also over an empty table
    settings = txns.sparkSession.range(len(candidates)).select(F.col("id").cast("int").alias("setting"))
    found = settings.join(judged.groupBy("setting").agg(*sums), "setting", "left").na.fill(0)
    for name in periods:
        tp, fp, fn = (F.col(f"{name}_{c}") for c in COUNTS)
        found = found.withColumn(f"{name}_f1", ratio(2 * tp, 2 * tp + fp + fn))
    # one row per candidate
    best = F.max("tuning_f1").over(Window.partitionBy(F.lit(0)))
    return found.withColumn("is_best", F.col("tuning_f1") == best)

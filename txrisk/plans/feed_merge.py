"""Merging delivered records into the transactions table, and bringing the
stored risk assessment up to date without rescoring unaffected accounts.

A changed row at time t (added, corrected or replaced) can only change the
velocity of its own account's rows in [t, t + window]. The assessment is stored
by date, and only the dates that these spans touch are rescored and written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.calendar import epoch_micros
from txrisk.operators.joins import lookup_join
from txrisk.operators.scoring import score
from txrisk.plans.export import export_by_date
from txrisk.schema import TRANSACTION_COLUMNS
from txrisk.sources.staging import stage
from txrisk.settings import DEFAULT_RULES, RuleSet
from txrisk.sources.feed import latest_per_id, valid_records

_DAY_MICROS = 86_400_000_000
#: Rows of a day that one task scores and writes.
ROWS_PER_TASK = 500_000


def merge_feed(target: DataFrame, valid: DataFrame) -> DataFrame:
    """Upsert the valid delivered records into ``target`` by transaction id.

    Per id the latest delivery wins. Target rows whose id has a winner are
    all replaced by exactly one row; other target rows stay unchanged,
    repeats included; winners with new ids are added. Merging the same feed
    again changes nothing.
    """
    # the winners feed a size check, the anti-join and the union: materialise once
    return merge_winners(target, stage(latest_per_id(valid)))


def merge_winners(target: DataFrame, winners: DataFrame) -> DataFrame:
    """:func:`merge_feed` given the winning record per id (see
    :func:`txrisk.sources.feed.latest_per_id`), so a job can materialise the
    winners once and reuse them for the merge and the change set."""
    kept = lookup_join(target.select(*TRANSACTION_COLUMNS), winners.select("transaction_id"), "transaction_id", "left_anti")
    return kept.unionByName(winners.select(*TRANSACTION_COLUMNS))


def changed_rows(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Rows that the merge removes or adds: target rows whose id has a
    winner, and the winners themselves. Only account and time are kept."""
    ids = winners.select("transaction_id")
    removed = lookup_join(target.select("transaction_id", "account_number", "timestamp"), ids, "transaction_id", "left_semi")
    return removed.select("account_number", "timestamp").unionByName(winners.select("account_number", "timestamp"))


def reconcile_deliveries(target: DataFrame, checked: DataFrame) -> DataFrame:
    """What became of every delivered record in a merge, per delivered file.

    ``checked`` holds the validated records and ``target`` the transactions as
    they were before the merge. A record is rejected, superseded by another
    delivery of its id, inserted, or applied as an update; ``replaced_rows``
    counts the transactions that the file's updates replace.
    """
    valid = F.col("is_valid")
    files = checked.groupBy("source_file").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count("*").alias("record_count"),
        F.count_if(~valid).alias("rejected_count"),
    )
    order = F.struct("received_at", "feed_offset")
    winners = valid_records(checked).groupBy("transaction_id").agg(F.max_by("source_file", order).alias("source_file"))
    # one row per id on both sides, so no repeated id gathers in a task
    present = target.groupBy(F.col("transaction_id").alias("id")).agg(F.count("*").alias("rows"))
    applied = (
        winners.join(present, F.col("transaction_id") == F.col("id"), "left")
        .groupBy(F.col("source_file").alias("file"))
        .agg(
            F.count_if(F.col("rows").isNull()).alias("inserted_count"),
            F.count("rows").alias("updated_count"),
            F.sum("rows").alias("replaced_rows"),
        )
    )
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("inserted_count", "updated_count", "replaced_rows")}
    joined = files.join(applied, F.col("source_file").eqNullSafe(F.col("file")), "left").withColumns(counts)
    superseded = F.col("record_count") - F.col("rejected_count") - F.col("inserted_count") - F.col("updated_count")
    return joined.select(
        *files.columns, superseded.alias("superseded_count"), "inserted_count", "updated_count", "replaced_rows"
    )


def alert_changes(before: DataFrame, after: DataFrame, winners: DataFrame) -> DataFrame:
    """Transactions whose HIGH alert differs between two assessments.

    An id's alert score is the highest score among its HIGH rows. ``change`` is
    ``raised``, ``withdrawn`` or ``rescored``; ``in_delivery`` says whether the
    id is among ``winners``, the delivered records. Otherwise other records of
    the account changed its trailing hour.
    """
    def alerts(scored: DataFrame, name: str) -> DataFrame:
        return scored.where("risk_level = 'HIGH'").select("transaction_id", F.col("risk_score").alias(name))

    sides = alerts(before, "score_before").unionByName(alerts(after, "score_after"), allowMissingColumns=True)
    sides = sides.unionByName(winners.select("transaction_id", F.lit(True).alias("in_delivery")), allowMissingColumns=True)
    scores = sides.groupBy("transaction_id").agg(
        F.max("score_before").alias("score_before"),
        F.max("score_after").alias("score_after"),
        F.coalesce(F.bool_or("in_delivery"), F.lit(False)).alias("in_delivery"),
    )
    change = F.when(F.col("score_before").isNull(), "raised").when(F.col("score_after").isNull(), "withdrawn").otherwise("rescored")
    changed = scores.where(~F.col("score_before").eqNullSafe(F.col("score_after")))
    return changed.select("transaction_id", change.alias("change"), "score_before", "score_after", "in_delivery")


def _reached_days(window_micros: int) -> Column:
    """Day numbers on which a row can count; null for rows without a time."""
    time = epoch_micros("timestamp")
    return F.sequence(F.floor(time / _DAY_MICROS), F.floor((time + window_micros) / _DAY_MICROS))


def _on(days: list[int | None], day: Column) -> Column:
    # asked apart, since a null is in no empty list rather than unknown
    return F.when(day.isNull(), None in days).otherwise(day.isin([d for d in days if d is not None]))


def affected_days(changes: DataFrame, rules: RuleSet = DEFAULT_RULES) -> list[int | None]:
    """Numbers of the days whose assessment the changed rows can alter, null
    standing for rows without a time. At most as many as the calendar has."""
    days = changes.select(F.explode_outer(_reached_days(rules.window_micros)).alias("day")).distinct()
    return [r["day"] for r in days.collect()]


def rows_per_day(txns: DataFrame) -> dict[int | None, int]:
    """Number of rows on each day that has any, under the day's number, null
    standing for rows without a time. At most as many as the calendar has."""
    day = F.unix_date(F.to_date("timestamp")).alias("day")
    return {r["day"]: r["rows"] for r in txns.groupBy(day).agg(F.count("*").alias("rows")).collect()}


def score_by_day(txns: DataFrame, rules: RuleSet = DEFAULT_RULES, per_day: dict[int | None, int] | None = None) -> DataFrame:
    """The assessment of ``txns`` with the rows of each day in few tasks: one for
    every ``ROWS_PER_TASK`` rows of the busiest day. ``per_day`` holds the
    :func:`rows_per_day` of ``txns`` where they are known already."""
    counts = rows_per_day(txns) if per_day is None else per_day
    busiest = max((rows for day, rows in counts.items() if day is not None), default=1)
    return score(txns, rules, tasks_per_day=-(-busiest // ROWS_PER_TASK))


def rows_reaching(merged: DataFrame, days: list[int | None], rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """The rows of ``merged`` that count on ``days``: those of the days, and
    earlier ones only as far back as the trailing window reaches."""
    window = F.make_dt_interval(secs=F.lit(rules.rapid_window_seconds))
    first, last = (F.unix_date(F.to_date(time)) for time in (F.col("timestamp"), F.col("timestamp") + window))
    # a row counts on every day from its own to the one on which its window ends
    whole_days = range(rules.window_micros // _DAY_MICROS + 1)
    starts = {day if day is None else day - back for day in days for back in whole_days}
    return merged.select(*TRANSACTION_COLUMNS).where(_on(list(starts), first) | _on(days, last))


def rescore_days(
    inputs: DataFrame, days: list[int | None], rules: RuleSet = DEFAULT_RULES, per_day: dict[int | None, int] | None = None
) -> DataFrame:
    """The assessment of the rows on ``days``, given the :func:`rows_reaching` them."""
    return score_by_day(inputs, rules, per_day).where(_on(days, F.unix_date(F.to_date("timestamp"))))


def update_assessment(path: str, merged: DataFrame, changes: DataFrame, rules: RuleSet = DEFAULT_RULES) -> None:
    """Replace the affected dates of the assessment that :func:`export_by_date`
    stored at ``path``.

    The new rows come from ``merged`` alone, so after a stop in the middle of
    the replacement the same call completes it.
    """
    days = affected_days(changes, rules)
    inputs = rows_reaching(merged, days, rules)
    per_day = rows_per_day(inputs)
    stored = export_by_date(rescore_days(inputs, days, rules, per_day), path, gathered=True)
    # dates from which the last row has gone aren't replaced by the write
    emptied = [d for d in days if d not in per_day]
    left = stored.where(_on(emptied, F.unix_date("event_date"))).select(F.col("event_date").cast("string")).distinct()
    for row in left.collect():
        nothing = stored.drop("event_date").limit(0)
        folder = row["event_date"] or "__HIVE_DEFAULT_PARTITION__"
        nothing.sparkSession.createDataFrame([], nothing.schema).write.mode("overwrite").parquet(f"{path}/event_date={folder}")

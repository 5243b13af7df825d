"""Per-account activity over trailing time windows, skew-resistant.

A plain ``count(*) OVER (PARTITION BY account ORDER BY time RANGE ...)`` puts
every row of an account into one task; a single busy account holding a large
share of all rows would then run as one straggler task. Here the time axis is
cut into buckets at least one window long and each window partition is one
account in one bucket. A row's trailing window reaches only into the
preceding bucket(s), so rows are also sent, with every column except the
account and time blanked, as *context* to the following bucket(s) in which they
count. With buckets of four windows, that is one row in four. The hottest
partition is then one account's activity in five windows' time, whatever the
account's total size. Rows without a time are
counted separately per account, by an aggregate rather than a window.

Inside a partition the trailing count is the difference of two running
counts (``UNBOUNDED PRECEDING`` frames), which Spark evaluates in one pass,
instead of a sliding frame that re-aggregates every frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.calendar import epoch_micros

_US = "_txr_us"
_BUCKET = "_txr_bucket"
_CTX = "_txr_ctx"
_COPY = "_txr_copy"
_MARKED = "_txr_marked"
_DAY = "_txr_day"
_SHARE = "_txr_share"
_DAY_MICROS = 86_400_000_000
#: Join keys over which one account's rows without a time are spread.
UNTIMED_SALTS = 64


def trailing_count(
    df: DataFrame,
    window_micros: int,
    *,
    account: str = "account_number",
    ts: str = "timestamp",
    out: str = "tx_count_1h",
    bucket_micros: int | None = None,
    reached_by: str | None = None,
    tasks_per_day: int | None = None,
) -> DataFrame:
    """Add ``out``: rows of the same account (nulls grouped together, exact
    text) whose time lies in the closed range ``[t - window, t]``, at
    microsecond precision, the row and its same-instant peers included.
    A row with a null time counts the null-time rows of its account.

    ``bucket_micros`` (default: four windows) sets the partition grain: a row
    is copied to the following buckets that begin within a window after it. A
    smaller grain bounds task size more tightly at the cost of more copies.

    ``reached_by`` names a boolean column that marks rows, such as new ones.
    Then only rows that count at least one marked row are returned: those whose
    number differs from what it would be without the marked rows.

    With ``tasks_per_day`` the rows of a day end up in so many tasks at most, so
    the result can be stored by date without another shuffle.
    """
    if window_micros <= 0:
        raise ValueError("window_micros must be positive")
    grain = int(bucket_micros or 4 * window_micros)
    cols = df.columns
    # filters on the time column itself reach the Parquet scan
    timed = (
        df.where(F.col(ts).isNotNull())
        .withColumn(_US, epoch_micros(ts))
        .withColumn(_BUCKET, F.floor(F.col(_US) / F.lit(grain)).cast("bigint"))
    )
    last_reached = F.floor((F.col(_US) + F.lit(window_micros)) / F.lit(grain)).cast("bigint")
    copies = F.sequence(F.lit(0).cast("bigint"), last_reached - F.col(_BUCKET))
    is_ctx = F.col(_COPY) > 0
    spread = timed.withColumn(_COPY, F.explode(copies)).select(
        *[F.col(c) if c in (account, reached_by) else F.when(~is_ctx, F.col(c)).alias(c) for c in cols],
        F.col(_US),
        (F.col(_BUCKET) + F.col(_COPY)).alias(_BUCKET),
        is_ctx.alias(_CTX),
    )
    keys = [account, _BUCKET]
    if tasks_per_day is not None:
        share = F.pmod(F.xxhash64(*keys), F.lit(tasks_per_day))
        spread = spread.withColumn(_DAY, F.floor(F.col(_BUCKET) * grain / _DAY_MICROS)).withColumn(_SHARE, share)
        # the window runs on this partitioning, since its keys begin with the same columns
        spread = spread.repartition(_DAY, _SHARE)
        keys = [_DAY, _SHARE, *keys]
    w = Window.partitionBy(*keys).orderBy(_US)
    up_to_now, before_window = w.rangeBetween(Window.unboundedPreceding, 0), w.rangeBetween(Window.unboundedPreceding, -(window_micros + 1))

    def within(count: Column) -> Column:
        return (count.over(up_to_now) - count.over(before_window)).cast("bigint")

    counted = spread.withColumn(out, within(F.count(F.lit(1))))
    if reached_by is not None:
        counted = counted.withColumn(_MARKED, within(F.count_if(reached_by))).where(F.col(_MARKED) > 0)
    counted = counted.where(~F.col(_CTX)).select(*cols, out)
    return counted.unionByName(_count_untimed(df, account, ts, out, reached_by).select(*cols, out))


def _count_untimed(df: DataFrame, account: str, ts: str, out: str, reached_by: str | None) -> DataFrame:
    """Rows without a time count the time-less rows of their account.

    The per-account count is a partial aggregate, joined back on a null-safe
    account key. Each account's rows are dealt over a fixed number of salts and
    its count is repeated for each, so an account whose rows all lack a time is
    spread over that many join keys."""
    key = F.coalesce(F.concat(F.lit("#"), F.col(account)), F.lit(""))
    untimed = df.where(F.col(ts).isNull()).withColumn("_txr_key", key)
    marked = F.lit(True) if reached_by is None else F.coalesce(F.bool_or(reached_by), F.lit(False))
    per_account = untimed.groupBy("_txr_key").agg(F.count(F.lit(1)).cast("bigint").alias(out), marked.alias(_MARKED)).where(_MARKED)
    per_salt = per_account.withColumn("_txr_salt", F.explode(F.sequence(F.lit(0), F.lit(UNTIMED_SALTS - 1))))
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(UNTIMED_SALTS)).cast("int")
    return untimed.withColumn("_txr_salt", salt).join(per_salt, ["_txr_key", "_txr_salt"], "inner")


def running_totals(
    df: DataFrame,
    *,
    account: str = "account_number",
    ts: str = "timestamp",
    amount: str = "amount",
    bucket_micros: int = 3_600_000_000,
    count_out: str = "running_count",
    amount_out: str = "running_amount",
) -> DataFrame:
    """Add the account's row count and non-null amount sum over all rows with
    time <= t (same-instant rows included). Null-time rows get nulls and do
    not count for others.

    Skew-resistant: per (account, bucket) totals are pre-aggregated (with
    map-side combine), turned into per-bucket starting offsets by a cumulative
    window over the small aggregate, and fed back as one offset row at the
    start of each bucket. The row-level window is then partitioned by account
    and bucket, so no task holds more than one bucket of one account.
    """
    cols = df.columns
    staged = df.withColumn(_US, epoch_micros(ts)).withColumn(
        _BUCKET, F.floor(F.col(_US) / F.lit(bucket_micros)).cast("bigint")
    )
    timed = staged.where(F.col(_US).isNotNull())
    per_bucket = timed.groupBy(account, _BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(amount).alias("_amt"),
        F.count(amount).alias("_amt_n"),
    )
    before = Window.partitionBy(account).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in cols if c != account],
        F.col(account),
        (F.col(_BUCKET) * F.lit(bucket_micros) - F.lit(1)).alias(_US),
        F.col(_BUCKET),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_w_n"),
        F.coalesce(F.sum("_amt").over(before), F.lit(0.0)).alias("_w_amt"),
        F.coalesce(F.sum("_amt_n").over(before), F.lit(0)).alias("_w_amt_n"),
        F.lit(True).alias(_CTX),
    )
    rows = timed.select(
        *[F.col(c) for c in cols if c != account],
        F.col(account),
        F.col(_US),
        F.col(_BUCKET),
        F.lit(1).cast("bigint").alias("_w_n"),
        F.coalesce(F.col(amount), F.lit(0.0)).alias("_w_amt"),
        F.col(amount).isNotNull().cast("bigint").alias("_w_amt_n"),
        F.lit(False).alias(_CTX),
    )
    w = Window.partitionBy(account, _BUCKET).orderBy(_US).rangeBetween(Window.unboundedPreceding, 0)
    n = F.sum("_w_n").over(w)
    amt = F.sum("_w_amt").over(w)
    amt_n = F.sum("_w_amt_n").over(w)
    out = rows.unionByName(offsets).select(
        "*", n.cast("bigint").alias(count_out), F.when(amt_n > 0, amt).cast("double").alias(amount_out)
    )
    untimed = df.where(F.col(ts).isNull()).select(
        *cols, F.lit(None).cast("bigint").alias(count_out), F.lit(None).cast("double").alias(amount_out)
    )
    return out.where(~F.col(_CTX)).select(*cols, count_out, amount_out).unionByName(untimed)

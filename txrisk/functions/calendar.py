"""Calendar parts of wall-clock (zone-less) timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000


def epoch_micros(ts: str | Column) -> Column:
    """Wall-clock microseconds since 1970-01-01 of a ``timestamp_ntz`` column.

    Built from the value's own date, hour, minute and seconds, so it never
    passes through a zoned timestamp: no session time zone or daylight-saving
    gap can shift it (a difference of zoned instants would count the skipped
    spring hour)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.call_function("date_part", F.lit("SECOND"), c)
    return (
        F.unix_date(F.to_date(c)).cast("bigint") * F.lit(_MICROS_PER_DAY)
        + F.hour(c).cast("bigint") * F.lit(_MICROS_PER_HOUR)
        + F.minute(c).cast("bigint") * F.lit(_MICROS_PER_MINUTE)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def calendar_parts(ts: str | Column) -> list[Column]:
    """year, month, day, hour and minute as longs; null for a null time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.year(c).cast("bigint").alias("year"),
        F.month(c).cast("bigint").alias("month"),
        F.dayofmonth(c).cast("bigint").alias("day"),
        F.hour(c).cast("bigint").alias("hour"),
        F.minute(c).cast("bigint").alias("minute"),
    ]


def event_date(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)

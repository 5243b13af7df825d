"""Typing of delivered text fields.

Each parser accepts an explicit set of forms and returns null for any other
text, so one malformed record never fails a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' with optional '.' and 1-6 fraction digits, space or
# 'T' between date and time, and an optional trailing 'Z'.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:[0-5]\d(?:\.\d{1,6})?Z?\z"
# 'DD/MM/YYYY HH:MM', day first.
DAY_FIRST_TIMESTAMP = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z"
# Optional minus, digits optionally grouped by commas in threes, optional fraction.
AMOUNT = r"^-?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?\z"
# Accepted label spellings, compared case-insensitively.
TRUE_LABELS = ("true", "1", "yes")
FALSE_LABELS = ("false", "0", "no")


def blank_to_null(text: Column) -> Column:
    """Trim surrounding spaces; an empty result becomes null."""
    t = F.trim(text)
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def parse_timestamp(text: Column) -> Column:
    """Zone-less timestamp from the accepted forms; null for anything else,
    including impossible dates such as 30 February."""
    day_first = F.concat(
        F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2),
        F.lit(" "), F.substring(text, 12, 5), F.lit(":00"),
    )
    # the patterns are strict, the cast only has to find out whether the date exists
    iso = F.when(text.rlike(ISO_TIMESTAMP), F.rtrim(text, F.lit("Z"))).when(text.rlike(DAY_FIRST_TIMESTAMP), day_first)
    return iso.try_cast("timestamp_ntz")


def parse_amount(text: Column) -> Column:
    return F.when(
        text.rlike(AMOUNT), F.replace(text, F.lit(","), F.lit("")).cast("double")
    ).otherwise(F.lit(None).cast("double"))


def parse_label(text: Column) -> Column:
    t = F.lower(text)
    return (
        F.when(t.isin(*TRUE_LABELS), F.lit(True))
        .when(t.isin(*FALSE_LABELS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )

"""Counterparty cleaning and code standardisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_for_type(type_col: Column, value: Column, applies_to: str) -> Column:
    """Clean a field that only applies to one transaction type.

    'N/A' when the type is known and is not exactly ``applies_to`` (any value
    is overwritten), 'UNKNOWN' when the type matches and the value is missing,
    otherwise the value unchanged. A null type passes the value through.
    """
    return (
        F.when(type_col.isNull(), value)
        .when(type_col != F.lit(applies_to), F.lit("N/A"))
        .otherwise(F.coalesce(value, F.lit("UNKNOWN")))
    )


def clean_merchant(type_col: Column | None = None, code: Column | None = None) -> Column:
    t = F.col("transaction_type") if type_col is None else type_col
    c = F.col("merchant_code") if code is None else code
    return clean_for_type(t, c, "PAYMENT")


def clean_recipient(type_col: Column | None = None, account: Column | None = None) -> Column:
    t = F.col("transaction_type") if type_col is None else type_col
    c = F.col("recipient_account") if account is None else account
    return clean_for_type(t, c, "TRANSFER")


# Leading or trailing white space by the Unicode White_Space property.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def standardize_code(c: Column) -> Column:
    """Trim Unicode white space at both ends, upper-case, and turn an empty
    result into null. Inner characters are kept."""
    trimmed = F.upper(F.regexp_replace(c, _EDGE_SPACE, ""))
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)

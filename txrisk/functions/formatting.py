"""Human-readable text for alert reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.functions.calendar import epoch_micros
from txrisk.settings import RULE_NAMES


def short_id(tx_id: Column, length: int = 8) -> Column:
    """First characters of an id followed by '...'."""
    return F.concat(F.substring(tx_id, 1, length), F.lit("..."))


def time_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.' and six digits when the microseconds
    are not zero. Built from the zone-less value, so no time zone applies."""
    seconds = F.substring(ts.cast("string"), 1, 19)
    frac = F.pmod(epoch_micros(ts), F.lit(1_000_000))
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(
            seconds,
            F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))),
        )
    )


def money_text(amount: Column) -> Column:
    """'$' and the amount with two decimals, rounded from the exact binary
    value (2.675 gives 2.67), no thousands separator, '$-' for negatives."""
    return F.concat(F.lit("$"), F.call_function("format_number", amount, F.lit("0.00")))


def fired_rule_names(large: Column, odd: Column, susp: Column, fast: Column) -> Column:
    """Names of the fired rules joined by ', ' in report order."""
    flags = (large, odd, susp, fast)
    names = [F.when(f, F.lit(n)) for f, n in zip(flags, RULE_NAMES)]
    return F.array_join(F.array_compact(F.array(*names)), ", ")


def yes_no(flag: Column) -> Column:
    return F.when(flag, F.lit("Yes")).otherwise(F.lit("No"))

"""Rule predicates, the weighted score and the risk level.

Every predicate is null-safe: a null input makes the flag false, never null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.settings import DEFAULT_RULES, RuleSet


def large_amount(type_col: Column, amount: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Amount strictly above the limit of its exact type."""
    cond = F.lit(False)
    for tx_type, limit in rules.amount_limits.items():
        cond = cond | ((type_col == F.lit(tx_type)) & (amount > F.lit(float(limit))))
    return F.coalesce(cond, F.lit(False))


def odd_hours(ts: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Wall-clock hour inside the half-open range ``[start, end)``."""
    start, end = rules.odd_hours
    h = F.hour(ts)
    return F.coalesce((h >= F.lit(start)) & (h < F.lit(end)), F.lit(False))


def suspicious_merchant(clean_code: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Cleaned merchant code starts with (or contains) the marker, case-sensitive."""
    marker = F.lit(rules.merchant_marker)
    hit = clean_code.startswith(marker) if rules.merchant_match == "prefix" else clean_code.contains(marker)
    return F.coalesce(hit, F.lit(False))


def rapid(count_col: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    return F.coalesce(count_col >= F.lit(rules.rapid_min_count), F.lit(False))


def risk_score(large: Column, odd: Column, susp: Column, fast: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Sum of the weights of the fired rules, as an int."""
    def pts(flag, w):
        return F.when(flag, F.lit(int(w))).otherwise(F.lit(0))

    return (
        pts(large, rules.weight_large)
        + pts(odd, rules.weight_odd)
        + pts(susp, rules.weight_suspicious)
        + pts(fast, rules.weight_rapid)
    ).cast("int")


def risk_level(score: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    return (
        F.when(score >= F.lit(rules.high_cutoff), F.lit("HIGH"))
        .when(score >= F.lit(rules.medium_cutoff), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def level_rank(level: Column) -> Column:
    """Sort key putting HIGH first, then MEDIUM, then LOW."""
    return F.when(level == "HIGH", 0).when(level == "MEDIUM", 1).when(level == "LOW", 2).otherwise(3)


def detection_result(level: Column, label: Column) -> Column:
    """Outcome of HIGH-level detection against the label; a null label is a
    true negative, MEDIUM is a negative."""
    high = level == F.lit("HIGH")
    return (
        F.when(high & (label == F.lit(True)), F.lit("True Positive"))
        .when(~high & (label == F.lit(True)), F.lit("False Negative"))
        .when(high & (label == F.lit(False)), F.lit("False Positive"))
        .otherwise(F.lit("True Negative"))
    )

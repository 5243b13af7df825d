"""Rule scoring: the four flags, the weighted score and the risk level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import rules as R
from txrisk.functions.cleaning import clean_merchant, clean_recipient
from txrisk.operators.enrich import label_column
from txrisk.operators.velocity import trailing_count
from txrisk.schema import ASSESSMENT_COLUMNS
from txrisk.settings import DEFAULT_RULES, RuleSet

FLAG_COLUMNS = ("large_amount_flag", "odd_hours_flag", "suspicious_merchant_flag", "rapid_tx_flag")


def with_velocity(
    df: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    out: str = "tx_count_1h",
    reached_by: str | None = None,
    tasks_per_day: int | None = None,
) -> DataFrame:
    """Add the trailing-window row count of each transaction's account."""
    return trailing_count(df, rules.window_micros, out=out, reached_by=reached_by, tasks_per_day=tasks_per_day)


def score(
    df: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    *,
    keep_count: bool = False,
    reached_by: str | None = None,
    tasks_per_day: int | None = None,
) -> DataFrame:
    """Score every row of a transactions table.

    One output row per input row, repeats included, with the assessment
    columns. The rules never read the label; ``known_fraud`` is copied from
    ``is_flagged`` (null when the table has no label). The only shuffle is
    the velocity count's exchange by account and time bucket.

    With ``reached_by``, a boolean column that marks changed rows, only the rows
    whose score a marked row can change are returned, the marked ones included.
    The column is kept. ``tasks_per_day``: see :func:`trailing_count`.
    """
    counted = with_velocity(df, rules, reached_by=reached_by, tasks_per_day=tasks_per_day)
    marker = [reached_by] if reached_by else []
    merchant = clean_merchant()
    recipient = clean_recipient()
    large = R.large_amount(F.col("transaction_type"), F.col("amount"), rules)
    odd = R.odd_hours(F.col("timestamp"), rules)
    susp = R.suspicious_merchant(merchant, rules)
    fast = R.rapid(F.col("tx_count_1h"), rules)
    flagged = counted.select(
        "transaction_id",
        "timestamp",
        "account_number",
        "transaction_type",
        "amount",
        merchant.alias("merchant_code"),
        recipient.alias("recipient_account"),
        large.alias("large_amount_flag"),
        odd.alias("odd_hours_flag"),
        susp.alias("suspicious_merchant_flag"),
        label_column(counted).alias("known_fraud"),
        fast.alias("rapid_tx_flag"),
        "tx_count_1h",
        *marker,
    )
    scored = flagged.withColumn(
        "risk_score",
        R.risk_score(
            F.col("large_amount_flag"),
            F.col("odd_hours_flag"),
            F.col("suspicious_merchant_flag"),
            F.col("rapid_tx_flag"),
            rules,
        ),
    ).withColumn("risk_level", R.risk_level(F.col("risk_score"), rules))
    cols = list(ASSESSMENT_COLUMNS) + (["tx_count_1h"] if keep_count else []) + marker
    return scored.select(*cols)

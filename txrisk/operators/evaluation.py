"""Evaluation of HIGH-level detection against the known-fraud label, and the
small summary tables of the report.

Every summary here is a partial-then-final aggregation: the map side combines
rows into at most a handful of groups before anything is shuffled, so a hot
account or day never concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import rules as R
from txrisk.settings import RULE_NAMES

def is_true(c):
    """True only for a true value; false and null both give false."""
    return F.coalesce(c == F.lit(True), F.lit(False))


def ratio(num, den):
    """num / den as a double, 0.0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def detection_outcomes(scored: DataFrame) -> DataFrame:
    return scored.select(
        "transaction_id",
        "risk_level",
        "known_fraud",
        R.detection_result(F.col("risk_level"), F.col("known_fraud")).alias("detection_result"),
    )


def detection_counts(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy(R.detection_result(F.col("risk_level"), F.col("known_fraud")).alias("detection_result"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("detection_result")
    )


def confusion_columns(level, label):
    outcome = R.detection_result(level, label)
    return [
        F.count_if(outcome == "True Positive").alias("true_positives"),
        F.count_if(outcome == "False Negative").alias("false_negatives"),
        F.count_if(outcome == "False Positive").alias("false_positives"),
        F.count_if(outcome == "True Negative").alias("true_negatives"),
    ]


def with_metrics(confusion: DataFrame, target: float = 0.8) -> DataFrame:
    """Precision, recall, F1 (each 0.0 on a zero denominator) and the two
    strict verdicts against ``target``, from the four confusion counts."""
    tp, fn, fp = F.col("true_positives"), F.col("false_negatives"), F.col("false_positives")
    p = ratio(tp, tp + fp)
    r = ratio(tp, tp + fn)
    with_pr = confusion.withColumn("precision", p).withColumn("recall", r)
    pc, rc = F.col("precision"), F.col("recall")
    return (
        with_pr.withColumn(
            "f1_score",
            F.when(pc + rc == 0, F.lit(0.0)).otherwise(F.lit(2.0) * pc * rc / (pc + rc)),
        )
        .withColumn("precision_above_target", pc > F.lit(target))
        .withColumn("recall_above_target", rc > F.lit(target))
    )


def detection_metrics(scored: DataFrame, target: float = 0.8) -> DataFrame:
    """Exactly one row, also for an empty input."""
    confusion = scored.agg(*confusion_columns(F.col("risk_level"), F.col("known_fraud")))
    return with_metrics(confusion, target)


def risk_level_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("risk_level").agg(F.count(F.lit(1)).alias("count"))


def risk_level_summary(scored: DataFrame) -> DataFrame:
    """Count and percentage per level, HIGH first. The total comes from the
    at most three grouped rows, not from another scan."""
    counts = risk_level_counts(scored)
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return (
        counts.select(
            "risk_level",
            "count",
            (F.col("count").cast("double") * F.lit(100.0) / total.cast("double")).alias("percentage"),
        )
        .orderBy(R.level_rank(F.col("risk_level")))
    )


def fraud_totals(txns: DataFrame, label: str = "is_flagged") -> DataFrame:
    total = F.count(F.lit(1))
    fraud = F.count_if(is_true(F.col(label)))
    return txns.agg(total.alias("total_transactions"), fraud.alias("known_fraud_count")).select(
        "total_transactions",
        "known_fraud_count",
        ratio(F.col("known_fraud_count") * F.lit(100), F.col("total_transactions")).alias("fraud_percentage"),
    )


def rule_hit_rates(scored: DataFrame) -> DataFrame:
    """One row per rule: how often it fires and how often a firing row is
    known fraud. One aggregate pass, then the row is unpivoted."""
    fraud = is_true(F.col("known_fraud"))
    flags = ("large_amount_flag", "odd_hours_flag", "suspicious_merchant_flag", "rapid_tx_flag")
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(fraud).alias("_fraud")]
    for i, f in enumerate(flags):
        aggs.append(F.count_if(F.col(f)).alias(f"_fired{i}"))
        aggs.append(F.count_if(F.col(f) & fraud).alias(f"_hit{i}"))
    one = scored.agg(*aggs)
    per_rule = one.select(
        "_rows",
        "_fraud",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("rule_name"),
                        F.col(f"_fired{i}").alias("fired_count"),
                        F.col(f"_hit{i}").alias("fraud_fired_count"),
                    )
                    for i, name in enumerate(RULE_NAMES)
                ]
            )
        ).alias("r"),
    )
    fired, hit = F.col("r.fired_count"), F.col("r.fraud_fired_count")
    return per_rule.select(
        F.col("r.rule_name").alias("rule_name"),
        fired.alias("fired_count"),
        ratio(fired * F.lit(100), F.col("_rows")).alias("fired_percentage"),
        hit.alias("fraud_fired_count"),
        ratio(hit, fired).alias("rule_precision"),
        ratio(hit, F.col("_fraud")).alias("rule_recall"),
    )


def score_threshold_curve(scored: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall at every score cut-off that
    occurs. Rows are first reduced to one per distinct score (at most one per
    combination of the four flags), so the cumulative window runs over a
    handful of rows."""
    fraud = is_true(F.col("known_fraud"))
    per_score = scored.groupBy("risk_score").agg(
        F.count_if(fraud).alias("_pos"), F.count_if(~fraud).alias("_neg")
    )
    down = Window.partitionBy(F.lit(0)).orderBy(F.desc("risk_score"))
    at_or_above = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    cum = per_score.select(
        F.col("risk_score").alias("threshold"),
        F.sum("_pos").over(at_or_above).alias("true_positives"),
        F.sum("_neg").over(at_or_above).alias("false_positives"),
        F.sum("_pos").over(everything).alias("_p"),
        F.sum("_neg").over(everything).alias("_n"),
    )
    tp, fp = F.col("true_positives"), F.col("false_positives")
    return cum.select(
        "threshold",
        tp.cast("bigint").alias("true_positives"),
        fp.cast("bigint").alias("false_positives"),
        (F.col("_p") - tp).cast("bigint").alias("false_negatives"),
        (F.col("_n") - fp).cast("bigint").alias("true_negatives"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, F.col("_p")).alias("recall"),
    ).orderBy("threshold")


def flag_combination_counts(scored: DataFrame) -> DataFrame:
    fraud = is_true(F.col("known_fraud"))
    return scored.groupBy(
        "large_amount_flag",
        "odd_hours_flag",
        "suspicious_merchant_flag",
        "rapid_tx_flag",
        "risk_score",
        "risk_level",
    ).agg(F.count(F.lit(1)).alias("transaction_count"), F.count_if(fraud).alias("known_fraud_count"))


def type_level_matrix(scored: DataFrame) -> DataFrame:
    return scored.groupBy("transaction_type", "risk_level").agg(F.count(F.lit(1)).alias("count"))


def _level_counts():
    lvl = F.col("risk_level")
    fraud = is_true(F.col("known_fraud"))
    return {
        "transaction_count": F.count(F.lit(1)),
        "high_count": F.count_if(lvl == "HIGH"),
        "medium_count": F.count_if(lvl == "MEDIUM"),
        "low_count": F.count_if(lvl == "LOW"),
        "known_fraud_count": F.count_if(fraud),
        "true_positive_count": F.count_if((lvl == "HIGH") & fraud),
    }


def daily_risk_trend(scored: DataFrame) -> DataFrame:
    counts = [c.alias(name) for name, c in _level_counts().items()]
    return scored.groupBy(F.to_date("timestamp").alias("date")).agg(*counts).orderBy("date")


def hourly_activity_profile(scored: DataFrame) -> DataFrame:
    fraud = is_true(F.col("known_fraud"))
    return (
        scored.groupBy(F.hour("timestamp").cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.avg("amount").alias("avg_amount"),
            F.count_if(fraud).alias("known_fraud_count"),
            F.count_if(F.col("risk_level") == "HIGH").alias("high_count"),
        )
        .select(
            "hour",
            "transaction_count",
            "avg_amount",
            "known_fraud_count",
            ratio(F.col("known_fraud_count"), F.col("transaction_count")).alias("fraud_rate"),
            "high_count",
        )
        .orderBy("hour")
    )


def level_count_columns() -> dict:
    """Aggregates shared by the per-group risk profiles, by output name."""
    return _level_counts()


def rule_overlap_matrix(scored: DataFrame) -> DataFrame:
    """For every rule and every pair of rules: rows where all of them fire,
    how many of those are known fraud, and that share. Shows which rules
    add detections and which only repeat another rule. One aggregation,
    then unpivoted into ten rows."""
    fraud = is_true(F.col("known_fraud"))
    flags = ("large_amount_flag", "odd_hours_flag", "suspicious_merchant_flag", "rapid_tx_flag")
    pairs = [(i, j) for i in range(4) for j in range(i, 4)]
    aggs = []
    for i, j in pairs:
        both = F.col(flags[i]) & F.col(flags[j])
        aggs.append(F.count_if(both).alias(f"_b{i}{j}"))
        aggs.append(F.count_if(both & fraud).alias(f"_f{i}{j}"))
    one = scored.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(RULE_NAMES[i]).alias("rule_a"),
                    F.lit(RULE_NAMES[j]).alias("rule_b"),
                    F.col(f"_b{i}{j}").alias("fired_count"),
                    F.col(f"_f{i}{j}").alias("fraud_fired_count"),
                )
                for i, j in pairs
            ]
        )
    )
    return one.select(rows.alias("r")).select(
        F.col("r.rule_a").alias("rule_a"),
        F.col("r.rule_b").alias("rule_b"),
        F.col("r.fired_count").alias("fired_count"),
        F.col("r.fraud_fired_count").alias("fraud_fired_count"),
        ratio(F.col("r.fraud_fired_count"), F.col("r.fired_count")).alias("fraud_share"),
    )

"""A learned fraud classifier next to the rules: logistic regression on the
rule flags, the trailing-hour count, amount, hour and type.

Features are native column expressions; training is Spark ML's distributed
optimiser, and scoring is a per-row projection, so both scale with the
cluster. Rows are split into training and held-out sets by a hash of the
row, which is stable across runs and partitionings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.cleaning import standardize_code
from txrisk.operators.scoring import score
from txrisk.settings import DEFAULT_RULES, RuleSet

# Standard transaction types, one indicator feature each.
KNOWN_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT")

FEATURES = (
    "f_log_amount",
    "f_negative",
    "f_night",
    "f_hour_sin",
    "f_hour_cos",
    "f_large",
    "f_suspicious",
    "f_rapid",
    "f_count",
) + tuple(f"f_type_{t.lower()}" for t in KNOWN_TYPES)


@dataclass
class ClassifierRun:
    model: LogisticRegressionModel
    holdout_auc: float
    rules_holdout_auc: float


def fraud_features(txns: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Scored rows plus numeric features and a stable holdout marker."""
    scored = score(txns, rules, keep_count=True)
    std_type = standardize_code(F.col("transaction_type"))
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    hour = F.coalesce(F.hour("timestamp"), F.lit(12)).cast("double")
    angle = hour * F.lit(3.141592653589793 / 12.0)
    feats = {
        "f_log_amount": F.log1p(F.abs(amount)),
        "f_negative": (amount < 0).cast("double"),
        "f_night": F.col("odd_hours_flag").cast("double"),
        "f_hour_sin": F.sin(angle),
        "f_hour_cos": F.cos(angle),
        "f_large": F.col("large_amount_flag").cast("double"),
        "f_suspicious": F.coalesce(
            F.upper(F.col("merchant_code")).contains("SUSPICIOUS"), F.lit(False)
        ).cast("double"),
        "f_rapid": F.col("rapid_tx_flag").cast("double"),
        "f_count": F.log1p(F.col("tx_count_1h").cast("double")),
    }
    for t in KNOWN_TYPES:
        feats[f"f_type_{t.lower()}"] = F.coalesce(std_type == F.lit(t), F.lit(False)).cast("double")
    holdout = F.pmod(F.xxhash64("transaction_id", "timestamp", "account_number", "amount"), F.lit(5)) == 0
    return scored.withColumns(feats).withColumn("in_holdout", holdout)


def train(features: DataFrame, max_iter: int = 30, reg: float = 0.001) -> ClassifierRun:
    """Fit on labelled non-holdout rows; report held-out AUC of the model and
    of the rule score for comparison."""
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        features.where(F.col("known_fraud").isNotNull()).withColumn("label", F.col("known_fraud").cast("double"))
    )
    fit_rows = assembled.where(~F.col("in_holdout"))
    held = assembled.where(F.col("in_holdout"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    model = lr.fit(fit_rows)
    ev = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    auc = ev.evaluate(model.transform(held))
    rules_auc = BinaryClassificationEvaluator(
        rawPredictionCol="rule_score", labelCol="label", metricName="areaUnderROC"
    ).evaluate(held.withColumn("rule_score", F.col("risk_score").cast("double")))
    return ClassifierRun(model, auc, rules_auc)


def apply_model(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    scored = model.transform(assembled)
    return scored.select(
        "transaction_id",
        "timestamp",
        "account_number",
        "transaction_type",
        "amount",
        "risk_score",
        "risk_level",
        "known_fraud",
        vector_to_array("probability")[1].alias("fraud_probability"),
        "in_holdout",
    )


# Probability cut-offs at which the model is compared with the rules.
PROBABILITY_CUTOFFS = tuple(round(0.05 * i, 2) for i in range(1, 20))


def rule_score_cutoffs(rules: RuleSet = DEFAULT_RULES) -> tuple:
    """Every positive score the weights can produce: the sums over the
    non-empty subsets of the four weights."""
    w = (rules.weight_large, rules.weight_odd, rules.weight_suspicious, rules.weight_rapid)
    return tuple(sorted({sum(w[i] for i in range(4) if mask >> i & 1) for mask in range(1, 16)}))


def compare_with_rules(
    model_scored: DataFrame, cutoffs=PROBABILITY_CUTOFFS, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Precision and recall on held-out labelled rows of the model's
    probability at fixed cut-offs and of the rule score at each score that
    occurs, in one long table. Each method is one aggregation pass whose
    single row is unpivoted, so no labelled row is gathered anywhere."""
    held = model_scored.where(F.col("in_holdout") & F.col("known_fraud").isNotNull())
    fraud = F.col("known_fraud")

    def curve(method: str, score: str, cuts) -> DataFrame:
        aggs = [F.count_if(fraud).alias("_pos")]
        for i, c in enumerate(cuts):
            hit = F.col(score) >= F.lit(c)
            aggs.append(F.count_if(hit & fraud).alias(f"_tp{i}"))
            aggs.append(F.count_if(hit & ~fraud).alias(f"_fp{i}"))
        one = held.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(float(c)).alias("threshold"),
                        F.col(f"_tp{i}").alias("tp"),
                        F.col(f"_fp{i}").alias("fp"),
                    )
                    for i, c in enumerate(cuts)
                ]
            )
        )
        tp, fp, pos = F.col("r.tp"), F.col("r.fp"), F.col("_pos")
        return one.select("_pos", rows.alias("r")).select(
            F.lit(method).alias("method"),
            F.col("r.threshold").alias("threshold"),
            tp.alias("true_positives"),
            fp.alias("false_positives"),
            (pos - tp).alias("false_negatives"),
            F.when(tp + fp == 0, F.lit(0.0)).otherwise(tp / (tp + fp)).alias("precision"),
            F.when(pos == 0, F.lit(0.0)).otherwise(tp / pos).alias("recall"),
        )

    return curve("model", "fraud_probability", cutoffs).unionByName(
        curve("rules", "risk_score", rule_score_cutoffs(rules))
    )

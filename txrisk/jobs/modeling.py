"""Model and test-data jobs: the learned classifier, the search for better rule
settings, and burst injection."""

from __future__ import annotations

import datetime
import logging
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import bursts as B
from txrisk.operators import classifier as C
from txrisk.operators import isolation
from txrisk.operators.rule_search import compare_rule_settings
from txrisk.settings import DEFAULT_AMOUNT_LIMITS, RuleSet
from txrisk.sources.staging import stage
from txrisk.sources.tables import transactions

log = logging.getLogger("txrisk")


def learned_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on the known-fraud label (holding out a
    fifth of rows by hash) and score every transaction with a fraud
    probability. Held-out AUC of the model and of the rule score are logged."""
    features = stage(C.fraud_features(transactions(spark, data_dir)))
    run = C.train(features)
    log.info("held-out AUC: model %.4f, rule score %.4f", run.holdout_auc, run.rules_holdout_auc)
    return C.apply_model(run.model, features)


def inject_bursts(
    spark: SparkSession, data_dir: str, bursts: int = 25, rows_per_burst: int = 4, gap_minutes: int = 10, seed: int = 42
) -> DataFrame:
    """The transactions plus seeded rapid-succession bursts of labelled fraud."""
    return B.inject_bursts(transactions(spark, data_dir), bursts, rows_per_burst, gap_minutes, seed)


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with how unusual it is, found without fraud labels."""
    return isolation.unusual_transactions(transactions(spark, data_dir))


def model_vs_rules_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out precision and recall of the learned classifier at probability
    cut-offs next to those of the rule score at its possible cut-offs."""
    features = stage(C.fraud_features(transactions(spark, data_dir)))
    run = C.train(features)
    return C.compare_with_rules(stage(C.apply_model(run.model, features)))


def rule_settings_search(
    spark: SparkSession, data_dir: str, check_from: datetime.datetime = datetime.datetime(2024, 12, 1)
) -> DataFrame:
    """Try combinations of amount limits, odd hours, minimum counts and HIGH
    cut-offs on the rows before ``check_from``, and check them on the rest."""
    names = ("limit_percent", "odd_hours_end", "minimum_count", "high_cutoff")
    tried = list(product((50, 100, 200), (4, 5), (3, 4, 5), (30, 40, 50)))
    candidates = [
        RuleSet(
            amount_limits={t: limit * percent / 100 for t, limit in DEFAULT_AMOUNT_LIMITS.items()},
            odd_hours=(0, odd_end),
            rapid_min_count=least,
            high_cutoff=cutoff,
        )
        for percent, odd_end, least, cutoff in tried
    ]
    found = compare_rule_settings(transactions(spark, data_dir), candidates, check_from)
    values = [F.array(*map(F.lit, column))[F.col("setting")].alias(name) for name, column in zip(names, zip(*tried))]
    return found.select(
        *values,
        *[f"{period}_{c}" for period in ("tuning", "check") for c in ("tp", "fp", "fn", "f1")],
        "is_best",
    )

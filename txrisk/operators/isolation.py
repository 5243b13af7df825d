"""How unusual each transaction is, learned without fraud labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.cleaning import standardize_code
from txrisk.operators.joins import lookup_join
from txrisk.operators.velocity import trailing_count
from txrisk.sources.staging import stage

HOUR_MICROS = 3_600_000_000
#: The forest is built from at most TREES * ROWS_PER_TREE transactions, chosen by
#: hash; every transaction is scored.
TREES = 100
ROWS_PER_TREE = 256
DEPTH = 8
FEATURES = ("log_amount", "amount_rarity", "hour_rarity", "merchant_rarity", "recent_count")


def unusual_transactions(txns: DataFrame) -> DataFrame:
    """Every transaction with ``unusual_score``, from 0 to 1; higher is rarer.

    Isolation trees split a sample at random values of random features. Rows
    that few splits set apart are unlike the others. The features are the
    amount, how rare such an amount is for the type, the hour and the kind of
    merchant (the code up to its first hyphen), and the account's number of
    transactions in the last hour. Missing values are a kind of their own.
    ``is_flagged`` is never read, and ids only choose the sample.
    """
    rows = stage(_features(txns.drop("is_flagged")))
    # equal rows have equal hashes and equal features, so ties don't matter
    sample = rows.orderBy(F.xxhash64("transaction_id", "timestamp", "account_number", "amount", *FEATURES), *FEATURES)
    sample = np.array(sample.select(*FEATURES).limit(TREES * ROWS_PER_TREE).collect(), dtype=float).reshape(-1, len(FEATURES))
    forest = rows.sparkSession.sparkContext.broadcast(_grow(sample))

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(_scores(forest.value, np.column_stack(columns).astype(float)))

    return rows.select(
        "transaction_id", "timestamp", "account_number", "amount", score(*FEATURES).alias("unusual_score")
    )


def _features(txns: DataFrame) -> DataFrame:
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    size = F.coalesce(F.signum(amount) * F.log1p(F.abs(amount)), F.lit(-1.0))
    # beyond any real amount, and infinite ones with them
    size = F.greatest(F.lit(-50.0), F.least(F.lit(50.0), size))
    kinds = {
        "type": F.coalesce(standardize_code(F.col("transaction_type")), F.lit("")),
        "amount_class": F.floor(size * 2).cast("int"),
        "hour": F.coalesce(F.hour("timestamp"), F.lit(-1)),
        "merchant": F.coalesce(F.substring_index(standardize_code(F.col("merchant_code")), "-", 1), F.lit("")),
    }
    counted = trailing_count(txns, HOUR_MICROS)
    known_time = F.col("timestamp").isNotNull() & F.col("account_number").isNotNull()
    recent = F.when(known_time, F.log("tx_count_1h")).otherwise(0.0)
    rows = stage(
        counted.select(
            "transaction_id", "timestamp", "account_number", "amount",
            size.alias("log_amount"), recent.alias("recent_count"), *[c.alias(name) for name, c in kinds.items()],
        )
    )
    total = rows.count()
    for name, keys in (("amount", ["type", "amount_class"]), ("hour", ["hour"]), ("merchant", ["type", "merchant"])):
        rows = _with_rarity(rows, keys, f"{name}_rarity", total)
    return rows.drop(*kinds)


def _with_rarity(rows: DataFrame, keys: list[str], name: str, total: int) -> DataFrame:
    """Add minus the logarithm of the share of rows with the same keys."""
    rarity: Column = -F.log(F.count("*") / F.lit(total))
    return lookup_join(rows, rows.groupBy(*keys).agg(rarity.alias(name)), keys, "inner")


def _usual_depth(n: np.ndarray) -> np.ndarray:
    """Mean number of splits that set one of ``n`` rows apart."""
    n = np.maximum(n, 1.0)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


def _grow(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Feature and limit of each split, and the depth at each end, per tree.

    The children of node i are 2i + 1 and 2i + 2. Below a node that isn't split,
    all rows go left and keep its depth."""
    random = np.random.default_rng(7)
    nodes = 2 ** (DEPTH + 1) - 1
    feature = np.zeros((TREES, nodes), dtype=np.int64)
    limit = np.full((TREES, nodes), np.inf)
    depth = np.zeros((TREES, nodes))
    for tree in range(TREES):
        parts = {0: sample[random.permutation(len(sample))[:ROWS_PER_TREE]]}
        split_depth = {0: 0}
        for node in range(nodes):
            part, above = parts.pop(node, None), split_depth.pop(node, 0)
            if part is None:
                continue
            depth[tree, node] = above + _usual_depth(np.array(float(len(part))))
            if 2 * node + 2 >= nodes:
                continue
            varied = np.flatnonzero(np.ptp(part, axis=0) > 0) if len(part) > 1 else []
            left = np.ones(len(part), dtype=bool)
            if len(varied):
                feature[tree, node] = f = random.choice(varied)
                limit[tree, node] = random.uniform(part[:, f].min(), part[:, f].max())
                left = part[:, f] <= limit[tree, node]
                parts[2 * node + 2], split_depth[2 * node + 2] = part[~left], above + 1
            parts[2 * node + 1], split_depth[2 * node + 1] = part[left], above + (len(varied) > 0)
    return feature, limit, depth, max(float(_usual_depth(np.array(min(len(sample), ROWS_PER_TREE)))), 1.0)


def _scores(forest: tuple[np.ndarray, np.ndarray, np.ndarray, float], rows: np.ndarray) -> np.ndarray:
    feature, limit, depth, usual = forest
    total = np.zeros(len(rows))
    every = np.arange(len(rows))
    for tree in range(len(feature)):
        node = np.zeros(len(rows), dtype=np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[every, feature[tree, node]] > limit[tree, node])
        total += depth[tree, node]
    return 2.0 ** (-total / len(feature) / usual)

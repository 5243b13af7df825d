"""Approximate statistics against exact values, burst injection laws, and
the learned classifier's held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from txrisk.operators import approx as AP
from txrisk.operators import bursts as B
from txrisk.operators import classifier as C
from txrisk.operators.scoring import score
from txrisk.sources.staging import stage
from txrisk.sources.tables import transactions


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    txns = transactions(spark, odd_dir)
    got = {r["transaction_type"]: r for r in AP.amount_quantiles(txns).collect()}
    amounts = {}
    for r in txns.where(F.col("amount").isNotNull()).collect():
        amounts.setdefault(r["transaction_type"], []).append(r["amount"])
    assert set(got) == set(amounts)
    for t, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[t]["amount_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[t][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # some rank of v among the sorted values lies within (q +- 0.01) n
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n, (t, q)


def test_daily_active_accounts_close_to_exact(spark, small_dir):
    txns = transactions(spark, small_dir)
    exact = {
        r["date"]: (r["n"], r["d"])
        for r in txns.where(F.col("timestamp").isNotNull() & F.col("account_number").isNotNull())
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(F.count("*").alias("n"), F.count_distinct("account_number").alias("d"))
        .collect()
    }
    got = {r["date"]: r for r in AP.daily_active_accounts(txns).collect()}
    assert set(got) == set(exact)
    for day, (n, d) in exact.items():
        assert got[day]["transaction_count"] == n
        est = got[day]["active_accounts"]
        if d < 100:
            assert est == d
        else:
            assert abs(est - d) <= 0.05 * d


def test_bursts_fire_velocity_and_are_reproducible(spark, small_dir):
    txns = transactions(spark, small_dir)
    out = B.inject_bursts(txns, bursts=7, rows_per_burst=5, gap_minutes=15, seed=3)
    assert out.where(~F.col("injected")).count() == txns.count()
    injected = out.where(F.col("injected"))
    assert injected.count() == 35
    assert injected.select("transaction_id").distinct().count() == 35
    scored = score(out.drop("injected")).join(injected.select("transaction_id", "timestamp"), ["transaction_id", "timestamp"])
    rows = injected.collect()
    assert all(100 <= r["amount"] <= 1000 and r["is_flagged"] for r in rows)
    assert all((r["transaction_type"] == "PAYMENT") == (r["merchant_code"] is not None) for r in rows)
    assert all(r["recipient_account"] != r["account_number"] for r in rows if r["transaction_type"] == "TRANSFER")
    # from the third row of each burst on, the rapid rule fires (the seven
    # bursts land on seven different accounts here)
    bursts = {}
    for r in rows:
        bursts.setdefault(r["account_number"], []).append((r["timestamp"], r["transaction_id"]))
    assert len(bursts) == 7
    flags = {r["transaction_id"]: r["rapid_tx_flag"] for r in scored.collect()}
    for burst in bursts.values():
        burst.sort()
        assert all(flags[tx] for _, tx in burst[2:])
    again = B.inject_bursts(txns.repartition(3), bursts=7, rows_per_burst=5, gap_minutes=15, seed=3)
    assert sorted(again.where(F.col("injected")).collect()) == sorted(rows)


def test_burst_transfers_go_to_other_accounts_of_the_input(spark, small_dir):
    txns = transactions(spark, small_dir)
    added = B.inject_bursts(txns, bursts=9, rows_per_burst=4).where("injected AND transaction_type = 'TRANSFER'").collect()
    accounts = {r[0] for r in txns.select("account_number").distinct().collect()}
    assert added
    assert all(r["recipient_account"] in accounts - {None, r["account_number"]} for r in added)


def test_bursts_reject_bad_parameters(spark, small_dir):
    txns = transactions(spark, small_dir)
    with pytest.raises(ValueError):
        B.inject_bursts(txns, rows_per_burst=2)
    with pytest.raises(ValueError):
        B.inject_bursts(txns, rows_per_burst=5, gap_minutes=20)


def test_classifier_beats_chance_on_held_out_rows(spark):
    import os

    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    features = stage(C.fraud_features(transactions(spark, data_dir)))
    run = C.train(features)
    assert run.holdout_auc > 0.75
    scored = C.apply_model(run.model, features)
    probs = scored.agg(F.min("fraud_probability"), F.max("fraud_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert scored.count() == features.count()


def test_model_and_rule_curves(spark):
    import os

    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    features = stage(C.fraud_features(transactions(spark, data_dir)))
    run = C.train(features, max_iter=10)
    curve = C.compare_with_rules(C.apply_model(run.model, features)).collect()
    model = sorted((r for r in curve if r["method"] == "model"), key=lambda r: r["threshold"])
    rules = sorted((r for r in curve if r["method"] == "rules"), key=lambda r: r["threshold"])
    assert len(model) == len(C.PROBABILITY_CUTOFFS) and len(rules) == len(C.rule_score_cutoffs())
    for rows in (model, rules):
        recalls = [r["recall"] for r in rows]
        assert recalls == sorted(recalls, reverse=True)
        assert len({r["true_positives"] + r["false_negatives"] for r in rows}) == 1

"""Invariants of generated labelled tables."""

import pytest
from pyspark.sql import functions as F

from txrisk.operators.scoring import score
from txrisk.operators.synth import NORMAL_AMOUNTS, synthesize_transactions


@pytest.fixture(scope="module")
def table(spark):
    return synthesize_transactions(spark, 5000, 0.1, seed=11, partitions=4).cache()


def test_exact_counts_and_unique_ids(table):
    assert table.count() == 5000
    assert table.where("is_flagged").count() == 500
    assert table.select("transaction_id").distinct().count() == 5000


def test_normal_amounts_and_null_pattern(table):
    normal = table.where(~F.col("is_flagged")).collect()
    for r in normal:
        lo, hi = NORMAL_AMOUNTS[r["transaction_type"]]
        assert lo <= r["amount"] <= hi
        assert not (r["merchant_code"] or "").startswith("SUSPICIOUS")
    for r in table.collect():
        assert (r["merchant_code"] is not None) == (r["transaction_type"] == "PAYMENT")
        assert (r["recipient_account"] is not None) == (r["transaction_type"] == "TRANSFER")
        if r["recipient_account"] is not None:
            assert r["recipient_account"] != r["account_number"]


def test_same_seed_same_rows_at_any_partitioning(spark, table):
    again = synthesize_transactions(spark, 5000, 0.1, seed=11, partitions=7)
    assert sorted(again.collect()) == sorted(table.collect())


def test_normal_rows_never_reach_high(table):
    scored = score(table)
    assert scored.where(~F.col("known_fraud") & (F.col("risk_level") == "HIGH") & ~F.col("rapid_tx_flag")).count() == 0


def test_rejects_bad_ratio(spark):
    with pytest.raises(ValueError):
        synthesize_transactions(spark, 10, 1.5)


def test_generated_run_end_to_end(spark, scratch):
    from txrisk.plans.end_to_end import run_synthetic

    result = run_synthetic(spark, scratch, num_transactions=2000, fraud_ratio=0.1, seed=5)
    row = result.summary.collect()[0]
    assert row["loaded_rows"] == 2000
    assert row["true_positives"] + row["false_negatives"] == 200
    assert row["high_count"] + row["medium_count"] + row["low_count"] == 2000
    assert set(result.outputs) >= {"transactions", "risk_assessment", "summary_report", "generated_csv"}

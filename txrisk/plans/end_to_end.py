"""One run from delivered records to report: type and load the feed, score,
store the derived tables and build the report datasets."""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators import evaluation as EV
from txrisk.plans import reports as RP
from txrisk.plans.analysis import load_if_absent, run_risk_analysis
from txrisk.settings import DEFAULT_RULES, RuleSet
from txrisk.operators.synth import synthesize_transactions
from txrisk.sources import csv_io, store
from txrisk.sources.feed import type_records


@dataclass
class RunResult:
    outputs: dict = field(default_factory=dict)
    duration_seconds: float = 0.0
    summary: DataFrame | None = None


def run(feed: DataFrame, output_dir: str, mode: str = "overwrite", rules: RuleSet = DEFAULT_RULES) -> RunResult:
    """Type the feed (every record kept), load it into the transactions table
    in ``mode`` ('overwrite' or 'ignore'), score it, store the derived
    tables, write the report and chart datasets, and return their locations,
    the duration and a one-row summary."""
    return _score_and_report(type_records(feed), output_dir, mode, rules, time.monotonic())


def run_synthetic(
    spark,
    output_dir: str,
    num_transactions: int = 1000,
    fraud_ratio: float = 0.05,
    seed: int = 42,
    mode: str = "overwrite",
    rules: RuleSet = DEFAULT_RULES,
) -> RunResult:
    """Generate a labelled table, export it as CSV, load the CSV with the
    declared schema, then score and report as :func:`run` does."""
    start = time.monotonic()
    generated = synthesize_transactions(spark, num_transactions, fraud_ratio, seed)
    csv_path = csv_io.write_csv(generated, f"{output_dir}/generated_csv")
    result = _score_and_report(csv_io.read_csv(spark, csv_path), output_dir, mode, rules, start)
    result.outputs["generated_csv"] = csv_path
    return result


def _score_and_report(rows: DataFrame, output_dir: str, mode: str, rules: RuleSet, start: float) -> RunResult:
    spark = rows.sparkSession
    txns_path = load_if_absent(rows, f"{output_dir}/transactions", mode=mode)
    txns = store.read_back(spark, txns_path)
    tables = run_risk_analysis(spark, txns, f"{output_dir}/derived", rules, show_summaries=False)
    scored = store.read_back(spark, tables.assessment)

    report_dir = f"{output_dir}/report"
    outputs = {
        "transactions": txns_path,
        "enriched_transactions": tables.enriched,
        "transaction_velocity": tables.velocity,
        "risk_assessment": tables.assessment,
        "summary_report": store.write_table(RP.summary_report(scored), f"{report_dir}/summary"),
        "risk_levels": store.write_table(EV.risk_level_summary(scored), f"{report_dir}/risk_levels"),
        "detection_results": store.write_table(EV.detection_counts(scored), f"{report_dir}/detection_results"),
        "explained_alerts": store.write_table(RP.explain_alerts(RP.top_alerts(scored, 10)), f"{report_dir}/explained_alerts"),
        "charts": store.write_table(RP.dashboard_datasets(txns, scored), f"{report_dir}/charts"),
    }
    report = store.read_back(spark, outputs["summary_report"])
    summary = report.select(
        F.col("total_transactions").alias("loaded_rows"),
        "high_count",
        "medium_count",
        "low_count",
        "true_positives",
        "false_negatives",
        "false_positives",
        "true_negatives",
    )
    return RunResult(outputs, time.monotonic() - start, summary)

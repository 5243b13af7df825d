"""The scoring run: enrich the loaded transactions, count velocity, apply
the rules, store the three derived tables and show the summaries."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.operators import evaluation as EV
from txrisk.operators.enrich import enrich
from txrisk.operators.scoring import score
from txrisk.plans import reports as RP
from txrisk.schema import ASSESSMENT_COLUMNS, TRANSACTION_COLUMNS, VELOCITY_COLUMNS
from txrisk.sources.staging import stage, temporary_tables
from txrisk.settings import DEFAULT_RULES, RuleSet
from txrisk.sources import store

log = logging.getLogger("txrisk")


@dataclass
class AnalysisTables:
    enriched: str
    velocity: str
    assessment: str
    enriched_rows: int


def run_risk_analysis(
    spark: SparkSession,
    txns: DataFrame,
    output_dir: str,
    rules: RuleSet = DEFAULT_RULES,
    show_summaries: bool = True,
) -> AnalysisTables:
    """Store ``enriched_transactions``, ``transaction_velocity`` and
    ``risk_assessment`` under ``output_dir``, each replacing the previous
    table, and print the level summary, detection counts and top 5 alerts.

    The scored rows are computed once (one shuffle by account and time
    bucket) and checkpointed to shared storage; velocity and assessment are
    projections of that checkpoint, and the summaries read the stored table.
    """
    enriched_path = store.write_table(enrich(txns), f"{output_dir}/enriched_transactions")
    # counted from the stored Parquet footers, not by recomputing the rows
    enriched_rows = store.read_back(spark, enriched_path).count()
    log.info("enriched rows: %d", enriched_rows)

    with temporary_tables():
        scored = stage(score(txns, rules, keep_count=True))
        velocity_path = store.write_table(scored.select(*VELOCITY_COLUMNS), f"{output_dir}/transaction_velocity")
        assessment_path = store.write_table(scored.select(*ASSESSMENT_COLUMNS), f"{output_dir}/risk_assessment")

    if show_summaries:
        stored = store.read_back(spark, assessment_path)
        EV.risk_level_summary(stored).show(truncate=False)
        EV.detection_counts(stored).show(truncate=False)
        RP.top_alerts(stored, 5).show(truncate=False)
    return AnalysisTables(enriched_path, velocity_path, assessment_path, enriched_rows)


def load_if_absent(typed_feed: DataFrame, path: str, mode: str = "ignore") -> str:
    """Load typed feed rows into the transactions table at ``path``.

    With ``ignore`` (the original loader's behaviour) an existing table is
    kept untouched even when the feed changed; ``overwrite`` replaces it. A
    table that an earlier run didn't finish counts as absent.
    """
    spark = typed_feed.sparkSession
    rows = typed_feed.select(*TRANSACTION_COLUMNS)
    existed = store.table_exists(spark, path)
    # what a stopped load left behind is replaced
    store.write_table(rows, path, mode=mode if existed else "overwrite")
    loaded = store.read_back(spark, path)
    if existed and mode == "ignore":
        log.info("transactions table exists at %s; kept as is", path)
    log.info("loaded rows: %d; columns: %s", loaded.count(), loaded.dtypes)
    return path


def table_schema(df: DataFrame) -> DataFrame:
    """Column names and Spark type names of a table, in table order."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in time order (nulls last), then id, then amount."""
    order = [F.asc_nulls_last("timestamp"), F.asc("transaction_id"), F.asc_nulls_last("amount")]
    # a distributed top-n; the numbering window then sees only n rows
    top = df.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int").alias("row_number"), *df.columns
    )

"""Table jobs: the scoring run, exports, schema, preview and analyst SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.scoring import RISK_ASSESSMENT_SQL
from txrisk.operators.scoring import score
from txrisk.plans import analysis as AN
from txrisk.plans import export as EX
from txrisk.schema import ASSESSMENT_COLUMNS
from txrisk.session import new_run_dir
from txrisk.sources import store
from txrisk.sources.staging import stage, temporary_tables
from txrisk.sources.tables import bank_accounts, feed, merchant_registry, transactions

PREVIEW_TRANSACTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp ASC NULLS LAST, transaction_id ASC, amount ASC NULLS LAST) AS INTEGER) AS row_number, *
FROM account_txns ORDER BY row_number LIMIT 5
"""

TABLE_SCHEMA_SQL = """
SELECT CAST(column_index AS INTEGER) AS ordinal, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type
FROM duckdb_columns() WHERE table_name = 'account_txns'
"""

EXPORT_TRANSACTIONS_CSV_SQL = "SELECT * FROM account_txns"

SCORED_EXPORT_BY_DATE_SQL = "SELECT *, CAST(timestamp AS DATE) AS event_date FROM (" + RISK_ASSESSMENT_SQL + ") scored"

# The default analyst query: detection outcome counts per registered account type.
DEFAULT_ADHOC_QUERY = """
SELECT b.account_type, a.risk_level, count(*) AS transactions,
       count_if(a.known_fraud) AS known_fraud
FROM risk_assessment a LEFT JOIN bank_accounts b ON a.account_number = b.account_number
GROUP BY b.account_type, a.risk_level
"""


def run_risk_analysis(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The scoring job: store enriched_transactions, transaction_velocity and
    risk_assessment (each replacing the previous table), show the summaries,
    and return the stored assessment."""
    out = output_dir or new_run_dir(spark, "analysis")
    tables = AN.run_risk_analysis(spark, transactions(spark, data_dir), out)
    return store.read_back(spark, tables.assessment).select(*ASSESSMENT_COLUMNS)


def export_transactions_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the transactions as a time-ordered CSV folder and read it back."""
    out = output_dir or new_run_dir(spark, "export")
    return EX.export_csv(transactions(spark, data_dir), f"{out}/transactions_csv")


def scored_export_by_date(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the scored transactions partitioned by event date; read back."""
    out = output_dir or new_run_dir(spark, "export")
    # stored first, since range partitioning reads its input twice
    with temporary_tables():
        return EX.export_by_date(stage(score(transactions(spark, data_dir))), f"{out}/risk_assessment_by_date")


def table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.table_schema(transactions(spark, data_dir))


def preview_transactions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return AN.preview(transactions(spark, data_dir), n)


def register_views(
    spark: SparkSession, data_dir: str, with_derived: bool = True, stored_dir: str | None = None
) -> list[str]:
    """Register the loaded tables and the derived tables as temporary views
    for analyst SQL; returns the view names. The derived tables are read
    from ``stored_dir`` (the output folder of a scoring run) when given, and
    otherwise defined lazily from the loaded transactions."""
    txns = transactions(spark, data_dir)
    views = {
        "account_txns": txns,
        "transactions": txns,
        "txn_feed": feed(spark, data_dir),
        "bank_accounts": bank_accounts(spark, data_dir),
        "merchant_registry": merchant_registry(spark, data_dir),
    }
    if with_derived and stored_dir:
        for name in ("enriched_transactions", "transaction_velocity", "risk_assessment"):
            views[name] = store.read_back(spark, f"{stored_dir}/{name}")
    elif with_derived:
        from txrisk.operators.enrich import enrich
        from txrisk.operators.scoring import with_velocity

        views["enriched_transactions"] = enrich(txns)
        views["transaction_velocity"] = with_velocity(txns.select("transaction_id", "account_number", "timestamp"))
        views["risk_assessment"] = score(txns)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_ADHOC_QUERY, stored_dir: str | None = None
) -> DataFrame:
    """Run an analyst's Spark SQL over the loaded and derived tables."""
    register_views(spark, data_dir, stored_dir=stored_dir)
    return spark.sql(query)

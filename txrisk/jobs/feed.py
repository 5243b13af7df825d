"""Feed jobs: typing and validating delivered records, loading, merging and
keeping the stored assessment current, and the end-to-end run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.jobs.scoring import RISK_ASSESSMENT_SQL
from txrisk.operators.scoring import score
from txrisk.plans import end_to_end
from txrisk.plans import feed_merge as M
from txrisk.plans.analysis import load_if_absent
from txrisk.plans.export import export_by_date
from txrisk.schema import ASSESSMENT_COLUMNS, TRANSACTION_SCHEMA
from txrisk.session import new_run_dir
from txrisk.sources import feed as FD
from txrisk.sources import store
from txrisk.sources.csv_io import read_outside_csv
from txrisk.sources.tables import feed, transactions

log = logging.getLogger("txrisk")


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record typed into the transaction schema, read with
    the declared feed schema; nothing deduplicated."""
    records = feed(spark, data_dir)
    log.info("records read: %d", records.count())
    return FD.type_records(records)


def parse_feed_with_rejects(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate every record. Valid rows go to the clean table, invalid rows
    with their reason and source file to the quarantine table."""
    checked = FD.validate(feed(spark, data_dir))
    out = output_dir or new_run_dir(spark, "feed_check")
    store.write_table(checked, f"{out}/checked_feed")
    stored = store.read_back(spark, f"{out}/checked_feed")
    store.write_table(FD.valid_records(stored), f"{out}/clean_records")
    store.write_table(FD.rejected_records(stored), f"{out}/quarantine")
    for row in FD.reject_counts(stored).collect():
        log.info("rejected %s: %d", row["reject_reason"], row["count"])
    return stored


def load_transactions_if_absent(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the typed feed into the transactions table only when the table
    does not exist yet; returns the table's content after the run."""
    path = target or f"{new_run_dir(spark, 'load')}/transactions"
    load_if_absent(FD.type_records(feed(spark, data_dir)), path, mode="ignore")
    return store.read_back(spark, path, TRANSACTION_SCHEMA)


def load_outside_csv(spark: SparkSession, csv_path: str, target: str | None = None, multi_line: bool = True) -> DataFrame:
    """Load transactions CSV files written by another program into the
    transactions table, replacing it; returns the loaded table."""
    path = target or f"{new_run_dir(spark, 'outside-csv')}/transactions"
    load_if_absent(read_outside_csv(spark, csv_path, multi_line), path, mode="overwrite")
    return store.read_back(spark, path, TRANSACTION_SCHEMA)


def _checked_winners(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Validate the feed once into ``<out>/checked_feed``, quarantine the
    invalid records, and store and return the winning record per id."""
    checked_path = store.write_table(FD.validate(feed(spark, data_dir)), f"{out}/checked_feed")
    checked = store.read_back(spark, checked_path)
    store.write_table(FD.rejected_records(checked), f"{out}/quarantine")
    winners_path = store.write_table(FD.latest_per_id(FD.valid_records(checked)), f"{out}/winners")
    return store.read_back(spark, winners_path, TRANSACTION_SCHEMA)


def merge_feed_into_transactions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert the valid delivered records into the transactions table by id,
    the latest delivery winning; invalid records are quarantined."""
    out = output_dir or new_run_dir(spark, "merge")
    winners = _checked_winners(spark, data_dir, out)
    merged = M.merge_winners(transactions(spark, data_dir), winners)
    store.write_table(merged, f"{out}/transactions")
    return store.read_back(spark, f"{out}/transactions", TRANSACTION_SCHEMA)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, how many records were rejected, superseded,
    inserted or applied as updates when the feed is merged."""
    return M.reconcile_deliveries(transactions(spark, data_dir), FD.validate(feed(spark, data_dir)))


def incremental_rescore(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the delivery, then bring the stored assessment up to date by
    rescoring only the dates that a changed row can reach.

    The assessment is stored by date below ``<output_dir>/risk_assessment``;
    without a complete one it is first built by a full scoring run. After a
    stop, the next run with the same delivery gives the same tables.
    """
    out = output_dir or new_run_dir(spark, "rescore")
    target = transactions(spark, data_dir)
    assessment = f"{out}/risk_assessment"
    if not store.table_exists(spark, assessment):
        export_by_date(M.score_by_day(target), assessment, replace_all=True, gathered=True)

    winners = _checked_winners(spark, data_dir, out)
    merged_path = store.write_table(M.merge_winners(target, winners), f"{out}/transactions")
    merged = store.read_back(spark, merged_path, TRANSACTION_SCHEMA)
    M.update_assessment(assessment, merged, M.changed_rows(target, winners))
    return store.read_back(spark, assessment, score(target).schema).select(*ASSESSMENT_COLUMNS)


def alert_changes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Which HIGH alerts a merged delivery raises, withdraws or rescores.

    The changes are stored below ``<output_dir>/alert_changes`` and the alerts
    that are open after them below ``<output_dir>/open_alerts``. Both follow
    from the transactions and the delivery alone and replace what an earlier
    run stored, so a rerun after a stop records no change twice.
    """
    out = output_dir or new_run_dir(spark, "alerts")
    target = transactions(spark, data_dir)
    winners = _checked_winners(spark, data_dir, out)
    merged_path = store.write_table(M.merge_winners(target, winners), f"{out}/transactions")
    after_path = store.write_table(
        score(store.read_back(spark, merged_path, TRANSACTION_SCHEMA)).where("risk_level = 'HIGH'"), f"{out}/high_risk"
    )
    after = store.read_back(spark, after_path)
    changes_path = store.write_table(M.alert_changes(score(target), after, winners), f"{out}/alert_changes")
    open_alerts = after.groupBy("transaction_id").agg(F.max("risk_score").alias("risk_score"))
    store.write_table(open_alerts, f"{out}/open_alerts")
    return store.read_back(spark, changes_path)


def end_to_end_run(spark: SparkSession, data_dir: str, output_dir: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Delivered records to report in one run; returns the one-row summary."""
    out = output_dir or new_run_dir(spark, "run")
    result = end_to_end.run(feed(spark, data_dir), out, mode=mode)
    log.info("run outputs: %s; %.1f s", result.outputs, result.duration_seconds)
    return result.summary


# Delivered records typed as the feed jobs type them: fields trimmed of
# spaces, blanks null, id lower-cased, time, amount and label parsed from
# their accepted forms.
TYPED_FEED_SQL = r"""
SELECT feed_offset, received_at, source_file,
       lower(nullif(trim(transaction_id), '')) AS transaction_id,
       CASE WHEN regexp_full_match(nullif(trim(timestamp), ''), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
                 AND TRY_CAST(substr(trim(timestamp), 18, 2) AS INTEGER) < 60
            THEN try_cast(replace(replace(trim(timestamp), 'T', ' '), 'Z', '') AS TIMESTAMP)
            WHEN regexp_full_match(nullif(trim(timestamp), ''), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
            THEN try_strptime(trim(timestamp), '%d/%m/%Y %H:%M') END AS timestamp,
       nullif(trim(account_number), '') AS account_number,
       nullif(trim(transaction_type), '') AS transaction_type,
       CASE WHEN regexp_full_match(nullif(trim(amount), ''), '-?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?')
            THEN CAST(replace(trim(amount), ',', '') AS DOUBLE) END AS amount,
       nullif(trim(merchant_code), '') AS merchant_code,
       nullif(trim(recipient_account), '') AS recipient_account,
       CASE WHEN lower(trim(is_flagged)) IN ('true', '1', 'yes') THEN true
            WHEN lower(trim(is_flagged)) IN ('false', '0', 'no') THEN false END AS is_flagged
FROM txn_feed
"""

INGEST_FEED_SQL = """
SELECT feed_offset, transaction_id, timestamp, account_number, transaction_type, amount,
       merchant_code, recipient_account, is_flagged
FROM (""" + TYPED_FEED_SQL + """) typed
"""

CHECKED_FEED_SQL = """
SELECT *, reject_reason IS NULL AS is_valid FROM (
  SELECT feed_offset, received_at, source_file, transaction_id, timestamp, account_number,
         upper(transaction_type) AS transaction_type, amount, merchant_code, recipient_account, is_flagged,
         CASE WHEN transaction_id IS NULL THEN 'missing_id'
              WHEN timestamp IS NULL THEN 'bad_timestamp'
              WHEN account_number IS NULL THEN 'missing_account'
              WHEN upper(transaction_type) IS NULL
                OR upper(transaction_type) NOT IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT') THEN 'bad_type'
              WHEN amount IS NULL THEN 'bad_amount' END AS reject_reason
  FROM (""" + TYPED_FEED_SQL + """) typed
) checked
"""

PARSE_FEED_WITH_REJECTS_SQL = """
SELECT feed_offset, received_at, source_file, transaction_id, timestamp, account_number, transaction_type,
       amount, merchant_code, recipient_account, is_flagged, is_valid, reject_reason
FROM (""" + CHECKED_FEED_SQL + """) c
"""

LOAD_TRANSACTIONS_IF_ABSENT_SQL = """
SELECT transaction_id, timestamp, account_number, transaction_type, amount, merchant_code,
       recipient_account, is_flagged
FROM (""" + TYPED_FEED_SQL + """) typed
"""

MERGE_FEED_INTO_TRANSACTIONS_SQL = """
WITH valid AS (SELECT * FROM (""" + CHECKED_FEED_SQL + """) c WHERE is_valid),
winners AS (
  SELECT transaction_id, timestamp, account_number, transaction_type, amount, merchant_code,
         recipient_account, is_flagged
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY received_at DESC, feed_offset DESC) AS rn FROM valid) r
  WHERE rn = 1
)
SELECT * FROM account_txns t
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.transaction_id = t.transaction_id)
UNION ALL
SELECT * FROM winners
"""


DELIVERY_RECONCILIATION_SQL = """
WITH checked AS (""" + CHECKED_FEED_SQL + """),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY is_valid, transaction_id ORDER BY received_at DESC, feed_offset DESC) AS place
  FROM checked
),
present AS (SELECT transaction_id, count(*) AS present FROM account_txns GROUP BY 1),
fates AS (
  SELECT source_file, received_at, present,
         CASE WHEN NOT is_valid THEN 'rejected' WHEN place > 1 THEN 'superseded'
              WHEN present IS NULL THEN 'inserted' ELSE 'updated' END AS fate
  FROM ranked LEFT JOIN present USING (transaction_id)
)
SELECT source_file, min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS record_count,
       count(*) FILTER (WHERE fate = 'rejected') AS rejected_count,
       count(*) FILTER (WHERE fate = 'superseded') AS superseded_count,
       count(*) FILTER (WHERE fate = 'inserted') AS inserted_count,
       count(*) FILTER (WHERE fate = 'updated') AS updated_count,
       CAST(coalesce(sum(present) FILTER (WHERE fate = 'updated'), 0) AS BIGINT) AS replaced_rows
FROM fates GROUP BY source_file
"""


def _assessment_over(rows_sql: str) -> str:
    """The risk assessment statement with its input table replaced."""
    return RISK_ASSESSMENT_SQL.replace("  FROM account_txns\n", "  FROM (" + rows_sql + ") input_rows\n")


INCREMENTAL_RESCORE_SQL = _assessment_over(MERGE_FEED_INTO_TRANSACTIONS_SQL)

ALERT_CHANGES_SQL = """
WITH before AS (
  SELECT transaction_id, max(risk_score) AS score_before FROM (""" + RISK_ASSESSMENT_SQL + """) b
  WHERE risk_level = 'HIGH' GROUP BY 1
),
after AS (
  SELECT transaction_id, max(risk_score) AS score_after FROM (""" + INCREMENTAL_RESCORE_SQL + """) a
  WHERE risk_level = 'HIGH' GROUP BY 1
)
SELECT transaction_id,
       CASE WHEN score_before IS NULL THEN 'raised' WHEN score_after IS NULL THEN 'withdrawn' ELSE 'rescored' END AS change,
       score_before, score_after,
       transaction_id IN (SELECT transaction_id FROM (""" + CHECKED_FEED_SQL + """) c WHERE is_valid) AS in_delivery
FROM before FULL JOIN after USING (transaction_id)
WHERE score_before IS DISTINCT FROM score_after
"""

END_TO_END_RUN_SQL = (
    "WITH scored AS ("
    + _assessment_over(LOAD_TRANSACTIONS_IF_ABSENT_SQL)
    + """)
SELECT count(*) AS loaded_rows,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high_count,
       count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_count,
       count(*) FILTER (WHERE risk_level = 'LOW') AS low_count,
       count(*) FILTER (WHERE risk_level = 'HIGH' AND known_fraud) AS true_positives,
       count(*) FILTER (WHERE risk_level <> 'HIGH' AND known_fraud) AS false_negatives,
       count(*) FILTER (WHERE risk_level = 'HIGH' AND NOT known_fraud) AS false_positives,
       count(*) FILTER (WHERE known_fraud IS NULL OR (NOT known_fraud AND risk_level <> 'HIGH')) AS true_negatives
FROM scored
"""
)

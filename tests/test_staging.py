from pathlib import Path

import pytest
from pyspark.sql import functions as F

from txrisk import session
from txrisk.jobs import reporting, tables
from txrisk.sources.staging import Staging, stage, temporary_tables


def test_staged_rows_are_the_written_ones_and_can_be_dropped(spark):
    staging = Staging(spark, "test")
    a = staging.table(spark.range(5).withColumn("r", F.rand()))
    assert a.collect() == a.collect()
    b = staging.table(a.filter("id < 0"))
    assert b.count() == 0 and b.columns == ["id", "r"]
    staging.drop(a)
    assert b.count() == 0
    with pytest.raises(Exception):
        a.count()


def test_only_tables_of_this_run_are_dropped(spark):
    with pytest.raises(KeyError):
        Staging(spark, "test").drop(spark.range(3))


def test_tables_of_a_block_are_deleted_at_its_end(spark):
    results = Staging(spark, "test")
    with temporary_tables():
        inner = stage(spark.range(4))
        kept = results.table(inner.filter("id > 1"))
    assert kept.count() == 2
    with pytest.raises(Exception):
        inner.count()
    outside = stage(spark.range(3))
    assert outside.count() == 3


def test_reports_leave_only_their_datasets(spark, small_dir, scratch, monkeypatch):
    # a folder of its own, since other sessions may stage tables in the shared one
    monkeypatch.setattr(session, "shared_dir", lambda spark: f"{scratch}/shared")
    assert reporting.risk_report(spark, small_dir, f"{scratch}/report").count() == 1
    assert reporting.dashboard_datasets(spark, small_dir, f"{scratch}/charts").count() > 0
    assert tables.run_risk_analysis(spark, small_dir, f"{scratch}/tables").count() > 0
    assert tables.scored_export_by_date(spark, small_dir, f"{scratch}/dated").count() > 0
    runs = Path(f"{scratch}/shared/txrisk-runs")
    assert runs.exists() and not list(runs.iterdir())

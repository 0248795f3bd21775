"""The nightly run reads and stores catalog tables."""

from __future__ import annotations

import pytest

from feedlens.operators import kpi, monitoring, rollup
from feedlens.plans import nightly, study
from feedlens.sources.sql import run_sql
from feedlens.sources.tables import Database, read_alert_rules, read_feed, read_messages

RUN = "2024-10-04"


@pytest.fixture(scope="module")
def database(spark, sf_dir, tmp_path_factory) -> str:
    name = "app_logs"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path_factory.mktemp(name)}'")
    for table in ("feed_actions", "message_actions", "alert_rules"):
        spark.sql(f"CREATE TABLE {name}.{table} USING parquet OPTIONS (path '{sf_dir}/{table}.parquet')")
    return name


def test_the_run_stores_what_the_jobs_give_from_files(spark, sf_dir, database):
    got = {tuple(r)[:4]: r.value for r in nightly.run_nightly(spark, database, RUN).collect()}
    feed, messages = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    want = {("dimension_report", r.dimension, r.dimension_value, m): r[m]
            for r in rollup.report_for_days(feed, messages, "2024-10-03", "2024-10-03").collect()
            for m in ("views", "likes", "messages_received", "messages_sent", "users_received", "users_sent")}
    want |= {("kpi_trend", "day", r.day.isoformat(), m): r[m] for r in kpi.kpi_trend(feed, RUN).collect()
             for m in ("dau", "views", "likes", "ctr")}
    want |= {("metric_monitor", r.os, r.metric, m): r[m]
             for r in monitoring.run_monitor(feed, messages, read_alert_rules(spark, sf_dir), RUN).collect()
             for m in ("latest_value", "outliers", "points")}
    assert got == {key: None if v is None else float(v) for key, v in want.items()}


def test_a_rerun_replaces_the_rows_of_its_run_date(spark, database):
    tables = ["dimension_report", "kpi_trend", "metric_monitor"]
    nightly.run_nightly(spark, database, "2024-10-03")
    nightly.run_nightly(spark, database, RUN)
    before = [sorted(map(str, spark.table(f"{database}.{t}").collect())) for t in tables]
    nightly.run_nightly(spark, database, RUN)
    assert [sorted(map(str, spark.table(f"{database}.{t}").collect())) for t in tables] == before
    assert spark.table(f"{database}.kpi_trend").count() == 14


def test_queries_and_analyst_sql_read_a_database(spark, sf_dir, database):
    assert study.daily_kpis(spark, Database(database)).collect() == study.daily_kpis(spark, sf_dir).collect()
    count = "SELECT count(*) AS n FROM {feed_actions}"
    assert run_sql(spark, count, Database(database)).first() == run_sql(spark, count, sf_dir).first()

"""Plan shape of the core jobs: filters reach the scan, scans read only what
they use, and no Python or unpartitioned window runs over the data."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from feedlens.plans import study


def formatted(df) -> str:
    """The text ``explain("formatted")`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


CORE = ["kpi_trend", "daily_kpis", "dimension_report_range", "user_activity_daily",
        "feed_bucket_metrics", "metric_monitor_full_week", "user_experiment_metrics",
        "ctr_welch_test", "views_distribution", "daily_arm_ctr", "duplicate_row_audit"]


@pytest.mark.parametrize("name", CORE)
def test_no_python_in_core_plans(spark, sf_dir, name):
    text = formatted(getattr(study, name)(spark, sf_dir))
    assert "Python" not in text and "ArrowEval" not in text


@pytest.mark.parametrize("name", ["kpi_trend", "dimension_report_range", "feed_bucket_metrics",
                                  "user_experiment_metrics"])
def test_time_filter_is_pushed_to_the_scan(spark, sf_dir, name):
    text = formatted(getattr(study, name)(spark, sf_dir))
    pushed = re.findall(r"PushedFilters: \[(.*?)\]", text)
    assert pushed and all("GreaterThanOrEqual(time" in p and "LessThan(time" in p for p in pushed)


def test_scans_read_only_used_columns(spark, sf_dir):
    text = formatted(study.kpi_trend(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", text)
    assert schemas == ["user_id:bigint,action:string,time:timestamp"]


def test_mann_whitney_has_no_global_window_over_values(spark, sf_dir):
    text = formatted(study.ctr_mann_whitney_test(spark, sf_dir))
    # the only windows are per block (partitioned) and over the small block-offset table
    windows = re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", text)
    assert windows
    assert any("_block" in w for w in windows)


def test_message_log_is_scanned_once_per_report(spark, sf_dir):
    text = formatted(study.dimension_report_range(spark, sf_dir))
    scans = re.findall(r"Scan parquet .*?message_actions", text)
    assert len(re.findall(r"ReadSchema: struct<user_id:bigint,receiver_id:bigint,time:timestamp>",
                          text)) == 1, scans


def shuffled_inputs(text: str) -> list[str]:
    """For each hash or range exchange, the first aggregate or scan found beneath it."""
    tree = text.split("\n\n")[0].splitlines()
    found = []
    for i, line in enumerate(tree):
        if "Exchange" not in line or "BroadcastExchange" in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in tree[i + 1:]:
            if len(below) - len(below.lstrip(" :+-")) <= depth:
                break
            if "HashAggregate" in below or "Scan" in below:
                found.append("aggregate" if "HashAggregate" in below else "scan")
                break
    return found


@pytest.mark.parametrize("name", ["dimension_report_range", "user_activity_daily", "kpi_trend",
                                  "user_experiment_metrics", "metric_monitor_full_week",
                                  "daily_arm_ctr", "duplicate_row_audit"])
def test_rows_are_aggregated_before_every_shuffle(spark, sf_dir, name):
    inputs = shuffled_inputs(formatted(getattr(study, name)(spark, sf_dir)))
    assert inputs and all(kind == "aggregate" for kind in inputs), inputs


@pytest.mark.parametrize("name", ["top_users_by_activity", "linearized_likes", "metric_histogram"])
def test_totals_come_from_the_stored_users_and_not_from_a_second_scan(spark, sf_dir, name):
    assert "Scan parquet" not in formatted(getattr(study, name)(spark, sf_dir))


def test_the_check_sees_a_raw_row_shuffle(spark, sf_dir):
    from feedlens.sources.tables import read_feed

    raw = read_feed(spark, sf_dir).repartition(8, "user_id").groupBy("user_id").count()
    assert "scan" in shuffled_inputs(formatted(raw))


def test_day_partitioned_tables_are_pruned(spark, sf_dir, tmp_path):
    import datetime as dt

    from feedlens.operators import kpi
    from feedlens.sources import ingest
    from feedlens.sources.tables import FEED_SCHEMA, read_feed

    start = dt.datetime(2024, 9, 20, tzinfo=dt.timezone.utc)
    end = dt.datetime(2024, 10, 4, tzinfo=dt.timezone.utc)
    stored = ingest.load_feed(spark, f"{sf_dir}/feed_actions.parquet", str(tmp_path / "feed"),
                              start, end)
    trend = kpi.kpi_trend(stored, "2024-10-04")
    text = formatted(trend)
    assert re.search(r"PartitionFilters: \[.*day.*\]", text)
    raw = {r.day: r for r in kpi.kpi_trend(read_feed(spark, sf_dir), "2024-10-04").collect()}
    # the load drops rows with other actions, so only DAU may be lower
    for r in trend.collect():
        assert (r.views, r.likes) == (raw[r.day].views, raw[r.day].likes)
        assert r.dau <= raw[r.day].dau
    assert ingest.read_validated(spark, str(tmp_path / "feed"), FEED_SCHEMA).columns[-1] == "day"


def test_monitor_window_prunes_stored_days(spark, sf_dir, tmp_path):
    import datetime as dt

    from feedlens.operators import monitoring
    from feedlens.sources import ingest
    from feedlens.sources.tables import read_feed

    start = dt.datetime(2024, 9, 20, tzinfo=dt.timezone.utc)
    end = dt.datetime(2024, 10, 4, tzinfo=dt.timezone.utc)
    stored = ingest.load_feed(spark, f"{sf_dir}/feed_actions.parquet", str(tmp_path / "feed"),
                              start, end)
    first, last = monitoring.monitor_window("2024-10-04")
    got = monitoring.feed_bucket_metrics(stored, first, last)
    assert re.search(r"PartitionFilters: \[.*day.*\]", formatted(got))
    raw = {(r.bucket, r.os): r.views for r in
           monitoring.feed_bucket_metrics(read_feed(spark, sf_dir), first, last).collect()}
    mine = {(r.bucket, r.os): r.views for r in got.collect()}
    assert mine and mine == {k: v for k, v in raw.items() if k in mine}

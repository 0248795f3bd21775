"""Bucket edges, limits and the per-rule summary of the monitor."""

from __future__ import annotations

import datetime as dt

from feedlens.operators import monitoring
from tests.fixtures import at, feed_rows, message_rows


def test_bucket_edges(spark):
    times = [at("2024-01-29", "10:00:00"), at("2024-01-29", "10:29:59"), at("2024-01-29", "10:30:00")]
    feed = feed_rows(spark, [(1, "view", t, 0, 20, "iOS", 1) for t in times])
    first, last = at("2024-01-29", "00:00:00"), at("2024-01-29", "23:30:00")
    got = {r.bucket: r.active_users
           for r in monitoring.feed_bucket_metrics(feed, first, last).collect()}
    assert got == {dt.datetime(2024, 1, 29, 10, 0): 2, dt.datetime(2024, 1, 29, 10, 30): 1}


def test_default_window_ends_with_yesterdays_first_bucket():
    first, last = monitoring.monitor_window("2024-01-30")
    assert first == at("2024-01-23", "00:00:00") and last == at("2024-01-29", "00:00:00")
    _, full_last = monitoring.monitor_window("2024-01-30", include_last_day=True)
    assert full_last == at("2024-01-29", "23:30:00")


def test_window_includes_last_bucket_but_not_the_next(spark):
    feed = feed_rows(spark, [(1, "view", at("2024-01-29", "00:29:59"), 0, 20, "iOS", 1),
                             (1, "view", at("2024-01-29", "00:30:00"), 0, 20, "iOS", 1)])
    first, last = monitoring.monitor_window("2024-01-30")
    assert monitoring.feed_bucket_metrics(feed, first, last).count() == 1


def test_limits_are_strict_and_null_is_ok(spark):
    values = [10.0, 14.0, 16.0, 4.0, None, 17.0, 3.0]
    points = spark.createDataFrame(
        [("iOS", "views", dt.datetime(2024, 1, 29, i), v) for i, v in enumerate(values)],
        "os string, metric string, bucket timestamp, value double")
    rules = spark.createDataFrame([("iOS", "views", 10.0, 2.0)], "os string, metric string, mean double, sd double")
    banded = monitoring.control_bands(points, rules)
    b = banded.first()
    assert (b.lower, b.upper) == (4.0, 16.0)
    assert round(b.warn_lower, 6) == 6.08 and round(b.warn_upper, 6) == 13.92
    status = {r.value: r.status for r in monitoring.flag_outliers(banded).collect()}
    assert status == {10.0: "ok", 14.0: "ok", 16.0: "ok", 4.0: "ok", None: "ok",
                      17.0: "outlier", 3.0: "outlier"}


def test_summary_has_a_row_per_rule(spark):
    feed = feed_rows(spark, [(1, "like", at("2024-01-29", "00:10:00"), 0, 20, "iOS", 1),
                             (1, "view", at("2024-01-28", "09:00:00"), 0, 20, "iOS", 1)])
    msgs = message_rows(spark, [(1, 2, at("2024-01-28", "09:00:00"), "iOS")])
    rules = spark.createDataFrame(
        [("iOS", "CTR", 0.2, 0.01), ("iOS", "messages", 1.0, 1.0), ("Android", "views", 5.0, 1.0)],
        "os string, metric string, mean double, sd double")
    got = {(r.os, r.metric): r for r in monitoring.run_monitor(feed, msgs, rules, "2024-01-30").collect()}
    assert len(got) == 3
    ctr = got[("iOS", "CTR")]
    assert ctr.latest_bucket == dt.datetime(2024, 1, 29, 0, 0) and ctr.latest_value is None
    assert ctr.points == 1 and ctr.outliers == 1
    assert ctr.outlier_times == [dt.datetime(2024, 1, 28, 9, 0)]
    empty = got[("Android", "views")]
    assert empty.latest_bucket is None and empty.outliers == 0 and empty.outlier_times == []


def test_alert_messages(spark):
    feed = feed_rows(spark, [(1, "like", at("2024-01-29", "00:10:00"), 0, 20, "iOS", 1),
                             (1, "view", at("2024-01-28", "09:00:00"), 0, 20, "iOS", 1)])
    msgs = message_rows(spark, [(1, 2, at("2024-01-28", "09:00:00"), "iOS")])
    rules = spark.createDataFrame([("iOS", "CTR", 0.2, 0.01), ("Android", "views", 5.0, 1.0)],
                                  "os string, metric string, mean double, sd double")
    summary = monitoring.run_monitor(feed, msgs, rules, "2024-01-30")
    texts = {(r.os, r.metric): r.text for r in monitoring.alert_messages(summary).collect()}
    assert texts[("iOS", "CTR")] == ("Current report (iOS):\nCTR: null, outliers: 1, "
                                     "outlier times: [2024-01-28 09:00:00]")
    assert texts[("Android", "views")] == ("Current report (Android):\nviews: null, outliers: 0, "
                                           "outlier times: []")

"""The daily dimension report on a hand-checked day."""

from __future__ import annotations

from feedlens.operators import rollup
from feedlens.plans import daily_report
from tests.fixtures import rollup_fixture

DAY = "2024-01-29"

# (dimension, value): views, likes, messages_received, messages_sent, users_received, users_sent
EXPECTED = {
    ("gender", "female"): (2, 2, 2, 3, 2, 2),
    ("gender", "male"): (4, 1, 2, 1, 1, 1),
    ("os", "Android"): (1, 2, 0, 0, 0, 0),
    ("os", "iOS"): (5, 1, 4, 4, 3, 3),
    ("age", "до 18"): (2, 1, 2, 3, 2, 2),
    ("age", "18-30"): (3, 0, 2, 1, 1, 1),
    ("age", "31-50"): (1, 1, 0, 0, 0, 0),
    ("age", "50+"): (0, 1, 0, 0, 0, 0),
}


def as_dict(df):
    return {(r.dimension, r.dimension_value): tuple(r[m] for m in rollup.MEASURES)
            for r in df.collect()}


def test_report_matches_hand_count(spark):
    feed, msgs = rollup_fixture(spark)
    assert as_dict(rollup.report_for_days(feed, msgs, DAY, DAY)) == EXPECTED


def test_each_dimension_sums_to_labelled_feed_totals(spark):
    feed, msgs = rollup_fixture(spark)
    got = as_dict(rollup.report_for_days(feed, msgs, DAY, DAY))
    for dim in rollup.DIMENSIONS:
        views = sum(v[0] for (d, _), v in got.items() if d == dim)
        likes = sum(v[1] for (d, _), v in got.items() if d == dim)
        assert (views, likes) == (6, 3)


def test_pure_receivers_and_feedless_senders(spark):
    feed, msgs = rollup_fixture(spark)
    daily = {r.user_id: r for r in rollup.user_message_daily(msgs, DAY, DAY).collect()}
    assert 3 not in daily                      # only received
    assert daily[5].messages_received == 0     # sent, received nothing
    assert (daily[1].messages_sent, daily[1].users_sent) == (3, 2)
    assert (daily[1].messages_received, daily[1].users_received) == (2, 2)
    wide = {r.user_id: r for r in rollup.user_message_daily(msgs, DAY, DAY, True).collect()}
    assert wide[3].messages_received == 1 and wide[3].messages_sent == 0
    assert sum(r.messages_sent for r in wide.values()) == sum(
        r.messages_received for r in wide.values()) == 5


def test_unknown_label_keeps_feedless_senders(spark):
    feed, msgs = rollup_fixture(spark)
    got = as_dict(rollup.report_for_days(feed, msgs, DAY, DAY, unknown_label="unknown"))
    for dim in rollup.DIMENSIONS:
        assert got[(dim, "unknown")][3] == 1   # user 5's one message
        assert sum(v[3] for (d, _), v in got.items() if d == dim) == 5


def test_two_devices_copy_message_totals(spark):
    feed, msgs = rollup_fixture(spark)
    extra = feed.limit(1).selectExpr("user_id", "post_id", "action", "time", "gender", "age",
                                     "country", "city", "'Android' AS os", "source", "exp_group")
    activity = rollup.activity_for_days(feed.unionByName(extra), msgs, DAY, DAY)
    rows = [r for r in activity.collect() if r.user_id == 1]
    assert len(rows) == 2 and {r.messages_sent for r in rows} == {3}


def test_daily_job_replaces_its_day(spark, tmp_path):
    feed, msgs = rollup_fixture(spark)
    table = "report_fixture_replace"
    first = daily_report.run_daily_report(spark, feed, msgs, table, run_date="2024-01-30",
                                          location=str(tmp_path / "t"))
    again = daily_report.run_daily_report(spark, feed, msgs, table, run_date="2024-01-30",
                                          location=str(tmp_path / "t"))
    assert first.count() == again.count() == 8
    assert as_dict(spark.table(table)) == EXPECTED


def test_append_mode_adds_a_copy(spark, tmp_path):
    feed, msgs = rollup_fixture(spark)
    table = "report_fixture_append"
    where = str(tmp_path / "t")
    daily_report.run_daily_report(spark, feed, msgs, table, run_date="2024-01-30", location=where)
    daily_report.run_daily_report(spark, feed, msgs, table, run_date="2024-01-30", location=where,
                                  mode="append")
    assert spark.table(table).count() == 16

"""Root causes of alerts, and whom to give a new feed.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter

import pytest

from feedlens.operators import root_cause, targeting
from feedlens.operators.monitoring import seasonal_monitor
from feedlens.plans import study
from feedlens.plans.calendar import EXPERIMENT_WEEK
from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, read_feed

RUN = dt.date(2024, 2, 15)
FIRST = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
HALF_HOUR = dt.timedelta(minutes=30)


def test_slices_equal_a_plain_count(spark):
    rng, rows = random.Random(1), []
    for k in range(14 * 48):
        for user in range(2 if k != 600 else 30):
            if k not in (500, 501):  # an outage, and above a surge from one city
                rows.append((user, 1, rng.choice(["view", "view", "View"]), FIRST + k * HALF_HOUR, rng.choice([0, 1, None]),
                             rng.choice([17, 40, None]), "", rng.choice(["A", None]) if k != 600 else "B", "iOS", "ads", user % 3))
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    messages = spark.createDataFrame([], MESSAGE_SCHEMA)
    alerts = [r for r in seasonal_monitor(feed, messages, RUN).collect() if r.status != "ok"]
    got = {(r.bucket, r.dimension, r.slice): r for r in root_cause.alert_root_cause(feed, messages, RUN).collect()}
    counts = Counter((r[3], d, s) for r in rows if r[2] == "view" for d, s in (
        ("gender", "female" if r[4] == 0 else "male"), ("age", "до 18" if r[5] == 17 else "31-50" if r[5] else "50+"),
        ("country", ""), ("city", r[7]), ("source", "ads"), ("exp_group", str(r[10]))))
    slices = {(d, s) for _, d, s in counts}
    want = {}
    for a in alerts:
        at = a.bucket.astimezone(dt.timezone.utc)
        before = [b for day in range(1, 8) for j in (-1, 0, 1) if (b := at - dt.timedelta(days=day) + j * HALF_HOUR) >= FIRST]
        for d, s in slices:
            usual = [counts[b, d, s] for b in before]
            if counts[at, d, s] or any(usual):
                value, expected = counts[at, d, s], statistics.fmean(usual)
                want[a.bucket, d, s] = (value, expected, (value - expected) / (a.value - a.expected), expected / a.expected)
    assert {r.metric for r in alerts} == {"views"} and got.keys() == want.keys() and want
    for key, values in want.items():
        assert (got[key].value, got[key].expected, got[key].contribution, got[key].usual_share) == pytest.approx(values)


def test_no_alerts_without_events(spark):
    empty = spark.createDataFrame([], FEED_SCHEMA), spark.createDataFrame([], MESSAGE_SCHEMA)
    assert root_cause.alert_root_cause(*empty, RUN).count() == 0


@pytest.mark.parametrize("where", ["sf_dir", "odd_dir"])
def test_slices_add_up_to_their_alert(spark, request, where):
    data_dir = request.getfixturevalue(where)
    alerts = {(r.os, r.metric, r.bucket): r for r in study.seasonal_monitor(spark, data_dir).collect() if r.status != "ok"}
    sums: dict = {}
    for r in study.alert_root_cause(spark, data_dir).collect():
        total = sums.setdefault((r.os, r.metric, r.bucket, r.dimension), [0, 0.0, 0.0])
        for i, x in enumerate((r.value, r.expected, r.contribution)):
            total[i] += x
    assert len(sums) == 6 * len(alerts)
    for (*alert, _), total in sums.items():
        a = alerts[tuple(alert)]
        assert total == pytest.approx([a.value, a.expected, 1.0])


def test_the_new_feed_goes_to_those_who_like_more_with_it(spark):
    rng, rows = random.Random(2), []
    before, week = FIRST, FIRST + dt.timedelta(days=7)
    for user in range(800):
        fan, arm = user % 4 < 2, user // 4 % 2 + 1
        share = {1: 0.5, 2: 0.8 if fan else 0.2}[arm]
        rows += [(user, "like" if rng.random() < (0.9 if fan else 0.1) else "view", before, arm) for _ in range(20)]
        rows += [(user, "like" if rng.random() < share else "view", week, arm) for _ in range(20)]
    rows += [(900, "share", before, 4), (901, "like", week, 2), (None, "view", before, 1)]

    def gains(rows):
        feed = spark.createDataFrame([(u, 1, a, t, 0, 30, "", None, None, "ads", g) for u, a, t, g in rows], FEED_SCHEMA)
        period = [(t.date(), t.date()) for t in (before, week)]
        return {r.user_id: (r.gain, r.new_feed) for r in targeting.expected_gains(
            feed, *period, 1, 2, feed.user_id % 2 == 0).collect()}

    got = gains(rows)
    assert got.keys() == {*range(800), 900}
    assert sum(got[u][1] == (u % 4 < 2) for u in range(800)) > 780
    assert gains([r for r in rows if r[0] is None or r[0] % 2 == 0 or r[2] == before]) == got
    assert set(gains([r for r in rows if r[2] == before]).values()) == {(0.0, False)}


def test_gains_hold_for_users_not_learned_from(spark, sf_dir):
    gains = {r.user_id: r.gain for r in study.rollout_targeting(spark, sf_dir).collect()}
    users = study.experiment.user_experiment_metrics(read_feed(spark, sf_dir), *EXPERIMENT_WEEK, groups=[1, 2]).collect()
    judged = sorted((gains[r.user_id], r.user_id, r.exp_group, r.likes / (r.likes + r.views)) for r in users
                    if r.user_id in gains and r.user_id % 2 and r.likes + r.views)
    for half in (judged[:len(judged) // 2], judged[len(judged) // 2:]):
        old, new = ([r[3] for r in half if r[2] == arm] for arm in (1, 2))
        error = (statistics.variance(old) / len(old) + statistics.variance(new) / len(new)) ** 0.5
        assert abs(statistics.fmean(r[0] for r in half) - statistics.fmean(new) + statistics.fmean(old)) < 4 * error

"""Sessions in order, active users from stored summaries, exact deciles and the daily watch.  Small logs are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.functions.columns import during
from feedlens.operators import active_users, engagement, experiment, hypothesis, quantiles
from feedlens.plans import readouts
from feedlens.sources.tables import read_feed, read_messages

FIRST, LAST = dt.date(2024, 9, 20), dt.date(2024, 10, 3)


def plain_paths(events: list[tuple]) -> Counter:
    """Sessions by (day, path, goes all the way), by walking each user's events."""
    found, users = Counter(), {}
    for user, time, step in events:
        users.setdefault(user, []).append((time, {"view": 0, "like": 1, "message": 2}.get(step, 3)))
    for rows in users.values():
        sessions = []
        for time, step in sorted(rows):
            if not sessions or (time - sessions[-1][-1][0]).total_seconds() > 1800:
                sessions.append([])
            sessions[-1].append((time, step))
        for session in sessions:
            order = list(dict.fromkeys(step for _, step in session if step < 3))
            reached = 0
            for _, step in session:
                reached += step == reached
            path = ">".join(("view", "like", "message")[step] for step in order) or "other"
            found[session[0][0].date(), path, reached == 3] += 1
    return found


def test_session_paths_equal_a_walk_through_each_session(spark, odd_dir):
    feed, messages = read_feed(spark, odd_dir), read_messages(spark, odd_dir)
    events = [(r.user_id, r.time, r.action) for r in during(feed, FIRST, LAST).collect()]
    events += [(r.user_id, r.time, "message") for r in during(messages, FIRST, LAST).collect()]
    want, got = plain_paths(events), engagement.session_paths(feed, messages, FIRST, LAST).collect()
    per_day = Counter()
    for (day, _, _), n in want.items():
        per_day[day] += n
    assert {(r.day, r.path): (r.sessions, r.view_like_write) for r in got} == {
        (day, path): (want[day, path, True] + want[day, path, False], want[day, path, True]) for day, path, _ in want}
    assert all(r.share == pytest.approx(r.sessions / per_day[r.day]) for r in got)


def made_up_logs(spark):
    start = dt.datetime(2024, 9, 21, 12)
    feed = spark.createDataFrame([(u, "view", start + dt.timedelta(hours=h)) for u in range(50) for h in range(3)],
                                 "user_id long, action string, time timestamp")
    return feed, feed.select("user_id", "time").where("user_id = 1")


def test_users_of_a_packed_log_spread_over_all_partitions(spark):
    ticks = engagement.session_ticks(*made_up_logs(spark), FIRST, LAST, 1800)
    places = ticks.select("user_id", F.spark_partition_id().alias("place")).distinct().collect()
    assert len(places) == 50 and len({r.place for r in places}) > 4


def test_session_report_adds_up_events_only_after_they_are_dealt(spark):
    report = engagement.session_report(*made_up_logs(spark), FIRST, LAST)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange"):]  # what stands last in a plan runs first
    assert [tuple(r) for r in report.collect()] == [(dt.date(2024, 9, 21), 150, 50, 153, 150, 0, 3, 147, 0.0, 0.0)]


def test_an_account_active_every_minute_is_put_in_order_by_the_hour(spark):
    start = dt.datetime(2024, 9, 21, 0, 30)
    minutes = spark.range(2880).select(F.lit(7).cast("long").alias("user_id"), F.lit("view").alias("action"),
                                       (F.lit(start) + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("time"))
    none = minutes.select("user_id", "time").limit(0)
    ticks = engagement.session_ticks(minutes, none, FIRST, LAST, 1800).collect()
    assert len(ticks) == 49 and {r.session for r in ticks} == {1} and sum(r.events for r in ticks) == 2880
    other = minutes.where("minute(time) IN (0, 10)").withColumn("user_id", F.lit(None).cast("long"))
    report = engagement.session_report(minutes.union(other), none, FIRST, LAST).orderBy("day").collect()
    assert [(r.sessions, r.users, r.events, r.median_seconds) for r in report] == [(24, 1, 2880 + 46, 600.0), (24, 0, 48, 600.0), (1, 0, 2, 600.0)]


def test_active_users_come_from_the_summaries(spark, sf_dir, tmp_path):
    feed, target = read_feed(spark, sf_dir), str(tmp_path / "summaries")
    days = {}
    for r in during(feed, FIRST, LAST).select("user_id", "time").collect():
        days.setdefault(r.time.date(), set()).add(r.user_id)
    middle = dt.date(2024, 9, 27)
    active_users.store_user_summaries(feed.where("user_id % 2 = 0"), target, FIRST, middle)
    active_users.store_user_summaries(feed, target, FIRST, middle)  # replaces the summaries of these days
    active_users.store_user_summaries(feed, target, middle + dt.timedelta(days=1), LAST)
    got = active_users.rolling_active_users(spark, target, FIRST, LAST + dt.timedelta(days=8)).orderBy("day").collect()
    assert len(got) == 22
    for r in got:
        for name, span in active_users.SPANS.items():
            exact = len(set().union(*[days.get(r.day - dt.timedelta(days=i), set()) for i in range(span)]))
            assert abs(r[name] - exact) <= 0.03 * exact
    assert (got[-1].dau, got[-1].wau) == (0, 0) and got[-1].mau > 0


def test_a_day_that_lost_its_rows_has_no_users(spark, sf_dir, tmp_path):
    feed, target = read_feed(spark, sf_dir), str(tmp_path / "summaries")
    active_users.store_user_summaries(feed, target, FIRST, FIRST)
    active_users.store_user_summaries(feed.limit(0), target, FIRST, FIRST)
    assert tuple(active_users.rolling_active_users(spark, target, FIRST, FIRST).first())[1:] == (0, 0, 0)


def test_quantiles_equal_a_full_sort(spark):
    rng = random.Random(1)
    values = {"a": [rng.randrange(10) for _ in range(997)], "b": [5] * 7, "c": [3], None: [1, 2]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs + [None]], "arm string, views long")
    got = {(r.arm, r.part): (r.rows, r.views) for r in quantiles.exact_quantiles(df, "arm", "views", 4).collect()}
    assert got == {(g, i): (len(vs), sorted(vs)[-(-len(vs) * i // 4) - 1]) for g, vs in values.items() if g
                   for i in (1, 2, 3)}


def test_the_watch_reads_each_day_as_a_welch_test_up_to_it(spark, sf_dir):
    feed, pairs = read_feed(spark, sf_dir), [(0, 3), (1, 2), (7, 8)]
    start = dt.date(2024, 9, 27)
    got = {(r.day, r.arm_a): r for r in readouts.daily_watch(feed, start, LAST, pairs).collect()}
    assert len(got) == 21
    for day in (start, LAST):
        users = experiment.user_experiment_metrics(feed, start, day)
        for r in hypothesis.welch_ttest(users, "ctr", "exp_group", pairs).collect():
            mine = got[day, r.arm_a]
            assert (mine.n_a, mine.n_b) == (r.n_a, r.n_b) and (mine.p is None) == (r.p is None)
            assert r.p is None or mine.p == pytest.approx(r.p)
    assert not any(r.alarm for r in got.values() if r.arm_a == 7)


def test_an_alarm_stays_on_and_equal_arms_rarely_raise_one(spark):
    # Made-up readers with one view a day: a hundred experiments of two equal arms, and one whose second arm likes more.
    rng, start, rows = random.Random(8), dt.datetime(2024, 9, 27, 12), []
    for arm in range(202):
        for user in range(40):
            for day in range(7):
                rows.append((arm * 1000 + user, "view", start + dt.timedelta(days=day), arm))
                if rng.random() < (0.9 if arm == 201 and day < 2 else 0.3):
                    rows.append((arm * 1000 + user, "like", start + dt.timedelta(days=day), arm))
    feed = spark.createDataFrame(rows, "user_id long, action string, time timestamp, exp_group int")
    pairs = [(2 * i, 2 * i + 1) for i in range(101)]
    got = readouts.daily_watch(feed, start.date(), start.date() + dt.timedelta(days=6), pairs).collect()
    alarms = {(r.arm_a, r.day.day) for r in got if r.alarm}
    assert {day for arm, day in alarms if arm == 200} >= {28, 29, 30, 1, 2, 3}
    assert len({arm for arm, _ in alarms if arm != 200}) <= 5


def test_a_pair_of_empty_arms_has_a_row(spark):
    users = spark.createDataFrame([(1, 0.5), (1, None)], "exp_group int, ctr double")
    for df in (users, users.limit(0)):
        t = hypothesis.welch_ttest(df, "ctr", "exp_group", [(1, 2), (3, 4)]).orderBy("arm_a").collect()
        u = hypothesis.mann_whitney_u(df, "ctr", "exp_group", [(1, 2), (3, 4)]).orderBy("arm_a").collect()
        assert [tuple(r)[:4] for r in t] == [tuple(r)[:4] for r in u] == [(1, 2, df.count() // 2, 0), (3, 4, 0, 0)]
        assert all(r.p is None for r in t + u)

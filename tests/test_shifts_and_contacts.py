"""Level shifts by trying all cuts, and tests by contacts against plain Python.  Small series and logs are made up."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from feedlens.functions.columns import during
from feedlens.operators import interference, level_shifts
from feedlens.operators.monitoring import bucket_series
from feedlens.sources.tables import read_feed, read_messages

WEEK = dt.date(2024, 9, 27), dt.date(2024, 10, 3)


def test_runs_are_the_cheapest_of_all_cuts():
    rng = np.random.default_rng(3)
    for _ in range(30):
        x = rng.normal(0, 1, 9) + np.repeat(rng.choice([0, 4, 9], 3), 3)
        noise = max(1, np.mean(np.diff(x) ** 2) / 2)

        def cost(cuts):
            return sum(((run - run.mean()) ** 2).sum() for run in np.split(x, cuts)) + 2 * noise * len(cuts)

        best = min((c for k in range(9) for c in itertools.combinations(range(1, 9), k)), key=cost)
        assert level_shifts.cheapest_runs(x, 2) == [0, *best]
    assert level_shifts.cheapest_runs(np.zeros(0)) == [] and level_shifts.cheapest_runs(np.ones(50)) == [0]


def test_a_lasting_shift_is_found_with_its_time(spark):
    # A made-up log: 40 views each half-hour, and 60 from the tenth day at noon for a day and a half.
    start = dt.datetime(2024, 9, 20, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(minutes=30 * i, seconds=s), "iOS", "view") for i in range(672)
            for s in range(60 if 456 <= i < 528 else 40)]
    feed = spark.createDataFrame(rows, "time timestamp, os string, action string")
    messages = spark.createDataFrame([], "time timestamp, os string")
    got = level_shifts.level_shifts(feed, messages, "2024-09-20", "2024-10-03").orderBy("os", "metric", "start").collect()
    views = [(r.start.replace(tzinfo=dt.timezone.utc), r.buckets, r.value, r.usual) for r in got if (r.os, r.metric) == ("iOS", "views")]
    assert views == [(start, 456, 18240, 18240.0), (start + dt.timedelta(hours=228), 72, 4320, 2880.0),
                     (start + dt.timedelta(hours=264), 144, 5760, 5760.0)]
    assert [r.buckets for r in got if (r.os, r.metric) != ("iOS", "views")] == [672] * 5


def test_runs_of_the_logs_add_up(spark, sf_dir):
    feed, messages = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    got = level_shifts.level_shifts(feed, messages, "2024-09-20", "2024-10-03").groupBy("os", "metric").agg(
        {"buckets": "sum", "value": "sum"}).collect()
    first, last = (dt.datetime(2024, *d, tzinfo=dt.timezone.utc) for d in ((9, 20), (10, 3, 23, 30)))
    want = {(r.os, r.metric): r[2] for r in bucket_series(feed, messages, first, last).groupBy("os", "metric").sum("value").collect()}
    assert {(r.os, r.metric): r["sum(value)"] for r in got} == want and {r["sum(buckets)"] for r in got} == {672}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_users_are_grouped_by_their_contacts(spark, request, folder):
    feed, messages = (read(spark, request.getfixturevalue(folder)) for read in (read_feed, read_messages))
    views, written = during(feed, *WEEK).collect(), during(messages, *WEEK).collect()
    arms, contacts, counts = {}, {}, {}
    for r in views + written:
        arms.setdefault(r.user_id, set()).add(r.exp_group)
    arms = {u: a.pop() for u, a in arms.items() if len(a) == 1}
    for r in written:
        for a, b in ((r.user_id, r.receiver_id), (r.receiver_id, r.user_id)):
            if a != b and b in arms:
                contacts.setdefault(a, set()).add(b)
    for r in views:
        if r.user_id in arms:
            n = counts.setdefault(r.user_id, [0, 0])
            n[0] += r.action == "like"
            n[1] += r.action == "view"
    want = {}
    for u, (likes, seen) in counts.items():
        for pair in ((0, 3), (1, 2)):
            if arms[u] in pair and seen:
                own = [arms[c] for c in contacts.get(u, ())]
                other = own.count(sum(pair) - arms[u])
                kind = "no contacts" if not own else "none" if not other else "under half" if 2 * other < len(own) else "half or more"
                want.setdefault((pair[0], kind, arms[u]), []).append(likes / seen)
    got = interference.arm_interference(feed, messages, *WEEK, [(0, 3), (1, 2)]).collect()
    assert len(got) == 8
    for r in got:
        for arm, n, mean in ((r.arm_a, r.n_a, r.mean_a), (r.arm_b, r.n_b, r.mean_b)):
            values = want.get((r.arm_a, r.exposure, arm), [])
            assert n == len(values) and (mean is None if not values else mean == pytest.approx(np.mean(values)))

"""Arm size and power from the moments of the traffic."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from feedlens.operators import planning
from feedlens.plans.calendar import PRE_PERIOD
from feedlens.sources.tables import read_feed


def test_distributions_sum_to_one(spark, sf_dir):
    feed = read_feed(spark, sf_dir)
    for dist in (planning.views_distribution(feed, *PRE_PERIOD), planning.ctr_distribution(feed, *PRE_PERIOD)):
        assert math.isclose(sum(r.p for r in dist.collect()), 1.0, rel_tol=1e-9)


def test_moments_of_a_small_feed(spark):
    """Two users made up for the test: 40 views with 10 likes, and 2 views with none."""
    at = dt.datetime(2024, 9, 20, 12)
    rows = [(1, "view", at)] * 40 + [(1, "like", at)] * 10 + [(2, "view", at)] * 2
    m = planning.traffic_moments(spark.createDataFrame(rows, "user_id long, action string, time timestamp"),
                                 "2024-09-20", "2024-09-20").first()
    assert (m.views, m.views2, m.eligible, m.eligible_views) == (21, 802, 0.5, 20)
    assert math.isclose(m.largest_share, 1600 / 1604) and (m.ctr, m.ctr2) == (0.125, 0.03125)


def test_plan_agrees_with_drawn_experiments(spark):
    """Users made up for the test: half have 40 views and half 10, all with a CTR of 0.2."""
    moments = spark.createDataFrame([(25.0, 850.0, 0.5, 20.0, 0.1, 0.2, 0.04)],
                                    "views double, views2 double, eligible double, eligible_views double,"
                                    " largest_share double, ctr double, ctr2 double")
    plan = planning.power_plan(moments, [(10, 20)], arm_size=150).first()
    rng = np.random.default_rng(1)

    def power(n: int, trials: int = 3000) -> float:
        views = rng.choice([10, 40], (2, trials, n))
        gain = rng.choice([0, 10, 20], (trials, n), p=[0.1, 0.45, 0.45])
        views[1] += np.where(views[1] >= 30, gain, 0)
        likes = rng.binomial(views, 0.2)
        t = (likes[1].mean(1) - likes[0].mean(1)) / np.sqrt((likes[0].var(1) + likes[1].var(1)) / n)
        return 100 * (abs(t) > 1.96).mean()

    assert abs(plan.power - power(150)) < 3.5
    assert abs(power(plan.needed_arm_size) - 80) < 3.5


def test_no_uplift_needs_no_arm_and_empty_feed_gives_nulls(spark, sf_dir):
    feed = read_feed(spark, sf_dir)
    none = planning.power_plan(planning.traffic_moments(feed, *PRE_PERIOD), [(0, 0)], 1000).first()
    assert none.needed_arm_size is None and abs(none.power - 5) < 1e-6
    empty = planning.power_plan(planning.traffic_moments(feed, "2030-01-01", "2030-01-07"), [(1, 2)], 1000).first()
    assert empty.power is None and empty.needed_arm_size is None


def test_ctr_counts_as_one_at_most_and_a_huge_account_can_be_left_out(spark):
    """Users made up for the test: 50 with 40 views and 10 likes, one with more likes than views, one huge account."""
    at = dt.datetime(2024, 9, 20, 12)
    rows = [(u, "view", at) for u in range(50) for _ in range(40)] + [(u, "like", at) for u in range(50) for _ in range(10)]
    rows += [(60, "view", at)] + [(60, "like", at)] * 9 + [(70, "view", at)] * 50_000
    feed = spark.createDataFrame(rows, "user_id long, action string, time timestamp")
    moments = planning.traffic_moments(feed, "2024-09-20", "2024-09-20", most_views=1000)
    every, usual = sorted(moments.collect(), key=lambda r: r.accounts)
    assert math.isclose(every.ctr, (50 * 0.25 + 1) / 52) and math.isclose(usual.ctr, (50 * 0.25 + 1) / 51)
    assert every.largest_share > 0.99 and math.isclose(usual.views, 2001 / 51)
    plan = {r.accounts: r for r in planning.power_plan(moments, [(1, 2)], 1000).collect()}
    assert plan["up to 1000 views"].needed_arm_size < 10_000 < plan["all"].needed_arm_size

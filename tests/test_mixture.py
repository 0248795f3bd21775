"""The mixture recovers two like rates among users with few views (made up for the test)."""

from __future__ import annotations

import numpy as np

from feedlens.plans import readouts


def sample(spark, arm: int, n: int = 4000):
    rng = np.random.default_rng(4)
    views = rng.integers(1, 21, n)
    rate = np.where(rng.random(n) < 0.7, 0.1, 0.6)
    likes = rng.binomial(views, rate)
    return spark.createDataFrame([(i, arm, int(v), int(k)) for i, (v, k) in enumerate(zip(views, likes))],
                                 "user_id long, exp_group int, views long, likes long")


def test_two_rates_are_recovered(spark):
    small, big = readouts.ctr_mixture(sample(spark, 2)).collect()
    assert (small.component, big.component) == (1, 2)
    assert abs(small.mean - 0.1) < 0.015 and abs(big.mean - 0.6) < 0.02
    assert abs(small.weight - 0.7) < 0.03 and small.users + big.users == 4000


def test_both_arms_are_fitted_and_users_without_views_left_out(spark):
    idle = spark.createDataFrame([(9999, 1, 0, 3)], "user_id long, exp_group int, views long, likes long")
    fit = readouts.arm_mixtures(sample(spark, 1, 300).union(sample(spark, 2, 300)).union(idle), [2, 1]).collect()
    assert [(r.exp_group, r.component) for r in fit] == [(2, 1), (2, 2), (1, 1), (1, 2)]
    assert sum(r.users for r in fit) == 600
    assert readouts.ctr_mixture(idle).count() == 0

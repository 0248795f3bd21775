"""Adjusted tests, arm checks and bootstrap histograms against plain NumPy over the same users."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedlens.functions.stats import chi_square_p
from feedlens.operators import experiment
from feedlens.plans import readouts, study
from feedlens.plans.calendar import EXPERIMENT_WEEK, PRE_PERIOD
from feedlens.sources.tables import read_feed
from pyspark.sql import functions as F


def test_cuped_equals_numpy(spark, sf_dir):
    feed = read_feed(spark, sf_dir)
    old, new = ({(r.user_id, r.exp_group): r.ctr for r in experiment.user_experiment_metrics(feed, *days).collect()}
                for days in (PRE_PERIOD, EXPERIMENT_WEEK))
    for row in study.cuped_ctr_analysis(spark, sf_dir).collect():
        keys = [k for k, y in new.items() if k[1] in (row.arm_a, row.arm_b) and y is not None]
        known = [k for k in keys if old.get(k) is not None]
        x, y = np.array([old[k] for k in known]), np.array([new[k] for k in known])
        theta = np.cov(x, y)[0, 1] / x.var(ddof=1)
        adjusted = {k: new[k] - (theta * (old[k] - x.mean()) if old.get(k) is not None else 0) for k in keys}
        a, b = (np.array([v for k, v in adjusted.items() if k[1] == arm]) for arm in (row.arm_a, row.arm_b))
        t = (a.mean() - b.mean()) / math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
        raw = sum(np.var([new[k] for k in keys if k[1] == arm], ddof=1) for arm in (row.arm_a, row.arm_b))
        assert (row.n_a, row.n_b, row.with_x) == (len(a), len(b), len(known))
        assert [row.theta, row.t, row.variance_left] == pytest.approx(
            [theta, t, (a.var(ddof=1) + b.var(ddof=1)) / raw], rel=1e-9)


def test_health_check_equals_numpy(spark, sf_dir):
    got = {r.check_name: r for r in study.experiment_health_check(spark, sf_dir).collect()}
    users = readouts.users_with_segments(read_feed(spark, sf_dir), *EXPERIMENT_WEEK, range(5)).toPandas()
    sizes = users.groupby("exp_group").size().to_numpy()
    assert got["arm_size"].statistic == pytest.approx(((sizes - sizes.mean()) ** 2 / sizes.mean()).sum())
    table = users.pivot_table(index="gender", columns="exp_group", values="user_id", aggfunc="count").fillna(0).to_numpy()
    expected = np.outer(table.sum(1), table.sum(0)) / table.sum()
    assert got["gender"].statistic == pytest.approx(((table - expected) ** 2 / expected).sum())
    assert (got["gender"].df, got["arm_size"].df, got["switched"].df) == (4, 4, None)
    # With 2 degrees of freedom the tail is exp(-x / 2).
    assert spark.range(1).select(chi_square_p(F.lit(3.0), F.lit(2))).first()[0] == pytest.approx(math.exp(-1.5))


def test_bootstrap_histograms_hold_all_replicates(spark, sf_dir):
    rows = study.bootstrap_histogram(spark, sf_dir).collect()
    for series in ("arm_1", "arm_2", "difference"):
        bins = [r for r in rows if r.series == series]
        assert len(bins) == 50 and sum(r.replicates for r in bins) == 2000

"""Seeded draws, the Poisson bootstrap and its calibration on real traffic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedlens.functions.random import poisson_cdf, poisson_from_uniform, poisson_of_many, seeded_uniform
from feedlens.operators import experiment, resampling
from feedlens.plans.calendar import EXPERIMENT_WEEK
from feedlens.sources.tables import read_feed


def test_uniform_ignores_partitioning(spark):
    base = spark.range(5000).withColumn("u", seeded_uniform(7, "t", "id"))
    shuffled = spark.range(5000).repartition(13).withColumn("u", seeded_uniform(7, "t", "id"))
    a = {r.id: r.u for r in base.collect()}
    b = {r.id: r.u for r in shuffled.collect()}
    assert a == b
    assert all(0.0 <= u < 1.0 for u in a.values())
    other = {r.id: r.u for r in spark.range(5000).withColumn("u", seeded_uniform(7, "s", "id")).collect()}
    assert a != other


def test_poisson_weights_have_mean_and_variance_one(spark):
    w = (spark.range(200_000).select(poisson_from_uniform(seeded_uniform(3, "w", "id")).alias("w"))
         .agg(F.avg("w").alias("m"), F.var_samp("w").alias("v")).first())
    assert abs(w.m - 1) < 0.01 and abs(w.v - 1) < 0.02
    assert poisson_cdf(1.0, 2)[:3] == pytest.approx([0.367879, 0.735759, 0.919699], abs=1e-6)


@pytest.mark.parametrize("n", [1, 7, 31, 32, 5000])
def test_the_weight_of_many_equal_users_has_their_distribution(spark, n):
    w = F.col("w")
    got = (spark.range(60_000).select(poisson_of_many(F.lit(n), 3, "w", "id").alias("w"))
           .agg(F.avg("w").alias("m"), F.var_samp("w").alias("v"), F.avg(F.pow(w - n, F.lit(3))).alias("skew")).first())
    assert abs(got.m - n) < 4 * math.sqrt(n / 60_000) and abs(got.v / n - 1) < 0.04
    assert abs(got.skew / n ** 1.5 - n ** -0.5) < 0.12


def _users(spark, sf_dir):
    return experiment.user_experiment_metrics(read_feed(spark, sf_dir), *EXPERIMENT_WEEK, [1, 2])


def test_bootstrap_is_calibrated(spark, sf_dir):
    users = _users(spark, sf_dir)
    boot = resampling.poisson_bootstrap(users, [1, 2], replicates=2000)
    stats = {r.exp_group: r for r in boot.groupBy("exp_group").agg(
        F.avg("ctr").alias("m"), F.stddev("ctr").alias("s"), F.count("ctr").alias("n"),
        F.min("ctr").alias("lo"), F.max("ctr").alias("hi")).collect()}
    for arm in (1, 2):
        u = users.where(F.col("exp_group") == arm).select("likes", "views").collect()
        n = len(u)
        likes, views = sum(r.likes for r in u), sum(r.views for r in u)
        g = likes / views
        # delta-method standard error of a ratio of sums
        mv = views / n
        resid = [(r.likes - g * r.views) for r in u]
        se = math.sqrt(sum(x * x for x in resid) / (n - 1) / n) / mv
        s = stats[arm]
        assert s.n == 2000
        assert abs(s.m - g) < 3 * se
        assert abs(s.s - se) < 0.1 * se
        ctrs = [r.likes / r.views for r in u if r.views]
        assert min(ctrs) <= s.lo and s.hi <= max(ctrs)


def test_bootstrap_ignores_partitioning(spark, sf_dir):
    users = _users(spark, sf_dir)
    a = {(r.exp_group, r.replicate): r.ctr for r in
         resampling.poisson_bootstrap(users, [1, 2], replicates=50, partitions=3).collect()}
    b = {(r.exp_group, r.replicate): r.ctr for r in
         resampling.poisson_bootstrap(users.repartition(11), [1, 2], replicates=50,
                                      partitions=17).collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-12) for k in a)


def test_difference_and_interval(spark, sf_dir):
    boot = resampling.poisson_bootstrap(_users(spark, sf_dir), [1, 2], replicates=400)
    diff = resampling.bootstrap_difference(boot, 1, 2)
    rows = diff.collect()
    assert len(rows) == 400 and all(math.isclose(r.diff, r.ctr_b - r.ctr_a) for r in rows)
    ci = resampling.difference_interval(diff).first()
    assert ci.low < ci.mean_diff < ci.high
    assert ci.share_below_zero == pytest.approx(sum(r.diff < 0 for r in rows) / 400)


def test_segment_bootstrap_of_everyone_equals_the_plain_bootstrap(spark, sf_dir):
    users = _users(spark, sf_dir)
    plain = {(r.exp_group, r.replicate): r.ctr for r in
             resampling.poisson_bootstrap(users, [1, 2], replicates=30).collect()}
    tagged = users.withColumn("segment", F.lit("all"))
    seg = {(r.exp_group, r.replicate): r.ctr for r in
           resampling.poisson_bootstrap(tagged, [1, 2], replicates=30, by=["segment"]).collect()}
    assert plain.keys() == seg.keys()
    assert all(math.isclose(plain[k], seg[k], rel_tol=1e-12) for k in plain)

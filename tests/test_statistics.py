"""Welch, Mann-Whitney, smoothing and linearization on a small exact sample."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedlens.operators import experiment, hypothesis
from tests.fixtures import stats_users


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_welch_on_ctr(spark):
    r = one(hypothesis.welch_ttest(stats_users(spark), "ctr", "exp_group", [(1, 2)]))
    assert r.t == pytest.approx(-2.6516504294, abs=1e-9)
    assert r.df == pytest.approx(5.7528089888, abs=1e-9)
    assert r.p == pytest.approx(0.0395077240, abs=1e-9)


def test_welch_is_antisymmetric(spark):
    users = stats_users(spark)
    ab = one(hypothesis.welch_ttest(users, "ctr", "exp_group", [(1, 2)]))
    ba = one(hypothesis.welch_ttest(users, "ctr", "exp_group", [(2, 1)]))
    assert ab.t == pytest.approx(-ba.t) and ab.p == pytest.approx(ba.p)


def test_welch_nulls_for_degenerate_arms(spark):
    users = stats_users(spark)
    single = users.where((F.col("exp_group") == 2) | (F.col("user_id") == 100))
    assert one(hypothesis.welch_ttest(single, "ctr", "exp_group", [(1, 2)])).t is None
    flat = users.withColumn("ctr", F.lit(0.5))
    r = one(hypothesis.welch_ttest(flat, "ctr", "exp_group", [(1, 2)]))
    assert r.t is None and r.p is None and r.n_a == 5


def test_mann_whitney_on_ctr(spark):
    r = one(hypothesis.mann_whitney_u(stats_users(spark), "ctr", "exp_group", [(1, 2)]))
    assert r.u == 2.5
    assert r.z == pytest.approx(2.0541374149, abs=1e-9)
    assert r.p == pytest.approx(0.0399623937, abs=1e-9)


def test_mann_whitney_u_sums_to_pairs(spark):
    users = stats_users(spark)
    ab = one(hypothesis.mann_whitney_u(users, "ctr", "exp_group", [(1, 2)]))
    ba = one(hypothesis.mann_whitney_u(users, "ctr", "exp_group", [(2, 1)]))
    assert ab.u + ba.u == ab.n_a * ab.n_b
    assert ab.p == pytest.approx(ba.p)


def test_mann_whitney_counts_below_across_blocks(spark):
    """Many distinct values over several ordered blocks give the brute-force U."""
    rows = [(i, 1 + (i % 2), float((i * 7919) % 1000) / 10) for i in range(2000)]
    df = spark.createDataFrame(rows, "user_id long, exp_group int, ctr double")
    a = [v for _, g, v in rows if g == 1]
    b = [v for _, g, v in rows if g == 2]
    brute = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    r = one(hypothesis.mann_whitney_u(df, "ctr", "exp_group", [(1, 2)], blocks=7))
    assert r.u == brute


def test_mann_whitney_by_segment_matches_per_segment_runs(spark):
    rows = [(i, 1 + (i % 2), float(i % 13), "s" + str(i % 3)) for i in range(600)]
    df = spark.createDataFrame(rows, "user_id long, exp_group int, ctr double, seg string")
    by = {r.seg: r for r in hypothesis.mann_whitney_u(df, "ctr", "exp_group", [(1, 2)],
                                                      by=["seg"]).collect()}
    for seg in ("s0", "s1", "s2"):
        alone = one(hypothesis.mann_whitney_u(df.where(F.col("seg") == seg), "ctr", "exp_group",
                                              [(1, 2)]))
        assert by[seg].u == alone.u and by[seg].p == pytest.approx(alone.p)


def test_smoothed_and_linearized(spark):
    users = stats_users(spark)
    sm = {r.user_id: r.smoothed_ctr for r in experiment.smoothed_ctr(users, 5.0).collect()}
    want = [0.135556, 0.201333, 0.200952, 0.245185, 0.200606,
            0.262222, 0.317333, 0.312381, 0.398519, 0.489697]
    got = [sm[k] for k in sorted(sm)]
    assert [round(x, 6) for x in got] == want
    raw = {r.user_id: (r.smoothed_ctr, r.ctr) for r in
           experiment.smoothed_ctr(users, 0.0).collect()}
    assert all(math.isclose(s, c) for s, c in raw.values())
    lin = experiment.linearized_likes(users, control=1)
    got = {r.user_id: r.lin_likes for r in lin.collect()}
    assert [round(got[k], 6) for k in sorted(got)] == [-0.9, 0.2, 0.3, 2.4, 0.5,
                                                        0.1, 2.2, 3.3, 8.4, 15.5]
    r = one(hypothesis.welch_ttest(lin, "lin_likes", "exp_group", [(1, 2)]))
    assert r.t == pytest.approx(-1.9200189632, abs=1e-9)
    assert r.df == pytest.approx(4.2985992372, abs=1e-9)
    assert r.p == pytest.approx(0.1223109310, abs=1e-9)


def test_mean_and_pooled_ctr(spark):
    users = stats_users(spark)
    means = {r.exp_group: r.mean_ctr for r in experiment.mean_user_ctr(users).collect()}
    assert means[1] == pytest.approx(0.19)
    pooled = {r.exp_group: r.ctr for r in experiment.pooled_ctr(users).collect()}
    assert pooled == {1: pytest.approx(31 / 150), 2: pytest.approx(58 / 150)}


def test_single_value_segment_gives_null_not_an_error(spark):
    rows = [(1, 1, 0.5, "tiny"), (2, 1, 0.1, "big"), (3, 2, 0.2, "big"), (4, 2, 0.3, "big")]
    df = spark.createDataFrame(rows, "user_id long, exp_group int, ctr double, seg string")
    got = {r.seg: r for r in hypothesis.mann_whitney_u(df, "ctr", "exp_group", [(1, 2)],
                                                       by=["seg"]).collect()}
    assert got["tiny"].n_a == 1 and got["tiny"].n_b == 0 and got["tiny"].p is None
    assert got["big"].u == 0.0


def test_smoothing_with_zero_alpha_and_no_views(spark):
    users = spark.createDataFrame([(1, 1, 0, 0, None), (2, 1, 1, 2, 0.5)],
                                  "user_id long, exp_group int, likes long, views long, ctr double")
    got = {r.user_id: r.smoothed_ctr for r in experiment.smoothed_ctr(users, 0.0).collect()}
    assert got == {1: None, 2: 0.5}

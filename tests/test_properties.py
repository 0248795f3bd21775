"""Properties on random small inputs (rows are generated for the tests)."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedlens.operators import hypothesis as tests_of
from feedlens.operators import rollup
from tests.fixtures import at, feed_rows, message_rows

DAY = "2024-01-29"
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

feed_row = st.tuples(
    st.integers(1, 6),                                      # user
    st.sampled_from(["view", "like", "View", "share"]),     # action, with odd values
    st.sampled_from([0, 1, None]),                          # gender
    st.sampled_from([None, 0, 17, 18, 30, 31, 50, 51]),     # age at the band edges
    st.sampled_from(["iOS", "Android", "android", None]),   # os
)


@SETTINGS
@given(rows=st.lists(feed_row, min_size=1, max_size=30),
       msgs=st.lists(st.tuples(st.integers(1, 8), st.integers(1, 8)), max_size=15))
def test_each_dimension_adds_up_to_the_labelled_feed(spark, rows, msgs):
    feed = feed_rows(spark, [(u, a, at(DAY), g, age, os, 1) for u, a, g, age, os in rows])
    messages = message_rows(spark, [(s, r, at(DAY), "iOS") for s, r in msgs])
    report = rollup.report_for_days(feed, messages, DAY, DAY).collect()
    views = sum(a == "view" for _, a, *_ in rows)
    likes = sum(a == "like" for _, a, *_ in rows)
    os_views = sum(a == "view" for _, a, _, _, os in rows if os is not None)
    for dim, want_views in (("gender", views), ("age", views), ("os", os_views)):
        got = [r for r in report if r.dimension == dim]
        assert sum(r.views for r in got) == want_views
        if dim != "os":
            assert sum(r.likes for r in got) == likes


values = st.lists(st.tuples(st.sampled_from([1, 2]),
                            st.one_of(st.sampled_from([0.0, 0.25, 0.5, 1.0]),
                                      st.floats(0, 3, allow_nan=False))),
                  min_size=2, max_size=40)


@SETTINGS
@given(sample=values)
def test_mann_whitney_u_is_the_pair_count(spark, sample):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(sample)],
                               "user_id long, exp_group int, ctr double")
    a = [v for g, v in sample if g == 1]
    b = [v for g, v in sample if g == 2]
    got = tests_of.mann_whitney_u(df, "ctr", "exp_group", [(1, 2), (2, 1)], blocks=3).collect()
    by_pair = {(r.arm_a, r.arm_b): r for r in got}
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert by_pair[(1, 2)].u == pytest.approx(u)
    assert by_pair[(1, 2)].u + by_pair[(2, 1)].u == pytest.approx(len(a) * len(b))


@SETTINGS
@given(sample=values)
def test_welch_swaps_sign_with_the_arms(spark, sample):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(sample)],
                               "user_id long, exp_group int, ctr double")
    rows = {(r.arm_a, r.arm_b): r for r in
            tests_of.welch_ttest(df, "ctr", "exp_group", [(1, 2), (2, 1)]).collect()}
    ab, ba = rows.get((1, 2)), rows.get((2, 1))
    if ab is None or ab.t is None:
        return
    assert math.isclose(ab.t, -ba.t, rel_tol=1e-12, abs_tol=1e-12)
    assert math.isclose(ab.p, ba.p, rel_tol=1e-9)
    assert 0.0 <= ab.p <= 1.0

"""Sketch-estimated distinct counts stay within tolerance of the exact ones."""

from __future__ import annotations

from feedlens.plans import study


def by_key(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_daily_dau_and_trend(spark, sf_dir):
    for approx, exact in ((study.approx_daily_dau, study.daily_kpis),
                          (study.approx_kpi_trend, study.kpi_trend)):
        a = by_key(approx(spark, sf_dir), ["day"], "dau")
        e = by_key(exact(spark, sf_dir), ["day"], "dau")
        assert a.keys() == e.keys()
        assert all(abs(a[k] - e[k]) <= 0.03 * e[k] for k in e)
        rest = {r.day: (r.views, r.likes) for r in approx(spark, sf_dir).collect()}
        assert rest == {r.day: (r.views, r.likes) for r in exact(spark, sf_dir).collect()}


def test_audience(spark, sf_dir):
    a = study.approx_audience_size(spark, sf_dir).first()
    e = study.arm_size(spark, sf_dir).first()
    assert abs(a.audience - e.audience) <= 0.03 * e.audience
    assert a.per_arm == a.audience / 2


def test_bucket_users(spark, sf_dir):
    a = by_key(study.approx_bucket_distinct_users(spark, sf_dir), ["bucket", "os"], "users")
    e = by_key(study.feed_bucket_distinct_users(spark, sf_dir), ["bucket", "os"], "users")
    assert a.keys() == e.keys()
    for k, exact in e.items():
        assert abs(a[k] - exact) <= (1 if exact < 20 else 0.05 * exact)

"""KPI digest formatting and rounding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from feedlens.operators import kpi
from tests.fixtures import at, feed_rows


def test_rounding_matches_array_rounding(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.random(2000), np.arange(0, 2, 0.005), [0.155, 2.675, 0.125]])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r.r for r in df.select(kpi.round_half_even(F.col("x")).alias("r")).collect()]
    assert got == [float(v) for v in np.round(values, 2)]


def test_digest_text(spark):
    rows = [(1, "view", at("2024-01-29"), 0, 20, "iOS", 1)] * 5 + \
           [(2, "like", at("2024-01-29"), 1, 30, "iOS", 1)] + \
           [(3, "view", at("2024-01-28"), 1, 30, "iOS", 1)]
    digest = kpi.kpi_digest(kpi.daily_kpis(feed_rows(spark, rows), "2024-01-30")).collect()
    assert len(digest) == 1
    assert digest[0].text == "Report for 2024-01-29:\nDAU - 2\nViews - 5\nLikes - 1\nCTR - 0.2"
    none = kpi.kpi_digest(kpi.daily_kpis(feed_rows(spark, rows[5:6]), "2024-01-30")).first()
    assert none.text.endswith("CTR - null") and none.ctr_2 is None


def test_empty_day_has_no_row(spark):
    rows = [(1, "view", at("2024-01-27"), 0, 20, "iOS", 1)]
    assert kpi.daily_kpis(feed_rows(spark, rows), "2024-01-30").count() == 0


def test_messages_in_another_language(spark):
    import datetime as dt

    from feedlens.operators import kpi, monitoring

    day = spark.createDataFrame([(dt.date(2024, 10, 3), 5, 10, 2, 0.2)], "day date, dau long, views long, likes long, ctr double")
    text = kpi.kpi_digest(day, {"title": "Bericht vom %s", "views": "Aufrufe"}).first().text
    assert text == "Bericht vom 2024-10-03\nDAU - 5\nAufrufe - 10\nLikes - 2\nCTR - 0.2"
    summary = spark.createDataFrame([("iOS", "likes", None, 3.0, 0, [])], "os string, metric string, latest_bucket timestamp,"
                                    " latest_value double, outliers long, outlier_times array<timestamp>")
    text = monitoring.alert_messages(summary, {"likes": "Likes je halbe Stunde", "outliers": "Ausreißer"}).first().text
    assert text == "Current report (iOS):\nLikes je halbe Stunde: 3.0, Ausreißer: 0, outlier times: []"

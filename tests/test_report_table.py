"""Replacing days of the partitioned report table."""

from __future__ import annotations

import datetime as dt

from feedlens.sources import report_table as rt

DAY_A, DAY_B, DAY_C = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def rows(spark, items):
    return spark.createDataFrame(
        [(d, "gender", v, n, 0, 0, 0, 0, 0) for d, v, n in items],
        "event_date date, dimension string, dimension_value string, views long, likes long, "
        "messages_received long, messages_sent long, users_received long, users_sent long")


def stored(spark, table):
    return sorted((r.event_date, r.dimension_value, r.views)
                  for r in rt.read_report(spark, table).collect())


def test_replacing_days_clears_days_left_without_rows(spark, tmp_path):
    table = "report_replace_days"
    rt.create_report_table(spark, table, str(tmp_path / "t"))
    rt.append_rows(rows(spark, [(DAY_A, "male", 1), (DAY_A, "male", 1), (DAY_B, "female", 2),
                                (DAY_C, "male", 3)]), table)
    rt.replace_days(spark, table, rows(spark, [(DAY_A, "male", 10)]), [DAY_A, DAY_B])
    assert stored(spark, table) == [(DAY_A, "male", 10), (DAY_C, "male", 3)]


def test_replacing_one_day_twice_keeps_one_copy(spark, tmp_path):
    table = "report_replace_day"
    rt.create_report_table(spark, table, str(tmp_path / "t"))
    fresh = rows(spark, [(DAY_B, "male", 5), (DAY_B, "female", 6)])
    rt.replace_day(spark, table, fresh, DAY_B)
    rt.replace_day(spark, table, fresh, DAY_B)
    assert stored(spark, table) == [(DAY_B, "female", 6), (DAY_B, "male", 5)]

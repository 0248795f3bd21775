"""Stored reports are corrected for late and mended deliveries.  All events are made up for the tests."""

from __future__ import annotations

import datetime as dt

from feedlens.plans import corrections, study
from feedlens.sources import report_table as rt
from feedlens.sources.tables import DELIVERY_SCHEMA

VALID = tuple(dt.datetime(2024, 10, d, tzinfo=dt.timezone.utc) for d in (1, 8))
DAYS = [dt.date(2024, 10, d) for d in (2, 3)]


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 10, day, hour, tzinfo=dt.timezone.utc)


def event(number: int, loaded: dt.datetime, time: dt.datetime, action: str | None = "view", os: str | None = "iOS",
          receiver: int | None = None) -> tuple:
    log = "message" if receiver else "feed"
    return (number, loaded, log, 1, 5, receiver, None if receiver else action, time, 0, 30, "Country", None, os, "ads", 1)


def test_only_changed_days_are_replaced_and_first_figures_kept(spark):
    first = [event(1, at(2), at(2)), event(2, at(2), at(2), action="like"), event(3, at(3), at(3)),
             event(4, at(2), dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)), event(5, at(2), at(2), receiver=9)]
    current, reported = "current_report_test", "reported_report_test"

    def run(rows: list[tuple]) -> tuple[list, dict]:
        delivered = spark.createDataFrame(rows, DELIVERY_SCHEMA)
        for day in DAYS:
            corrections.store_first_report(spark, delivered, day, current, reported, VALID)
        changed = corrections.correct_reports(spark, delivered, DAYS, current, VALID)
        result = corrections.corrections(rt.read_report(spark, reported), rt.read_report(spark, current)).collect()
        return changed, {(r.event_date.day, r.dimension_value, r.measure): (r.reported, r.final, r.change)
                         for r in result if r.reported or r.final}

    changed, figures = run(first * 2)
    assert changed == [] and all(change == 0 for _, _, change in figures.values())
    assert figures[2, "female", "views"] == figures[3, "iOS", "views"] == (1, 1, 0)
    assert figures[2, "18-30", "messages_sent"] == (1, 1, 0)

    # After day 2's first run, at 23:00 on day 3: one event gets a right time, another another OS; day 3 is not touched.
    late = [event(4, at(3, 23), at(2)), event(2, at(5), at(2), action="like", os="Android")]
    for rows in (first + late, late + first):  # the second is a rerun
        changed, figures = run(rows)
        assert changed == DAYS[:1]
        assert figures[2, "female", "views"] == (1, 2, 1) and figures[2, "Android", "likes"] == (None, 1, 1)
        assert figures[2, "iOS", "likes"] == (1, 0, -1) and figures[3, "female", "views"] == (1, 1, 0)


def test_an_event_that_moves_changes_both_days(spark):
    rows = [event(1, at(2), at(2)), event(1, at(5), at(3))]
    assert corrections.changed_days(spark.createDataFrame(rows, DELIVERY_SCHEMA), DAYS) == DAYS
    assert corrections.changed_days(spark.createDataFrame(rows[:1], DELIVERY_SCHEMA), DAYS) == []


def test_final_figures_are_those_of_the_merged_events(spark, sf_dir):
    rows = study.late_report_corrections(spark, sf_dir).collect()
    views = {}
    for r in rows:
        assert r.change == (r.final or 0) - (r.reported or 0)
        if r.dimension == "gender" and r.measure == "views":
            views[r.event_date] = views.get(r.event_date, 0) + r.final
    merged = study.deliveries_load(spark, sf_dir).where("log = 'feed' AND action = 'view'").groupBy("day").count().collect()
    assert views == {r.day: r["count"] for r in merged if r.day in views} and len(views) == 2
    assert any(r.change for r in rows)

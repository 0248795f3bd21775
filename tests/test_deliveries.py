"""Deliveries of events are merged so that each event is stored once.  All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from feedlens.sources import deliveries
from feedlens.sources.tables import DELIVERY_SCHEMA

START, END = (dt.datetime(2024, 10, d, tzinfo=dt.timezone.utc) for d in (1, 8))


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 10, day, hour, tzinfo=dt.timezone.utc)


def delivery(event: int, loaded: dt.datetime, time: dt.datetime | None, log: str = "feed", user: int | None = 1,
             action: str | None = "view", receiver: int | None = None, os: str | None = "iOS") -> tuple:
    return (event, loaded, log, user, 5, receiver, action, time, 0, 30, "Country", None, os, "ads", 1)


def load(spark, rows: list[tuple], target: str) -> None:
    deliveries.load_deliveries(spark, spark.createDataFrame(rows, DELIVERY_SCHEMA), target, START, END)


def state(spark, target: str) -> tuple[dict, dict]:
    valid = deliveries.read_events(spark, target).collect()
    bad = deliveries.read_rejected_events(spark, target).collect()
    assert len({r.event_id for r in valid + bad}) == len(valid) + len(bad)
    return {r.event_id: (r.log, r.day.day, r.os) for r in valid}, {r.event_id: r.reject_reason for r in bad}


def test_each_event_is_stored_once_wherever_it_was(spark, tmp_path):
    target = str(tmp_path / "events")
    first = [delivery(1, at(4), at(4)), delivery(2, at(4), at(3)), delivery(3, at(4), dt.datetime(1970, 1, 1)),
             delivery(4, at(4), at(4), log="message", action=None, receiver=9), delivery(5, at(4), at(4), log="Feed"),
             delivery(6, at(4), at(4), user=None), delivery(7, at(4), at(4), action="View"),
             delivery(8, at(4), at(4), log="message", action=None)]
    load(spark, first, target)
    valid = {1: ("feed", 4, "iOS"), 2: ("feed", 3, "iOS"), 4: ("message", 4, "iOS")}
    bad = {3: "out_of_span", 5: "bad_log", 6: "missing_key", 7: "bad_action", 8: "missing_key"}
    assert state(spark, target) == (valid, bad)
    load(spark, first, target)  # a rerun
    load(spark, [delivery(1, at(3), at(2), os="older")], target)  # an earlier delivery that arrives late
    assert state(spark, target) == (valid, bad)
    # corrections: another day, out of and into quarantine, and another log; day 3 is then empty
    load(spark, [delivery(2, at(5), at(5), os=None), delivery(3, at(5), at(2)), delivery(1, at(5), at(4), user=None),
                 delivery(4, at(5), at(4), action="like")] * 2, target)
    valid = {2: ("feed", 5, None), 3: ("feed", 2, "iOS"), 4: ("feed", 4, "iOS")}
    bad = {1: "missing_key", 5: "bad_log", 6: "missing_key", 7: "bad_action", 8: "missing_key"}
    assert state(spark, target) == (valid, bad)
    load(spark, first, target)
    assert state(spark, target) == (valid, bad)


@pytest.mark.parametrize("scale", ["sf_dir", "odd_dir"])
def test_loads_in_any_order_give_the_same_events(spark, request, tmp_path, scale):
    rows = spark.read.schema(DELIVERY_SCHEMA).parquet(f"{request.getfixturevalue(scale)}/deliveries.parquet")
    end = dt.datetime(2024, 10, 6, tzinfo=dt.timezone.utc)
    parts, want = list(range(3)), {}
    random.Random(3).shuffle(parts)
    for part in parts:
        deliveries.load_deliveries(spark, rows.where(f"pmod(hash(loaded_at), 3) = {part}"), str(tmp_path / "t"),
                                   dt.datetime(2024, 9, 20), end)
    for r in rows.toLocalIterator():
        if r.event_id not in want or want[r.event_id].loaded_at < r.loaded_at:
            want[r.event_id] = r
    got = {r.event_id: r for r in deliveries.read_events(spark, str(tmp_path / "t")).collect()}
    bad = {r.event_id: r.loaded_at for r in deliveries.read_rejected_events(spark, str(tmp_path / "t")).collect()}
    assert len(got) + len(bad) == len(want) and not got.keys() & bad.keys()
    assert all(tuple(got[i])[:-1] == tuple(r) for i, r in want.items() if i in got)
    assert all(want[i].loaded_at == loaded for i, loaded in bad.items())

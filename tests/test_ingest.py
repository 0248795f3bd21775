"""Validated loads replace the days they cover.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from feedlens.sources import ingest
from feedlens.sources.tables import MESSAGE_SCHEMA

START, END = dt.datetime(2024, 9, 20), dt.datetime(2024, 9, 22)


def message(sender: int, receiver: int | None, time: dt.datetime | None) -> tuple:
    return (sender, receiver, time, "ads", 1, 0, 30, "Country", "City", "iOS")


def test_a_row_is_in_one_place_when_it_turns_good_and_bad_again(spark, tmp_path):
    noon = dt.datetime(2024, 9, 20, 12, tzinfo=dt.timezone.utc)
    others = [message(2, 3, noon + dt.timedelta(days=1)), message(4, 5, dt.datetime(1970, 1, 1)), message(6, 7, None)]
    target, places = str(tmp_path / "stored"), []
    for i, receiver in enumerate([None, 8, None]):
        source = str(tmp_path / f"source{i}")
        spark.createDataFrame([message(1, receiver, noon), *others], MESSAGE_SCHEMA).write.parquet(source)
        for _ in range(2):
            valid = ingest.load_messages(spark, source, target, START, END)
        bad = ingest.read_quarantine(spark, target, MESSAGE_SCHEMA)
        places.append((sorted(r.user_id for r in valid.collect()), sorted((r.user_id, r.day) for r in bad.collect())))
    odd = [(4, dt.date(1970, 1, 1)), (6, None)]
    assert places == [([2], [(1, noon.date()), *odd]), ([1, 2], odd), ([2], [(1, noon.date()), *odd])]


def test_a_load_of_another_day_leaves_stored_days_alone(spark, tmp_path):
    noon = dt.datetime(2024, 9, 20, 12, tzinfo=dt.timezone.utc)
    source, target = str(tmp_path / "source"), str(tmp_path / "stored")
    spark.createDataFrame([message(1, 2, noon)], MESSAGE_SCHEMA).write.parquet(source)
    ingest.load_messages(spark, source, target, START, END)
    assert ingest.load_messages(spark, source, target, END, END + dt.timedelta(days=1)).count() == 1

"""Small hand-built event logs for exact tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA

UTC = dt.timezone.utc


def at(day: str, clock: str = "12:00:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{clock}").replace(tzinfo=UTC)


def feed_rows(spark: SparkSession, rows) -> DataFrame:
    """rows: (user_id, action, time, gender, age, os, exp_group); other columns filled in."""
    full = [(u, 900 + i, a, t, g, age, "Nowhere", "Town", os, "organic", grp)
            for i, (u, a, t, g, age, os, grp) in enumerate(rows)]
    return spark.createDataFrame(full, FEED_SCHEMA)


def message_rows(spark: SparkSession, rows) -> DataFrame:
    """rows: (sender, receiver, time, os)."""
    full = [(s, r, t, "organic", 1, 1, 30, "Nowhere", "Town", os) for s, r, t, os in rows]
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


def rollup_fixture(spark: SparkSession):
    """Four feed users and five messages on 2024-01-29.

    User 3 only receives, user 5 sends but has no feed row; user 4 has a like
    and no views; user 1 is 17 (youngest band) and user 3 is exactly 50.
    """
    day = "2024-01-29"
    people = {1: (0, 17, "iOS", 2, 1), 2: (1, 18, "iOS", 3, 0), 3: (1, 50, "Android", 1, 1),
              4: (0, 51, "Android", 0, 1)}
    rows = []
    for user, (gender, age, os, views, likes) in people.items():
        rows += [(user, "view", at(day), gender, age, os, 1)] * views
        rows += [(user, "like", at(day), gender, age, os, 1)] * likes
    msgs = [(1, 2, at(day), "iOS"), (1, 2, at(day), "iOS"), (1, 3, at(day), "iOS"),
            (2, 1, at(day), "iOS"), (5, 1, at(day), "Android")]
    return feed_rows(spark, rows), message_rows(spark, msgs)


def stats_users(spark: SparkSession) -> DataFrame:
    """Five users per arm with views 10..50; likes chosen so the tests have known answers."""
    likes = {1: [1, 4, 6, 10, 10], 2: [2, 6, 9, 16, 25]}
    rows = [(arm * 100 + i, arm, lk, (i + 1) * 10, lk / ((i + 1) * 10))
            for arm, ls in likes.items() for i, lk in enumerate(ls)]
    return spark.createDataFrame(rows, "user_id long, exp_group int, likes long, views long, ctr double")

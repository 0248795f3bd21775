"""Times at which a monitored metric moved to another level, and how long it stayed there.

A small lasting shift shows in no single half-hour.  Each series is measured
against its usual value at the time of day, and cut where that makes the runs
between the cuts so much more even that it outweighs the price of the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import as_date, utc_instant, utc_midnight
from feedlens.functions.shipping import ship_with_tasks
from feedlens.operators.monitoring import BUCKET_SECONDS, bucket_series

ship_with_tasks(__name__)

#: Price of a cut, in units of the series' noise.
CUT_PRICE = 20.0


def cheapest_runs(x: np.ndarray, price: float = CUT_PRICE) -> list[int]:
    """First places of the runs that make the squared distances from the runs' means, plus the cuts, cost least."""
    n = len(x)
    noise = max(1.0, float(np.mean(np.diff(x) ** 2)) / 2) if n > 1 else 1.0
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    cost, begin = np.zeros(n + 1), np.zeros(n + 1, int)
    cost[0] = -price * noise
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        total = cost[:end] + spread + price * noise
        begin[end] = int(total.argmin())
        cost[end] = total[begin[end]]
    runs, end = [], n
    while end:
        end = begin[end]
        runs.append(int(end))
    return runs[::-1]


def mark_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each series, a row with its values in order, with the first places of its runs."""
    for frame in frames:
        frame["runs"] = [cheapest_runs(np.asarray(x, float)) for x in frame["x"]]
        yield frame[["os", "metric", "runs"]]


def level_shifts(feed: DataFrame, messages: DataFrame, first_day, last_day) -> DataFrame:
    """Runs of half-hours at one level: (os, metric, start, buckets, value, usual).

    ``value`` is what the run's buckets add up to and ``usual`` what they would
    with the median value of each time of day.  A series has one row for each
    half-hour of the period, whatever the size of the logs.
    """
    first = utc_midnight(first_day)
    seconds = ((as_date(last_day) - as_date(first_day)).days + 1) * 86400 - BUCKET_SECONDS
    last = utc_instant(first) + pd.Timedelta(seconds=seconds).to_pytimedelta()
    place = ((F.unix_seconds("bucket") - int(first.timestamp())) / BUCKET_SECONDS).cast("int")
    time_of_day = Window.partitionBy("os", "metric", F.col("place") % (86400 // BUCKET_SECONDS))
    evened = 2 * F.sqrt(F.col("value") + 3 / 8)
    series = (bucket_series(feed, messages, first, last).withColumn("place", place)
              .withColumn("x", evened - F.median(evened).over(time_of_day))
              .withColumn("usual", F.median("value").over(time_of_day))
              .groupBy("os", "metric").agg(F.sort_array(F.collect_list(F.struct("place", "x", "value", "usual"))).alias("rows")))
    runs = series.select("os", "metric", F.col("rows.x").alias("x")).mapInPandas(
        mark_runs, "os string, metric string, runs array<int>")
    begin = F.col("run")
    end = F.coalesce(F.get("runs", F.col("n") + 1), F.size("rows"))
    own = F.slice("rows", begin + 1, F.col("buckets"))

    def total(name: str, kind: str):
        return F.aggregate(own, F.lit(0).cast(kind), lambda a, row: a + row[name]).alias(name)

    return (series.join(runs, ["os", "metric"]).select("os", "metric", "rows", "runs", F.posexplode("runs").alias("n", "run"))
            .withColumn("buckets", end - begin)
            .select("os", "metric", F.timestamp_seconds(F.lit(int(first.timestamp())) + begin * BUCKET_SECONDS).alias("start"),
                    "buckets", total("value", "long"), total("usual", "double")))

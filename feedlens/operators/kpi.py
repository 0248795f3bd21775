"""Feed KPIs per day: DAU, views, likes and CTR, plus the text digest.

One scan and one aggregate: the distinct-user count is planned by Spark as a
(day, user) partial aggregate followed by a count, so a hot user costs one row
per task, not one row per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import LIKE, VIEW, as_date, count_action, during, ratio, today, utc_day


def kpis_by_day(feed: DataFrame, first_day, last_day, approx: bool = False,
                rsd: float = 0.01) -> DataFrame:
    """DAU, views, likes and CTR for each UTC day in the range that has feed rows.

    ``approx=True`` estimates DAU with a HyperLogLog++ sketch of relative
    standard deviation ``rsd`` instead of an exact distinct count.
    """
    dau = (F.approx_count_distinct("user_id", rsd) if approx else F.count_distinct("user_id"))
    return (during(feed, first_day, last_day)
            .groupBy(utc_day("time").alias("day"))
            .agg(dau.cast("long").alias("dau"), count_action(VIEW).alias("views"),
                 count_action(LIKE).alias("likes"))
            .withColumn("ctr", ratio("likes", "views")))


def daily_kpis(feed: DataFrame, run_date=None, approx: bool = False) -> DataFrame:
    """Yesterday's KPIs relative to ``run_date`` (default: today)."""
    day = as_date(run_date or today()) - dt.timedelta(days=1)
    return kpis_by_day(feed, day, day, approx=approx)


def kpi_trend(feed: DataFrame, run_date=None, days: int = 7, approx: bool = False) -> DataFrame:
    """KPIs of the ``days`` days ending yesterday, ordered by day: the weekly chart's data."""
    run = as_date(run_date or today())
    return kpis_by_day(feed, run - dt.timedelta(days=days), run - dt.timedelta(days=1),
                       approx=approx).orderBy("day")


def round_half_even(c, places: int = 2):
    """Round a double to ``places`` decimals, ties to even: rint(x·10^p) / 10^p.

    The scaling happens on the stored double, as array libraries round, and
    ``rint`` breaks exact ties towards the even neighbour.
    """
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


#: The words of the KPI message; a team may pass its own.
DIGEST_LABELS = {"title": "Report for %s:", "dau": "DAU", "views": "Views", "likes": "Likes", "ctr": "CTR", "none": "null"}


def kpi_digest(kpis: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """One five-line message per KPI row: date, DAU, views, likes and CTR to two places.

    CTR is printed in its shortest decimal form (0.2, not 0.20) and as 'null'
    when there were no views.  ``labels`` replaces words of DIGEST_LABELS, for
    messages in another language; its title holds %s for the date.
    """
    words = DIGEST_LABELS | (labels or {})
    rounded = kpis.withColumn("ctr_2", round_half_even(F.col("ctr")))
    lines = [F.concat(F.lit(f"{words[name]} - "), F.coalesce(F.col(c).cast("string"), F.lit(words["none"])))
             for name, c in {"dau": "dau", "views": "views", "likes": "likes", "ctr": "ctr_2"}.items()]
    text = F.concat_ws("\n", F.format_string(words["title"], F.date_format("day", "yyyy-MM-dd")), *lines)
    return rounded.select("day", "dau", "views", "likes", "ctr_2", text.alias("text"))

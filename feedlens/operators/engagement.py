"""How people use the app over the weeks: sessions, return visits and changed habits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import LIKE, VIEW, as_date, bucket_start, count_action, during, on_days, ratio, utc_day
from feedlens.operators.hypothesis import cumulative_below
from feedlens.session import dealt


def retention_cohorts(feed: DataFrame, messages: DataFrame, first_day, last_day) -> DataFrame:
    """Users who come back on each day after their first, per source and first day.

    Any feed row or sent message makes a user active.  Days on which nobody
    came back are listed with 0.
    """
    first, last = as_date(first_day), as_date(last_day)
    active = [during(log, first, last).select("user_id", "source", utc_day("time").alias("day"))
              for log in (feed, messages)]
    users = (active[0].union(active[1]).groupBy("user_id", "source").agg(F.collect_set("day").alias("days"))
             .withColumn("cohort_day", F.array_min("days")))
    back = F.array(*[F.count_if(F.array_contains("days", F.date_add("cohort_day", k)))
                     for k in range((last - first).days + 1)])
    days_left = F.date_diff(F.lit(last), F.col("cohort_day")) + 1
    return (users.groupBy("source", "cohort_day").agg(F.count(F.lit(1)).alias("cohort_users"), back.alias("back"))
            .select("source", "cohort_day", "cohort_users",
                    F.posexplode(F.slice("back", F.lit(1), days_left)).alias("day_number", "active_users"))
            .select("source", "cohort_day", "day_number", "cohort_users", "active_users",
                    ratio("active_users", "cohort_users").alias("retention")))


def session_ticks(feed: DataFrame, messages: DataFrame, first_day, last_day, gap_seconds: int) -> DataFrame:
    """What each user does over both logs, an hour at most to a row, with the number of the session that it belongs to.

    A session ends when a user does nothing for more than ``gap_seconds``.  A row
    goes from ``time`` to ``end`` without such a pause.  It has the first ``view``,
    ``like`` and ``message``, the first like no earlier than a view (``liked``) and
    the ``last_message``.

    Each hour of a user is followed on its own, and only these rows as a whole, so a
    very active account spreads over many tasks.
    """
    events = during(feed, first_day, last_day).select("user_id", "time", "action", F.lit(0).alias("message")).union(
        during(messages, first_day, last_day).select("user_id", "time", F.lit(None).cast("string"), F.lit(1)))

    def begins(end: str, order: Window) -> Column:
        return F.coalesce(F.unix_micros("time") - F.lag(F.unix_micros(end)).over(order) > gap_seconds * 1_000_000, F.lit(True))

    in_hour = Window.partitionBy("user_id", "hour").orderBy("time")
    in_order = Window.partitionBy("user_id").orderBy("time")
    view, like, message = (F.when(what, F.col("time")) for what in (
        F.col("action") == VIEW, F.col("action") == LIKE, F.col("message") == 1))
    hours = (dealt(events.withColumn("hour", bucket_start("time", 3600)), "user_id", "hour")
             .withColumn("begins", begins("time", in_hour))
             .withColumn("start", F.max(F.when(F.col("begins"), F.col("time"))).over(in_hour))
             .withColumn("viewed", F.max(view).over(in_hour) >= F.col("start"))  # also at the same time
             .groupBy("user_id", "hour", "start").agg(
                 F.max("time").alias("end"), F.count(F.lit(1)).alias("events"), count_action(VIEW).alias("views"),
                 count_action(LIKE).alias("likes"), F.sum("message").alias("messages"),
                 F.min(view).alias("view"), F.min(like).alias("like"), F.min(message).alias("message"),
                 F.min(F.when(F.col("viewed"), like)).alias("liked"), F.max(message).alias("last_message"))
             .withColumnRenamed("start", "time").drop("hour"))
    return (dealt(hours, "user_id").withColumn("begins", begins("end", in_order).cast("int"))
            .withColumn("session", F.sum("begins").over(in_order)))


def session_report(feed: DataFrame, messages: DataFrame, first_day, last_day, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per day: how many, how long and how busy.  A session counts on the day it starts.

    Sessions of equal length are added up before a day's lengths are put in order for the median.
    """
    counts = ("events", "views", "likes", "messages")
    micros = F.max(F.unix_micros("end")) - F.min(F.unix_micros("time"))
    earlier = F.lag("day").over(Window.partitionBy("user_id").orderBy("session"))
    lengths = (session_ticks(feed, messages, first_day, last_day, gap_seconds).groupBy("user_id", "session")
               .agg(utc_day(F.min("time")).alias("day"), (micros / 1e6).alias("seconds"), *[F.sum(c).alias(c) for c in counts])
               .withColumn("new_user", F.col("user_id").isNotNull() & ~F.col("day").eqNullSafe(earlier))
               .groupBy("day", "seconds").agg(
                   F.count(F.lit(1)).alias("sessions"), F.count_if("new_user").alias("users"),
                   *[F.sum(c).alias(c) for c in counts], F.count_if(F.col("events") == 1).alias("single_event")))
    of_day = Window.partitionBy("day")
    total, upto = F.sum("sessions").over(of_day), F.sum("sessions").over(of_day.orderBy("seconds"))
    # The middle session, or the middle two, are among those of this length.
    middle = (2 * F.col("upto") >= F.col("total")) & (2 * (F.col("upto") - F.col("sessions")) <= F.col("total"))
    return lengths.withColumn("total", total).withColumn("upto", upto).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("sessions", "users", *counts, "single_event")],
        (F.sum(F.col("seconds") * F.col("sessions")) / F.sum("sessions")).alias("mean_seconds"),
        F.avg(F.when(middle, F.col("seconds"))).alias("median_seconds"))


def views_shift(feed: DataFrame, before: tuple[dt.date, dt.date], after: tuple[dt.date, dt.date]) -> DataFrame:
    """Distribution of views per user in two adjoining periods side by side, with shares and running shares."""
    periods = {"before": on_days("time", *before), "during": on_days("time", *after)}
    users = during(feed, before[0], after[1]).groupBy("user_id").agg(*[
        F.when(F.count_if(rows) > 0, F.count_if(rows & (F.col("action") == VIEW))).alias(p) for p, rows in periods.items()])
    counts = (users.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(p).alias("views")) for p in periods]))).where("views IS NOT NULL")
        .groupBy("views").agg(*[F.count_if(F.col("period") == p).alias(f"users_{p}") for p in periods]))
    ranked = cumulative_below(counts, [], "views", [f"users_{p}" for p in periods])
    total = {p: users.agg(F.count(p)).scalar() for p in periods}
    return ranked.select(
        "views", *[f"users_{p}" for p in periods], *[ratio(f"users_{p}", total[p]).alias(f"p_{p}") for p in periods],
        *[ratio(F.col(f"users_{p}_below") + F.col(f"users_{p}"), total[p]).alias(f"cum_{p}") for p in periods])


def reaction_split(feed: DataFrame, before: tuple[dt.date, dt.date], after: tuple[dt.date, dt.date],
                   min_views: int = 30, z_limit: float = 1.96) -> DataFrame:
    """Users per arm who like clearly more, and clearly less, than in the period before.

    A user's share of likes among views and likes is compared between the two
    adjoining periods by a two-proportion z-test.  ``active`` users have at least
    ``min_views`` views in both.
    """
    first, second = on_days("time", *before), on_days("time", *after)
    is_view, is_like = F.col("action") == VIEW, F.col("action") == LIKE
    users = during(feed, before[0], after[1]).groupBy("user_id", "exp_group").agg(
        F.count_if(first & is_view).alias("v0"), F.count_if(first & is_like).alias("l0"),
        F.count_if(second & is_view).alias("v1"), F.count_if(second & is_like).alias("l1"))
    n0, n1 = F.col("v0") + F.col("l0"), F.col("v1") + F.col("l1")
    share = (F.col("l0") + F.col("l1")) / (n0 + n1)
    z = F.coalesce(F.try_divide(F.col("l1") / n1 - F.col("l0") / n0, F.sqrt(share * (1 - share) * (1 / n0 + 1 / n1))), F.lit(0.0))
    return (users.where((n0 > 0) & (n1 > 0))
            .select("exp_group", (F.least("v0", "v1") >= min_views).alias("active"), z.alias("z"))
            .groupBy("exp_group", "active")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("z") > z_limit).alias("up"),
                 F.count_if(F.col("z") < -z_limit).alias("down"))
            .withColumn("share_up", ratio("up", "users")).withColumn("share_down", ratio("down", "users")))


def session_paths(feed: DataFrame, messages: DataFrame, first_day, last_day, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per day by the order in which users first view, like and write in them.

    At equal times a view comes before a like and a like before a message.
    ``view_like_write`` counts the sessions with a view, a like no earlier and a
    message no earlier than that, whatever lies between.
    """
    before = Window.partitionBy("user_id", "session").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    ticks = (session_ticks(feed, messages, first_day, last_day, gap_seconds)
             .withColumn("liked", F.when(F.min("view").over(before).isNotNull(), F.col("like")).otherwise(F.col("liked"))))
    firsts = F.array(*[F.struct(F.min(step).alias("at"), F.lit(i).alias("order"), F.lit(step).alias("step"))
                       for i, step in enumerate(("view", "like", "message"))])
    sessions = ticks.groupBy("user_id", "session").agg(
        utc_day(F.min("time")).alias("day"), (F.min("liked") <= F.max("last_message")).alias("whole"), firsts.alias("firsts"))
    in_order = F.array_sort(F.filter("firsts", lambda x: x["at"].isNotNull()))
    path = F.array_join(F.transform(in_order, lambda x: x["step"]), ">")
    paths = sessions.groupBy("day", F.when(path == "", "other").otherwise(path).alias("path")).agg(
        F.count("*").alias("sessions"), F.count_if("whole").alias("view_like_write"))
    return paths.select("day", "path", "sessions",
                        ratio("sessions", F.sum("sessions").over(Window.partitionBy("day"))).alias("share"),
                        "view_like_write")


def time_to_like(feed: DataFrame, first_day, last_day) -> DataFrame:
    """Every like with the user's latest view of the same post at or before it.

    One row for each user, post and time with a like: how many likes, when the
    post was viewed (null if never before), and the seconds between.  Rows of one
    time are added up first, and users' posts are followed separately, so a very
    active account spreads over many tasks.
    """
    seen = F.when(F.col("views") > 0, F.col("time"))
    upto = Window.partitionBy("user_id", "post_id").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    moments = (during(feed, first_day, last_day).where(F.col("action").isin(VIEW, LIKE))
               .groupBy("user_id", "post_id", "time")
               .agg(count_action(LIKE).alias("likes"), count_action(VIEW).alias("views")))
    micros = F.unix_micros("time") - F.unix_micros("viewed_at")
    return (moments.withColumn("viewed_at", F.max(seen).over(upto)).where("likes > 0")
            .select("user_id", "post_id", "time", "likes", "viewed_at", (micros / 1e6).alias("seconds")))

"""Whom to give a new feed, when an experiment shows that not everyone likes it.

Users are put in segments by what is known before the experiment.  Where a
segment's own result is uncertain it is drawn towards the result of all users,
the more so the less the segments truly differ (empirical Bayes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import LIKE, VIEW, count_action, during, ratio
from feedlens.operators.experiment import user_experiment_metrics
from feedlens.session import checkpointed

#: Segments: OS, share of likes in fifths, and activity in steps of four times as many events.
SEGMENT = ["os", "like_band", "activity_band"]
LIKE_BANDS, ACTIVITY_STEP = 5, 4.0


def user_segments(feed: DataFrame, first_day, last_day) -> DataFrame:
    """The segment of every user with a feed row in the period."""
    users = during(feed, first_day, last_day).where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.coalesce(F.max("os"), F.lit("")).alias("os"), count_action(LIKE).alias("likes"), count_action(VIEW).alias("views"))
    events = F.col("likes") + F.col("views")
    return users.select(
        "user_id", "os",
        F.coalesce(F.least(F.floor(ratio("likes", events) * LIKE_BANDS), F.lit(LIKE_BANDS - 1)), F.lit(0)).alias("like_band"),
        F.floor(F.log(ACTIVITY_STEP, events + 1)).alias("activity_band"))


def _difference(users: DataFrame, old: int, new: int, by: list[str]) -> DataFrame:
    """Mean outcome of the new arm minus that of the old one, and the variance of this difference."""
    def arm(function, which: int) -> Column:
        return function(F.when(F.col("exp_group") == which, F.col("outcome")))

    variance = sum(F.try_divide(arm(F.var_samp, a), arm(F.count, a)) for a in (old, new))
    return users.groupBy(*by).agg((arm(F.avg, new) - arm(F.avg, old)).alias("gain"), variance.alias("variance"))


def expected_gains(feed: DataFrame, before: tuple, experiment: tuple, old: int, new: int, learn: Column) -> DataFrame:
    """(user_id, gain, new_feed) of every user with a feed row in the days ``before``.

    The outcome is a user's likes as a share of likes and views in the days of
    the ``experiment``; ``gain`` is its expected change with the arm ``new``
    instead of ``old``.  Only outcomes of users that meet ``learn`` are read, so
    the others can judge the result.  A segment without two outcomes in each arm
    takes the gain of all users; without any evidence it is 0.
    """
    segments = checkpointed(user_segments(feed, *before))
    outcomes = user_experiment_metrics(feed.where(learn), *experiment, groups=[old, new]).select(
        "user_id", "exp_group", ratio("likes", F.col("likes") + F.col("views")).alias("outcome"))
    learned = checkpointed(segments.join(outcomes.where("outcome IS NOT NULL"), "user_id"))
    overall = _difference(learned, old, new, []).select(F.col("gain").alias("overall"))
    by_segment = checkpointed(_difference(learned, old, new, SEGMENT).crossJoin(F.broadcast(overall)))  # one row
    # How much segments differ beyond chance; precise segments say most about it.
    known = by_segment.where("variance > 0")
    spread = known.agg(F.greatest(F.lit(0.0), F.try_divide(
        F.sum((F.pow(F.col("gain") - F.col("overall"), 2) - F.col("variance")) / F.col("variance")),
        F.sum(1 / F.col("variance")))).alias("spread"))
    weight = F.coalesce(F.try_divide(F.col("spread"), F.col("spread") + F.col("variance")), F.lit(0.0))
    gains = by_segment.where("variance > 0").crossJoin(F.broadcast(spread)).select(
        *SEGMENT, (F.col("overall") + weight * (F.col("gain") - F.col("overall"))).alias("segment_gain"))
    # Rounded, so that the order in which outcomes are added up does not show.
    gain = F.round(F.coalesce("segment_gain", overall.scalar(), F.lit(0.0)), 9)
    return segments.join(gains, SEGMENT, "left").select("user_id", gain.alias("gain"), (gain > 0).alias("new_feed"))

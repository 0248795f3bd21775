"""Experiment readouts: several tests over one per-user table.

The per-user table is checkpointed once and every test reads the checkpoint,
so the feed is scanned once per readout however many tests it holds.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import checkpointed
from feedlens.functions.columns import (
    LIKE, VIEW, age_band, as_date, count_action, during, gender_label, on_days, ratio, utc_day,
)
from feedlens.functions.stats import chi_square_p
from feedlens.operators import experiment, histogram, hypothesis, resampling


def aa_check(users: DataFrame, arm_a: int, arm_b: int) -> DataFrame:
    """Mean user CTR of both arms together and a Welch test between them."""
    mean = users.where(F.col("ctr").isNotNull()).agg(F.avg("ctr")).scalar()
    return (hypothesis.welch_ttest(users, "ctr", "exp_group", [(arm_a, arm_b)])
            .select("arm_a", "arm_b", "n_a", "n_b", mean.alias("mean_ctr"), "t", "df", "p"))


def ab_readout(users: DataFrame, arm_a: int, arm_b: int, alpha: float = 5.0,
               replicates: int = 2000, seed: int = resampling.DEFAULT_SEED) -> DataFrame:
    """Welch and Mann-Whitney on CTR, Mann-Whitney on smoothed CTR, Poisson bootstrap.

    One row per test with its statistic (t, u, or the mean bootstrap difference
    b − a) and p (for the bootstrap: the share of replicates with b − a <= 0).
    """
    users = checkpointed(users.where(F.col("exp_group").isin(arm_a, arm_b)))
    pair = [(arm_a, arm_b)]
    welch = (hypothesis.welch_ttest(users, "ctr", "exp_group", pair)
             .select(F.lit("welch_ctr").alias("test"), "arm_a", "arm_b",
                     F.col("t").alias("statistic"), "p"))
    mw = (hypothesis.mann_whitney_u(users, "ctr", "exp_group", pair)
          .select(F.lit("mann_whitney_ctr").alias("test"), "arm_a", "arm_b",
                  F.col("u").alias("statistic"), "p"))
    smoothed = experiment.smoothed_ctr(users, alpha)
    mw_s = (hypothesis.mann_whitney_u(smoothed, "smoothed_ctr", "exp_group", pair)
            .select(F.lit("mann_whitney_smoothed_ctr").alias("test"), "arm_a", "arm_b",
                    F.col("u").alias("statistic"), "p"))
    diffs = resampling.bootstrap_difference(
        resampling.poisson_bootstrap(users, [arm_a, arm_b], replicates, seed), arm_a, arm_b)
    boot = diffs.agg(F.avg("diff").alias("statistic"),
                     F.avg((F.col("diff") <= 0).cast("double")).alias("p")).select(
        F.lit("bootstrap_pooled_ctr").alias("test"), F.lit(arm_a).cast("int").alias("arm_a"),
        F.lit(arm_b).cast("int").alias("arm_b"), "statistic", "p")
    return welch.unionByName(mw).unionByName(mw_s).unionByName(boot)


def linearization_study(users: DataFrame, pairs: Sequence[tuple[int, int]],
                        control: int = 0) -> DataFrame:
    """Welch tests on CTR and on linearized likes for each pair, with the control's k."""
    arms = sorted({a for p in pairs for a in p} | {control})
    users = checkpointed(experiment.linearized_likes(
        users.where(F.col("exp_group").isin(arms)), control=control))
    k = users.agg(F.max("k")).scalar()
    parts = []
    for metric, value in (("ctr", "ctr"), ("lin_likes", "lin_likes")):
        parts.append(hypothesis.welch_ttest(users, value, "exp_group", pairs).select(
            F.lit(metric).alias("metric"), "arm_a", "arm_b", "n_a", "n_b", k.alias("k"),
            "t", "df", "p"))
    return parts[0].unionByName(parts[1])


def present_arms(users: DataFrame, group: str = "exp_group") -> list[int]:
    """The arms present in a per-user table."""
    rows = users.select(group).where(F.col(group).isNotNull()).distinct().collect()
    return sorted(int(r[0]) for r in rows)


def pairwise_tests(users: DataFrame, value: str, pairs: Sequence[tuple[int, int]],
                   by: Sequence[str] = ()) -> DataFrame:
    """Welch and Mann-Whitney side by side for each pair (and segment)."""
    keys = [*by, "arm_a", "arm_b"]
    welch = hypothesis.welch_ttest(users, value, "exp_group", pairs, by).select(
        *keys, "n_a", "n_b", "t", "df", F.col("p").alias("p_welch"))
    mw = hypothesis.mann_whitney_u(users, value, "exp_group", pairs, by).select(
        *keys, "u", "z", F.col("p").alias("p_mw"))
    return welch.join(mw, keys, "full")


def all_pairs_tests(users: DataFrame, value: str = "ctr") -> DataFrame:
    """Both tests for every pair of arms present, arm_a < arm_b."""
    users = checkpointed(users)
    pairs = list(combinations(present_arms(users), 2))
    return pairwise_tests(users, value, pairs).select(
        "arm_a", "arm_b", "n_a", "n_b", "t", "df", "p_welch", "u", "z", "p_mw")


def users_with_segments(feed: DataFrame, first_day, last_day, arms: Sequence[int]) -> DataFrame:
    """Per-user metrics with segment labels: gender label, age band and device OS.

    A user seen on both OS values in the period is in OS segment 'both'; a user
    whose OS is never recorded is 'unknown'.  The spelling ``android`` counts as ``Android``.
    """
    rows = during(feed, first_day, last_day).where(F.col("exp_group").isin(list(arms)))
    rows = rows.withColumn("os", F.when(F.lower("os") == "android", "Android").otherwise(F.col("os")))
    os_count = F.count_distinct("os")
    return (rows.groupBy("user_id", "exp_group")
            .agg(count_action(LIKE).alias("likes"), count_action(VIEW).alias("views"),
                 F.max(gender_label("gender")).alias("gender"), F.max(age_band("age")).alias("age"),
                 F.when(os_count > 1, F.lit("both")).otherwise(F.coalesce(F.max("os"), F.lit("unknown")))
                 .alias("os"))
            .withColumn("ctr", ratio("likes", "views")))


def segment_users_long(feed: DataFrame, first_day, last_day, arms: Sequence[int]) -> DataFrame:
    """Per-user metrics in long format: one row per user and segment dimension."""
    users = users_with_segments(feed, first_day, last_day, arms)
    seg = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("dimension_value"))
                    for d in ("gender", "os", "age")])
    return users.select("user_id", "exp_group", "likes", "views", "ctr", F.inline(seg))


def segment_bootstrap(feed: DataFrame, first_day, last_day, arm_a: int, arm_b: int,
                      replicates: int = 2000, seed: int = resampling.DEFAULT_SEED) -> DataFrame:
    """Pooled CTR of both arms and the bootstrap interval of their difference, per segment.

    Shows in which gender, OS or age segment the test arm's CTR moved, and
    which way.  The percentile of 2,000 replicates per segment is exact.
    """
    by = ["dimension", "dimension_value"]
    users = checkpointed(segment_users_long(feed, first_day, last_day, [arm_a, arm_b]))
    pooled = (users.groupBy(*by).agg(
        F.count_if(F.col("exp_group") == arm_a).alias("users_a"),
        F.count_if(F.col("exp_group") == arm_b).alias("users_b"),
        ratio(F.sum(F.when(F.col("exp_group") == arm_a, F.col("likes"))),
              F.sum(F.when(F.col("exp_group") == arm_a, F.col("views")))).alias("pooled_ctr_a"),
        ratio(F.sum(F.when(F.col("exp_group") == arm_b, F.col("likes"))),
              F.sum(F.when(F.col("exp_group") == arm_b, F.col("views")))).alias("pooled_ctr_b")))
    diffs = resampling.bootstrap_difference(
        resampling.poisson_bootstrap(users, [arm_a, arm_b], replicates, seed, by=by),
        arm_a, arm_b, by=by)
    interval = resampling.difference_interval(diffs, by=by)
    return (pooled.join(interval, by, "left")
            .select(*by, F.lit(arm_a).cast("int").alias("arm_a"), F.lit(arm_b).cast("int").alias("arm_b"),
                    "users_a", "users_b", "pooled_ctr_a", "pooled_ctr_b", "mean_diff", "low", "high",
                    "share_below_zero"))


def segment_tests(feed: DataFrame, first_day, last_day, arm_a: int, arm_b: int) -> DataFrame:
    """Welch and Mann-Whitney tests of per-user CTR within each gender, OS and age segment."""
    long = checkpointed(segment_users_long(feed, first_day, last_day, [arm_a, arm_b]))
    return pairwise_tests(long, "ctr", [(arm_a, arm_b)], by=["dimension", "dimension_value"])


def ctr_mixture(users: DataFrame, components: int = 2, max_iter: int = 200, tol: float = 1e-6) -> DataFrame:
    """Users as a mixture of groups with one like rate each, one row per group.

    A user's likes are binomial in their views, so someone with few views says
    little about the rates.  Users are counted by (views, likes) once, and each
    step of the fit is one aggregate over those counts.  ``mean`` is a group's
    like rate, ``sd`` the spread of its users' CTR around it, ``weight`` its
    share of the users, and ``users`` how many most likely belong to it.  Likes
    above the views count as views; users without views are left out.
    """
    counts = checkpointed(
        users.where(F.col("views") > 0).groupBy("views", F.least("likes", "views").alias("likes"))
        .agg(F.count(F.lit(1)).cast("double").alias("n")))
    rate = F.col("likes") / F.col("views")
    start = counts.agg(F.percentile_approx(rate, [(i + 0.5) / components for i in range(components)], F.lit(10_000))).first()[0]
    if not start:
        return counts.sparkSession.createDataFrame(
            [], "component int, weight double, mean double, sd double, users long")
    rates = [min(max(r + 0.01 * i, 1e-4), 1 - 1e-4) for i, r in enumerate(start)]
    weights = [1 / components] * components

    def membership() -> list[Column]:
        """Probability of each group, given a user's views and likes."""
        logs = [F.lit(math.log(w)) + F.col("likes") * math.log(p) + (F.col("views") - F.col("likes")) * math.log(1 - p)
                for w, p in zip(weights, rates)]
        top = F.greatest(*logs) if components > 1 else logs[0]
        shares = [F.exp(x - top) for x in logs]
        return [x / sum(shares[1:], shares[0]) for x in shares]

    for _ in range(max_iter):
        own = membership()
        sums = counts.agg(F.sum("n"), *[F.sum(F.col("n") * m * F.col(c)) for m in own for c in ("likes", "views")],
                          *[F.sum(F.col("n") * m) for m in own]).first()
        total, likes, views, size = sums[0], sums[1:-components:2], sums[2:-components:2], sums[-components:]
        before = rates
        rates = [min(max(a / b, 1e-6), 1 - 1e-6) if b else p for a, b, p in zip(likes, views, rates)]
        weights = [max(x / total, 1e-9) for x in size]
        if max(abs(a - b) for a, b in zip(before, rates)) < tol:
            break
    order = sorted(range(components), key=lambda i: rates[i])
    own = membership()
    likeliest = F.array_position(F.array(*own), F.array_max(F.array(*own)))
    rows = [F.struct(
        F.lit(rank + 1).alias("component"), F.lit(weights[i]).alias("weight"), F.lit(rates[i]).alias("mean"),
        F.sqrt(F.sum(F.col("n") * own[i] * F.pow(rate - rates[i], F.lit(2))) / F.sum(F.col("n") * own[i])).alias("sd"),
        F.sum(F.when(likeliest == i + 1, F.col("n")).otherwise(0)).cast("long").alias("users"))
        for rank, i in enumerate(order)]
    return counts.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def arm_mixtures(users: DataFrame, arms: Sequence[int], components: int = 2) -> DataFrame:
    """``ctr_mixture`` of each arm in turn (one fit per arm), stacked with the arm."""
    out = None
    for arm in arms:
        fit = ctr_mixture(users.where(F.col("exp_group") == arm), components).select(
            F.lit(int(arm)).alias("exp_group"), "*")
        out = fit if out is None else out.unionByName(fit)
    return out


def cuped_tests(feed: DataFrame, before: tuple, period: tuple, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Welch tests on CTR after removing what each user's own earlier CTR explains.

    ``before`` and ``period`` adjoin.  ``theta`` is the slope of CTR on earlier
    CTR over both arms of a pair, and ``variance_left`` the part of the variance
    that remains.  Users without an earlier CTR keep their value.
    """
    def ctr(days: tuple) -> Column:
        rows = on_days("time", *days)
        return ratio(F.count_if(rows & (F.col("action") == LIKE)), F.count_if(rows & (F.col("action") == VIEW)))

    users = checkpointed(during(feed, before[0], period[1]).where(F.col("exp_group").isin([a for p in pairs for a in p]))
                         .groupBy("user_id", "exp_group").agg(ctr(before).alias("x"), ctr(period).alias("y"))
                         .where("y IS NOT NULL"))
    out = None
    for pair in pairs:
        arms = users.where(F.col("exp_group").isin(list(pair)))
        fit = arms.where("x IS NOT NULL").agg(F.struct(
            F.count("x").alias("n"), F.avg("x").alias("mean"),
            F.coalesce(F.try_divide(F.covar_samp("x", "y"), F.var_samp("x")), F.lit(0.0)).alias("theta"))).scalar()
        adjusted = arms.withColumn("fit", fit).withColumn("adjusted", F.coalesce(
            F.col("y") - F.col("fit.theta") * (F.col("x") - F.col("fit.mean")), F.col("y")))
        a, b = (F.col("exp_group") == arm for arm in pair)
        left = adjusted.agg(F.try_divide(
            F.var_samp(F.when(a, F.col("adjusted"))) + F.var_samp(F.when(b, F.col("adjusted"))),
            F.var_samp(F.when(a, F.col("y"))) + F.var_samp(F.when(b, F.col("y"))))).scalar()
        test = hypothesis.welch_ttest(adjusted, "adjusted", "exp_group", [pair]).select(
            "arm_a", "arm_b", "n_a", "n_b", fit["n"].alias("with_x"), fit["theta"].alias("theta"),
            "mean_a", "mean_b", "t", "df", "p", left.alias("variance_left"))
        out = test if out is None else out.unionByName(test)
    return out


def health_check(feed: DataFrame, first_day, last_day) -> DataFrame:
    """Whether the arms are equally large and alike, by chi-square tests, and how many users switched arms.

    A user with several values of a trait counts once in each.
    """
    traits = {"gender": gender_label("gender"), "age": age_band("age"), "os": F.col("os"), "source": F.col("source")}
    users = checkpointed(during(feed, first_day, last_day).groupBy("user_id", "exp_group").agg(
        *[F.collect_set(F.struct(value.alias("value"))).alias(name) for name, value in traits.items()]))
    one = F.array(F.struct(F.lit("all").alias("value")))
    cells = users.select("exp_group", F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), values.alias("has"))
        for name, values in [("arm_size", one), *[(t, F.col(t)) for t in traits]]]))).select(
        "check_name", "exp_group", F.explode("has").alias("has")).groupBy("check_name", "exp_group", "has").count()
    arm, row = Window.partitionBy("check_name", "exp_group"), Window.partitionBy("check_name", "has")
    of_arm = F.when(F.col("check_name") == "arm_size", 1.0).otherwise(F.sum("count").over(arm).cast("double"))
    n, arms = F.sum("count"), F.count_distinct(F.struct("exp_group"))
    part = F.sum(F.col("count") * F.col("count") / (F.col("of_arm") * F.col("of_row")))
    # The sum of (count - expected)^2 / expected over all cells, empty ones included.
    tests = (cells.withColumn("of_arm", of_arm).withColumn("of_row", F.sum("count").over(row)).groupBy("check_name").agg(
        n.alias("users"), F.when(F.col("check_name") == "arm_size", part * arms - n).otherwise(n * (part - 1)).alias("statistic"),
        ((arms - 1) * F.when(F.col("check_name") == "arm_size", 1).otherwise(F.count_distinct("has") - 1)).cast("int").alias("df")))
    switched = users.groupBy("user_id").count().agg(
        F.lit("switched").alias("check_name"), F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("count") > 1).cast("double").alias("statistic"), F.lit(None).cast("int").alias("df"))
    names = feed.sparkSession.range(1).select(F.explode(F.array(*[
        F.lit(c) for c in ("arm_size", *traits, "switched")])).alias("check_name"))
    return names.join(tests.unionByName(switched), "check_name", "left").select(
        "check_name", F.coalesce("users", F.lit(0)).alias("users"), F.coalesce("statistic", F.lit(0.0)).alias("statistic"),
        "df", chi_square_p(F.col("statistic"), F.col("df")).alias("p"))


def bootstrap_histogram(users: DataFrame, arm_a: int, arm_b: int, replicates: int = 2000, bins: int = 50) -> DataFrame:
    """Histograms of the bootstrap's pooled CTR per arm, on shared bins, and of the difference between the arms."""
    drawn = checkpointed(resampling.poisson_bootstrap(users, [arm_a, arm_b], replicates))
    difference = resampling.bootstrap_difference(drawn, arm_a, arm_b).withColumn("exp_group", F.lit(0))
    parts = [(histogram.metric_histogram(drawn, "ctr", [arm_a, arm_b], bins), F.concat(F.lit("arm_"), F.col("exp_group"))),
             (histogram.metric_histogram(difference, "diff", [0], bins), F.lit("difference"))]
    arms, diff = (h.select(name.alias("series"), "bin", "bin_start", "bin_end", F.col("users").alias("replicates"))
                  for h, name in parts)
    return arms.unionByName(diff)


def daily_watch(feed: DataFrame, first_day, last_day, pairs: Sequence[tuple[int, int]], level: float = 0.05) -> DataFrame:
    """Welch tests of per-user CTR after every day of the experiment, with an alarm that may be read daily.

    A day's test takes all rows from the first day up to that day.  The looks
    share ``level`` equally, so equal arms give a false alarm in fewer than
    ``level`` of the experiments; an alarm stays on for the days after it.  One
    row for each pair and day, also without data.
    """
    first, last = as_date(first_day), as_date(last_day)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    arms = sorted({arm for pair in pairs for arm in pair})
    upto = [(day, F.col("day") <= F.lit(day)) for day in days]
    looks = F.array(*[F.struct(F.lit(day).alias("day"), *[
        F.coalesce(F.sum(F.when(inside, F.col(c))), F.lit(0)).alias(c) for c in ("likes", "views")]) for day, inside in upto])
    by_day = during(feed, first, last).where(F.col("exp_group").isin(arms)).groupBy(
        "user_id", "exp_group", utc_day("time").alias("day")).agg(
        count_action(LIKE).alias("likes"), count_action(VIEW).alias("views"))
    users = by_day.groupBy("user_id", "exp_group").agg(looks.alias("looks")).select("exp_group", F.inline("looks"))
    tests = hypothesis.welch_ttest(users.withColumn("ctr", ratio("likes", "views")), "ctr", "exp_group", pairs, ["day"])
    asked = feed.sparkSession.createDataFrame([(day, *pair) for day in days for pair in pairs], "day date, arm_a int, arm_b int")
    alarm = F.coalesce(F.col("p") < level / len(days), F.lit(False))
    so_far = Window.partitionBy("arm_a", "arm_b").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return asked.join(tests, ["day", "arm_a", "arm_b"], "left").fillna(0, ["n_a", "n_b"]).withColumn(
        "alarm", F.max(alarm).over(so_far))

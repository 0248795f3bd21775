"""The study: every job and analysis, run over a folder of the app's tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the result as a DataFrame, with the parameters of the
experiment the study analyses (see ``calendar``).  The daily jobs are run as of
the readout date, so their "yesterday" is the experiment's last day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import utc_midnight
from feedlens.operators import (
    active_users, engagement, experiment, histogram, hypothesis, interference, kpi, level_shifts, monitoring, planning,
    quality, quantiles, recommendation, resampling, rollup, root_cause, targeting,
)
from feedlens.plans import corrections, daily_report, readouts
from feedlens.plans.calendar import (
    CONTROL, DELIVERED_UNTIL, EXPERIMENT_WEEK, LINEARIZATION_PAIRS, LOG_SPAN, PRE_PERIOD, READOUT_DATE, TEST,
)
from feedlens.session import job_dir
from feedlens.sources import deliveries, ingest, report_table
from feedlens.sources import sql as analyst_sql
from feedlens.sources.tables import (
    FEED_SCHEMA, read_alert_rules, read_deliveries, read_feed, read_messages, table_path,
)
from feedlens.streaming import jobs


def _yesterday() -> dt.date:
    return READOUT_DATE - dt.timedelta(days=1)


# ---------------------------------------------------------------- daily rollup

def daily_dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's views, likes and message totals by gender, OS and age band,
    stored in the report table."""
    where = job_dir(spark, "daily_dimension_report")
    table = "dimension_report_" + where.rsplit("/", 1)[-1][:12]
    return daily_report.run_daily_report(
        spark, read_feed(spark, data_dir), read_messages(spark, data_dir), table,
        run_date=READOUT_DATE, location=where)


def user_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and likes per day, user and (gender label, age band, OS) over the two weeks of logs."""
    return rollup.user_feed_daily(read_feed(spark, data_dir), *LOG_SPAN)


def user_message_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and day: messages sent and received, distinct receivers and senders."""
    return rollup.user_message_daily(read_messages(spark, data_dir), *LOG_SPAN)


def user_message_daily_with_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """As user_message_daily, also keeping users who only received that day."""
    return rollup.user_message_daily(read_messages(spark, data_dir), *LOG_SPAN,
                                     keep_receivers=True)


def user_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed and message measures of each user and day side by side, as the report slices them."""
    return rollup.activity_for_days(read_feed(spark, data_dir), read_messages(spark, data_dir),
                                    *LOG_SPAN)


def dimension_report_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension report of every day of the logs, each day from its own rows."""
    return rollup.report_for_days(read_feed(spark, data_dir), read_messages(spark, data_dir),
                                  *LOG_SPAN)


def dimension_report_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's report keeping feedless senders and null OS under 'unknown'."""
    day = _yesterday()
    return rollup.report_for_days(read_feed(spark, data_dir), read_messages(spark, data_dir),
                                  day, day, unknown_label="unknown")


def _slice(spark: SparkSession, data_dir: str, dimension: str) -> DataFrame:
    day = _yesterday()
    activity = rollup.activity_for_days(read_feed(spark, data_dir), read_messages(spark, data_dir),
                                        day, day)
    return rollup.dimension_slice(activity, dimension)


def slice_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's report rows of the gender dimension."""
    return _slice(spark, data_dir, "gender")


def slice_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's report rows of the OS dimension."""
    return _slice(spark, data_dir, "os")


def slice_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's report rows of the age-band dimension."""
    return _slice(spark, data_dir, "age")


# ---------------------------------------------------------------- KPI report

def sql_over_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly KPI trend written as analyst SQL over the feed."""
    return analyst_sql.run_sql(spark, analyst_sql.WEEKLY_KPIS_SQL, data_dir,
                               start=utc_midnight(EXPERIMENT_WEEK[0]),
                               end=utc_midnight(READOUT_DATE))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's DAU, views, likes and CTR (exact distinct users)."""
    return kpi.daily_kpis(read_feed(spark, data_dir), READOUT_DATE)


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU, views, likes and CTR of the seven days ending yesterday: the weekly chart's data."""
    return kpi.kpi_trend(read_feed(spark, data_dir), READOUT_DATE)


def kpi_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's KPI message: five lines with the date, DAU, views, likes and CTR."""
    return kpi.kpi_digest(kpi.daily_kpis(read_feed(spark, data_dir), READOUT_DATE))


def approx_daily_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's KPIs with DAU estimated by a HyperLogLog++ sketch."""
    return kpi.daily_kpis(read_feed(spark, data_dir), READOUT_DATE, approx=True)


def approx_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-day KPI trend with sketch-estimated DAU."""
    return kpi.kpi_trend(read_feed(spark, data_dir), READOUT_DATE, approx=True)


# ---------------------------------------------------------------- monitoring

def _monitor_points(spark: SparkSession, data_dir: str,
                    include_last_day: bool = False) -> DataFrame:
    first, last = monitoring.monitor_window(READOUT_DATE, include_last_day=include_last_day)
    return monitoring.metric_points(
        monitoring.feed_bucket_metrics(read_feed(spark, data_dir), first, last),
        monitoring.message_bucket_metrics(read_messages(spark, data_dir), first, last))


def feed_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, likes, views and CTR per 30-minute bucket and OS over the monitor's window."""
    first, last = monitoring.monitor_window(READOUT_DATE)
    return monitoring.feed_bucket_metrics(read_feed(spark, data_dir), first, last)


def message_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per 30-minute bucket and OS over the monitor's window."""
    first, last = monitoring.monitor_window(READOUT_DATE)
    return monitoring.message_bucket_metrics(read_messages(spark, data_dir), first, last)


def feed_bucket_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct people per bucket and OS (the monitor counts events)."""
    first, last = monitoring.monitor_window(READOUT_DATE)
    return monitoring.feed_bucket_users(read_feed(spark, data_dir), first, last)


def approx_bucket_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and sketch-estimated distinct people per bucket and OS."""
    first, last = monitoring.monitor_window(READOUT_DATE)
    return monitoring.feed_bucket_users(read_feed(spark, data_dir), first, last, approx=True)


def control_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monitored point with its alarm and warning limits: the alert charts' data."""
    return monitoring.control_bands(_monitor_points(spark, data_dir),
                                    read_alert_rules(spark, data_dir))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monitored point labelled 'outlier' or 'ok' against its rule's limits."""
    return (monitoring.monitor(read_feed(spark, data_dir), read_messages(spark, data_dir),
                               read_alert_rules(spark, data_dir), READOUT_DATE)
            .select("os", "metric", "bucket", "value", "status"))


def alert_rules_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits for the monitor fitted on the pre-period's 30-minute buckets."""
    first = utc_midnight(PRE_PERIOD[0])
    last = utc_midnight(PRE_PERIOD[1] + dt.timedelta(days=1)) - dt.timedelta(minutes=30)
    points = monitoring.metric_points(
        monitoring.feed_bucket_metrics(read_feed(spark, data_dir), first, last),
        monitoring.message_bucket_metrics(read_messages(spark, data_dir), first, last))
    return monitoring.fit_rules(points, read_alert_rules(spark, data_dir))


def monitor_with_fitted_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily monitor's per-rule summary against limits fitted on the pre-period."""
    return monitoring.run_monitor(read_feed(spark, data_dir), read_messages(spark, data_dir),
                                  alert_rules_fitted(spark, data_dir), READOUT_DATE)


def metric_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily monitor's summary, written as a table for delivery and read back."""
    summary = monitoring.run_monitor(read_feed(spark, data_dir), read_messages(spark, data_dir),
                                     read_alert_rules(spark, data_dir), READOUT_DATE)
    where = job_dir(spark, "metric_monitor")
    summary.write.mode("overwrite").parquet(where)
    return spark.read.parquet(where)


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor's message per rule: latest value, outlier count and outlier times."""
    summary = monitoring.run_monitor(read_feed(spark, data_dir), read_messages(spark, data_dir),
                                     read_alert_rules(spark, data_dir), READOUT_DATE)
    return monitoring.alert_messages(summary)


def metric_monitor_full_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor's per-rule summary over all 336 buckets of the week."""
    return monitoring.run_monitor(read_feed(spark, data_dir), read_messages(spark, data_dir),
                                  read_alert_rules(spark, data_dir), READOUT_DATE,
                                  include_last_day=True)


# ---------------------------------------------------------------- experiment analysis

def _week_users(spark: SparkSession, data_dir: str, groups=None,
                period=EXPERIMENT_WEEK) -> DataFrame:
    return experiment.user_experiment_metrics(read_feed(spark, data_dir), *period, groups=groups)


def user_experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, views and CTR per user and arm over the experiment week."""
    return _week_users(spark, data_dir)


def mean_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of per-user CTR in each arm."""
    return experiment.mean_user_ctr(_week_users(spark, data_dir))


def pooled_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total likes over total views in each arm."""
    return experiment.pooled_ctr(_week_users(spark, data_dir))


def experiment_arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per arm: users, users without views, views, likes, pooled and mean CTR."""
    return experiment.arm_summary(_week_users(spark, data_dir))


def ctr_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of per-user CTR, control arm against test arm."""
    users = _week_users(spark, data_dir, [CONTROL, TEST])
    return hypothesis.welch_ttest(users, "ctr", "exp_group", [(CONTROL, TEST)])


def ctr_mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney test of per-user CTR, control arm against test arm."""
    users = _week_users(spark, data_dir, [CONTROL, TEST])
    return hypothesis.mann_whitney_u(users, "ctr", "exp_group", [(CONTROL, TEST)])


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user CTR smoothed toward the arm's pooled CTR (alpha 5)."""
    users = _week_users(spark, data_dir, [CONTROL, TEST])
    return experiment.smoothed_ctr(users, alpha=5.0).select(
        "user_id", "exp_group", "likes", "views", "smoothed_ctr")


def smoothed_ctr_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney test of smoothed per-user CTR between the two arms."""
    users = experiment.smoothed_ctr(_week_users(spark, data_dir, [CONTROL, TEST]), alpha=5.0)
    return hypothesis.mann_whitney_u(users, "smoothed_ctr", "exp_group", [(CONTROL, TEST)])


def linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user likes minus k·views, k being arm 0's mean user CTR."""
    users = _week_users(spark, data_dir, [0, 1, 2, 3])
    return experiment.linearized_likes(users, control=0).select(
        "user_id", "exp_group", "likes", "views", "k", "lin_likes")


def linearized_likes_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch tests of linearized likes for arms 0 vs 3 and 1 vs 2."""
    users = experiment.linearized_likes(_week_users(spark, data_dir, [0, 1, 2, 3]), control=0)
    return hypothesis.welch_ttest(users, "lin_likes", "exp_group", LINEARIZATION_PAIRS)


def aa_pre_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """A/A check: mean user CTR and a Welch test of arms 0 and 1 before the experiment."""
    return readouts.aa_check(_week_users(spark, data_dir, [0, 1], period=PRE_PERIOD), 0, 1)


def ab_ctr_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment readout, written as a table and read back."""
    result = readouts.ab_readout(_week_users(spark, data_dir, [CONTROL, TEST]), CONTROL, TEST)
    where = job_dir(spark, "ab_ctr_analysis")
    result.write.mode("overwrite").parquet(where)
    return spark.read.parquet(where)


def linearization_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch tests on CTR and on linearized likes for both arm pairs, with k."""
    return readouts.linearization_study(_week_users(spark, data_dir, [0, 1, 2, 3]),
                                        LINEARIZATION_PAIRS, control=0)


def poisson_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled CTR of 2,000 Poisson-bootstrap replicates per arm."""
    return resampling.poisson_bootstrap(_week_users(spark, data_dir, [CONTROL, TEST]),
                                        [CONTROL, TEST], replicates=2000)


def bootstrap_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test minus control pooled CTR, replicate by replicate."""
    return resampling.bootstrap_difference(poisson_bootstrap(spark, data_dir), CONTROL, TEST)


def bootstrap_difference_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """95 % percentile interval, mean and share below zero of that difference."""
    return resampling.difference_interval(bootstrap_difference(spark, data_dir))


def metric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user CTR of both arms on 50 shared equal-width bins."""
    return histogram.metric_histogram(_week_users(spark, data_dir, [CONTROL, TEST]), "ctr",
                                      [CONTROL, TEST], bins=50)


def smoothed_ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed per-user CTR of both arms on 50 shared equal-width bins."""
    users = experiment.smoothed_ctr(_week_users(spark, data_dir, [CONTROL, TEST]), alpha=5.0)
    return histogram.metric_histogram(users, "smoothed_ctr", [CONTROL, TEST], bins=50)


def all_arm_pairs_ctr_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch and Mann-Whitney tests of per-user CTR for every pair of arms."""
    return readouts.all_pairs_tests(_week_users(spark, data_dir), "ctr")


def ctr_test_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tests of per-user CTR within each gender, OS and age segment."""
    return readouts.segment_tests(read_feed(spark, data_dir), *EXPERIMENT_WEEK, CONTROL, TEST)


def ctr_bootstrap_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled CTR of both arms and the bootstrap interval of their difference per segment."""
    return readouts.segment_bootstrap(read_feed(spark, data_dir), *EXPERIMENT_WEEK, CONTROL, TEST)


def arm_ctr_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-component Gaussian mixtures of per-user CTR: the test arm, and the control arm
    as the reference (two components alone do not prove two reactions)."""
    users = _week_users(spark, data_dir, [CONTROL, TEST])
    return readouts.arm_mixtures(users, [TEST, CONTROL], components=2)


def cuped_ctr_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests on CTR for both arm pairs after removing what the pre-period explains."""
    return readouts.cuped_tests(read_feed(spark, data_dir), PRE_PERIOD, EXPERIMENT_WEEK, LINEARIZATION_PAIRS)


def experiment_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and traits of the arms compared, and users who switched arms."""
    return readouts.health_check(read_feed(spark, data_dir), *EXPERIMENT_WEEK)


def bootstrap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the bootstrap per arm and of the difference, on 50 bins."""
    return readouts.bootstrap_histogram(_week_users(spark, data_dir, [CONTROL, TEST]), CONTROL, TEST)


def views_deciles_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of views per user in each arm beside the control arm's."""
    return quantiles.deciles_beside_control(_week_users(spark, data_dir))


def daily_experiment_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both arm pairs tested after every day of the experiment, under one limit for false alarms."""
    return readouts.daily_watch(read_feed(spark, data_dir), *EXPERIMENT_WEEK, LINEARIZATION_PAIRS)


def arm_interference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both arm pairs tested by the share of a user's contacts who are in the other arm."""
    return interference.arm_interference(read_feed(spark, data_dir), read_messages(spark, data_dir), *EXPERIMENT_WEEK,
                                         LINEARIZATION_PAIRS)


def user_reaction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per arm who like more, and less, than in their own pre-period."""
    return engagement.reaction_split(read_feed(spark, data_dir), PRE_PERIOD, EXPERIMENT_WEEK)


# ---------------------------------------------------------------- use of the app

def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each source who return on the days after their first."""
    return engagement.retention_cohorts(read_feed(spark, data_dir), read_messages(spark, data_dir), *LOG_SPAN)


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions over feed and messenger."""
    return engagement.session_report(read_feed(spark, data_dir), read_messages(spark, data_dir), *LOG_SPAN)


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per day by the order of views, likes and messages in them."""
    return engagement.session_paths(read_feed(spark, data_dir), read_messages(spark, data_dir), *LOG_SPAN)


def time_to_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every like with the user's latest view of that post before it."""
    return engagement.time_to_like(read_feed(spark, data_dir), *LOG_SPAN)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users from stored summaries of each day."""
    where = job_dir(spark, "user_summaries")
    active_users.store_user_summaries(read_feed(spark, data_dir), where, *LOG_SPAN)
    return active_users.rolling_active_users(spark, where, *LOG_SPAN)


def post_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen posts for every user who likes posts, learned from all days but the last."""
    return recommendation.recommended_posts(read_feed(spark, data_dir), LOG_SPAN[0], LOG_SPAN[1] - dt.timedelta(days=1))


def views_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per user in the experiment week beside the pre-period's."""
    return engagement.views_shift(read_feed(spark, data_dir), PRE_PERIOD, EXPERIMENT_WEEK)


def seasonal_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hours of the last week against the same time on the days before."""
    return monitoring.seasonal_monitor(read_feed(spark, data_dir), read_messages(spark, data_dir), READOUT_DATE)


def alert_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traits, places and arms of the users behind every alert of the seasonal monitor."""
    return root_cause.alert_root_cause(read_feed(spark, data_dir), read_messages(spark, data_dir), READOUT_DATE)


def rollout_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who should get arm 2's feed; learned from users with even ids, so that the others can judge it."""
    return targeting.expected_gains(read_feed(spark, data_dir), PRE_PERIOD, EXPERIMENT_WEEK, CONTROL, TEST,
                                    F.pmod("user_id", F.lit(2)) == 0)


def metric_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of half-hours in which a metric stayed at one level."""
    return level_shifts.level_shifts(read_feed(spark, data_dir), read_messages(spark, data_dir), *LOG_SPAN)


# ---------------------------------------------------------------- experiment planning

# Accounts with more views a week than any reader has are left out of the second plan.
MOST_WEEKLY_VIEWS = 1_000


def views_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per weekly views value in the pre-period, with their share."""
    return planning.views_distribution(read_feed(spark, data_dir), *PRE_PERIOD)


def views_distribution_two_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per views value over both weeks, with their share."""
    return planning.views_distribution(read_feed(spark, data_dir), *LOG_SPAN)


def ctr_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-days per daily CTR value in the pre-period, with their share."""
    return planning.ctr_distribution(read_feed(spark, data_dir), *PRE_PERIOD)


def arm_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of the two weeks and half of them."""
    return planning.audience(read_feed(spark, data_dir), *LOG_SPAN)


def approx_audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct users of the two weeks and half of them."""
    return planning.audience(read_feed(spark, data_dir), *LOG_SPAN, approx=True)


def _power_plan(spark: SparkSession, data_dir: str, gains: list[tuple[int, int]]) -> DataFrame:
    feed = read_feed(spark, data_dir)
    half = planning.audience(feed, *LOG_SPAN).select(F.floor("per_arm")).scalar()
    return planning.power_plan(planning.traffic_moments(feed, *PRE_PERIOD, most_views=MOST_WEEKLY_VIEWS), gains, half)


def sample_size_for_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest arm that detects one or two extra views per eligible user with 80 % power."""
    return _power_plan(spark, data_dir, [(1, 2)])


def power_by_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power with half of the audience in each arm, and the arm size needed, for uplifts of 1-2 up to 20-40 extra views."""
    return _power_plan(spark, data_dir, [(1, 2), (2, 4), (5, 10), (10, 20), (20, 40)])


# ---------------------------------------------------------------- traffic and data quality

def daily_arm_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, views, likes and pooled CTR per day and arm."""
    return quality.daily_arm_ctr(read_feed(spark, data_dir), *LOG_SPAN)


def eligible_users_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per arm and week with at least 30 views, and their share."""
    return quality.eligible_users(read_feed(spark, data_dir),
                                  {"pre": PRE_PERIOD, "experiment": EXPERIMENT_WEEK}, min_views=30)


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats per log and day."""
    return (quality.duplicate_rows_by_day(read_feed(spark, data_dir), "feed_actions")
            .unionByName(quality.duplicate_rows_by_day(read_messages(spark, data_dir),
                                                       "message_actions")))


def top_users_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users with the most feed rows of the two weeks and their share."""
    return quality.top_users(read_feed(spark, data_dir), *LOG_SPAN, k=20)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's summed views and likes per day and dimension against the feed totals."""
    feed = read_feed(spark, data_dir)
    report = rollup.report_for_days(feed, read_messages(spark, data_dir), *LOG_SPAN)
    return quality.report_reconciliation(report, kpi.kpis_by_day(feed, *LOG_SPAN))


def message_counterparts_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed per-sender distinct receivers against true distinct counterparts per day."""
    return quality.counterparts_check(read_messages(spark, data_dir), *LOG_SPAN)


# ---------------------------------------------------------------- validated loads

def _accepted_span() -> tuple[dt.datetime, dt.datetime]:
    return utc_midnight(LOG_SPAN[0]), utc_midnight(LOG_SPAN[1] + dt.timedelta(days=1))


def feed_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated load of the feed: the stored valid rows with their day."""
    where = job_dir(spark, "feed_ingest")
    return ingest.load_feed(spark, table_path(data_dir, "feed_actions"), where, *_accepted_span())


def message_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated load of the messages: the stored valid rows with their day."""
    where = job_dir(spark, "message_ingest")
    return ingest.load_messages(spark, table_path(data_dir, "message_actions"), where,
                                *_accepted_span())


def ingest_rejects_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each log loses to validation, by reason."""
    start, end = _accepted_span()
    feed = ingest.validate(read_feed(spark, data_dir), ingest.feed_reject_reason(start, end))
    msgs = ingest.validate(read_messages(spark, data_dir), ingest.message_reject_reason(start, end))
    return (ingest.reject_summary(feed, "feed_actions")
            .unionByName(ingest.reject_summary(msgs, "message_actions")))


def deliveries_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events that the collector delivered for two further days, each stored once."""
    where = job_dir(spark, "deliveries")
    deliveries.load_deliveries(spark, read_deliveries(spark, data_dir), where, utc_midnight(LOG_SPAN[0]),
                               utc_midnight(DELIVERED_UNTIL + dt.timedelta(days=1)))
    return deliveries.read_events(spark, where)


def late_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports of the two delivered days as they first ran, and after all deliveries."""
    delivered = read_deliveries(spark, data_dir)
    days = [DELIVERED_UNTIL - dt.timedelta(days=1), DELIVERED_UNTIL]
    valid = (utc_midnight(LOG_SPAN[0]), utc_midnight(DELIVERED_UNTIL + dt.timedelta(days=1)))
    where = job_dir(spark, "corrections")
    current, reported = (f"{kind}_report_{where.rsplit('/', 1)[-1][:12]}" for kind in ("current", "reported"))
    for table in (current, reported):
        report_table.create_report_table(spark, table, f"{where}/{table}")
    for day in days:
        corrections.store_first_report(spark, delivered, day, current, reported, valid)
    corrections.correct_reports(spark, delivered, days, current, valid)
    return corrections.corrections(report_table.read_report(spark, reported), report_table.read_report(spark, current))


# ---------------------------------------------------------------- continuous jobs
# Each runs its streaming query until the source is drained (available-now
# trigger), then returns the table the query maintains.

def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The continuous validated feed load, run until the source is drained."""
    where = job_dir(spark, "stream_feed_ingest")
    jobs.run_to_end(jobs.ingest_feed(spark, table_path(data_dir, "feed_actions"),
                                     f"{where}/table", f"{where}/checkpoint", *_accepted_span()))
    return ingest.read_validated(spark, f"{where}/table", FEED_SCHEMA)


def stream_feed_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed bucket metrics kept current from the arriving feed."""
    where = job_dir(spark, "stream_feed_buckets")
    jobs.run_to_end(jobs.feed_buckets(spark, table_path(data_dir, "feed_actions"),
                                      f"{where}/buckets", f"{where}/checkpoint", *_accepted_span()))
    return jobs.read_feed_buckets(spark, f"{where}/buckets")


def stream_message_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message bucket counts kept current from the arriving messages."""
    where = job_dir(spark, "stream_message_buckets")
    jobs.run_to_end(jobs.message_buckets(spark, table_path(data_dir, "message_actions"),
                                         f"{where}/buckets", f"{where}/checkpoint", *_accepted_span()))
    return jobs.read_message_buckets(spark, f"{where}/buckets")


def stream_metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bucket's rule checks, stored as rows arrive and revised when late ones do."""
    where, rules = job_dir(spark, "stream_alerts"), read_alert_rules(spark, data_dir)
    jobs.run_to_end([
        jobs.feed_buckets(spark, table_path(data_dir, "feed_actions"), f"{where}/feed", f"{where}/feed_checkpoint",
                          *_accepted_span(), rules=rules, alerts=f"{where}/alerts"),
        jobs.message_buckets(spark, table_path(data_dir, "message_actions"), f"{where}/messages",
                             f"{where}/message_checkpoint", *_accepted_span(), rules=rules, alerts=f"{where}/alerts")])
    return jobs.read_stored_alerts(spark, f"{where}/alerts")


def _stream_activity(spark: SparkSession, data_dir: str) -> str:
    where = job_dir(spark, "stream_activity")
    jobs.run_to_end(jobs.daily_activity(spark, table_path(data_dir, "feed_actions"), f"{where}/activity",
                                        f"{where}/checkpoint", *_accepted_span(), table=f"{where}/table"))
    return where


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs with exact DAU kept current from the arriving feed."""
    return jobs.read_kpis(spark, f"{_stream_activity(spark, data_dir)}/activity")


def stream_user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user daily views and likes, stored as the feed arrives."""
    return jobs.read_stored_activity(spark, f"{_stream_activity(spark, data_dir)}/table")


def stream_dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily dimension report, stored per day as both logs arrive."""
    where = job_dir(spark, "stream_dimension_report")
    jobs.run_to_end(jobs.report_counts(spark, table_path(data_dir, "feed_actions"),
                                       table_path(data_dir, "message_actions"), f"{where}/counts",
                                       f"{where}/checkpoint", *_accepted_span(), report=f"{where}/report"))
    return jobs.read_stored_report(spark, f"{where}/report")

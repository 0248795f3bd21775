"""Continuous jobs: the final state equals the batch result, and stops lose nothing.

The feed is split into several files written in arrival order; a job is run
over the first files, stopped, and resumed after the rest arrive.
"""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlens.functions.columns import utc_midnight
from feedlens.operators import kpi, monitoring, rollup
from feedlens.plans.calendar import LOG_SPAN
from feedlens.sources import ingest
from feedlens.sources.tables import FEED_SCHEMA, read_feed, read_messages
from feedlens.streaming import jobs
from feedlens.streaming.sources import merge_batches
from tests.compare import assert_same_rows

START = utc_midnight(LOG_SPAN[0])
END = utc_midnight(LOG_SPAN[1] + dt.timedelta(days=1))
PARTS = 4


@pytest.fixture(scope="module")
def arrivals(spark, sf_dir, tmp_path_factory):
    """Feed and message logs cut into PARTS files each, in file (arrival) order."""
    root = tmp_path_factory.mktemp("arrivals")
    out = {}
    for name, reader in (("feed", read_feed), ("messages", read_messages)):
        df = reader(spark, sf_dir).withColumn("_n", F.monotonically_increasing_id())
        df = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("_n")))
        paths = []
        for part in range(1, PARTS + 1):
            path = str(root / name / f"part-{part:02d}.parquet")
            df.where(F.col("_part") == part).drop("_n", "_part").coalesce(1).write.parquet(path)
            paths.append(path)
        out[name] = paths
    return root, out


def stage(folder: Path, paths, upto):
    """A landing folder holding the first ``upto`` arrived files."""
    landing = folder / "landing"
    landing.mkdir(parents=True, exist_ok=True)
    for i, src in enumerate(paths[:upto]):
        for f in Path(src).glob("*.parquet"):
            target = landing / f"{i:02d}-{f.name}"
            if not target.exists():
                shutil.copy(f, target)
    return str(landing)


def test_ingest_resumes_without_loss_or_repeats(spark, sf_dir, arrivals, tmp_path):
    _, files = arrivals
    ck, table = str(tmp_path / "ck"), str(tmp_path / "table")
    for upto in (2, PARTS):
        src = stage(tmp_path, files["feed"], upto)
        jobs.run_to_end(jobs.ingest_feed(spark, src, table, ck, START, END, files_per_trigger=1))
    got = ingest.read_validated(spark, table, FEED_SCHEMA)
    checked = ingest.validate(read_feed(spark, sf_dir), ingest.feed_reject_reason(START, END))
    want = ingest.valid_rows(checked)
    assert_same_rows(got.columns, got.collect(), want.columns, want.collect())
    bad = ingest.read_quarantine(spark, table, FEED_SCHEMA)
    want_bad = ingest.rejected_rows(checked)
    assert_same_rows(bad.columns, bad.collect(), want_bad.columns, want_bad.collect())


def test_a_batch_of_many_files_is_dealt_by_day(spark, arrivals, tmp_path):
    _, files = arrivals
    src, table = stage(tmp_path, files["feed"], PARTS), tmp_path / "table"
    jobs.run_to_end(jobs.ingest_feed(spark, src, str(table), str(tmp_path / "ck"), START, END))
    written = [len(list(day.glob("*.parquet"))) for day in table.glob("status=valid/day=*")]
    assert written == [1] * 14  # not one for each task that read


def interrupted(table: str) -> None:
    """What a stop during the write of the last batch leaves: its folder is gone."""
    last = max(Path(table).glob("batch=*"), key=lambda p: int(p.name.partition("=")[2]))
    shutil.rmtree(last)


def forget_last_commit(checkpoint: str) -> None:
    """Make the next run replay the last batch, as after a stop before its commit."""
    commits = [p for p in (Path(checkpoint) / "commits").iterdir() if p.name.isdigit()]
    last = max(commits, key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)


def run_with_a_stop(start, table: str, checkpoint: str, stage_files) -> None:
    """Run over some files, lose the last batch's folder and commit, and go on with all files."""
    stage_files(2)
    jobs.run_to_end(start())
    interrupted(table)
    forget_last_commit(checkpoint)
    stage_files(PARTS)
    jobs.run_to_end(start())


def test_feed_buckets_and_alerts_survive_a_stop(spark, sf_dir, arrivals, tmp_path):
    _, files = arrivals
    rules = spark.read.parquet(f"{sf_dir}/alert_rules.parquet")
    targets = {}
    for name, job in (("feed", jobs.feed_buckets), ("messages", jobs.message_buckets)):
        target, ck, folder = (str(tmp_path / name / x) for x in ("table", "ck", "in"))
        source = stage(Path(folder), files[name], 1)
        run_with_a_stop(lambda: job(spark, source, target, ck, START, END, files_per_trigger=1, rules=rules,
                                    alerts=str(tmp_path / "alerts")), target, ck,
                        lambda n: stage(Path(folder), files[name], n))
        targets[name] = target
    last = END - dt.timedelta(minutes=30)
    feed = monitoring.feed_bucket_metrics(read_feed(spark, sf_dir), START, last)
    messages = monitoring.message_bucket_metrics(read_messages(spark, sf_dir), START, last)
    got = jobs.read_feed_buckets(spark, targets["feed"])
    assert_same_rows(got.columns, got.collect(), feed.columns, feed.collect())
    got = jobs.read_message_buckets(spark, targets["messages"])
    assert_same_rows(got.columns, got.collect(), messages.columns, messages.collect())
    want = monitoring.flag_outliers(monitoring.control_bands(monitoring.metric_points(feed, messages), rules)).select(
        *jobs.ALERT_COLUMNS)
    for got in (jobs.read_alerts(spark, targets["feed"], targets["messages"], rules),
                jobs.read_stored_alerts(spark, str(tmp_path / "alerts"))):
        assert_same_rows(got.columns, got.collect(), want.columns, want.collect())


def test_activity_and_kpis_survive_a_stop_and_a_merge(spark, sf_dir, arrivals, tmp_path):
    _, files = arrivals
    target, ck = str(tmp_path / "activity"), str(tmp_path / "ck")
    source = stage(tmp_path, files["feed"], 1)
    run_with_a_stop(lambda: jobs.daily_activity(spark, source, target, ck, START, END, files_per_trigger=1,
                                                table=str(tmp_path / "table")), target, ck, lambda n: stage(tmp_path, files["feed"], n))
    want = kpi.kpis_by_day(read_feed(spark, sf_dir), *LOG_SPAN)
    merged = str(tmp_path / "merged")
    merge_batches(jobs.read_activity(spark, target), merged)
    for table in (target, merged):
        got = jobs.read_kpis(spark, table)
        assert_same_rows(got.columns, got.collect(), want.columns, want.collect())
    assert jobs.read_activity(spark, target).count() == jobs.read_activity(spark, merged).count()
    counted, stored = jobs.read_activity(spark, target), jobs.read_stored_activity(spark, str(tmp_path / "table"))
    assert_same_rows(counted.columns, counted.collect(), counted.columns, stored.select(*counted.columns).collect())


def test_dimension_report_survives_a_stop(spark, sf_dir, arrivals, tmp_path):
    _, files = arrivals
    target, ck = str(tmp_path / "counts"), str(tmp_path / "ck")

    def stage_both(n: int) -> tuple[str, str]:
        return stage(tmp_path / "f", files["feed"], n), stage(tmp_path / "m", files["messages"], n)

    feed, messages = stage_both(1)
    run_with_a_stop(lambda: jobs.report_counts(spark, feed, messages, target, ck, START, END, files_per_trigger=1,
                                               report=str(tmp_path / "report")), target, ck, stage_both)
    want = rollup.report_for_days(read_feed(spark, sf_dir), read_messages(spark, sf_dir), *LOG_SPAN)
    for got in (jobs.read_report(spark, target), jobs.read_stored_report(spark, str(tmp_path / "report"))):
        assert_same_rows(got.columns, got.collect(), want.columns, want.collect())

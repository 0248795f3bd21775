"""The command line runs the scheduled jobs into the given folders."""

from __future__ import annotations

import pyarrow.parquet as pq

from feedlens.__main__ import main
from feedlens.streaming.jobs import read_kpis


def test_kpi_report_and_monitor(spark, sf_dir, tmp_path):
    main(["kpi-report", "--data-dir", sf_dir, "--output", str(tmp_path / "kpi"),
          "--run-date", "2024-10-04"])
    digest = pq.read_table(str(tmp_path / "kpi" / "digest" / "run_date=2024-10-04")).to_pylist()
    assert len(digest) == 1 and digest[0]["text"].startswith("Report for 2024-10-03:\nDAU - ")
    trend = pq.read_table(str(tmp_path / "kpi" / "trend" / "run_date=2024-10-04"))
    assert trend.num_rows == 7
    main(["monitor", "--data-dir", sf_dir, "--output", str(tmp_path / "alerts"),
          "--run-date", "2024-10-04"])
    assert pq.read_table(str(tmp_path / "alerts" / "run_date=2024-10-04")).num_rows == 10


def test_daily_report_is_idempotent(spark, sf_dir, tmp_path):
    args = ["daily-report", "--data-dir", sf_dir, "--table", "cli_report",
            "--location", str(tmp_path / "report"), "--run-date", "2024-10-04"]
    main(args)
    first = sorted(tuple(r) for r in spark.table("cli_report").collect())
    main(args)
    assert sorted(tuple(r) for r in spark.table("cli_report").collect()) == first
    assert {r[-1].isoformat() for r in first} == {"2024-10-03"}


def test_ab_readout_and_stream_kpis(spark, sf_dir, tmp_path):
    main(["ab-readout", "--data-dir", sf_dir, "--first-day", "2024-09-27", "--last-day",
          "2024-10-03", "--control", "1", "--test", "2", "--output", str(tmp_path / "readout")])
    tests = {r["test"] for r in pq.read_table(str(tmp_path / "readout")).to_pylist()}
    assert tests == {"welch_ctr", "mann_whitney_ctr", "mann_whitney_smoothed_ctr",
                     "bootstrap_pooled_ctr"}
    main(["stream", "kpis", "--feed", f"{sf_dir}/feed_actions.parquet",
          "--output", str(tmp_path / "s"), "--checkpoint", str(tmp_path / "ck"),
          "--first-day", "2024-09-20", "--last-day", "2024-10-03", "--available-now"])
    assert read_kpis(spark, str(tmp_path / "s")).count() == 14


def test_load_messages(spark, sf_dir, tmp_path):
    from feedlens.sources import ingest
    from feedlens.sources.tables import MESSAGE_SCHEMA

    main(["load-messages", "--source", f"{sf_dir}/message_actions.parquet",
          "--target", str(tmp_path / "m"), "--first-day", "2024-09-20", "--last-day", "2024-10-03"])
    valid = ingest.read_validated(spark, str(tmp_path / "m"), MESSAGE_SCHEMA)
    bad = ingest.read_quarantine(spark, str(tmp_path / "m"), MESSAGE_SCHEMA)
    total = spark.read.parquet(f"{sf_dir}/message_actions.parquet").count()
    assert valid.count() + bad.count() == total and bad.count() > 0


def test_loads_of_different_days_add_up(spark, sf_dir, tmp_path):
    from feedlens.sources import ingest
    from feedlens.sources.tables import MESSAGE_SCHEMA

    counts = []
    for day in ("2024-09-20", "2024-09-21", "2024-09-21"):
        main(["load-messages", "--source", f"{sf_dir}/message_actions.parquet", "--target", str(tmp_path / "m"),
              "--first-day", day, "--last-day", day])
        rows = ingest.read_validated(spark, str(tmp_path / "m"), MESSAGE_SCHEMA).groupBy("day").count().collect()
        counts.append({r.day.isoformat(): r["count"] for r in rows})
    assert list(counts[0]) == ["2024-09-20"] and sorted(counts[1]) == ["2024-09-20", "2024-09-21"]
    assert counts[1] == counts[2] and counts[1]["2024-09-20"] == counts[0]["2024-09-20"]


def test_load_deliveries(spark, sf_dir, tmp_path):
    from feedlens.sources.deliveries import read_events, read_rejected_events

    main(["load-deliveries", "--source", f"{sf_dir}/deliveries.parquet", "--target", str(tmp_path / "events"),
          "--first-day", "2024-09-20", "--last-day", "2024-10-05"])
    events = spark.read.parquet(f"{sf_dir}/deliveries.parquet").select("event_id").distinct().count()
    where = str(tmp_path / "events")
    assert read_events(spark, where).count() + read_rejected_events(spark, where).count() == events

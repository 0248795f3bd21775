"""Command line for the scheduled jobs: ``python -m feedlens <job> [options]``.

Each job reads the logs from ``--data-dir`` (a folder of Parquet tables) or
``--database`` (a catalog database) and writes its output table; the run date defaults to today, so an orchestrator
calls it once a day and may pass ``--run-date`` to rerun a past day.

    python -m feedlens daily-report --data-dir /data/app --table analytics.dimension_report \\
        --location /warehouse/dimension_report
    python -m feedlens backfill --data-dir /data/app --table analytics.dimension_report \\
        --first-day 2024-09-20 --last-day 2024-10-03 --progress /warehouse/backfill_progress
    python -m feedlens kpi-report --data-dir /data/app --output /reports/kpi
    python -m feedlens monitor --data-dir /data/app --output /reports/alerts
    python -m feedlens nightly --database app
    python -m feedlens load-deliveries --source /landing/deliveries --target /warehouse/events \\
        --first-day 2024-09-20 --last-day 2024-10-05
    python -m feedlens load-feed --source /landing/feed --target /warehouse/feed \\
        --first-day 2024-09-20 --last-day 2024-10-03
    python -m feedlens ab-readout --data-dir /data/app --first-day 2024-09-27 \\
        --last-day 2024-10-03 --control 1 --test 2 --output /reports/readout
    python -m feedlens stream report --feed /landing/feed --messages /landing/messages \\
        --output /warehouse/stream_report --checkpoint /checkpoints/stream_report \\
        --first-day 2024-09-20 --last-day 2024-10-03
"""

from __future__ import annotations

import argparse
import datetime as dt

from feedlens.functions.columns import as_date, today, utc_midnight
from feedlens.operators import kpi, monitoring
from feedlens.operators import experiment
from feedlens.plans import daily_report, nightly, readouts
from feedlens.streaming import jobs as streams
from feedlens.session import build_session
from feedlens.sources import deliveries, ingest
from feedlens.sources.tables import DELIVERY_SCHEMA, Database, read_alert_rules, read_feed, read_messages


def _run_date(value: str | None) -> dt.date:
    return as_date(value) if value else today()


def _add_inputs(parser: argparse.ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--data-dir", help="folder of Parquet tables")
    where.add_argument("--database", help="catalog database")


def _inputs(args: argparse.Namespace) -> str | Database:
    return Database(args.database) if args.database else args.data_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__.split("\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    rep = jobs.add_parser("daily-report", help="replace yesterday's rows of the dimension report")
    _add_inputs(rep)
    rep.add_argument("--table", required=True)
    rep.add_argument("--location")
    rep.add_argument("--run-date")

    back = jobs.add_parser("backfill", help="rebuild the report for a range of days, resumable")
    _add_inputs(back)
    back.add_argument("--table", required=True)
    back.add_argument("--location")
    back.add_argument("--first-day", required=True)
    back.add_argument("--last-day", required=True)
    back.add_argument("--progress", required=True)

    dedup = jobs.add_parser("dedup-report", help="collapse exact repeated rows of the report table")
    dedup.add_argument("--table", required=True)

    kp = jobs.add_parser("kpi-report", help="yesterday's digest and the weekly trend")
    _add_inputs(kp)
    kp.add_argument("--output", required=True)
    kp.add_argument("--run-date")

    mon = jobs.add_parser("monitor", help="30-minute control-limit checks of the last week")
    _add_inputs(mon)
    mon.add_argument("--output", required=True)
    mon.add_argument("--run-date")
    mon.add_argument("--full-week", action="store_true")

    night = jobs.add_parser("nightly", help="report, KPI trend and monitor from and into a catalog database")
    night.add_argument("--database", required=True)
    night.add_argument("--run-date")

    for log in ("feed", "messages", "deliveries"):
        load = jobs.add_parser(f"load-{log}", help=f"validated load of the {log}")
        load.add_argument("--source", required=True)
        load.add_argument("--target", required=True)
        load.add_argument("--first-day", required=True)
        load.add_argument("--last-day", required=True)

    ab = jobs.add_parser("ab-readout", help="Welch, Mann-Whitney and bootstrap readout of two arms")
    _add_inputs(ab)
    ab.add_argument("--first-day", required=True)
    ab.add_argument("--last-day", required=True)
    ab.add_argument("--control", type=int, required=True)
    ab.add_argument("--test", type=int, required=True)
    ab.add_argument("--output", required=True)

    st = jobs.add_parser("stream", help="run a continuous job")
    st.add_argument("kind", choices=["load", "buckets", "kpis", "report"])
    st.add_argument("--feed", required=True, help="folder where feed files arrive")
    st.add_argument("--messages", help="folder where message files arrive")
    st.add_argument("--output", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--first-day", required=True)
    st.add_argument("--last-day", required=True)
    st.add_argument("--interval", default="1 minute")
    st.add_argument("--available-now", action="store_true", help="drain what has arrived, then stop")

    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "daily-report":
        daily_report.run_daily_report(spark, read_feed(spark, _inputs(args)),
                                      read_messages(spark, _inputs(args)), args.table,
                                      run_date=_run_date(args.run_date), location=args.location)
    elif args.job == "backfill":
        daily_report.backfill_report(spark, read_feed(spark, _inputs(args)),
                                     read_messages(spark, _inputs(args)), args.table,
                                     args.first_day, args.last_day, args.progress,
                                     location=args.location)
    elif args.job == "dedup-report":
        daily_report.deduplicate_report(spark, args.table)
    elif args.job == "kpi-report":
        feed = read_feed(spark, _inputs(args))
        run = _run_date(args.run_date)
        kpi.kpi_digest(kpi.daily_kpis(feed, run)).write.mode("overwrite").parquet(
            f"{args.output}/digest/run_date={run}")
        kpi.kpi_trend(feed, run).write.mode("overwrite").parquet(f"{args.output}/trend/run_date={run}")
    elif args.job == "monitor":
        run = _run_date(args.run_date)
        summary = monitoring.run_monitor(read_feed(spark, _inputs(args)),
                                         read_messages(spark, _inputs(args)),
                                         read_alert_rules(spark, _inputs(args)), run,
                                         include_last_day=args.full_week)
        summary.write.mode("overwrite").parquet(f"{args.output}/run_date={run}")
    elif args.job == "ab-readout":
        users = experiment.user_experiment_metrics(read_feed(spark, _inputs(args)), args.first_day,
                                                   args.last_day, [args.control, args.test])
        readouts.ab_readout(users, args.control, args.test).write.mode("overwrite").parquet(
            args.output)
    elif args.job == "stream":
        _stream(spark, args)
    elif args.job == "nightly":
        nightly.run_nightly(spark, args.database, _run_date(args.run_date))
    elif args.job == "load-deliveries":
        rows = spark.read.schema(DELIVERY_SCHEMA).parquet(args.source)
        deliveries.load_deliveries(spark, rows, args.target, utc_midnight(args.first_day),
                                   utc_midnight(as_date(args.last_day) + dt.timedelta(days=1)))
    elif args.job in ("load-feed", "load-messages"):
        end = utc_midnight(as_date(args.last_day) + dt.timedelta(days=1))
        load = ingest.load_feed if args.job == "load-feed" else ingest.load_messages
        load(spark, args.source, args.target, utc_midnight(args.first_day), end)


def _stream(spark, args) -> None:
    start = utc_midnight(args.first_day)
    end = utc_midnight(as_date(args.last_day) + dt.timedelta(days=1))
    timing = {"available_now": args.available_now, "interval": args.interval}
    out, ck = args.output, args.checkpoint
    if args.kind == "load":
        query = streams.ingest_feed(spark, args.feed, out, ck, start, end, **timing)
    elif args.kind == "buckets":
        query = [streams.feed_buckets(spark, args.feed, f"{out}/feed", f"{ck}/feed", start, end,
                                      **timing)]
        if args.messages:
            query.append(streams.message_buckets(spark, args.messages, f"{out}/messages",
                                                 f"{ck}/messages", start, end, **timing))
    elif args.kind == "kpis":
        query = streams.daily_activity(spark, args.feed, out, ck, start, end, **timing)
    else:
        query = streams.report_counts(spark, args.feed, args.messages, out, ck, start, end, **timing)
    streams.run_to_end(query)


if __name__ == "__main__":
    main()

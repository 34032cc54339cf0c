"""Command-line entry points, for ``spark-submit`` or ``python -m tremor``.

    python -m tremor refresh --raw-table R --loads-in L --report-out C --marts-out M
    python -m tremor refresh --raw-in R --loads-in L --raw-out R2 --report-out C --marts-out M
    python -m tremor ingest  --polls P --table T --report R --checkpoint K [--endpoint 1]
    python -m tremor poll    --endpoints E --landing P --checkpoint K

``refresh`` runs the hourly batch job once and exits non-zero when a data check
fails. With ``--raw-table`` every run merges into the same raw table; with
``--raw-out`` a run writes a new one. ``ingest`` and ``poll`` are streaming jobs that run until stopped;
``ingest --available-now`` processes what has landed and stops.
"""

from __future__ import annotations

import argparse
import sys

from tremor.session import build_session


def _refresh(args) -> int:
    from tremor import schemas
    from tremor.plans.refresh import ChecksFailed, RefreshLocations, refresh_in_place, run_refresh
    from tremor.sources.monthly import MonthlyTable, origin_month
    spark = build_session("tremor-refresh")
    try:
        if args.raw_table:
            raw = MonthlyTable(spark, args.raw_table)
            if args.raw_in and not raw.exists():
                first = spark.read.schema(schemas.QUAKE_RAW).parquet(args.raw_in)
                raw.replace_months(first.withColumn("origin_month", origin_month(first["properties"])))
            loads = spark.read.schema(schemas.LOAD_FEATURES).parquet(args.loads_in)
            refresh_in_place(spark, raw, loads, args.report_out, args.marts_out)
        else:
            run_refresh(spark, RefreshLocations(args.raw_in, args.loads_in, args.raw_out, args.report_out,
                                                args.marts_out, args.load_report_out))
    except ChecksFailed as err:
        print(err, file=sys.stderr)
        return 2
    return 0


def _ingest(args) -> int:
    from tremor.streaming import jobs
    spark = build_session("tremor-ingest")
    snaps = jobs.read_snapshots(spark, args.polls, max_files_per_trigger=args.max_files_per_trigger)
    query = jobs.start_ingest(spark, snaps, args.table, args.report, args.checkpoint,
                              endpoint_id=args.endpoint, available_now=args.available_now,
                              processing_time=args.trigger)
    query.awaitTermination()
    return 0


def _poll(args) -> int:
    from tremor.sources import tables
    from tremor.streaming import jobs
    spark = build_session("tremor-poll")
    endpoints = spark.read.schema(tables.TABLE_SCHEMAS["feed_endpoints"]).parquet(args.endpoints)
    if args.hourly_only:
        endpoints = endpoints.where("window_minutes = 60")
    query = jobs.start_feed_poll(spark, endpoints, args.landing, args.checkpoint,
                                 timeout=args.timeout, poll_seconds=args.poll_seconds)
    query.awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tremor")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="upsert loads, stage, check, rebuild marts")
    r.add_argument("--raw-table", help="lasting raw table that this run and the next ones merge into")
    r.add_argument("--raw-in", help="raw event table before this run; with --raw-table, its first content")
    r.add_argument("--loads-in", required=True, help="load records to apply")
    r.add_argument("--raw-out", help="without --raw-table: where the upserted raw table is written (not the input)")
    r.add_argument("--report-out", required=True, help="where the check report is written")
    r.add_argument("--marts-out", required=True, help="folder of the four mart tables")
    r.add_argument("--load-report-out", help="optional: records received per load")
    r.set_defaults(run=_refresh)
    i = sub.add_parser("ingest", help="stream landed snapshots into the stream table")
    i.add_argument("--polls", required=True, help="folder where poll files land")
    i.add_argument("--table", required=True, help="stream table to append to")
    i.add_argument("--report", required=True, help="rows appended per snapshot")
    i.add_argument("--checkpoint", required=True, help="query checkpoint on shared storage")
    i.add_argument("--endpoint", type=int, default=1, help="endpoint whose snapshots are ingested")
    i.add_argument("--trigger", default="60 seconds", help="micro-batch interval")
    i.add_argument("--max-files-per-trigger", type=int, help="cap on poll files per micro-batch")
    i.add_argument("--available-now", action="store_true",
                   help="process every landed snapshot, then stop (backfills and catch-up)")
    i.set_defaults(run=_ingest)
    p = sub.add_parser("poll", help="poll the feed endpoints and land each reply")
    p.add_argument("--endpoints", required=True, help="endpoint table (Parquet)")
    p.add_argument("--landing", required=True, help="folder where replies land as poll rows")
    p.add_argument("--checkpoint", required=True, help="query checkpoint on shared storage")
    p.add_argument("--timeout", type=float, default=30, help="seconds per request")
    p.add_argument("--poll-seconds", type=int, default=60, help="seconds between polls")
    p.add_argument("--hourly-only", action="store_true", help="poll only the 60-minute endpoints")
    p.set_defaults(run=_poll)
    args = parser.parse_args(argv)
    if args.command == "refresh" and not args.raw_table and not (args.raw_in and args.raw_out):
        parser.error("refresh needs --raw-table, or both --raw-in and --raw-out")
    return args.run(args)


if __name__ == "__main__":
    sys.exit(main())

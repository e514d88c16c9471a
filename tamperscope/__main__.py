"""Command line: run one job over a folder of tables and write its result.

    python -m tamperscope list
    python -m tamperscope run JOB TABLE_FOLDER OUTPUT_FOLDER [--master local[8]]
    python -m tamperscope save-kpis TABLE_FOLDER KPI_TABLE [--master local[8]]
    python -m tamperscope save-durations TABLE_FOLDER OBSERVATIONS_TABLE
    python -m tamperscope publish TABLE_FOLDER OUTPUT_FOLDER [--clean]
    python -m tamperscope follow ingest|event-monitor|batch-monitor|offset-monitor TABLE_FOLDER ROOT

Results are written as Parquet to OUTPUT_FOLDER, which must not exist yet. ``follow``
reads the messages that are new since its last run on the same ROOT, and stops.
Jobs that keep state (streams, ordered scans) use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from tamperscope.plans.catalog import jobs
from tamperscope.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tamperscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("output")
    run.add_argument("--master", default=None)
    save = sub.add_parser("save-kpis", help="store hourly KPIs, replacing rerun windows")
    save.add_argument("tables")
    save.add_argument("table")
    save.add_argument("--master", default=None)
    durations = sub.add_parser("save-durations", help="append the durations of stream batches to a table")
    durations.add_argument("tables")
    durations.add_argument("table")
    durations.add_argument("--master", default=None)
    publish = sub.add_parser("publish", help="write messages, rejected rows and counts of the attacked archive")
    publish.add_argument("tables")
    publish.add_argument("output")
    publish.add_argument("--clean", action="store_true", help="publish without attacks")
    publish.add_argument("--master", default=None)
    follow = sub.add_parser("follow", help="process new messages, going on where the last run stopped")
    follow.add_argument("stream", choices=["ingest", "event-monitor", "batch-monitor", "offset-monitor"])
    follow.add_argument("tables")
    follow.add_argument("root")
    follow.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "save-durations":
        from tamperscope.plans.observability import append_observations, batch_latency
        append_observations(batch_latency(build_session(master=args.master), args.tables), args.table)
        return 0
    if args.command == "publish":
        from tamperscope.plans.publishing import publish as write_published
        write_published(build_session(master=args.master), args.tables, args.output, attacked=not args.clean)
        return 0
    if args.command == "follow":
        from tamperscope.plans.streams import follow_messages
        follow_messages(build_session(master=args.master), args.tables, args.stream, args.root)
        return 0
    if args.command == "save-kpis":
        from tamperscope.plans.archive_kpis import save_integrity_kpis
        save_integrity_kpis(build_session(master=args.master), args.tables, args.table)
        return 0
    catalog = jobs()
    if args.command == "list":
        for name, fn in sorted(catalog.items()):
            summary = (fn.__doc__ or '').strip().splitlines() or ['']
            print(f"{name}: {summary[0]}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job}; see 'list'", file=sys.stderr)
        return 2
    spark = build_session(master=args.master)
    catalog[args.job](spark, args.tables).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run the jobs or write any query's result, e.g. under spark-submit.

    python -m coverledger full-refresh --input /data/book --store /warehouse/book --as-of 2025-01-01
    python -m coverledger query top_agents_ranked --input /data/book --output /reports/top --format csv
    python -m coverledger query policy_detail --input /data/book --output /reports/detail \\
        --set status=ACTIVE --set date_from=2024-01-01 --set date_to=2024-12-31
    python -m coverledger dashboard --input /data/book --output /reports/board --status ACTIVE \\
        --date-from 2024-01-01 --date-to 2024-12-31
    python -m coverledger unused-folders --store /warehouse/book --days 7
    python -m coverledger list
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from coverledger import queries
from coverledger.plans.jobs import run_full_refresh
from coverledger.session import build_session
from coverledger.sources.csv import write_csv
from coverledger.sources.tables import TableStore

DASHBOARD_OPTIONS = ("date_from", "date_to", "agent_name", "status", "line_of_business", "export_time")


def _query_names() -> list[str]:
    helpers = {"inputs", "cleaned", "models", "mart", "browser_mart"}
    return sorted(
        name
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and fn.__module__ == queries.__name__
        and not name.startswith("_") and name not in helpers
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="coverledger")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("full-refresh", help="raw layer then warehouse into a table store")
    refresh.add_argument("--input", required=True)
    refresh.add_argument("--store", required=True)
    refresh.add_argument("--as-of")
    refresh.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])
    refresh.add_argument("--strict", action="store_true", help="fail when staged tables break a constraint")
    query = sub.add_parser("query", help="write one query's result")
    query.add_argument("name", choices=_query_names())
    query.add_argument("--input", required=True)
    query.add_argument("--output", required=True)
    query.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    query.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                       help="a parameter of the query, such as a filter or as_of; may be repeated")
    board = sub.add_parser("dashboard", help="all dashboard figures and the detail export for some filters")
    board.add_argument("--input", required=True)
    board.add_argument("--output", required=True, help="folder for the figures (report), the export and the filtered mart")
    for name in DASHBOARD_OPTIONS:
        board.add_argument("--" + name.replace("_", "-"))
    unused = sub.add_parser("unused-folders", help="list stored table versions that nothing needs any more")
    unused.add_argument("--store", required=True)
    unused.add_argument("--days", type=float, default=7, help="age from which versions are listed")
    sub.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_query_names()))
        return 0
    spark = build_session()
    if args.command == "full-refresh":
        counts = run_full_refresh(spark, args.input, args.store, args.as_of, args.input_format, args.strict)
        counts.show(truncate=False)
    elif args.command == "dashboard":
        chosen = {name: getattr(args, name) for name in DASHBOARD_OPTIONS}
        report = queries.dashboard_report(spark, args.input, **chosen, output=args.output)
        write_csv(report.repartition(1).sortWithinPartitions("panel", "position"), os.path.join(args.output, "report"))
    elif args.command == "unused-folders":
        print("\n".join(TableStore(spark, args.store).unused_folders(args.days * 86400)))
    else:
        function = getattr(queries, args.name)
        given = dict(item.split("=", 1) for item in args.set)
        unknown = set(given) - set(list(inspect.signature(function).parameters)[2:])
        if unknown:
            parser.error(f"{args.name} has no parameter {', '.join(sorted(unknown))}")
        df = function(spark, args.input, **given)
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

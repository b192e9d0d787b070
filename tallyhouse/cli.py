"""Command-line interface: ``refresh``, ``list``, ``run``, ``sql`` and ``watch``."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.operators.reports import NAMED_REPORTS
from tallyhouse.plans import sql_views
from tallyhouse.plans.loading import read_exports
from tallyhouse.plans.refresh import Mode, refresh
from tallyhouse.queries import catalog
from tallyhouse.session import build_session
from tallyhouse.sources.exports import stream_export
from tallyhouse.sources.outputs import OUTPUT_FORMATS, write_dataset
from tallyhouse.streaming.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. On failure, print the error to stderr and return 1."""
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except Exception as error:
        print(f"tallyhouse {options.command} failed: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Operations analytics on ERP exports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the exports"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--csv", metavar="FOLDER", help="write the whole result to this new folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    refresh_parser = subparsers.add_parser(
        "refresh", help="clean all exports and publish everything"
    )
    refresh_parser.add_argument(
        "--input-root", required=True, help="holds the exports in raw/ or sample/"
    )
    refresh_parser.add_argument(
        "--output-root", required=True, help="gets the output in private/ or sample/"
    )
    refresh_parser.add_argument(
        "--sample",
        action="store_true",
        help="work on the sample data, not the private data",
    )
    refresh_parser.add_argument(
        "--tables-only", action="store_true", help="leave out dashboard and chart data"
    )
    refresh_parser.add_argument(
        "--format",
        choices=OUTPUT_FORMATS,
        default="csv",
        help="the format of the output",
    )
    refresh_parser.set_defaults(action=_refresh)

    subparsers.add_parser("list", help="list the reports and jobs").set_defaults(
        action=_list_queries
    )

    run_parser = subparsers.add_parser(
        "run", parents=[input_parser, output_parser], help="run one report or job"
    )
    run_parser.add_argument("name", choices=catalog(), metavar="NAME")
    run_parser.add_argument(
        "--output-dir", help="for jobs that write: where their tables are kept"
    )
    run_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="for reports that look at a day: that day",
    )
    run_parser.set_defaults(action=_run_query)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[input_parser, output_parser],
        help="query the staging tables and views",
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_run_sql)

    watch_parser = subparsers.add_parser(
        "watch", parents=[input_parser], help="keep a table current as files arrive"
    )
    watch_parser.add_argument("job", choices=JOBS)
    watch_parser.add_argument(
        "--output-dir", required=True, help="where the table and its progress are kept"
    )
    watch_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; else stop once caught up",
    )
    watch_parser.set_defaults(action=_watch)
    return parser


def _refresh(options: argparse.Namespace) -> None:
    mode = Mode.SAMPLE if options.sample else Mode.PRIVATE
    data_dir, output_dir = mode.folders(options.input_root, options.output_root)
    for dataset in refresh(
        build_session(), data_dir, output_dir, not options.tables_only, options.format
    ):
        print(dataset.path)


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    query = catalog()[options.name]
    query_kwargs = {
        name: getattr(options, name)
        for name in ("output_dir", "as_of")
        if getattr(options, name)
    }
    unsupported_args = query_kwargs.keys() - inspect.signature(query).parameters.keys()
    if unsupported_args:
        raise ValueError(
            f"{options.name} takes no --{min(unsupported_args).replace('_', '-')}"
        )
    result_df = query(build_session(), options.data_dir, **query_kwargs)
    report = NAMED_REPORTS.get(options.name)
    _output_result(report.in_export_order(result_df) if report else result_df, options)


def _run_sql(options: argparse.Namespace) -> None:
    spark = build_session()
    sql_views.define_staging(spark, read_exports(spark, options.data_dir))
    sql_views.define_views(spark)
    _output_result(spark.sql(options.statement), options)


def _watch(options: argparse.Namespace) -> None:
    dataset, job = JOBS[options.job]
    raw_stream = stream_export(build_session(), options.data_dir, dataset)
    job(raw_stream, options.output_dir).start(options.every).awaitTermination()


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        write_dataset(result_df, options.csv)
        print(options.csv)
    else:
        result_df.show(options.rows, truncate=40)

"""Command-line interface for schedulers and analysts. Exits with 1 if data is rejected, so a scheduler can alert."""

import inspect
import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.feeds import COMPANIES, SALES_INCREMENTAL, read_companies
from tillhouse.functions.dates import FISCAL_START_MONTH
from tillhouse.operators.quality import DataQualityError
from tillhouse.plans.calendar import FIRST_DAY, LAST_DAY, build_calendar
from tillhouse.plans.delivery_load import load_deliveries
from tillhouse.plans.dimensions import DIMENSIONS, Dimensions
from tillhouse.plans.fact import reprocess_quarantined
from tillhouse.plans.gold import refresh_dashboard, refresh_value_index
from tillhouse.plans.refresh import refresh_lakehouse
from tillhouse.plans.sales import MIN_BACKFILL_ROWS, WatermarkMode, conform_sales
from tillhouse.queries.listing import all_queries
from tillhouse.reports.ad_hoc import UnclearQuestionError, answer_question
from tillhouse.session import build_session
from tillhouse.sources.deliveries import read_deliveries
from tillhouse.sources.exports import stream_exports
from tillhouse.sources.lakehouse import Lakehouse, IncompleteWriteError
from tillhouse.sql_access import attach
from tillhouse.streaming.deliveries import stream_deliveries
from tillhouse.streaming.dimensions import stream_dimension
from tillhouse.streaming.monitor import stream_quality_monitor
from tillhouse.streaming.sales import (
    stream_fact,
    stream_store_daily_revenue,
    stream_wide_sales,
)

logger = logging.getLogger(__name__)

_DIMENSION_STREAMS = {dimension.feed.name: dimension for dimension in DIMENSIONS}
_SALES_STREAMS = {
    "fact": stream_fact,
    "wide-sales": stream_wide_sales,
    "store-revenue": stream_store_daily_revenue,
    "quality": stream_quality_monitor,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.run(args)
    except (
        DataQualityError,
        FileNotFoundError,
        UnclearQuestionError,
        IncompleteWriteError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0


def _refresh(args: Namespace) -> None:
    """Load the CSV exports through the bronze and silver layers into the gold tables and views."""
    lake = _open_lakehouse(args)
    calendar_df = build_calendar(
        lake.spark, args.first_day, args.last_day, args.fiscal_start_month
    )
    options = {
        "typed": args.typed,
        "min_rows": args.min_rows,
        "mark": args.mark,
        "strict": args.strict,
    }
    refresh_lakehouse(
        lake, args.landing, args.companies, calendar=calendar_df, **options
    )


def _release(args: Namespace) -> None:
    """Reprocess quarantined sales whose missing customer, product or store record has since arrived."""
    lake = _open_lakehouse(args)
    report = reprocess_quarantined(lake, Dimensions.stored(lake))
    logger.info(
        "Released %d sales; the next refresh takes them to gold", report.valid_sales
    )


def _deliveries(args: Namespace) -> None:
    """Load point-of-sale files into the fact table and report the outcome of every line."""
    lake = _open_lakehouse(args)
    files_df = read_deliveries(lake.spark, args.source)
    _write_or_show(
        load_deliveries(
            lake, files_df, Dimensions.stored(lake), args.companies, mark=args.mark
        ),
        args,
    )


def _index(args: Namespace) -> None:
    """Build the value index for natural-language queries. Subsequent refreshes keep it up to date."""
    refresh_value_index(_open_lakehouse(args))


def _dashboard(args: Namespace) -> None:
    """Rebuild the nine dashboard datasets from the gold tables."""
    refresh_dashboard(_open_lakehouse(args))


def _stream(args: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    lake = _open_lakehouse(args)
    source_exports = stream_exports(
        lake.spark,
        args.source,
        args.companies,
        file_format=args.format,
        files_per_batch=args.files_per_batch,
    )
    if args.job in _DIMENSION_STREAMS:
        query = stream_dimension(
            lake, _DIMENSION_STREAMS[args.job], source_exports, args.interval
        )
    elif args.job in _SALES_STREAMS:
        sales_df = conform_sales(source_exports, SALES_INCREMENTAL)
        query = _SALES_STREAMS[args.job](
            lake, sales_df, partial(Dimensions.stored, lake), args.interval
        )
    else:
        files_df = read_deliveries(
            lake.spark,
            args.source,
            streaming=True,
            files_per_batch=args.files_per_batch,
        )
        query = stream_deliveries(lake, files_df, args.interval)
    query.awaitTermination()


def _query(args: Namespace) -> None:
    """Run a named query against a lakehouse or a directory of raw Parquet exports."""
    _write_or_show(
        all_queries()[args.name](build_session(), args.data_dir, **dict(args.set)), args
    )


def _ask(args: Namespace) -> None:
    """Answer a natural-language question from the gold tables."""
    _write_or_show(answer_question(_open_lakehouse(args), args.question), args)


def _sql(args: Namespace) -> None:
    """Run a SQL query on the lakehouse's tables and views."""
    lake = _open_lakehouse(args)
    attach(lake, args.companies)
    _write_or_show(lake.spark.sql(args.statement), args)


def _list(_args: Namespace) -> None:
    """List the available queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _open_lakehouse(args: Namespace) -> Lakehouse:
    return Lakehouse(build_session(), args.lake, args.prefix)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as TOML (e.g. a number, date or list) or falling back to a string."""
    name, _, value = text.partition("=")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _build_parser() -> ArgumentParser:
    lake_parser = ArgumentParser(add_help=False)
    lake_parser.add_argument("lake", help="the root folder or URI of the lakehouse")
    lake_parser.add_argument(
        "--prefix",
        default="",
        help="put before the names of the bronze, silver and gold namespaces",
    )
    companies_parser = ArgumentParser(add_help=False)
    companies_parser.add_argument(
        "--companies",
        type=read_companies,
        default=COMPANIES,
        help="a TOML file of companies",
    )
    watermark_parser = ArgumentParser(add_help=False)
    watermark_parser.add_argument(
        "--mark",
        type=WatermarkMode,
        choices=list(WatermarkMode),
        default=WatermarkMode.SHARED,
        help="which new sales to load",
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=50, help="how many rows to print otherwise"
    )

    parser = ArgumentParser(
        prog="tillhouse", description="Consolidate retailers' sales and report on them."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command(
        "refresh", _refresh, lake_parser, companies_parser, watermark_parser
    )
    refresh.add_argument(
        "landing", help="the folder that holds the companies' CSV exports"
    )
    refresh.add_argument(
        "--typed",
        action="store_true",
        help="land with the declared types rather than as text",
    )
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="fail on any row that goes to a quarantine",
    )
    refresh.add_argument(
        "--min-rows",
        type=int,
        default=MIN_BACKFILL_ROWS,
        help="the smallest history to accept",
    )
    refresh.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=FIRST_DAY,
        help="the calendar's first day",
    )
    refresh.add_argument(
        "--last-day",
        type=date.fromisoformat,
        default=LAST_DAY,
        help="the calendar's last day",
    )
    refresh.add_argument(
        "--fiscal-start-month",
        type=int,
        choices=range(1, 13),
        default=FISCAL_START_MONTH,
    )

    deliveries = add_command(
        "deliveries",
        _deliveries,
        lake_parser,
        companies_parser,
        watermark_parser,
        output_parser,
    )
    deliveries.add_argument(
        "source", help="the folder that holds one folder of CSV files per company"
    )

    add_command("release", _release, lake_parser)
    add_command("dashboard", _dashboard, lake_parser)
    add_command("index", _index, lake_parser)

    stream = add_command("stream", _stream, lake_parser, companies_parser)
    stream.add_argument(
        "job", choices=["deliveries", *_DIMENSION_STREAMS, *_SALES_STREAMS]
    )
    stream.add_argument("source", help="the folder in which the files arrive")
    stream.add_argument("--format", choices=["csv", "parquet"], default="csv")
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the stream ends once it has caught up",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="work through a backlog this many files at a time",
    )

    query = add_command("query", _query, output_parser)
    query.add_argument(
        "data_dir", help="the root of a lakehouse, or a folder of raw Parquet exports"
    )
    query.add_argument(
        "name", choices=list(all_queries()), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    add_command("ask", _ask, lake_parser, output_parser).add_argument("question")
    add_command("sql", _sql, lake_parser, companies_parser, output_parser).add_argument(
        "statement"
    )
    add_command("list", _list)
    return parser

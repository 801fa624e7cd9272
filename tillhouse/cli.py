"""Command-line interface: `tillhouse COMMAND --target LAKEHOUSE ...`. Exits with status 1 on a `TillhouseError`."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse.errors import RawZoneError, TillhouseError
from tillhouse.plans import (
    bronze,
    gold,
    incremental,
    refresh,
    serving,
    silver,
    withdrawal,
)
from tillhouse.plans.journal import exclusive
from tillhouse.plans.tables import stored_row_counts
from tillhouse.quality import published, repairs
from tillhouse.quality.sales import write_quarantine
from tillhouse.reports import RAW_CHECKS, REPORTS
from tillhouse.session import build_session
from tillhouse.sources.catalog import with_catalog_registration, register_tables
from tillhouse.sources.feeds import FEEDS, PRODUCTS, Feed, feeds_with_layout
from tillhouse.sources.lake import Lakehouse
from tillhouse.sources.raw_zone import open_raw_zone
from tillhouse.streaming import ingest, orders, sales, top_products
from tillhouse.streaming.runner import TriggerConfig, run_chain

log = logging.getLogger(__name__)

# Streaming jobs that read from stored tables. The `bronze` stream reads from the raw zone instead.
STREAMS = {
    "clean_sales": sales.start_clean_sales,
    "segment_mart": sales.start_segment_mart,
    "sliding_revenue": sales.start_sliding_revenue,
    "late_sales": sales.start_late_sales,
    "line_matches": orders.start_line_matches,
    "customer_state": orders.start_customer_state,
    "top_products": top_products.start_top_products,
}

Command = Callable[[Lakehouse, Namespace], DataFrame | None]


def _resolve_feeds(args: Namespace) -> tuple[Feed, ...]:
    return (
        feeds_with_layout(json.loads(args.layout.read_text())) if args.layout else FEEDS
    )


def _refresh(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Rebuild all thirteen tables from the raw files."""
    return refresh.refresh(
        lake,
        args.raw,
        _resolve_feeds(args),
        args.resume,
        args.take_over,
        not args.allow_empty_feeds,
    )


def _status(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Show which layers the last full refresh completed, and in which attempt."""
    return refresh.run_status(lake)


def _bronze(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Load the raw files into the seven bronze tables."""
    raw_zone = bronze.prepare_ingestion(lake, args.raw)
    with exclusive(lake, args.take_over) as lake:
        if not args.allow_empty_feeds:
            bronze.require_feeds(raw_zone, _resolve_feeds(args))
        write_results = bronze.load_bronze(lake, raw_zone, _resolve_feeds(args))
    return bronze.summarize_load(lake.spark, write_results)


def _load(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Load files that aren't part of a declared feed into a bronze table, inferring the schema."""
    write_result = bronze.load_with_inferred_schema(
        lake, bronze.prepare_ingestion(lake, args.raw), args.files, args.name
    )
    return bronze.summarize_load(lake.spark, [write_result])


def _silver(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Build both silver tables from bronze and report the dropped rows."""
    with exclusive(lake, args.take_over) as lake:
        silver.write_silver(lake, args.latest_wins)
    return silver.compare_layers(lake)


def _gold(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Publish the four gold tables from silver and report their control totals."""
    with exclusive(lake, args.take_over) as lake:
        gold.publish_gold(lake)
    return gold.control_totals(lake)


def _verify(lake: Lakehouse, _: Namespace) -> None:
    """Reconcile every gold table against silver and fail on a mismatch."""
    published.verify_gold(lake)


def _quarantine(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Quarantine rejected sales and write repaired records where possible."""
    return stored_row_counts(
        lake, [write_quarantine(lake).table, repairs.write_repaired_sales(lake).table]
    )


def _merge_catalogue(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Merge the bronze product records into the stored catalogue."""
    with exclusive(lake, args.take_over) as lake:
        return (
            incremental.merge_catalogue(lake, *bronze.read_bronze(lake, PRODUCTS))
            .groupBy("action")
            .count()
        )


def _merge_fact(lake: Lakehouse, args: Namespace) -> None:
    """Merge orders and order lines loaded since the last merge into the silver fact table."""
    with exclusive(lake, args.take_over) as lake:
        incremental.load_fact_incrementally(lake, [args.until])


def _restate(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Recompute the monthly table for months with new or late-arriving sales."""
    with exclusive(lake, args.take_over) as lake:
        return incremental.restate_months(lake, args.since)


def _withdraw(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Roll back the sales, orders and order lines loaded in a date range, across all layers."""
    return withdrawal.roll_back_loads(
        lake, args.first_day, args.last_day, args.take_over
    )


def _stream(lake: Lakehouse, args: Namespace) -> None:
    """Run streaming jobs. List them in dependency order, upstream jobs first."""
    start_fns = dict(STREAMS)
    if "bronze" in args.names:
        if not args.raw:
            raise RawZoneError("the bronze stream needs --raw")
        start_fns["bronze"] = partial(
            ingest.start_bronze,
            zone=bronze.prepare_ingestion(lake, args.raw),
            feeds=_resolve_feeds(args),
        )
    run_chain(
        lake,
        [start_fns[name] for name in args.names],
        TriggerConfig(args.every, args.files_per_batch),
    )


def _inspect(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Check the raw files before a load."""
    return RAW_CHECKS[args.name](
        open_raw_zone(lake.spark, args.raw), _resolve_feeds(args)
    )


def _report(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Run a report, panel or model on the stored tables."""
    return REPORTS[args.name].run(lake)


def _tables(lake: Lakehouse, _: Namespace) -> DataFrame:
    """List the fully written tables with their row counts."""
    return stored_row_counts(lake, lake.tables())


def _preview(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Show a deterministic preview of a table's first rows."""
    return serving.preview(lake.read(args.table), args.rows)


def _sql(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Run a Spark SQL query, with each table layer.name exposed as layer_name."""
    return lake.sql(args.query)


def _register(lake: Lakehouse, args: Namespace) -> None:
    """Register all stored tables in the session catalog, e.g. to populate a new metastore."""
    log.info("registered %s", ", ".join(register_tables(lake, args.prefix)))


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_past_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp to naive UTC. Reject future times, as merging up to one would skip rows not yet loaded."""
    timestamp = datetime.fromisoformat(text)
    timestamp = (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
    if timestamp > datetime.now(UTC):
        raise ArgumentTypeError(f"{text} is in the future")
    return timestamp.replace(tzinfo=None)


def _build_parser() -> ArgumentParser:
    common_opts, raw_opts, layout_opts, lock_opts, full_load_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    common_opts.add_argument("--target", required=True, help="the lakehouse's folder")
    common_opts.add_argument(
        "--bronze", help="a folder of bronze tables to read instead of the target's own"
    )
    common_opts.add_argument(
        "--save",
        metavar="LAYER.NAME",
        help="store the result as a table instead of showing it",
    )
    common_opts.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    common_opts.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    common_opts.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    common_opts.add_argument(
        "--prefix",
        default="",
        help="put before each layer's name in the session's catalog",
    )
    common_opts.add_argument(
        "--no-catalog",
        action="store_true",
        help="don't enter written tables in the catalog",
    )
    full_load_opts.add_argument(
        "--allow-empty-feeds",
        action="store_true",
        help="load although a feed has no file",
    )
    raw_opts.add_argument("--raw", required=True, help="the folder of raw files")
    layout_opts.add_argument(
        "--layout", type=Path, help="a JSON file that says where each feed's files lie"
    )
    lock_opts.add_argument(
        "--take-over",
        action="store_true",
        help="start although a dead run holds the target",
    )

    parser = ArgumentParser(
        prog="tillhouse", description="A layered retail lakehouse on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_opts, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    subparser = add_command(
        "refresh", _refresh, raw_opts, layout_opts, lock_opts, full_load_opts
    )
    subparser.add_argument(
        "--resume",
        action="store_true",
        help="start at the layer that the last run didn't finish",
    )
    add_command("status", _status)
    add_command("bronze", _bronze, raw_opts, layout_opts, lock_opts, full_load_opts)
    subparser = add_command("load", _load, raw_opts)
    subparser.add_argument(
        "files", help="a pattern below the raw folder, such as 'stores/*.csv'"
    )
    subparser.add_argument("name", help="the table's name in the bronze layer")
    subparser = add_command("silver", _silver, lock_opts)
    subparser.add_argument(
        "--latest-wins",
        action="store_true",
        help="use the latest delivery of an id listed twice",
    )
    add_command("gold", _gold, lock_opts)
    add_command("verify", _verify)
    add_command("quarantine", _quarantine)

    add_command("merge-catalogue", _merge_catalogue, lock_opts)
    subparser = add_command("merge-fact", _merge_fact, lock_opts)
    subparser.add_argument(
        "until",
        type=_parse_past_timestamp,
        help="the UTC time up to which loads are complete",
    )
    subparser = add_command("restate", _restate, lock_opts)
    subparser.add_argument(
        "since",
        type=_parse_past_timestamp,
        help="the UTC time from which loaded sales are new",
    )
    subparser = add_command("withdraw", _withdraw, lock_opts)
    subparser.add_argument(
        "first_day",
        type=date.fromisoformat,
        help="the first UTC day of the faulty loads",
    )
    subparser.add_argument("last_day", type=date.fromisoformat, help="their last day")
    subparser = add_command("stream", _stream, layout_opts)
    subparser.add_argument(
        "names",
        nargs="+",
        choices=["bronze", *STREAMS],
        metavar="NAME",
        help="%(choices)s",
    )
    subparser.add_argument(
        "--raw", help="the folder of raw files, for the bronze stream"
    )
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    subparser.add_argument(
        "--files-per-batch", type=int, help="take at most this many new files at a time"
    )

    add_command("inspect", _inspect, raw_opts, layout_opts).add_argument(
        "name", choices=RAW_CHECKS, metavar="NAME", help="%(choices)s"
    )
    add_command("report", _report).add_argument(
        "name", choices=REPORTS, metavar="NAME", help="%(choices)s"
    )
    add_command("tables", _tables)
    add_command("preview", _preview).add_argument("table", metavar="LAYER.NAME")
    add_command("sql", _sql).add_argument("query")
    add_command("register", _register)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    lake = Lakehouse(
        spark, args.target, {"bronze": args.bronze} if args.bronze else None
    )
    if not args.no_catalog:
        lake = with_catalog_registration(lake, args.prefix)
    try:
        result_df = args.run(lake, args)
        if result_df is not None and args.save:
            lake.write(args.save, result_df)
        elif result_df is not None:
            result_df.show(args.rows, truncate=60)
    except TillhouseError as error:
        log.error("%s", error)
        return 1
    return 0

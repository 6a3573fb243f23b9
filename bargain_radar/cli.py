"""Run a job or a query: `python -m bargain_radar <command> --help`."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bargain_radar import schemas
from bargain_radar.jobs import backfill
from bargain_radar.jobs.archive import archive_pages
from bargain_radar.jobs.cursor_ingest import ingest_from_cursor
from bargain_radar.jobs.daily_prices import DailyPriceTable
from bargain_radar.operators.cursors import MAX_PAGES
from bargain_radar.plans import alerts, feed, listings, models, reports, streams, topics
from bargain_radar.rules import Currency, Rules, SlidingWindow
from bargain_radar.session import build_session
from bargain_radar.sources.inputs import MAX_BATCH_BYTES, read_page_files, stream_folder
from bargain_radar.sources.tables import item_table, lookup_table
from bargain_radar.sources.topics import open_topic
from bargain_radar.streaming import loaders, reconciliation
from bargain_radar.streaming.alerts import alert_on_feed, alert_on_listings, alert_table
from bargain_radar.streaming.analysis import analyze_listings
from bargain_radar.streaming.ingest import ingest_feed
from bargain_radar.streaming.job import StreamJob
from bargain_radar.streaming.serving import serve_subscriptions

QUERIES = {
    name: function
    for module in (listings, alerts, feed, topics, streams, reports, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the items of landed feed pages to the listing topic."""
    topic = open_topic(spark, args.listing_topic)
    if args.from_cursor is not None:
        pages = _read_pages(spark, args, streaming=False)
        print(
            ingest_from_cursor(
                pages, topic, args.job, args.from_cursor, args.page_budget
            )
        )
        return
    with _run_stream_job(spark, args) as job:
        ingest_feed(job, _read_pages(spark, args, streaming=True), topic)


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Consume the listing topic and publish to the enriched and statistics topics."""
    sinks = open_topic(spark, args.enriched_topic), open_topic(spark, args.stats_topic)
    with _run_stream_job(spark, args) as job:
        analyze_listings(
            job,
            _read_topic_stream(spark, args.listing_topic, args),
            *sinks,
            build_rules(args),
        )


def load_items(spark: SparkSession, args: Namespace) -> None:
    """Upsert the enriched topic into the item table."""
    records = _read_topic_stream(spark, args.enriched_topic, args)
    with _run_stream_job(spark, args) as job:
        loaders.load_items(job, records, item_table(spark, args.items))


def load_stats(spark: SparkSession, args: Namespace) -> None:
    """Upsert the statistics topic into the price lookup table."""
    records = _read_topic_stream(spark, args.stats_topic, args)
    with _run_stream_job(spark, args) as job:
        loaders.load_stats(job, records, lookup_table(spark, args.lookup))


def serve(spark: SparkSession, args: Namespace) -> None:
    """Load the item and lookup tables, and publish alerts for deals that match a subscription."""
    with _run_stream_job(spark, args) as job:
        serve_subscriptions(
            job,
            _read_topic_stream(spark, args.enriched_topic, args),
            _read_topic_stream(spark, args.stats_topic, args),
            lambda: _subscriptions(spark, args),
            item_table(spark, args.items),
            lookup_table(spark, args.lookup),
            open_topic(spark, args.alert_topic),
            build_rules(args),
            args.hold_back,
        )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run all stages in one job, from landed feed pages to the item, lookup and alert tables."""
    with _run_stream_job(spark, args) as job:
        alert_on_feed(
            job,
            _read_pages(spark, args, streaming=True),
            lambda: _subscriptions(spark, args),
            item_table(spark, args.items),
            lookup_table(spark, args.lookup),
            alert_table(spark, args.alerts, schemas.RECORD_SEQ_TYPE),
            build_rules(args),
        )


def alert(spark: SparkSession, args: Namespace) -> None:
    """Send alerts for incoming listings to subscriptions active at the listing's event time."""
    listing_stream = stream_folder(
        spark, args.listings, schemas.LISTINGS_SCHEMA, args.max_batch
    )
    load_subscriptions = partial(_subscriptions, spark, args)
    alert_sink = alert_table(spark, args.alerts)
    with _run_stream_job(spark, args) as job:
        alert_on_listings(
            job,
            listing_stream,
            load_subscriptions,
            alert_sink,
            build_rules(args),
            only_while_open=True,
        )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Emit bargains as listings arrive; with --finish, reconcile against the ordered history."""
    listing_stream = stream_folder(
        spark, args.listings, schemas.LISTINGS_SCHEMA, args.max_batch
    )
    bargain_sink = reconciliation.bargain_table(spark, args.bargains)
    correction_sink = reconciliation.correction_table(spark, args.corrections)
    with _run_stream_job(spark, args) as job:
        reconciliation.send_and_reconcile(
            job, listing_stream, bargain_sink, correction_sink, build_rules(args)
        )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Add landed feed pages to the archive, and print the cursor to fetch next."""
    print(archive_pages(_read_pages(spark, args, streaming=False), args.output))


def replay_alerts(spark: SparkSession, args: Namespace) -> None:
    """Replay the listing history to compute the alerts each subscriber should have received."""
    inputs = _read_listings(spark, args), _subscriptions(spark, args)
    backfill.replay_alerts(*inputs, args.output, build_rules(args))


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build the cleaned listings, the item table and the lookup table from the listing history."""
    for build_table in (
        backfill.build_market_table,
        backfill.rebuild_items,
        backfill.rebuild_lookup,
    ):
        build_table(_read_listings(spark, args), args.output, build_rules(args))


def refresh_daily(spark: SparkSession, args: Namespace) -> None:
    """Refresh the daily price table from the listing history."""
    DailyPriceTable(spark, args.output, build_rules(args)).refresh(
        _read_listings(spark, args)
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and show its first rows or write the full result to Parquet."""
    result = QUERIES[args.name](spark, args.tables, **parse_query_options(args))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


_STREAMING_COMMANDS = {
    ingest: ("pages", "listing-topic"),
    analyze: ("listing-topic", "enriched-topic", "stats-topic"),
    load_items: ("enriched-topic", "items"),
    load_stats: ("stats-topic", "lookup"),
    serve: (
        "enriched-topic",
        "stats-topic",
        "subscriptions",
        "items",
        "lookup",
        "alert-topic",
    ),
    watch: ("pages", "subscriptions", "items", "lookup", "alerts"),
    alert: ("listings", "subscriptions", "alerts"),
    reconcile: ("listings", "bargains", "corrections"),
}
_BATCH_COMMANDS = {
    archive: ("pages", "output"),
    replay_alerts: ("listings", "subscriptions", "output"),
    rebuild: ("listings", "output"),
    refresh_daily: ("listings", "output"),
}
_COMMANDS_WITH_RULES = (
    *(analyze, serve, watch, alert, reconcile),
    *(replay_alerts, rebuild, refresh_daily),
)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="bargain-radar")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        handler: Callable[[SparkSession, Namespace], None],
    ) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    for handler, path_options in (_STREAMING_COMMANDS | _BATCH_COMMANDS).items():
        subparser = add_command(handler)
        for option in path_options:
            path_help = (
                "a folder or kafka://<servers>/<name>"
                if option.endswith("topic")
                else None
            )
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=path_help
            )
        if "pages" in path_options:
            help_text = "pages are <cursor>.json files, not Parquet"
            subparser.add_argument("--page-files", action="store_true", help=help_text)
        if handler in _STREAMING_COMMANDS:
            _add_streaming_options(subparser)
        if handler is ingest:
            help_text = (
                "follow the feed from this cursor once, and print the one to go on from"
            )
            subparser.add_argument("--from-cursor", metavar="CURSOR", help=help_text)
            help_text = "the most pages to take from that cursor"
            subparser.add_argument(
                "--page-budget", type=int, default=MAX_PAGES, help=help_text
            )
        if handler is serve:
            help_text = "minutes to wait for records that are out of order"
            subparser.add_argument(
                "--hold-back", type=minutes, default="0", help=help_text
            )
        if handler in _COMMANDS_WITH_RULES:
            _add_rule_options(subparser)

    subparser = add_command(query)
    subparser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    subparser.add_argument(
        "--tables", required=True, metavar="PATH", help="folder of input tables"
    )
    subparser.add_argument(
        "--output", metavar="PATH", help="new folder for the result as Parquet"
    )
    help_text = "further parameters of the query, such as start, page_budget or batches"
    subparser.add_argument(
        "--set", nargs="+", default=[], metavar="NAME=VALUE", help=help_text
    )
    return parser


def _add_streaming_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("streaming").add_argument
    add(
        "--job",
        required=True,
        metavar="PATH",
        help="folder for checkpoints, state and quarantine",
    )
    add(
        "--interval",
        type=int,
        default=10,
        metavar="SECONDS",
        help="time between batches",
    )
    add(
        "--max-batch",
        type=mebibytes,
        default=MAX_BATCH_BYTES,
        metavar="MIB",
        help="batch size",
    )
    add(
        "--finish",
        action="store_true",
        help="take the present input as complete, then stop",
    )


def _add_rule_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("rules").add_argument
    add("--league", help="text that the league must contain")
    add("--currencies", type=currency, nargs="+", metavar="TOKEN=CHAOS[/UNITS]")
    add("--dedup-window", type=window, metavar="SIZE/SLIDE", help="in minutes")
    add("--stats-window", type=window, metavar="SIZE/SLIDE", help="in minutes")
    add("--lateness", type=minutes, metavar="MINUTES")
    add("--min-count", type=int, metavar="N")
    for option in ("min-price", "max-price", "alert-sigmas", "threshold-sigmas"):
        add(f"--{option}", type=float, metavar="X")


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def mebibytes(text: str) -> int:
    return int(text) * 1024 * 1024


def window(text: str) -> SlidingWindow:
    size, _, slide = text.partition("/")
    with _as_usage_error():
        return SlidingWindow(minutes(size), minutes(slide))


def currency(text: str) -> Currency:
    token, _, rate = text.partition("=")
    with _as_usage_error():
        return Currency(token, *map(float, rate.split("/")))


@contextmanager
def _as_usage_error() -> Iterator[None]:
    try:
        yield
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def build_rules(args: Namespace) -> Rules:
    """Return the default rules with command-line overrides applied."""
    overrides = {field.name: getattr(args, field.name, None) for field in fields(Rules)}
    if overrides["currencies"]:
        overrides["currencies"] = tuple(overrides["currencies"])
    return Rules(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def parse_query_options(args: Namespace) -> dict[str, object]:
    """Parse the `--set` query parameters, casting each value to the type of its default."""
    raw_options = dict(
        setting.partition("=")[::2] for setting in getattr(args, "set", [])
    )
    if not raw_options:
        return {}
    parameters = list(inspect.signature(QUERIES[args.name]).parameters.values())[2:]
    param_types = {parameter.name: type(parameter.default) for parameter in parameters}
    if unknown := raw_options.keys() - param_types.keys():
        raise ValueError(f"{args.name} has no parameter {', '.join(sorted(unknown))}")
    return {name: param_types[name](value) for name, value in raw_options.items()}


@contextmanager
def _run_stream_job(spark: SparkSession, args: Namespace) -> Iterator[StreamJob]:
    interval = timedelta(seconds=0 if args.finish else args.interval)
    with StreamJob(spark, args.job, interval) as job:
        yield job
        if args.finish:
            job.finish()
        else:
            job.wait()


def _read_pages(spark: SparkSession, args: Namespace, streaming: bool) -> DataFrame:
    if args.page_files:
        return read_page_files(spark, args.pages, streaming, args.max_batch)
    if streaming:
        return stream_folder(
            spark, args.pages, schemas.FEED_PAGES_SCHEMA, args.max_batch
        )
    return spark.read.schema(schemas.FEED_PAGES_SCHEMA).parquet(
        args.pages, recursiveFileLookup=True
    )


def _read_topic_stream(spark: SparkSession, address: str, args: Namespace) -> DataFrame:
    return open_topic(spark, address).read_stream(args.max_batch)


def _read_listings(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.LISTINGS_SCHEMA).parquet(args.listings)


def _subscriptions(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.SUBSCRIPTION_SPANS_SCHEMA).parquet(
        args.subscriptions
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        build_rules(args)
        parse_query_options(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig()
    logging.getLogger("bargain_radar").setLevel(logging.INFO)
    args.run(build_session(), args)

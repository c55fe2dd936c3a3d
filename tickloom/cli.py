"""Market-trade streams on Spark: run a stream, load or read the tables, or run any plan."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.charts import AGGREGATES, TRADES
from tickloom.jobs.exports import capture_tables
from tickloom.jobs.loading import backfill, recover_dead_letters
from tickloom.operators.messages import topic_messages
from tickloom.plans.catalog import PLANS
from tickloom.plans.feed import validate_tickers
from tickloom.runtime import new_run_folder
from tickloom.schemas import CAPTURE_SCHEMAS, FEED_FRAMES_SCHEMA, TRADE_MESSAGES_SCHEMA
from tickloom.settings import Settings, SettingsError, load_settings
from tickloom.sources.captures import stream_files
from tickloom.sources.files import escape_glob, write_parquet
from tickloom.sources.store import STORED_AVERAGES, STORED_TRADES
from tickloom.sources.table import discover_tables
from tickloom.streaming.alerts import PriceJumpAlerts
from tickloom.streaming.bursts import TradingBursts
from tickloom.streaming.deduplicate import MessageDeduplicator
from tickloom.streaming.intake import consume_topic
from tickloom.streaming.job import await_queries
from tickloom.streaming.processor import (
    get_parquet_tables,
    build_processor_jobs,
    run_processor,
)
from tickloom.streaming.producer import Producer, load_checked_tickers
from tickloom.streaming.serving import Dashboard, recent
from tickloom.streaming.symbol_state import FrequentLotSizes
from tickloom.streaming.trade_log import TradeLog
from tickloom.streaming.windows import (
    LiveCandles,
    SlidingVwap,
    TumblingAverage,
    WatermarkedAverage,
)

# Streaming jobs whose only input is a message stream.
LIVE_JOBS = {
    "trade-log": TradeLog,
    "deduplicate": MessageDeduplicator,
    "tumbling-average": TumblingAverage,
    "watermarked-average": WatermarkedAverage,
    "sliding-vwap": SlidingVwap,
    "candles": LiveCandles,
    "bursts": TradingBursts,
    "price-jumps": PriceJumpAlerts,
    "lot-sizes": FrequentLotSizes,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(args)


def _process(args: argparse.Namespace) -> None:
    """Stream the topic into the trades and average history tables, and refresh any panels."""
    if args.panels:
        _load_dashboard(args).run_with_processor(live=not args.catch_up)
    else:
        run_processor(
            _get_spark_session(args.settings.spark),
            args.settings,
            live=not args.catch_up,
        )


def _publish(args: argparse.Namespace) -> None:
    """Validate raw feed frames and publish them to the topic."""
    settings, live = args.settings, not args.catch_up
    if not args.tickers and not settings.producer:
        raise SystemExit(
            "name the tickers: a [producer] section in the settings, or --tickers"
        )
    spark = _get_spark_session(settings.spark)
    if args.tickers:
        tickers = validate_tickers(spark, args.tickers)
    else:
        tickers = load_checked_tickers(spark, settings.producer)
    producer = Producer(
        spark, f"{settings.tables.folder}/producer", settings.topic, tickers
    )
    await_queries(
        [
            producer.start(
                stream_files(spark, args.frames, FEED_FRAMES_SCHEMA), live=live
            )
        ],
        live,
    )


def _watch(args: argparse.Namespace) -> None:
    """Run one streaming job on the topic, or on the messages that arrive in a folder."""
    spark = _get_spark_session(args.settings.spark if args.settings else {})
    live = not args.catch_up
    job = LIVE_JOBS[args.job](spark, args.folder)
    if args.settings:
        intake_path = f"{args.folder}/intake"
        queries = consume_topic(
            args.settings.topic, [job], intake_path, live, topic_messages
        )
    else:
        queries = [
            job.start(
                stream_files(spark, args.messages, TRADE_MESSAGES_SCHEMA), live=live
            )
        ]
    await_queries(queries, live)


def _show(args: argparse.Namespace) -> None:
    """Output the current result of a streaming job, whether or not it is running."""
    _write_or_show(
        LIVE_JOBS[args.job](_get_spark_session({}), args.folder).read(), args.output
    )


def _backfill(args: argparse.Namespace) -> None:
    """Backfill the given days of trades from archived frames and print the rejected frames' path."""
    spark = _get_spark_session(args.settings.spark)
    trades, _ = get_parquet_tables(spark, args.settings.tables)
    checked_frames_path = new_run_folder(spark, "checked-frames")
    backfill(spark, args.archive, trades, checked_frames_path, args.days)
    print(checked_frames_path)


def _capture(args: argparse.Namespace) -> None:
    """Export both Parquet tables to a folder for use as plan input."""
    capture_tables(
        *get_parquet_tables(
            _get_spark_session(args.settings.spark), args.settings.tables
        ),
        args.folder,
    )


def _recover(args: argparse.Namespace) -> None:
    """Recover parseable trades from the dead letters into the Parquet trades table."""
    if args.settings.store:
        raise SystemExit(
            "dead letters are recovered into Parquet tables, not into a store"
        )
    ingest_job, _ = build_processor_jobs(
        _get_spark_session(args.settings.spark), args.settings
    )
    _write_or_show(recover_dead_letters(ingest_job), args.output)


def _recent(args: argparse.Namespace) -> None:
    """Output the recent trades or running averages for a symbol or alias."""
    spark = _get_spark_session(args.settings.spark)
    as_of = args.as_of if args.as_of.tzinfo else args.as_of.replace(tzinfo=UTC)
    recent_df = recent(
        spark, args.settings, args.table, args.symbol, args.minutes, as_of
    )
    _write_or_show(recent_df, args.output)


def _panels(args: argparse.Namespace) -> None:
    """Output the current data points of the dashboard panels."""
    _write_or_show(_load_dashboard(args).points(), args.output)


def _compact(args: argparse.Namespace) -> None:
    """Compact both Parquet tables and print the processor's folders that may be expired."""
    spark = _get_spark_session(args.settings.spark)
    for table in get_parquet_tables(spark, args.settings.tables):
        table.compact()
    _print_expirable(spark, args.settings.tables.folder)


def _expirable(args: argparse.Namespace) -> None:
    """Print the superseded folders of streaming job, retention and processor tables."""
    _print_expirable(_get_spark_session({}), args.folder)


def _store_schema(args: argparse.Namespace) -> None:
    """Print the CQL that creates both tables in an existing keyspace."""
    keyspace = args.settings.store.get("keyspace", "market")
    tables = args.settings.tables
    for layout, name in (
        (STORED_TRADES, tables.trades),
        (STORED_AVERAGES, tables.averages),
    ):
        print(*layout.statements(keyspace, name), sep="\n")


def _run(args: argparse.Namespace) -> None:
    """Run one plan over a folder of captured tables."""
    _write_or_show(PLANS[args.plan](_get_spark_session({}), args.data_dir), args.output)


def _list(args: argparse.Namespace) -> None:
    """List every plan with a one-line summary."""
    for name, plan in PLANS.items():
        print(f"{name:30}{plan.__doc__.splitlines()[0]}")


def _describe(args: argparse.Namespace) -> None:
    """Describe a plan's purpose and output rows."""
    print(inspect.getdoc(PLANS[args.plan]))


def _get_spark_session(options: Mapping[str, str]) -> SparkSession:
    return SparkSession.builder.config(map=dict(options)).getOrCreate()


def _load_dashboard(args: argparse.Namespace) -> Dashboard:
    reader = _get_spark_session(args.settings.spark).read.schema(
        CAPTURE_SCHEMAS["panel_targets"]
    )
    return Dashboard(args.settings, reader.parquet(escape_glob(args.panels)))


def _print_expirable(spark: SparkSession, folder: str) -> None:
    for table in discover_tables(spark, folder):
        for superseded in table.superseded():
            print(superseded)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        write_parquet(df, output_path)
    else:
        df.show(truncate=False)


def _parse_settings_arg(path: str) -> Settings:
    try:
        return load_settings(path)
    except SettingsError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    settings, job, catch_up, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    job.add_argument("job", choices=LIVE_JOBS)
    job.add_argument(
        "--folder", required=True, help="holds the job's tables and its progress"
    )
    settings.add_argument(
        "--settings", type=_parse_settings_arg, required=True, help="the settings file"
    )
    catch_up.add_argument(
        "--catch-up", action="store_true", help="stop when the input is used up"
    )
    output.add_argument(
        "--output", help="a new folder for the whole result; else a preview"
    )

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    panels_help = "the Parquet table of panel targets"
    add_command("process", _process, settings, catch_up).add_argument(
        "--panels", help=panels_help
    )
    publish = add_command("publish", _publish, settings, catch_up)
    publish.add_argument(
        "--frames", required=True, help="the folder that feed frames arrive in"
    )
    publish.add_argument(
        "--tickers", help="holds subscriptions and symbol_lookups, for many lists"
    )
    watch = add_command("watch", _watch, job, catch_up)
    source = watch.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--settings",
        type=_parse_settings_arg,
        help="the settings file that names the topic",
    )
    source.add_argument("--messages", help="the folder that messages arrive in")
    add_command("show", _show, job, output)
    backfill_parser = add_command("backfill", _backfill, settings)
    backfill_parser.add_argument(
        "--archive", required=True, help="frames as JSON lines"
    )
    backfill_parser.add_argument(
        "--days",
        type=date.fromisoformat,
        nargs="+",
        required=True,
        help="the UTC days to rebuild",
    )
    add_command("capture", _capture, settings).add_argument("folder")
    add_command("recover", _recover, settings, output)
    panels = add_command("panels", _panels, settings, output)
    panels.add_argument("--panels", required=True, help=panels_help)
    recent_parser = add_command("recent", _recent, settings, output)
    recent_parser.add_argument("table", choices=(TRADES, AGGREGATES))
    recent_parser.add_argument("symbol", help="a symbol, or an alias from the settings")
    recent_parser.add_argument("--minutes", type=int, default=1)
    recent_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, default=datetime.now(UTC)
    )
    add_command("compact", _compact, settings)
    add_command("expirable", _expirable).add_argument("folder")
    add_command("store-schema", _store_schema, settings)
    run = add_command("run", _run, output)
    run.add_argument("plan", choices=PLANS, metavar="plan")
    run.add_argument("data_dir")
    add_command("list", _list)
    add_command("describe", _describe).add_argument(
        "plan", choices=PLANS, metavar="plan"
    )
    return parser

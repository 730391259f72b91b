"""An Apache Spark pipeline that turns raw bike-share feed snapshots into forecasts.

Every command is idempotent and safe to rerun after an interruption. The exit status is 1 if
input is invalid or missing, so that a scheduler retries.
"""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.functions.clock import LOCAL_ZONE
from docktide.jobs import current_state, maintenance
from docktide.jobs.extract import extract
from docktide.jobs.hourly import run_hourly
from docktide.jobs.transform import TransformCall, Transform
from docktide.operators.enrich import JoinOptions
from docktide.operators.responses import SELECTORS
from docktide.operators.runs import filter_by_date_range
from docktide.plans import catalog
from docktide.session import build_session, materialize
from docktide.sources import documents, tables
from docktide.sources.history import read_single_network_history
from docktide.sources.outputs import InvalidInputError
from docktide.sources.raw_store import read_store
from docktide.sources.schemas import KINDS, WEATHER_CODES_SCHEMA
from docktide.sources.warehouse import WAREHOUSE_SETTING, Warehouse
from docktide.sources.weather_codes import builtin_codes
from docktide.streaming import ingestion, monitors, scoring

STATUS_STREAMS = {
    "totals": monitors.total_hourly_status,
    "stations": monitors.watch_empty_stations,
    "forecasts": scoring.score_arrivals,
}


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        args.command(args)
    except (InvalidInputError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def extract_responses(args: Namespace) -> None:
    """Validate logged feed responses, land the valid ones as JSON and report their object keys."""
    responses = tables.read_responses(_get_session(args), args.data)
    validation_results = extract(
        responses, _build_warehouse(args), args.selector, args.strict
    )
    _show_counts(validation_results, "kind", "fault")
    if args.report:
        validation_results.write.parquet(args.report)
    else:
        validation_results.filter("fault IS NULL").select(
            "network_id", "object_key"
        ).show(truncate=False)


def land_payload(args: Namespace) -> None:
    """Validate and land one downloaded payload, then transform its run if it is now complete."""
    response = documents.read_payload(
        _get_session(args), args.payload, args.kind, args.network_id, args.date
    )
    _show_counts(
        run_hourly(response, _build_transform(args, strict=True)), "reason", "missing"
    )


def hourly(args: Namespace) -> None:
    """Land all three feeds, then transform each complete run."""
    responses = tables.read_responses(_get_session(args), args.data)
    _show_counts(
        run_hourly(responses, _build_transform(args, args.strict)), "reason", "missing"
    )


def transform_files(args: Namespace) -> None:
    """Enrich one run from three JSON files or landed object keys, unless it is already stored."""
    call = TransformCall(
        args.network_id, args.status_path, args.info_path, args.weather_path
    )
    _build_transform(args, strict=True).files([call]).show(truncate=False)


def backfill(args: Namespace) -> None:
    """Transform landed runs missing from the history, optionally within a date range."""
    days = args.first_day, args.last_day
    landed = _load_landed(args, days=days)
    result = _build_transform(args, args.strict).backfill(landed, *days)
    print(f"Snapshots stored: {result.stored.count()}")
    _show_counts(result.held, "reason", "missing")


def stream(args: Namespace) -> None:
    """Process data that has arrived since the streaming job last ran, then stop."""
    spark = _get_session(args)
    warehouse = _build_warehouse(args)
    if args.job == "enrich":
        ingestion.enrich_arrivals(
            _load_landed(args, streaming=True), _build_transform(args)
        )
    elif args.job == "runs":
        monitors.monitor_run_arrivals(_load_landed(args, streaming=True), warehouse)
    elif not args.data:
        raise SystemExit(f"The {args.job} stream reads tables and needs --data")
    else:
        table = "feed_responses" if args.job == "land" else "status_snapshots"
        job = STATUS_STREAMS.get(args.job, ingestion.land_responses)
        job(
            tables.stream_table(spark, args.data, table, args.files_per_batch),
            warehouse,
        )


def merge_state(args: Namespace) -> None:
    """Upsert landed files into the tables of latest station readings and latest forecasts."""
    landed = tables.read_landed(_get_session(args), args.data)
    warehouse = _build_warehouse(args)
    current_state.merge_station_status(landed.status, warehouse)
    current_state.merge_hourly_weather(
        landed.weather, _load_weather_codes(args), warehouse
    )


def import_history(args: Namespace) -> None:
    """Import a single network's existing Parquet history without modifying the source."""
    readings = read_single_network_history(
        _get_session(args), args.source, args.network_id
    )
    _build_warehouse(args).history.load(readings)


def replace(args: Namespace) -> None:
    """Reprocess stored snapshots from their current raw files."""
    replaced = maintenance.replace_snapshots(_load_landed(args), _build_transform(args))
    print(f"Snapshots replaced: {replaced.count()}")


def repair_weather(args: Namespace) -> None:
    """Fill stored readings that matched no forecast with their network's most recent weather."""
    maintenance.repair_weather(_build_warehouse(args).history)


def compact(args: Namespace) -> None:
    """Compact the files in a date range and drop rows duplicated by repeated appends."""
    maintenance.compact_days(
        _build_warehouse(args).history, args.first_day, args.last_day
    )


def train(args: Namespace) -> None:
    """Train and save the model used by the forecasts stream."""
    warehouse = _build_warehouse(args)
    scoring.train_live_model(warehouse.history.readings(), warehouse)


def query(args: Namespace) -> None:
    """Run a built-in query; write its result as Parquet, or show its schema and first rows."""
    spark = _get_session(args)
    if args.warehouse:
        spark.conf.set(WAREHOUSE_SETTING, args.warehouse)
    result = catalog()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.printSchema()
        result.show(args.rows, truncate=False)


def list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in sorted(catalog().items()):
        print(f"{name:30}{query_fn.__doc__.splitlines()[0]}")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="docktide", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        command_parser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(command_parser)
        return command_parser

    transform_options = (_add_warehouse_option, _add_codes_option, _add_join_options)

    subparser = add_command(
        "extract",
        extract_responses,
        _add_warehouse_option,
        _add_data_option,
        _add_strict_option,
    )
    subparser.add_argument(
        "selector", choices=SELECTORS, help="'both' is status and info"
    )
    subparser.add_argument(
        "--report", help="a new folder for every response's key or fault"
    )

    subparser = add_command(
        "land", land_payload, *transform_options, _add_network_option
    )
    subparser.add_argument("kind", choices=KINDS)
    subparser.add_argument("payload", help="a file that holds the feed's answer")
    subparser.add_argument(
        "--date", help="the run's ISO time; by default, when the file was written"
    )

    add_command(
        "hourly", hourly, *transform_options, _add_data_option, _add_strict_option
    )

    subparser = add_command(
        "transform", transform_files, *transform_options, _add_network_option
    )
    for kind in KINDS:
        subparser.add_argument(f"--{kind}-path", required=True)

    subparser = add_command(
        "backfill",
        backfill,
        *transform_options,
        _add_landed_options,
        _add_strict_option,
    )
    subparser.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    subparser.add_argument("--last-day", type=date.fromisoformat, default=date.max)

    subparser = add_command("stream", stream, *transform_options, _add_landed_options)
    subparser.add_argument("job", choices=["land", "enrich", "runs", *STATUS_STREAMS])
    subparser.add_argument("--files-per-batch", type=int)

    add_command(
        "merge-state",
        merge_state,
        _add_warehouse_option,
        _add_data_option,
        _add_codes_option,
    )

    subparser = add_command(
        "import-history", import_history, _add_warehouse_option, _add_network_option
    )
    subparser.add_argument("source", help="the root of the history's year folders")

    add_command("replace", replace, *transform_options, _add_landed_options)
    add_command("repair-weather", repair_weather, _add_warehouse_option)

    subparser = add_command("compact", compact, _add_warehouse_option)
    subparser.add_argument("--first-day", type=date.fromisoformat, required=True)
    subparser.add_argument("--last-day", type=date.fromisoformat, required=True)

    add_command("train", train, _add_warehouse_option)

    subparser = add_command("query", query, _add_data_option)
    subparser.add_argument(
        "name", choices=sorted(catalog()), metavar="NAME", help="see 'list'"
    )
    subparser.add_argument(
        "--warehouse", help="where to keep the tables and models that it stores"
    )
    subparser.add_argument("--output", help="a folder that doesn't exist yet")
    subparser.add_argument("--rows", type=int, default=20, help="how many rows to show")

    add_command("list", list_queries)
    return parser


def _add_warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all results"
    )


def _add_data_option(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="a folder of Parquet tables")


def _add_network_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--network-id", type=int, default=1, help="whose files these are"
    )


def _add_strict_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail rather than set input aside"
    )


def _add_landed_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument("--data", help="a folder of Parquet tables")
    source_group.add_argument(
        "--store",
        help="a warehouse, by default the same one, or a folder with JSON files in raw/<kind>",
    )
    _add_network_option(parser)


def _add_codes_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--codes", help="a Parquet lookup of weather codes, else the built-in one"
    )


def _add_join_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--weather-zone", default=LOCAL_ZONE, help="the zone of forecast labels"
    )
    parser.add_argument(
        "--naive-zone", default="UTC", help="the zone of times without an offset"
    )
    parser.add_argument(
        "--no-fan-out", action="store_true", help="of repeated keys use the last"
    )


def _get_session(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _build_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_get_session(args), args.warehouse)


def _load_weather_codes(args: Namespace) -> DataFrame:
    if args.codes:
        return _get_session(args).read.schema(WEATHER_CODES_SCHEMA).parquet(args.codes)
    return builtin_codes(_get_session(args))


def _build_transform(args: Namespace, strict: bool = False) -> Transform:
    join_options = JoinOptions(
        args.weather_zone, args.naive_zone, fan_out=not args.no_fan_out
    )
    return Transform(
        _build_warehouse(args), _load_weather_codes(args), join_options, strict
    )


def _load_landed(
    args: Namespace,
    streaming: bool = False,
    days: tuple[date, date] = (date.min, date.max),
) -> tables.Landed:
    spark = _get_session(args)
    if not args.data:
        store_path = args.store or args.warehouse
        landed = read_store(spark, store_path, args.network_id, streaming, days)
        # Batch jobs scan the input several times, so materialize it to parse the JSON only once.
        return (
            landed
            if streaming
            else filter_by_date_range(landed, *days).stored_by(materialize)
        )
    if streaming:
        return tables.stream_landed(spark, args.data, args.files_per_batch)
    return tables.read_landed(spark, args.data)


def _show_counts(report: DataFrame, *columns: str) -> None:
    report.groupBy(*columns).count().orderBy(F.desc("count")).show(50, truncate=False)

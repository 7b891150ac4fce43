"""Command-line interface with one subcommand per job.

Each subcommand is a function in this module. Its parameters after ``spark`` become CLI options,
required unless they have a default, and its docstring becomes the help text.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skygauge.models import forecasts, imputation, outlook, regimes
from skygauge.operators.responses import FIRST_DAY, LAST_DAY
from skygauge.plans import (
    archive,
    catalog,
    dashboard,
    diagnosis,
    estimates,
    fetching,
    lag,
    maintenance,
    quality,
    rain_systems,
    reports,
    responses,
    search,
    trends,
    user_searches,
    warehouse,
)
from skygauge.schema import ROW, SINK_COMMIT
from skygauge.session import build_session
from skygauge.sources import jdbc
from skygauge.sources.stores import AppendTable, SerialTable, Snapshots
from skygauge.sources.tables import read_table, read_tables
from skygauge.sources.topics import FolderTopic, open_topic
from skygauge.streaming import frost, ingest, monitors, relay, sessions, windows
from skygauge.streaming.catch_up import catch_up
from skygauge.streaming.load_log import LoggedLoad
from skygauge.streaming.runner import await_all_queries
from skygauge.streaming.sinks import LOADED_ROW_SCHEMA, IndexSink, TableSink
from skygauge.streaming.upsert import UpsertSink

REPORTS = {
    query.__name__: query
    for query in (
        search.scan_all_documents,
        search.preview_documents,
        search.count_documents,
        search.temperature_range_search,
        search.rainy_readings_search,
        search.last_30_days_search,
        search.average_temperature,
        search.humidity_extremes,
        search.temperature_histogram,
        search.daily_temperature_trend,
        search.top_weather_codes,
        search.temperature_by_weather_code,
        search.top_rain_readings,
        dashboard.search_dashboard_refresh,
        user_searches.run_user_searches,
        lag.sink_lag,
        fetching.audit_api_responses,
        fetching.missing_request_days,
        fetching.pending_requests,
        fetching.refetch_revisions,
        archive.read_csv_archive,
        archive.archive_coverage,
        catalog.list_stores,
        diagnosis.validate_messages,
        diagnosis.sender_error_report,
        diagnosis.infer_payload_fields,
        maintenance.reconcile_index_and_table,
        reports.region_month_rollup,
        reports.top_rain_days,
        reports.daily_temperature_extremes,
        reports.recent_rain_by_region,
        reports.monthly_top_conditions,
        reports.station_temperature_histograms,
        reports.wind_rose,
        trends.hourly_series_fill,
        trends.rolling_24h_trend,
        trends.rain_spells,
        rain_systems.rain_systems,
        quality.measure_profile,
        quality.measure_correlations,
        quality.temperature_anomalies,
        quality.sensor_fault_flags,
        quality.station_coverage,
        estimates.approx_temperature_percentiles,
        estimates.approx_distinct_readings,
        estimates.approx_busiest_senders,
        regimes.weather_regimes,
        outlook.weather_code_outlook,
        forecasts.forecast_temperature,
        forecasts.predict_rain_next_hour,
        imputation.fill_missing_weather_codes,
        imputation.soil_temperature_fit,
    )
}

VIEWS = {
    "daily-temperature": monitors.DailyTemperature,
    "top-weather-codes": monitors.TopWeatherCodes,
    "current-conditions": monitors.CurrentConditions,
    "error-rates": monitors.ErrorRates,
    "arrival-delays": monitors.ArrivalDelays,
    "sliding-rain": windows.SlidingRain,
    "region-hourly": windows.RegionHourly,
    "station-sessions": sessions.StationSessions,
    "frost-alerts": frost.FrostAlerts,
}


def _number(text: str) -> float:
    """Parse a number, keeping integers as ``int`` so that bucket edges are integers too."""
    return int(text) if text.isdigit() else float(text)


def _search(text: str) -> user_searches.Search:
    try:
        return user_searches.Search(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_OPTIONS = {
    "topic": {"help": "a folder of Parquet messages, or kafka://SERVERS/NAME"},
    "target": {"help": "the topic to forward to, given like --topic"},
    "data_dir": {"help": "the folder that holds the input tables"},
    "folder": {"help": "where the job keeps what it writes"},
    "checkpoint": {"help": "where the stream keeps its progress"},
    "every": {"help": "keep running with a batch this often, e.g. '30 seconds'"},
    "first_day": {"type": date.fromisoformat, "help": "the first request day"},
    "last_day": {"type": date.fromisoformat, "help": "the last request day, included"},
    "from_latest": {
        "action": "store_true",
        "help": "skip the backlog on the very first start",
    },
    "jdbc_url": {
        "help": "a database, opened as SKYGAUGE_DB_USER with SKYGAUGE_DB_PASSWORD"
    },
    "table": {"help": "the table's name"},
    "create_db": {
        "nargs": 2,
        "metavar": ("NAME", "ADMIN_URL"),
        "help": "create it if missing",
    },
    "sinks": {"nargs": "+", "choices": ingest.SINKS, "help": "start only these"},
    "batch_limit": {"type": int, "help": "the most messages in a batch"},
    "pause": {"type": float, "help": "seconds between two batches"},
    "view": {"choices": VIEWS, "help": "the result to keep current"},
    "disorder_hours": {
        "type": float,
        "help": "how far out of arrival order the topic can be",
    },
    "name": {"choices": REPORTS, "metavar": "NAME", "help": "one of: %(choices)s"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the UTC time to look back from (now)",
    },
    "limits": {
        "nargs": 2,
        "type": float,
        "metavar": ("LOW", "HIGH"),
        "help": "the range to find",
    },
    "width": {"type": _number, "help": "the width of a histogram's buckets"},
    "size": {"type": int, "help": "the length of a ranking or page"},
    "searches": {
        "nargs": "+",
        "type": _search,
        "help": "JSON objects with name and measure, and any of low, high, width and size",
    },
    "newest": {
        "type": int,
        "help": "show only so many messages of each batch, instead of all",
    },
    "merge_every": {
        "type": int,
        "help": "merge the store's small commits once in so many batches",
    },
    "log": {
        "choices": ("store", "print"),
        "help": "log every message, and print the log or not",
    },
    "partitions": {"type": int, "help": "the number of the topic's partitions"},
    "output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "namespace": {"help": "a namespace of Spark's catalog"},
}

_COMMANDS: list[Callable[..., None]] = []


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS.append(function)
    return function


@_command
def publish(spark, data_dir, topic, first_day=FIRST_DAY, last_day=LAST_DAY):
    """Publish raw API responses to a topic, one validated message per record."""
    target = open_topic(spark, topic, carried=responses.PASSTHROUGH_COLUMNS)
    responses_df = read_table(spark, data_dir, "api_responses")
    print(responses.publish(responses_df, first_day, last_day, target))


@_command
def publish_receipted(
    spark, data_dir, topic, folder, partitions=8, first_day=FIRST_DAY, last_day=LAST_DAY
):
    """Like publish, but to a folder topic, storing a delivery receipt with each record's offset."""
    target = FolderTopic(spark, topic, responses.PASSTHROUGH_COLUMNS, partitions)
    receipts_table = AppendTable(spark, f"{folder}/receipts.parquet", responses.RECEIPT)
    responses_df = read_table(spark, data_dir, "api_responses")
    receipts_df = responses.publish_receipted(
        responses_df, first_day, last_day, target, receipts_table
    )
    _write_or_show(receipts_df.groupBy("outcome", "topic", "topic_partition").count())


@_command
def archive_topic(spark, topic, folder, checkpoint, every=None, from_latest=False):
    """Stream every message into a CSV archive."""
    source = open_topic(spark, topic)
    await_all_queries(
        ingest.start_archive(source, folder, checkpoint, every, from_latest)
    )


@_command
def index_topic(
    spark, topic, folder, checkpoint, every=None, merge_every=None, data_dir=None
):
    """Index valid messages and show delivery totals, optionally seeding from a data folder."""
    sink = IndexSink.at(spark, folder, report=True)
    if data_dir:
        sink.documents.seed(read_table(spark, data_dir, "weather_docs"))
    await_all_queries(
        ingest.start_ingest(
            open_topic(spark, topic), sink, checkpoint, every, merge_every
        )
    )
    ingest.sum_delivery_reports(sink.deliveries.read()).show()


@_command
def load_topic(
    spark,
    topic,
    folder,
    checkpoint,
    every=None,
    merge_every=None,
    log=None,
    jdbc_url=None,
    table="readings",
    create_db=None,
):
    """Stream messages into the relational table, stored in Parquet or in a database."""
    if create_db:
        jdbc.create_database(spark, *create_db, jdbc.get_credentials_from_env())
    sink = _create_table_sink(spark, folder, jdbc_url, table)
    if log:
        sink = LoggedLoad.at(sink, folder, echo=log == "print")
    await_all_queries(
        ingest.start_ingest(
            open_topic(spark, topic), sink, checkpoint, every, merge_every
        )
    )


@_command
def fan_out(
    spark,
    topic,
    folder,
    every=None,
    merge_every=None,
    sinks=ingest.SINKS,
    jdbc_url=None,
    table="readings",
):
    """Stream a topic into the archive, the index and the table concurrently."""
    table_sink = _create_table_sink(spark, folder, jdbc_url, table)
    targets = ingest.FanOut.at(open_topic(spark, topic), folder, table_sink)
    await_all_queries(*targets.start(sinks, every, merge_every))


@_command
def take_over(spark, topic, data_dir, folder):
    """Like fan-out, but resume each sink after its committed offsets from a data folder."""
    commits_table = SerialTable(spark, f"{folder}/sink_commits.parquet", SINK_COMMIT)
    commits_table.seed(read_table(spark, data_dir, "sink_commits"))
    catch_up(ingest.FanOut.at(open_topic(spark, topic), folder), commits_table)


@_command
def merge_commits(spark, folder):
    """Compact small commits in a folder's index and table. No stream may be writing to them."""
    IndexSink.at(spark, folder, report=True).merge_commits()
    TableSink.at(spark, folder).merge_commits()


@_command
def upsert(spark, topic, folder, checkpoint, every=None, data_dir=None):
    """Upsert a topic into a table keyed by station and time, optionally seeded from a data folder."""
    sink = UpsertSink.at(spark, folder)
    if data_dir:
        sink.seed(read_table(spark, data_dir, "weather_rows"))
    await_all_queries(
        ingest.start_ingest(open_topic(spark, topic), sink, checkpoint, every)
    )


@_command
def replay(spark, topic, target, checkpoint, batch_limit, pause=1.0, every=None):
    """Replay one topic into another with rate limiting."""
    source = open_topic(spark, topic)
    sink = open_topic(spark, target, carried=relay.BATCH_NUMBER_SCHEMA)
    await_all_queries(
        relay.start_paced_replay(source, sink, checkpoint, batch_limit, pause, every)
    )


@_command
def drop_resends(spark, topic, target, checkpoint, every=None):
    """Deduplicate messages per station and forward them to another topic."""
    source = open_topic(spark, topic)
    sink = open_topic(spark, target)
    await_all_queries(relay.start_deduplication(source, sink, checkpoint, every))


@_command
def watch(spark, topic, checkpoint, every=None, newest=None):
    """Print a topic's messages and traffic statistics to the console."""
    await_all_queries(
        relay.start_console(open_topic(spark, topic), checkpoint, every, newest)
    )


@_command
def live(
    spark,
    view,
    topic,
    folder,
    every=None,
    data_dir=None,
    disorder_hours=None,
    output=None,
):
    """Update a live view (chart, monitor or alert list) as messages arrive."""
    live_view = VIEWS[view].at(spark, folder, data_dir)
    max_disorder = None if disorder_hours is None else timedelta(hours=disorder_hours)
    await_all_queries(
        live_view.start(open_topic(spark, topic, max_disorder=max_disorder), every)
    )
    _write_or_show(live_view.read(), output)


@_command
def backfill(spark, data_dir, folder):
    """Load raw API responses directly into a readings table."""
    responses.Backfill(spark, folder).load(read_table(spark, data_dir, "api_responses"))


@_command
def recover(spark, folder):
    """Repair an index's dead-letter records and index those that then pass validation."""
    recovered_df = diagnosis.recover_dead_letters(IndexSink.at(spark, folder))
    print(f"{recovered_df.count()} documents recovered")


@_command
def restore(spark, data_dir, folder):
    """Restore readings missing from a folder's table, using a data folder's archive lines."""
    lines_df = read_table(spark, data_dir, "archive_lines")
    table = TableSink.at(spark, folder).rows
    restored_df = archive.restore_from_archive(
        lines_df, table, Snapshots(spark, f"{folder}/unusable_lines")
    )
    print(f"{restored_df.count()} rows restored")


@_command
def heal(spark, folder):
    """Sync missing readings in both directions between a folder's index and table."""
    index = IndexSink.at(spark, folder).documents
    table = TableSink.at(spark, folder).rows
    inserted_df = maintenance.sync_missing_readings(
        index, table, Snapshots(spark, f"{folder}/unindexable_rows")
    )
    _write_or_show(inserted_df.groupBy("target").count())


@_command
def compact(spark, data_dir, folder):
    """Rewrite the index into a new folder, deduplicated by station and time."""
    maintenance.compact_index(read_table(spark, data_dir, "weather_docs"), folder)


@_command
def recreate_index(spark, data_dir, table, folder):
    """Drop and recreate a catalog table with the index mapping, reload it and show its fields."""
    catalog.recreate_index(read_table(spark, data_dir, "weather_docs"), table, folder)
    _write_or_show(catalog.describe_mapping(spark.table(table)))


@_command
def stores(spark, namespace):
    """List the stores in a catalog namespace with their sizes."""
    _write_or_show(catalog.describe_stores(spark, namespace))


@_command
def mapping(spark, table):
    """Show each record field's data type in a catalog table and how often it is populated."""
    _write_or_show(catalog.describe_mapping(spark.table(table)))


@_command
def drop_store(spark, table):
    """Drop a store from the catalog if it exists, without deleting its data files."""
    catalog.drop_store(spark, table)


@_command
def extract(spark, data_dir, folder):
    """Extract the relational table to staging files, overwriting the previous extract."""
    warehouse.extract_to_staging(
        read_table(spark, data_dir, "weather_rows"), Snapshots(spark, folder)
    )


@_command
def extract_database(spark, jdbc_url, folder, table="readings"):
    """Like extract, but read the relational table from a database over JDBC."""
    credentials = jdbc.get_credentials_from_env()
    readings_df = jdbc.read_database_table(spark, jdbc_url, table, ROW, credentials)
    warehouse.extract_to_staging(readings_df, Snapshots(spark, folder))


@_command
def load_star(spark, data_dir, folder):
    """Load the relational table into the warehouse's star schema."""
    tables = read_tables(spark, data_dir, "weather_rows", "stations", "weather_codes")
    warehouse.StarSchema(spark, folder).load(*tables)


@_command
def daily_report(spark, topic, data_dir, folder, output=None):
    """Ingest a topic into a copy of the table, load the warehouse and build the regional report."""
    tables = read_tables(spark, data_dir, "weather_rows", "stations", "weather_codes")
    _write_or_show(
        warehouse.run_daily_report_pipeline(open_topic(spark, topic), *tables, folder),
        output,
    )


@_command
def refresh_summary(spark, data_dir, folder):
    """Merge the rows inserted since the last run into the warehouse's station-day summary."""
    warehouse.DailySummary(spark, folder).refresh(
        read_table(spark, data_dir, "weather_rows")
    )


@_command
def report(
    spark,
    name,
    data_dir,
    as_of=None,
    limits=None,
    width=None,
    size=None,
    searches=None,
    output=None,
):
    """Run a search, report or model over a data folder."""
    options = {
        "as_of": as_of,
        "limits": limits,
        "width": width,
        "size": size,
        "searches": searches,
    }
    provided_options = {
        option: value for option, value in options.items() if value is not None
    }
    report_params = inspect.signature(REPORTS[name]).parameters
    if unsupported_flags := [
        f"--{option.replace('_', '-')}"
        for option in provided_options
        if option not in report_params
    ]:
        raise ValueError(f"{name} takes no {' or '.join(unsupported_flags)}")
    as_of_kwargs = {"as_of": as_of} if "as_of" in report_params else {}
    _write_or_show(
        REPORTS[name](spark, data_dir, **(provided_options | as_of_kwargs)), output
    )


def _create_table_sink(
    spark: SparkSession, folder: str, jdbc_url: str | None, table: str
) -> TableSink:
    credentials = jdbc.get_credentials_from_env()
    jdbc_table = (
        jdbc.JdbcTable(spark, jdbc_url, table, LOADED_ROW_SCHEMA, credentials)
        if jdbc_url
        else None
    )
    return TableSink.at(spark, folder, jdbc_table)


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skygauge", description="Weather telemetry on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in _COMMANDS:
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skygauge").setLevel(logging.INFO)
    try:
        options.pop("function")(spark or build_session(), **options)
    except KeyboardInterrupt:
        parser.exit(130, "skygauge: stopped\n")
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"skygauge: {error}\n")

"""Command-line interface with one subcommand per job, for use from a shell or scheduler.

Failed jobs exit with a non-zero status.
"""

from __future__ import annotations

import json
import logging
import signal
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from roadtally import queries, schemas
from roadtally.operators import totals
from roadtally.plans import (
    analytics,
    cleaning,
    compaction,
    history_import,
    processed,
    refresh,
    serving,
)
from roadtally.plans.checks import QualityError
from roadtally.plans.curation import CuratedArchive
from roadtally.plans.retention import LakeRetention
from roadtally.plans.rollup import Rollup
from roadtally.session import build_session
from roadtally.sources import archive, folders
from roadtally.sources.database import CONFIG_PREFIX, Database
from roadtally.sources.topic import (
    DEFAULT_TOPIC,
    START_POLICIES,
    FolderTopic,
    KafkaTopic,
    Subscription,
    Topic,
)
from roadtally.streaming import alerts, current, events, ingest, windows
from roadtally.streaming.job import StreamJob, await_queries

log = logging.getLogger(__name__)

TOPIC_JOBS = {
    "event-status": events.EventStatus,
    "distinct-events": events.DistinctEvents,
    "baseline-deviation": events.BaselineDeviation,
    "running-road-speed": current.RunningRoadSpeed,
}
READING_JOBS = {
    "sensor-state": current.SensorState,
    "zone-windows": windows.ZoneWindows,
    "sliding-road-speed": windows.SlidingRoadSpeed,
    "sensor-sessions": windows.SensorSessions,
    "congestion-alerts": alerts.CongestionAlerts,
    "confirmed-congestion": alerts.ConfirmedCongestion,
}

_FOLDER_HELP = {
    "archive": "folder of NAME.parquet tables",
    "lake": "raw JSON-lines lake",
    "quarantine": "folder for input that isn't a well-formed event",
    "progress": "folder in which the consumer group saves its offsets",
    "processed": "folder of the three processed tables",
    "appended": "folder of three processed tables that have no run_ts",
    "analytics": "folder of the four analytics tables",
    "warehouse": "folder for everything that refreshes store",
    "compacted": "Parquet lake to write",
    "readings": "folder to which Parquet files of readings are added in order of arrival",
    "folder": "folder for the job's table and progress",
}


class UsageError(ValueError):
    """Raised when the options and settings for a job are invalid or incomplete."""


def run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest events from the topic into the raw lake and quarantine malformed messages."""
    group = ingest.ConsumerGroup(options.lake, options.quarantine, options.progress)
    subscription = Subscription(
        options.start,
        flush_size=options.flush_size,
        flush_interval=options.flush_interval,
    )
    if options.follow:
        ingest.follow(
            spark, _build_topic(options), group, subscription, _stop_on_signal()
        )
    else:
        ingest.ingest(spark, _build_topic(options), group, subscription)


def run_repair(spark: SparkSession, options: Namespace) -> None:
    """Repair newly quarantined messages that have an unambiguous fix and republish them to the topic."""
    ingest.resend_repaired(
        spark, _build_topic(options), options.quarantine, options.progress
    )


def run_process(spark: SparkSession, options: Namespace) -> None:
    """Build the three processed tables from the entire raw lake."""
    processed.process_lake(
        spark, options.lake, options.processed, options.quarantine, options.run_time
    )


def run_analyse(spark: SparkSession, options: Namespace) -> None:
    """Build the four labelled analytics tables from the processed tables."""
    analytics.analyse_processed(
        spark, options.processed, options.analytics, options.run_time, options.run_dates
    )


def run_import_processed(spark: SparkSession, options: Namespace) -> None:
    """Import processed tables written in append mode and build their analytics tables."""
    history_import.import_processed(
        spark, options.appended, options.processed, options.analytics, options.run_time
    )


def run_export(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the four serving tables with one analytics snapshot."""
    serving.export(
        spark,
        options.analytics,
        _build_database(spark, options),
        options.run_time,
        options.run_date,
    )


def run_gate(spark: SparkSession, options: Namespace) -> None:
    """Fail if the mobility summary in the serving database is empty."""
    log.info(
        "the served mobility summary has %d rows",
        serving.require_summary(spark, _build_database(spark, options)),
    )


def run_panels(spark: SparkSession, options: Namespace) -> None:
    """Query the serving database for all dashboard panels and show or write the results."""
    _show_or_write(
        serving.served_panels(spark, _build_database(spark, options)), options
    )


def run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Run every stage from ingestion to the quality gate on messages received since the last refresh."""
    warehouse = refresh.Warehouse(spark, options.warehouse, options.lake)
    database = _build_database(spark, options)
    job = partial(
        refresh.refresh,
        warehouse,
        _build_topic(options),
        database,
        options.run_time,
        Subscription(options.start),
    )
    log.info(
        "served %s", refresh.with_retries(job, options.retries, options.retry_delay)
    )


def run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the raw lake's small text files into a few typed Parquet files."""
    event_count = compaction.compact(
        spark, options.lake, options.compacted, options.quarantine, options.dates
    )
    log.info("compacted %d events", event_count)


def run_expire(spark: SparkSession, options: Namespace) -> None:
    """Aggregate the lake's expired dates into an hourly summary and show or write the list of deletable files."""
    retention = LakeRetention(spark, options.lake, options.folder)
    log.info("retired %d files", retention.expire(options.before))
    _show_or_write(retention.deletable_files(), options)


def run_hourly(spark: SparkSession, options: Namespace) -> None:
    """Show or write all-time averages by hour and road, combining the summary of expired dates with retained data."""
    _show_or_write(
        LakeRetention(spark, options.lake, options.folder).hourly_means(), options
    )


def run_curate(spark: SparkSession, options: Namespace) -> None:
    """Split archived readings into clean and quarantined records and show or write a summary by zone."""
    curated = CuratedArchive(spark, options.folder)
    readings_df = archive.load_readings(spark, options.archive)
    _show_or_write(
        curated.rebuild(
            readings_df, archive.load(spark, options.archive, "road_types")
        ),
        options,
    )


def run_rollup(spark: SparkSession, options: Namespace) -> None:
    """Merge batches of readings into a stored rollup, once per path, and show or write averages by zone and road."""
    rollup = Rollup(spark, options.folder)
    for path in options.loads:
        rollup.add(spark.read.schema(schemas.READING).parquet(path), path)
    _show_or_write(totals.zone_and_road_means(rollup.tallies()), options)


def run_publish(spark: SparkSession, options: Namespace) -> None:
    """Publish archived readings to the topic."""
    cleaning.publish(
        archive.load_readings(spark, options.archive), _build_topic(options)
    )


def run_learn_baseline(spark: SparkSession, options: Namespace) -> None:
    """Compute and store the occupancy baseline used by the baseline-deviation job."""
    events.BaselineDeviation(spark, options.folder).learn(
        archive.load_readings(spark, options.archive)
    )


def run_stream_topic(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job on the topic."""
    job = TOPIC_JOBS[options.job](spark, options.folder)
    messages_df = _build_topic(options).subscribe(
        spark, Subscription(options.start), job.progress
    )
    _run_stream(job, messages_df, options.every)


def run_stream_readings(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job on a directory of readings."""
    job = READING_JOBS[options.job](spark, options.folder)
    _run_stream(
        job,
        folders.stream_parquet(spark, options.readings, schemas.READING),
        options.every,
    )


def run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on an archive and show or write the result."""
    _show_or_write(queries.get_queries()[options.name](spark, options.archive), options)


def list_queries() -> None:
    """List the named queries."""
    for name, query in queries.get_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. Parsed options expose the job handler as ``run``."""
    parser = ArgumentParser(
        prog="roadtally", description="Road-traffic analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        run: Callable,
        path_args: str,
        *adders: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        cmd = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        cmd.set_defaults(run=run)
        for path_arg in path_args.split():
            cmd.add_argument(
                f"--{path_arg}",
                required=True,
                metavar="PATH",
                help=_FOLDER_HELP[path_arg],
            )
        for add_options in adders:
            add_options(cmd)
        return cmd

    cmd = add_command(
        "ingest",
        run_ingest,
        "lake quarantine progress",
        _add_topic_options,
        _add_start_option,
    )
    cmd.add_argument(
        "--follow", action="store_true", help="keep consuming until interrupted"
    )
    cmd.add_argument(
        "--flush-size",
        type=int,
        default=Subscription.flush_size,
        help="messages that start a write",
    )
    cmd.add_argument(
        "--flush-interval",
        type=_parse_seconds,
        default=Subscription.flush_interval,
        metavar="SECONDS",
    )

    add_command("repair", run_repair, "quarantine progress", _add_topic_options)
    add_command(
        "process", run_process, "lake processed quarantine", _add_run_time_option
    )

    cmd = add_command(
        "analyse", run_analyse, "processed analytics", _add_run_time_option
    )
    cmd.add_argument(
        "--run-dates",
        type=date.fromisoformat,
        nargs="+",
        metavar="DATE",
        help="default: all",
    )

    add_command(
        "import-processed",
        run_import_processed,
        "appended processed analytics",
        _add_run_time_option,
    )

    cmd = add_command(
        "export", run_export, "analytics", _add_database_options, _add_run_time_option
    )
    cmd.add_argument(
        "--run-date",
        type=date.fromisoformat,
        metavar="DATE",
        help="default: the newest",
    )

    add_command("gate", run_gate, "", _add_database_options)
    add_command("panels", run_panels, "", _add_database_options, _add_output_options)

    add_earliest_start = partial(_add_start_option, default="earliest")
    cmd = add_command(
        "refresh",
        run_refresh,
        "warehouse",
        _add_topic_options,
        add_earliest_start,
        _add_database_options,
    )
    _add_run_time_option(cmd)
    cmd.add_argument(
        "--lake",
        metavar="PATH",
        help="an existing lake to carry on with (default: the warehouse's own)",
    )
    cmd.add_argument(
        "--retries", type=int, default=refresh.RETRIES, help="default: %(default)s"
    )
    cmd.add_argument(
        "--retry-delay",
        type=_parse_seconds,
        default=refresh.RETRY_DELAY,
        metavar="SECONDS",
    )

    cmd = add_command("compact", run_compact, "lake compacted quarantine")
    cmd.add_argument(
        "--dates",
        type=date.fromisoformat,
        nargs="+",
        metavar="DATE",
        help="default: all",
    )

    cmd = add_command("expire", run_expire, "lake folder", _add_output_options)
    cmd.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        metavar="DATE",
        help="the first date to keep",
    )

    add_command("hourly", run_hourly, "lake folder", _add_output_options)

    cmd = add_command("rollup", run_rollup, "folder", _add_output_options)
    cmd.add_argument(
        "--loads",
        nargs="+",
        default=[],
        metavar="PATH",
        help="Parquet files or folders of readings",
    )

    add_command("curate", run_curate, "archive folder", _add_output_options)
    add_command("publish", run_publish, "archive", _add_topic_options)
    add_command("learn-baseline", run_learn_baseline, "archive folder")

    cmd = add_command(
        "stream-topic",
        run_stream_topic,
        "folder",
        _add_topic_options,
        _add_start_option,
        _add_interval_option,
    )
    cmd.add_argument("job", choices=TOPIC_JOBS)

    cmd = add_command(
        "stream-readings", run_stream_readings, "readings folder", _add_interval_option
    )
    cmd.add_argument("job", choices=READING_JOBS)

    cmd = add_command("query", run_query, "archive", _add_output_options)
    cmd.add_argument(
        "name",
        choices=queries.get_queries(),
        metavar="NAME",
        help="one of those that 'list' shows",
    )

    subparsers.add_parser("list", help=list_queries.__doc__)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roadtally").setLevel(logging.INFO)
    try:
        options.run(build_session(f"roadtally {options.command}"), options)
    except (QualityError, UsageError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _show_or_write(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _run_stream(
    job: StreamJob, stream_df: DataFrame, trigger_interval: timedelta | None
) -> None:
    await_queries(
        job.start(stream_df, trigger_interval),
        _stop_on_signal() if trigger_interval else None,
    )


def _stop_on_signal() -> Event:
    """Return an event that is set on SIGINT or SIGTERM so a streaming job can shut down gracefully."""
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _add_topic_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="HOST:PORT", help="bootstrap servers of the topic"
    )
    source_group.add_argument(
        "--topic-folder", metavar="PATH", help="a topic kept as Parquet"
    )
    parser.add_argument(
        "--topic",
        default=DEFAULT_TOPIC,
        help="name of the Kafka topic (default: %(default)s)",
    )
    parser.add_argument(
        "--kafka-options",
        type=_load_json_options,
        default={},
        metavar="FILE",
        help="JSON object of options",
    )


def _add_start_option(
    parser: ArgumentParser, default: str = Subscription.start_policy
) -> None:
    help_text = "where to begin if no progress is saved (default: %(default)s)"
    parser.add_argument(
        "--start", choices=START_POLICIES, default=default, help=help_text
    )


def _add_database_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-url", metavar="URL", help=f"default: the setting {CONFIG_PREFIX}url"
    )
    help_text = "JSON object with user, password and other connection properties"
    parser.add_argument(
        "--jdbc-properties",
        type=_load_json_options,
        default={},
        metavar="FILE",
        help=help_text,
    )


def _add_run_time_option(parser: ArgumentParser) -> None:
    now = datetime.now(UTC).replace(tzinfo=None)
    help_text = "the time stamped on what the job writes (default: now, in UTC)"
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=now,
        metavar="TIME",
        help=help_text,
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="PATH", help="new folder to store the result in, as Parquet"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=analytics.PREVIEW_ROWS,
        help="rows to show (default: %(default)s)",
    )


def _add_interval_option(parser: ArgumentParser) -> None:
    help_text = "keep running with a batch this often (default: catch up and end)"
    parser.add_argument(
        "--every", type=_parse_seconds, metavar="SECONDS", help=help_text
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _load_json_options(path: str) -> dict[str, str]:
    """Load options from a JSON file, which keeps passwords out of the process list."""
    try:
        return dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(
            f"can't read a JSON object from {path}: {error}"
        ) from error


def _build_topic(options: Namespace) -> Topic:
    if options.kafka:
        return KafkaTopic(options.kafka, options.topic, options.kafka_options)
    return FolderTopic(options.topic_folder)


def _build_database(spark: SparkSession, options: Namespace) -> Database:
    database = (
        Database(options.jdbc_url)
        if options.jdbc_url
        else Database.from_settings(spark)
    )
    if database is None:
        raise UsageError(
            f"name the serving database with --jdbc-url or the setting {CONFIG_PREFIX}url"
        )
    return Database(database.url, {**database.properties, **options.jdbc_properties})

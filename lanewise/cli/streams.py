"""Commands that run streaming jobs and read their tables."""

import json
from argparse import ArgumentParser
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lanewise import schemas
from lanewise.cli.commands import (
    Commands,
    add_output_option,
    add_token_option,
    write_or_show,
    resolve_point_destination,
    positive,
)
from lanewise.folders import exists
from lanewise.functions.geo import Area
from lanewise.plans.windows import TEN_SECONDS, Windows
from lanewise.sinks.mirrors import ConsoleMirror, cassandra
from lanewise.sources.streams import EARLIEST, LATEST, stream_messages, stream_table
from lanewise.sources.tables import read_table
from lanewise.streaming import (
    alerts,
    crossings,
    feed,
    log_pairs,
    mapped_tables,
    monitor,
    retraining,
    scoring,
    silences,
    speeds,
    standings,
    statistics,
    vehicles,
    visits,
)
from lanewise.streaming.job import StreamJob

LIVE_TABLES = {
    spec.name: spec
    for spec in (
        statistics.STATISTICS,
        statistics.TOP_VISITS,
        *(table.spec for table in monitor.MONITOR_TABLES),
        standings.RUNNING_TOTALS,
        monitor.DEAD_LETTERS,
        scoring.PREDICTIONS,
        scoring.POLLUTING_COUNTS,
        scoring.PREDICTED_HOTSPOTS,
        retraining.TRAINING_EXAMPLES,
        retraining.MODEL_COMPARISONS,
        feed.ARCHIVE,
        feed.QUARANTINE,
        feed.FEED_HEALTH,
        speeds.EXTREME_VEHICLES,
        speeds.SLIDING_SPEEDS,
        speeds.SPEED_RATIOS,
        speeds.VEHICLE_COUNTS,
        vehicles.UNIQUE_READINGS,
        vehicles.VEHICLE_STATES,
        visits.VISITS,
        crossings.SIDES,
        crossings.CROSSINGS,
        crossings.OCCUPANTS,
        silences.SESSIONS,
        silences.SILENCES,
        mapped_tables.LEADING_VISITS,
        alerts.SLOW_COUNTS,
        alerts.ALERTS,
        log_pairs.PARTIAL_READINGS,
        log_pairs.LANE_EMISSIONS,
    )
}

JobRunner = Callable[..., None]


def _run_job(
    keep: JobRunner,
    spark: SparkSession,
    destination: str,
    trigger: str,
    once: bool,
    console: bool,
    keyspace: str | None,
    **options,
) -> None:
    mirrors = [
        *([ConsoleMirror()] if console else []),
        *([cassandra(keyspace)] if keyspace else []),
    ]
    job = StreamJob(spark, destination, None if once else trigger, mirrors)
    keep(job, **options)
    job.wait()


def _add_job_command(
    jobs: Commands,
    name: str,
    keep: JobRunner,
    *inputs: str,
    documented_by: JobRunner | None = None,
) -> ArgumentParser:
    parser = jobs.add(
        name,
        partial(_run_job, keep),
        *inputs,
        "destination",
        documented_by=documented_by or keep,
    )
    parser.add_argument(
        "--trigger",
        default="10 seconds",
        help="time between micro-batches (default: %(default)s)",
    )
    parser.add_argument(
        "--once", action="store_true", help="work off the input that is there, then end"
    )
    parser.add_argument(
        "--console", action="store_true", help="also print the rows that change"
    )
    parser.add_argument(
        "--cassandra",
        dest="keyspace",
        help="also write the tables to this Cassandra keyspace",
    )
    return parser


def _run_on_message_stream(
    keep: JobRunner,
    job: StreamJob,
    source: str,
    start: str,
    batch_limit: int | None,
    **options,
) -> None:
    if "windows" in options:
        window_overrides = {
            "seconds": options.pop("seconds"),
            "lateness": options.pop("lateness"),
        }
        options["windows"] = replace(options["windows"], **window_overrides)
    keep(
        job,
        stream_messages(job.spark, source, start, batch_limit, job.state_folder),
        **options,
    )


def _add_message_job_command(
    jobs: Commands, name: str, keep: JobRunner, windows: Windows | None = None
) -> ArgumentParser:
    parser = _add_job_command(
        jobs, name, partial(_run_on_message_stream, keep), "source", documented_by=keep
    )
    parser.add_argument(
        "--start",
        choices=[EARLIEST, LATEST],
        default=EARLIEST,
        help="where a first run begins",
    )
    parser.add_argument(
        "--batch-limit",
        type=positive,
        help="most records of a topic, or files, per micro-batch",
    )
    if windows:
        parser.set_defaults(windows=windows)
        parser.add_argument(
            "--window",
            dest="seconds",
            type=positive,
            default=windows.seconds,
            help="window length",
        )
        parser.add_argument(
            "--lateness",
            help='close windows after this long, such as "10 minutes"; default never',
        )
    return parser


def score(
    job: StreamJob,
    messages: DataFrame,
    points: str | None,
    token_variable: str | None,
    **options: str,
) -> None:
    """Score messages with the saved classifier and write one time-series point per message."""
    scoring.keep_predictions(
        job,
        messages,
        points=resolve_point_destination(points, token_variable),
        **options,
    )


def watch_area(
    job: StreamJob, messages: DataFrame, x: float, y: float, size: str
) -> None:
    """Maintain `crossings`: entry and exit events for a square geofence."""
    crossings.keep_crossings(job, messages, Area(x, y, size))


def compare_speeds(
    job: StreamJob, messages: DataFrame, history_path: str, windows: Windows
) -> None:
    """Maintain `speed_ratios`: each location's live speed divided by its baseline from labelled readings."""
    speeds.keep_speed_ratios(
        job, messages, read_table(job.spark, history_path, schemas.LABELLED), windows
    )


def watch_silences(
    job: StreamJob, messages: DataFrame, trip_ends_path: str, silence: int
) -> None:
    """Maintain `silences`: vehicles that stop reporting before their trip ends, based on a trip-end directory."""
    silences.keep_silences(
        job,
        messages,
        stream_table(job.spark, trip_ends_path, schemas.TRIP_ENDS),
        silence,
    )


def feed_store(
    job: StreamJob,
    messages: DataFrame,
    store: str,
    mapping: str | None,
    windows: Windows,
) -> None:
    """Write selected results to existing tables in `cassandra:KEYSPACE` or a directory, mapped to their schemas."""
    mappings = mapped_tables.DASHBOARD_MAPPINGS
    if mapping:
        mappings = [
            mapped_tables.TableMapping(**entry)
            for entry in json.loads(Path(mapping).read_text("utf-8"))
        ]
    scheme, _, keyspace = store.partition(":")
    if scheme == "cassandra":
        target = mapped_tables.connector_writer(cassandra(keyspace))
    else:
        target = mapped_tables.FolderStore(job.spark, store)
    mapped_tables.keep_mapped_tables(job, messages, target, mappings, windows)


def pair_logs(job: StreamJob, motion_path: str, emission_path: str) -> None:
    """Maintain `lane_emissions` from the motion and emission log directories."""
    motion = stream_table(job.spark, motion_path, schemas.MOTION)
    log_pairs.keep_lane_emissions(
        job, motion, stream_table(job.spark, emission_path, schemas.EMISSION)
    )


def retrain(job: StreamJob, labelled_path: str, model_path: str) -> None:
    """Retrain the classifier as labelled readings arrive in a directory, and save it whenever it improves."""
    retraining.keep_classifier_retrained(
        job, stream_table(job.spark, labelled_path, schemas.LABELLED), model_path
    )


def _load_existing_job(spark: SparkSession, folder: str) -> StreamJob:
    job = StreamJob(spark, folder)
    if not exists(spark, job.state_folder):
        raise FileNotFoundError(f"no streaming job has run in {folder}")
    return job


def show_table(spark: SparkSession, folder: str, name: str, output: str | None) -> None:
    """Print or export the current rows of a table in a streaming job's output directory."""
    write_or_show(_load_existing_job(spark, folder).read(LIVE_TABLES[name]), output)


def compact_tables(spark: SparkSession, folder: str) -> None:
    """Compact a stopped streaming job's tables into fewer files to keep reads fast."""
    job = _load_existing_job(spark, folder)
    for spec in LIVE_TABLES.values():
        job.table(spec).compact()


def register(commands: Commands) -> None:
    """Register `stream` with one subcommand per job, plus the commands to read and compact their tables."""
    jobs = commands.group(
        "stream",
        "Run a streaming job. A message source is a folder or kafka://host:port/topic.",
    )
    statistics_parser = _add_message_job_command(
        jobs, "statistics", statistics.keep_statistics, TEN_SECONDS
    )
    statistics_parser.add_argument(
        "--top", type=positive, help="also keep this many top visits"
    )
    for name, runner in [
        ("top-visits", statistics.keep_top_visits),
        ("monitor", monitor.keep_monitor),
        ("wall-clock-monitor", monitor.keep_wall_clock_monitor),
    ]:
        ranking_parser = _add_message_job_command(jobs, name, runner, TEN_SECONDS)
        ranking_parser.add_argument(
            "--top", type=positive, default=3, help="length of a ranking"
        )

    score_parser = _add_message_job_command(jobs, "score", score)
    score_parser.add_argument("model_path")
    score_parser.add_argument(
        "--points",
        help="folder or write address for the points; by default inside the destination",
    )
    score_parser.add_argument(
        "--measurement",
        default=scoring.PREDICTION_MEASUREMENT,
        help="name of the points",
    )
    add_token_option(score_parser)
    _add_message_job_command(
        jobs, "hotspots", scoring.keep_predicted_hotspots, TEN_SECONDS
    ).add_argument("model_path")
    _add_job_command(jobs, "retrain", retrain, "labelled_path").add_argument(
        "model_path"
    )

    _add_message_job_command(jobs, "archive", feed.keep_archive)
    _add_message_job_command(jobs, "feed-health", feed.keep_feed_health, TEN_SECONDS)
    _add_message_job_command(
        jobs, "extreme-vehicles", speeds.keep_extreme_vehicles, TEN_SECONDS
    )
    _add_message_job_command(
        jobs,
        "sliding-speeds",
        speeds.keep_sliding_speeds,
        speeds.SLIDING_MINUTE_WINDOWS,
    )
    _add_message_job_command(
        jobs, "speed-ratios", compare_speeds, TEN_SECONDS
    ).add_argument("history_path")
    _add_message_job_command(
        jobs,
        "vehicle-counts",
        speeds.keep_vehicle_counts,
        speeds.TUMBLING_MINUTE_WINDOWS,
    )
    _add_message_job_command(jobs, "alerts", alerts.keep_alerts, TEN_SECONDS)
    _add_message_job_command(jobs, "deduplicate", vehicles.keep_unique_readings)
    _add_message_job_command(jobs, "vehicle-states", vehicles.keep_vehicle_states)
    _add_message_job_command(jobs, "visits", visits.keep_visits)
    crossings_parser = _add_message_job_command(jobs, "crossings", watch_area)
    crossings_parser.add_argument("x", type=float)
    crossings_parser.add_argument("y", type=float)
    crossings_parser.add_argument("size")
    silences_parser = _add_message_job_command(jobs, "silences", watch_silences)
    silences_parser.add_argument("trip_ends_path")
    silences_parser.add_argument(
        "--silence",
        type=positive,
        default=5,
        help="seconds without a message that make a report",
    )
    mapped_tables_parser = _add_message_job_command(
        jobs, "mapped-tables", feed_store, TEN_SECONDS
    )
    mapped_tables_parser.add_argument("store")
    mapped_tables_parser.add_argument(
        "--mapping",
        help='JSON file with a list of {"result", "table", "columns"} objects',
    )
    _add_job_command(jobs, "pair-logs", pair_logs, "motion_path", "emission_path")

    table_parser = commands.add("table", show_table, "folder")
    table_parser.add_argument("name", choices=LIVE_TABLES)
    add_output_option(table_parser)
    commands.add("compact-tables", compact_tables, "folder")

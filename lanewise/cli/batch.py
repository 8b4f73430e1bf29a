"""Commands for reports, data preparation, models and queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from lanewise import schemas
from lanewise.catalog import all_queries
from lanewise.cli.commands import (
    Commands,
    add_output_option,
    add_token_option,
    write_or_show,
    resolve_point_destination,
    positive,
)
from lanewise.functions.clock import Period
from lanewise.functions.geo import HALF_SIDES, Area
from lanewise.jobs import backfill, preparation, publish, reports, xml_logs
from lanewise.jobs.ingest import DeliveryTable
from lanewise.jobs.merge import ObservationUpsertTable
from lanewise.jobs.running_report import RunningLaneReport
from lanewise.ml import classifier, splits, tuning
from lanewise.sinks.tables import replace_hours
from lanewise.sources.deliveries import read_delivered_lines
from lanewise.sources.tables import read_table

SIZE_HELP = f"one of {', '.join(HALF_SIDES)}; anything else means SMALL"


def extract(
    spark: SparkSession,
    path: str,
    destination: str,
    x: float,
    y: float,
    size: str,
    period: list[float] | None,
) -> None:
    """Export the observations for an area and period to a CSV directory that the reports can read."""
    reports.write_extract(
        spark, path, destination, Area(x, y, size), Period(*period) if period else None
    )


def ingest(spark: SparkSession, deliveries: str, table: str) -> None:
    """Incrementally load delivered CSV files into a table and quarantine invalid lines."""
    DeliveryTable(spark, table).ingest(read_delivered_lines(spark, deliveries))


def merge(
    spark: SparkSession,
    deliveries: str,
    table: str,
    start_from: str | None,
    export: str | None,
) -> None:
    """Upsert new and revised readings from delivered CSV files into a table."""
    target_table = ObservationUpsertTable(spark, table)
    if start_from:
        target_table.start_from(read_table(spark, start_from, schemas.OBSERVATIONS))
    target_table.merge(read_delivered_lines(spark, deliveries))
    if export:
        replace_hours(target_table.read(), export)


def add_load(spark: SparkSession, path: str, report: str, name: str | None) -> None:
    """Idempotently add a batch of observations to the running lane report, then print the report."""
    running_report = RunningLaneReport(spark, report)
    if not running_report.add_load(
        name or path, read_table(spark, path, schemas.OBSERVATIONS)
    ):
        print(f"{name or path} is already in the report")
    running_report.read().show(reports.MAX_PRINTED_ROWS, truncate=40)


def export_points(
    spark: SparkSession, path: str, destination: str, token_variable: str | None
) -> None:
    """Export labelled readings as line-protocol points to a directory or a time-series store's write endpoint."""
    publish.export_points(
        spark, path, resolve_point_destination(destination, token_variable)
    )


def split(spark: SparkSession, data_path: str, folder: str) -> None:
    """Split labelled readings 70/30 by vehicle into `train` and `test` tables in a directory."""
    splits.write_split(read_table(spark, data_path, schemas.LABELLED), folder)


def train(spark: SparkSession, data_path: str, model_path: str) -> None:
    """Train on 70% of a labelled table, save the model, and print its metrics on the held-out rows."""
    if not classifier.train_classifier(spark, data_path, model_path).first().train_rows:
        raise ValueError(
            "there are no usable labelled readings, so no model was stored"
        )


def tune(spark: SparkSession, data_path: str, model_path: str) -> None:
    """Cross-validate the classifier's tree depth and tree count, and save the best model."""
    tuning.tune(read_table(spark, data_path, schemas.LABELLED), model_path).show()


def _register_reports(commands: Commands) -> None:
    report_parser = commands.add("report", reports.run_report, "path")
    modes = [mode.value for mode in reports.ReportMode]
    report_parser.add_argument(
        "mode", type=int, choices=modes, help="1 area, 2 lanes, 3 congestion"
    )
    report_parser.add_argument(
        "x", type=float, nargs="?", help="longitude of the area's centre"
    )
    report_parser.add_argument(
        "y", type=float, nargs="?", help="latitude of the area's centre"
    )
    report_parser.add_argument("size", nargs="?", default="SMALL", help=SIZE_HELP)
    report_parser.add_argument(
        "start",
        type=float,
        nargs="?",
        help="simulated second after which the period begins",
    )
    report_parser.add_argument(
        "length", type=float, nargs="?", help="length of the period in seconds"
    )

    extract_parser = commands.add("extract", extract, "path", "destination")
    extract_parser.add_argument("x", type=float)
    extract_parser.add_argument("y", type=float)
    extract_parser.add_argument("size", help=SIZE_HELP)
    extract_parser.add_argument(
        "--period", type=float, nargs=2, metavar=("START", "LENGTH")
    )

    load_parser = commands.add("add-load", add_load, "path", "report")
    load_parser.add_argument(
        "--name", help="what identifies the load; by default its path"
    )

    backfill_parser = commands.add(
        "backfill", backfill.backfill_windows, "path", "destination"
    )
    backfill_parser.add_argument(
        "--window",
        dest="seconds",
        type=positive,
        default=10,
        help="window length in seconds",
    )
    backfill_parser.add_argument(
        "--hours",
        type=int,
        nargs="+",
        default=(),
        help="replace only these simulated hours",
    )


def _register_preparation(commands: Commands) -> None:
    commands.add("ingest", ingest, "deliveries", "table")
    merge_parser = commands.add("merge", merge, "deliveries", "table")
    merge_parser.add_argument(
        "--start-from", help="observations to make the table's base first"
    )
    merge_parser.add_argument(
        "--export", help="also write the merged table here, by hour, for the reports"
    )

    commands.add(
        "convert-xml", xml_logs.convert_logs, "motion_path", "emission_path", "folder"
    )
    commands.add(
        "combine",
        preparation.write_observations,
        "motion_path",
        "emission_path",
        "folder",
    )
    commands.add("compact", preparation.write_compact, "path", "destination")
    commands.add("label", preparation.write_labelled, "path", "folder")
    commands.add(
        "training-table",
        preparation.write_training_table,
        "motion_path",
        "emission_path",
        "destination",
    )
    publish_parser = commands.add(
        "publish", publish.publish_readings, "path", "destination"
    )
    publish_parser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="record time of the run's second 0, for a folder",
    )
    add_token_option(
        commands.add("export-points", export_points, "path", "destination")
    )


def _register_models(commands: Commands) -> None:
    commands.add("split", split, "data_path", "folder")
    commands.add("train", train, "data_path", "model_path")
    commands.add(
        "export-model", classifier.export_classifier, "data_path", "export_path"
    )
    commands.add("tune", tune, "data_path", "model_path")
    commands.add(
        "score", classifier.score_readings, "model_path", "path", "destination"
    )


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    write_or_show(all_queries()[name](spark, data_dir), output)


def register(commands: Commands) -> None:
    """Register all batch commands."""
    _register_reports(commands)
    _register_preparation(commands)
    _register_models(commands)
    queries = commands.group("query", "Run a named query on a folder of tables.")
    for name, query in all_queries().items():
        parser = queries.add(name, _run_query, "data_dir", documented_by=query)
        parser.set_defaults(name=name)
        add_output_option(parser)

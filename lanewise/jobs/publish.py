"""Publish stored readings as messages for the streaming jobs or as points for a time-series store."""

import hashlib
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import schemas
from lanewise.folders import iter_data_files
from lanewise.functions.line_protocol import (
    float_field,
    integer_field,
    point,
    tag,
    text_field,
)
from lanewise.functions.numbers import parse_number
from lanewise.functions.payloads import encode_payload, parse_payload
from lanewise.sinks.points import Sender, write_points
from lanewise.sinks.topics import send_messages
from lanewise.sources.kafka import Topic
from lanewise.sources.tables import read_table, repartition_if_small, table_path
from lanewise.workspace import new_folder_path

READING_MEASUREMENT = "vehicle_reading"
NANOS_PER_SECOND = 1_000_000_000

# Simulation times above this limit (about 30 years) are treated as missing.
MAX_TIMESTAMP_SECONDS = 1e9


def publish_readings(
    spark: SparkSession,
    path: str,
    destination: str | Topic,
    start: datetime | None = None,
) -> None:
    """Publish each row of a compact readings file as one JSON message, without validating or modifying it.

    If `start` is given, the record timestamp is `start` plus the simulation time (0 if missing or invalid), so
    windows follow simulation time regardless of the publish rate. A naive `start` is treated as UTC.
    """
    columns = [encode_payload().alias("payload")]
    if start:
        sim_time = parse_number(F.col("timestep_time"))
        elapsed = (
            F.when(sim_time.between(0, MAX_TIMESTAMP_SECONDS), sim_time)
            .otherwise(0)
            .cast("decimal(30, 18)")
        )
        start_micros = F.unix_micros(
            F.lit(start if start.tzinfo else start.replace(tzinfo=UTC))
        )
        columns.append(
            F.timestamp_micros(start_micros + (elapsed * 1_000_000).cast("long")).alias(
                "sent_at"
            )
        )
    send_messages(
        read_table(spark, path, schemas.READING_TEXT).select(*columns), destination
    )


def build_history_points(labelled: DataFrame) -> DataFrame:
    """Build one line-protocol `point` per vehicle and second, tagged by vehicle and stamped with simulation time."""
    location = text_field("location_id", F.col("location_id"))
    float_fields = [float_field(name, F.col(name)) for name in schemas.READING_NUMBERS]
    fields = [
        *float_fields,
        location,
        integer_field("pollution_index", F.col("pollution_index")),
    ]
    field_count = sum(
        F.isnotnull(name).cast("int")
        for name in schemas.LABELLED.names
        if name != "vehicle_id"
    )
    time_nanos = F.col("timestep_time") * NANOS_PER_SECOND
    return labelled.distinct().select(
        *schemas.READING_KEY,
        time_nanos.alias("point_time"),
        field_count.alias("field_count"),
        location.alias("location_field"),
        point(
            READING_MEASUREMENT,
            [tag("vehicle_id", F.col("vehicle_id"))],
            fields,
            time_nanos,
        ).alias("point"),
    )


def _digest(value: object) -> str:
    return hashlib.sha256(str(value).encode()).hexdigest()[:16]


def export_points(
    spark: SparkSession, path: str, destination: str | Sender
) -> DataFrame:
    """Export a file of labelled readings as points. Idempotent as long as the file is unchanged."""
    points = build_history_points(read_table(spark, path, schemas.LABELLED))
    write_points(
        points,
        destination,
        f"history-{_digest(path)}",
        edition=_digest(sorted(iter_data_files(spark, path))),
    )
    return points


def publish_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all compact readings and return each payload with its decoded fields."""
    folder = new_folder_path(spark, "topic")
    publish_readings(spark, table_path(data_dir, "readings"), folder)
    messages = repartition_if_small(read_table(spark, folder, schemas.MESSAGES), folder)
    return messages.withColumn("fields", parse_payload(F.col("payload"))).select(
        "payload", "fields.*"
    )


def export_time_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled readings as line-protocol points for backfilling a time-series store."""
    return export_points(
        spark,
        table_path(data_dir, "labelled_readings"),
        new_folder_path(spark, "points"),
    )

"""Builders for small test tables and messages."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise import schemas
from lanewise.functions.payloads import wire_name

START = datetime(2025, 3, 10, 8, 58)


def at(seconds: float) -> datetime:
    """Return `START` plus `seconds` as a naive UTC datetime, matching `collect_rows`. The hour rolls over at 120."""
    return START + timedelta(seconds=seconds)


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table with the given schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: StructType = schemas.OBSERVATIONS,
) -> DataFrame:
    """Build a DataFrame from `rows` with the given schema."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[Mapping], schema: StructType) -> str:
    """Write the rows to a single Parquet file atomically, as a streaming file source requires."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(arrow_table(rows, schema), temp_path)
    return str(temp_path.rename(path))


def make_observation(vehicle: str | None, second: float, **measures) -> dict:
    """Build an observation row. Pass measures without their `vehicle_` prefix."""
    prefixed_measures = {
        name if name == "sim_hour" else f"vehicle_{name}": value
        for name, value in measures.items()
    }
    return {"vehicle_id": vehicle, "timestep_time": second, **prefixed_measures}


def make_raw_message(offset: int, second: float, payload: str | None) -> dict:
    """Build a message with a raw payload, sent `second` seconds after `START`."""
    return {
        "msg_offset": offset,
        "sent_at": at(second).replace(tzinfo=UTC),
        "payload": payload,
    }


def make_message(offset: int, second: float, **fields) -> dict:
    """Build a message whose JSON payload holds the given reading columns as strings."""
    return make_raw_message(
        offset,
        second,
        json.dumps({wire_name(name): str(value) for name, value in fields.items()}),
    )

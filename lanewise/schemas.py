"""Schemas of the telemetry tables, declared explicitly to avoid an extra scan for schema inference."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string. Unlike `StructType.toDDL`, this doesn't require an active session."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


# Deduplication key. A vehicle reports once per second, so rows with the same key are duplicates.
READING_KEY = ("vehicle_id", "timestep_time")

# The motion log. Speed is in m/s, x and y are longitude and latitude, pos is metres along the lane.
MOTION = StructType(
    _fields(
        timestep_time=DOUBLE,
        vehicle_acceleration=DOUBLE,
        vehicle_angle=DOUBLE,
        vehicle_distance=DOUBLE,
        vehicle_id=TEXT,
        vehicle_lane=TEXT,
        vehicle_odometer=DOUBLE,
        vehicle_pos=DOUBLE,
        vehicle_poslat=DOUBLE,
        vehicle_signals=INT,
        vehicle_slope=DOUBLE,
        vehicle_speed=DOUBLE,
        vehicle_type=TEXT,
        vehicle_x=DOUBLE,
        vehicle_y=DOUBLE,
    )
)

# Additional columns from the emission log. Pollutants and fuel are in mg per second, noise in dB.
EMISSION_MEASURES = StructType(
    _fields(
        vehicle_co=DOUBLE,
        vehicle_co2=DOUBLE,
        vehicle_hc=DOUBLE,
        vehicle_nox=DOUBLE,
        vehicle_pmx=DOUBLE,
        vehicle_eclass=TEXT,
        vehicle_electricity=DOUBLE,
        vehicle_fuel=DOUBLE,
        vehicle_noise=DOUBLE,
        vehicle_route=TEXT,
        vehicle_waiting=DOUBLE,
    )
)

EMISSION = StructType(
    _fields(timestep_time=DOUBLE, vehicle_id=TEXT) + EMISSION_MEASURES.fields
)

OBSERVATIONS = StructType(
    MOTION.fields + EMISSION_MEASURES.fields + _fields(sim_hour=DOUBLE)
)

# Compact reading schema for message payloads. Speed is in km/h.
READING = StructType(
    _fields(
        timestep_time=DOUBLE,
        vehicle_id=TEXT,
        vehicle_speed=DOUBLE,
        vehicle_x=DOUBLE,
        vehicle_y=DOUBLE,
        vehicle_co=DOUBLE,
        vehicle_co2=DOUBLE,
        vehicle_hc=DOUBLE,
        vehicle_pmx=DOUBLE,
        vehicle_noise=DOUBLE,
        vehicle_waiting=DOUBLE,
        location_id=TEXT,
    )
)
READING_COLUMNS = tuple(READING.names)
READING_NUMBERS = tuple(field.name for field in READING if field.dataType == DOUBLE)

READING_TEXT = StructType([StructField(name, TEXT) for name in READING_COLUMNS])

LABELLED = StructType(
    _fields(timestep_time=LONG) + READING.fields[1:] + _fields(pollution_index=INT)
)

MESSAGES = StructType(_fields(msg_offset=LONG, sent_at=TIMESTAMP, payload=TEXT))

# The topic to which vehicles publish end-of-trip events.
TRIP_ENDS = StructType(_fields(end_offset=LONG, sent_at=TIMESTAMP, vehicle_id=TEXT))

# Minimal schema for dense traffic simulations: each vehicle's lane, position and speed.
TRACKS = StructType(
    _fields(
        timestep_time=DOUBLE,
        vehicle_id=TEXT,
        vehicle_lane=TEXT,
        vehicle_pos=DOUBLE,
        vehicle_speed=DOUBLE,
    )
)

DELIVERED_LINES = StructType(
    _fields(file_id=LONG, line_no=LONG, arrived_at=TIMESTAMP, line_text=TEXT)
)

AREA_REQUESTS = StructType(
    _fields(
        request_id=LONG,
        center_x=DOUBLE,
        center_y=DOUBLE,
        area_size=TEXT,
        period_start=DOUBLE,
        period_length=DOUBLE,
    )
)

TABLES = {
    "observations": OBSERVATIONS,
    "observation_lines": DELIVERED_LINES,
    "motion_export": MOTION,
    "emission_export": EMISSION,
    "readings": READING_TEXT,
    "labelled_readings": LABELLED,
    "messages": MESSAGES,
    "area_requests": AREA_REQUESTS,
    "rush_tracks": TRACKS,
    "trip_ends": TRIP_ENDS,
}

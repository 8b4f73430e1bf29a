"""Area, lane and congestion reports, plus extracts for further analysis. All read Parquet or CSV observations."""

from dataclasses import astuple
from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.clock import Period
from lanewise.functions.geo import CITY_CENTRE, EAST_CENTRE, Area
from lanewise.plans.areas import motion_statistics, select_area
from lanewise.plans.congestion import (
    BUSIEST_LANE,
    LONGEST_WAITING_HOUR,
    LONGEST_WAITING_LANE,
    congestion_findings,
)
from lanewise.plans.lanes import POSITION_COLUMNS, SPEED_COLUMNS, lane_statistics
from lanewise.schemas import OBSERVATIONS
from lanewise.sinks.tables import replace_csv
from lanewise.sources.tables import read_table, table_path
from lanewise.workspace import materialize, new_folder_path

MAX_PRINTED_ROWS = 30

# Use a very large width instead of disabling truncation so that `show` keeps columns right-aligned.
UNLIMITED_COLUMN_WIDTH = 2**31 - 1


class ReportMode(IntEnum):
    """Report types, selected by mode number."""

    AREA = 1
    LANES = 2
    CONGESTION = 3


def _print_table(title: str, df: DataFrame, limit: int | None = None) -> None:
    print(title)
    df.show(limit or df.count(), truncate=UNLIMITED_COLUMN_WIDTH)


def print_area_report(
    spark: SparkSession, path: str, area: Area, period: Period | None = None
) -> DataFrame:
    """Print and return speed, heading and position statistics for an area and, optionally, a period."""
    observations = read_table(spark, path, OBSERVATIONS, period)
    report = materialize(motion_statistics(select_area(observations, area, period)))
    period_suffix = (
        f" between seconds {period.start:g} and {period.end:g}" if period else ""
    )
    _print_table(
        f"Traffic in the {area.size} square around ({area.x}, {area.y}){period_suffix}",
        report,
    )
    return report


def print_lane_report(spark: SparkSession, path: str) -> DataFrame:
    """Print the first rows of the per-lane speed and position tables, and return the full report."""
    report = materialize(lane_statistics(read_table(spark, path, OBSERVATIONS)))
    _print_table(
        "Speed by lane, in m/s",
        report.select("vehicle_lane", *SPEED_COLUMNS),
        MAX_PRINTED_ROWS,
    )
    _print_table(
        "Position by lane, in m",
        report.select("vehicle_lane", *POSITION_COLUMNS),
        MAX_PRINTED_ROWS,
    )
    return report


def print_congestion_report(spark: SparkSession, path: str) -> DataFrame:
    """Print and return the lane and hour with the longest mean waiting time, and each hour's busiest lanes."""
    report = materialize(congestion_findings(read_table(spark, path, OBSERVATIONS)))
    sections = [
        (
            "Lane with the longest mean waiting",
            LONGEST_WAITING_LANE,
            ["vehicle_lane", "mean_waiting"],
        ),
        (
            "Hour with the longest mean waiting",
            LONGEST_WAITING_HOUR,
            ["sim_hour", "mean_waiting"],
        ),
        (
            "Busiest lane of each hour",
            BUSIEST_LANE,
            ["sim_hour", "vehicle_lane", "max_count"],
        ),
    ]
    for title, finding, columns in sections:
        _print_table(
            title,
            report.filter(F.col("finding") == finding)
            .select(*columns)
            .orderBy(*columns),
        )
    return report


def run_report(
    spark: SparkSession,
    path: str,
    mode: int,
    x: float | None = None,
    y: float | None = None,
    size: str = "SMALL",
    start: float | None = None,
    length: float | None = None,
) -> DataFrame:
    """Print and return the report selected by `mode`. The period is ignored unless `start` and `length` are both set."""
    mode = ReportMode(mode)
    if mode is ReportMode.LANES:
        return print_lane_report(spark, path)
    if mode is ReportMode.CONGESTION:
        return print_congestion_report(spark, path)
    if x is None or y is None:
        raise ValueError("the area report needs the x and y of its centre")
    period = None if start is None or length is None else Period(start, length)
    return print_area_report(spark, path, Area(x, y, size), period)


def write_extract(
    spark: SparkSession,
    path: str,
    destination: str,
    area: Area,
    period: Period | None = None,
) -> DataFrame:
    """Write the observations for an area and period to a CSV directory that the reports can read."""
    extract_df = select_area(
        read_table(spark, path, OBSERVATIONS, period), area, period
    )
    replace_csv(extract_df, destination)
    return extract_df


def area_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the area report for the small square east of the centre, over the whole simulation."""
    return run_report(
        spark,
        table_path(data_dir, "observations"),
        ReportMode.AREA,
        *astuple(EAST_CENTRE),
    )


def area_period_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the area report for the city centre, over the 54 seconds after second 300."""
    path = table_path(data_dir, "observations")
    return run_report(
        spark, path, ReportMode.AREA, *astuple(CITY_CENTRE), start=300, length=54
    )


def lane_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speed and position statistics for every lane."""
    return run_report(spark, table_path(data_dir, "observations"), ReportMode.LANES)


def congestion_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lane and hour with the longest mean waiting time, and the busiest lane per hour."""
    return run_report(
        spark, table_path(data_dir, "observations"), ReportMode.CONGESTION
    )


def extract_area_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city centre observations for the two hours after second 300."""
    path = table_path(data_dir, "observations")
    destination = new_folder_path(spark, "extract")
    return write_extract(spark, path, destination, CITY_CENTRE, Period(300, 7200))

"""Prepare the wide, compact and labelled tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise import schemas
from lanewise.functions.clock import second_index
from lanewise.functions.nulls import all_not_null, or_zero
from lanewise.functions.pollution import SCORE_TERMS
from lanewise.plans.readings import pair_logs, to_compact, with_labels, with_numbers
from lanewise.plans.seconds import POSITION, vehicle_seconds
from lanewise.sinks.tables import replace_csv, split_and_replace_hours, replace_table
from lanewise.sources.tables import read_table, read_text_readings, table_path
from lanewise.workspace import materialize, new_folder_path

# Columns that compact readings need from each log.
MOTION_MEASURES = ("vehicle_speed", *POSITION)
EMISSION_MEASURES = (*SCORE_TERMS, "vehicle_waiting")


def write_observations(
    spark: SparkSession, motion_path: str, emission_path: str, folder: str
) -> DataFrame:
    """Join the motion and emission logs into `<folder>/observations` and return that table.

    Emission rows with no matching motion row go to `<folder>/unmatched_emissions`. In both tables, only the
    hour partitions covered by the logs are overwritten.
    """
    motion = read_table(spark, motion_path, schemas.MOTION).filter(
        all_not_null("vehicle_id")
    )
    emission = read_table(spark, emission_path, schemas.EMISSION).filter(
        all_not_null("vehicle_id")
    )
    is_matched = all_not_null("motion_rows").alias("matched")
    joined = pair_logs(motion, emission).select(*schemas.OBSERVATIONS.names, is_matched)
    split_and_replace_hours(
        joined, "matched", f"{folder}/observations", f"{folder}/unmatched_emissions"
    )
    return read_table(spark, f"{folder}/observations", schemas.OBSERVATIONS)


def write_compact(spark: SparkSession, path: str, destination: str) -> DataFrame:
    """Write one compact reading per vehicle and second as CSV for publishing, and return the readings."""
    observations = read_table(spark, path, schemas.OBSERVATIONS)
    readings = to_compact(
        vehicle_seconds(observations, *MOTION_MEASURES, *EMISSION_MEASURES)
    )
    replace_csv(readings, destination)
    return readings


def write_labelled(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Label a file of compact readings and return all its rows.

    Training-ready rows go to `<folder>/labelled`. Rows missing a pollution score input go to `<folder>/unlabelled`.
    """
    readings = materialize(with_labels(with_numbers(read_text_readings(spark, path))))
    labelled = readings.filter(all_not_null("label")).withColumn(
        "timestep_time", second_index()
    )
    replace_table(labelled.select(*schemas.LABELLED.names), f"{folder}/labelled")
    replace_table(
        readings.filter(F.isnull("label")).select(*schemas.READING_COLUMNS),
        f"{folder}/unlabelled",
    )
    return readings


def count_dropped_rows(joined: DataFrame) -> dict[str, int]:
    """Count the rows dropped at each stage between `pair_logs` and the labelled table, and the rows retained.

    The first three counts are input rows from both logs; the rest are joined pairs.
    """
    source_row_count = or_zero("motion_rows") + or_zero("emission_rows")
    has_vehicle_id = all_not_null("vehicle_id")
    is_matched = all_not_null("motion_rows", "emission_rows")
    has_position = all_not_null(*POSITION)
    has_score = all_not_null(*SCORE_TERMS)
    counts = joined.agg(
        or_zero(F.sum(F.when(~has_vehicle_id, source_row_count))).alias("no_vehicle"),
        or_zero(
            F.sum(F.when(has_vehicle_id, source_row_count - 1 - is_matched.cast("int")))
        ).alias("repeated"),
        F.count_if(has_vehicle_id & ~is_matched).alias("no_partner"),
        F.count_if(is_matched & ~has_position).alias("no_position"),
        F.count_if(is_matched & has_position & ~has_score).alias("no_score"),
        F.count_if(has_position & has_score).alias("kept"),
    )
    return counts.first().asDict()


def compute_class_balance(labelled: DataFrame) -> DataFrame:
    """Compute row count, distinct vehicles, mean speed and class share per pollution level within each location."""
    class_stats = labelled.groupBy("location_id", "pollution_index").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.avg("vehicle_speed").alias("avg_speed"),
    )
    location_total = F.sum("row_count").over(Window.partitionBy("location_id"))
    return class_stats.withColumn("class_share", F.col("row_count") / location_total)


def write_training_table(
    spark: SparkSession, motion_path: str, emission_path: str, destination: str
) -> DataFrame:
    """Write a labelled table directly from the two logs, print dropped row counts, and return the table."""
    motion = read_table(spark, motion_path, schemas.MOTION).select(
        *schemas.READING_KEY, *MOTION_MEASURES
    )
    emission = read_table(spark, emission_path, schemas.EMISSION).select(
        *schemas.READING_KEY, *EMISSION_MEASURES
    )
    joined = materialize(pair_logs(motion, emission))
    complete = joined.filter(all_not_null(*POSITION, *SCORE_TERMS))
    labelled = replace_table(
        with_labels(to_compact(complete)).select(*schemas.LABELLED.names), destination
    )
    for stage, row_count in count_dropped_rows(joined).items():
        print(f"{stage:<12}{row_count:>15,}")
    return labelled


def _log_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "motion_export"), table_path(
        data_dir, "emission_export"
    )


def combine_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide observation table from the motion and emission logs."""
    return write_observations(
        spark, *_log_paths(data_dir), new_folder_path(spark, "combined")
    )


def prepare_compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert observations to compact readings, with speed in km/h and a grid cell as the location."""
    return write_compact(
        spark, table_path(data_dir, "observations"), new_folder_path(spark, "compact")
    )


def label_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a pollution score, level and binary label to every compact reading."""
    return write_labelled(
        spark, table_path(data_dir, "readings"), new_folder_path(spark, "labels")
    )


def exports_to_labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training table from the two logs and return its class balance by location."""
    return compute_class_balance(
        write_training_table(
            spark, *_log_paths(data_dir), new_folder_path(spark, "training")
        )
    )

"""Data quality checks to run before reporting or model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from lanewise.functions.nulls import all_not_null, or_zero
from lanewise.schemas import READING_KEY
from lanewise.sources.tables import load


def _cell_struct(position: int, field: StructField) -> Column:
    value, null = F.col(field.name), F.lit(None)
    text, number = (
        (value, null) if isinstance(field.dataType, StringType) else (null, value)
    )
    return F.struct(
        F.lit(position).alias("position"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute the row count, null count, exact distinct count, min and max of each string or numeric column.

    For strings, min and max refer to length. Value counts for all columns take one scan and one shuffle,
    with duplicate values combined before the shuffle.
    """
    unpivoted = table.select(
        F.inline(
            F.array(*(_cell_struct(*column) for column in enumerate(table.schema)))
        )
    )
    value_or_length = F.coalesce("number", F.char_length("text"))
    profiles = (
        unpivoted.groupBy("position", "text", "number")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(value_or_length.isNull(), F.col("count"))).alias("null_count"),
            F.count(value_or_length).alias("distinct_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )
    column_names = table.sparkSession.tvf.posexplode(F.lit(table.columns)).toDF(
        "position", "column_name"
    )
    counts = [
        or_zero(name).alias(name)
        for name in ("row_count", "null_count", "distinct_count")
    ]
    return column_names.join(profiles, "position", "left").select(
        "column_name", *counts, "min_value", "max_value"
    )


def reconcile_logs(motion: DataFrame, emission: DataFrame) -> DataFrame:
    """Count the seconds in both logs, the seconds in only one log, and the duplicate rows for each vehicle."""
    combined = motion.select(*READING_KEY, F.lit(True).alias("is_motion")).union(
        emission.select(*READING_KEY, F.lit(False))
    )
    coverage = (
        combined.filter(all_not_null("vehicle_id"))
        .groupBy(*READING_KEY)
        .agg(
            F.bool_or("is_motion").alias("in_motion"),
            F.bool_or(~F.col("is_motion")).alias("in_emission"),
            F.count("*").alias("row_count"),
        )
    )
    in_motion = F.col("in_motion")
    in_emission = F.col("in_emission")
    return coverage.groupBy("vehicle_id").agg(
        F.count_if(in_motion & in_emission).alias("matched"),
        F.count_if(~in_emission).alias("motion_only"),
        F.count_if(~in_motion).alias("emission_only"),
        F.min(F.when(in_motion != in_emission, F.col("timestep_time"))).alias(
            "first_unmatched"
        ),
        (F.sum("row_count") - F.count_if(in_motion) - F.count_if(in_emission)).alias(
            "repeated_rows"
        ),
    )


def profile_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 27 observation columns."""
    return profile_columns(load(spark, data_dir, "observations"))


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the seconds covered by the motion and emission logs for each vehicle."""
    return reconcile_logs(
        load(spark, data_dir, "motion_export"), load(spark, data_dir, "emission_export")
    )

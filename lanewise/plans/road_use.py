"""Road planning metrics: peak demand, stop penalties and lane changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import HOUR
from lanewise.functions.nulls import or_zero
from lanewise.functions.numbers import floor_to
from lanewise.functions.traffic import (
    LEFT_INDICATOR,
    RIGHT_INDICATOR,
    is_standing,
    lane_number,
)
from lanewise.operators.ranking import first_per_key
from lanewise.plans.roads import (
    follows_directly,
    passages,
    road_seconds,
    starts_passage,
)
from lanewise.plans.seconds import track_window
from lanewise.sources.tables import load

QUARTER_HOUR = HOUR // 4


def peak_hours(observations: DataFrame) -> DataFrame:
    """Find each road's peak hour: the four consecutive 15-minute intervals with the most vehicle entries.

    Ties are broken by the earliest start. The peak hour factor is the hourly volume divided by four times the
    peak 15-minute volume: 1 for uniform demand, and 0.25 if it all falls in one interval. The required road
    capacity is the hourly volume divided by this factor.
    """
    interval_start = floor_to(F.col("timestep_time"), QUARTER_HOUR).alias("peak_start")
    hour_window = (
        Window.partitionBy("road")
        .orderBy("peak_start")
        .rangeBetween(0, HOUR - QUARTER_HOUR)
    )
    volumes = {
        "hour_volume": F.sum("count").over(hour_window),
        "quarter_volume": F.max("count").over(hour_window),
    }
    rolling_volumes = (
        passages(observations)
        .groupBy("road", interval_start)
        .count()
        .withColumns(volumes)
        .drop("count")
    )
    peaks = first_per_key(
        rolling_volumes, ["road"], [F.desc("hour_volume"), "peak_start"]
    )
    return peaks.withColumn(
        "peak_hour_factor", F.col("hour_volume") / (4 * F.col("quarter_volume"))
    )


def _complete_passages(observations: DataFrame) -> DataFrame:
    """Return passages with their `seconds`, `co2` and `stopped` flag, excluding each trip's first and last."""
    passage_window = Window.partitionBy("vehicle_id").orderBy("passage")
    return (
        road_seconds(observations, "vehicle_speed", "vehicle_co2", "vehicle_eclass")
        .withColumn("passage", F.count_if(starts_passage()).over(track_window()))
        .groupBy("vehicle_id", "passage", "road")
        .agg(
            F.min("timestep_time").alias("entered"),
            F.min("vehicle_eclass").alias("vehicle_eclass"),
            F.avg("vehicle_co2").alias("co2_rate"),
            (F.count_if(is_standing()) > 0).alias("stopped"),
        )
        .withColumn(
            "seconds", F.lead("entered").over(passage_window) - F.col("entered")
        )
        .withColumn("co2", F.col("co2_rate") * F.col("seconds"))
        .filter((F.col("passage") > 1) & F.isnotnull("co2"))
    )


def cost_of_stops(observations: DataFrame) -> DataFrame:
    """Compute the extra seconds and grams of CO2 for passages with a stop versus those without, per road.

    Passages are compared within an emission class to control for fleet composition. Only classes with both
    kinds of passage are included, weighted by their number of stopped passages. `avoidable_co2_g` is the CO2
    these classes would have saved if no vehicle had stopped.
    """
    stopped = F.col("stopped")
    stopped_count = F.col("stopped_passages")

    def compute_stop_penalty(measure: str) -> Column:
        return F.avg(F.when(stopped, F.col(measure))) - F.avg(
            F.when(~stopped, F.col(measure))
        )

    class_penalties = (
        _complete_passages(observations)
        .groupBy("road", "vehicle_eclass")
        .agg(
            F.count_if(~stopped).alias("free_passages"),
            F.count_if(stopped).alias("stopped_passages"),
            compute_stop_penalty("seconds").alias("seconds"),
            (compute_stop_penalty("co2") / 1000).alias("grams"),
        )
    )
    return (
        class_penalties.filter(F.isnotnull("seconds"))
        .groupBy("road")
        .agg(
            F.sum("free_passages").alias("free_passages"),
            F.sum(stopped_count).alias("stopped_passages"),
            (F.sum(stopped_count * F.col("seconds")) / F.sum(stopped_count)).alias(
                "extra_seconds"
            ),
            (F.sum(stopped_count * F.col("grams")) / F.sum(stopped_count)).alias(
                "extra_co2_g"
            ),
            F.sum(stopped_count * F.col("grams")).alias("avoidable_co2_g"),
        )
    )


def lane_changes(observations: DataFrame) -> DataFrame:
    """Count lane changes per road, with the rate per km driven and the number of unsignalled changes.

    Roads without lane changes are omitted. Lanes are numbered from the right. A change is `unsignalled` if
    the matching indicator is known to be off in both the second before and the second after it.
    """
    lane_no = F.col("lane_number")
    signals = F.col("vehicle_signals")
    lane_delta = F.when(
        follows_directly() & ~starts_passage(),
        lane_no - F.lag(lane_no).over(track_window()),
    )
    seconds = road_seconds(
        observations,
        lane_number("vehicle_lane").alias("lane_number"),
        signals,
        "vehicle_speed",
    )
    indicator_mask = F.when(F.col("shift") > 0, LEFT_INDICATOR).when(
        F.col("shift") < 0, RIGHT_INDICATOR
    )
    change_count = F.col("to_left") + F.col("to_right")
    return (
        seconds.withColumns(
            {
                "shift": lane_delta,
                "shown": signals.bitwiseOR(F.lag(signals).over(track_window())),
            }
        )
        .groupBy("road")
        .agg(
            F.count_if(F.col("shift") > 0).alias("to_left"),
            F.count_if(F.col("shift") < 0).alias("to_right"),
            F.count_if(F.col("shown").bitwiseAND(indicator_mask) == 0).alias(
                "unsignalled"
            ),
            (or_zero(F.sum("vehicle_speed")) / 1000).alias("km"),
        )
        .filter(change_count > 0)
        .withColumn("changes_per_km", F.try_divide(change_count, "km"))
    )


def peak_hour_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each road's peak hour, peak volume and peak hour factor."""
    return peak_hours(load(spark, data_dir, "observations"))


def stop_co2_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time and CO2 penalty of stops per road, to identify candidates for signal coordination."""
    return cost_of_stops(load(spark, data_dir, "observations"))


def lane_change_signalling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lane changes per road and how many were unsignalled."""
    return lane_changes(load(spark, data_dir, "observations"))

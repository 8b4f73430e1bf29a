"""Road travel times, turning movements and frequent corridors.

A passage is a run of consecutive readings of a vehicle on one road; time gaps don't end it. A move is a
transition between roads in two readings exactly one second apart, which confirms that the roads are connected.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions.nulls import all_not_null
from lanewise.functions.traffic import road_of
from lanewise.operators.percentiles import distribution, percentile
from lanewise.operators.ranking import top_overall
from lanewise.plans.seconds import track_window, vehicle_tracks
from lanewise.sources.tables import load


def follows_directly() -> Column:
    """Check whether the vehicle's previous row is exactly one second earlier."""
    return F.col("timestep_time") - F.lag("timestep_time").over(track_window()) == 1


def road_seconds(
    observations: DataFrame, *columns: Column | str, keep_lane: bool = False
) -> DataFrame:
    """Return vehicle-seconds with a known `road`, adding `road_before` and, if the row completes a move, `from_road`.

    With `keep_lane`, the result also includes `vehicle_lane`, which is shuffled instead of the road.
    """
    road = road_of("vehicle_lane").alias("road")
    previous_road = F.lag("road").over(track_window())
    is_move = follows_directly() & (previous_road != F.col("road"))
    if keep_lane:
        seconds = vehicle_tracks(
            observations, "vehicle_lane", *columns, filled=["vehicle_lane"]
        ).select("*", road)
    else:
        seconds = vehicle_tracks(observations, road, *columns, filled=["vehicle_lane"])
    return seconds.withColumns(
        {"road_before": previous_road, "from_road": F.when(is_move, previous_road)}
    )


def starts_passage() -> Column:
    """Check whether a `road_seconds` row is the first of a passage."""
    return ~F.col("road").eqNullSafe(F.col("road_before"))


def passages(observations: DataFrame) -> DataFrame:
    """Return the first `road_seconds` row of each passage."""
    return road_seconds(observations).filter(starts_passage())


def travel_times(observations: DataFrame) -> DataFrame:
    """Compute travel time statistics per road. A trip's first and last passages are partial and are excluded."""
    duration = F.lead("timestep_time").over(track_window()) - F.col("timestep_time")
    timed_passages = passages(observations).withColumn("seconds", duration.cast("long"))
    time_distribution = distribution(
        timed_passages.filter(all_not_null("road_before")), ["road"], "seconds"
    )
    return time_distribution.groupBy("road").agg(
        F.sum("occurrences").alias("passages"),
        F.min("seconds").alias("min_seconds"),
        (F.sum(F.col("seconds") * F.col("occurrences")) / F.sum("occurrences")).alias(
            "avg_seconds"
        ),
        F.max("seconds").alias("max_seconds"),
        percentile("seconds", 50).alias("p50_seconds"),
        percentile("seconds", 95).alias("p95_seconds"),
    )


def turn_counts(observations: DataFrame) -> DataFrame:
    """Count moves per road pair, with their share of the source road's outgoing moves and mean entry speed."""
    turns = (
        road_seconds(observations, "vehicle_speed")
        .filter(all_not_null("from_road"))
        .groupBy("from_road", F.col("road").alias("to_road"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.avg("vehicle_speed").alias("avg_entry_speed"),
        )
    )
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_road"))
    return turns.select(
        "from_road",
        "to_road",
        "moves",
        "vehicles",
        share.alias("share"),
        "avg_entry_speed",
    )


def top_corridors(observations: DataFrame, length: int = 3, n: int = 100) -> DataFrame:
    """Return the top `n` sequences of `length` consecutive roads by distinct vehicle count."""
    road_cols = {
        f"road_{offset + 1}": F.lead("road", offset).over(track_window())
        for offset in range(length)
    }
    corridors = (
        passages(observations)
        .withColumns(road_cols)
        .filter(all_not_null(*road_cols))
        .groupBy(*road_cols)
        .agg(
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.count("*").alias("traversals"),
        )
    )
    ranked = top_overall(
        corridors, [F.desc("vehicles"), F.desc("traversals"), *road_cols], n
    )
    return ranked.select("rank", *corridors.columns)


def road_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report travel times and their variability per road."""
    return travel_times(load(spark, data_dir, "observations"))


def turning_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each road's outgoing traffic splits across its downstream roads."""
    return turn_counts(load(spark, data_dir, "observations"))


def frequent_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 three-road sequences by distinct vehicle count."""
    return top_corridors(load(spark, data_dir, "observations"))

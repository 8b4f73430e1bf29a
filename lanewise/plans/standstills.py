"""Clustering of standing vehicles into spatiotemporal traffic jams and recurring stop sites."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.clock import minute_index
from lanewise.functions.geo import fine_cell
from lanewise.functions.grids import forward_offsets, explode_offsets
from lanewise.functions.traffic import is_standing
from lanewise.operators.components import connected_components
from lanewise.operators.density import density_clusters
from lanewise.plans.seconds import POSITION, vehicle_seconds
from lanewise.sources.tables import load
from lanewise.workspace import materialize

BOX_KEY = ("minute", "cell_x", "cell_y")


def _standing_time(observations: DataFrame, *group_cols: Column) -> DataFrame:
    """Count standing `seconds` per vehicle and `group_cols`. The result is materialized as clustering reuses it."""
    seconds_df = vehicle_seconds(
        observations.filter(is_standing()), *group_cols, filled=POSITION
    ).drop("timestep_time")
    return materialize(
        seconds_df.groupBy(*seconds_df.columns).agg(F.count("*").alias("seconds"))
    )


def _standing_totals() -> list[Column]:
    return [
        F.sum("seconds").alias("standing_seconds"),
        F.count_distinct("vehicle_id").alias("vehicles"),
    ]


def _find_adjacent_boxes(boxes_df: DataFrame) -> DataFrame:
    offset = F.col("step")
    neighbours_df = boxes_df.withColumn(
        "step", explode_offsets(forward_offsets(len(BOX_KEY)))
    ).select(
        F.col("node").alias("src"),
        *(
            (F.col(axis) + offset[index]).alias(axis)
            for index, axis in enumerate(BOX_KEY)
        ),
    )
    return neighbours_df.join(boxes_df.withColumnRenamed("node", "dst"), list(BOX_KEY))


def trace_jams(observations: DataFrame, min_seconds: int = 10) -> DataFrame:
    """Return one row per traffic jam, identified by its first box.

    A box is one fine-grid cell during one minute. It is jammed if its total standing time is at least
    `min_seconds`. A jam is a connected component of jammed boxes that are adjacent in space or time.
    """
    dwell_df = _standing_time(
        observations, minute_index().alias("minute"), *fine_cell()
    )
    totals_df = (
        dwell_df.groupBy(*BOX_KEY)
        .agg(F.sum("seconds").alias("seconds"))
        .filter(F.col("seconds") >= min_seconds)
    )
    jammed_df = materialize(
        totals_df.select(*BOX_KEY, F.concat_ws("_", *BOX_KEY).alias("node"))
    )
    labelled_df = jammed_df.join(
        connected_components(_find_adjacent_boxes(jammed_df)), "node", "left"
    )
    boxes_df = labelled_df.select(
        *BOX_KEY, F.coalesce("component", "node").alias("jam")
    )

    extents_df = boxes_df.groupBy("jam").agg(
        F.min(
            F.struct(F.col("minute").alias("first_minute"), "cell_x", "cell_y")
        ).alias("start"),
        F.max("minute").alias("last_minute"),
        F.count("*").alias("boxes"),
    )
    stats_df = (
        dwell_df.join(boxes_df, list(BOX_KEY)).groupBy("jam").agg(*_standing_totals())
    )
    return extents_df.join(stats_df, "jam").select(
        "start.*", "last_minute", "boxes", "standing_seconds", "vehicles"
    )


def find_stop_sites(
    observations: DataFrame, radius: float = 15, min_vehicles: int = 3
) -> DataFrame:
    """Return one row per recurring stop site, such as a traffic signal, identified by its westernmost point.

    A point belongs to a site if at least `min_vehicles` distinct vehicles have stopped within `radius`
    metres of it. Such points within `radius` of each other are clustered into the same site.
    """
    dwell_df = _standing_time(
        observations, F.col("vehicle_x").alias("x"), F.col("vehicle_y").alias("y")
    )
    points_df = density_clusters(
        dwell_df.withColumnRenamed("vehicle_id", "visitor"), radius, min_vehicles
    )

    extents_df = points_df.groupBy("cluster").agg(
        F.min(
            F.struct(F.col("x").alias("anchor_x"), F.col("y").alias("anchor_y"))
        ).alias("anchor"),
        F.count("*").alias("spots"),
    )
    centroid = [
        (F.sum(F.col(axis) * F.col("seconds")) / F.sum("seconds")).alias(
            f"center_{axis}"
        )
        for axis in "xy"
    ]
    stats_df = (
        dwell_df.join(points_df, ["x", "y"])
        .groupBy("cluster")
        .agg(*_standing_totals(), *centroid)
    )
    sites_df = extents_df.join(stats_df, "cluster")
    return sites_df.select(
        "anchor.*", "spots", "standing_seconds", "vehicles", "center_x", "center_y"
    )


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic jams, clustered across adjacent grid cells and minutes."""
    return trace_jams(load(spark, data_dir, "observations"))


def stop_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic signals and other recurring stop sites, inferred from standing vehicle positions."""
    return find_stop_sites(load(spark, data_dir, "observations"))

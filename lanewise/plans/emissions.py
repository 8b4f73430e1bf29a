"""Fleet emissions aggregated by location, vehicle class, driving phase and vehicle."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import hour_index
from lanewise.functions.geo import CITY_GRID, Grid, fine_cell
from lanewise.functions.grains import grain
from lanewise.functions.grids import neighbour_offsets, explode_offsets
from lanewise.functions.nulls import all_not_null, or_zero
from lanewise.functions.numbers import floor_to
from lanewise.functions.pollution import decibels, sum_pollution_terms, sound_energy
from lanewise.operators.ordered import rank_overall, running_sums
from lanewise.plans.seconds import POSITION, vehicle_seconds
from lanewise.sources.tables import load

# Maps each inventory column to its per-second measure, which is summed and divided by 1000 (e.g. mg to g).
INVENTORY_MEASURES = {
    "km": "vehicle_speed",
    "co2_g": "vehicle_co2",
    "co_g": "vehicle_co",
    "hc_g": "vehicle_hc",
    "nox_g": "vehicle_nox",
    "pmx_g": "vehicle_pmx",
    "fuel_g": "vehicle_fuel",
    "electricity_kwh": "vehicle_electricity",
}

# Maximum absolute acceleration, in m/s^2, that is classified as steady driving.
STEADY_ACCELERATION = 0.5


def pollution_by_location_and_hour(
    observations: DataFrame, grid: Grid = CITY_GRID
) -> DataFrame:
    """Aggregate pollution and noise per grid cell and hour.

    Includes each cell's share of the hourly pollution and its pollution in the previous hour. The noise level
    is derived from the mean sound energy. Window functions run after aggregation, on one row per cell and hour.
    """
    seconds = vehicle_seconds(
        observations,
        grid.location_id().alias("location_id"),
        sum_pollution_terms().alias("pollution"),
        "vehicle_noise",
        filled=POSITION,
    )
    cells = seconds.groupBy("location_id", hour_index().alias("hour_index")).agg(
        F.count("*").alias("vehicle_seconds"),
        F.sum("pollution").alias("pollution"),
        decibels(F.avg(sound_energy(F.col("vehicle_noise")))).alias("noise_level"),
    )
    hour_window = Window.partitionBy("hour_index")
    previous_hour_window = (
        Window.partitionBy("location_id").orderBy("hour_index").rangeBetween(-1, -1)
    )
    return cells.withColumns(
        {
            "hour_share": F.try_divide(
                "pollution", F.sum("pollution").over(hour_window)
            ),
            "previous_pollution": F.max("pollution").over(previous_hour_window),
        }
    )


def _with_block_aggregates(cells: DataFrame, *aggregations: Column) -> DataFrame:
    """Add aggregates over each cell and its non-empty neighbours by exploding every cell into its 3x3 block."""
    offset = F.col("step")
    centre_cell = F.when(offset == F.lit([0, 0]), F.struct(*cells.columns))
    blocks = (
        cells.withColumn("step", explode_offsets(neighbour_offsets(2)))
        .groupBy(
            (F.col("cell_x") + offset[0]).alias("block_x"),
            (F.col("cell_y") + offset[1]).alias("block_y"),
        )
        .agg(F.max(centre_cell).alias("cell"), F.struct(*aggregations).alias("block"))
    )
    return blocks.filter(all_not_null("cell")).select("cell.*", "block.*")


def pollution_peaks(observations: DataFrame) -> DataFrame:
    """Rank the local maxima: fine-grid cells whose 3x3 block is at least as polluted as every neighbour's."""
    seconds = vehicle_seconds(
        observations,
        *fine_cell(),
        sum_pollution_terms().alias("pollution"),
        filled=POSITION,
    )
    cells = seconds.groupBy("cell_x", "cell_y").agg(
        F.sum("pollution").alias("pollution")
    )
    blocks = _with_block_aggregates(
        cells,
        F.round(F.sum("pollution"), 2).alias("block_pollution"),
        F.count("*").cast("int").alias("block_cells"),
    )
    blocks_with_max = _with_block_aggregates(
        blocks, F.max("block_pollution").alias("highest_nearby")
    )
    peaks = blocks_with_max.filter(F.col("block_pollution") >= F.col("highest_nearby"))
    ranked = rank_overall(peaks, [F.desc("block_pollution"), "cell_x", "cell_y"])
    return ranked.select(*blocks.columns, F.col("rank").cast("int"))


def inventory_by_class(observations: DataFrame) -> DataFrame:
    """Roll up distance, emissions and energy by vehicle type and emission class, by type, and overall.

    CO2 per km uses only the rows where both speed and CO2 are non-null.
    """
    group_cols = ["vehicle_type", "vehicle_eclass"]
    has_co2_and_speed = all_not_null("vehicle_co2", "vehicle_speed")
    vehicle_totals = (
        vehicle_seconds(observations, *group_cols, *INVENTORY_MEASURES.values())
        .groupBy(*group_cols, "vehicle_id")
        .agg(
            *(F.sum(measure).alias(measure) for measure in INVENTORY_MEASURES.values()),
            F.sum(F.when(has_co2_and_speed, F.col("vehicle_co2"))).alias("rated_mg"),
            F.sum(F.when(has_co2_and_speed, F.col("vehicle_speed"))).alias(
                "rated_metres"
            ),
        )
    )
    totals = vehicle_totals.rollup(*group_cols).agg(
        grain("class", "type"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        *(
            (or_zero(F.sum(measure)) / 1000).alias(name)
            for name, measure in INVENTORY_MEASURES.items()
        ),
        F.try_divide(F.sum("rated_mg"), F.sum("rated_metres")).alias("co2_g_per_km"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def emission_curves(observations: DataFrame, band_width: int = 2) -> DataFrame:
    """Compute mean CO2 and NOx per emission class, speed band (m/s) and phase (braking, steady, accelerating)."""
    required_cols = [
        "vehicle_eclass",
        "vehicle_speed",
        "vehicle_acceleration",
        "vehicle_co2",
    ]
    acceleration = F.col("vehicle_acceleration")
    phase = (
        F.when(acceleration < -STEADY_ACCELERATION, "braking")
        .when(acceleration > STEADY_ACCELERATION, "accelerating")
        .otherwise("steady")
    )
    speed_band = floor_to(F.col("vehicle_speed"), band_width).try_cast("int")
    return (
        vehicle_seconds(
            observations, *required_cols, "vehicle_nox", filled=required_cols
        )
        .groupBy("vehicle_eclass", speed_band.alias("speed_band"), phase.alias("phase"))
        .agg(
            F.count("*").alias("vehicle_seconds"),
            F.avg("vehicle_co2").alias("avg_co2"),
            F.stddev_samp("vehicle_co2").alias("std_co2"),
            F.avg("vehicle_nox").alias("avg_nox"),
            F.try_divide(F.sum("vehicle_co2"), F.sum("vehicle_speed")).alias(
                "co2_g_per_km"
            ),
        )
    )


def heaviest_emitters(observations: DataFrame, percent: int = 50) -> DataFrame:
    """Return the smallest set of vehicles that accounts for `percent` of total CO2, ranked by descending CO2.

    Running totals use decimals so that the comparison is exact when a share equals the threshold.
    """
    vehicle_totals = (
        vehicle_seconds(observations, "vehicle_co2")
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("vehicle_seconds"),
            F.round(F.sum("vehicle_co2"), 2).alias("co2"),
        )
        .filter(F.col("co2") > 0)
    )
    vehicle_co2 = F.col("co2").cast("decimal(24, 2)")
    ranked = running_sums(
        vehicle_totals,
        [],
        [F.desc("co2"), "vehicle_id"],
        rank=F.lit(1),
        emitted=vehicle_co2,
    )
    cumulative_co2 = F.col("emitted")
    total_co2 = F.col("emitted_total")
    return ranked.filter(
        (cumulative_co2 - vehicle_co2) * 100 < total_co2 * percent
    ).select(
        "rank",
        *vehicle_totals.columns,
        (cumulative_co2.cast("double") / total_co2.cast("double")).alias(
            "cumulative_share"
        ),
        (F.col("rank") / F.col("rank_total")).alias("fleet_share"),
    )


def location_hour_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pollution and noise by grid cell and hour."""
    return pollution_by_location_and_hour(load(spark, data_dir, "observations"))


def pollution_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the local pollution maxima on the fine grid."""
    return pollution_peaks(load(spark, data_dir, "observations"))


def emission_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distance, emissions and energy by vehicle type and emission class, with subtotals."""
    return inventory_by_class(load(spark, data_dir, "observations"))


def speed_emission_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CO2 and NOx per emission class as a function of speed and acceleration."""
    return emission_curves(load(spark, data_dir, "observations"))


def top_emitting_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top emitters that together account for half of total CO2."""
    return heaviest_emitters(load(spark, data_dir, "observations"))

"""Graph analysis of the observed road network, with roads as nodes and moves between roads as edges.

A single pass aggregates the observations into a graph whose size depends on the road network rather than
on traffic volume. The iterative algorithms then run on that graph only.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.geo import CITY_GRID
from lanewise.functions.nulls import all_not_null, or_zero
from lanewise.operators.components import connected_components
from lanewise.operators.pagerank import pagerank
from lanewise.operators.ranking import rank_within
from lanewise.operators.shortest_paths import shortest_paths
from lanewise.plans.roads import road_seconds
from lanewise.plans.seconds import POSITION
from lanewise.sources.tables import load
from lanewise.workspace import materialize


def _build_road_graph(
    seconds: DataFrame, **aggregations: Column
) -> tuple[DataFrame, DataFrame]:
    """Return nodes `(node, seconds, moves_in)` with `aggregations` summed per road, and edges `(src, dst, weight)`."""
    aggregations = {
        "seconds": F.count("*"),
        "moves_in": F.count("from_road"),
        **aggregations,
    }
    pair_totals = seconds.groupBy("from_road", "road").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    pair_totals = materialize(pair_totals)
    nodes = pair_totals.groupBy(F.col("road").alias("node")).agg(
        *(F.sum(name).alias(name) for name in aggregations)
    )
    edges = pair_totals.filter(all_not_null("from_road")).select(
        "from_road", "road", "moves_in"
    )
    return nodes, edges.toDF("src", "dst", "weight")


def network_components(observations: DataFrame) -> DataFrame:
    """Return each road's connected component and its size. Components are labelled by their lowest road ID."""
    nodes, edges = _build_road_graph(road_seconds(observations))
    components = nodes.join(connected_components(edges), "node", "left").select(
        F.col("node").alias("road"),
        "seconds",
        F.coalesce("component", "node").alias("piece"),
    )
    # One component usually contains nearly all roads, so aggregate and join back to avoid a skewed window.
    sizes = components.groupBy("piece").agg(
        F.min("road").alias("component"),
        F.count("*").alias("component_roads"),
        F.sum("seconds").alias("component_seconds"),
    )
    return components.join(sizes, "piece").select(
        "road", "component", "component_roads", "component_seconds"
    )


def rank_roads(observations: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each road's PageRank over the observed moves, with its incoming and outgoing move counts."""
    nodes, edges = _build_road_graph(road_seconds(observations))
    scores = pagerank(nodes.select("node"), edges, iterations)
    out_weights = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    ranked = nodes.join(scores, "node").join(out_weights, "node", "left")
    return ranked.select(
        F.col("node").alias("road"),
        "moves_in",
        or_zero("moves_out").alias("moves_out"),
        "score",
    )


def quickest_routes(observations: DataFrame, source: str | None = None) -> DataFrame:
    """Compute the shortest travel time from `source` (default: the busiest road) to every reachable road.

    A road's cost is the mean time a vehicle spends on it. Follow `previous_road` backwards to reconstruct
    the route.
    """
    is_first_on_road = rank_within(["vehicle_id", "road"], ["timestep_time"]) == 1
    nodes, edges = _build_road_graph(
        road_seconds(observations, *POSITION).withColumn(
            "first_on_road", is_first_on_road
        ),
        vehicles=F.count_if("first_on_road"),
        located=F.count_if(all_not_null(*POSITION)),
        **{
            axis: F.sum(F.when(all_not_null(*POSITION), F.col(axis)))
            for axis in POSITION
        },
    )
    centroids = nodes.withColumns(
        {axis: F.try_divide(axis, "located") for axis in POSITION}
    )
    costs = centroids.select(
        F.col("node").alias("src"),
        (F.col("seconds") / F.col("vehicles")).alias("cost"),
        CITY_GRID.location_id().alias("region"),
    )
    if source is None:
        source_node = nodes.orderBy(F.desc("seconds"), "node").limit(1)
    else:
        source_node = nodes.filter(F.col("node") == source)
    routes = shortest_paths(edges.join(costs, "src"), source_node)
    return routes.toDF("road", "travel_seconds", "previous_road")


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the connected components of the observed road network."""
    return network_components(load(spark, data_dir, "observations"))


def road_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each road's PageRank score, weighted by observed turning movements."""
    return rank_roads(load(spark, data_dir, "observations"))


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fastest route from the busiest road to every reachable road."""
    return quickest_routes(load(spark, data_dir, "observations"))

"""Sessionize messages into visits: continuous periods that one vehicle spends in one location.

Spark's session windows emit a session only after the watermark has passed it, and drop late data.
Here incoming messages extend or merge the stored visits, and the table also includes open visits.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.plans.readings import decode_messages
from lanewise.sinks.live_tables import TableSpec
from lanewise.streaming.job import SHORT_PERIOD, StreamJob, replay_messages
from lanewise.workspace import cached

VISITOR_KEY = ["vehicle_id", "location_id"]

VISITS = TableSpec(
    "visits",
    "vehicle_id string, location_id string, first_seen timestamp, last_seen timestamp, message_count long, "
    "avg_speed double, speed_count long",
    key=(*VISITOR_KEY, "last_seen"),
    clock="last_seen",
    period_length=SHORT_PERIOD,
)


def preaggregate_visits(readings: DataFrame, pause_seconds: int) -> DataFrame:
    """Aggregate messages by vehicle, location and tumbling window of `pause_seconds`.

    A window is too short to contain a session gap. However many messages a vehicle sends, only one row
    per key and window remains to be sorted.
    """
    partial_visits = readings.groupBy(
        *VISITOR_KEY, F.window("sent_at", f"{pause_seconds} seconds")
    ).agg(
        F.min("sent_at").alias("first_seen"),
        F.max("sent_at").alias("last_seen"),
        F.count("*").alias("message_count"),
        F.avg("vehicle_speed").alias("avg_speed"),
        F.count("vehicle_speed").alias("speed_count"),
    )
    return partial_visits.drop("window")


def merge_visits(partial_visits: DataFrame, pause_seconds: int) -> DataFrame:
    """Merge partial visits with the same key that overlap or are at most `pause_seconds` apart."""
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_visit = (
        F.unix_micros("first_seen") - F.unix_micros(previous_end)
        > pause_seconds * 1_000_000
    )
    visits = (
        partial_visits.withColumn("after_pause", starts_new_visit)
        .withColumn("visit", F.count_if("after_pause").over(visitor_window))
        .groupBy(*VISITOR_KEY, "visit")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("message_count").alias("message_count"),
            F.try_divide(
                F.sum(F.col("avg_speed") * F.col("speed_count")), F.sum("speed_count")
            ).alias("avg_speed"),
            F.sum("speed_count").alias("speed_count"),
        )
    )
    return visits.drop("visit")


def keep_visits(job: StreamJob, messages: DataFrame, pause_seconds: int = 30) -> None:
    """Maintain the `visits` table. A gap of more than `pause_seconds` between two messages starts a new visit."""
    table = job.table(VISITS)

    def merge_batch(readings: DataFrame, batch_id: int) -> None:
        with cached(preaggregate_visits(readings, pause_seconds)) as partial_visits:
            since = F.unix_seconds(F.min("first_seen")) - pause_seconds
            recent_visits = table.read_each_since(
                partial_visits.groupBy("vehicle_id").agg(since.alias("since")),
                "vehicle_id",
                batch_id,
            )
            matched_visits = recent_visits.join(
                partial_visits.select(*VISITOR_KEY), VISITOR_KEY, "semi"
            )
            table.replace(
                matched_visits,
                merge_visits(matched_visits.unionByName(partial_visits), pause_seconds),
                batch_id,
            )

    readings = decode_messages(
        messages, [*VISITOR_KEY, "vehicle_speed"], filled=VISITOR_KEY
    )
    job.start(
        VISITS.name,
        readings.select(*VISITOR_KEY, "sent_at", "vehicle_speed"),
        merge_batch,
    )


def stream_location_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message stream and return every visit of a vehicle to a location."""
    return (
        replay_messages(spark, data_dir, keep_visits).read(VISITS).drop("speed_count")
    )

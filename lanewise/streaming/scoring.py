"""Score streaming messages with the stored pollution classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.line_protocol import (
    float_field,
    integer_field,
    point,
    tag,
    text_field,
)
from lanewise.functions.nulls import or_zero
from lanewise.functions.payloads import wire_name
from lanewise.ml.classifier import predict, trained_classifier
from lanewise.ml.features import FEATURES
from lanewise.ml.store import ModelStore
from lanewise.operators.ranking import rank_within
from lanewise.plans.readings import decode_messages
from lanewise.plans.windows import TEN_SECONDS, Windows, ranking_order
from lanewise.schemas import READING_NUMBERS
from lanewise.sinks.live_tables import TableSpec
from lanewise.sinks.points import Sender, write_points
from lanewise.streaming.job import (
    SHORT_PERIOD,
    StreamJob,
    replay_messages,
    window_table_spec,
)

PREDICTION_MEASUREMENT = "pollution_prediction"
NUM_SERIES = 64

FEATURE_DDL = ", ".join(
    [*(f"{name} double" for name in READING_NUMBERS), "location_id string"]
)
PREDICTIONS = TableSpec(
    "predictions",
    f"msg_offset long, sent_at timestamp, {FEATURE_DDL}, prediction int, model_version int",
    clock="sent_at",
    period_length=SHORT_PERIOD,
)
POLLUTING_DDL = "location_id string, message_count long, polluting long"
POLLUTING_COUNTS = window_table_spec("polluting_counts", POLLUTING_DDL, internal=True)
PREDICTED_HOTSPOTS = window_table_spec(
    "predicted_hotspots", f"{POLLUTING_DDL}, rank int"
)


def build_prediction_points(
    scored: DataFrame,
    previously_scored: DataFrame,
    measurement: str = PREDICTION_MEASUREMENT,
) -> DataFrame:
    """Encode each message's eleven features and prediction as a line protocol `point` at its send time.

    A time series store keeps one point per series and timestamp, and can't handle unbounded series cardinality.
    Messages are therefore hashed into a few shards. Those sharing a shard and microsecond get consecutive nanosecond
    offsets, continuing after `previously_scored`. A new series is added only when a microsecond overflows.
    """
    shard = F.pmod(F.xxhash64("msg_offset"), NUM_SERIES).alias("shard")
    used_slots = previously_scored.groupBy("sent_at", shard).agg(
        F.count("*").alias("taken")
    )
    slot_index = (
        or_zero("taken") + rank_within(["sent_at", "shard"], ["msg_offset"]) - 1
    )
    indexed = (
        scored.select("*", shard)
        .join(used_slots, ["sent_at", "shard"], "left")
        .withColumn("turn", slot_index)
    )
    fields = [
        *(float_field(wire_name(name), F.col(name)) for name in READING_NUMBERS),
        text_field("location_id", F.col("location_id")),
        integer_field("prediction", F.col("prediction")),
    ]
    shard_tag = tag(
        "shard", F.col("shard") + NUM_SERIES * F.floor(F.col("turn") / 1000)
    )
    timestamp_ns = F.unix_micros("sent_at") * 1000 + F.col("turn") % 1000
    return indexed.select(
        point(measurement, [shard_tag], fields, timestamp_ns).alias("point")
    )


def keep_predictions(
    job: StreamJob,
    messages: DataFrame,
    model_path: str,
    points: str | Sender | None = None,
    measurement: str = PREDICTION_MEASUREMENT,
) -> None:
    """Append every message with its prediction to `predictions` and write one point per message.

    `points` is the destination sender or folder, by default `points` in the job's folder. Each micro-batch
    loads the latest model from the store, so a retrained model is picked up without a restart.
    """
    model_store = ModelStore(job.spark, model_path)
    table = job.table(PREDICTIONS)
    model_store.load()

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        version, model = model_store.load_numbered()
        table.upsert(
            predict(model, readings).withColumn("model_version", F.lit(version)),
            batch_id,
        )
        scored = table.read_batch(batch_id)
        lines = build_prediction_points(
            scored,
            table.read_sharing(scored, ["sent_at"], before=batch_id),
            measurement,
        )
        write_points(lines, points or f"{job.folder}/points", f"batch-{batch_id}")

    features = decode_messages(messages, FEATURES).select(
        "msg_offset", "sent_at", *FEATURES
    )
    job.start(PREDICTIONS.name, features, process_batch)


def keep_predicted_hotspots(
    job: StreamJob, messages: DataFrame, model_path: str, windows: Windows = TEN_SECONDS
) -> None:
    """Maintain `predicted_hotspots`: each window's locations, ranked by count of readings classified as polluting."""
    complete_readings = decode_messages(messages, FEATURES, filled=FEATURES)
    counts = windows.by_location(
        predict(ModelStore(job.spark, model_path).load(), complete_readings),
        F.count("*").alias("message_count"),
        F.sum("prediction").alias("polluting"),
    )

    def update_ranking(changes: DataFrame, batch_id: int) -> None:
        window_counts = job.table(POLLUTING_COUNTS).read_sharing(
            changes, ["start_time"]
        )
        ranked = window_counts.withColumn(
            "rank", rank_within(["start_time"], ranking_order("polluting"))
        )
        job.table(PREDICTED_HOTSPOTS).upsert(ranked, batch_id)

    job.keep(POLLUTING_COUNTS, counts, update_ranking)


def stream_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the classifier, then score every message of the stream with it."""
    job = replay_messages(
        spark,
        data_dir,
        keep_predictions,
        model_path=trained_classifier(spark, data_dir),
    )
    return job.read(PREDICTIONS).drop("model_version")


def stream_predicted_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the classifier, then rank each window's locations by predicted pollution."""
    job = replay_messages(
        spark,
        data_dir,
        keep_predicted_hotspots,
        model_path=trained_classifier(spark, data_dir),
    )
    return job.read(PREDICTED_HOTSPOTS)

"""Publish messages to a Kafka topic, or to a directory that the streaming jobs read in place of one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.sources.kafka import Topic, parse_address
from lanewise.sources.streams import next_offset


def send_messages(messages: DataFrame, destination: str | Topic) -> None:
    """Send the `payload` column as unkeyed UTF-8 messages.

    The record timestamp is the `sent_at` column if present, otherwise the current time. Messages written
    to a directory get unique offsets greater than any existing offset.
    """
    destination = parse_address(destination)
    has_timestamp = "sent_at" in messages.columns
    if isinstance(destination, Topic):
        if has_timestamp:
            raise ValueError(
                "Spark's Kafka connector can't set record times; publish to a folder instead"
            )
        records_df = messages.select(F.encode("payload", "UTF-8").alias("value"))
        records_df.write.format("kafka").options(
            **destination.connector_options(), topic=destination.name
        ).save()
        return
    offset = F.monotonically_increasing_id() + next_offset(
        messages.sparkSession, destination
    )
    sent_at = F.col("sent_at") if has_timestamp else F.current_timestamp()
    output_df = messages.select(
        offset.alias("msg_offset"), sent_at.alias("sent_at"), "payload"
    )
    output_df.write.mode("append").parquet(destination)

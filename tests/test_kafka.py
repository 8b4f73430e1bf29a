"""Tests for Kafka topic address parsing, reads and writes. The Kafka connector is mocked."""

from datetime import UTC
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from lanewise import schemas
from lanewise.sinks.topics import send_messages
from lanewise.sources.kafka import Topic, records_as_messages, parse_address
from lanewise.sources.streams import LATEST, stream_messages
from tests.builders import at, make_dataframe


def test_parses_topic_addresses():
    assert parse_address("kafka://one:9092,two:9092/readings") == Topic(
        "one:9092,two:9092", "readings"
    )
    assert parse_address("hdfs://cluster/readings") == "hdfs://cluster/readings"
    with pytest.raises(ValueError):
        parse_address("kafka://one:9092")


def test_kafka_offsets_map_to_unique_ordered_message_offsets(spark):
    partition_offsets = [(0, 7), (1, 7), (0, 8)]
    records_df = spark.createDataFrame(
        [
            (*partition_offset, at(0).replace(tzinfo=UTC), "é".encode())
            for partition_offset in partition_offsets
        ],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    messages_df = records_as_messages(records_df)
    assert messages_df.dtypes == make_dataframe(spark, [], schemas.MESSAGES).dtypes
    first, second, third = messages_df.collect()
    assert (
        first.msg_offset < second.msg_offset < third.msg_offset and first.payload == "é"
    )


def test_subscription_sets_starting_offsets_and_batch_limit(spark):
    session = mock.Mock()
    stream_messages(
        session,
        Topic("one:9092", "readings", {"minPartitions": "64"}),
        LATEST,
        batch_limit=1000,
    )
    session.readStream.format.assert_called_once_with("kafka")
    assert session.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one:9092",
        "minPartitions": "64",
        "subscribe": "readings",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }


def test_messages_are_sent_as_unkeyed_utf8(spark):
    with mock.patch.object(DataFrameWriter, "format", autospec=True) as mock_format:
        send_messages(
            spark.createDataFrame([("é",)], "payload string"),
            "kafka://one:9092/readings",
        )
    writer, format_name = mock_format.call_args.args
    assert (format_name, writer._df.first().asDict()) == (
        "kafka",
        {"value": "é".encode()},
    )
    mock_format.return_value.options.assert_called_once_with(
        **{"kafka.bootstrap.servers": "one:9092"}, topic="readings"
    )

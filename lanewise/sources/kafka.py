"""Kafka topic addresses. Reading or writing a topic requires the spark-sql-kafka connector on Spark's classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEME = "kafka://"

# Kafka offsets are per partition. Packing the partition ID into the low bits makes them unique within a topic.
PARTITION_BITS = 16


@dataclass(frozen=True)
class Topic:
    """A topic and its brokers, with additional connector options such as `kafka.security.protocol`."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def connector_options(self) -> dict[str, str]:
        """Return the connector options shared by readers and writers."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def parse_address(address: str | Topic) -> str | Topic:
    """Parse `kafka://host:port[,host:port]/name` into a `Topic`. Paths and `Topic` objects are returned unchanged."""
    if isinstance(address, Topic) or not address.startswith(SCHEME):
        return address
    servers, _, name = address.removeprefix(SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {SCHEME}host:port/topic, got {address!r}")
    return Topic(servers, name)


def records_as_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to `schemas.MESSAGES`, preserving offset order within each partition."""
    return records.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )

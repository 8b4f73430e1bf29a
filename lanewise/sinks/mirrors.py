"""Secondary sinks that mirror a stream's changed rows to a database or the console."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"

# Cassandra rejects nulls in primary keys, but `statistics` counts messages without a location under a null key.
NO_LOCATION = "(no location)"
CASSANDRA_NULL_KEYS = {"statistics": {"location_id": NO_LOCATION}}


@dataclass(frozen=True)
class ConnectorMirror:
    """Appends each batch to the table of the same name through a Spark data source.

    A batch may be redelivered after a failure, so the target store must upsert by the table's key.
    `null_keys` defines placeholders, by table and column, for null key values that the store would reject.
    """

    source_format: str
    options: Mapping[str, str] = field(default_factory=dict)
    table_option: str = "table"
    table_prefix: str = ""
    null_keys: Mapping[str, dict[str, str]] = field(default_factory=dict)

    def __call__(self, table: str, df: DataFrame) -> None:
        if table in self.null_keys:
            df = df.fillna(self.null_keys[table])
        options = {**self.options, self.table_option: self.table_prefix + table}
        df.write.format(self.source_format).options(**options).mode("append").save()


def cassandra(keyspace: str) -> ConnectorMirror:
    """Create a mirror for `keyspace` using the session's `spark.cassandra.*` settings. Null values are written."""
    options = {"keyspace": keyspace, "spark.cassandra.output.ignoreNulls": "false"}
    return ConnectorMirror(CASSANDRA_FORMAT, options, null_keys=CASSANDRA_NULL_KEYS)


@dataclass(frozen=True)
class ConsoleMirror:
    """Prints the first rows of each batch."""

    rows_shown: int = 20

    def __call__(self, table: str, df: DataFrame) -> None:
        print(table)
        df.show(self.rows_shown, truncate=False)

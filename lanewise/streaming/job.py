"""Run streaming queries that share an output directory."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lanewise.folders import exists, glob_paths, parse_partition_number, touch
from lanewise.schemas import READING, to_ddl
from lanewise.sinks.live_tables import LiveTable, Mirror, TableSpec
from lanewise.sources.streams import stream_messages
from lanewise.sources.tables import repartition_if_small, table_path
from lanewise.workspace import new_folder_path

BatchHandler = Callable[[DataFrame, int], None]

# Unless the session overrides these, keep state on disk in RocksDB and checkpoint only the changelog per batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each state partition costs a commit per micro-batch, so default to one per core instead of Spark's 200.
MIN_PARTITIONS = 8

# Start queries one at a time, so that one query's temporary session settings don't leak into another.
_START_LOCK = threading.Lock()

READING_DDL = to_ddl(READING)
MESSAGE_DDL = f"msg_offset long, sent_at timestamp, {READING_DDL}"
WINDOW_DDL = "start_time timestamp, end_time timestamp"

# Tables read by every micro-batch use either time partitions spanning a few batches or a snapshot every few batches.
SHORT_PERIOD = 60
SNAPSHOT_BATCHES = 10


def window_table_spec(
    name: str,
    columns_ddl: str,
    key: tuple[str, ...] = ("location_id",),
    internal: bool = False,
) -> TableSpec:
    """Build the spec for a table with one row per window and `key`. The window bounds precede `columns_ddl`."""
    return TableSpec(
        name,
        f"{WINDOW_DDL}, {columns_ddl}",
        ("start_time", *key),
        "start_time",
        internal=internal,
    )


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    num_partitions = max(spark.sparkContext.defaultParallelism, MIN_PARTITIONS)
    defaults = {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob:
    """A group of streaming queries whose tables and checkpoints are stored under one `folder`.

    With a `trigger` such as "10 seconds", the job runs until stopped. Without one, it processes the
    available input and terminates. In both cases, restarting on the same folder resumes from its checkpoints.
    Every change to the job's result tables is replicated to `mirrors`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trigger: str | None = None,
        mirrors: Sequence[Mirror] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.state_folder = f"{folder}/checkpoints"
        self.trigger = trigger
        self.mirrors = mirrors
        self.queries: list[StreamingQuery] = []

    def table(self, spec: TableSpec) -> LiveTable:
        """Return a handle for reading or writing one of the job's tables."""
        return LiveTable(
            self.spark, self.folder, spec, () if spec.internal else self.mirrors
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current rows of one of the job's tables."""
        return self.table(spec).read()

    def start(
        self,
        name: str,
        df: DataFrame,
        batch_handler: BatchHandler,
        **fixed_settings: int,
    ) -> None:
        """Start a query that passes each micro-batch's new or updated rows of `df` to `batch_handler`.

        Stored results depend on `fixed_settings`, so resuming with different values raises `ValueError`.
        """
        if not exists(self.spark, self.state_folder) and glob_paths(
            self.spark, f"{self.folder}/*/version=0"
        ):
            raise ValueError(
                f"{self.folder} has tables but no checkpoints, so its old rows would hide the new"
            )
        for setting, value in fixed_settings.items():
            marker = f"{self.state_folder}/{name}-settings/{setting}"
            for stored_value in {
                parse_partition_number(path, setting)
                for path in glob_paths(self.spark, f"{marker}=*")
            } - {value}:
                raise ValueError(
                    f"{self.folder} was started with {setting}={stored_value}; use a new folder for {value}"
                )
            touch(self.spark, f"{marker}={value}")
        trigger_options = (
            {"processingTime": self.trigger} if self.trigger else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode("update")
            .trigger(**trigger_options)
            .foreachBatch(batch_handler)
        )
        with _START_LOCK, _apply_stream_defaults(self.spark):
            self.queries.append(
                writer.start(checkpointLocation=f"{self.state_folder}/{name}")
            )

    def keep(
        self,
        spec: TableSpec,
        df: DataFrame,
        *followers: BatchHandler,
        **fixed_settings: int,
    ) -> None:
        """Start a query that upserts `df` into a table, then passes the changes to each handler in `followers`."""
        table = self.table(spec)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(batch_df, batch_id)
            for handler in followers:
                handler(table.read_batch(batch_id), batch_id)

        self.start(
            spec.name, df.select(*table.schema.names), process_batch, **fixed_settings
        )

    def catch_up(self) -> None:
        """Block until the running queries have processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> "StreamJob":
        """Block until all queries have terminated. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop all queries. An interrupted micro-batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()


def replay_messages(
    spark: SparkSession, data_dir: str, start_queries: Callable[..., None], **options
) -> StreamJob:
    """Replay the messages in `data_dir` through `start_queries(job, messages, **options)` into a new directory."""
    job = StreamJob(spark, new_folder_path(spark, start_queries.__name__))
    path = table_path(data_dir, "messages")
    start_queries(
        job, repartition_if_small(stream_messages(spark, path), path), **options
    )
    return job.wait()

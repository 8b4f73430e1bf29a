"""Write selected monitor results to an external store, using that store's table and column names."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.plans.windows import TEN_SECONDS, Windows
from lanewise.sinks.live_tables import TOMBSTONE_COLUMN, LiveTable, Mirror, TableSpec
from lanewise.sinks.mirrors import NO_LOCATION
from lanewise.streaming.job import (
    SNAPSHOT_BATCHES,
    WINDOW_DDL,
    StreamJob,
    replay_messages,
)
from lanewise.streaming.monitor import MONITOR_TABLES, keep_window_tables
from lanewise.streaming.statistics import update_top_visits
from lanewise.workspace import new_folder_path

# The all-time top (location, window) pairs by message count. A pair that drops out is deleted with a tombstone.
LEADING_VISITS = TableSpec(
    "leading_visits",
    f"location_id string, visited_count long, {WINDOW_DDL}",
    key=("start_time", "location_id"),
    snapshot_every=SNAPSHOT_BATCHES,
)
RESULT_SPECS = {
    spec.name: spec
    for spec in (*(table.spec for table in MONITOR_TABLES), LEADING_VISITS)
}

# Writes changes to a target table. They may be delivered twice and may include the tombstone column `withdrawn`.
StoreWriter = Callable[[TableSpec, DataFrame], None]


@dataclass(frozen=True)
class TableMapping:
    """Maps a result in `RESULT_SPECS` to a target `table`. `columns` maps source to target column names."""

    result: str
    table: str
    columns: Mapping[str, str]

    def spec(self) -> TableSpec:
        """Return the target table's spec. Raises ValueError for an unknown result or column, or an unmapped key."""
        if self.result not in RESULT_SPECS:
            raise ValueError(
                f"there is no result {self.result}; choose from {', '.join(RESULT_SPECS)}"
            )
        schema = StructType.fromDDL(RESULT_SPECS[self.result].columns)
        if unknown := self.columns.keys() - set(schema.names):
            raise ValueError(
                f"{self.result} has no column {', '.join(sorted(unknown))}"
            )
        key = (
            ("partition_key",)
            if "partition_key" in self.columns
            else RESULT_SPECS[self.result].key
        )
        if not self.columns.keys() >= set(key):
            raise ValueError(
                f"{self.table} needs the columns {', '.join(key)} to tell its rows apart"
            )
        ddl = ", ".join(
            f"`{new}` {schema[old].dataType.simpleString()}"
            for old, new in self.columns.items()
        )
        return TableSpec(self.table, ddl, tuple(map(self.columns.get, key)))


@dataclass(frozen=True)
class FolderStore:
    """A file-based substitute for a database. Upserts by key, so rows from other writers are preserved."""

    spark: SparkSession
    folder: str

    def __call__(self, spec: TableSpec, changes: DataFrame) -> None:
        table = LiveTable(self.spark, self.folder, spec)
        table.apply(changes, table.last_batch() + 1)

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the current rows of a table."""
        return LiveTable(self.spark, self.folder, spec).read()


def connector_writer(connector: Mirror) -> StoreWriter:
    """Return a writer for a Spark data source that upserts, such as Cassandra.

    Data sources can't delete, so a tombstone is written as its key with null values. Null keys become `NO_LOCATION`.
    """

    def write(spec: TableSpec, changes: DataFrame) -> None:
        if TOMBSTONE_COLUMN in changes.columns:
            value_cols = changes.drop(TOMBSTONE_COLUMN, *spec.key).columns
            changes = changes.withColumns(
                {
                    name: F.when(~F.col(TOMBSTONE_COLUMN), F.col(name))
                    for name in value_cols
                }
            )
        connector(
            spec.name,
            changes.drop(TOMBSTONE_COLUMN).fillna(NO_LOCATION, list(spec.key)),
        )

    return write


def keep_mapped_tables(
    job: StreamJob,
    messages: DataFrame,
    store: StoreWriter,
    mappings: Sequence[TableMapping],
    windows: Windows = TEN_SECONDS,
    top: int = 3,
) -> None:
    """Maintain only the mapped results and write their changes to `store` under the target names."""
    targets = [(mapping, mapping.spec()) for mapping in mappings]
    result_names = {mapping.result for mapping in mappings}

    def write_changes(result: str, changes: DataFrame) -> None:
        tombstone = [TOMBSTONE_COLUMN] if TOMBSTONE_COLUMN in changes.columns else []
        for mapping, spec in targets:
            if mapping.result == result:
                store(
                    spec,
                    changes.select(
                        *(
                            F.col(old).alias(new)
                            for old, new in mapping.columns.items()
                        ),
                        *tombstone,
                    ),
                )

    def update_ranking(changes: DataFrame, batch_id: int) -> None:
        table = job.table(LEADING_VISITS)
        previous_top = table.read(before=batch_id)
        table.replace(
            previous_top, update_top_visits(previous_top, changes, top), batch_id
        )

    job.mirrors = [*job.mirrors, write_changes]
    tables = [table for table in MONITOR_TABLES if table.spec.name in result_names]
    keep_window_tables(
        job,
        messages,
        tables,
        windows,
        top,
        followers=[update_ranking] if LEADING_VISITS.name in result_names else [],
    )


def _identity_mapping(*names: str) -> dict[str, str]:
    return dict(zip(names, names))


# Table mappings for a traffic dashboard.
DASHBOARD_MAPPINGS = (
    TableMapping(
        "avg_data",
        "avg_data",
        _identity_mapping("partition_key")
        | {"location_id": "lane"}
        | _identity_mapping("avg_speed", "avg_waiting", "count"),
    ),
    TableMapping(
        "visits_data",
        "visits_data",
        _identity_mapping("partition_key", "location_id", "count"),
    ),
    TableMapping(
        "pollution_data",
        "pollution_data",
        _identity_mapping("partition_key", "location_id", "pollution"),
    ),
    TableMapping(
        "leading_visits",
        "visits_spark",
        _identity_mapping("location_id", "visited_count", "start_time", "end_time"),
    ),
)


def read_dashboard_rows(store: FolderStore) -> DataFrame:
    """Union all `DASHBOARD_MAPPINGS` tables, adding a `table_name` column. Missing columns are null."""
    tables = (
        store.read(mapping.spec()).withColumn("table_name", F.lit(mapping.table))
        for mapping in DASHBOARD_MAPPINGS
    )
    rows = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
    leading_cols = ["table_name", "partition_key", "lane", "location_id"]
    return rows.select(*leading_cols, *rows.drop(*leading_cols).columns)


def stream_mapped_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the four mapped dashboard tables from the message stream and return their rows."""
    store = FolderStore(spark, new_folder_path(spark, "dashboard"))
    replay_messages(
        spark, data_dir, keep_mapped_tables, store=store, mappings=DASHBOARD_MAPPINGS
    )
    return read_dashboard_rows(store)

"""Merge-on-read Parquet tables maintained by streaming jobs.

Each micro-batch appends only its changed rows, under `period=<p>/batch=<n>/attempt=<a>`. Reads use
the latest attempt per batch, which makes retries idempotent, and the latest batch per key, which gives
writes upsert semantics. Partitioning by period lets a job look up rows without listing the full history.
"""

import math
import operator
import time
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.folders import VersionedOutput, exists, glob_paths, parse_partition_number
from lanewise.operators.ranking import first_per_key
from lanewise.sources.tables import empty_table
from lanewise.workspace import cached

Mirror = Callable[[str, DataFrame], None]

TOMBSTONE_COLUMN = "withdrawn"

# A lookup spanning more periods than this indicates a backlog, and scans the full table instead of listing each one.
MAX_LISTED_PERIODS = 128

# Number of earliest keys in a batch that get their own time filter, so they don't widen the scan for the other keys.
STRAGGLERS = 16


@dataclass(frozen=True)
class TableSpec:
    """Schema, key and partitioning of a live table.

    `columns` is a DDL string. Without a `key` the table is append-only. `clock` names the timestamp or
    numeric column that partitions the table into periods of `period_length`; it must be constant per key.
    An `internal` table holds job state and is not mirrored. For frequently updated tables, set `snapshot_every`
    to have the writing job compact every that many batches, which bounds the number of batches a read opens.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    clock: str | None = None
    period_length: int = 3600
    internal: bool = False
    snapshot_every: int | None = None

    def period(self) -> Column:
        """Return the expression for the `period` partition column."""
        return (
            F.floor(F.col(self.clock).cast("double") / self.period_length)
            if self.clock
            else F.lit(0)
        )


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


class LiveTable:
    """A table defined by a `TableSpec` and stored under `base_dir`. Every write is also forwarded to `mirrors`."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        spec: TableSpec,
        mirrors: Sequence[Mirror] = (),
    ):
        self.spark = spark
        self.spec = spec
        self.versions = VersionedOutput(spark, f"{base_dir}/{spec.name}")
        self.mirrors = mirrors
        self.schema = StructType.fromDDL(spec.columns)

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert a micro-batch, which must contain at most one row per key."""
        self.apply(df.select(*self.schema.names), batch)

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch: int) -> None:
        """Replace the stored rows `old_df` with `new_df`, writing only inserts, updates and tombstones."""
        key = F.struct(*self.spec.key).alias("key")
        row = F.struct(*self.schema.names)
        joined_df = old_df.select(key, row.alias("before")).join(
            new_df.select(key, row.alias("after")), "key", "full"
        )
        diff_df = joined_df.filter(~F.col("before").eqNullSafe(F.col("after")))
        changes_df = diff_df.select(
            F.coalesce("after", "before").alias("row"),
            F.isnull("after").alias(TOMBSTONE_COLUMN),
        )
        self.apply(changes_df.select("row.*", TOMBSTONE_COLUMN), batch)

    def apply(self, changes_df: DataFrame, batch: int) -> None:
        """Write changes in the table's schema. Rows where `withdrawn` is true are tombstones that delete their key."""
        with cached(changes_df) if self.mirrors else nullcontext():
            self._write(changes_df, batch, self._folder())
            for mirror in self.mirrors:
                mirror(self.spec.name, changes_df)
        if self.spec.snapshot_every and (batch + 1) % self.spec.snapshot_every == 0:
            self.compact()

    def last_batch(self) -> int:
        """Return the ID of the latest batch that wrote any rows, or -1 if there is none."""
        return max(
            (parse_partition_number(path, "batch") for path in self._parts("*")),
            default=-1,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the snapshot preceding batch `before`."""
        return self._rows(self._parts("*"), before)

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._rows(self._parts("*", batch))

    def read_sharing(
        self, df: DataFrame, join_keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Like `read`, but semi-joined to `df` on `join_keys`, which must be key columns and include `spec.clock`."""
        if before == 0 or not exists(self.spark, self._folder()):
            return self._rows([])
        time_col = F.col(self.spec.clock).cast("double")
        ranges = (
            df.filter(time_col.isNotNull())
            .groupBy(self.spec.period())
            .agg(F.min(time_col), F.max(time_col))
        )
        ranges, keys_df = (
            ranges.take(MAX_LISTED_PERIODS + 1),
            df.select(*join_keys).distinct(),
        )
        if len(ranges) > MAX_LISTED_PERIODS:
            return self._rows(self._parts("*"), before, keys_df)
        paths = [path for period, _, _ in ranges for path in self._parts(period)]
        return self._rows(paths, before, keys_df).filter(
            _any([self._around(low, high) for _, low, high in ranges])
        )

    def read_since(self, since: float, before: int | None = None) -> DataFrame:
        """Like `read`, but limited to rows whose `spec.clock` column, cast to a number, is at least `since`."""
        min_period = min(since // self.spec.period_length, 2**63 - 1)
        periods = [
            parse_partition_number(path, "period")
            for path in glob_paths(self.spark, f"{self._folder()}/period=*")
        ]
        paths = [
            path
            for period in periods
            if period >= min_period
            for path in self._parts(period)
        ]
        return self._rows(paths, before).filter(
            self._around(since) & (F.col(self.spec.clock).cast("double") >= since)
        )

    def read_each_since(
        self, start_times_df: DataFrame, key: str, before: int | None = None
    ) -> DataFrame:
        """Like `read_since`, but with per-key start times given as `(key, since)` rows. Other keys are excluded."""
        earliest = (
            start_times_df.orderBy("since").take(STRAGGLERS + 1)
            if exists(self.spark, self._folder())
            else []
        )
        if not earliest:
            return self._rows([])
        filters = [
            (F.col(key) == row[key]) & self._around(row.since) for row in earliest[:-1]
        ]
        pruned_df = self.read_since(earliest[0].since, before).filter(
            _any([*filters, self._around(earliest[-1].since)])
        )
        joined_df = pruned_df.join(start_times_df.select(key, "since"), key)
        return joined_df.filter(
            F.col(self.spec.clock).cast("double") >= F.col("since")
        ).select(*self.schema.names)

    def _around(self, low: float, high: float | None = None) -> Column:
        """Build a range filter on `spec.clock`, with bounds rounded outwards to whole seconds.

        The column is left uncast to allow Parquet predicate pushdown.
        """
        time_col = F.col(self.spec.clock)
        time_type = self.schema[self.spec.clock].dataType
        low_filter = time_col >= F.lit(float(math.floor(low))).cast(time_type)
        return (
            low_filter
            if high is None
            else low_filter
            & (time_col <= F.lit(float(math.ceil(high))).cast(time_type))
        )

    def compact(self) -> None:
        """Rewrite the table into fewer files, dropping superseded rows. Not safe with concurrent writers.

        The last two batches are kept separate because a restart may replay the last one and read the previous one.
        """
        paths = self._parts("*")
        if not paths:
            return
        latest_batch = max(parse_partition_number(path, "batch") for path in paths)
        with self.versions.new() as version_dir:
            self._write(
                self._rows(paths, before=latest_batch - 1),
                latest_batch - 2,
                version_dir,
            )
            for batch in (latest_batch - 1, latest_batch):
                if batch_paths := self._parts("*", batch):
                    self._write(self._scan(batch_paths), batch, version_dir)

    def _folder(self) -> str:
        return self.versions.latest() or f"{self.versions.root}/version=0"

    def _write(self, df: DataFrame, batch: int, path: str) -> None:
        part_cols = {
            "period": self.spec.period(),
            "batch": F.lit(batch),
            "attempt": F.lit(time.time_ns()),
        }
        # Without rebalancing, every task would write a small file to every period partition.
        df.withColumns(part_cols).hint("rebalance", "period").write.partitionBy(
            *part_cols
        ).mode("append").parquet(path)

    def _parts(self, period: int | str, batch: int | str = "*") -> list[str]:
        """List the partition path of the latest attempt for each matching period and batch."""
        attempt_paths = glob_paths(
            self.spark, f"{self._folder()}/period={period}/batch={batch}/attempt=*"
        )
        attempt_paths.sort(key=lambda path: parse_partition_number(path, "attempt"))
        return list({path.rpartition("/")[0]: path for path in attempt_paths}.values())

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.spec.columns}, {TOMBSTONE_COLUMN} boolean"
        )
        return reader.option("basePath", self._folder()).parquet(*paths)

    def _rows(
        self,
        paths: list[str],
        before: int | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        paths = [
            path
            for path in paths
            if before is None or parse_partition_number(path, "batch") < before
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        df = self._scan(paths)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "semi")
        if (
            self.spec.key
            and len({parse_partition_number(path, "batch") for path in paths}) > 1
        ):
            df = first_per_key(df, self.spec.key, [F.desc("batch")])
        return df.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)).select(
            *self.schema.names
        )

"""Running aggregates, ranks and next-row lookups over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the rows into
slices by group key and sort order, which spreads a hot key across as many tasks as it needs. Windows run
within each slice, and one summary row per slice propagates the result across slice boundaries.

Group keys must not be null, and distinct rows of a group must not tie in the sort order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions.nulls import or_zero
from lanewise.operators.hot_keys import find_hot_keys, split_by_hot_keys
from lanewise.operators.ranking import Order
from lanewise.workspace import materialize

SLICE, CARRIED = "_slice", "_carried"

# A single task can sort a group of up to this many rows without becoming a straggler.
ROWS_PER_TASK = 50_000


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


class _Slices:
    """Range-partitioned rows, with windows over one slice (`inside`) and a group's slice summaries (`across`)."""

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Order):
        # Range bounds are resampled on every evaluation, so materialize to keep the slice IDs stable.
        self.rows = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                SLICE, F.spark_partition_id()
            )
        )
        self.key = [*keys, SLICE]
        self.inside = Window.partitionBy(*self.key).orderBy(*order_by)
        self.across = Window.partitionBy(*keys).orderBy(SLICE)

    def combine(
        self,
        local: dict[str, Column],
        summary: dict[str, Column],
        carried: Column,
        final: dict[str, Column],
    ) -> DataFrame:
        """Add the `local` columns, join the `carried` value from the per-slice `summary`, and compute `final`.

        The local windows run before the join, which could otherwise inherit the summaries' partitioning
        and run in a single task.
        """
        summaries = self.rows.groupBy(*self.key).agg(
            *(agg_expr.alias(name) for name, agg_expr in summary.items())
        )
        joined = self.rows.withColumns(local).join(
            summaries.select(*self.key, carried.alias(CARRIED)), self.key
        )
        return joined.withColumns(final).drop(SLICE, CARRIED)


def running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Order, **values: Column
) -> DataFrame:
    """For each `name=value`, add the inclusive running sum as `name` and the group total as `<name>_total`."""
    slices = _Slices(df, keys, order_by)
    local, summary, carried, final = {}, {}, [], {}
    for name, value in values.items():
        local[name] = F.sum(value).over(
            _cumulative_window(slices.inside, Window.currentRow)
        )
        summary[name] = F.sum(value)
        carried.append(
            or_zero(F.sum(name).over(_cumulative_window(slices.across, -1))).alias(name)
        )
        carried.append(
            F.sum(name)
            .over(_cumulative_window(slices.across, Window.unboundedFollowing))
            .alias(f"{name}_total")
        )
        final[name] = F.col(name) + F.col(CARRIED)[name]
        final[f"{name}_total"] = F.col(CARRIED)[f"{name}_total"]
    return slices.combine(local, summary, F.struct(*carried), final)


def rank_overall(df: DataFrame, order_by: Order, rank_col: str = "rank") -> DataFrame:
    """Add a 1-based global row number as `rank_col` and the total row count as `<rank_col>_total`."""
    return running_sums(df, [], order_by, **{rank_col: F.lit(1)})


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the inclusive running maximum of `value` as `output_col`."""
    slices = _Slices(df, keys, order_by)
    return slices.combine(
        local={
            output_col: F.max(value).over(
                _cumulative_window(slices.inside, Window.currentRow)
            )
        },
        summary={output_col: F.max(value)},
        carried=F.max(output_col).over(_cumulative_window(slices.across, -1)),
        final={output_col: F.greatest(output_col, CARRIED)},
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Deduplicate `df` and add a `next` struct holding the group's following row in ascending `order_by` order.

    Slicing requires extra shuffles, so it is only used for groups with more than `max_rows` rows.
    """
    row = F.struct(*df.drop(*keys).columns)
    hot_keys = find_hot_keys(df, keys, max_rows)
    regular_df, hot_df = (
        (df, None) if hot_keys is None else split_by_hot_keys(df, hot_keys)
    )
    with_lead = regular_df.withColumn(
        "next", F.lead(row).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    deduplicated = with_lead.filter(~row.eqNullSafe(F.col("next")))
    if hot_df is None:
        return deduplicated

    slices = _Slices(hot_df.distinct(), keys, order_by)
    hot_with_lead = slices.combine(
        local={"next": F.lead(row).over(slices.inside)},
        summary={"first": F.min_by(row, F.struct(*order_by))},
        carried=F.lead("first").over(slices.across),
        final={"next": F.coalesce("next", CARRIED)},
    )
    return deduplicated.unionByName(hot_with_lead)

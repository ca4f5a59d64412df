"""Order-dependent operators for groups of any size.

``Window.partitionBy(key)`` processes each group in a single task, and an unpartitioned window does
so for the whole table. These operators instead range-partition the rows into evenly sized blocks,
process each block separately, and propagate one summary row from each block to the next. The sort
columns should be unique within a group: aggregate tied rows first, since ties cannot be split.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import coalesce_zero
from ordermart.operators.joins import lookup_join
from ordermart.scratch import materialize

SortOrder = Sequence[Column | str]

BLOCK_COLUMN = "_block"
_GLOBAL_GROUP_COLUMN = "_all_rows"


def running_totals(
    table: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry of ``totals``.

    If ``keys`` is empty, all rows form one group. Summing a literal 1 gives a row number.
    """
    if not keys:
        table = table.withColumn(_GLOBAL_GROUP_COLUMN, F.lit(True))
        return running_totals(table, [_GLOBAL_GROUP_COLUMN], order_by, totals).drop(
            _GLOBAL_GROUP_COLUMN
        )
    blocks = assign_range_blocks(table, keys, order_by)
    return running_totals_by_block(blocks, keys, BLOCK_COLUMN, order_by, totals).drop(
        BLOCK_COLUMN
    )


def running_totals_by_block(
    table: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_by: SortOrder,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute ``running_totals`` for rows already assigned to blocks, such as file splits.

    A block is a range of consecutive rows small enough for one task. ``block_col`` orders the
    blocks within a group.
    """
    table = table.withColumns(dict(totals))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        table.groupBy(*keys, block_col)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(
            *keys,
            block_col,
            F.count("*").over(preceding_blocks).alias("_earlier_blocks"),
            F.struct(
                *(F.sum(name).over(preceding_blocks).alias(name) for name in totals)
            ).alias("_carried"),
        )
        .filter(F.col("_earlier_blocks") > 0)
        .drop("_earlier_blocks")
    )
    cumulative_window = (
        Window.partitionBy(*keys, block_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = table.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in totals}
    )
    return (
        lookup_join(local_totals, block_offsets, [*keys, block_col], match_nulls=True)
        .withColumns(
            {
                name: coalesce_zero(name) + coalesce_zero(F.col("_carried")[name])
                for name in totals
            }
        )
        .drop("_carried")
    )


def collapse_runs(
    table: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    value_col: str,
    weight: Column,
) -> DataFrame:
    """Collapse each group's consecutive rows with equal ``value_col`` (null-safe) into runs.

    Returns the keys and ``value_col`` with ``run_no`` (1-based), ``previous_value``, the run's
    ``first_at`` and ``last_at`` times, ``next_at`` (when the next run starts) and ``size``, the
    sum of ``weight``.
    """
    event = F.struct(
        F.col(time_col).alias("time"),
        F.col(tiebreak_col).alias("tiebreak"),
        F.col(value_col).alias("value"),
    )
    order_by = [time_col, tiebreak_col]
    blocks = assign_range_blocks(table.withColumn("_weight", weight), keys, order_by)
    events = _with_lag_and_lead(blocks, keys, order_by, event)

    def is_run_boundary(neighbour_col: str) -> Column:
        return F.col(neighbour_col).isNull() | ~F.col(neighbour_col)[
            "value"
        ].eqNullSafe(F.col(value_col))

    is_run_start = is_run_boundary("_previous")
    is_run_end = is_run_boundary("_next")
    return (
        running_totals_by_block(
            events, keys, BLOCK_COLUMN, order_by, {"run_no": is_run_start.cast("long")}
        )
        .groupBy(*keys, "run_no", value_col)
        .agg(
            F.max(F.when(is_run_start, F.col("_previous.value"))).alias(
                "previous_value"
            ),
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            F.max(F.when(is_run_end, F.col("_next.time"))).alias("next_at"),
            F.sum("_weight").alias("size"),
        )
    )


def assign_range_blocks(
    table: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the table and add each row's partition ID as ``BLOCK_COLUMN``.

    Range bounds are sampled, so the result is checkpointed: all downstream readers and retried
    tasks must see the same block assignments.
    """
    partitioned = table.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def _with_lag_and_lead(
    blocks: DataFrame, keys: Sequence[str], order_by: SortOrder, event: Column
) -> DataFrame:
    """Add the per-group lag and lead of ``event`` as ``_previous`` and ``_next``.

    ``event`` must sort in the same order as ``order_by``.
    """
    across_blocks = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    boundary_events = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(F.min(event).alias("_first"), F.max(event).alias("_last"))
        .select(
            *keys,
            BLOCK_COLUMN,
            F.lag("_last").over(across_blocks).alias("_previous"),
            F.lead("_first").over(across_blocks).alias("_next"),
        )
        .filter(F.col("_previous").isNotNull() | F.col("_next").isNotNull())
    )
    within_block = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by)
    return lookup_join(
        blocks, boundary_events, [*keys, BLOCK_COLUMN], match_nulls=True
    ).withColumns(
        {
            "_previous": F.coalesce(F.lag(event).over(within_block), "_previous"),
            "_next": F.coalesce(F.lead(event).over(within_block), "_next"),
        }
    )

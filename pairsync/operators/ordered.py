"""Window functions for groups of any size.

A standard window sends each group to a single task. Here, rows are first range-partitioned into evenly sized, ordered
slices, and the window runs per group and slice. Only groups that span a slice boundary need state from their other
slices. At most one group spans each boundary, so this state has fewer than two rows per slice regardless of skew,
and is broadcast.

``order_by`` sorts ascending with nulls first and must be unique within a group. Null keys form a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from pairsync.operators.joins import lookup
from pairsync.sources.scratch import materialize

_SLICE = "_slice"
_GROUP = "_group"


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slices: int | None
) -> DataFrame:
    """Range-partition ``df``. Boundaries are sampled, so materialize the result to give all readers the same slices."""
    hashed = df.withColumn(_GROUP, xxhash64(lit(0), *keys))
    partitioned = hashed.repartitionByRange(
        *([slices] if slices else []), _GROUP, *keys, *order_by
    )
    return materialize(partitioned.withColumn(_SLICE, spark_partition_id()))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_col`` through the current row, and ``group_total``."""
    partitioned = _range_partition(df, keys, order_by, slices)
    group_cols = [_GROUP, *keys]
    group_window = Window.partitionBy(*group_cols)
    slice_offsets = (
        partitioned.groupBy(*group_cols, _SLICE)
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *group_cols,
            _SLICE,
            (F.sum("_sum").over(group_window.orderBy(_SLICE)) - col("_sum")).alias(
                "_before"
            ),
            (F.sum("_sum").over(group_window) - col("_sum")).alias("_elsewhere"),
            count("*").over(group_window).alias("_slices"),
        )
        .filter("_slices > 1")
    )
    slice_window = Window.partitionBy(*group_cols, _SLICE).orderBy(*order_by)
    running_sum = F.sum(value_col).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    slice_total = F.sum(value_col).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    windowed = partitioned.withColumns({"_so_far": running_sum, "_in_all": slice_total})
    return lookup(
        windowed, broadcast(slice_offsets), [*group_cols, _SLICE], nulls_equal=True
    ).select(
        *df.columns,
        expr("_so_far + coalesce(_before, 0) AS running_total"),
        expr("_in_all + coalesce(_elsewhere, 0) AS group_total"),
    )


def row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """Add a 1-based ``row_number`` within each group, and ``group_size``. Without keys, all rows form one group."""
    numbered = running_totals(
        df.withColumn("_one", lit(1)), keys, order_by, "_one", slices
    )
    return numbered.drop("_one").withColumnsRenamed(
        {"running_total": "row_number", "group_total": "group_size"}
    )


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the lag and lead of ``columns``, null at group boundaries."""
    partitioned = _range_partition(df, keys, order_by, slices)
    group_cols = [_GROUP, *keys]
    partitioned = partitioned.withColumn("_values", struct(*columns))
    sortable_row = struct(*group_cols, *order_by, "_values")
    slice_bounds = partitioned.groupBy(_SLICE).agg(
        array(F.min(sortable_row), F.max(sortable_row)).alias("_ends")
    )
    group_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    boundary_values = (
        slice_bounds.select(_SLICE, inline("_ends"))
        .groupBy(*group_cols, _SLICE)
        .agg(
            min_by("_values", struct(*order_by)).alias("_first"),
            max_by("_values", struct(*order_by)).alias("_last"),
        )
        .withColumns(
            {
                "_before": lag("_last").over(group_window),
                "_after": lead("_first").over(group_window),
            }
        )
    )
    slice_window = Window.partitionBy(*group_cols, _SLICE).orderBy(*order_by)
    windowed = partitioned.withColumns(
        {
            "_lag": lag("_values").over(slice_window),
            "_lead": lead("_values").over(slice_window),
        }
    )
    return lookup(
        windowed, broadcast(boundary_values), [*group_cols, _SLICE], nulls_equal=True
    ).select(
        *df.columns,
        coalesce("_lag", "_before").alias("previous"),
        coalesce("_lead", "_after").alias("next"),
    )


def middle_values(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Return the two middle values of each group, for computing exact medians.

    ``value_counts`` has one row per group and distinct ``value_col`` with its ``count``. The result has
    ``lower_middle`` and ``upper_middle``, which are equal for odd-sized groups, and ``group_size``.
    """
    cumulative_counts = running_totals(value_counts, keys, [value_col], "count", slices)
    median_rows = cumulative_counts.filter(
        "2 * running_total >= group_total AND 2 * (running_total - count) <= group_total"
    )
    return median_rows.groupBy(*keys).agg(
        F.min(value_col).alias("lower_middle"),
        F.max(value_col).alias("upper_middle"),
        F.max("group_total").alias("group_size"),
    )

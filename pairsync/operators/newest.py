"""Deduplicate rows by key and select the latest partition per group.

These operators use aggregates rather than ranking windows: partial aggregation before the shuffle reduces a hot key
to one row per task.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, max_by, min_by, struct, xxhash64

from pairsync.functions.columns import ColumnOrName, all_of, any_of, is_in
from pairsync.operators.joins import lookup, build_key_prefilter
from pairsync.sources.scratch import materialize
from pairsync.sources.storage import list_partitions

MAX_LITERAL_GROUPS = 1_000
MAX_LITERAL_PARTITIONS = 100


def reduce_by_key(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimized for aggregates over strings or structs.

    Spark uses sort-based aggregation for these, which is fast only if the first eight bytes of the first key
    distinguish the rows. Tenant codes and SKUs share prefixes, so a hash of the keys is prepended to the grouping.
    """
    grouped = rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)
    return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items())).drop(
        "_hash"
    )


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in keys))
    deduplicated = reduce_by_key(
        rows, keys, _row=agg_func(payload, struct(*order_by)), **aggregates
    )
    return deduplicated.select(*keys, "_row.*", *aggregates)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order_by`` (nulls first), plus any ``aggregates`` over all the key's rows.

    Every column of ``rows`` is shuffled, so select only the required columns first.
    """
    return _select_row_per_key(min_by, rows, keys, order_by, aggregates)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order_by``. See ``first_per_key``."""
    return _select_row_per_key(max_by, rows, keys, order_by, aggregates)


def latest_partition_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    partition_cols: Sequence[str],
    required_groups: DataFrame | None = None,
) -> DataFrame:
    """Return each group's latest partition. Group and partition columns must be non-null strings or dates.

    If the table is partitioned on disk by ``partition_cols``, directory names identify the latest partitions and only
    those are read. Older ones are scanned only for groups missing from them, using predicate pushdown. If directory
    names do not include ``group_cols``, pass ``required_groups``; other groups may then be missing from the result.
    """

    def aggregate_latest(df: DataFrame) -> DataFrame:
        group_partitions = df.select(*group_cols, *partition_cols).distinct()
        return (
            group_partitions.groupBy(*group_cols)
            .agg(F.max(struct(*partition_cols)).alias("_newest"))
            .select(*group_cols, "_newest.*")
        )

    partition_specs = list_partitions(rows)
    path_group_cols = [
        column
        for column in group_cols
        if all(column in spec for spec in partition_specs)
    ]
    is_partitioned = partition_specs and all(
        column in spec for spec in partition_specs for column in partition_cols
    )
    if not is_partitioned or (
        required_groups is None and len(path_group_cols) < len(group_cols)
    ):
        return aggregate_latest(rows)

    sorted_partitions = sorted(
        tuple(spec[column] for column in (*path_group_cols, *partition_cols))
        for spec in partition_specs
    )
    latest_partitions = {
        values[: len(path_group_cols)]: values for values in sorted_partitions
    }
    resolved_groups = materialize(
        aggregate_latest(
            rows.filter(
                _partition_predicate(
                    [*path_group_cols, *partition_cols], latest_partitions.values()
                )
            )
        )
    )
    if required_groups is None:
        required_groups = rows.sparkSession.createDataFrame(
            pa.table(list(map(list, zip(*latest_partitions))), list(group_cols))
        )
    missing_groups = materialize(
        lookup(required_groups, resolved_groups, group_cols, "left_anti")
    )
    return resolved_groups.union(
        aggregate_latest(
            lookup(
                build_key_prefilter(missing_groups)(rows, group_cols),
                missing_groups,
                group_cols,
                "left_semi",
            )
        )
    )


def filter_latest_partitions(
    rows: DataFrame,
    group_col: str,
    partition_cols: Sequence[str],
    max_groups: int = MAX_LITERAL_GROUPS,
) -> DataFrame:
    """Return the rows in each group's latest partition, as determined by ``latest_partition_per_group``."""
    return filter_to_partitions(
        rows, latest_partition_per_group(rows, [group_col], partition_cols), max_groups
    )


def filter_to_partitions(
    rows: DataFrame, partitions: DataFrame, max_groups: int = MAX_LITERAL_GROUPS
) -> DataFrame:
    """Return the rows that match ``partitions``, which has the group column followed by the partition columns.

    With few groups, a literal filter prunes other partitions and row groups and avoids a shuffle.
    Otherwise this falls back to a semi join.
    """
    group_col, *partition_cols = partitions.columns
    collected = partitions.limit(max_groups + 1).collect()
    groups_by_partition = defaultdict(list)
    for group, *values in collected:
        groups_by_partition[tuple(values)].append(group)
    if len(collected) > max_groups or len(groups_by_partition) > MAX_LITERAL_PARTITIONS:
        # Still filter on each partition column separately: the values are date-based, so their cardinality is low.
        values = partitions.agg(
            *(collect_set(column) for column in partition_cols)
        ).first()
        pruned = rows.filter(
            all_of(
                col(column).isin(allowed)
                for column, allowed in zip(partition_cols, values)
            )
        )
        return lookup(pruned, partitions, partitions.columns, "left_semi")
    return rows.filter(
        any_of(
            is_in(group_col, groups)
            & all_of(
                col(column) == value for column, value in zip(partition_cols, values)
            )
            for values, groups in groups_by_partition.items()
        )
    )


def _partition_predicate(
    columns: Sequence[str], partition_values: Iterable[Sequence[str]]
) -> Column:
    """Build a predicate matching any tuple in ``partition_values``, with ``columns`` formatted as in directory names."""
    columns_sql = ", ".join(f"coalesce(string({column}), '')" for column in columns)
    return is_in(f"concat_ws(char(0), {columns_sql})", map("\0".join, partition_values))

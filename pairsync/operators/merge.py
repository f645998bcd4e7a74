"""Keyed updates and upserts for tables stored in immutable files. Writing a null clears the existing value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    nvl2,
    struct,
)

from pairsync.operators.joins import partition_local_lookup
from pairsync.operators.newest import last_per_key
from pairsync.operators.three_way import overwrite_with_tracking


def update_rows(
    table: DataFrame, updates: DataFrame, *keys: str, place: str | None = None
) -> DataFrame:
    """Update matching rows with the non-key columns of ``updates``, which must be unique by ``keys``.

    If ``place`` names the table's partition column, the table is not shuffled; ``updates`` should then be narrow.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    new_values = updates.select(*keys, struct(*update_cols).alias("_new"))
    if place:
        joined = partition_local_lookup(
            table, new_values, dict(zip(keys, keys)), place, lit(True), narrow=True
        )
    else:
        joined = table.join(new_values, list(keys), "left")
    return overwrite_with_tracking(
        joined, {name: nvl2("_new", f"_new.{name}", name) for name in update_cols}
    ).select(table.columns)


def update_cells(
    table: DataFrame,
    updates: DataFrame,
    key: str,
    columns: Sequence[str],
    place: str | None = None,
) -> DataFrame:
    """Apply partial updates that can set different columns on each row.

    ``updates`` must be unique by ``key``. Its ``written`` column maps a subset of ``columns`` to new string values,
    which are cast to each column's type. If ``place`` names the table's partition column, the table is not shuffled.
    """
    cell_updates = updates.select(col(key).alias("_key"), "written")
    if place:
        joined = partition_local_lookup(
            table, cell_updates, {"_key": key}, place, lit(True)
        )
    else:
        joined = table.join(cell_updates, _key_equals(key), "left")
    assignments = {
        name: expr(
            f"IF(map_contains_key(written, '{name}'),"
            f" CAST(written['{name}'] AS {table.schema[name].dataType.simpleString()}), {name})"
        )
        for name in columns
    }
    return overwrite_with_tracking(joined, assignments).select(table.columns)


def last_writes(
    updates: DataFrame,
    key: str,
    order_by: Sequence[str],
    applied_updates: DataFrame | None = None,
) -> DataFrame:
    """Merge each key's ``written`` maps into one, using last-write-wins per column.

    A column is omitted if its latest write is already in ``applied_updates``.
    """

    def explode_writes(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(
            key,
            *order_by,
            lit(is_new).alias("_new"),
            explode("written").alias("_column", "_value"),
        )

    writes = explode_writes(updates, True)
    if applied_updates is not None:
        writes = writes.union(
            explode_writes(applied_updates.join(updates, key, "left_semi"), False)
        )
    latest_writes = last_per_key(writes, [key, "_column"], order_by).filter("_new")
    return latest_writes.groupBy(key).agg(
        map_from_entries(collect_list(struct("_column", "_value"))).alias("written")
    )


def upsert_rows(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``table``, replacing rows that match on ``key`` and inserting the rest."""
    return table.join(updates, key, "left_anti").unionByName(updates)


def _key_equals(key: str) -> Column:
    return col(key) == col("_key")

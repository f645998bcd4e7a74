"""Three-way merge for a table with two writers: a source that delivers full snapshots, and jobs that override cells.

To distinguish source changes from job overrides, each delivery is compared with the previous one rather than with the
stored rows. This needs no second copy of the table: each stored row has an ``AS_DELIVERED`` map with the source values
of only the overridden cells. The map is null for rows that were created by a job and do not exist in the source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    expr,
    isnotnull,
    isnull,
    map_keys,
    size,
    struct,
    when,
)
from pyspark.sql.types import AtomicType, StructField, StructType, TimestampType

from pairsync.functions.columns import merge_maps

AS_DELIVERED = "as_delivered"
ADDED = "added"
EDITED = "edited"
REMOVED = "removed"
UNCHANGED = "unchanged"

_EMPTY_MAP_SQL = "CAST(map() AS map<string,string>)"


def to_stored_rows(delivery: DataFrame) -> DataFrame:
    """Convert a delivery to the stored schema by adding an empty ``AS_DELIVERED`` map."""
    return delivery.withColumn(AS_DELIVERED, expr(_EMPTY_MAP_SQL))


def overwrite_with_tracking(
    df: DataFrame, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply a job's writes via ``withColumns``. For stored rows, record each cell's source value on its first change."""
    tracked_fields = [
        field
        for field in df.schema
        if field.name in assignments and _is_trackable(field)
    ]
    if AS_DELIVERED not in df.columns or not tracked_fields:
        return df.withColumns(assignments)
    entries_sql = ", ".join(
        f"IF(_old.`{field.name}` <=> `{field.name}`, NULL, ('{field.name}', {_serialize_sql(field, '_old.')}))"
        for field in tracked_fields
    )
    previous_values = expr(f"map_from_entries(array_compact(array({entries_sql})))")
    updated = df.withColumns(
        {**assignments, "_old": struct(*(field.name for field in tracked_fields))}
    )
    return updated.withColumn(
        AS_DELIVERED, merge_maps(previous_values, AS_DELIVERED)
    ).drop("_old")


def reconstruct_last_delivery(stored: DataFrame, schema: StructType) -> DataFrame:
    """Reconstruct the source rows as last ingested, filling missing columns of ``schema`` with nulls."""

    def build_restore_sql(field: StructField) -> str:
        name = field.name
        if name not in stored.columns:
            return f"CAST(NULL AS {field.dataType.simpleString()})"
        if not _is_trackable(field):
            return f"`{name}`"
        source_value_sql = _deserialize_sql(field, f"{AS_DELIVERED}['{name}']")
        return f"IF(map_contains_key({AS_DELIVERED}, '{name}'), {source_value_sql}, `{name}`)"

    source_rows = stored.filter(isnotnull(AS_DELIVERED))
    return source_rows.selectExpr(
        *(f"{build_restore_sql(field)} AS `{field.name}`" for field in schema)
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Hash ``columns``, including a null indicator for each because Spark's hash skips nulls."""
    args_sql = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return expr(f"xxhash64({args_sql})")


def find_changed_keys(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return the keys of rows added or changed from ``previous`` to ``current``. Only keys and hashes are shuffled."""
    old, new = (
        df.select(key, row_hash(current.columns).alias("_digest"))
        for df in (previous, current)
    )
    return new.join(old, new.columns, "left_anti").select(key)


def diff_deliveries(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return the ``change_kind`` and ``edited`` column names for each key in either delivery, comparing exact values."""
    old, new = (
        df.select(key, struct("*").alias(side))
        for df, side in ((previous, "_old"), (current, "_new"))
    )
    changed_cols_sql = ", ".join(
        f"IF(_old.`{name}` <=> _new.`{name}`, NULL, '{name}')"
        for name in current.columns
    )
    edited_cols = expr(
        f"IF(_old IS NULL OR _new IS NULL, array(), array_compact(array({changed_cols_sql})))"
    )
    change_kind = (
        when(isnull("_old"), ADDED)
        .when(isnull("_new"), REMOVED)
        .when(size("edited") > 0, EDITED)
    )
    joined = old.join(new, key, "full").withColumn("edited", edited_cols)
    return joined.select(
        key, change_kind.otherwise(UNCHANGED).alias("change_kind"), "edited"
    )


def merge_delivery(stored: DataFrame, delivery: DataFrame, key: str) -> DataFrame:
    """Merge stored job overrides into ``delivery``, listing columns whose overrides were discarded in ``overruled``.

    An override is kept as long as the source value of that cell is unchanged. All other cells take the source value.
    """
    tracked_fields = [
        field
        for field in delivery.schema
        if field.name in stored.columns and _is_trackable(field)
    ]
    when_clauses = " ".join(
        f"WHEN '{field.name}' THEN {_serialize_sql(field)}" for field in tracked_fields
    )
    retained_entries_sql = f"map_filter(_stored.{AS_DELIVERED}, (_name, _earlier) -> _earlier <=> CASE _name {when_clauses} END)"
    overridden_rows = stored.filter(size(AS_DELIVERED) > 0).select(
        key, struct("*").alias("_stored")
    )
    joined = delivery.join(overridden_rows, key, "left")
    joined = joined.withColumn(
        AS_DELIVERED, expr(f"coalesce({retained_entries_sql}, {_EMPTY_MAP_SQL})")
    )
    assignments = {
        name: expr(
            f"IF(map_contains_key({AS_DELIVERED}, '{name}'), _stored.`{name}`, `{name}`)"
        )
        for name in StructType(tracked_fields).names
    }
    discarded_overrides = coalesce(
        array_except(map_keys(f"_stored.{AS_DELIVERED}"), map_keys(AS_DELIVERED)),
        array(),
    )
    return joined.withColumns({**assignments, "overruled": discarded_overrides}).drop(
        "_stored"
    )


def _is_trackable(field: StructField) -> bool:
    """Return whether the field is atomic. Jobs write only scalars; nested columns always take the source value."""
    return isinstance(field.dataType, AtomicType)


def _serialize_sql(field: StructField, prefix: str = "") -> str:
    """Build SQL to serialize a field. Timestamps use epoch microseconds to be independent of the session time zone."""
    column_sql = f"{prefix}`{field.name}`"
    return (
        f"string(unix_micros({column_sql}))"
        if isinstance(field.dataType, TimestampType)
        else f"string({column_sql})"
    )


def _deserialize_sql(field: StructField, value_sql: str) -> str:
    is_timestamp = isinstance(field.dataType, TimestampType)
    return (
        f"timestamp_micros(bigint({value_sql}))"
        if is_timestamp
        else f"CAST({value_sql} AS {field.dataType.simpleString()})"
    )

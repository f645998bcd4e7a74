"""Change history and point-in-time reconstruction from the audit log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    isnotnull,
    map_contains_key,
    nvl2,
    schema_of_variant,
    struct,
    when,
)

from pairsync.functions import documents
from pairsync.functions.columns import named_struct
from pairsync.operators.newest import reduce_by_key
from pairsync.operators.ordered import with_adjacent_rows

_ORDER = ["updated_timestamp", "audit_id"]


def build_attribute_history(audit_log: DataFrame) -> DataFrame:
    """Return one row per change to a match's string column, with the new value's validity interval.

    ``has_gap`` flags a change whose old value differs from the previous change's new value, and ``is_reversal`` flags
    one that reverts the previous change. Writes retried under a new audit ID are deduplicated.
    """
    event_key = ["match_id", "updated_timestamp", "old_value", "new_value"]
    events = reduce_by_key(
        audit_log.dropna(subset=["match_id", "new_value"]),
        event_key,
        audit_id=F.min("audit_id"),
    )
    changes = (
        events.withColumn("old", documents.parse_variant_map("old_value"))
        .select(
            "match_id",
            *_ORDER,
            "old",
            explode_outer(documents.parse_variant_map("new_value")),
        )
        .filter(schema_of_variant("value").isin("STRING", "VOID"))
        .select(
            "match_id",
            *_ORDER,
            col("key").alias("column_name"),
            documents.as_string(col("old")[col("key")]).alias("value_before"),
            col("value").cast("string").alias("value_after"),
        )
    )
    compare_cols = ["updated_timestamp", "value_before", "value_after"]
    return with_adjacent_rows(
        changes, ["match_id", "column_name"], _ORDER, compare_cols
    ).selectExpr(
        "audit_id",
        "column_name",
        "match_id",
        "value_before",
        "value_after",
        "updated_timestamp AS valid_from",
        "next.updated_timestamp AS valid_to",
        "previous IS NOT NULL AND NOT value_before <=> previous.value_after AS has_gap",
        "NOT value_after <=> previous.value_after AND value_after <=> previous.value_before AS is_reversal",
    )


def restore_matches_as_of(
    matches: DataFrame, audit_log: DataFrame, as_of: datetime, columns: Sequence[str]
) -> DataFrame:
    """Return ``matches`` with each of ``columns`` restored to its value before its first change after ``as_of``.

    ``restored_columns`` counts the columns restored from the audit log.
    """
    later_events = audit_log.filter(col("updated_timestamp") > as_of).withColumn(
        "old", documents.members("old_value")
    )
    first_change_aggs = [
        F.min(
            when(
                map_contains_key("old", name),
                named_struct(at=struct(*_ORDER), value=col("old")[name]),
            )
        ).alias(f"_{name}")
        for name in columns
    ]
    restored_exprs = {
        name: nvl2(f"_{name}", f"_{name}.value", name) for name in columns
    }
    restored_count = sum(isnotnull(f"_{name}").cast("int") for name in columns)
    joined = matches.join(
        later_events.groupBy("match_id").agg(*first_change_aggs), "match_id", "left"
    )
    return joined.withColumns(restored_exprs).select(
        *matches.columns, restored_count.alias("restored_columns")
    )

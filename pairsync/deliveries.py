"""Validate a delivery of matches before ingestion.

Redelivering cannot undo an ingestion: a match missing from one delivery loses everything that jobs have written to it.
Truncated deliveries and deliveries with duplicate match IDs must therefore be rejected up front.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    expr,
    isnull,
    struct,
    try_divide,
    when,
)

from pairsync.operators.three_way import ADDED, EDITED, REMOVED, UNCHANGED, row_hash

_MAX_ERROR_EXAMPLES = 10


class DeliveryRejectedError(ValueError):
    """Raised when a delivery is rejected. The stored matches are left unchanged."""


def summarize_delivery_changes(
    previous_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Count the ``added``, ``edited``, ``removed`` and ``unchanged`` matches per tenant between two deliveries.

    A match that changes tenant counts as both ``edited`` and ``moved_in`` for the new tenant. ``removed_share`` is the
    fraction of the tenant's ``earlier_matches`` missing from the entire delivery, or null if it had none. Only IDs,
    tenants and row hashes are shuffled, and the join key is the ID, so large tenants do not cause skew.
    """
    common_cols = [name for name in incoming_df.columns if name in previous_df.columns]
    old_df, new_df = (
        df.select(
            "match_id",
            struct("company_code", row_hash(common_cols).alias("digest")).alias(side),
        )
        for df, side in ((previous_df, "old"), (incoming_df, "new"))
    )
    change_kind = (
        when(isnull("old"), ADDED)
        .when(isnull("new"), REMOVED)
        .when(expr("old != new"), EDITED)
    )
    tenant_cols = [
        col("old.company_code").alias("origin"),
        col("new.company_code").alias("destination"),
    ]
    transitions_df = (
        old_df.join(new_df, "match_id", "full")
        .groupBy(*tenant_cols, change_kind.otherwise(UNCHANGED).alias("kind"))
        .count()
    )
    tenants = array_distinct(array_compact(array("origin", "destination")))
    exploded_df = transitions_df.withColumn("company_code", explode(tenants))

    def sum_counts_if(name: str, condition: str) -> Column:
        return expr(f"sum(IF({condition}, count, 0))").alias(name)

    is_owner = "company_code = coalesce(destination, origin)"
    counts_df = exploded_df.groupBy("company_code").agg(
        sum_counts_if("earlier_matches", "company_code = origin"),
        sum_counts_if("later_matches", "company_code = destination"),
        *(
            sum_counts_if(name, f"{is_owner} AND kind = '{name}'")
            for name in (ADDED, EDITED, REMOVED, UNCHANGED)
        ),
        sum_counts_if("moved_in", "company_code != origin"),
    )
    return counts_df.withColumn("removed_share", try_divide(REMOVED, "earlier_matches"))


def validate_unique_ids(delivery_df: DataFrame) -> None:
    """Reject a delivery with duplicate match IDs, since the correct row cannot be determined."""
    duplicates = (
        delivery_df.groupBy("match_id")
        .count()
        .filter("count > 1")
        .orderBy("match_id")
        .take(_MAX_ERROR_EXAMPLES)
    )
    if duplicates:
        raise DeliveryRejectedError(
            f"matches are delivered more than once, such as {[row.match_id for row in duplicates]}"
        )


def validate_removal_share(
    removed_df: DataFrame, previous_df: DataFrame, max_share: float
) -> None:
    """Reject a delivery that removes more than ``max_share`` of any tenant's previous matches."""
    removals_df = removed_df.groupBy("company_code").agg(count("*").alias("lost"))
    totals_df = previous_df.groupBy("company_code").agg(count("*").alias("had"))
    violations_df = removals_df.join(totals_df, "company_code").filter(
        col("lost") / col("had") > max_share
    )
    if examples := violations_df.orderBy("company_code").take(_MAX_ERROR_EXAMPLES):
        details = ", ".join(
            f"{removed} of {total} for {company_code!r}"
            for company_code, removed, total in examples
        )
        raise DeliveryRejectedError(
            f"more than {max_share} of a tenant's matches are missing: {details}"
        )

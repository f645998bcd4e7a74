"""Maintain ``is_catalog_active``, which indicates whether a review match's product is active in the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, isnotnull, isnull, lit, lower, when

from pairsync.operators.joins import broadcast_if_small, lookup
from pairsync.operators.merge import update_rows

ACTIVE_FLAG_COLUMN = "is_catalog_active"


def flag_changes(matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return non-deleted matches whose flag is stale or null, with the expected flag and its ``action``.

    A product is active if any of its rows in the current ``catalog`` is active, matching SKUs case-insensitively.
    Products missing from the catalog are inactive. Tenants without a catalog and tables without the flag column
    produce no changes.
    """
    if ACTIVE_FLAG_COLUMN not in matches.columns:
        matches = matches.withColumn(
            ACTIVE_FLAG_COLUMN, lit(None).cast("boolean")
        ).filter("false")
    tenants = broadcast_if_small(catalog.select("company_code").distinct())
    active_products = (
        catalog.filter("is_active")
        .select("company_code", lower("sku").alias("sku"), "is_active")
        .distinct()
    )
    candidates = matches.filter(isnull("deleted_date")).join(
        tenants, "company_code", "left_semi"
    )
    joined = lookup(
        candidates,
        active_products,
        {"company_code": "company_code", "sku": lower("base_sku")},
    )
    expected_flag = isnotnull("is_active")
    return joined.filter(~equal_null(ACTIVE_FLAG_COLUMN, expected_flag)).select(
        "match_id",
        "company_code",
        "base_sku",
        expected_flag.alias(ACTIVE_FLAG_COLUMN),
        when(expected_flag, "reactivated").otherwise("deactivated").alias("action"),
    )


def apply_flag_changes(
    matches: DataFrame, changes: DataFrame, keys: Sequence[str] = ("match_id",)
) -> DataFrame:
    return (
        update_rows(matches, changes.select(*keys, ACTIVE_FLAG_COLUMN), *keys)
        if ACTIVE_FLAG_COLUMN in matches.columns
        else matches
    )

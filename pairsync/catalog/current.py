"""Select the current catalog snapshot and determine which tenants need a sync."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnull, when

from pairsync.functions.matches import home_store, is_home_store
from pairsync.operators.newest import (
    filter_to_partitions,
    filter_latest_partitions,
    latest_partition_per_group,
)

ELIGIBLE = "eligible"


def current_catalog(catalog: DataFrame) -> DataFrame:
    """Return the latest home-store snapshot for each tenant."""
    return filter_latest_partitions(
        catalog.filter(is_home_store("source_store")), "company_code", ["capture_date"]
    )


def get_catalog_at_version(catalog: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each tenant's home-store snapshot for its ``version_date`` in ``versions``."""
    partitions = versions.select(
        "company_code", col("version_date").alias("capture_date")
    )
    return filter_to_partitions(
        catalog.filter(is_home_store("source_store")), partitions
    )


def get_latest_captures(
    catalog: DataFrame, tenants: DataFrame, stores: Column
) -> DataFrame:
    """Return ``latest_capture_date`` per tenant and ``source_store``, covering at least the tenants' ``stores``."""
    tenant_stores = tenants.select(
        "company_code", explode(stores).alias("source_store")
    )
    latest = latest_partition_per_group(
        catalog, tenant_stores.columns, ["capture_date"], tenant_stores
    )
    return latest.withColumnRenamed("capture_date", "latest_capture_date")


def build_initial_versions(tenants: DataFrame) -> DataFrame:
    """Build the version table from tenant settings, for use before the first sync writes one."""
    return tenants.select(
        "company_code", col("synced_capture_date").alias("version_date")
    ).dropna()


def compute_sync_status(
    tenants: DataFrame, catalog: DataFrame, versions: DataFrame, force: bool = False
) -> DataFrame:
    """Return each tenant's sync status, post-sync ``version_date`` and upsert ``action``.

    With ``force``, tenants that are already in sync are also eligible.
    """
    latest = get_latest_captures(
        catalog.filter(is_home_store("source_store")), tenants, array(home_store())
    )
    status = (
        when(expr("catalog_syncup_process IS NOT TRUE"), "disabled")
        .when(isnull("latest_capture_date"), "no_catalog")
        .when(expr("latest_capture_date = version_date") & (not force), "in_sync")
        .otherwise(ELIGIBLE)
    )
    is_eligible = status == ELIGIBLE
    return (
        tenants.join(latest, "company_code", "left")
        .join(versions, "company_code", "left")
        .select(
            "company_code",
            "latest_capture_date",
            status.alias("status"),
            when(~is_eligible, "none")
            .when(isnull("version_date"), "insert")
            .otherwise("update")
            .alias("action"),
            when(is_eligible, col("latest_capture_date"))
            .otherwise(col("version_date"))
            .alias("version_date"),
        )
    )

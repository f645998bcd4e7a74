"""Enrich new matches with base and competitor product attributes, since suggestions carry only a few of them."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, map_from_entries, struct

from pairsync.catalog.current import current_catalog
from pairsync.catalog.sync import CHANGES_COLUMN, MATCHES, CatalogSync, format_sync_note
from pairsync.functions.columns import is_in
from pairsync.operators.joins import build_key_prefilter
from pairsync.operators.merge import update_cells
from pairsync.plans.sync_rules import plan_sync
from pairsync.plans.tenants import filter_sync_enabled_tenants, iter_tenant_groups
from pairsync.refresh import attributes, gpc
from pairsync.refresh.steps import writable_columns


def enrich_from_tenant_catalog(
    matches: DataFrame, tenants: DataFrame, catalog: DataFrame, now: datetime
) -> DataFrame:
    """Populate the ``base_`` columns of the materialized ``matches`` as a forced catalog sync would."""
    tenants_to_sync = filter_sync_enabled_tenants(tenants).join(
        matches, "company_code", "left_semi"
    )
    dfs = [
        matches.join(
            filter_sync_enabled_tenants(tenants), "company_code", "left_anti"
        ).select(matches.columns)
    ]
    for codes in iter_tenant_groups(tenants_to_sync):
        tenant_filter = is_in("company_code", codes)
        plan = plan_sync(tenants.filter(tenant_filter), catalog.schema, matches.columns)
        sync = CatalogSync(plan, current_catalog(catalog.filter(tenant_filter)))
        dfs.append(
            sync.apply(
                matches.filter(tenant_filter), MATCHES, format_sync_note(now)
            ).drop(CHANGES_COLUMN)
        )
    return reduce(DataFrame.union, dfs)


def enrich_from_global_catalog(
    matches: DataFrame,
    tenants: DataFrame,
    snapshots: DataFrame,
    brand_master: DataFrame,
) -> DataFrame:
    """Enrich the materialized ``matches`` with non-placeholder values from their latest snapshots.

    The brand type is set even for matches that have no snapshot.
    """
    snapshots = build_key_prefilter(matches)(snapshots, gpc.listing_join_key())
    attribute_updates = attributes.gpc_changes(matches, snapshots).select(
        "match_id", "column_name", "new_value"
    )
    brand_types = attributes.refreshed_brand_types(
        matches, tenants, snapshots, brand_master
    )
    updates = attribute_updates.union(
        brand_types.select("match_id", lit("comp_brandtype"), "comp_brandtype")
    )
    update_map = map_from_entries(
        collect_list(struct("column_name", "new_value"))
    ).alias("written")
    return update_cells(
        matches,
        updates.groupBy("match_id").agg(update_map),
        "match_id",
        writable_columns(matches),
    )

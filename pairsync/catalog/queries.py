"""Catalog queries over a directory of input tables.

Discrepancy queries cover every sync-enabled tenant, whether or not a sync is due. Queries that write use a
temporary warehouse; the input directory is never modified.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    inline,
    lit,
    size,
    when,
)

from pairsync.catalog import history, reports
from pairsync.catalog.active_flags import apply_flag_changes, flag_changes
from pairsync.catalog.current import (
    ELIGIBLE,
    current_catalog,
    build_initial_versions,
    compute_sync_status,
)
from pairsync.catalog.families import resolve_family_roots
from pairsync.catalog.sync import (
    CHANGES_COLUMN,
    MATCHES,
    REVIEWS,
    TARGETS,
    CatalogSync,
    format_sync_note,
)
from pairsync.concurrency import run_concurrently
from pairsync.match_tables import SHARD_COLUMN, MatchTable
from pairsync.operators.joins import broadcast_if_small
from pairsync.operators.merge import update_rows
from pairsync.plans.sync_rules import (
    DEFAULT_MAPPING,
    SyncPlan,
    plan_sync,
    with_tenant_rules,
    without_overrides,
)
from pairsync.plans.tenants import filter_sync_enabled_tenants
from pairsync.sources.scratch import materialize
from pairsync.sources.tables import read_table, read_tables
from pairsync.sources.warehouse import Warehouse

SYNC_AT = datetime(2025, 1, 7, 1, tzinfo=UTC)

PLAIN_TEXT_COLUMNS = [
    entry.target_column
    for entry in DEFAULT_MAPPING
    if entry.transform_name is None and not entry.target_column.endswith("price")
]
DISPLAY_COLUMNS = ("base_title", "base_brand", "base_url", "base_category")

# Match columns included to help investigate a discrepancy.
CONTEXT_COLUMNS = (
    *reports.REPORTED_COLUMNS,
    "comp_sku",
    "match_type",
    "active",
    "model_used",
    *DISPLAY_COLUMNS,
    "base_upc",
    "base_size",
    "base_uom",
    "base_pack_size",
    "base_total_size",
    "comp_upc",
    "comp_brand",
)

_SYNC_TABLES = ("tenants", "catalog_snapshots", "product_matches")


def _build_default_plan(
    tenants: DataFrame, catalog: DataFrame, columns: Sequence[str]
) -> SyncPlan:
    """Build a sync plan for ``columns`` from the default mapping, without overrides or barcode list resolution."""
    plan = plan_sync(
        without_overrides(filter_sync_enabled_tenants(tenants)), catalog.schema, columns
    )
    return replace(plan, resolve_barcode_lists=frozenset())


def _find_default_discrepancies(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    tenants, catalog, matches = read_tables(spark, data_dir, *_SYNC_TABLES)
    sync = CatalogSync(
        _build_default_plan(tenants, catalog, columns), current_catalog(catalog)
    )
    return sync.discrepancies(matches, MATCHES)


def catalog_text_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plain text attributes of live matches that differ from the current catalog, ignoring case."""
    return _find_default_discrepancies(spark, data_dir, PLAIN_TEXT_COLUMNS)


def catalog_price_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live matches whose stored price differs numerically from the catalog's ('$4.50' equals 4.5)."""
    return _find_default_discrepancies(spark, data_dir, ["base_price"]).drop(
        "column_name"
    )


def catalog_json_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies in the two columns derived from the catalog's JSON, using structural comparison."""
    return _find_default_discrepancies(
        spark, data_dir, ["base_custom_attributes", "base_sub_sub_sub_subcategory"]
    )


def catalog_size_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies in pack size and total size, which are derived from free-text catalog fields."""
    return _find_default_discrepancies(
        spark, data_dir, ["base_pack_size", "base_total_size"]
    )


def catalog_override_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies in columns with tenant-specific mapping overrides."""
    tenants, catalog, matches = read_tables(spark, data_dir, *_SYNC_TABLES)
    plan = plan_sync(
        filter_sync_enabled_tenants(tenants), catalog.schema, matches.columns
    ).only(lambda rule: rule.overridden)
    sync = CatalogSync(
        replace(plan, resolve_barcode_lists=frozenset()), current_catalog(catalog)
    )
    return sync.discrepancies(matches, MATCHES)


def catalog_discrepancy_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a forced sync and return every change it would make to a match, with a reason and context columns."""
    tenants, catalog, matches = read_tables(spark, data_dir, *_SYNC_TABLES)
    sync = CatalogSync(
        plan_sync(
            filter_sync_enabled_tenants(tenants), catalog.schema, matches.columns
        ),
        current_catalog(catalog),
    )
    discrepancies = sync.discrepancies(matches, MATCHES, CONTEXT_COLUMNS)
    return discrepancies.withColumn(
        "update_reason", concat("column_name", lit(" is not matching"))
    )


def multi_upc_resolution(
    spark: SparkSession, data_dir: str, run_at: datetime = SYNC_AT
) -> DataFrame:
    """Select one barcode per match from its product's barcode list, write it back, and return the changes."""
    warehouse = Warehouse.temporary(spark, data_dir)
    tenants, catalog, matches = map(warehouse.read, _SYNC_TABLES)
    enabled_tenants = without_overrides(
        filter_sync_enabled_tenants(tenants).filter("multi_upc_resolution_enabled")
    )
    sync = CatalogSync(
        plan_sync(enabled_tenants, catalog.schema, ["base_upc"]),
        current_catalog(catalog),
    )
    changes = materialize(sync.discrepancies(matches, MATCHES).drop("column_name"))
    note = lit(format_sync_note(run_at)).alias("internal_notes")
    with warehouse.transaction() as transaction:
        updates = changes.select("match_id", col("new_value").alias("base_upc"), note)
        table = MatchTable(warehouse)
        table.update_in_place(
            transaction,
            changes,
            lambda df: update_rows(df, updates, "match_id", place=SHARD_COLUMN),
        )
    return changes


def catalog_sync_merge(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = DISPLAY_COLUMNS,
    run_at: datetime = SYNC_AT,
) -> DataFrame:
    """Write a new version of the matches with ``columns`` synced, and return it with a ``changed`` flag."""
    warehouse = Warehouse.temporary(spark, data_dir)
    tenants, catalog, matches = map(warehouse.read, _SYNC_TABLES)
    sync = CatalogSync(
        _build_default_plan(tenants, catalog, columns), current_catalog(catalog)
    )
    with warehouse.transaction() as transaction:
        synced_matches = transaction.replace(
            MATCHES.table,
            sync.apply(matches, MATCHES, format_sync_note(run_at)),
            hidden=[CHANGES_COLUMN],
        )
    has_changed = size(f"{CHANGES_COLUMN}.column_name") > 0
    return synced_matches.select(
        "match_id",
        "company_code",
        *columns,
        "internal_notes",
        has_changed.alias("changed"),
    )


def catalog_active_flag_sync(
    spark: SparkSession, data_dir: str, run_at: datetime = SYNC_AT
) -> DataFrame:
    """Reconcile ``is_catalog_active`` in the review queue, write the updates and a report, and return the changes."""
    warehouse = Warehouse.temporary(spark, data_dir)
    tenants, catalog, reviews = map(
        warehouse.read, ("tenants", "catalog_snapshots", REVIEWS.table)
    )
    reviews_to_sync = reviews.join(
        filter_sync_enabled_tenants(tenants), "company_code", "left_semi"
    )
    changes = materialize(flag_changes(reviews_to_sync, current_catalog(catalog)))
    review_table = MatchTable(warehouse, REVIEWS.table)
    with warehouse.transaction() as transaction:
        run_concurrently(
            spark,
            lambda: review_table.update(
                transaction, changes, lambda df: apply_flag_changes(df, changes)
            ),
            lambda: reports.write_flags(transaction, changes, run_at.date()),
        )
    return changes


def catalog_version_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which tenants need a sync, and write the version table that the sync would produce."""
    warehouse = Warehouse.temporary(spark, data_dir)
    tenants = warehouse.read("tenants")
    status = materialize(
        compute_sync_status(
            tenants,
            warehouse.read("catalog_snapshots"),
            build_initial_versions(tenants),
        )
    )
    with warehouse.transaction() as transaction:
        transaction.replace(
            "catalog_versions", status.select("company_code", "version_date").dropna()
        )
    return status


def catalog_sync_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the synced columns per tenant and target table, with their comparison type and override flag."""
    tenants, catalog = read_tables(spark, data_dir, "tenants", "catalog_snapshots")
    columns_by_target = {
        target.label: read_table(spark, data_dir, target.table).columns
        for target in TARGETS
    }
    target_columns = [name for names in columns_by_target.values() for name in names]
    tenant_rules = with_tenant_rules(
        filter_sync_enabled_tenants(tenants), catalog.schema, target_columns
    )
    targets = array(
        *(
            when(col("column_name").isin(names), label)
            for label, names in columns_by_target.items()
        )
    )
    return tenant_rules.select("company_code", inline("rules")).select(
        "company_code",
        explode(array_compact(targets)).alias("target_table"),
        "column_name",
        "comparison",
        "overridden",
    )


def _preview_sync_summary(warehouse: Warehouse) -> DataFrame:
    """Compute the summary of the next catalog sync without applying its changes."""
    tenants = warehouse.read("tenants")
    catalog = warehouse.read("catalog_snapshots")
    status = compute_sync_status(tenants, catalog, build_initial_versions(tenants))
    eligible_tenants = broadcast_if_small(
        status.filter(col("status") == ELIGIBLE).select("company_code")
    )
    latest_catalog = current_catalog(catalog)
    tables = {target: warehouse.read(target.table) for target in TARGETS}
    columns = [name for df in tables.values() for name in df.columns]
    sync = CatalogSync(
        plan_sync(
            tenants.join(eligible_tenants, "company_code"), catalog.schema, columns
        ),
        latest_catalog,
        reused=True,
    )
    changes = [
        sync.discrepancies(df, target, reports.REPORTED_COLUMNS).withColumn(
            "target_table", lit(target.label)
        )
        for target, df in tables.items()
    ]
    return reports.summarize(
        eligible_tenants,
        reduce(DataFrame.union, changes),
        flag_changes(tables[REVIEWS], latest_catalog),
    )


def catalog_sync_summary(
    spark: SparkSession, data_dir: str, run_at: datetime = SYNC_AT
) -> DataFrame:
    """Count catalog sync changes per eligible tenant and target, and write the summaries with nonzero counts."""
    warehouse = Warehouse.temporary(spark, data_dir)
    summary = materialize(_preview_sync_summary(warehouse))
    with warehouse.transaction() as transaction:
        reports.write_summary(transaction, summary, run_at.date())
    return summary


def catalog_sync_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per eligible tenant with the number of values and flags a catalog sync would change."""
    return reports.compute_tenant_totals(
        _preview_sync_summary(Warehouse.temporary(spark, data_dir))
    )


def catalog_snapshot_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed between consecutive snapshots of each store."""
    return history.compute_snapshot_delta(
        read_table(spark, data_dir, "catalog_snapshots")
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact catalog snapshots into validity periods per product (SCD Type 2)."""
    return history.build_validity_periods(
        read_table(spark, data_dir, "catalog_snapshots")
    )


def variant_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current product's family root, flagging dangling parent references and cycles."""
    return resolve_family_roots(
        current_catalog(read_table(spark, data_dir, "catalog_snapshots"))
    )

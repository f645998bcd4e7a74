"""Sync the matches and the review queue with each tenant's latest catalog.

Only the partitions of tenants due for a sync are rewritten, each by the task that reads it: the catalog values are
shuffled to the match partitions, so the matches themselves are not shuffled.

The job commits three times: the matches, the review queue, and finally the reports with the new catalog versions.
The two tables are computed concurrently, and each is committed atomically with its change log. If a run fails between
commits, its tenants remain due; the next run makes no further changes to a committed table and reports from the logs.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pairsync.catalog import reports
from pairsync.catalog.active_flags import apply_flag_changes, flag_changes
from pairsync.catalog.current import (
    ELIGIBLE,
    get_catalog_at_version,
    build_initial_versions,
    compute_sync_status,
)
from pairsync.catalog.sync import (
    CHANGES_COLUMN,
    MATCHES,
    REVIEWS,
    CatalogSync,
    SyncTarget,
    explode_changes,
    format_sync_note,
)
from pairsync.concurrency import run_concurrently
from pairsync.functions.columns import is_in
from pairsync.jobs import match_intake
from pairsync.jobs.run import JobRun
from pairsync.match_tables import SHARD_COLUMN, MatchTable
from pairsync.operators.merge import upsert_rows
from pairsync.plans.sync_rules import plan_sync
from pairsync.plans.tenants import filter_sync_enabled_tenants, iter_tenant_groups
from pairsync.sources.tables import empty_table
from pairsync.sources.warehouse import Transaction, Warehouse

VERSIONS_TABLE = "catalog_versions"
CHANGE_LOG_TABLES = {
    MATCHES: "catalog_match_changes",
    REVIEWS: "catalog_review_changes",
}
FLAG_LOG_TABLE = "catalog_flag_changes"

# For each tenant with an unfinished sync, the warehouse version at which that sync began.
_UNREPORTED_SINCE_KEY = "catalog_sync_unreported_since"
_CHANGE_SCHEMA = (
    "target_table string, match_id bigint, column_name string, company_code string, base_sku string,"
    " comp_source_store string, old_value string, new_value string"
)


def catalog_versions(warehouse: Warehouse) -> DataFrame:
    """Return the capture date that each tenant was last synced to."""
    return (
        warehouse.read(VERSIONS_TABLE)
        if warehouse.has(VERSIONS_TABLE)
        else build_initial_versions(warehouse.read("tenants"))
    )


def run(job: JobRun, force: bool = False) -> None:
    """Sync tenants that have a newer catalog version or, with ``force``, all sync-enabled tenants."""
    match_intake.run(job)
    tenant_groups = iter_tenant_groups(
        filter_sync_enabled_tenants(job.warehouse.read("tenants"))
    )
    job.for_tenants(tenant_groups, partial(_sync_tenants, job, force))


def logged_changes(warehouse: Warehouse, since: int = 0) -> DataFrame:
    """Return one row per table, match and column changed by syncs started at or after version ``since``."""
    log_dfs = [
        warehouse.read_since(table, since)
        for table in CHANGE_LOG_TABLES.values()
        if warehouse.has(table)
    ]
    return (
        reduce(DataFrame.union, log_dfs)
        if log_dfs
        else empty_table(warehouse.spark, StructType.fromDDL(_CHANGE_SCHEMA))
    )


def _sync_tenants(job: JobRun, force: bool, enabled: Sequence[str]) -> None:
    warehouse = job.warehouse
    tenants_df, catalog_df = (
        warehouse.read(name).filter(is_in("company_code", enabled))
        for name in ("tenants", "catalog_snapshots")
    )
    status_df = compute_sync_status(
        tenants_df, catalog_df, catalog_versions(warehouse), force
    )
    eligible_tenants = (
        status_df.filter(col("status") == ELIGIBLE)
        .select("company_code", "version_date")
        .toArrow()
    )
    if not (tenant_codes := eligible_tenants["company_code"].to_pylist()):
        return
    new_versions_df = warehouse.spark.createDataFrame(eligible_tenants)
    tenant_filter = is_in("company_code", tenant_codes)
    snapshot_df = get_catalog_at_version(catalog_df, new_versions_df)
    reviews_df = warehouse.read(REVIEWS.table).filter(tenant_filter)
    plan = plan_sync(
        tenants_df.filter(tenant_filter),
        snapshot_df.schema,
        [*warehouse.read(MATCHES.table).columns, *reviews_df.columns],
    )

    # The review queue's transaction opens first and commits second, so a failure after the matches commit aborts it.
    with warehouse.reopened().transaction() as reviews_txn:
        sync, flag_changes_df = run_concurrently(
            warehouse.spark,
            lambda: CatalogSync(plan, snapshot_df, reused=True),
            lambda: reviews_txn.append(
                FLAG_LOG_TABLE, flag_changes(reviews_df, snapshot_df)
            ),
        )
        with warehouse.transaction() as matches_txn:
            start_versions = dict.fromkeys(
                tenant_codes, warehouse.version
            ) | warehouse.mark(_UNREPORTED_SINCE_KEY, {})
            matches_txn.set_mark(_UNREPORTED_SINCE_KEY, start_versions)
            run_concurrently(
                warehouse.spark,
                lambda: _sync_table(
                    matches_txn,
                    tenant_codes,
                    sync,
                    MATCHES,
                    format_sync_note(job.run_at),
                ),
                lambda: _sync_table(
                    reviews_txn,
                    tenant_codes,
                    sync,
                    REVIEWS,
                    format_sync_note(job.run_at),
                    flag_changes_df,
                ),
            )
        job.step_done(MATCHES.table)
    warehouse.refresh()
    job.step_done(REVIEWS.table)
    _finalize_sync(job, tenant_codes, new_versions_df)


def _sync_table(
    transaction: Transaction,
    tenant_codes: Sequence[str],
    sync: CatalogSync,
    target: SyncTarget,
    note: str,
    flag_changes_df: DataFrame | None = None,
) -> None:
    table = MatchTable(transaction.warehouse, target.table)

    def apply_sync(df: DataFrame) -> DataFrame:
        synced_df = sync.apply(df, target, note, place=SHARD_COLUMN)
        if flag_changes_df is None:
            return synced_df
        return apply_flag_changes(
            synced_df,
            table.with_shard(transaction, flag_changes_df),
            [SHARD_COLUMN, "match_id"],
        )

    changes_df = explode_changes(
        table.rewrite_tenants(transaction, tenant_codes, apply_sync, [CHANGES_COLUMN]),
        reports.REPORTED_COLUMNS,
    )
    transaction.append(
        CHANGE_LOG_TABLES[target],
        changes_df.select(lit(target.label).alias("target_table"), "*"),
    )


def _finalize_sync(
    job: JobRun, tenant_codes: Sequence[str], new_versions_df: DataFrame
) -> None:
    warehouse = job.warehouse
    start_versions = warehouse.mark(_UNREPORTED_SINCE_KEY)
    tenants_by_start_version = defaultdict(list)
    for code in tenant_codes:
        tenants_by_start_version[start_versions[code]].append(code)

    def read_unreported(read_log_since: Callable[[int], DataFrame]) -> DataFrame:
        log_dfs = (
            read_log_since(version).filter(is_in("company_code", codes))
            for version, codes in tenants_by_start_version.items()
        )
        return reduce(DataFrame.union, log_dfs)

    changes_df = read_unreported(partial(logged_changes, warehouse))
    flag_changes_df = read_unreported(partial(warehouse.read_since, FLAG_LOG_TABLE))
    versions_df = upsert_rows(
        catalog_versions(warehouse), new_versions_df, "company_code"
    )
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            lambda: reports.write_changes(transaction, changes_df, job.day),
            lambda: reports.write_flags(transaction, flag_changes_df, job.day),
            lambda: reports.write_summary(
                transaction,
                reports.summarize(new_versions_df, changes_df, flag_changes_df),
                job.day,
            ),
            lambda: transaction.replace(VERSIONS_TABLE, versions_df),
        )
        transaction.set_mark(
            _UNREPORTED_SINCE_KEY,
            {
                code: start_versions[code]
                for code in start_versions.keys() - set(tenant_codes)
            },
        )

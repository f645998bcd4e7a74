"""Query wrappers that run each job on a temporary warehouse over ``data_dir`` and read back its output.

The input directory is never modified. Run times default to the end of the sample data, so results are reproducible.
"""

from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    lit,
    raise_error,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from pairsync.catalog.reports import CHANGE_REPORT
from pairsync.catalog.sync import MATCHES, REVIEWS
from pairsync.export import files
from pairsync.export.changes import read_exported_values
from pairsync.export.selection import STORE_PAIR_KEYS
from pairsync.functions.numbers import number
from pairsync.ingestion import submission
from pairsync.jobs import (
    accept_suggestions,
    catalog_sync,
    feed_load,
    match_export,
    match_update,
    review_metrics,
)
from pairsync.jobs.queue_recovery import FINDINGS_TABLE
from pairsync.jobs.registry import run_job
from pairsync.jobs.run import STOPPED
from pairsync.match_tables import INTAKE_LOG_TABLE
from pairsync.operators.three_way import diff_deliveries
from pairsync.plans.refresh_columns import GPC, PRICING
from pairsync.plans.tenants import filter_sync_enabled_tenants
from pairsync.queues import COMPLETED
from pairsync.refresh.drain import STATUSES
from pairsync.refresh.rules import TOTAL_SIZE_SOURCES
from pairsync.sources.csv_files import read_csv
from pairsync.sources.warehouse import Warehouse

RUN_AT = datetime(2025, 1, 6, 22, tzinfo=UTC)

# Catalog columns included in customer-facing export files.
CUSTOMER_BASE_COLUMNS = (
    "base_upc",
    "base_title",
    "base_url",
    "base_size",
    "base_uom",
    "base_pack_size",
)


def _after(
    spark: SparkSession, data_dir: str, job_name: str, run_at: datetime, **options: Any
) -> Warehouse:
    warehouse = Warehouse.temporary(spark, data_dir)
    run_job(job_name, warehouse, run_at, **options).raise_unless_succeeded()
    return warehouse


def match_export_job(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the export and return scanned and per-audience exported row counts by tenant and store pair."""
    warehouse = _after(spark, data_dir, "match-export", run_at)
    written = files.count_written_rows(warehouse, run_at.date(), files.PER_COMPETITOR)
    scanned = warehouse.read_or_empty(
        match_export.EXPORT_LOG_TABLE,
        "company_code string, base_source_store string, comp_source_store string, scanned_rows bigint",
    )
    return scanned.join(
        written.filter(col("subset") == files.EVERY_SEGMENT).drop("subset"),
        STORE_PAIR_KEYS,
        "left",
    )


def export_segment_files(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Export the segment files and return each segment's per-competitor and consolidated row counts."""
    warehouse = _after(spark, data_dir, "match-export", run_at, segments_only=True)
    per_competitor, consolidated = (
        files.count_written_rows(
            warehouse, run_at.date(), scope, files.SEGMENT_EXPORT
        ).withColumn("scope", lit(scope))
        for scope in (files.PER_COMPETITOR, files.CONSOLIDATED)
    )
    mismatch = raise_error(lit("the internal and the external set differ in length"))
    return per_competitor.union(consolidated).select(
        "company_code",
        substr("subset", lit(len(files.SEGMENT_PREFIX) + 1)).alias("segment"),
        "scope",
        *STORE_PAIR_KEYS[1:],
        when(F.expr("internal_rows = external_rows"), col("internal_rows"))
        .otherwise(mismatch)
        .alias("row_count"),
    )


def catalog_sync_job(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the catalog sync and return its change log: one row per table, match and changed column."""
    return catalog_sync.logged_changes(_after(spark, data_dir, "catalog-sync", run_at))


def catalog_sync_restart(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Interrupt a catalog sync after the matches are written, restart it, and summarize the stored data per tenant."""
    initial_warehouse = Warehouse.temporary(spark, data_dir)
    interrupted = run_job(
        "catalog-sync",
        initial_warehouse,
        run_at,
        should_stop=lambda step: step == MATCHES.table,
    )
    if interrupted.status != STOPPED:
        interrupted.raise_unless_succeeded()
    warehouse = initial_warehouse.reopened()
    run_job("catalog-sync", warehouse, run_at).raise_unless_succeeded()

    def count_changes(table: str, total_col: str, changed_col: str) -> DataFrame:
        original = warehouse.read_input(table)
        base_values = struct(
            *(name for name in original.columns if name.startswith("base_"))
        )
        old_values = original.select("match_id", base_values.alias("old"))
        joined = warehouse.read(table).join(old_values, "match_id", "left")
        return _aggregate_by_tenant(
            joined,
            **{
                total_col: count("*"),
                changed_col: count_if(~equal_null(base_values, "old")),
            },
        )

    report_paths = list(warehouse.folders(CHANGE_REPORT).values())
    reported = read_csv(
        spark,
        report_paths,
        "match_id bigint",
        warehouse.path(CHANGE_REPORT),
        ["company_code"],
    )
    counts = _join_tenant_metrics(
        filter_sync_enabled_tenants(warehouse.read("tenants")).select("company_code"),
        catalog_sync.catalog_versions(warehouse).withColumnRenamed(
            "version_date", "synced_capture_date"
        ),
        count_changes(MATCHES.table, "match_rows", "changed_matches"),
        count_changes(REVIEWS.table, "review_rows", "changed_reviews"),
        _aggregate_by_tenant(reported, reported_changes=count("*")),
    )
    return counts.select(
        "company_code",
        "synced_capture_date",
        "match_rows",
        "review_rows",
        "changed_matches",
        "changed_reviews",
        "reported_changes",
    )


def sync_then_export(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Sync, export, and return the internal files' catalog values, flagging synced changes as ``refreshed``."""
    warehouse = _after(spark, data_dir, "catalog-sync", run_at)
    run_job("match-export", warehouse, run_at).raise_unless_succeeded()
    refreshed = (
        catalog_sync.logged_changes(warehouse)
        .filter(
            (col("target_table") == MATCHES.label)
            & col("column_name").isin(*CUSTOMER_BASE_COLUMNS)
        )
        .selectExpr("match_id", "true AS refreshed")
        .distinct()
    )
    exported = read_exported_values(warehouse, run_at.date(), CUSTOMER_BASE_COLUMNS)
    return exported.join(refreshed, "match_id", "left").fillna(False)


def _ingest_next_delivery(warehouse: Warehouse, run_at: datetime) -> Warehouse:
    """Reopen the warehouse with ``later_matches`` as its input matches, ingest them, and return the warehouse."""
    next_warehouse = warehouse.reopened(
        product_matches=warehouse.inputs.path("later_matches")
    )
    run_job("match-intake", next_warehouse, run_at).raise_unless_succeeded()
    return next_warehouse


def _with_exported_flag(
    rows: DataFrame, warehouse: Warehouse, run_at: datetime
) -> DataFrame:
    exported_ids = read_exported_values(warehouse, run_at.date(), []).select(
        "match_id", lit(True).alias("exported")
    )
    return rows.join(exported_ids, "match_id", "left").fillna({"exported": False})


def match_intake_changes(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Sync, ingest the next source delivery, and return the resulting match changes for the synced tenants.

    ``edited`` lists the columns changed by the source; ``overruled`` is the subset previously written by the sync.
    A match moved from an unsynced tenant is new to the warehouse and counts as added.
    """
    warehouse = _ingest_next_delivery(
        _after(spark, data_dir, "catalog-sync", run_at), run_at
    )
    schema = "match_id bigint, company_code string, change_kind string, edited array<string>, overruled array<string>"
    formatted_columns = {
        name: array_join(sort_array(name), ",") for name in ("edited", "overruled")
    }
    return warehouse.read_or_empty(INTAKE_LOG_TABLE, schema).withColumns(
        formatted_columns
    )


def match_edits_to_export(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Sync and update the matches, ingest the next source delivery, and export.

    Return one row per match in either delivery, with its source change type, stored values and ``exported`` flag.
    """
    warehouse = _after(spark, data_dir, "catalog-sync", run_at)
    run_job("match-update", warehouse, run_at).raise_unless_succeeded()
    next_warehouse = _ingest_next_delivery(warehouse, run_at)
    run_job("match-export", next_warehouse, run_at).raise_unless_succeeded()
    changes = diff_deliveries(
        warehouse.read_input(MATCHES.table),
        next_warehouse.read_input(MATCHES.table),
        "match_id",
    )
    stored = changes.join(
        next_warehouse.read(MATCHES.table), "match_id", "left"
    ).select(
        "match_id",
        "change_kind",
        size("edited").alias("edited_columns"),
        *"company_code active base_sku comp_sku match_type base_title base_size comp_title comp_price".split(),
    )
    return _with_exported_flag(stored, next_warehouse, run_at)


def match_update_job(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Drain the update queue and return the final status of every request that was pending."""
    return _after(spark, data_dir, "match-update", run_at).read_or_empty(
        STATUSES,
        "request_id string, process_id bigint, ingestion_status string, status_comments string",
    )


def _read_listing_outcomes(warehouse: Warehouse) -> DataFrame:
    schema = "process_id bigint, match_id bigint, status string, modified boolean"
    return warehouse.read_or_empty(match_update.OUTCOMES, schema)


def gpc_update_job(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the queued refreshes from the global product catalog, and return each listing's outcome."""
    return _read_listing_outcomes(
        _after(spark, data_dir, "match-update", run_at, process_type=GPC)
    )


def pricing_update_job(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the queued refreshes from the pricing feed, and return each listing's outcome."""
    return _read_listing_outcomes(
        _after(spark, data_dir, "match-update", run_at, process_type=PRICING)
    )


def update_queue_serial_drain(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Drain the queue serially, so each process sees all earlier changes, and return the resulting matches."""
    return _after(spark, data_dir, "match-update", run_at, serial=True).read(
        "product_matches"
    )


def _read_ingestion_outcomes(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_or_empty(
        submission.OUTCOMES_TABLE,
        "request_id string, company_code string, ingestion_status string, status_comments string,"
        " success_count bigint, failed_count bigint, skipped_count bigint",
    )


def auto_ingestion_job(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Drain the ingestion queue and return the outcome and counts of every request that was pending."""
    return _read_ingestion_outcomes(_after(spark, data_dir, "auto-ingestion", run_at))


def accepted_suggestions_upsert(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Upsert accepted suggestions into the matches and return the action taken for each pair."""
    return _after(spark, data_dir, "accept-suggestions", run_at).read(
        accept_suggestions.ACTIONS_TABLE
    )


def match_id_handover(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Accept suggestions from previous days, ingest the next source delivery, then accept the remaining suggestions.

    Return one row per stored match with its ``origin``: the source, or a suggestion and the run that inserted it.
    """
    initial_warehouse = _after(
        spark,
        data_dir,
        "accept-suggestions",
        run_at - timedelta(days=1),
        before=run_at.date(),
    )
    warehouse = _ingest_next_delivery(initial_warehouse, run_at)
    run_job(
        "accept-suggestions", warehouse, run_at, since=run_at.date()
    ).raise_unless_succeeded()
    origins = warehouse.read(accept_suggestions.ORIGINS_TABLE).select(
        "match_id",
        "suggestion_id",
        when(col("inserted_at") < run_at, 1).otherwise(2).alias("run_no"),
    )
    matches = warehouse.read(MATCHES.table).join(origins, "match_id", "left")
    return matches.selectExpr(
        "IF(run_no IS NULL, 'source', 'suggestion') AS origin",
        "coalesce(suggestion_id, match_id) AS origin_id",
        *"match_id run_no company_code base_source_store base_sku comp_source_store comp_sku match_type active".split(),
    )


def new_match_onboarding(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Submit, accept, enrich and export suggestions; return each new match's main columns and ``exported`` flag."""
    warehouse = _after(spark, data_dir, "match-onboarding", run_at)
    origins = warehouse.read_or_empty(
        accept_suggestions.ORIGINS_TABLE, "match_id bigint, suggestion_id bigint"
    )
    return _with_exported_flag(
        origins.join(warehouse.read(MATCHES.table), "match_id"), warehouse, run_at
    ).select(
        *"suggestion_id company_code base_sku comp_source_store comp_sku match_type base_title base_upc".split(),
        *"base_size comp_title comp_brand comp_brandtype comp_price exported".split(),
    )


def pricing_feed_load(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load the pricing feed and return loaded, duplicate and quarantined row counts per delivery."""
    return _after(spark, data_dir, "feed-load", run_at).read(feed_load.LOAD_LOG_TABLE)


def landed_feed_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load the pricing feed, refresh all matches from it, and return their main columns and ``modified`` flag."""
    warehouse = _after(spark, data_dir, "feed-load", run_at)
    run_job("feed-refresh", warehouse, run_at).raise_unless_succeeded()
    audit_records = warehouse.read_since("match_audit", 0).select(
        "match_id", "audit_id"
    )
    return (
        warehouse.read(MATCHES.table)
        .join(audit_records, "match_id", "left")
        .select(
            "match_id",
            isnotnull("audit_id").alias("modified"),
            *(
                f"comp_{name}"
                for name in (
                    "title",
                    "price",
                    "brand",
                    "size",
                    "uom",
                    "pack_size",
                    "brandtype",
                )
            ),
            *(number(name).alias(name) for name in TOTAL_SIZE_SOURCES),
        )
    )


def _read_review_metrics(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_or_empty(
        review_metrics.METRICS_TABLE,
        "match_id bigint, report_name string, metric_date date, company_code string, base_sku string,"
        " comp_source_store string, match_type string",
    )


def review_metrics_job(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Backfill metrics for automatically verified matches across all days and return the metrics table."""
    return _read_review_metrics(
        _after(spark, data_dir, "review-metrics", run_at, all_days=True)
    )


def queue_recovery(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Recover both queues, and return each request that was in processing with its idle time and new status."""
    return _after(spark, data_dir, "queue-recovery", run_at).read(FINDINGS_TABLE)


def daily_cycle_run(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run all daily jobs against shared tables and return one row of job metrics per tenant."""
    warehouse = _after(spark, data_dir, "daily-cycle", run_at)
    exports = warehouse.read_or_empty(
        match_export.EXPORT_LOG_TABLE, "company_code string, exported_rows bigint"
    )
    updates = warehouse.read_or_empty(
        match_update.OUTCOMES, "company_code string, modified boolean"
    )
    return _join_tenant_metrics(
        warehouse.read("tenants").select("company_code"),
        _aggregate_by_tenant(exports, exported_matches=F.sum("exported_rows")),
        catalog_sync.catalog_versions(warehouse).withColumnRenamed(
            "version_date", "catalog_version"
        ),
        _aggregate_by_tenant(
            catalog_sync.logged_changes(warehouse), catalog_changes=count("*")
        ),
        _aggregate_by_tenant(
            updates, listings_checked=count("*"), listings_modified=count_if("modified")
        ),
        _aggregate_by_tenant(
            _read_ingestion_outcomes(warehouse),
            ingestion_requests_completed=count_if(col("ingestion_status") == COMPLETED),
            suggestions_accepted=F.sum("success_count"),
        ),
        _aggregate_by_tenant(_read_review_metrics(warehouse), metric_rows=count("*")),
    )


def _aggregate_by_tenant(rows: DataFrame, **aggregates: Column) -> DataFrame:
    return rows.groupBy("company_code").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _join_tenant_metrics(tenants: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda acc, df: acc.join(df, "company_code", "left"), metric_dfs, tenants
    ).fillna(0)

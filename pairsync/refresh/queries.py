"""Refresh queries over a directory of input tables. Queries that write output use a temporary warehouse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    json_object_keys,
    lit,
    sort_array,
)

from pairsync.operators.newest import reduce_by_key
from pairsync.plans.refresh_columns import (
    CUSTOM_ATTRIBUTES,
    GPC_COLUMN_MAPPING,
    applicable_column_mapping,
)
from pairsync.refresh import (
    attributes,
    gpc,
    outcomes,
    pricing,
    reports,
    requests,
    rules,
)
from pairsync.refresh.drain import UpdateQueueProcessor
from pairsync.sources.scratch import materialize
from pairsync.sources.tables import read_table, read_tables
from pairsync.sources.warehouse import Warehouse

REFRESH_AT = datetime(2025, 1, 6, 22, tzinfo=UTC)


def gpc_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot and the snapshot count for each listing in the global product catalog."""
    fields = {
        name: name
        for name in ("gpc_id", "capture_date", "product_title", "brand", "list_price")
    }
    latest_snapshot = gpc.latest_capture_agg(
        **fields, strength_concentration="pharmacy.strength_concentration"
    )
    snapshots = read_table(spark, data_dir, "gpc_snapshots")
    listings = reduce_by_key(
        snapshots, gpc.LISTING_KEY, newest=latest_snapshot, snapshots=count("*")
    )
    return listings.select(*gpc.LISTING_KEY, "newest.*", "snapshots")


def gpc_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that a full refresh from the global product catalog would write."""
    return attributes.gpc_changes(
        *read_tables(spark, data_dir, "product_matches", "gpc_snapshots")
    )


def gpc_custom_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rebuilt custom attributes for matches with changes in the global product catalog."""
    matches, snapshots = read_tables(
        spark, data_dir, "product_matches", "gpc_snapshots"
    )
    return attributes.gpc_attribute_replacements(matches, snapshots).drop(
        CUSTOM_ATTRIBUTES
    )


def pricing_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's row from its tenant's latest pricing delivery."""
    pricing_rows = attributes.current_pricing_rows(
        *read_tables(spark, data_dir, "product_matches", "pricing_feed")
    )
    return pricing_rows.select(
        "match_id",
        *pricing.DELIVERY_PARTITION_COLUMNS,
        "crawled_at",
        "product_title",
        "pack_size",
        "effective_price",
        "versions"
    )


def pricing_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that a full refresh from the latest pricing delivery would write."""
    return attributes.pricing_changes(
        *read_tables(spark, data_dir, "product_matches", "pricing_feed")
    )


def pricing_custom_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged custom attributes for matches with changes in the latest pricing delivery."""
    return attributes.pricing_attribute_merges(
        *read_tables(spark, data_dir, "product_matches", "pricing_feed")
    )


def pack_size_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and unit of marketplace listings, using the preferred pack size entry in each source."""
    return attributes.preferred_pack_sizes(
        *read_tables(
            spark,
            data_dir,
            "product_matches",
            "tenants",
            "gpc_snapshots",
            "pricing_feed",
        )
    )


def comp_brand_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each match's refreshed competitor brand as national, private label or exclusive."""
    return attributes.refreshed_brand_types(
        *read_tables(
            spark,
            data_dir,
            "product_matches",
            "tenants",
            "gpc_snapshots",
            "brand_master",
        )
    )


def comp_total_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute raw and normalised competitor total sizes from pack and unit size, and cast them to double."""
    totals = attributes.recomputed_totals(
        read_table(spark, data_dir, "product_matches")
    )
    return totals.withColumns(
        {name: col(name).try_cast("double") for name in rules.TOTAL_SIZE_SOURCES}
    )


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise mismatches between the global product catalog and the pricing feed per store."""
    return attributes.disagreement_by_store(
        *read_tables(
            spark, data_dir, "product_matches", "gpc_snapshots", "pricing_feed"
        )
    )


def update_queue_claim_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending processes with their claim rank and validation result."""
    queue, tenants = read_tables(spark, data_dir, "update_requests", "tenants")
    output_columns = ["oldest_timestamp", "company_code", "pending_rows", "verdict"]
    processes_df = requests.processes(requests.pending_requests(queue), tenants).select(
        "process_id", *output_columns
    )
    return requests.with_claim_rank(processes_df).select(
        "process_id", "claim_rank", *output_columns
    )


def update_request_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches requested by each pending process, deduplicated and assigned to batches."""
    listings = UpdateQueueProcessor(Warehouse.temporary(spark, data_dir)).listings()
    return requests.assign_batches(
        listings.select("process_id", "match_id", "request_id", *requests.LISTING)
    )


def update_merged_matches(
    spark: SparkSession, data_dir: str, run_at: datetime = REFRESH_AT
) -> DataFrame:
    """Merge all queued updates into the matches table, and return each match with its count of modifying processes."""
    warehouse = Warehouse.temporary(spark, data_dir)
    writes = outcomes.build_match_writes(
        UpdateQueueProcessor(warehouse).stored_outcomes, run_at
    )
    merged = outcomes.merge_writes(warehouse.read("product_matches"), writes)
    with warehouse.transaction() as transaction:
        transaction.replace("product_matches", merged)
    process_counts = writes.groupBy("match_id").agg(
        count("*").alias("modifying_processes")
    )
    matches = warehouse.read("product_matches").select(
        "match_id",
        "comp_title",
        "comp_brand",
        "comp_price",
        "comp_size",
        "comp_uom",
        "comp_pack_size",
    )
    return matches.join(process_counts, "match_id", "left").fillna(
        0, "modifying_processes"
    )


def update_audit_append(
    spark: SparkSession, data_dir: str, run_at: datetime = REFRESH_AT
) -> DataFrame:
    """Append the queued updates to the audit trail, and return the new rows with the mapped columns they changed."""
    warehouse = Warehouse.temporary(spark, data_dir)
    with warehouse.transaction() as transaction:
        appended = reports.append_audit(
            transaction, UpdateQueueProcessor(warehouse).stored_outcomes, run_at
        )
    changed_columns = array_except(
        json_object_keys("new_value"), lit(list(rules.DERIVED_COLUMNS))
    )
    return appended.select(
        "updated_by",
        "match_id",
        "audit_id",
        "company_code",
        "updated_reason",
        "update_action",
        "base_sku",
        "comp_sku",
        "comp_source_store",
        array_join(sort_array(changed_columns), ",").alias("changed_columns"),
        "old_value",
        "new_value",
    )


def update_report_rows(
    spark: SparkSession, data_dir: str, run_at: datetime = REFRESH_AT
) -> DataFrame:
    """Write each process's before-and-after report, and return its mapped columns in long format."""
    warehouse = Warehouse.temporary(spark, data_dir)
    handled = UpdateQueueProcessor.handled(
        UpdateQueueProcessor(warehouse).stored_outcomes
    )
    with warehouse.transaction() as transaction:
        reports.write_process_reports(
            transaction, materialize(requests.assign_batches(handled)), run_at.date()
        )
    column_mapping = applicable_column_mapping(
        GPC_COLUMN_MAPPING,
        warehouse.read("product_matches"),
        warehouse.read("gpc_snapshots"),
    )
    return reports.build_report_cells(handled, list(column_mapping))


def update_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successes, failures and errors in each batch of each pending process."""
    outcomes_df = UpdateQueueProcessor(Warehouse.temporary(spark, data_dir)).outcomes()
    projected = materialize(
        outcomes_df.select(
            "process_id",
            "company_code",
            "process_type",
            "match_id",
            "status",
            "modified",
        )
    )
    return reports.batch_summary(
        requests.assign_batches(UpdateQueueProcessor.handled(projected))
    )

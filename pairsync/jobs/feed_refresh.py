"""Refresh every match from its tenant's latest landed pricing feed delivery, without requiring an update request."""

from pairsync.concurrency import run_concurrently
from pairsync.ingestion.feed import read_latest_deliveries
from pairsync.jobs.run import JobRun
from pairsync.match_tables import MatchTable
from pairsync.plans.refresh_columns import (
    CUSTOM_ATTRIBUTES,
    PRICING,
    PRICING_COLUMN_MAPPING,
    applicable_column_mapping,
)
from pairsync.refresh import outcomes, reports, requests
from pairsync.refresh.steps import RefreshTables, build_refresh_steps
from pairsync.sources.schemas import INPUT_TABLES
from pairsync.sources.scratch import materialize
from pairsync.sources.tables import empty_table


def run(job: JobRun) -> None:
    """Write changes to mapped columns, custom attributes and derived values, plus an audit row per changed match."""
    warehouse, now = job.warehouse, job.run_at
    MatchTable(warehouse).take_in_arrivals()
    empty_snapshots = empty_table(warehouse.spark, INPUT_TABLES["gpc_snapshots"])
    tables = RefreshTables.of(
        warehouse, feed=read_latest_deliveries(warehouse), snapshots=empty_snapshots
    )
    attribute_keys = [
        *applicable_column_mapping(PRICING_COLUMN_MAPPING, tables.matches, tables.feed),
        CUSTOM_ATTRIBUTES,
    ]
    listings = materialize(
        requests.full_refresh_listings(
            tables.matches, warehouse.read("tenants"), PRICING, attribute_keys, now
        )
    )
    listing_outcomes = materialize(
        outcomes.listing_outcomes(build_refresh_steps(listings, tables, (PRICING,)))
    )
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            lambda: outcomes.persist_writes(
                transaction, outcomes.build_match_writes(listing_outcomes, now)
            ),
            lambda: reports.append_audit(transaction, listing_outcomes, now),
        )

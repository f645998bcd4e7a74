"""Onboard model suggestions end to end: submit them, enrich and insert the accepted ones, and export to customers.

Each step commits independently and derives its pending work from persisted state. The next run therefore resumes an
interrupted one, and also picks up suggestions submitted in the meantime by batch or streaming ingestion.
"""

from pyspark.sql import DataFrame

from pairsync.ingestion import filling
from pairsync.ingestion.submission import SUBMITTED_TABLE
from pairsync.jobs import accept_suggestions, auto_ingestion, match_export
from pairsync.jobs.run import JobRun
from pairsync.match_tables import MatchTable
from pairsync.operators.joins import filter_by_dates
from pairsync.operators.shuffles import shuffles_sized_for
from pairsync.refresh import snapshots
from pairsync.sources.scratch import materialize

# High-water mark: the warehouse version up to which submitted suggestions have been merged into the matches.
_ACCEPTED_VERSION_KEY = "onboarding_version"


def run(job: JobRun) -> None:
    """Run onboarding, enriching new matches from both catalogs before they are committed.

    Enrichment does not change other matches or any catalog version.
    """
    auto_ingestion.run(job)
    job.step_done("auto-ingestion")
    _accept_submitted(job)
    job.step_done("accept-suggestions")
    match_export.run(job)


def _accept_submitted(job: JobRun) -> None:
    warehouse = job.warehouse
    if not warehouse.has(SUBMITTED_TABLE):
        return
    accepted = warehouse.read_since(
        SUBMITTED_TABLE, warehouse.mark(_ACCEPTED_VERSION_KEY, 0)
    ).filter("success")
    if accepted.isEmpty():
        return
    MatchTable(warehouse).take_in_arrivals()
    suggestions = filter_by_dates(
        warehouse.read("match_suggestions"), "load_date", accepted.select("load_date")
    )
    tenants, catalog, brand_master = map(
        warehouse.read, ("tenants", "catalog_snapshots", "brand_master")
    )
    with shuffles_sized_for(
        suggestions, warehouse.read("product_matches")
    ), warehouse.transaction() as transaction:

        def enrich_matches(matches: DataFrame) -> DataFrame:
            with_base_attributes = materialize(
                filling.enrich_from_tenant_catalog(
                    matches, tenants, catalog, job.run_at
                )
            )
            return filling.enrich_from_global_catalog(
                with_base_attributes,
                tenants,
                snapshots.update_latest_snapshots(transaction),
                brand_master,
            )

        accept_suggestions.upsert_accepted_suggestions(
            job,
            transaction,
            suggestions.join(accepted, "suggestion_id", "left_semi"),
            enrich_matches,
        )
        transaction.set_mark(_ACCEPTED_VERSION_KEY, warehouse.version)

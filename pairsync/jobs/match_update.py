"""Process the update queue.

Refreshed matches, audit rows, reports and request statuses are committed atomically. Requests are only claimed by
that commit, so a failed run writes nothing and leaves them pending. If two concurrent runs process the same
requests, only one can commit.

Each run reads only the data its requests need: input files added since the last run, and the row groups of the
stored matches, snapshots and deliveries that contain the requested keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pairsync.concurrency import run_concurrently
from pairsync.jobs.run import JobRun
from pairsync.match_tables import MatchTable
from pairsync.refresh import outcomes, reports, requests
from pairsync.refresh.drain import UpdateQueueProcessor
from pairsync.sources.warehouse import Transaction

TIME_LIMIT_SECONDS = 1800

OUTCOMES = "update_outcomes"
BATCH_SUMMARY_TABLE = "update_batch_summary"


def run(
    job: JobRun,
    process_type: str | None = None,
    max_processes: int | None = None,
    serial: bool = False,
    landed_feed: bool = False,
) -> None:
    """Run the pending update processes, optionally limited to one ``process_type`` or the oldest ``max_processes``.

    Each process is evaluated against the matches as of the start of the job. With ``serial``, it also sees changes from
    the processes claimed before it. With ``landed_feed``, prices are read from the table written by ``feed-load``.
    """
    warehouse, now = job.warehouse, job.run_at
    MatchTable(warehouse).take_in_arrivals()
    processor = UpdateQueueProcessor(warehouse, process_type, max_processes, serial)
    if processor.processes.isEmpty():
        return
    with warehouse.transaction() as transaction:
        listing_outcomes = processor.with_stored_sources(
            transaction, landed_feed
        ).stored_outcomes
        run_concurrently(
            warehouse.spark,
            lambda: _write_reports(
                job, transaction, processor.handled(listing_outcomes)
            ),
            lambda: outcomes.persist_writes(
                transaction, outcomes.build_match_writes(listing_outcomes, now)
            ),
            lambda: reports.append_audit(transaction, listing_outcomes, now),
            lambda: processor.close_requests(transaction, now),
        )


def _write_reports(
    job: JobRun, transaction: Transaction, processed_listings: DataFrame
) -> None:
    batched_outcomes = transaction.append(
        OUTCOMES,
        requests.assign_batches(processed_listings).withColumn(
            "judged_at", lit(job.run_at)
        ),
    )
    run_concurrently(
        job.warehouse.spark,
        lambda: transaction.append(
            BATCH_SUMMARY_TABLE, reports.batch_summary(batched_outcomes)
        ),
        lambda: reports.write_process_reports(transaction, batched_outcomes, job.day),
    )

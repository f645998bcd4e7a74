"""Incrementally load pricing feed deliveries that have new files, or reload all deliveries if files were removed."""

from pairsync.ingestion import feed
from pairsync.jobs.run import JobRun
from pairsync.sources.arrivals import InputFileChanges

LOAD_LOG_TABLE = "feed_load_log"


def run(job: JobRun) -> None:
    """Overwrite only the affected delivery partitions and log their row counts by outcome."""
    file_changes = InputFileChanges(job.warehouse, "pricing_feed")
    if file_changes.is_unchanged:
        return
    rows = file_changes.all_rows()
    if file_changes.only_added:
        rows = feed.get_full_deliveries(rows, file_changes.new_rows())
    with job.warehouse.transaction() as transaction:
        transaction.append(
            LOAD_LOG_TABLE, feed.summarize_load(feed.land_feed(rows, transaction))
        )
        file_changes.note_taken_in(transaction)

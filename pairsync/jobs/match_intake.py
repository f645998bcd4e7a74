"""Ingest the latest source delivery of matches. Every job that reads matches does this first; this job runs it standalone."""

from pairsync.catalog.sync import TARGETS
from pairsync.jobs.run import JobRun
from pairsync.match_tables import MatchTable


def run(
    job: JobRun, max_removed_share: float | None = None, force: bool = False
) -> None:
    """Sync both match tables with the input and record the changes in ``match_intake_log``.

    A delivery is rejected if it would remove more than ``max_removed_share`` of an existing tenant's matches. The
    threshold persists for all jobs and streams until changed; 1 disables it. ``force`` bypasses it for this delivery only.
    """
    tables = [MatchTable(job.warehouse, target.table) for target in TARGETS]
    if max_removed_share is not None:
        for table in tables:
            table.limit_removals(max_removed_share)
    for table in tables:
        table.take_in_arrivals(force)

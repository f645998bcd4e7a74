"""Process the ingestion queue: submit each requested day's suggestions for a decision and record the outcomes."""

from pairsync.ingestion.submission import QUEUE_TABLE, handle_requests
from pairsync.jobs.run import JobRun
from pairsync.queues import PENDING, filter_by_status

TIME_LIMIT_SECONDS = 3600


def run(job: JobRun, max_requests: int | None = None) -> None:
    """Process all pending requests, or the oldest ``max_requests``. Reports and statuses are committed atomically."""
    pending_requests = filter_by_status(job.warehouse.read(QUEUE_TABLE), PENDING)
    if max_requests is not None:
        pending_requests = pending_requests.orderBy(
            "created_timestamp", "request_id"
        ).limit(max_requests)
    if pending_requests.isEmpty():
        return
    with job.warehouse.transaction() as transaction:
        handle_requests(pending_requests, transaction, job.run_at)

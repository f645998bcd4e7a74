"""Requeue requests left in the processing state by a crashed worker."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pairsync.jobs import auto_ingestion, match_update
from pairsync.jobs.run import JobRun
from pairsync.queues import PENDING, find_idle_requests, record_statuses

FINDINGS_TABLE = "queue_recovery_findings"


class _QueueConfig(NamedTuple):
    name: str
    table: str
    enqueued: str
    claimed_by: str
    limit_seconds: int


_QUEUES = (
    _QueueConfig(
        "update",
        "update_requests",
        "ingested_timestamp",
        "process_id",
        match_update.TIME_LIMIT_SECONDS,
    ),
    _QueueConfig(
        "ingestion",
        "ingestion_requests",
        "created_timestamp",
        "request_id",
        auto_ingestion.TIME_LIMIT_SECONDS,
    ),
)


def run(job: JobRun) -> None:
    """Reset requests to pending when their idle time exceeds their job's timeout."""
    warehouse = job.warehouse
    requests_by_queue = {queue: warehouse.read(queue.table) for queue in _QUEUES}
    queue_findings = [
        find_idle_requests(
            requests, queue.enqueued, queue.claimed_by, job.run_at, queue.limit_seconds
        ).select(lit(queue.name).alias("queue_name"), "*")
        for queue, requests in requests_by_queue.items()
    ]
    with warehouse.transaction() as transaction:
        findings = transaction.replace(
            FINDINGS_TABLE, reduce(DataFrame.union, queue_findings)
        )
        timed_out = findings.filter(col("new_status") == PENDING).withColumnRenamed(
            "new_status", "ingestion_status"
        )
        for queue, requests in requests_by_queue.items():
            status_updates = timed_out.filter(col("queue_name") == queue.name)
            record_statuses(
                transaction, queue.table, requests, status_updates, job.run_at
            )

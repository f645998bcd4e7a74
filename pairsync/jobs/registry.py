"""Job registry and the entry point for running a job by name."""

import time
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from pairsync.jobs import (
    accept_suggestions,
    auto_ingestion,
    catalog_sync,
    daily_cycle,
    feed_load,
    feed_refresh,
    match_export,
    match_intake,
    match_onboarding,
    match_update,
    queue_recovery,
    review_metrics,
)
from pairsync.jobs.run import (
    FAILED,
    STOPPED,
    SUCCEEDED,
    JobResult,
    JobRun,
    JobStoppedError,
    TenantsFailedError,
    log,
)
from pairsync.sources.scratch import scratch_scope
from pairsync.sources.warehouse import Warehouse

JOBS: dict[str, Callable[..., None]] = {
    "match-export": match_export.run,
    "catalog-sync": catalog_sync.run,
    "match-update": match_update.run,
    "auto-ingestion": auto_ingestion.run,
    "review-metrics": review_metrics.run,
    "accept-suggestions": accept_suggestions.run,
    "match-onboarding": match_onboarding.run,
    "match-intake": match_intake.run,
    "feed-load": feed_load.run,
    "feed-refresh": feed_refresh.run,
    "queue-recovery": queue_recovery.run,
    "daily-cycle": daily_cycle.run,
}


def run_job(
    name: str,
    warehouse: Warehouse,
    run_at: datetime | None = None,
    should_stop: Callable[[str], bool] | None = None,
    **options: Any,
) -> JobResult:
    """Run a job, capturing its errors in the result instead of raising. ``options`` are passed to its ``run``."""
    if name not in JOBS:
        raise KeyError(f"unknown job {name!r}; the jobs are {', '.join(JOBS)}")
    job = JobRun(warehouse, (run_at or datetime.now(UTC)).astimezone(UTC), should_stop)
    status = SUCCEEDED
    error = None
    start_time = time.monotonic()
    try:
        with scratch_scope(warehouse.spark):
            JOBS[name](job, **options)
        if job.failed_tenants:
            raise TenantsFailedError(*job.failed_tenants) from next(
                iter(job.failed_tenants.values())
            )
    except JobStoppedError as exc:
        status, error = STOPPED, exc
    except Exception as exc:
        log.exception("%s failed", name)
        status, error = FAILED, exc
    return JobResult(
        name,
        status,
        time.monotonic() - start_time,
        warehouse.version,
        tuple(job.failed_tenants),
        error,
    )

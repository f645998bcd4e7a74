"""Run the daily jobs sequentially, so each job sees the changes committed by the previous one."""

from pairsync.jobs import (
    auto_ingestion,
    catalog_sync,
    match_export,
    match_update,
    review_metrics,
)
from pairsync.jobs.run import JobRun

STEPS = {
    "match-export": match_export.run,
    "catalog-sync": catalog_sync.run,
    "match-update": match_update.run,
    "auto-ingestion": auto_ingestion.run,
    "review-metrics": review_metrics.run,
}

_PROGRESS_KEY = "daily_cycle"


def get_completed_steps(job: JobRun) -> list[str]:
    return job.warehouse.mark(_PROGRESS_KEY, {}).get(job.day.isoformat(), [])


def run(job: JobRun) -> None:
    """Run the jobs not yet completed for the run date, so a rerun resumes where the previous run stopped.

    A job-level failure aborts the cycle. If only some tenants fail, the cycle continues and the next run retries that job.
    """
    for name, run_step in STEPS.items():
        if name in get_completed_steps(job):
            continue
        step_job = JobRun(job.warehouse, job.run_at, job.should_stop)
        run_step(step_job)
        job.failed_tenants.update(step_job.failed_tenants)
        if not step_job.failed_tenants:
            with job.warehouse.transaction() as transaction:
                transaction.set_mark(
                    _PROGRESS_KEY,
                    {job.day.isoformat(): [*get_completed_steps(job), name]},
                )
        job.step_done(name)

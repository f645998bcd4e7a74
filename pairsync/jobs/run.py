"""Job execution context, result and error types."""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from pairsync.sources.storage import is_valid_partition_value, folder_value
from pairsync.sources.warehouse import Transaction, Warehouse

log = logging.getLogger("pairsync")

SUCCEEDED = "succeeded"
FAILED = "failed"
STOPPED = "stopped"

# Records the invalid rows that caused a job to skip a tenant.
FAULTS_TABLE = "match_faults"

_UNREADABLE_FILE_PATTERN = re.compile(r"FAILED_READ_FILE.*?/(company_code=[^/]*)/")


class JobStoppedError(Exception):
    """Raised when a job stops on request after committing the named step."""


class TenantError(Exception):
    """A tenant's configuration or data prevents a job from processing that tenant."""


class TenantsFailedError(Exception):
    """Raised when a job completes for all tenants except the listed ones."""


@dataclass
class JobRun:
    """Context for one job run. ``should_stop`` is called with the step name after each committed step."""

    warehouse: Warehouse
    run_at: datetime
    should_stop: Callable[[str], bool] | None = None
    failed_tenants: dict[str, BaseException] = field(default_factory=dict)

    @property
    def day(self) -> date:
        return self.run_at.astimezone(UTC).date()

    def step_done(self, step: str) -> None:
        log.info("committed %s at version %d", step, self.warehouse.version)
        if self.should_stop and self.should_stop(step):
            raise JobStoppedError(step)

    def tenant_failed(self, company_code: str, error: BaseException) -> None:
        log.error("tenant %s failed: %s", company_code, error)
        self.failed_tenants[company_code] = error

    def set_aside(self, transaction: Transaction, df: DataFrame) -> set[str]:
        """Mark tenants with a ``fault`` in the materialized batch ``df`` as failed and return their codes.

        Invalid rows are appended to ``FAULTS_TABLE``. The batch continues without these tenants.
        """
        invalid_rows = df.filter(isnotnull("fault")).select(
            "company_code", "match_id", "fault"
        )
        tenant_faults = (
            invalid_rows.groupBy("company_code")
            .agg(F.min("fault"), F.count("*"))
            .collect()
        )
        if tenant_faults:
            transaction.append(
                FAULTS_TABLE, invalid_rows.withColumn("run_at", lit(self.run_at))
            )
        for code, fault, count in tenant_faults:
            self.tenant_failed(
                code,
                TenantError(f"{fault} ({count} matches, listed in {FAULTS_TABLE})"),
            )
        return {code for code, *_ in tenant_faults}

    def for_tenants(
        self,
        groups: Iterable[Sequence[str]],
        process_batch: Callable[[Sequence[str]], None],
    ) -> None:
        """Call ``process_batch`` on each tenant group as a single batch.

        An unreadable file aborts the batch. If it is in a tenant's partition, that tenant is marked as failed and the
        batch is retried without it. Other errors cannot be attributed to one tenant and fail the job immediately.
        """
        for group in groups:
            for code in group:
                if not is_valid_partition_value("company_code", code):
                    self.tenant_failed(
                        code, TenantError("no folder can be named for this code")
                    )
            while codes := [code for code in group if code not in self.failed_tenants]:
                try:
                    process_batch(codes)
                    break
                except Exception as error:
                    if not (
                        affected_tenants := _find_tenants_with_unreadable_files(
                            error
                        ).intersection(codes)
                    ):
                        raise
                    for code in sorted(affected_tenants):
                        self.tenant_failed(code, error)


def _find_tenants_with_unreadable_files(error: Exception) -> set[str]:
    """Extract tenant codes from a read error. Spark reports either a path or a URL, which escapes the name again."""
    partition_dirs = _UNREADABLE_FILE_PATTERN.findall(str(error))
    return {
        folder_value(variant)
        for dir_name in partition_dirs
        for variant in (dir_name, unquote(dir_name))
    }


@dataclass(frozen=True)
class JobResult:
    job: str
    status: str
    seconds: float
    version: int
    failed_tenants: tuple[str, ...] = ()
    error: Exception | None = None

    def raise_unless_succeeded(self) -> None:
        if self.error:
            raise self.error

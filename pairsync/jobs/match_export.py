"""Export each enabled tenant's matches to the daily internal and customer files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from pairsync.concurrency import run_concurrently
from pairsync.export import files
from pairsync.export.selection import STORE_PAIR_KEYS
from pairsync.functions.columns import is_in
from pairsync.jobs.run import JobRun
from pairsync.match_tables import MatchTable
from pairsync.operators.shuffles import shuffles_sized_for
from pairsync.plans.export_layout import export_settings
from pairsync.plans.tenants import collect_tenant_codes, iter_tenant_groups
from pairsync.sources.scratch import materialize

EXPORT_LOG_TABLE = "export_log"


def run(job: JobRun, segments_only: bool = False) -> None:
    """Publish one folder per tenant, replacing any previous export for the same day.

    If a tenant's export fails, its previous files are kept and other tenants are not blocked. With
    ``segments_only``, only the segment sets are written, as a separate report alongside the full export.
    """
    warehouse = job.warehouse
    MatchTable(warehouse).take_in_arrivals()
    settings = export_settings(warehouse.read("tenants"))
    settings = materialize(
        files.with_layouts(settings, warehouse.read("product_matches").columns)
    )
    job.for_tenants(
        iter_tenant_groups(settings),
        partial(_export_tenants, job, settings, segments_only),
    )


def _export_tenants(
    job: JobRun, settings: DataFrame, segments_only: bool, codes: Sequence[str]
) -> None:
    warehouse = job.warehouse
    tenant_filter = is_in("company_code", codes)
    matches, catalog = (
        warehouse.read(name).filter(tenant_filter)
        for name in ("product_matches", "catalog_snapshots")
    )
    with shuffles_sized_for(matches):
        # Broadcast the group's few settings rows to avoid skew: shuffling by tenant sends all its matches to one task.
        staged = materialize(
            files.build_export_lines(
                matches,
                broadcast(settings.filter(tenant_filter)),
                catalog,
                segments_only,
            )
        )
    report = files.SEGMENT_EXPORT if segments_only else files.EXPORT
    with warehouse.transaction() as transaction:
        failed_codes = job.set_aside(transaction, staged)
        valid_rows = staged.filter(~is_in("company_code", failed_codes))
        output_dir = transaction.new_folder(report)
        counts = valid_rows.groupBy(
            lit(report).alias("report"),
            lit(job.run_at).alias("exported_at"),
            *STORE_PAIR_KEYS,
        ).agg(
            F.sum("scanned_rows").alias("scanned_rows"),
            count("*").alias("exported_rows"),
        )
        _, exported_codes = run_concurrently(
            warehouse.spark,
            lambda: files.write_files(valid_rows, settings, output_dir, job.day),
            lambda: set(
                collect_tenant_codes(transaction.append(EXPORT_LOG_TABLE, counts))
            ),
        )
        for code in set(codes) - failed_codes:
            folder = files.tenant_folder(code, job.day)
            if code in exported_codes:
                transaction.publish(report, f"{output_dir}/{folder}", key=folder)
            else:
                transaction.withdraw(report, folder)

"""Record automatically verified matches, once for each report their tenant receives."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, coalesce, col, concat, explode, lit

from pairsync.functions.columns import map_of
from pairsync.functions.matches import is_auto_verified
from pairsync.functions.times import utc_date
from pairsync.jobs.run import JobRun
from pairsync.match_tables import MatchTable
from pairsync.plans.tenants import iter_tenant_groups

METRICS_TABLE = "review_metrics"

# Suffix appended to the tenant code to form the report name, by report type.
REPORT_SUFFIXES = {
    "tpvr": "-external",
    "tpvr_manager": "-manager",
    "tpvr_upc": "-upc",
    "tpvr_equivalent": "-equivalent",
}


def build_review_metrics(matches: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return one row per automatically verified match and report for ``tenants``, dated by its last verification."""
    suffixes = map_of({kind: lit(suffix) for kind, suffix in REPORT_SUFFIXES.items()})
    reports = (
        tenants.select(
            "company_code", explode(array_distinct("reports_available")).alias("kind")
        )
        .select(
            "company_code",
            concat("company_code", suffixes[col("kind")]).alias("report_name"),
        )
        .dropna()
    )
    verified_at = coalesce("manager_verified_date", "customer_verified_date")
    return (
        matches.filter(is_auto_verified() & verified_at.isNotNull())
        .join(reports, "company_code")
        .select(
            "match_id",
            "report_name",
            utc_date(verified_at).alias("metric_date"),
            "company_code",
            "base_sku",
            "comp_source_store",
            "match_type",
        )
    )


def run(job: JobRun, all_days: bool = False) -> None:
    """Append metrics for the run date, or for all dates if ``all_days`` is set. Existing rows are skipped."""
    tenants = job.warehouse.read("tenants").filter("tpvr_level >= 1")
    MatchTable(job.warehouse).take_in_arrivals()
    job.for_tenants(
        iter_tenant_groups(tenants), partial(_write_metrics, job, tenants, all_days)
    )


def _write_metrics(
    job: JobRun, tenants: DataFrame, all_days: bool, codes: Sequence[str]
) -> None:
    warehouse = job.warehouse
    in_scope = col("company_code").isin(codes) & (
        lit(all_days) | (col("metric_date") == job.day)
    )
    metrics = build_review_metrics(warehouse.read("product_matches"), tenants).filter(
        in_scope
    )
    if warehouse.has(METRICS_TABLE):
        existing_metrics = warehouse.read(METRICS_TABLE).filter(in_scope)
        metrics = metrics.join(
            existing_metrics, ["match_id", "report_name", "metric_date"], "left_anti"
        )
    # Partition by tenant and sort by date to enable data skipping without creating a small file per day.
    clustered = metrics.hint("rebalance", "company_code").sortWithinPartitions(
        "company_code", "metric_date"
    )
    with warehouse.transaction() as transaction:
        transaction.append(METRICS_TABLE, clustered, folders=["company_code"])

"""Resolve update queue requests into the listings to refresh.

Pending rows with the same ``process_id`` form a process. Its earliest row specifies the tenant, the source and the
columns to refresh (``keys``). A match-level process lists its matches row by row, while a competitor-level process
requests all matches between two stores.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    lower,
    regexp_substr,
    unix_seconds,
    when,
)

from pairsync.functions import documents
from pairsync.functions.columns import literal_string_array, named_struct
from pairsync.functions.matches import is_found
from pairsync.functions.text import non_empty, trim
from pairsync.functions.times import epoch_date
from pairsync.operators.joins import broadcast_if_small, lookup, build_key_prefilter
from pairsync.operators.newest import first_per_key
from pairsync.operators.ordered import row_numbers
from pairsync.plans.refresh_columns import GPC, PRICING
from pairsync.queues import PENDING, filter_by_status

BATCH_SIZE = 500
UNKNOWN_TENANT = "unknown_tenant"
NO_KEYS = "no_keys"
UNKNOWN_TYPE = "unknown_type"
READY = "ready"

# Grouping key for the requests that are handled as one process.
WORK_ID = "work_id"
CLAIM_ORDER = ["oldest_timestamp", "process_id"]
REQUEST_ORDER = [*CLAIM_ORDER, "request_id"]
LISTING = ["base_source_store", "base_sku", "comp_source_store", "comp_sku"]

_ARRIVAL_ORDER = ["ingested_timestamp", "request_id"]
_INHERITED_COLUMNS = [
    WORK_ID,
    *CLAIM_ORDER,
    "company_code",
    "process_type",
    "whole_competitor",
    "keys",
    "pack_size_store_family",
    "copy_brand_type",
]


def pending_requests(queue: DataFrame, group_column: str = "process_id") -> DataFrame:
    """Return the pending requests, using ``group_column`` as the ``WORK_ID`` that groups them into processes."""
    return filter_by_status(queue, PENDING).withColumn(WORK_ID, col(group_column))


def processes(pending: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return one row per process, with its parsed options, tenant settings and validation result (``verdict``)."""
    projected = pending.drop(
        "match_id",
        "base_sku",
        "comp_sku",
        "ingestion_user",
        "ingestion_status",
        "status_comments",
    )
    first_requests = first_per_key(
        projected, [WORK_ID], _ARRIVAL_ORDER, pending_rows=count("*")
    )
    tenant_settings = tenants.select(
        "company_code",
        "pack_size_store_family",
        "copy_brand_type",
        lit(True).alias("_known"),
    )
    verdict = (
        when(isnull("_known"), UNKNOWN_TENANT)
        .when(expr("keys IS NULL OR size(keys) = 0"), NO_KEYS)
        .when(col("process_type").isin(GPC, PRICING), READY)
        .otherwise(UNKNOWN_TYPE)
    )
    return (
        first_requests.join(tenant_settings, "company_code", "left")
        .withColumn("_options", _parsed_options())
        .withColumns(
            {
                "oldest_timestamp": col("ingested_timestamp"),
                "whole_competitor": col("update_level").eqNullSafe("competitor"),
                "keys": array_distinct(
                    documents.get_path("_options", "keys", "array<string>")
                ),
                "wanted": _match_filter("_options"),
            }
        )
        .select(
            *_INHERITED_COLUMNS,
            "request_id",
            "base_source_store",
            "comp_source_store",
            "wanted",
            "pending_rows",
            verdict.alias("verdict"),
        )
    )


@cache
def _parsed_options() -> Column:
    """Build the expression that parses the request options.

    Cached because it is slow to build and identical for every run and batch.
    """
    return documents.parse("additional_attributes")


def _match_filter(options_column: str) -> Column:
    def parse_date(text: Column) -> Column:
        return regexp_substr(trim(text), lit(r"\A\d{4}-\d\d?-\d\d?\z")).try_cast("date")

    start, end = (
        non_empty(documents.get_path(options_column, name, "string"))
        for name in ("start_date", "end_date")
    )
    return named_struct(
        active=documents.is_true(documents.get_path(options_column, "active")),
        inactive_only=documents.is_true(
            documents.get_path(options_column, "inactive_only")
        ),
        dated=start.isNotNull(),
        first_day=parse_date(start),
        last_day=parse_date(coalesce(end, start)),
    )


def with_claim_rank(processes_df: DataFrame) -> DataFrame:
    """Add a 1-based ``claim_rank`` that ranks processes in claim order, oldest first."""
    return (
        row_numbers(processes_df, [], CLAIM_ORDER)
        .withColumnRenamed("row_number", "claim_rank")
        .drop("group_size")
    )


def listings(
    processes_df: DataFrame, pending: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return one row per valid process and requested match, deduplicating repeated requests within a process."""
    valid_processes = processes_df.filter(col("verdict").isin(READY, UNKNOWN_TYPE))
    columns = [*_INHERITED_COLUMNS, "request_id", "match_id", *LISTING]

    deduplicated = first_per_key(
        pending.select(WORK_ID, "match_id", *_ARRIVAL_ORDER, *LISTING),
        [WORK_ID, "match_id"],
        _ARRIVAL_ORDER,
    )
    match_listings = lookup(
        deduplicated,
        valid_processes.filter("NOT whole_competitor").select(_INHERITED_COLUMNS),
        [WORK_ID],
        "inner",
    )

    competitor_processes = valid_processes.filter("whole_competitor").select(
        col("company_code").alias("_tenant"),
        col("base_source_store").alias("_base_store"),
        lower("comp_source_store").alias("_competitor"),
        *(name for name in _INHERITED_COLUMNS if name != "company_code"),
        "request_id",
        "wanted",
    )
    join_keys = {
        "_tenant": "company_code",
        "_base_store": "base_source_store",
        "_competitor": lower("comp_source_store"),
    }
    is_inactive = ~col("active") & isnull("deleted_date") & is_found()
    state_filter = when(col("wanted.active"), col("active")).otherwise(
        is_inactive | ~col("wanted.inactive_only")
    )
    date_filter = ~col("wanted.dated") | epoch_date("match_date").between(
        col("wanted.first_day"), col("wanted.last_day")
    )
    competitor_processes = broadcast_if_small(competitor_processes)
    tenant_matches = build_key_prefilter(competitor_processes)(
        matches, {"company_code": "_tenant"}
    )
    competitor_listings = lookup(
        tenant_matches, competitor_processes, join_keys, "inner"
    ).filter(state_filter & date_filter)
    return match_listings.select(columns).union(competitor_listings.select(columns))


def full_refresh_listings(
    matches: DataFrame,
    tenants: DataFrame,
    source: str,
    keys: Sequence[str],
    now: datetime,
) -> DataFrame:
    """Build ``listings`` rows for a full refresh of all matches of known tenants.

    There is no queued request, so the run timestamp serves as the process ID.
    """
    process_columns = {
        WORK_ID: unix_seconds(lit(now)),
        "process_id": unix_seconds(lit(now)),
        "request_id": lit(f"every-match-from-{source}"),
        "oldest_timestamp": lit(now),
        "process_type": lit(source),
        "whole_competitor": lit(True),
        "keys": literal_string_array(keys),
    }
    tenant_matches = matches.join(tenants, "company_code").withColumns(process_columns)
    return tenant_matches.select(
        *_INHERITED_COLUMNS, "request_id", "match_id", *LISTING
    )


def assign_batches(df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Split each process's listings into batches ordered by ``match_id``, adding ``batch_no`` and ``total_batches``."""
    return row_numbers(df, ["process_id"], ["match_id"]).select(
        *df.columns,
        ceil(col("row_number") / batch_size).alias("batch_no"),
        ceil(col("group_size") / batch_size).alias("total_batches"),
    )

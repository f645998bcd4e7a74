"""End-to-end processing of ingestion requests, shared by the batch and streaming jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col

from pairsync.concurrency import run_concurrently
from pairsync.functions.times import DATE_PARTITION_COLUMNS, date_partition_values
from pairsync.ingestion import suggestions
from pairsync.ingestion.suggestions import TENANT_DAY_KEYS
from pairsync.operators.joins import lookup
from pairsync.queues import record_statuses
from pairsync.sources.csv_files import ROWS_PER_FILE, repartition_by_folder, write_csv
from pairsync.sources.scratch import materialize
from pairsync.sources.warehouse import Transaction

QUEUE_TABLE = "ingestion_requests"
OUTCOMES_TABLE = "ingestion_outcomes"
SUBMITTED_TABLE = "submitted_suggestions"
RESULT_REPORT = "ingestion_results"

RESULT_COLUMNS = (
    "suggestion_id",
    *TENANT_DAY_KEYS,
    "base_sku",
    "comp_sku",
    "comp_source_store",
)


def write_results(
    results: DataFrame, path: str, extra_partition_columns: Sequence[str] = ()
) -> None:
    """Write results as CSV, partitioned by tenant, load date and any ``extra_partition_columns``."""
    write_csv(
        results.withColumns(date_partition_values("load_date")),
        path,
        ["company_code", *DATE_PARTITION_COLUMNS, *extra_partition_columns],
    )


def handle_requests(
    requests: DataFrame, transaction: Transaction, now: datetime
) -> None:
    """Submit the requested suggestions, write the result reports, log the outcomes and close the ``requests``."""
    warehouse = transaction.warehouse
    request_settings = materialize(
        suggestions.with_approval_settings(requests, warehouse.read("tenants"))
    )
    requested = suggestions.get_requested_suggestions(
        request_settings, warehouse.read("match_suggestions")
    )
    requested = materialize(
        requested.select(*RESULT_COLUMNS, "match_type", "model_used")
    )
    chunked = suggestions.with_chunks(
        suggestions.with_groups(
            suggestions.filter_submittable(requested).drop("model_used")
        )
    )
    results = transaction.append(
        SUBMITTED_TABLE,
        suggestions.with_results(chunked, warehouse.read("ingest_replies")),
    )

    def write_reports() -> None:
        request_results = lookup(
            results,
            request_settings.filter("enabled").select(*TENANT_DAY_KEYS, "request_id"),
            TENANT_DAY_KEYS,
            "inner",
        )
        with_part_number = request_results.withColumn(
            "part", ceil(col("chunk_no") / (ROWS_PER_FILE // suggestions.CHUNK_SIZE))
        )
        repartitioned = repartition_by_folder(
            with_part_number, ["request_id", "part"]
        ).drop("part")
        write_results(
            repartitioned, transaction.report_folder(RESULT_REPORT), ["request_id"]
        )

    def close_requests() -> None:
        outcomes = transaction.append(
            OUTCOMES_TABLE,
            suggestions.compute_request_outcomes(request_settings, requested, results),
        )
        record_statuses(transaction, QUEUE_TABLE, requests, outcomes, now)

    run_concurrently(warehouse.spark, write_reports, close_requests)

"""Hand the update and ingestion queues over from streaming to batch jobs, then reconcile their requests."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, equal_null, lit, struct

from pairsync.ingestion import submission
from pairsync.jobs.registry import run_job
from pairsync.plans.refresh_columns import GPC_COLUMN_MAPPING
from pairsync.queues import COMPLETED, FAILED, PENDING, filter_by_status
from pairsync.refresh import drain
from pairsync.sources.csv_files import read_csv
from pairsync.sources.warehouse import Warehouse
from pairsync.streaming import requests
from pairsync.streaming.runner import StreamRunner


def run_handover(warehouse: Warehouse, cutoff: datetime, run_at: datetime) -> int:
    """Stream requests before ``cutoff``, then batch-process the rest. Return the version at which streaming ended."""
    for start_stream in (requests.start_updates, requests.start_ingestion):
        start_stream(
            StreamRunner(warehouse), lambda: cutoff, before=cutoff
        ).awaitTermination()
    handover_version = warehouse.version
    for job in ("match-update", "auto-ingestion"):
        run_job(job, warehouse, run_at).raise_unless_succeeded()
    return handover_version


def summarize_handover(warehouse: Warehouse, handover_version: int) -> DataFrame:
    """Count the input's pending requests by processing mode and status, with output counts, per queue and tenant."""
    report = submission.RESULT_REPORT
    report_dirs = list(warehouse.folders(report).values())
    results_df = read_csv(
        warehouse.spark,
        report_dirs,
        "suggestion_id string",
        warehouse.path(report),
        ["company_code"],
    )
    queues = {
        "update": (drain.QUEUE, drain.STATUSES, warehouse.read_since("match_audit", 0)),
        "ingestion": (submission.QUEUE_TABLE, submission.OUTCOMES_TABLE, results_df),
    }
    updates_df, ingestion_df = (
        _request_counts(warehouse, queue_table, status_table, handover_version)
        .join(
            records_df.groupBy("company_code").agg(count("*").alias("recorded_rows")),
            "company_code",
            "left",
        )
        .select(lit(name).alias("queue_name"), "*")
        for name, (queue_table, status_table, records_df) in queues.items()
    )
    updates_df = updates_df.join(
        _changed_value_counts(warehouse, list(GPC_COLUMN_MAPPING)),
        "company_code",
        "left",
    )
    return ingestion_df.unionByName(updates_df, allowMissingColumns=True).fillna(0)


def _request_counts(
    warehouse: Warehouse, queue_table: str, status_table: str, handover_version: int
) -> DataFrame:
    handover_snapshot = warehouse.reopened(handover_version)
    labels_df = (
        handover_snapshot.read(status_table)
        .select("request_id", lit("stream").alias("fact"))
        .union(
            warehouse.read_since(status_table, handover_version).select(
                "request_id", lit("batch")
            )
        )
        .union(warehouse.read(queue_table).select("request_id", "ingestion_status"))
    )
    requests_by_tenant = (
        filter_by_status(warehouse.read_input(queue_table), PENDING)
        .join(labels_df, "request_id")
        .groupBy("company_code")
    )
    labels = ("stream", "batch", COMPLETED, FAILED, PENDING)
    return requests_by_tenant.agg(
        *(count_if(col("fact") == label).alias(f"{label}_requests") for label in labels)
    )


def _changed_value_counts(warehouse: Warehouse, columns: Sequence[str]) -> DataFrame:
    input_df = warehouse.read_input("product_matches")
    columns = [name for name in columns if name in input_df.columns]
    joined_df = warehouse.read("product_matches").join(
        input_df.select("match_id", struct(*columns).alias("old")), "match_id"
    )
    change_count = sum(count_if(~equal_null(name, f"old.{name}")) for name in columns)
    return joined_df.groupBy("company_code").agg(change_count.alias("changed_values"))

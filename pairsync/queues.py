"""Shared helpers for the update and ingestion queues."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, unix_micros, when

from pairsync.functions.columns import named_struct
from pairsync.operators.joins import lookup, build_key_prefilter
from pairsync.sources.layout import FileLayout
from pairsync.sources.warehouse import Transaction, Warehouse

PENDING = "pending"
PROCESSING = "processing"
COMPLETED = "completed"
FAILED = "failed"
SKIPPED = "skipped"


def filter_by_status(queue: DataFrame, status: str) -> DataFrame:
    return queue.filter(col("ingestion_status") == status)


def status_struct(status: str | Column, comment: str | Column) -> Column:
    """Build a struct of a request's final status and comment."""
    return named_struct(ingestion_status=lit(status), status_comments=lit(comment))


def record_statuses(
    transaction: Transaction,
    table_name: str,
    requests: DataFrame,
    statuses: DataFrame,
    now: datetime,
) -> None:
    """Upsert the ``requests`` that appear in ``statuses``, with their new ``ingestion_status`` and any new comments.

    Only these rows are written. Other requests, including later arrivals, are still read from the input folder.
    """
    status_columns = [
        column
        for column in ("ingestion_status", "status_comments")
        if column in statuses.columns
    ]
    updates = statuses.select(
        "request_id", *status_columns, lit(now).alias("updated_timestamp")
    )
    updated_requests = requests.drop(*status_columns, "updated_timestamp").join(
        updates, "request_id"
    )
    transaction.upsert(
        table_name,
        updated_requests.select(requests.columns),
        ["request_id"],
        layout=FileLayout(["request_id"]),
    )


def filter_unprocessed_requests(
    warehouse: Warehouse, table_name: str, requests: DataFrame
) -> DataFrame:
    """Filter the materialized input ``requests`` to those with no recorded status other than pending."""
    if not warehouse.has(table_name):
        return requests
    recorded = build_key_prefilter(requests)(
        warehouse.read_since(table_name, 0), ["request_id"]
    )
    return requests.join(
        recorded.filter(col("ingestion_status") != PENDING), "request_id", "left_anti"
    )


def find_idle_requests(
    queue: DataFrame,
    enqueued_at_column: str,
    claim_key: str,
    now: datetime,
    timeout_seconds: int,
) -> DataFrame:
    """Return requests in processing, with their ``idle_seconds`` and the ``new_status`` to assign on recovery.

    Requests with the same value in the ``claim_key`` column were claimed together. Idle time is measured from
    the group's latest activity so that they are also recovered together.
    """
    processing = filter_by_status(queue, PROCESSING)
    last_seen = processing.groupBy(claim_key).agg(
        F.max(coalesce("updated_timestamp", enqueued_at_column)).alias("last_seen")
    )
    idle_seconds = floor((unix_micros(lit(now)) - unix_micros("last_seen")) / 1_000_000)
    return lookup(processing, last_seen, [claim_key]).select(
        "request_id",
        "process_id",
        "company_code",
        idle_seconds.alias("idle_seconds"),
        when(idle_seconds > timeout_seconds, PENDING)
        .otherwise(PROCESSING)
        .alias("new_status"),
    )

"""Per-listing refresh outcomes and the resulting match updates and queue statuses."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count_if,
    create_map,
    isnull,
    lit,
    map_concat,
    map_filter,
    map_keys,
    when,
)

from pairsync.functions.columns import bind
from pairsync.match_tables import SHARD_COLUMN, MatchTable
from pairsync.operators.joins import lookup
from pairsync.operators.merge import last_writes, update_cells
from pairsync.queues import COMPLETED, FAILED, PROCESSING, status_struct
from pairsync.refresh import requests, rules
from pairsync.refresh.requests import CLAIM_ORDER, LISTING, REQUEST_ORDER, WORK_ID
from pairsync.refresh.steps import writable_columns
from pairsync.sources.warehouse import Transaction


def is_error() -> Column:
    return col("status").startswith("Error")


@cache
def _status_and_writes() -> tuple[Column, Column]:
    """Build the status and write map expressions over the ``stored`` and ``step`` columns.

    Cached because they are slow to build and identical for every batch.
    """
    stored, step = col("stored"), col("step")
    return rules.status(stored, step), rules.build_write_map(stored, step)


def listing_outcomes(steps: DataFrame) -> DataFrame:
    """Compute each listing's ``status`` and ``modified`` flag.

    For modified listings, ``written`` maps the updated columns to their new values and ``before`` to their previous
    values. ``before`` also includes requested columns that did not change.
    """
    status, writes = _status_and_writes()
    reported_columns = concat("keys", map_keys("written"), lit(["comp_brandtype"]))
    return (
        steps.withColumn("status", status)
        .withColumn("modified", col("status") == rules.UPDATED)
        .withColumn("written", when(col("modified"), writes))
        .select(
            WORK_ID,
            *CLAIM_ORDER,
            "company_code",
            "process_type",
            "whole_competitor",
            "keys",
            "request_id",
            "match_id",
            *LISTING,
            "active",
            "gpc_id",
            "status",
            "modified",
            "written",
            when(
                col("modified"),
                bind(
                    reported_columns,
                    lambda names: map_filter(
                        "stored", lambda name, _: array_contains(names, name)
                    ),
                ),
            ).alias("before"),
        )
    )


def build_match_writes(outcomes: DataFrame, now: datetime) -> DataFrame:
    """Return the column updates for each modified listing, setting the verified date of active matches to ``now``."""
    verified_date = create_map(
        lit("updated_manager_verified_date"), lit(now.isoformat())
    )
    written = when(col("active"), map_concat("written", verified_date)).otherwise(
        col("written")
    )
    modified = outcomes.filter("modified")
    return modified.select(
        "company_code", "match_id", *REQUEST_ORDER, written.alias("written")
    )


def merge_writes(
    matches: DataFrame,
    writes: DataFrame,
    applied_writes: DataFrame | None = None,
    partition_column: str | None = None,
) -> DataFrame:
    """Merge the output of ``build_match_writes`` into ``matches``. Conflicts are last-write-wins in claim order.

    Conflict resolution includes ``applied_writes``, so a late-arriving request cannot overwrite a newer one.
    If ``matches`` is partitioned by ``partition_column``, it is not reshuffled.
    """
    latest_writes = last_writes(writes, "match_id", REQUEST_ORDER, applied_writes)
    columns = [*writable_columns(matches), "updated_manager_verified_date"]
    return update_cells(matches, latest_writes, "match_id", columns, partition_column)


def persist_writes(
    transaction: Transaction, writes: DataFrame, applied_writes: DataFrame | None = None
) -> None:
    """Merge ``writes`` into the affected partitions of the matches table."""
    table = MatchTable(transaction.warehouse)
    table.update_in_place(
        transaction,
        writes,
        lambda matches: merge_writes(matches, writes, applied_writes, SHARD_COLUMN),
    )


def request_statuses(
    pending: DataFrame, processes_df: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the final status, comment and ``modified_matches`` count for each request of the given processes.

    A single-match request reports that match's outcome. A process of an unknown type stays claimed, to be handled
    by a worker that supports the type.
    """
    requested_match_id = when(~col("whole_competitor"), col("match_id"))
    match_results = outcomes.filter("NOT whole_competitor").select(
        WORK_ID,
        col("match_id").alias("subject"),
        "status",
        col("modified").cast("long").alias("modified_matches"),
    )
    competitor_results = (
        outcomes.filter("whole_competitor")
        .groupBy(WORK_ID)
        .agg(count_if("modified").alias("modified_matches"))
    )
    results = match_results.unionByName(competitor_results, allowMissingColumns=True)
    joined = lookup(
        pending,
        processes_df.select(WORK_ID, "verdict", "whole_competitor"),
        [WORK_ID],
        "inner",
    )
    joined = lookup(
        joined,
        results,
        {WORK_ID: WORK_ID, "subject": requested_match_id},
        nulls_equal=True,
    )
    verdict = col("verdict")
    final_status = (
        when(
            verdict == requests.UNKNOWN_TENANT,
            status_struct(FAILED, "Unknown company_code"),
        )
        .when(verdict == requests.NO_KEYS, status_struct(FAILED, "No Keys Received"))
        .when(
            isnull("modified_matches"),
            status_struct(COMPLETED, "No Matches retrieved for processing"),
        )
        .when(
            verdict == requests.UNKNOWN_TYPE,
            status_struct(PROCESSING, col("status_comments")),
        )
        .when(
            col("whole_competitor"),
            status_struct(COMPLETED, "successfully processed the request"),
        )
        .otherwise(
            status_struct(when(is_error(), FAILED).otherwise(COMPLETED), col("status"))
        )
    )
    return joined.withColumn("_ending", final_status).selectExpr(
        "request_id",
        "process_id",
        "_ending.*",
        "coalesce(modified_matches, 0) AS modified_matches",
    )

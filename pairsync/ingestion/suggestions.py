"""Prepare suggestions for the external decision service and process its replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    isnull,
    lit,
    lower,
    unix_micros,
    when,
)

from pairsync.functions.times import utc_date
from pairsync.operators.joins import broadcast_if_small, lookup, filter_by_dates
from pairsync.operators.newest import first_per_key
from pairsync.operators.ordered import row_numbers
from pairsync.queues import COMPLETED, FAILED, SKIPPED, status_struct

# Match types supported by the decision service, in submission order.
SUBMITTED_TYPES = ("exact", "equivalent", "undetermined", "similar")
# Suggestions from these models are handled by other processes. Fastlane suggestions are counted as skipped.
REACTIVATION_MODEL = "automation-reactivated-matches"
FASTLANE_MODEL = "Customer Fastlane"

CHUNK_SIZE = 50
DUPLICATE = "duplicate"
TENANT_DAY_KEYS = ["company_code", "load_date"]


def _is_not_reactivation() -> Column:
    return col("model_used") != REACTIVATION_MODEL


def _has_known_type() -> Column:
    return col("match_type").isin(*SUBMITTED_TYPES)


def filter_submittable(suggestions: DataFrame) -> DataFrame:
    return suggestions.filter(
        _is_not_reactivation()
        & _has_known_type()
        & (col("model_used") != FASTLANE_MODEL)
    )


def with_groups(submitted: DataFrame) -> DataFrame:
    """Add ``group_name``: the match type for the first suggestion per key, and 'duplicate' for the rest.

    The deduplication key is the tenant, load date, competitor store, match type and lowercased base SKU.
    """
    dedup_key = {
        name: name for name in (*TENANT_DAY_KEYS, "comp_source_store", "match_type")
    } | {"product": lower("base_sku")}
    duplicate_keys = (
        submitted.withColumn("product", dedup_key["product"])
        .groupBy(*dedup_key)
        .agg(F.min("suggestion_id").alias("_first"), count("*").alias("_count"))
        .filter("_count > 1")
    )
    group_name = when(expr("suggestion_id > _first"), DUPLICATE).otherwise(
        col("match_type")
    )
    return lookup(submitted, duplicate_keys, dedup_key, nulls_equal=True).select(
        *submitted.columns, group_name.alias("group_name")
    )


def with_chunks(grouped: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Add ``chunk_no``, numbered within each tenant, load date and group.

    The service processes the suggestions in a chunk concurrently. Each duplicate gets its own chunk to avoid a
    race condition between suggestions with the same key.
    """
    ranked = grouped.withColumn(
        "_type_rank", array_position(lit(list(SUBMITTED_TYPES)), col("match_type"))
    )
    group_chunk_size = when(col("group_name") == DUPLICATE, 1).otherwise(chunk_size)
    numbered = row_numbers(
        ranked, [*TENANT_DAY_KEYS, "group_name"], ["_type_rank", "suggestion_id"]
    )
    return numbered.select(
        *grouped.columns, ceil(col("row_number") / group_chunk_size).alias("chunk_no")
    )


def aggregate_replies(replies: DataFrame) -> DataFrame:
    """Aggregate replies to one row per suggestion, with ``accepted`` true if any reply was successful."""
    return replies.groupBy("suggestion_id").agg(
        expr("bool_or(success IS TRUE) AS accepted")
    )


def with_results(submitted: DataFrame, replies: DataFrame) -> DataFrame:
    """Add ``success`` and ``reason`` from the highest-precedence reply, and the count of distinct ``replies``.

    Acceptances take precedence over rejections, then the latest reply is used. Suggestions with no reply are
    marked as failed.
    """
    precedence = [
        expr("success IS NOT TRUE"),
        isnull("replied_at"),
        -unix_micros("replied_at"),
        isnull("reason"),
        "reason",
    ]
    selected_replies = first_per_key(
        replies.distinct(), ["suggestion_id"], precedence, replies=count("*")
    )
    return submitted.join(selected_replies, "suggestion_id", "left").selectExpr(
        *submitted.columns,
        "success IS TRUE AS success",
        "IF(replies IS NULL, 'request_failed', reason) AS reason",
        "coalesce(replies, 0) AS replies",
    )


def with_approval_settings(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return each request with its ``load_date`` and auto-approval flag ``enabled`` (null for unknown tenants)."""
    approval_settings = tenants.selectExpr(
        "company_code", "ml_driven_upc_approval IS TRUE AS enabled"
    )
    return requests.join(approval_settings, "company_code", "left").select(
        "request_id",
        "company_code",
        "created_timestamp",
        utc_date("created_timestamp").alias("load_date"),
        "enabled",
    )


def get_requested_suggestions(
    request_settings: DataFrame, suggestions: DataFrame
) -> DataFrame:
    """Return the suggestions matching the tenant and load date of an enabled request, excluding reactivations."""
    tenant_days = broadcast_if_small(
        request_settings.filter("enabled").select(TENANT_DAY_KEYS).distinct()
    )
    suggestions = filter_by_dates(
        suggestions, "load_date", tenant_days.select("load_date")
    )
    return lookup(
        suggestions.filter(_is_not_reactivation()),
        tenant_days,
        TENANT_DAY_KEYS,
        "left_semi",
    )


def compute_request_outcomes(
    request_settings: DataFrame, requested: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each request's final status, comment and counts.

    Counts are computed once per tenant and load date, even when several requests share them.
    """
    skipped_count = count_if(_has_known_type() & (col("model_used") == FASTLANE_MODEL))
    suggestion_counts = requested.groupBy(TENANT_DAY_KEYS).agg(
        count("*").alias("found"), skipped_count.alias("skipped_count")
    )
    result_counts = results.groupBy(TENANT_DAY_KEYS).agg(
        count_if("success").alias("success_count"),
        count_if(~col("success")).alias("failed_count"),
    )
    final_status = (
        when(
            isnull("enabled"),
            status_struct(FAILED, concat(lit("Unknown company_code "), "company_code")),
        )
        .when(
            ~col("enabled"), status_struct(SKIPPED, "mlDrivenUpcApproval not enabled")
        )
        .when(
            col("found") == 0, status_struct(COMPLETED, "No Athena suggestions found")
        )
        .otherwise(
            status_struct(
                COMPLETED,
                format_string("success=%d failed=%d", "success_count", "failed_count"),
            )
        )
    )
    requests_with_counts = (
        request_settings.join(suggestion_counts, TENANT_DAY_KEYS, "left")
        .join(result_counts, TENANT_DAY_KEYS, "left")
        .fillna(0)
    )
    return requests_with_counts.withColumn("_ending", final_status).select(
        "request_id",
        "company_code",
        "_ending.*",
        "success_count",
        "failed_count",
        "skipped_count",
        "created_timestamp",
    )

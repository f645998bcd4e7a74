"""Refresh reporting: audit rows, CSV reports for requesters and batch counts for operators."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import cache
from uuid import NAMESPACE_OID, uuid5

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_union,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    lit,
    map_contains_key,
    map_keys,
    sort_array,
    to_json,
    transform,
    transform_values,
    when,
)

from pairsync.functions import documents
from pairsync.functions.identifiers import uuid_v5
from pairsync.functions.text import non_empty, null_if_placeholder
from pairsync.functions.times import DATE_PARTITION_COLUMNS, date_partition_values
from pairsync.plans.refresh_columns import CUSTOM_ATTRIBUTES, GPC
from pairsync.refresh.outcomes import is_error
from pairsync.refresh.requests import BATCH_SIZE
from pairsync.refresh.rules import DERIVED_COLUMNS
from pairsync.sources.csv_files import ROWS_PER_FILE, write_ragged_csv
from pairsync.sources.warehouse import Transaction

PROCESS_REPORT = "match_update_reports"
AUDIT_NAMESPACE = uuid5(NAMESPACE_OID, "pairsync.match_audit")

# The leading columns of a requester's report.
REPORT_ID_COLUMNS = (
    "match_id",
    "company_code",
    "base_sku",
    "base_source_store",
    "comp_sku",
    "comp_source_store",
    "modified",
    "status",
)


def _to_json_object(column_values: Column) -> Column:
    """Serialise a map of column values to JSON, nesting parseable custom attributes instead of quoting them."""

    def to_variant(name: Column, value: Column) -> Column:
        return coalesce(
            when(name == CUSTOM_ATTRIBUTES, documents.parse(value)),
            value.cast("variant"),
        )

    # Variants are much more expensive to serialise than strings, so use them only when needed.
    has_custom_attributes = map_contains_key(column_values, CUSTOM_ATTRIBUTES)
    return when(
        has_custom_attributes, to_json(transform_values(column_values, to_variant))
    ).otherwise(to_json(column_values))


@cache
def _old_and_new_value() -> tuple[Column, Column]:
    """Build the ``old_value`` and ``new_value`` JSON expressions.

    Cached because they are slow to build and identical for every run and batch.
    """
    old_values = transform_values("written", lambda name, _: col("before")[name])
    return _to_json_object(old_values).alias("old_value"), _to_json_object(
        col("written")
    ).alias("new_value")


def build_audit_rows(outcomes: DataFrame, now: datetime) -> DataFrame:
    """Build one ``match_audit`` row per modified listing, with an ID derived from the request, match and timestamp."""
    event_key = concat_ws(
        "/", "request_id", col("match_id").cast("string"), lit(now.isoformat())
    )
    return outcomes.filter("modified").select(
        uuid_v5(AUDIT_NAMESPACE, event_key).alias("audit_id"),
        "company_code",
        "match_id",
        concat(
            lit("match_update_processor - "), col("process_id").cast("string")
        ).alias("updated_by"),
        lit(now).alias("updated_timestamp"),
        when(col("process_type") == GPC, "GPC_SYNC")
        .otherwise("PRICING_PARQUET_SYNC")
        .alias("updated_reason"),
        lit("update").alias("update_action"),
        *_old_and_new_value(),
        "base_sku",
        "comp_sku",
        "comp_source_store",
        lit("scheduler").alias("update_source"),
    )


def append_audit(
    transaction: Transaction, outcomes: DataFrame, now: datetime
) -> DataFrame:
    """Append and return the audit rows not yet in ``match_audit``. Only rows timestamped ``now`` can be duplicates."""
    existing_ids = (
        transaction.warehouse.read("match_audit")
        .filter(col("updated_timestamp") == now)
        .select("audit_id")
    )
    return transaction.append(
        "match_audit",
        build_audit_rows(outcomes, now).join(existing_ids, "audit_id", "left_anti"),
    )


def _current_value(key: Column) -> Column:
    return non_empty(col("before")[key])


def _updated_value(key: Column) -> Column:
    return coalesce(
        non_empty(col("written")[key]), null_if_placeholder(col("before")[key])
    )


def build_report_cells(outcomes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the report in long format, with one row per listing and requested key in ``columns``."""
    key = col("column_name")
    return (
        outcomes.withColumn("column_name", explode("keys"))
        .filter(key.isin(*columns))
        .select(
            "process_id",
            "match_id",
            "column_name",
            "modified",
            "status",
            _current_value(key).alias("current_value"),
            _updated_value(key).alias("updated_value"),
        )
    )


def write_process_reports(
    transaction: Transaction, batched_outcomes: DataFrame, report_date: date
) -> None:
    """Write a CSV report for each process, with the new and old value of every requested key.

    Reports too long for a spreadsheet are split across multiple files.
    """
    keys = array_compact("keys")
    keys = when(
        array_contains(keys, "comp_brand"), array_union(keys, lit(["comp_brandtype"]))
    ).otherwise(keys)
    headers = transform("keys", lambda key: array(concat(lit("updated_"), key), key))
    values = transform(
        "keys", lambda key: array(_updated_value(key), _current_value(key))
    )
    part_number = ceil(col("batch_no") / (ROWS_PER_FILE // BATCH_SIZE))
    report_rows = batched_outcomes.withColumns(
        {"keys": keys, **date_partition_values(report_date)}
    ).select(
        "process_type",
        "company_code",
        *DATE_PARTITION_COLUMNS,
        concat_ws(
            "-", col("process_id").cast("string"), part_number.cast("string")
        ).alias("report"),
        "match_id",
        concat(lit(list(REPORT_ID_COLUMNS)), flatten(headers)).alias("headings"),
        concat(
            array(*(col(name).cast("string") for name in REPORT_ID_COLUMNS)),
            flatten(values),
        ).alias("cells"),
    )
    path = transaction.report_folder(PROCESS_REPORT)
    write_ragged_csv(
        report_rows,
        path,
        ["process_type", "company_code", *DATE_PARTITION_COLUMNS, "report"],
        "match_id",
    )


def batch_summary(batched_outcomes: DataFrame) -> DataFrame:
    """Count successes, failures and errors per process and batch.

    Every unmodified listing counts as a failure, so errors are a subset of failures.
    """
    return batched_outcomes.groupBy(
        "process_id", "batch_no", "company_code", "process_type"
    ).agg(
        count_if("modified").alias("success_count"),
        count_if(~col("modified")).alias("failed_count"),
        count_if(is_error()).alias("error_count"),
    )


def changed_mapped_columns() -> Column:
    """Return the names of the mapped (non-derived) columns in ``written`` as a sorted, comma-separated string."""
    mapped_columns = array_except(map_keys("written"), lit(list(DERIVED_COLUMNS)))
    return coalesce(array_join(sort_array(mapped_columns), ","), lit(""))

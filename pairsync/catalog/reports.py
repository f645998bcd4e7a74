"""Catalog sync reports: a full change log and a summary per tenant and target table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from pairsync.catalog.sync import REVIEWS, TARGETS
from pairsync.functions.times import DATE_PARTITION_COLUMNS, date_partition_values
from pairsync.sources.csv_files import repartition_by_folder, write_csv
from pairsync.sources.warehouse import Transaction

CHANGE_REPORT = "catalog_change_report"
FLAG_REPORT = "catalog_flag_report"
SUMMARY_REPORT = "catalog_sync_summary"

# Match columns included with each reported change.
REPORTED_COLUMNS = ("company_code", "base_sku", "comp_source_store")

_GROUP_KEYS = ["company_code", "target_table"]


def summarize(
    tenants: DataFrame, changes: DataFrame, flag_changes: DataFrame
) -> DataFrame:
    """Count sync changes per tenant and target table, filling in zero where nothing changed."""
    targets = tenants.select(
        "company_code", explode(lit([t.label for t in TARGETS])).alias("target_table")
    )
    column_name = col("column_name")
    action = col("action")
    change_counts = changes.groupBy(_GROUP_KEYS).agg(
        count("*").alias("total_changes"),
        count_distinct("base_sku").alias("distinct_base_skus"),
        *(
            count_if(column_name == f"base_{name}").alias(f"{name}_changes")
            for name in ("url", "size", "uom")
        ),
    )
    flag_counts = flag_changes.groupBy(
        "company_code", lit(REVIEWS.label).alias("target_table")
    ).agg(
        *(
            count_if(action == name).alias(name)
            for name in ("deactivated", "reactivated")
        )
    )
    return (
        targets.join(change_counts, _GROUP_KEYS, "left")
        .join(flag_counts, _GROUP_KEYS, "left")
        .fillna(0)
    )


def compute_tenant_totals(summary: DataFrame) -> DataFrame:
    """Return one row per tenant with its match, review, flag and total change counts."""
    is_review_table = col("target_table") == REVIEWS.label
    return summary.groupBy("company_code").agg(
        F.sum(when(~is_review_table, col("total_changes"))).alias("match_changes"),
        F.sum(when(is_review_table, col("total_changes"))).alias("review_changes"),
        expr("sum(deactivated + reactivated) AS flag_changes"),
        expr("sum(total_changes + deactivated + reactivated) AS all_changes"),
    )


def write_changes(transaction: Transaction, changes: DataFrame, run_date: date) -> None:
    """Write the change report. Changes are already clustered by tenant, like their matches, so no shuffle is needed."""
    _write(transaction, CHANGE_REPORT, changes, run_date)


def write_flags(
    transaction: Transaction, flag_changes: DataFrame, run_date: date
) -> None:
    _write(
        transaction,
        FLAG_REPORT,
        flag_changes.hint("rebalance", "company_code"),
        run_date,
    )


def write_summary(transaction: Transaction, summary: DataFrame, run_date: date) -> None:
    nonzero_summary = summary.filter("total_changes + deactivated + reactivated > 0")
    _write(
        transaction,
        SUMMARY_REPORT,
        repartition_by_folder(nonzero_summary, _GROUP_KEYS),
        run_date,
    )


def _write(
    transaction: Transaction, report_name: str, df: DataFrame, run_date: date
) -> None:
    """Write a CSV report partitioned by tenant, date and, if the column is present, target table."""
    tenant_column, *target_columns = (
        column for column in _GROUP_KEYS if column in df.columns
    )
    write_csv(
        df.withColumns(date_partition_values(run_date)),
        transaction.report_folder(report_name),
        [tenant_column, *DATE_PARTITION_COLUMNS, *target_columns],
    )

"""Suggestion queries over a directory of input tables, covering all tenants and load dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, when

from pairsync.ingestion import suggestions
from pairsync.ingestion.submission import RESULT_COLUMNS, write_results
from pairsync.ingestion.suggestions import CHUNK_SIZE, TENANT_DAY_KEYS, DUPLICATE
from pairsync.sources.scratch import materialize, scratch_path
from pairsync.sources.tables import read_table


def _load_submitted_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggestions.filter_submittable(
        read_table(spark, data_dir, "match_suggestions")
    )


def suggestion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group and chunk in which each suggestion is submitted to the decision service."""
    grouped = suggestions.with_groups(_load_submitted_suggestions(spark, data_dir))
    return suggestions.with_chunks(
        grouped.select("suggestion_id", *TENANT_DAY_KEYS, "group_name", "match_type")
    ).drop("match_type")


def suggestion_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submitted suggestions and chunks (service calls) per tenant, load date and group."""
    grouped = suggestions.with_groups(
        _load_submitted_suggestions(spark, data_dir)
    ).groupBy(*TENANT_DAY_KEYS, "group_name")
    group_chunk_size = when(col("group_name") == DUPLICATE, 1).otherwise(CHUNK_SIZE)
    return grouped.agg(
        count("*").alias("suggestions"),
        ceil(count("*") / group_chunk_size).alias("chunks"),
    )


def ingestion_result_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one result per submitted suggestion, write the results as CSV and return them."""
    submitted = _load_submitted_suggestions(spark, data_dir).select(*RESULT_COLUMNS)
    results = materialize(
        suggestions.with_results(
            submitted, read_table(spark, data_dir, "ingest_replies")
        )
    )
    write_results(results.hint("rebalance", *TENANT_DAY_KEYS), scratch_path(spark))
    return results

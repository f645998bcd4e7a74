"""Queries that compute export contents from a directory of input tables without publishing the files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from pairsync.export import fields, files, selection
from pairsync.plans.export_layout import export_settings, external_layout
from pairsync.plans.tenants import competitor_match_counts, look_up_competitors
from pairsync.sources.scratch import scratch_path
from pairsync.sources.tables import read_table, read_tables

# The ``filters`` and ``keys`` of the default competitor lookups.
DEFAULT_LOOKUPS = {
    "names": {},
    "by_store": {
        "filters": {"store_key": "zolquimart_zolquimart"},
        "keys": ["display", "client_specific_store_name"],
    },
    "by_names": {
        "filters": {"display": "Abrivo", "client_specific_store_name": "Rival 2"},
        "keys": ["store_key", "region"],
    },
    "by_region": {"filters": {"region": "north"}},
}


def _load_export_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_settings(read_table(spark, data_dir, "tenants"))


def _load_exported_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    matches_df, catalog_df = read_tables(
        spark, data_dir, "product_matches", "catalog_snapshots"
    )
    return selection.get_exported_matches(
        matches_df, _load_export_settings(spark, data_dir), catalog_df
    )


def export_internal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported matches with their segment, formatted dates and the tenant's label for the match reason."""
    internal_cols = fields.internal_fields()
    return (
        _load_exported_matches(spark, data_dir)
        .withColumns(internal_cols)
        .select(
            "match_id",
            "company_code",
            "base_source_store",
            "base_sku",
            "comp_source_store",
            "comp_sku",
            "match_type",
            "segment",
            *internal_cols,
        )
    )


def export_external_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer-facing export rows with spreadsheet-safe codes, tenant-specific names and no staff emails."""
    customer_cols = fields.customer_fields()
    return (
        _load_exported_matches(spark, data_dir)
        .withColumns(customer_cols)
        .select("match_id", "company_code", *customer_cols)
    )


def export_review_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review label and dates for each match of an export-enabled tenant, using that tenant's settings."""
    review_cols = fields.review_fields()
    joined_df = read_table(spark, data_dir, "product_matches").join(
        _load_export_settings(spark, data_dir), "company_code"
    )
    reviews_df = joined_df.withColumns(review_cols).select(
        "match_id", "company_code", *review_cols
    )
    return reviews_df.withColumnRenamed("customer_review_state", "review_state")


def export_custom_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenant-configured custom attributes, flattened from the matches' JSON columns."""
    return fields.explode_custom_attributes(
        read_table(spark, data_dir, "product_matches"),
        _load_export_settings(spark, data_dir),
    )


def export_configured_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell values of the extra export columns configured by each tenant."""
    return fields.configured_cells(
        read_table(spark, data_dir, "product_matches"),
        _load_export_settings(spark, data_dir),
    )


def export_external_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer file's column headers and their positions for each export-enabled tenant."""
    settings_df = _load_export_settings(spark, data_dir)
    headers_df = settings_df.select(
        "company_code", posexplode(external_layout(settings_df)["heading"])
    )
    return headers_df.selectExpr(
        "company_code", "pos + 1 AS column_position", "col AS heading"
    )


def export_dropped_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match excluded from the export, with the reason."""
    matches_df, catalog_df = read_tables(
        spark, data_dir, "product_matches", "catalog_snapshots"
    )
    return selection.get_dropped_matches(
        matches_df, _load_export_settings(spark, data_dir), catalog_df
    )


def export_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the code and free-text columns of all matches as customer CSV, then read them back."""
    code_cols = ["base_sku", "base_upc", "comp_upc"]
    matches_df = read_table(spark, data_dir, "product_matches").select(
        "match_id",
        "company_code",
        "active",
        *code_cols,
        "base_title",
        "base_description",
        "tpvr_rejection_comment",
    )
    return files.round_trip_customer_csv(matches_df, scratch_path(spark), code_cols)


def tenant_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's competitors with their names and live match counts."""
    return competitor_match_counts(
        *read_tables(spark, data_dir, "tenants", "product_matches")
    )


def competitor_lookup(
    spark: SparkSession, data_dir: str, lookups: Mapping[str, dict] = DEFAULT_LOOKUPS
) -> DataFrame:
    """For each named lookup, filter every tenant's confirmed competitors and return the requested fields."""
    tenants_df = read_table(spark, data_dir, "tenants")
    result_dfs = (
        look_up_competitors(tenants_df, **lookup).select(
            lit(name).alias("lookup_name"), "*"
        )
        for name, lookup in lookups.items()
    )
    return reduce(DataFrame.union, result_dfs)

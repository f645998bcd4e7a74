"""Select the matches to export and report why the others are excluded.

Selection uses only the key columns, deduplicated to one row per pair, so the wide rows are shuffled only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from pairsync.catalog.current import get_latest_captures
from pairsync.functions.columns import all_of
from pairsync.functions.matches import PUBLISHED_TYPES, is_found, is_home_store
from pairsync.operators.joins import broadcast_if_small, lookup, filter_by_dates
from pairsync.operators.newest import reduce_by_key
from pairsync.plans.tenants import competitor_keys

STORE_PAIR_KEYS = ["company_code", "base_source_store", "comp_source_store"]
PAIR_KEYS = [*STORE_PAIR_KEYS, "base_sku", "comp_sku"]


def _row_checks() -> dict[str, Column]:
    """Return the row-level predicates a match must satisfy, in order, keyed by failure reason."""
    return {
        "tenant_off": col("_exporting"),
        "not_found": is_found(),
        "deleted": isnull("deleted_date"),
        "match_type": col("match_type").isin(*PUBLISHED_TYPES),
        "base_store": expr("array_contains(base_banners, base_source_store)"),
        "competitor": expr("array_contains(_competitors, comp_source_store)"),
    }


def _with_stores(matches_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    stores_df = settings_df.select(
        "company_code",
        "base_banners",
        competitor_keys().alias("_competitors"),
        lit(True).alias("_exporting"),
    )
    return matches_df.join(stores_df, "company_code", "left")


def _get_candidate_pairs(
    matches_df: DataFrame, settings_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return one row per pair passing the row checks, with its lowest ``match_id``, ``segment`` and ``scanned_rows``.

    A base store that has a catalog exports only products that the home store listed on the base store's latest
    capture date. ``scanned_rows`` counts each match once per such catalog row, and is 0 if there is none.
    """
    pairs_df = (
        _with_stores(matches_df, settings_df)
        .filter(all_of(_row_checks().values()))
        .groupBy(PAIR_KEYS)
        .agg(F.min("match_id").alias("match_id"), count("*").alias("matches"))
    )
    latest_df = broadcast_if_small(
        get_latest_captures(catalog_df, settings_df, col("base_banners"))
    )
    home_catalog_df = lookup(
        filter_by_dates(
            catalog_df, "capture_date", latest_df.select("latest_capture_date")
        ).filter(is_home_store("source_store")),
        latest_df.drop("source_store"),
        {"company_code": "company_code", "latest_capture_date": "capture_date"},
        "left_semi",
    )
    products_df = reduce_by_key(
        home_catalog_df,
        ["company_code", "capture_date", "sku"],
        segment=F.min("segment"),
        catalog_rows=count("*"),
    )
    dated_pairs_df = lookup(
        pairs_df,
        latest_df,
        {"company_code": "company_code", "source_store": "base_source_store"},
    )
    joined_df = lookup(
        dated_pairs_df,
        products_df,
        {
            "company_code": "company_code",
            "capture_date": "latest_capture_date",
            "sku": "base_sku",
        },
    )
    scanned_rows_expr = "matches * IF(latest_capture_date IS NULL, 1, coalesce(catalog_rows, 0)) AS scanned_rows"
    return joined_df.selectExpr(*PAIR_KEYS, "match_id", "segment", scanned_rows_expr)


def get_exported_pairs(
    matches_df: DataFrame, settings_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return the key columns, ``match_id``, ``segment`` and ``scanned_rows`` of each exported match."""
    return _get_candidate_pairs(matches_df, settings_df, catalog_df).filter(
        "scanned_rows > 0"
    )


def get_exported_matches(
    matches_df: DataFrame, settings_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return the exported rows of ``matches_df`` with ``segment``, ``scanned_rows`` and their tenant's settings."""
    selected_df = get_exported_pairs(matches_df, settings_df, catalog_df).drop(
        *PAIR_KEYS
    )
    checks = _row_checks()
    prefiltered_df = matches_df.filter(
        checks["not_found"] & checks["deleted"] & checks["match_type"]
    )
    # Use a shuffle hash join with the narrow DataFrame as the build side to avoid sorting the wide rows.
    return prefiltered_df.join(selected_df.hint("shuffle_hash"), "match_id").join(
        settings_df, "company_code"
    )


def get_dropped_matches(
    matches_df: DataFrame, settings_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return each excluded match with the first applicable ``reason`` and, for duplicates, the ``kept_match_id``."""
    failure_reason = coalesce(
        *(
            when(~check.eqNullSafe(True), reason)
            for reason, check in _row_checks().items()
        )
    )
    checked_df = _with_stores(matches_df, settings_df).select(
        "match_id", *PAIR_KEYS, failure_reason.alias("reason")
    )
    pairs_df = _get_candidate_pairs(
        matches_df, settings_df, catalog_df
    ).withColumnRenamed("match_id", "kept_match_id")
    pair_failures_df = (
        lookup(
            checked_df.filter("reason IS NULL"),
            pairs_df.filter("scanned_rows <> 1"),
            PAIR_KEYS,
            "inner",
            nulls_equal=True,
        )
        .filter("scanned_rows = 0 OR match_id <> kept_match_id")
        .selectExpr(
            "match_id",
            "company_code",
            "IF(scanned_rows = 0, 'not_in_catalog', 'duplicate') AS reason",
            "IF(scanned_rows = 0, NULL, kept_match_id) AS kept_match_id",
        )
    )
    row_failures_df = checked_df.filter("reason IS NOT NULL").select(
        "match_id", "company_code", "reason"
    )
    return pair_failures_df.unionByName(row_failures_df, allowMissingColumns=True)

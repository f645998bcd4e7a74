"""Analytical queries over a directory of input tables."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from pairsync.analytics import audit, freshness, prices, quality, sketches
from pairsync.catalog.current import current_catalog
from pairsync.deliveries import summarize_delivery_changes
from pairsync.sources.tables import read_table, read_tables
from pairsync.sources.warehouse import Warehouse

RESTORE_POINT = datetime(2024, 12, 15, tzinfo=UTC)
RESTORED_COLUMNS = ("comp_title", "comp_brand", "comp_price", "comp_pack_size")


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each tenant's active catalog matched at each competitor, by category."""
    tenants, catalog, matches = read_tables(
        spark, data_dir, "tenants", "catalog_snapshots", "product_matches"
    )
    return quality.coverage(tenants, current_catalog(catalog), matches)


def conflicting_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live matches that conflict with other matches and need review."""
    return quality.find_conflicts(read_table(spark, data_dir, "product_matches"))


def match_delivery_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next source delivery's inserts, updates and deletes per tenant without ingesting it."""
    return summarize_delivery_changes(
        *read_tables(spark, data_dir, "product_matches", "later_matches")
    )


def review_match_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize drift between the review queue and the matches table."""
    return quality.summarize_review_drift(
        *read_tables(spark, data_dir, "product_matches", "review_matches")
    )


def upc_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize barcode agreement for each model's exact matches."""
    return quality.summarize_barcode_agreement(
        read_table(spark, data_dir, "product_matches")
    )


def attribute_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing competitor attributes by tenant and store to help decide which refreshes to request."""
    return quality.profile_completeness(read_table(spark, data_dir, "product_matches"))


def review_progress_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review progress and wait time by tenant, competitor and match type, with subtotals."""
    return quality.summarize_review_progress(
        read_table(spark, data_dir, "review_matches")
    )


def competitor_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each competitor's latest prices with the tenant's, by category. An index of 100 means parity."""
    matches, catalog, feed = read_tables(
        spark, data_dir, "product_matches", "catalog_snapshots", "pricing_feed"
    )
    return prices.price_index(matches, current_catalog(catalog), feed)


def cheapest_unit_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's three cheapest competitor offers per normalized unit of measure."""
    return prices.get_cheapest_offers(read_table(spark, data_dir, "product_matches"))


def price_at_match_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competitor's price as of each match date and its drift since then."""
    return prices.compute_price_drift(
        *read_tables(spark, data_dir, "product_matches", "gpc_snapshots")
    )


def suspect_match_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact matches with outlier prices for their product, which likely indicate a bad match or crawl."""
    return prices.find_price_outliers(read_table(spark, data_dir, "product_matches"))


def daily_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily price series per listing, with a rolling 7-day minimum."""
    return prices.build_daily_prices(read_table(spark, data_dir, "pricing_feed"))


def audit_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log's change history per match and column, with gaps and reversals flagged."""
    return audit.build_attribute_history(read_table(spark, data_dir, "match_audit"))


def matches_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = RESTORE_POINT,
    columns: Sequence[str] = RESTORED_COLUMNS,
) -> DataFrame:
    """Return ``columns`` for every match as of ``moment``, for rolling back a bad refresh."""
    matches, audit_log = read_tables(spark, data_dir, "product_matches", "match_audit")
    return audit.restore_matches_as_of(
        matches.select("match_id", *columns), audit_log, moment, columns
    )


def approx_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sketches for every delivery, then estimate distinct crawled listings per tenant, per store and overall."""
    warehouse = Warehouse.temporary(spark, data_dir)
    with warehouse.transaction() as transaction:
        sketches.store_listing_sketches(transaction, warehouse.read("pricing_feed"))
    return sketches.estimate_listing_counts(
        warehouse.read(sketches.LISTING_SKETCHES_TABLE)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate competitor price quantiles per store and category over the full feed."""
    return sketches.estimate_price_quantiles(
        read_table(spark, data_dir, "pricing_feed")
    )


def heavy_base_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that each account for at least 1% of the pricing feed."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "pricing_feed"))


def source_freshness(
    spark: SparkSession, data_dir: str, today: date = date(2025, 1, 6)
) -> DataFrame:
    """Return the date and age of each tenant's latest catalog per store and latest pricing delivery."""
    return freshness.compute_source_freshness(
        *read_tables(spark, data_dir, "tenants", "catalog_snapshots", "pricing_feed"),
        today
    )

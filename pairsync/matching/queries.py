"""Matching queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pairsync.catalog.current import current_catalog
from pairsync.matching import candidates, identity
from pairsync.sources.tables import read_table, read_tables


def upc_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched pairs of a product and a competitor listing with matching barcodes."""
    tenants, catalog, snapshots, matches = read_tables(
        spark,
        data_dir,
        "tenants",
        "catalog_snapshots",
        "gpc_snapshots",
        "product_matches",
    )
    return candidates.find_barcode_candidates(
        tenants, current_catalog(catalog), snapshots, matches
    )


def title_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of a product and a competitor listing whose titles have a Jaccard similarity of at least 0.7."""
    tenants, catalog, snapshots = read_tables(
        spark, data_dir, "tenants", "catalog_snapshots", "gpc_snapshots"
    )
    return candidates.find_title_candidates(
        tenants, current_catalog(catalog), snapshots
    )


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one cluster id to all products and listings connected by exact matches, across tenants."""
    return identity.clusters(read_table(spark, data_dir, "product_matches"))


def transitive_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest transitively matched listing at each competitor where a product has no exact match."""
    return identity.find_nearest_listings(
        *read_tables(spark, data_dir, "product_matches", "tenants")
    )

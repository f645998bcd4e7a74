"""The identity graph, in which live exact matches link tenants' products to the listings shared by all tenants.

Products and listings are identified by the smallest ``match_id`` among their links. Most listings link to a single
product and do not affect connectivity, so the iterative graph algorithms run on shared listings only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lower,
    transform,
)

from pairsync.functions.matches import is_exact, is_live
from pairsync.functions.text import all_non_empty
from pairsync.operators.graph import (
    MAX_ROWS_PER_TASK,
    connected_components,
    find_nearest_seeds,
)
from pairsync.operators.joins import lookup
from pairsync.plans.tenants import competitor_keys
from pairsync.sources.scratch import materialize

PRODUCT_KEYS = ["company_code", "base_sku"]
LISTING_KEYS = ["comp_source_store", "comp_sku"]


def _filter_exact_matches(matches: DataFrame) -> DataFrame:
    key_columns = ["base_sku", *LISTING_KEYS]
    exact_matches = matches.filter(is_live() & is_exact() & all_non_empty(*key_columns))
    return exact_matches.select(
        "match_id", "company_code", *(lower(name).alias(name) for name in key_columns)
    )


def _build_links(matches: DataFrame) -> DataFrame:
    """Return the distinct links with ``link_id``, ``product_id`` and, for shared listings, ``listing_id``."""
    links = materialize(
        _filter_exact_matches(matches)
        .groupBy(*PRODUCT_KEYS, *LISTING_KEYS)
        .agg(F.min("match_id").alias("link_id"))
    )
    products = links.groupBy(PRODUCT_KEYS).agg(F.min("link_id").alias("product_id"))
    listings = links.groupBy(LISTING_KEYS).agg(
        F.min("link_id").alias("listing_id"), count("*").alias("products")
    )
    shared_listings = listings.filter("products > 1").drop("products")
    return materialize(
        lookup(lookup(links, products, PRODUCT_KEYS), shared_listings, LISTING_KEYS)
    )


def _build_listing_memberships(links: DataFrame) -> DataFrame:
    return links.selectExpr("product_id AS node", "listing_id AS group").dropna()


def clusters(matches: DataFrame) -> DataFrame:
    """Return each live exact match's ``cluster_id`` (its component's smallest ``match_id``) and cluster size."""
    links = _build_links(matches)
    products = links.groupBy(*PRODUCT_KEYS, "product_id").agg(
        expr(
            "count_if(listing_id IS NULL OR listing_id = link_id) AS listings_first_linked"
        )
    )
    clustered = lookup(
        products,
        connected_components(_build_listing_memberships(links)),
        {"node": "product_id"},
    )
    clustered = materialize(
        clustered.withColumn("cluster_id", coalesce("component", "product_id"))
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        count("*").alias("products"),
        F.sum("listings_first_linked").alias("listings"),
        count_distinct("company_code").alias("tenants"),
    )
    with_sizes = lookup(clustered, cluster_sizes, ["cluster_id"], "inner")
    return lookup(
        _filter_exact_matches(matches), with_sizes, PRODUCT_KEYS, "inner"
    ).select("match_id", *cluster_sizes.columns)


def find_nearest_listings(
    matches: DataFrame, tenants: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each product's nearest listing, in ``hops``, at every competitor where it has no direct link."""
    links = _build_links(matches)
    stores = array_distinct(transform(competitor_keys(), lambda key: lower(key)))
    competitors = tenants.select("company_code", explode(stores).alias("label"))
    seeds = (
        links.selectExpr("product_id AS node", "comp_source_store AS label", "comp_sku")
        .join(competitors, "label", "left_semi")
        .groupBy("node", "label")
        .agg(F.min("comp_sku").alias("value"))
    )
    memberships = _build_listing_memberships(links)
    nearest_seeds = find_nearest_seeds(
        memberships,
        seeds,
        connected_components(memberships, max_rows_per_task),
        max_rows_per_task,
    )
    products = links.filter("link_id = product_id").select(
        col("product_id").alias("node"), *PRODUCT_KEYS
    )
    return (
        nearest_seeds.join(products, "node")
        .join(competitors, ["company_code", "label"], "left_semi")
        .selectExpr(
            *PRODUCT_KEYS,
            "label AS comp_source_store",
            "value AS comp_sku",
            "2 * steps + 1 AS hops"
        )
    )

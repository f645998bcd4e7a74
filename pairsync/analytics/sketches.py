"""Bounded-size summaries of the full pricing feed: distinct counts, quantiles and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from pairsync.functions.columns import named_struct
from pairsync.functions.numbers import positive_number
from pairsync.functions.text import PLACEHOLDERS, all_non_empty, normalize_text
from pairsync.refresh.pricing import DELIVERY_PARTITION_COLUMNS
from pairsync.sources.warehouse import Transaction

LISTING_SKETCHES_TABLE = "listing_sketches"

# 2 ** 14 HyperLogLog buckets: a standard error of 0.8% in at most 16 KiB.
SKETCH_LG_CONFIG_K = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
HEAVY_HITTER_SHARE = 0.01


def store_listing_sketches(transaction: Transaction, deliveries: DataFrame) -> None:
    """Write a row count and an HLL sketch of listings per delivery and store, overwriting each delivery's partition."""
    partition_cols = ["client", *DELIVERY_PARTITION_COLUMNS]
    listing_hash = xxhash64(lower("source_store"), lower("sku"))
    store_sketches = (
        deliveries.filter(all_non_empty("source_store", "sku"))
        .groupBy(*partition_cols, lower("source_store").alias("store"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(listing_hash, SKETCH_LG_CONFIG_K).alias("sketch"),
        )
    )
    transaction.replace_partitions(
        LISTING_SKETCHES_TABLE,
        store_sketches.hint("rebalance", *partition_cols),
        partition_cols,
    )


def estimate_listing_counts(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate distinct listings per tenant, per store and overall without reading the feed."""
    scopes = {"client": col("client"), "store": col("store"), "all": lit("all")}
    scope_structs = array(
        *(
            named_struct(scope=lit(scope), scope_value=value)
            for scope, value in scopes.items()
        )
    )
    return (
        sketches.select(inline(scope_structs), "row_count", "sketch")
        .groupBy("scope", "scope_value")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("listings"),
        )
    )


def estimate_price_quantiles(feed: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact count, minimum and maximum of prices per store and category."""
    group_cols = ("source_store", "category")
    parsed_prices = feed.select(
        *(normalize_text(name).alias(name) for name in group_cols),
        positive_number("effective_price").alias("price"),
    )
    group_exprs = [
        when(~col(name).isin(*PLACEHOLDERS), col(name)).alias(name)
        for name in group_cols
    ]
    price_stats = parsed_prices.groupBy(group_exprs).agg(
        count("price").alias("price_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_exprs = {
        name: get("quantiles", index) for index, name in enumerate(QUANTILES)
    }
    return (
        price_stats.filter("price_count > 0")
        .withColumns(quantile_exprs)
        .drop("quantiles")
    )


def find_heavy_hitters(
    feed: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return products with at least ``min_share`` of the feed's rows. Counts are pre-aggregated before the shuffle."""
    valid_rows = feed.filter(all_non_empty("base_sku"))
    total_rows = valid_rows.count()
    counts = valid_rows.groupBy("client", "base_sku").agg(
        count("*").alias("estimated_rows")
    )
    heavy_hitters = counts.filter(
        try_divide("estimated_rows", lit(total_rows)) >= min_share
    )
    return heavy_hitters.withColumn("total_rows", lit(total_rows).cast("bigint"))

"""Competitor price analytics based on product matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    max_by,
    negate,
    row_number,
    sequence,
    try_divide,
    when,
)

from pairsync.functions.columns import bind, named_struct
from pairsync.functions.matches import is_exact, is_live
from pairsync.functions.numbers import (
    mean_price,
    positive_number,
    price,
    rounded_quotient,
    sign_of_sum,
)
from pairsync.functions.text import all_non_empty
from pairsync.functions.times import epoch_date, utc_date
from pairsync.operators.asof import join_as_of_day
from pairsync.operators.joins import lookup
from pairsync.operators.newest import first_per_key, last_per_key
from pairsync.operators.ordered import middle_values
from pairsync.refresh import gpc, pricing

OFFERS_PER_PRODUCT = 3
MIN_OFFERS_FOR_MEDIAN = 3
OUTLIER_FACTOR = 3
TRAILING_DAYS = 7


def price_index(
    matches: DataFrame, current_catalog: DataFrame, feed: DataFrame
) -> DataFrame:
    """Compute the price index of exact matches per tenant, competitor and category.

    The index is 100 times the geometric mean of the competitor-to-tenant price ratio.
    """
    group_cols = ["company_code", "comp_source_store", "base_category"]
    pairs = (
        matches.filter(is_live() & is_exact() & col("active"))
        .select(*group_cols, "base_sku", "comp_sku")
        .distinct()
    )
    priced_products = current_catalog.filter("effective_price > 0")
    base_prices = priced_products.groupBy("company_code", "sku").agg(
        F.min("effective_price").cast("string").alias("ours")
    )
    base_prices = base_prices.withColumn("ours", price("ours"))
    comp_prices = pricing.with_pricing_row(pairs, feed, price=price("effective_price"))
    joined = lookup(
        comp_prices,
        base_prices,
        {"company_code": "company_code", "sku": "base_sku"},
        "inner",
    )
    return (
        joined.filter("pricing.price IS NOT NULL")
        .groupBy(group_cols)
        .agg(
            count("*").alias("pairs"),
            count_if(sign_of_sum((1, "pricing.price"), (-1, "ours")) < 0).alias(
                "cheaper_pairs"
            ),
            expr("100 * exp(avg(ln(pricing.price.value / ours.value))) AS price_index"),
        )
    )


def get_cheapest_offers(
    matches: DataFrame, top_n: int = OFFERS_PER_PRODUCT
) -> DataFrame:
    """Return the ``top_n`` listings with the lowest unit price per product and normalized unit of measure.

    Spark also applies the rank limit before the shuffle, so each task shuffles few rows even for skewed products.
    """
    product_key = ["company_code", "base_sku", "normalized_comp_uom"]
    listing_key = ["comp_source_store", "comp_sku"]
    is_comparable = (
        is_live() & col("active") & col("match_type").isin("exact", "equivalent")
    )
    cost_and_size = named_struct(
        cost=price("comp_price"), size=price("normalized_comp_total_size")
    )
    unit_price = bind(
        cost_and_size,
        lambda offer: rounded_quotient(offer["cost"], offer["size"], places=6),
    )
    offers = matches.filter(
        is_comparable & all_non_empty(*product_key[1:], *listing_key)
    ).select(*product_key, *listing_key, "match_id", unit_price.alias("unit_price"))
    order_cols = ["unit_price", "match_id"]
    rank = row_number().over(Window.partitionBy(product_key).orderBy(order_cols))
    return (
        first_per_key(
            offers.dropna(subset="unit_price"), [*product_key, *listing_key], order_cols
        )
        .withColumn("offer_rank", rank)
        .filter(col("offer_rank") <= top_n)
        .select(*product_key, "offer_rank", "match_id", *listing_key, "unit_price")
    )


def compute_price_drift(matches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each live match's competitor price as of the match date, its latest price, and their ratio."""
    valid_prices = snapshots.select(
        *gpc.LISTING_KEY,
        *gpc.RECENCY_ORDER,
        positive_number("list_price").alias("price"),
    ).dropna()
    daily_prices = valid_prices.groupBy(
        *gpc.LISTING_KEY, col("capture_date").alias("day")
    ).agg(max_by("price", "gpc_id").alias("price"))
    history = daily_prices.select(
        *gpc.LISTING_KEY, "day", named_struct(day="day", price="price").alias("state")
    )
    return join_as_of_day(
        matches.filter(is_live()),
        history,
        gpc.listing_join_key(),
        epoch_date("match_date"),
    ).select(
        "match_id",
        col("then.day").alias("then_date"),
        col("then.price").alias("then_price"),
        col("now.price").alias("now_price"),
        try_divide("now.price", "then.price").alias("drift"),
    )


def find_price_outliers(matches: DataFrame) -> DataFrame:
    """Return live exact matches priced over ``OUTLIER_FACTOR`` times above or below their product's exact median."""
    product_key = ["company_code", "base_sku"]
    exact_matches = matches.filter(is_live() & is_exact())
    offers = exact_matches.select(
        "match_id", *product_key, price("comp_price").alias("price")
    ).dropna()
    medians = middle_values(
        offers.groupBy(*product_key, "price").count(), product_key, "price"
    )
    middle_cols = ("lower_middle", "upper_middle")
    is_high = (
        sign_of_sum((2, "price"), *((-OUTLIER_FACTOR, name) for name in middle_cols))
        > 0
    )
    is_low = (
        sign_of_sum(
            (2 * OUTLIER_FACTOR, "price"), *((-1, name) for name in middle_cols)
        )
        < 0
    )
    return (
        lookup(
            offers,
            medians.filter(col("group_size") >= MIN_OFFERS_FOR_MEDIAN),
            product_key,
            "inner",
        )
        .withColumn("direction", when(is_high, "high").when(is_low, "low"))
        .dropna(subset="direction")
        .select(
            "match_id",
            *product_key,
            col("price.value").alias("price"),
            mean_price(*middle_cols).alias("median_price"),
            col("group_size").alias("offers"),
            "direction",
        )
    )


def get_valid_prices(feed: DataFrame) -> DataFrame:
    """Return feed rows with a crawl timestamp, a listing key and a positive ``price``."""
    crawls = feed.filter(isnotnull("crawled_at") & all_non_empty("source_store", "sku"))
    parsed_prices = crawls.select(
        "client",
        "source_store",
        "sku",
        "crawled_at",
        price("effective_price").alias("price"),
    )
    return parsed_prices.dropna(subset="price")


def build_daily_prices(feed: DataFrame) -> DataFrame:
    """Forward-fill each listing's daily price from its first crawl to its last, with its age and rolling 7-day minimum.

    Crawls are first deduplicated per listing and day, so window partitions hold at most one row per day.
    """
    listing_key = ["source_store", "sku"]
    crawls = get_valid_prices(feed).withColumns(
        {"observed": utc_date("crawled_at"), "price": col("price.value")}
    )
    crawls = crawls.drop("client")
    daily_prices = last_per_key(
        crawls, [*listing_key, "observed"], ["crawled_at", negate("price")]
    )
    valid_until = coalesce(
        lead("observed").over(Window.partitionBy(listing_key).orderBy("observed")) - 1,
        "observed",
    )
    trailing_window = (
        Window.partitionBy(listing_key)
        .orderBy("price_date")
        .rowsBetween(1 - TRAILING_DAYS, Window.currentRow)
    )
    return (
        daily_prices.withColumn("valid_until", valid_until)
        .withColumn(
            "days_stale",
            explode(sequence(lit(0), date_diff("valid_until", "observed"))),
        )
        .select(
            *listing_key,
            date_add("observed", "days_stale").alias("price_date"),
            "price",
            "days_stale",
        )
        .withColumn("week_low", F.min("price").over(trailing_window))
    )

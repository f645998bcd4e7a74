"""Data quality metrics for matches: completeness, consistency and review progress."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from pairsync.functions.barcodes import VERDICTS, compare_barcodes
from pairsync.functions.columns import any_of, named_struct
from pairsync.functions.matches import is_auto_verified, is_exact, is_live, is_verified
from pairsync.functions.text import (
    PLACEHOLDERS,
    all_non_empty,
    differs_ignoring_case,
    trim,
)
from pairsync.operators.joins import lookup
from pairsync.operators.newest import reduce_by_key
from pairsync.operators.ordered import middle_values
from pairsync.plans.tenants import competitor_stores

PROFILED_COLUMNS = (
    "comp_upc",
    "comp_title",
    "comp_url",
    "comp_brand",
    "comp_category",
    "comp_size",
    "comp_uom",
    "comp_pack_size",
    "comp_price",
)

# Types of drift between a match and its review queue copy, in descending order of severity.
DRIFT_COLUMN_GROUPS = {
    "pair_differs": ("base_sku", "comp_source_store", "comp_sku"),
    "type_differs": ("match_type",),
    "attributes_differ": ("base_title", "base_size", "comp_title", "comp_size"),
}


def coverage(
    tenants: DataFrame, current_catalog: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute match coverage of active products per tenant, competitor and category."""
    active_catalog = current_catalog.filter("is_active AND sku IS NOT NULL")
    products = reduce_by_key(
        active_catalog, ["company_code", "sku"], category=F.min("category")
    )
    matched_products = (
        matches.filter(is_live() & col("active"))
        .groupBy("company_code", "base_sku", "comp_source_store")
        .agg(bool_or(is_exact()).alias("exact"))
    )
    group_cols = ["company_code", "comp_source_store", "category"]
    matched_counts = (
        lookup(
            matched_products,
            products,
            {"company_code": "company_code", "sku": "base_sku"},
            "inner",
        )
        .groupBy(group_cols)
        .agg(
            count("*").alias("matched_products"),
            count_if("exact").alias("exact_products"),
        )
    )
    totals = products.groupBy("company_code", "category").agg(
        count("*").alias("products")
    )
    totals_by_competitor = totals.join(
        competitor_stores(tenants), "company_code"
    ).select(*group_cols, "products")
    counts = lookup(
        totals_by_competitor, matched_counts, group_cols, nulls_equal=True
    ).fillna(0)
    return counts.withColumn("coverage", expr("matched_products / products"))


def find_conflicts(matches: DataFrame) -> DataFrame:
    """Return one row per live match and type of conflict with other matches in the same base store.

    Each issue violates a uniqueness constraint: one match type per pair, one product per exactly matched listing, or
    one exact listing per product and store. Distinct values are counted per group to avoid pairwise comparisons.
    """
    product = lower("base_sku")
    listing = lower("comp_sku")
    empty_key = lit("")
    constraints = array(
        named_struct(
            issue=lit("type_conflict"),
            product=product,
            listing=listing,
            answer="match_type",
        ),
        when(
            is_exact(),
            named_struct(
                issue=lit("shared_listing"),
                product=empty_key,
                listing=listing,
                answer=product,
            ),
        ),
        when(
            is_exact(),
            named_struct(
                issue=lit("several_listings"),
                product=product,
                listing=empty_key,
                answer=listing,
            ),
        ),
    )
    constraint_rows = (
        matches.filter(
            is_live() & all_non_empty("base_sku", "comp_source_store", "comp_sku")
        )
        .withColumn("store", lower("comp_source_store"))
        .select(
            "match_id",
            "company_code",
            "base_source_store",
            "store",
            inline(constraints),
        )
        .dropna(subset="issue")
    )
    group_cols = [
        "company_code",
        "base_source_store",
        "store",
        "issue",
        "product",
        "listing",
    ]
    conflicting_groups = (
        constraint_rows.groupBy(group_cols)
        .agg(
            count_distinct("answer").alias("alternatives"),
            F.min("match_id").alias("first_match_id"),
        )
        .filter("alternatives > 1")
    )
    conflicts = lookup(constraint_rows, conflicting_groups, group_cols, "inner")
    return conflicts.select(
        "match_id", "issue", "company_code", "alternatives", "first_match_id"
    )


def summarize_review_drift(matches: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reconcile non-deleted matches with the review queue, counting agreeing, differing and missing rows per tenant."""
    join_keys = ["match_id", "company_code"]
    compare_cols = [name for names in DRIFT_COLUMN_GROUPS.values() for name in names]
    match_rows, review_rows = (
        df.filter(isnull("deleted_date")).select(
            *join_keys, struct(*compare_cols).alias(side)
        )
        for side, df in (("stored", matches), ("queued", reviews))
    )
    outcome = when(isnull("queued"), "matches_only").when(
        isnull("stored"), "review_only"
    )
    for drift_type, names in DRIFT_COLUMN_GROUPS.items():
        differences = (
            differs_ignoring_case(f"stored.{name}", f"queued.{name}") for name in names
        )
        outcome = outcome.when(any_of(differences), drift_type)
    return (
        match_rows.join(review_rows, join_keys, "full")
        .groupBy("company_code", outcome.otherwise("agrees").alias("outcome"))
        .agg(count("*").alias("match_count"), F.min("match_id").alias("first_match_id"))
    )


def summarize_barcode_agreement(matches: DataFrame) -> DataFrame:
    """Count barcode comparison results for live exact matches per tenant and model."""
    count_aggs = [count_if(col("verdict") == name).alias(name) for name in VERDICTS]
    return (
        matches.filter(is_live() & is_exact())
        .withColumn("verdict", compare_barcodes("base_upc", "comp_upc"))
        .groupBy("company_code", "model_used")
        .agg(count("*").alias("match_count"), *count_aggs)
    )


def profile_completeness(matches: DataFrame) -> DataFrame:
    """Count null, placeholder and populated values in live matches per tenant, store and competitor column."""
    store_key = ["company_code", "comp_source_store"]
    unpivoted = matches.filter(is_live()).unpivot(
        store_key, list(PROFILED_COLUMNS), "column_name", "value"
    )
    value_counts = unpivoted.groupBy(
        *store_key, "column_name", lower(trim("value")).alias("value")
    ).count()
    is_placeholder = col("value").isin(*PLACEHOLDERS)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy(*store_key, "column_name").agg(
        count_rows_where(isnull("value")).alias("null_count"),
        count_rows_where(is_placeholder).alias("marker_count"),
        count_rows_where(~is_placeholder).alias("filled_count"),
        count_if(~is_placeholder).alias("distinct_values"),
        (count_rows_where(~is_placeholder) / F.sum("count")).alias("filled_share"),
    )


def summarize_review_progress(reviews: DataFrame) -> DataFrame:
    """Roll up verified counts and exact median wait time by tenant, competitor and type, with subtotals per ``depth``."""
    rollup_cols = ["company_code", "comp_source_store", "match_type"]
    depth = (len(rollup_cols) - bit_count(grouping_id())).alias("depth")
    wait_micros = expr(
        "unix_micros(customer_verified_date) - CAST(match_date AS decimal(19,0)) * 1000000"
    )
    review_rows = reviews.filter(isnull("deleted_date")).withColumn(
        "wait", wait_micros.cast("double") / 3_600_000_000
    )
    count_aggs = [
        count("*").alias("match_count"),
        count_if(is_verified()).alias("verified"),
        count_if(is_auto_verified()).alias("auto_verified"),
    ]
    grouping_sets = [rollup_cols[:size] for size in range(len(rollup_cols) + 1)]
    # Spark's rollup omits the grand total for empty input, so compute it with a global aggregate.
    grand_total = review_rows.agg(lit(0).alias("depth"), *count_aggs)
    counts = (
        review_rows.groupingSets(grouping_sets[1:], *rollup_cols)
        .agg(depth, *count_aggs)
        .unionByName(grand_total, allowMissingColumns=True)
    )
    wait_counts = (
        review_rows.filter(is_verified() & isnotnull("wait"))
        .groupingSets(
            [[*names, "wait"] for names in grouping_sets], *rollup_cols, "wait"
        )
        .agg(depth, count("*").alias("count"))
    )
    group_cols = ["depth", *rollup_cols]
    return lookup(
        counts,
        middle_values(wait_counts, group_cols, "wait"),
        group_cols,
        nulls_equal=True,
    ).selectExpr(
        *group_cols,
        "match_count",
        "verified",
        "auto_verified",
        "(lower_middle + upper_middle) / 2 AS median_wait_hours",
    )

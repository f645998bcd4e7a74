"""Candidate matches between a tenant's current catalog and its competitors' latest listings."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, left, lower, size

from pairsync.functions.barcodes import split_barcodes, significant_digits
from pairsync.functions.columns import named_struct
from pairsync.functions.text import word_set
from pairsync.operators.joins import lookup
from pairsync.operators.newest import reduce_by_key
from pairsync.operators.similarity import WORDS_PER_KEY, set_id, set_similarity_join
from pairsync.plans.tenants import competitor_stores
from pairsync.refresh import gpc
from pairsync.sources.scratch import materialize

MIN_BARCODE_DIGITS = 8
MIN_TITLE_SIMILARITY = Fraction(7, 10)

PAIR_KEYS = ["company_code", "base_sku", "comp_source_store", "comp_sku"]


def _get_latest_listings(snapshots: DataFrame, column: str) -> DataFrame:
    latest = gpc.newest_snapshots(snapshots, **{column: column})
    return latest.selectExpr(
        "source_store AS comp_source_store", "sku AS comp_sku", f"snapshot.{column}"
    )


def _barcode_join_key(extra_digits: int, listing_length_offset: int) -> Column:
    """Build the join key that ``digits`` shares with matching barcodes, for a given difference in length."""
    length = F.length("digits")
    return named_struct(
        stem=left("digits", length - 1 - extra_digits),
        listing_length=length + listing_length_offset,
    )


def find_barcode_candidates(
    tenants: DataFrame, catalog: DataFrame, snapshots: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return unmatched pairs with matching barcodes, flagged ``identical`` if the check digits match too.

    Two barcodes match if they share all but the last digit of the shorter one, and their lengths differ by at most
    one. Joining on that prefix (``stem``) and the listing's barcode length yields only matching pairs, once each.
    """
    has_min_length = F.length("digits") >= MIN_BARCODE_DIGITS
    products = (
        catalog.filter("is_active AND sku IS NOT NULL")
        .select(
            "company_code",
            col("sku").alias("base_sku"),
            explode(split_barcodes("upc")).alias("upc"),
        )
        .select("company_code", "base_sku", significant_digits("upc").alias("digits"))
        .filter(has_min_length)
        .distinct()
        .join(competitor_stores(tenants), "company_code")
        .select(
            "*",
            inline(
                array(
                    _barcode_join_key(1, -1),
                    _barcode_join_key(0, 0),
                    _barcode_join_key(0, 1),
                )
            ),
        )
        .withColumnRenamed("digits", "own_digits")
    )
    listings = (
        _get_latest_listings(snapshots, "upc")
        .select(
            "comp_source_store", "comp_sku", significant_digits("upc").alias("digits")
        )
        .filter(has_min_length)
        .select("*", inline(array(_barcode_join_key(0, 0), _barcode_join_key(1, 0))))
    )
    candidates = (
        lookup(
            listings, products, ["stem", "listing_length", "comp_source_store"], "inner"
        )
        .groupBy(PAIR_KEYS)
        .agg(expr("bool_or(digits = own_digits) AS identical"))
    )
    join_keys = {"company_code": col("company_code")} | {
        name: lower(name) for name in PAIR_KEYS[1:]
    }
    existing_pairs = matches.select(
        *(value.alias(name) for name, value in join_keys.items())
    ).distinct()
    return lookup(candidates, existing_pairs, join_keys, "left_anti")


def find_title_candidates(
    tenants: DataFrame,
    catalog: DataFrame,
    snapshots: DataFrame,
    threshold: Fraction = MIN_TITLE_SIMILARITY,
) -> DataFrame:
    """Return all pairs whose title word sets have a Jaccard ``similarity`` of at least ``threshold``."""

    def tokenize_titles(df: DataFrame) -> DataFrame:
        tokenized = df.withColumn("words", word_set("product_title")).withColumn(
            "set_id", set_id("words")
        )
        return materialize(tokenized.drop("product_title")).filter(
            size("words") >= WORDS_PER_KEY
        )

    skus = catalog.withColumnRenamed("sku", "base_sku").dropna(subset="base_sku")
    products = tokenize_titles(
        reduce_by_key(skus, PAIR_KEYS[:2], product_title=F.min("product_title"))
    )
    competitors = competitor_stores(tenants).withColumnRenamed(
        "comp_source_store", "scope"
    )
    competitor_snapshots = lookup(
        snapshots, competitors, {"scope": "source_store"}, "left_semi"
    )
    listings = tokenize_titles(
        _get_latest_listings(competitor_snapshots, "product_title")
    ).withColumnRenamed("comp_source_store", "scope")
    products = products.join(competitors, "company_code")
    similar_pairs = set_similarity_join(products, listings, threshold)
    matched_products = lookup(
        products, similar_pairs, {"left_id": "set_id", "scope": "scope"}, "inner"
    ).drop("words", "set_id")
    candidates = lookup(
        listings, matched_products, {"right_id": "set_id", "scope": "scope"}, "inner"
    )
    return candidates.withColumnRenamed("scope", "comp_source_store").select(
        *PAIR_KEYS, "similarity"
    )

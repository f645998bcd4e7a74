"""Model queries over a directory of input tables. Each trains on one subset of the data and scores the other."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pairsync.models import categories, match_types, suggestions
from pairsync.sources.tables import read_table, read_tables

NEW_SUGGESTIONS_FROM = date(2025, 1, 5)
FRESH_CAPTURES_FROM = date(2024, 12, 31)


def suggestion_acceptance_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = NEW_SUGGESTIONS_FROM
) -> DataFrame:
    """Predict the probability that the decision service accepts each new suggestion."""
    tables = read_tables(spark, data_dir, "match_suggestions", "ingest_replies")
    return suggestions.predict_acceptance(*tables, cutoff_date)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's raw scores to acceptance rates, to show which scores are safe to auto-approve."""
    return suggestions.calibrate_scores(
        *read_tables(spark, data_dir, "match_suggestions", "ingest_replies")
    )


def match_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unverified match's type from its attributes, and return it alongside the current type."""
    return match_types.predict_match_types(
        read_table(spark, data_dir, "product_matches")
    )


def listing_category_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = FRESH_CAPTURES_FROM
) -> DataFrame:
    """Predict the category of each recently captured or uncategorised listing from its title."""
    return categories.predict_categories(
        read_table(spark, data_dir, "gpc_snapshots"), cutoff_date
    )

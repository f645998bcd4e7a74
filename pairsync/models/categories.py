"""Predict a listing's category from the words in its title.

The model is a table with one row per word, trained and applied with joins, so neither the vocabulary nor the set of
categories has to fit in memory. Each word votes for its most frequent category, weighted by the odds that
the vote is correct on the training data.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    max_by,
    struct,
    when,
)

from pairsync.functions.text import normalize_text, is_marker, word_set
from pairsync.operators.joins import lookup
from pairsync.operators.newest import last_per_key
from pairsync.refresh import gpc
from pairsync.sources.scratch import materialize

# Pseudocount of incorrect votes added to every word, so that rare words carry little weight.
ODDS_SMOOTHING = 2


def compute_word_votes(labelled: DataFrame) -> DataFrame:
    """Return each ``word``'s most frequent ``category`` and vote ``weight`` (smoothed odds, scaled by 1000).

    Integer weights sum to the same total in any order, so identical titles always get identical predictions.
    """
    occurrences = labelled.select(
        explode("words").alias("word"), col("stated_category").alias("category")
    )
    counts = occurrences.groupBy("word", "category").count()
    top_categories = last_per_key(
        counts, ["word"], ["count", "category"], seen=F.sum("count")
    )
    return top_categories.selectExpr(
        "word",
        "category",
        f"1000 * count div (seen - count + {ODDS_SMOOTHING}) AS weight",
    )


def predict_categories(snapshots: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict categories for listings that have none or were captured on or after ``cutoff_date``.

    All other listings are used for training. A title with no known words falls back to the most frequent category.
    """
    latest = gpc.newest_snapshots(
        snapshots, title="product_title", category="category", day="capture_date"
    )
    is_unlabelled = is_marker("snapshot.category")
    listings = materialize(
        latest.filter(~is_marker("snapshot.title")).select(
            *gpc.LISTING_KEY,
            when(~is_unlabelled, normalize_text("snapshot.category")).alias(
                "stated_category"
            ),
            word_set("snapshot.title").alias("words"),
            (is_unlabelled | (col("snapshot.day") >= cutoff_date))
            .eqNullSafe(True)
            .alias("in_question"),
        )
    )
    labelled = listings.filter("NOT in_question")
    frequencies = labelled.groupBy("stated_category").count()
    fallback_category = frequencies.agg(
        max_by("stated_category", struct("count", "stated_category"))
    ).first()[0]

    listing_columns = [*gpc.LISTING_KEY, "stated_category"]
    words = listings.filter("in_question").select(
        *listing_columns, explode_outer("words").alias("word")
    )
    word_votes = lookup(words, compute_word_votes(labelled), ["word"])
    category_scores = word_votes.groupBy(*listing_columns, "category").agg(
        F.sum("weight").alias("votes")
    )
    predictions = last_per_key(category_scores, listing_columns, ["votes", "category"])
    return predictions.select(
        *listing_columns,
        coalesce("category", lit(fallback_category)).alias("predicted_category"),
    )

"""Exact Jaccard similarity join on word sets, using prefix filtering to avoid comparing all pairs.

If a set of n words is similar to another, at most ``n - ceil(threshold * n)`` of its words are missing from the other.
With words sorted by ascending frequency, the first k words that two similar sets share therefore fall within a prefix
of that length plus k in each set. Each set emits all k-word combinations of its prefix as blocking keys, and only
pairs that share a key are verified on all their words. See Wang, Li and Feng, "Can We Beat the Prefix
Filtering?" (2012).
"""

from fractions import Fraction
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    md5,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from pairsync.functions.columns import ColumnOrName, literal_struct_array, named_struct
from pairsync.operators.joins import lookup
from pairsync.sources.scratch import materialize

# Keys of three rare words almost never match by chance. Long sets would generate too many, so they use word pairs.
WORDS_PER_KEY = 3
LONG_SET_THRESHOLD = 20


def set_id(words: ColumnOrName) -> Column:
    """Return a 128-bit hash ID for a sorted array of words. The words must not contain spaces."""
    return unhex(md5(array_join(words, " ")))


def set_similarity_join(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``left_id``, ``right_id``, ``scope`` and ``similarity`` for all same-scope pairs that meet ``threshold``.

    Both inputs need ``words`` (at least ``WORDS_PER_KEY`` elements), its ``set_id``, and a ``scope``, which is part of
    every join key. Sets are deduplicated within each scope.
    """
    if not Fraction(WORDS_PER_KEY - 1, WORDS_PER_KEY) < threshold <= 1:
        raise ValueError(
            f"similar sets must share {WORDS_PER_KEY} words, which a threshold of {threshold} does not ensure"
        )
    sets = materialize(
        left.select("set_id", "words").union(right.select("set_id", "words")).distinct()
    )

    words = sets.select("set_id", explode("words").alias("word")).withColumn(
        "word", xxhash64("word")
    )
    words_by_frequency = sort_array(collect_list(struct("count", "word")))["word"]
    ranked = lookup(words, words.groupBy("word").count(), ["word"], "inner").groupBy(
        "set_id"
    )
    ranked = materialize(ranked.agg(words_by_frequency.alias("ranked")))

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    def explode_blocking_keys(side: str, df: DataFrame) -> DataFrame:
        scoped = df.select("set_id", "scope").distinct().join(ranked, "set_id")
        keyed = scoped.select(
            "scope", "set_id", F.size("ranked"), inline(_blocking_keys(threshold))
        )
        keyed = keyed.toDF(
            "scope", f"{side}_id", f"{side}_size", "key", f"{side}_reach"
        )
        return keyed.withColumn(
            f"{side}_early",
            meets_threshold(col(f"{side}_reach"), col(f"{side}_size") * 2),
        )

    # In the smaller of two similar sets, the key occurs early enough to allow a match with an equally sized set. Two
    # late keys, which consist of frequent words, therefore never need to be joined and are assigned different channels.
    candidates = (
        explode_blocking_keys("left", left)
        .withColumn("channel", expr("IF(left_early, 0, 1)"))
        .join(
            explode_blocking_keys("right", right).withColumn(
                "channel", expr("explode(IF(right_early, array(0, 1), array(0)))")
            ),
            ["key", "scope", "channel"],
        )
        .filter(
            meets_threshold(
                least("left_reach", "right_reach"), expr("left_size + right_size")
            )
        )
        .select("left_id", "right_id", "scope")
        .distinct()
    )
    for side in ("left", "right"):
        side_words = sets.select("set_id", col("words").alias(f"{side}_words"))
        candidates = lookup(candidates, side_words, {"set_id": f"{side}_id"}, "inner")
    overlap = F.size(array_intersect("left_words", "right_words"))
    total_size = F.size("left_words") + F.size("right_words")
    similarity = (overlap / (total_size - overlap)).alias("similarity")
    return candidates.filter(meets_threshold(overlap, total_size)).select(
        "left_id", "right_id", "scope", similarity
    )


def _blocking_keys(threshold: Fraction) -> Column:
    """Build blocking keys from ``ranked``. ``reach`` is the maximum overlap if the key holds the first shared words."""

    def max_missing_words(size: int) -> int:
        return size - ceil(threshold * size)

    prefix_combinations = literal_struct_array(
        (
            {
                "places": list(
                    combinations(
                        range(max_missing_words(size) + WORDS_PER_KEY), WORDS_PER_KEY
                    )
                )
            }
            for size in range(WORDS_PER_KEY, LONG_SET_THRESHOLD + 1)
        ),
        "places array<array<int>>",
    )
    size = F.size("ranked")
    short_set_keys = transform(
        get(prefix_combinations, size - WORDS_PER_KEY)["places"],
        lambda positions: named_struct(
            key=xxhash64(
                *(get("ranked", positions[index]) for index in range(WORDS_PER_KEY))
            ),
            reach=size - positions[WORDS_PER_KEY - 1] + (WORDS_PER_KEY - 1),
        ),
    )
    # A pair of sets uses the larger set's tier. Tier t covers sizes up to LONG_SET_THRESHOLD * 2 ** t.
    max_match_size = floor(size * threshold.denominator / threshold.numerator)
    tier_bounds = (
        F.ceil(log2(F.ceil(bound / LONG_SET_THRESHOLD) - 0.25)).cast("int")
        for bound in (size, max_match_size)
    )
    keys_by_tier = transform(
        sequence(*tier_bounds),
        lambda tier: when(
            tier > 0, _pair_blocking_keys(threshold, F.pow(2, tier - 1).cast("int"))
        ).otherwise(short_set_keys),
    )
    return flatten(keys_by_tier)


def _pair_blocking_keys(threshold: Fraction, num_buckets: Column) -> Column:
    """Build two-word blocking keys for long sets by pairing words in the same hash bucket.

    By the pigeonhole principle, two of the first ``num_buckets + 1`` shared words fall into the same bucket. Scaling
    the bucket count with the set size keeps the number of keys linear in that size.
    """
    size = F.size("ranked")
    prefix_end = (
        size
        - F.ceil(size * threshold.numerator / threshold.denominator).cast("int")
        + num_buckets
    )

    def build_keys_ending_at(position: Column) -> Column:
        word = get("ranked", position)
        preceding_words = F.slice("ranked", 1, position)
        same_bucket_words = F.filter(
            preceding_words,
            lambda other: pmod(other, num_buckets) == pmod(word, num_buckets),
        )
        max_overlap = least(size - position + num_buckets, size)
        return transform(
            same_bucket_words,
            lambda other: named_struct(key=xxhash64(other, word), reach=max_overlap),
        )

    return flatten(transform(sequence(lit(1), prefix_end), build_keys_ending_at))

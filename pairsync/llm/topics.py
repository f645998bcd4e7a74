"""Finding a corpus's topics by k-means over hashed terms, in built-in expressions only.

A document's *profile* is how its longer words are spread over a few dozen hash buckets, less the mean of its language,
so that topics are not just languages. Only the centroids, whose size the parameters bound, are collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from pairsync.llm.corpus import (
    document_key,
    split_lowercase_words,
    store,
    text_or_empty,
)
from pairsync.operators.joins import lookup

N_TOPICS = 8

_PROFILE_COLUMNS = [f"bucket_{number}" for number in range(32)]
_MIN_TERM_BYTES = 4
# Profiles are whole numbers of this length, so their sums do not depend on the order of the rows.
_PROFILE_NORM = 1000


def assign_topics(
    documents: DataFrame, n_topics: int = N_TOPICS, rounds: int = 3
) -> DataFrame:
    """Per distinct document ``key`` its ``n_words`` and the number of its ``topic``, of tied ones the smallest.

    A text without longer words, as a null or empty one, has no topic. A long text counts whole, and repeated rows count
    once. An empty table gives no rows. Of other columns only ``lang`` is read, if there is one.
    """
    profiles = store(_build_term_profiles(documents))
    means = [expr(f"rint(avg({name})) AS {name}") for name in _PROFILE_COLUMNS]
    usual = (
        profiles.groupBy("language")
        .agg(*means)
        .select("language", struct(*_PROFILE_COLUMNS).alias("usual"))
    )
    centred = lookup(profiles, usual, ["language"], nulls_equal=True)
    centred = store(
        centred.selectExpr(
            "key",
            "n_words",
            *(f"{name} - usual.{name} AS {name}" for name in _PROFILE_COLUMNS),
        )
    )

    points = centred.dropna(subset=_PROFILE_COLUMNS[0])
    centroids = (
        points.orderBy(xxhash64("key"), *_PROFILE_COLUMNS)
        .select(_PROFILE_COLUMNS)
        .take(n_topics)
    )
    for _ in range(rounds):
        moved = {
            number: mean
            for number, *mean in points.groupBy(_nearest_centroid(centroids))
            .agg(*means)
            .collect()
        }
        centroids = [
            moved.get(number, centroid) for number, centroid in enumerate(centroids)
        ]
    return centred.groupBy("key", "n_words").agg(
        F.min(_nearest_centroid(centroids)).alias("topic")
    )


def _build_term_profiles(documents: DataFrame) -> DataFrame:
    """A document's words are counted in the task that reads it, so only its counts are shuffled."""
    language = (
        (col("lang") if "lang" in documents.columns else lit(None))
        .cast("string")
        .alias("language")
    )
    split = documents.select(
        document_key(), language, split_lowercase_words(text_or_empty()).alias("words")
    )
    words = split.selectExpr(
        "key.*",
        "language",
        "bigint(size(words)) AS n_words",
        "explode_outer(words) AS word",
    )
    bucket = when(
        octet_length("word") >= _MIN_TERM_BYTES,
        pmod(F.hash("word"), lit(len(_PROFILE_COLUMNS))),
    )
    per_document = words.withColumn("bucket", bucket).groupBy(
        "doc_id", "text_hash", "language", "n_words"
    )
    counts = per_document.agg(
        *(
            expr(f"count_if(bucket = {at}) AS {name}")
            for at, name in enumerate(_PROFILE_COLUMNS)
        )
    )
    length = expr(
        f"sqrt({' + '.join(f'{name} * {name}' for name in _PROFILE_COLUMNS)})"
    )
    scaled = (
        f"rint(try_divide({_PROFILE_NORM} * {name}, length)) AS {name}"
        for name in _PROFILE_COLUMNS
    )
    return counts.withColumn("length", length).selectExpr(
        "(doc_id, text_hash) AS key", "language", "n_words", *scaled
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """The squared distances are compared without the profile's own square, which they all share."""

    def distance(centroid: Sequence[float]) -> str:
        products = " + ".join(
            f"{value}D * {name}" for name, value in zip(_PROFILE_COLUMNS, centroid)
        )
        return f"{sum(value * value for value in centroid)}D - 2 * ({products})"

    if not centroids:
        return lit(None).cast("int")
    ranked = ", ".join(
        f"({distance(centroid)} AS distance, {at} AS topic)"
        for at, centroid in enumerate(centroids)
    )
    return expr(
        f"IF({_PROFILE_COLUMNS[0]} IS NULL, NULL, array_min(array({ranked})).topic)"
    )

"""Isotonic regression of rates, for any number of points per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairsync.operators.joins import lookup
from pairsync.operators.kernels import pool_violators, coalesce_batches
from pairsync.sources.scratch import materialize

POINTS_PER_CHUNK = 1_000_000


def fit_isotonic_rates(
    points: DataFrame, chunk_size: int = POINTS_PER_CHUNK
) -> DataFrame:
    """Add ``rate``, the least-squares fit to ``hits`` / ``trials`` per ``key``, non-decreasing in ``position``.

    Adjacent violators can be pooled in any order, so sorted chunks are pooled in parallel and only each key's
    resulting pools are merged in a single task. Pool rates are strictly increasing within a chunk, so a chunk
    typically yields a few hundred pools, and at most about n ** (2/3) for n trials.
    """
    points = materialize(points.select("key", "position", "hits", "trials"))
    schema = points.selectExpr("*", "position AS block", "0D AS rate").schema
    sorted_points = points.repartitionByRange("key", "position").sortWithinPartitions(
        "key", "position"
    )
    pooled_points = sorted_points.mapInPandas(
        lambda batches: map(pool_violators, coalesce_batches(batches, chunk_size)),
        schema,
    )
    pooled_points = materialize(pooled_points.drop("rate"))
    pools = pooled_points.groupBy("key", col("block").alias("position")).agg(
        F.sum("hits").alias("hits"), F.sum("trials").alias("trials")
    )
    rates = (
        pools.groupBy("key")
        .applyInPandas(pool_violators, schema)
        .select("key", "position", "rate")
    )
    return lookup(pooled_points, rates, {"key": "key", "position": "block"}).drop(
        "block"
    )

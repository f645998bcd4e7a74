"""Streaming alerts for large changes in a listing's crawled price.

Each observation is stored with its predecessor by crawl time. A micro-batch recomputes the predecessors for affected
listings and upserts only new or changed rows, so a late-arriving crawl also corrects the next observation's alert.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import equal_null, struct
from pyspark.sql.streaming import StreamingQuery

from pairsync.analytics.prices import get_valid_prices
from pairsync.functions.numbers import sign_of_sum
from pairsync.operators.joins import lookup
from pairsync.operators.ordered import with_adjacent_rows
from pairsync.sources.scratch import materialize
from pairsync.sources.warehouse import Transaction
from pairsync.streaming.runner import StreamRunner
from pairsync.streaming.store_folders import (
    STORE_PARTITION,
    prune_to_batch_partitions,
    with_store_partition,
)

OBSERVATIONS = "price_observations"
ALERT_THRESHOLD = Decimal("0.1")

_LISTING_KEY = ["client", "source_store", "sku"]
_OBSERVATION_KEY = [*_LISTING_KEY, "crawled_at"]


def start(runner: StreamRunner) -> StreamingQuery:
    """Maintain ``OBSERVATIONS`` with the lowest price and previous observation per listing and crawl time."""
    return runner.start(
        "price_alerts", get_valid_prices(runner.source("pricing_feed")), _process_batch
    )


def detect_price_alerts(
    observations: DataFrame, threshold: Decimal = ALERT_THRESHOLD
) -> DataFrame:
    """Return observations whose price rose or fell by at least ``threshold``, a fraction of the previous price."""
    numerator, denominator = threshold.as_integer_ratio()
    increase_sign, decrease_sign = (
        sign_of_sum((denominator, "price"), (-denominator - delta, "previous.price"))
        for delta in (numerator, -numerator)
    )
    alerts = observations.filter((increase_sign >= 0) | (decrease_sign <= 0))
    return alerts.selectExpr(
        *_OBSERVATION_KEY,
        "previous.crawled_at AS previous_at",
        "previous.price.value AS old_price",
        "price.value AS new_price",
    )


def _process_batch(crawls: DataFrame, transaction: Transaction) -> None:
    warehouse = transaction.warehouse
    prices = crawls
    agg_exprs = [F.min("price").alias("price")]
    if warehouse.has(OBSERVATIONS):
        batch_keys = materialize(crawls.select(_LISTING_KEY).distinct())
        existing = lookup(
            prune_to_batch_partitions(warehouse.read(OBSERVATIONS), batch_keys),
            batch_keys,
            _LISTING_KEY,
            "left_semi",
        )
        stored = existing.select(
            *_OBSERVATION_KEY, "price", struct("price", "previous").alias("stored")
        )
        prices = crawls.unionByName(stored, allowMissingColumns=True)
        agg_exprs.append(F.max("stored").alias("stored"))
    with_previous = with_adjacent_rows(
        prices.groupBy(_OBSERVATION_KEY).agg(*agg_exprs),
        _LISTING_KEY,
        ["crawled_at"],
        ["crawled_at", "price"],
    )
    if warehouse.has(OBSERVATIONS):
        with_previous = with_previous.filter(
            ~equal_null("stored", struct("price", "previous"))
        )
    changed = with_store_partition(
        with_previous.select(*_OBSERVATION_KEY, "price", "previous")
    )
    transaction.upsert(
        OBSERVATIONS,
        changed,
        [*_OBSERVATION_KEY, STORE_PARTITION],
        folders=[STORE_PARTITION],
    )

"""Load the raw pricing feed into a table partitioned by delivery.

A delivery's valid and quarantined rows are subpartitioned by ``outcome`` and overwritten together, so reloading a
delivery leaves no stale rows in either set.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    pmod,
    when,
    xxhash64,
)

from pairsync.functions.text import all_non_empty
from pairsync.operators.joins import broadcast_if_small, lookup, build_key_prefilter
from pairsync.refresh.pricing import DELIVERY_PARTITION_COLUMNS
from pairsync.sources.layout import FileLayout
from pairsync.sources.schemas import PRICING_FEED, check_schema
from pairsync.sources.scratch import materialize
from pairsync.sources.tables import empty_table
from pairsync.sources.warehouse import Transaction, Warehouse

DELIVERIES_TABLE = "pricing_deliveries"
LOADED = "loaded"
BAD_DATE = "bad_date"
BAD_KEY = "bad_key"

ROWS_PER_SLICE = 100_000

_SLICE_COLUMN = "_slice"
_PARTITION_COLUMNS = ["client", *DELIVERY_PARTITION_COLUMNS]
_LAYOUT = FileLayout(["source_store", "sku"])


def delivery_date() -> Column:
    """Parse the delivery date from the partition columns, returning null if it is invalid."""
    date_str = concat_ws("-", *DELIVERY_PARTITION_COLUMNS)
    return when(
        date_str.rlike(r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"), date_str.try_cast("date")
    )


def land_feed(feed: DataFrame, transaction: Transaction) -> DataFrame:
    """Deduplicate the feed, add the ``copies`` count and validation ``outcome``, then write and return the rows."""
    check_schema(feed.schema, PRICING_FEED)
    outcome = (
        when(delivery_date().isNull(), BAD_DATE)
        .when(all_non_empty("base_sku", "source_store", "sku"), LOADED)
        .otherwise(BAD_KEY)
    )
    grouped = _repartition_by_slice(feed.select(PRICING_FEED.names)).groupBy(
        _SLICE_COLUMN, *PRICING_FEED.names
    )
    deduplicated = (
        grouped.agg(count("*").alias("copies"))
        .drop(_SLICE_COLUMN)
        .withColumn("outcome", outcome)
    )
    return transaction.replace_partitions(
        DELIVERIES_TABLE, deduplicated, _PARTITION_COLUMNS, ["outcome"], layout=_LAYOUT
    )


def _repartition_by_slice(feed: DataFrame) -> DataFrame:
    """Repartition by delivery, salting with a row hash to bound slice size while colocating duplicate rows.

    This lets deduplication and the partitioned write share a single shuffle.
    """
    row_counts = materialize(feed.groupBy(_PARTITION_COLUMNS).count())
    total_rows = row_counts.agg(F.sum("count")).first()[0] or 0
    slice_counts = row_counts.select(
        *_PARTITION_COLUMNS, F.ceil(col("count") / ROWS_PER_SLICE).alias("_slices")
    ).filter("_slices > 1")
    salt = when(
        isnotnull("_slices"), pmod(xxhash64(*feed.columns), "_slices")
    ).otherwise(0)
    salted = lookup(
        feed, broadcast(slice_counts), _PARTITION_COLUMNS, nulls_equal=True
    ).select(*feed.columns, salt.alias(_SLICE_COLUMN))
    num_partitions = max(
        int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ceil(total_rows / ROWS_PER_SLICE),
    )
    return salted.repartition(num_partitions, *_PARTITION_COLUMNS, _SLICE_COLUMN)


def get_full_deliveries(feed: DataFrame, rows: DataFrame) -> DataFrame:
    """Return all feed rows for the deliveries that appear in ``rows``."""
    delivery_keys = broadcast_if_small(rows.select(_PARTITION_COLUMNS).distinct())
    return lookup(
        build_key_prefilter(delivery_keys)(feed, _PARTITION_COLUMNS),
        delivery_keys,
        _PARTITION_COLUMNS,
        "left_semi",
    )


def read_loaded_rows(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(DELIVERIES_TABLE)
        .filter(col("outcome") == LOADED)
        .select(PRICING_FEED.names)
    )


def read_latest_deliveries(warehouse: Warehouse) -> DataFrame:
    """Read each tenant's latest landed delivery without scanning older partitions.

    Partition values are compared as strings, as in the raw feed. A delivery with an invalid date can therefore be
    the latest, in which case its quarantined rows are returned.
    """
    latest_paths = {
        client: path
        for (client, *_), path in sorted(warehouse.partitions(DELIVERIES_TABLE).items())
    }
    if not latest_paths:
        return empty_table(warehouse.spark, PRICING_FEED)
    return warehouse.read_at(DELIVERIES_TABLE, list(latest_paths.values())).select(
        PRICING_FEED.names
    )


def read_quarantined_rows(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(DELIVERIES_TABLE)
        .filter(col("outcome") != LOADED)
        .withColumnRenamed("outcome", "reason")
    )


def summarize_load(landed: DataFrame) -> DataFrame:
    """Break down each delivery's input row count into quarantined, duplicate and loaded rows."""

    def sum_for_outcome(outcome: str, value_expr: str) -> Column:
        return F.sum(when(col("outcome") == outcome, expr(value_expr)).otherwise(0))

    return landed.groupBy(*_PARTITION_COLUMNS).agg(
        delivery_date().alias("delivery_date"),
        F.sum("copies").alias("input_rows"),
        sum_for_outcome(BAD_DATE, "copies").alias(BAD_DATE),
        sum_for_outcome(BAD_KEY, "copies").alias(BAD_KEY),
        sum_for_outcome(LOADED, "copies - 1").alias("repeated"),
        sum_for_outcome(LOADED, "1").alias(LOADED),
    )

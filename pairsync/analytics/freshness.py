"""Freshness metrics for each tenant's catalogs and pricing feed, used to detect stale sources."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    date_diff,
    explode,
    lit,
)

from pairsync.catalog.current import get_latest_captures
from pairsync.ingestion.feed import delivery_date
from pairsync.operators.newest import latest_partition_per_group
from pairsync.refresh.pricing import DELIVERY_PARTITION_COLUMNS


def compute_source_freshness(
    tenants: DataFrame, catalog: DataFrame, feed: DataFrame, today: date
) -> DataFrame:
    """Return ``newest_date`` and ``days_old`` for each tenant's pricing feed and each of its base store catalogs.

    Both are null if the source has no data or the latest delivery's partition values are not a valid date. For
    date-partitioned input, only the latest partitions are read.
    """
    base_stores = array_distinct(array_compact("base_banners"))
    stores = tenants.select("company_code", explode(base_stores).alias("source_store"))
    captures = stores.join(
        get_latest_captures(catalog, tenants, base_stores), stores.columns, "left"
    )
    clients = tenants.select(col("company_code").alias("client"))
    deliveries = clients.join(
        latest_partition_per_group(
            feed, ["client"], DELIVERY_PARTITION_COLUMNS, clients
        ),
        "client",
        "left",
    )
    all_sources = captures.select(
        "company_code", lit("catalog"), "source_store", "latest_capture_date"
    ).union(deliveries.select("client", lit("pricing"), lit(None), delivery_date()))
    latest_dates = all_sources.toDF(
        "company_code", "source", "source_store", "newest_date"
    )
    return latest_dates.withColumn("days_old", date_diff(lit(today), "newest_date"))

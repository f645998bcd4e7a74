"""Refresh logic for the pricing feed, which delivers crawled listings per tenant and day.

The latest delivery is the source of truth: any value that differs is written, including placeholders and nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, equal_null, struct, transform_values, when

from pairsync.functions import documents
from pairsync.functions.columns import ColumnOrName, bind, merge_maps, named_struct
from pairsync.functions.numbers import cents_or_text
from pairsync.functions.text import all_non_empty, is_marker
from pairsync.operators.joins import lookup
from pairsync.operators.newest import filter_latest_partitions, reduce_by_key
from pairsync.sources.schemas import PACK_SIZES

DELIVERY_PARTITION_COLUMNS = ["feed_year", "feed_month", "feed_day"]

# Maps each join key column in the feed to the corresponding column in the matches table.
MATCH_JOIN_KEY = {
    "client": "company_code",
    "base_sku": "base_sku",
    "source_store": "comp_source_store",
    "sku": "comp_sku",
}


def filter_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return rows with a complete join key from each tenant's latest delivery. Partition values compare as strings."""
    return filter_latest_partitions(feed, "client", DELIVERY_PARTITION_COLUMNS).filter(
        all_non_empty("base_sku", "source_store", "sku")
    )


def deduplicate_crawls(crawls: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep the latest crawl per join key, breaking ties on the remaining columns so the result is deterministic."""
    tiebreak_columns = [
        name for name in crawls.columns if name not in (*MATCH_JOIN_KEY, "crawled_at")
    ]
    latest = reduce_by_key(
        crawls,
        list(MATCH_JOIN_KEY),
        _row=F.max(struct("crawled_at", *tiebreak_columns)),
        **aggregates
    )
    return latest.select(*MATCH_JOIN_KEY, "_row.*", *aggregates)


def with_pricing_row(
    matches: DataFrame, feed: DataFrame, how: str = "inner", **values: ColumnOrName
) -> DataFrame:
    """Join each match to its row in the tenant's latest delivery, adding ``values`` as a ``pricing`` struct."""
    pricing_rows = deduplicate_crawls(filter_latest_deliveries(feed)).select(
        *MATCH_JOIN_KEY, named_struct(**values).alias("pricing")
    )
    return lookup(matches, pricing_rows, MATCH_JOIN_KEY, how)


def should_write(stored: ColumnOrName, candidate: ColumnOrName) -> Column:
    """Return whether ``candidate`` differs from ``stored``, using null-safe equality.

    Numbers are compared to two decimal places. Other strings are trimmed and compared case-sensitively.
    """
    return ~(
        equal_null(stored, candidate)
        | equal_null(cents_or_text(stored), cents_or_text(candidate))
    )


def pack_sizes(extra_details: ColumnOrName) -> Column:
    """Parse the pack sizes, which the feed delivers as a JSON-encoded string inside the ``extra_details`` JSON."""
    pack_sizes_json = documents.as_string(
        documents.get_path(documents.parse(extra_details), "all_pack_sizes")
    )
    return documents.parse(pack_sizes_json).try_cast(PACK_SIZES)


def merge_custom_attributes(
    stored: Column, offered: ColumnOrName, value_type: str
) -> Column:
    """Upsert the ``offered`` attributes into the ``stored`` map, keeping old values where the feed has placeholders."""

    def merge(existing: Column) -> Column:
        updates = transform_values(
            offered,
            lambda name, value: when(is_marker(value), existing[name]).otherwise(
                value.cast(value_type)
            ),
        )
        return coalesce(merge_maps(existing, updates), updates)

    return bind(stored, merge)

"""The global product catalog (GPC): dated snapshots of competitor listings.

A GPC refresh never clears a value or overwrites one with a placeholder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    equal_null,
    lower,
    max_by,
    struct,
    transform_values,
    when,
)

from pairsync.functions.columns import ColumnOrName, as_column, named_struct
from pairsync.functions.text import (
    all_non_empty,
    differs_ignoring_case,
    normalize_text,
    is_marker,
    non_empty,
    or_empty,
)
from pairsync.operators.joins import lookup
from pairsync.operators.newest import reduce_by_key

LISTING_KEY = ["sku", "source_store"]
RECENCY_ORDER = ["capture_date", "gpc_id"]

_PRODUCT_TOTALS = ("comp_product_total_size", "comp_product_total_uom")


def latest_capture_agg(**values: ColumnOrName) -> Column:
    """Aggregate to a struct of ``values`` from the latest capture by date, breaking ties by highest ``gpc_id``."""
    return max_by(named_struct(**values), struct(*RECENCY_ORDER))


def newest_snapshots(gpc: DataFrame, **values: ColumnOrName) -> DataFrame:
    """Return one row per listing, with ``values`` from its latest capture in a ``snapshot`` struct."""
    return reduce_by_key(gpc, LISTING_KEY, snapshot=latest_capture_agg(**values))


def listing_join_key() -> dict[str, ColumnOrName]:
    """Return the join key from a match to its GPC listing. The GPC stores SKUs in lowercase."""
    return {"sku": lower("comp_sku"), "source_store": "comp_source_store"}


def with_latest_snapshot(
    matches: DataFrame, gpc: DataFrame, how: str = "inner", **values: ColumnOrName
) -> DataFrame:
    """Join each match to its latest ``snapshot``."""
    return lookup(matches, newest_snapshots(gpc, **values), listing_join_key(), how)


def filter_refreshable(matches: DataFrame) -> DataFrame:
    return matches.filter(all_non_empty("comp_sku"))


def is_modified_heuristic(stored: ColumnOrName, candidate: ColumnOrName) -> Column:
    """Check whether a match counts as modified. This quick check does not trim or recognize all placeholders."""
    return ~or_empty(candidate).isin("", "-") & differs_ignoring_case(stored, candidate)


def should_write(stored: ColumnOrName, candidate: ColumnOrName) -> Column:
    return (
        ~equal_null(stored, candidate)
        & (normalize_text(stored) != normalize_text(candidate))
        & ~is_marker(candidate)
    )


def rebuild_custom_attributes(source_attributes: ColumnOrName) -> Column:
    """Build the replacement custom attributes. The total size and its unit are kept only if both are valid."""
    size, unit = (as_column(source_attributes)[name] for name in _PRODUCT_TOTALS)
    is_total_incomplete = is_marker(size) | is_marker(unit)
    return transform_values(
        source_attributes,
        lambda name, value: when(
            ~(name.isin(*_PRODUCT_TOTALS) & is_total_incomplete), non_empty(value)
        ),
    )

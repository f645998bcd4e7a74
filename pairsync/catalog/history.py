"""Track changes between catalog snapshots.

Rows are first aggregated to one state per product and snapshot, so window partitions are bounded by a store's
snapshot count, regardless of duplicate SKUs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from pairsync.functions.columns import named_struct
from pairsync.operators.joins import broadcast_if_small, lookup
from pairsync.operators.newest import reduce_by_key

STORE_KEYS = ["company_code", "source_store"]
PRODUCT_KEYS = [*STORE_KEYS, "sku"]


def _build_product_states(catalog: DataFrame) -> DataFrame:
    """Return each product's ``state`` per snapshot.

    ``before`` is its state in the previous snapshot (null if absent); ``gone_next`` flags its removal in the next.
    """
    products = catalog.dropna(subset="sku")
    state = named_struct(
        product_title=F.min("product_title"),
        price=F.min(coalesce("effective_price", "reg_price", "list_price")),
        is_active=expr("bool_or(is_active IS TRUE)"),
    )
    store_window = Window.partitionBy(STORE_KEYS).orderBy("capture_date")
    capture_dates = (
        products.select(*STORE_KEYS, "capture_date")
        .distinct()
        .withColumn("previous_capture", lag("capture_date").over(store_window))
        .withColumn("next_capture", lead("capture_date").over(store_window))
    )
    states = reduce_by_key(products, [*PRODUCT_KEYS, "capture_date"], state=state)
    product_window = Window.partitionBy(PRODUCT_KEYS).orderBy("capture_date")
    in_previous_snapshot = lag("capture_date").over(product_window) == col(
        "previous_capture"
    )
    return lookup(
        states, broadcast_if_small(capture_dates), [*STORE_KEYS, "capture_date"]
    ).withColumns(
        {
            "before": when(in_previous_snapshot, lag("state").over(product_window)),
            "gone_next": ~equal_null(
                lead("capture_date").over(product_window), "next_capture"
            ),
        }
    )


def compute_snapshot_delta(catalog: DataFrame) -> DataFrame:
    """Return the products added, removed or changed in each snapshot after a store's first."""
    has_changed = isnotnull("previous_capture") & ~equal_null("before", "state")
    upsert_event = when(
        has_changed,
        named_struct(capture_date="capture_date", old="before", new="state"),
    )
    delete_event = when(
        col("gone_next"),
        named_struct(capture_date="next_capture", old="state", new=lit(None)),
    )
    events = (
        _build_product_states(catalog)
        .select(*PRODUCT_KEYS, inline(array(upsert_event, delete_event)))
        .dropna(subset="capture_date")
    )
    change_kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return events.select(
        *PRODUCT_KEYS,
        "capture_date",
        change_kind.alias("change_kind"),
        col("old.price").alias("old_price"),
        col("new.price").alias("new_price"),
        col("old.is_active").alias("was_active"),
        "new.is_active",
        (
            (change_kind == "changed")
            & ~equal_null("old.product_title", "new.product_title")
        ).alias("title_changed"),
    )


def build_validity_periods(catalog: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per product and run of consecutive snapshots with the same state."""
    is_run_start = (~equal_null("before", "state")).cast("int")
    product_window = Window.partitionBy(PRODUCT_KEYS).orderBy("capture_date")
    runs = _build_product_states(catalog).withColumn(
        "run", F.sum(is_run_start).over(product_window)
    )
    periods = runs.groupBy(*PRODUCT_KEYS, "run", "state").agg(
        F.min("capture_date").alias("valid_from"),
        max_by("next_capture", "capture_date").alias("valid_to"),
    )
    return periods.select(*PRODUCT_KEYS, "valid_from", "valid_to", "state.*")

"""Incrementally maintain a table of the latest snapshot of each listing in the global product catalog.

The capture history grows without bound, so it is deduplicated in full only once. Later runs read only new files and
upsert only the listings that have a newer capture.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from pairsync.concurrency import run_concurrently
from pairsync.operators.joins import lookup, build_key_prefilter
from pairsync.operators.newest import last_per_key
from pairsync.operators.shuffles import shuffles_sized_for
from pairsync.refresh.gpc import LISTING_KEY, RECENCY_ORDER
from pairsync.sources.arrivals import InputFileChanges
from pairsync.sources.layout import FileLayout
from pairsync.sources.scratch import materialize
from pairsync.sources.warehouse import Transaction

LATEST_SNAPSHOTS = "newest_snapshots"

_LAYOUT = FileLayout(["source_store", "sku"])


def update_latest_snapshots(transaction: Transaction) -> DataFrame:
    """Update ``LATEST_SNAPSHOTS`` and return the latest capture of every listing, possibly along with older ones.

    The table always equals a full aggregation of the input: a late-arriving capture never overwrites a newer one,
    and the table is rebuilt if a previously ingested file has been removed or rewritten.
    """
    warehouse = transaction.warehouse
    file_changes = InputFileChanges(warehouse, "gpc_snapshots")
    if file_changes.is_unchanged:
        return warehouse.read(LATEST_SNAPSHOTS)
    captures = file_changes.new_rows()
    incoming = last_per_key(
        captures.dropna(subset=LISTING_KEY), LISTING_KEY, RECENCY_ORDER
    )

    def write_snapshots() -> DataFrame:
        if not file_changes.only_added:
            return transaction.replace(LATEST_SNAPSHOTS, incoming, layout=_LAYOUT)
        stored = warehouse.read(LATEST_SNAPSHOTS)
        updates = stored.limit(0).unionByName(
            _filter_newer_captures(stored, materialize(incoming)),
            allowMissingColumns=True,
        )
        upserted = transaction.upsert(
            LATEST_SNAPSHOTS, updates, LISTING_KEY, layout=_LAYOUT
        )
        return stored.unionByName(upserted, allowMissingColumns=True)

    with shuffles_sized_for(captures):
        return run_concurrently(
            warehouse.spark,
            write_snapshots,
            lambda: file_changes.note_taken_in(transaction),
        )[0]


def _filter_newer_captures(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    stored_versions = build_key_prefilter(incoming)(stored, LISTING_KEY).select(
        *LISTING_KEY, struct(*RECENCY_ORDER).alias("_stored")
    )
    is_newer = isnull("_stored") | (struct(*RECENCY_ORDER) > col("_stored"))
    return (
        lookup(incoming, stored_versions, LISTING_KEY).filter(is_newer).drop("_stored")
    )

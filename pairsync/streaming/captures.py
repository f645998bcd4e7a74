"""Streaming jobs for global and tenant catalog snapshots, which may arrive out of order."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lower, when
from pyspark.sql.streaming import StreamingQuery

from pairsync.functions.matches import is_home_store, is_live
from pairsync.functions.text import is_marker
from pairsync.match_tables import MatchTable
from pairsync.operators.joins import broadcast_if_small, lookup
from pairsync.refresh import gpc
from pairsync.sources.storage import Storage
from pairsync.sources.warehouse import Transaction
from pairsync.streaming.runner import StreamRunner
from pairsync.streaming.store_folders import (
    STORE_PARTITION,
    prune_to_batch_partitions,
    with_store_partition,
)

CURRENT_PRICES = "current_prices"
PRODUCT_STATES = "product_states"

_MATCHES_BY_STORE = "live_matches_by_store"
_MATCH_LISTING_COLUMNS = ["match_id", "comp_source_store", "comp_sku"]
_PRODUCT_KEY = ["company_code", "sku"]


def start_price_refresh(runner: StreamRunner) -> StreamingQuery:
    """Maintain each live match's price in ``CURRENT_PRICES``, using its listing's latest snapshot with a price.

    A lookup table of live matches, partitioned by store, is rebuilt only when the matches table's files change.
    """
    warehouse = runner.warehouse
    priced_df = runner.source("gpc_snapshots").filter(~is_marker("list_price"))
    latest_capture = gpc.latest_capture_agg(
        gpc_id="gpc_id", capture_date="capture_date", comp_price="list_price"
    )

    def refresh_live_matches() -> None:
        MatchTable(warehouse).take_in_arrivals()
        matches_df = warehouse.read("product_matches")
        modified_at = Storage(
            warehouse.spark, warehouse.inputs.path("product_matches")
        ).modified_at()
        fingerprint = sha256(
            repr((modified_at, sorted(matches_df.inputFiles()))).encode()
        ).hexdigest()
        if fingerprint != warehouse.mark(_MATCHES_BY_STORE):
            live_df = with_store_partition(
                matches_df.filter(is_live()).select(_MATCH_LISTING_COLUMNS),
                "comp_source_store",
            )
            with warehouse.transaction() as transaction:
                transaction.replace(
                    _MATCHES_BY_STORE,
                    live_df.hint("rebalance", STORE_PARTITION),
                    folders=[STORE_PARTITION],
                )
                transaction.set_mark(_MATCHES_BY_STORE, fingerprint)

    def upsert_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        matches_df = prune_to_batch_partitions(
            warehouse.read(_MATCHES_BY_STORE), batch_df
        )
        prices_df = lookup(
            matches_df, batch_df, gpc.listing_join_key(), "inner"
        ).select("match_id", "newest.*")
        transaction.upsert(CURRENT_PRICES, prices_df, ["match_id"])

    latest_prices_df = priced_df.groupBy(gpc.LISTING_KEY).agg(
        latest_capture.alias("newest")
    )
    return runner.start(
        "gpc_prices",
        latest_prices_df,
        upsert_batch,
        "update",
        prepare=refresh_live_matches,
    )


def start_product_states(runner: StreamRunner) -> StreamingQuery:
    """Maintain each home-store product's last-seen and last-active dates in ``PRODUCT_STATES``."""
    states_df = (
        runner.source("catalog_snapshots")
        .filter(is_home_store("source_store"))
        .groupBy("company_code", lower("sku").alias("sku"))
        .agg(
            F.max("capture_date").alias("last_seen_date"),
            F.max(when(col("is_active"), col("capture_date"))).alias(
                "last_active_date"
            ),
        )
    )

    def upsert_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.upsert(PRODUCT_STATES, batch_df, _PRODUCT_KEY)

    return runner.start("product_states", states_df, upsert_batch, "update")


def derive_active_flags(reviews_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Flag whether each non-deleted review match's product is active in its tenant's latest snapshot.

    The flag is derived rather than stored because the first row of a new snapshot changes it for the whole tenant.
    """
    latest_dates_df = broadcast_if_small(
        states_df.groupBy("company_code").agg(F.max("last_seen_date").alias("latest"))
    )
    eligible_df = reviews_df.filter(isnull("deleted_date")).join(
        latest_dates_df, "company_code"
    )
    return lookup(
        eligible_df,
        states_df,
        {"company_code": "company_code", "sku": lower("base_sku")},
    ).selectExpr(
        "match_id",
        "company_code",
        "last_active_date",
        "last_active_date <=> latest AS is_catalog_active",
    )

"""Processing stages for a batch of update requests, each computed at most once."""

from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pairsync.concurrency import run_concurrently
from pairsync.ingestion.feed import read_latest_deliveries
from pairsync.plans.refresh_columns import GPC, PRICING
from pairsync.queues import record_statuses
from pairsync.refresh import outcomes, requests, snapshots
from pairsync.refresh.serial import replay_in_claim_order
from pairsync.refresh.steps import RefreshTables, build_refresh_steps
from pairsync.sources.schemas import GPC_SNAPSHOTS, PRICING_FEED
from pairsync.sources.scratch import materialize
from pairsync.sources.tables import empty_table
from pairsync.sources.warehouse import Transaction, Warehouse

QUEUE = "update_requests"
# Log table for the final status of every processed request.
STATUSES = "update_statuses"


class UpdateQueueProcessor:
    """Processes pending update requests.

    ``pending`` and ``matches`` are read from the warehouse by default. ``process_type`` and ``max_processes``
    limit which processes are claimed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        process_type: str | None = None,
        max_processes: int | None = None,
        serial: bool = False,
        pending: DataFrame | None = None,
        matches: DataFrame | None = None,
    ):
        if process_type not in (None, GPC, PRICING):
            raise ValueError(
                f"process_type must be {GPC!r} or {PRICING!r}, not {process_type!r}"
            )
        self._warehouse = warehouse
        self._process_type = process_type
        self._max_processes = max_processes
        self._serial = serial
        self._sources = (process_type,) if process_type else (GPC, PRICING)
        self._tables = {
            "matches": warehouse.read("product_matches") if matches is None else matches
        }
        if pending is None:
            pending = requests.pending_requests(warehouse.read(QUEUE))
        self.pending = pending

    @cached_property
    def processes(self) -> DataFrame:
        """The claimed processes."""
        claimed = requests.processes(self.pending, self._warehouse.read("tenants"))
        if self._process_type:
            claimed = claimed.filter(col("process_type") == self._process_type)
        if self._max_processes is not None:
            claimed = requests.with_claim_rank(claimed).filter(
                col("claim_rank") <= self._max_processes
            )
        return materialize(claimed)

    def with_stored_sources(
        self, transaction: Transaction, use_landed_feed: bool = False
    ) -> Self:
        """Look up listings in the latest snapshots table and, if ``use_landed_feed`` is set, in the landed deliveries.

        Only sources required by a claimed process are read.
        """
        warehouse = self._warehouse
        ready_processes = self.processes.filter(col("verdict") == requests.READY)
        required_sources = {
            source
            for (source,) in ready_processes.select("process_type").distinct().collect()
        }
        self._sources = tuple(sorted(required_sources)) or (GPC,)
        if PRICING not in required_sources:
            self._tables["feed"] = empty_table(warehouse.spark, PRICING_FEED)
        elif use_landed_feed:
            self._tables["feed"] = read_latest_deliveries(warehouse)

        def load_latest_snapshots() -> DataFrame:
            return (
                snapshots.update_latest_snapshots(transaction)
                if GPC in required_sources
                else empty_table(warehouse.spark, GPC_SNAPSHOTS)
            )

        self._tables["snapshots"], _ = run_concurrently(
            warehouse.spark, load_latest_snapshots, lambda: self._stored_listings
        )
        return self

    def listings(self) -> DataFrame:
        return requests.listings(self.processes, self.pending, self._tables["matches"])

    @cached_property
    def _stored_listings(self) -> DataFrame:
        return materialize(self.listings())

    def outcomes(self) -> DataFrame:
        """Return each listing's outcome. Listings with unknown process types have no source and are never modified."""
        steps = build_refresh_steps(
            self._stored_listings,
            RefreshTables.of(self._warehouse, **self._tables),
            self._sources,
        )
        return outcomes.listing_outcomes(
            replay_in_claim_order(materialize(steps)) if self._serial else steps
        )

    @cached_property
    def stored_outcomes(self) -> DataFrame:
        """Materialized ``outcomes``, for callers that use them more than once."""
        return materialize(self.outcomes())

    def close_requests(self, transaction: Transaction, now: datetime) -> None:
        """Log the final status of each claimed request, and write it to the queue."""
        statuses = outcomes.request_statuses(
            self.pending, self.processes, self.stored_outcomes
        )
        logged_statuses = transaction.append(STATUSES, statuses)
        record_statuses(
            transaction,
            QUEUE,
            self.pending.drop(requests.WORK_ID),
            logged_statuses,
            now,
        )

    @staticmethod
    def handled(listing_outcomes: DataFrame) -> DataFrame:
        """Filter outcomes to the supported process types."""
        return listing_outcomes.filter(col("process_type").isin(GPC, PRICING))

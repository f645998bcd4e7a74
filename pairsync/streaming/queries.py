"""Query wrappers that run each stream over all files in ``data_dir`` and read the result from its output tables."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairsync.ingestion import submission
from pairsync.jobs.queries import RUN_AT
from pairsync.refresh.drain import STATUSES
from pairsync.sources.warehouse import Warehouse
from pairsync.streaming import activity, captures, handover, price_alerts, replies

HANDOVER_AT = datetime(2025, 1, 6, tzinfo=UTC)


def stream_batch_handover(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HANDOVER_AT,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Stream both queues up to ``cutoff``, process the rest in batch, and return the outcome per tenant."""
    warehouse = Warehouse.temporary(spark, data_dir)
    return handover.summarize_handover(
        warehouse, handover.run_handover(warehouse, cutoff, run_at)
    )

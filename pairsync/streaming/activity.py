"""Streaming activity metrics for jobs and match reviewers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    expr,
    lag,
    md5,
    struct,
    to_json,
    unhex,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from pairsync.functions.text import all_non_empty
from pairsync.sources.warehouse import Transaction
from pairsync.streaming.runner import StreamRunner

AUDIT_WINDOWS = "audit_windows"
WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

REVIEW_SLOTS = "review_slots"
SESSION_GAP = "30 minutes"

_WORKER_KEY = ["company_code", "tpvr_worker"]


def start_audit_windows(runner: StreamRunner) -> StreamingQuery:
    """Maintain change counts per sliding window, tenant and reason in ``AUDIT_WINDOWS``.

    Writes retried under a new ID are deduplicated. The deduplication state holds only a digest of each change.
    """
    audit_df = runner.source("match_audit")
    payload = struct(
        *(
            name
            for name in audit_df.columns
            if name not in ("audit_id", "updated_timestamp")
        )
    )
    changes_df = audit_df.select(
        unhex(md5(to_json(payload))).alias("digest"),
        "updated_timestamp",
        "company_code",
        "updated_reason",
        equal_null("old_value", "new_value").alias("idle"),
    ).dropDuplicates(["digest", "updated_timestamp"])
    window_counts_df = (
        changes_df.groupBy(
            window("updated_timestamp", WINDOW_LENGTH, WINDOW_SLIDE),
            "company_code",
            "updated_reason",
        )
        .agg(count("*").alias("change_count"), count_if("idle").alias("idle_changes"))
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )

    def upsert_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.upsert(
            AUDIT_WINDOWS, batch_df, ["window_start", "company_code", "updated_reason"]
        )

    return runner.start("audit_windows", window_counts_df, upsert_batch, "update")


def start_review_slots(runner: StreamRunner) -> StreamingQuery:
    """Maintain review counts per worker and slot (a tumbling window of length ``SESSION_GAP``) in ``REVIEW_SLOTS``.

    Reviews in one slot always belong to the same session, so sessions can be derived exactly. Unlike session windows,
    slots spread a high-volume worker across many tasks, and a late review updates only its own slot.
    """
    reviews_df = runner.source("review_matches").filter(all_non_empty("tpvr_worker"))
    slots_df = (
        reviews_df.groupBy(*_WORKER_KEY, window("customer_verified_date", SESSION_GAP))
        .agg(
            F.min("customer_verified_date").alias("first_review"),
            F.max("customer_verified_date").alias("last_review"),
            count("*").alias("reviews"),
            count_if(col("tpvr_worker_choice") == "verify_match").alias("confirmed"),
        )
        .selectExpr("window.start AS slot", "* EXCEPT (window)")
    )

    def upsert_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.upsert(REVIEW_SLOTS, batch_df, [*_WORKER_KEY, "slot"])

    return runner.start("review_slots", slots_df, upsert_batch, "update")


def sessionize(slots_df: DataFrame) -> DataFrame:
    """Merge each worker's slots into sessions, splitting on inactivity longer than ``SESSION_GAP``."""
    worker_window = Window.partitionBy(_WORKER_KEY).orderBy("slot")
    is_new_session = col("first_review") > lag("last_review").over(
        worker_window
    ) + expr(f"INTERVAL {SESSION_GAP}")
    return (
        slots_df.withColumn("after_pause", is_new_session)
        .withColumn("session", count_if("after_pause").over(worker_window))
        .groupBy(*_WORKER_KEY, "session")
        .agg(
            F.min("first_review").alias("first_review"),
            F.max("last_review").alias("last_review"),
            F.sum("reviews").alias("reviews"),
            F.sum("confirmed").alias("confirmed"),
        )
        .drop("session")
    )

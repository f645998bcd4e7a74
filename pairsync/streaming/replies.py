"""Join the suggestion stream with the decision service's reply stream.

Either side may arrive arbitrarily late. A stream-stream join would need unbounded state for both streams and would
send all replies for a suggestion to a single task. Instead, both streams are appended to tables, and each micro-batch
reads back only the hours its rows can join with, using Parquet statistics to avoid a full scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, isnull, lit, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from pairsync.concurrency import run_concurrently
from pairsync.operators.joins import lookup
from pairsync.sources.warehouse import Transaction
from pairsync.streaming.runner import StreamRunner

REPLY_TIMEOUT = "INTERVAL 1 HOUR"

SEEN_SUGGESTIONS = "seen_suggestions"
SEEN_REPLIES = "seen_replies"
REPLY_OUTCOMES = "reply_outcomes"


def reply_outcomes(suggestions: DataFrame, replies: DataFrame) -> DataFrame:
    """Classify each suggestion as 'accepted', 'rejected' or 'timed_out' using replies within ``REPLY_TIMEOUT``."""
    reply_summary = (
        lookup(replies, suggestions, ["suggestion_id"], "inner")
        .filter(f"replied_at BETWEEN suggested_at AND suggested_at + {REPLY_TIMEOUT}")
        .groupBy("suggestion_id")
        .agg(
            expr("bool_or(success IS TRUE) AS accepted"),
            F.min("replied_at").alias("first_reply_at"),
        )
    )
    outcome = (
        when(isnull("accepted"), "timed_out")
        .when(col("accepted"), "accepted")
        .otherwise("rejected")
    )
    joined = suggestions.join(reply_summary, "suggestion_id", "left")
    return joined.select(
        "suggestion_id", "company_code", outcome.alias("outcome"), "first_reply_at"
    )


def start(runner: StreamRunner) -> StreamingQuery:
    """Maintain ``REPLY_OUTCOMES``. A suggestion is marked as timed out until a reply within the timeout arrives."""
    suggestions = runner.source("match_suggestions").selectExpr(
        "suggestion_id",
        "company_code",
        "suggested_at AS event_time",
        "false AS is_reply",
    )
    replies = runner.source("ingest_replies").selectExpr(
        "suggestion_id", "success", "replied_at AS event_time", "true AS is_reply"
    )
    events = suggestions.unionByName(replies, allowMissingColumns=True).dropna(
        subset="event_time"
    )
    return runner.start("suggestion_replies", events, _process_batch)


def _process_batch(events: DataFrame, transaction: Transaction) -> None:
    warehouse = transaction.warehouse
    suggestions = events.filter("NOT is_reply").selectExpr(
        "suggestion_id", "company_code", "event_time AS suggested_at"
    )
    replies = events.filter("is_reply").selectExpr(
        "suggestion_id", "event_time AS replied_at", "success"
    )
    suggestions, replies = run_concurrently(
        warehouse.spark,
        lambda: transaction.append(
            SEEN_SUGGESTIONS, _with_hour(suggestions.distinct(), "suggested_at")
        ),
        lambda: transaction.append(
            SEEN_REPLIES, _with_hour(replies.distinct(), "replied_at")
        ),
    )
    if warehouse.has(REPLY_OUTCOMES):
        min_hour, max_hour = (
            _with_hour(events, "event_time").agg(F.min("hour"), F.max("hour")).first()
        )
        batch_keys = events.select("suggestion_id").distinct()

        def read_history(table_name: str, end_hour: Column) -> DataFrame:
            in_range = warehouse.read(table_name).filter(
                col("hour").between(lit(min_hour) - 1, end_hour)
            )
            return in_range.join(batch_keys, "suggestion_id", "left_semi")

        # Recomputing an outcome needs all of the suggestion's replies, which can be up to an hour later.
        suggestions = suggestions.unionByName(
            read_history(SEEN_SUGGESTIONS, lit(max_hour))
        ).distinct()
        replies = replies.unionByName(read_history(SEEN_REPLIES, lit(max_hour) + 1))
    transaction.upsert(
        REPLY_OUTCOMES, reply_outcomes(suggestions, replies), ["suggestion_id"]
    )


def _with_hour(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add an epoch ``hour`` column, since Spark writes timestamps without the statistics needed for file skipping."""
    return df.withColumn("hour", floor(unix_seconds(timestamp_col) / 3600))

"""Upsert the suggestions accepted by the decision service as active matches."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pairsync.ingestion.acceptance import apply_upsert, build_new_matches, plan_upsert
from pairsync.jobs.run import JobRun
from pairsync.match_tables import MatchTable
from pairsync.operators.ordered import row_numbers
from pairsync.operators.shuffles import shuffles_sized_for
from pairsync.sources.scratch import materialize
from pairsync.sources.warehouse import Transaction

# The upsert action taken for each pair in the latest run.
ACTIONS_TABLE = "suggestion_actions"
# Lineage of every inserted match: its source suggestion and insertion time.
ORIGINS_TABLE = "match_origins"


def run(
    job: JobRun, since: date | str | None = None, before: date | str | None = None
) -> None:
    """Insert new pairs and reactivate inactive ones, optionally filtering suggestions to a load date range."""
    MatchTable(job.warehouse).take_in_arrivals()
    suggestions, matches = map(
        job.warehouse.read, ("match_suggestions", "product_matches")
    )
    if since:
        suggestions = suggestions.filter(
            col("load_date") >= date.fromisoformat(str(since))
        )
    if before:
        suggestions = suggestions.filter(
            col("load_date") < date.fromisoformat(str(before))
        )
    with shuffles_sized_for(
        suggestions, matches
    ), job.warehouse.transaction() as transaction:
        upsert_accepted_suggestions(job, transaction, suggestions)


def upsert_accepted_suggestions(
    job: JobRun,
    transaction: Transaction,
    suggestions: DataFrame,
    enrich_matches: Callable[[DataFrame], DataFrame] = lambda matches: matches,
) -> None:
    """Upsert accepted ``suggestions`` into the match table, applying ``enrich_matches`` to new rows before insertion."""
    table = MatchTable(job.warehouse)
    replies, matches = map(job.warehouse.read, ("ingest_replies", "product_matches"))
    actions = transaction.replace(
        ACTIONS_TABLE, plan_upsert(suggestions, replies, matches)
    )
    to_insert = actions.filter("action = 'insert'").select(
        "suggestion_id", "company_code"
    )
    with_match_ids = row_numbers(to_insert, [], ["suggestion_id"]).withColumn(
        "match_id", col("row_number") + table.last_id()
    )
    origins = with_match_ids.select(
        "match_id", *to_insert.columns, lit(job.run_at).alias("inserted_at")
    )
    origins = transaction.append(ORIGINS_TABLE, origins)
    new_matches = enrich_matches(
        materialize(build_new_matches(matches, suggestions, origins))
    )
    to_reactivate = actions.filter("action = 'reactivate'").select(
        "company_code", "existing_match_id"
    )
    affected_keys = origins.select("company_code", "match_id").union(to_reactivate)
    apply_upsert(transaction, affected_keys, actions, new_matches)

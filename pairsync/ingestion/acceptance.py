"""Upsert accepted suggestions into the matches table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, isnull, lit, unix_seconds

from pairsync.functions.matches import PRODUCT_FOUND
from pairsync.functions.text import all_non_empty
from pairsync.match_tables import SHARD_COLUMN, MatchTable
from pairsync.operators.merge import update_rows
from pairsync.operators.newest import first_per_key, last_per_key
from pairsync.sources.warehouse import Transaction

_STORE_KEYS = ["company_code", "base_source_store", "comp_source_store"]
_PAIR_KEYS = [*_STORE_KEYS, "product", "listing"]


def _select_join_keys(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(
        *_STORE_KEYS,
        "lower(base_sku) AS product",
        "lower(comp_sku) AS listing",
        *columns,
    )


def plan_upsert(
    suggestions: DataFrame, responses: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the upsert ``action`` for each accepted pair, using its latest suggestion with ties broken by highest score.

    Pairs with no non-deleted match are inserted. If all of a pair's matches are inactive, the one with the lowest
    ``match_id`` is reactivated. Pairs that already have an active match are unchanged.
    """
    accepted_ids = responses.filter("success").select("suggestion_id").distinct()
    accepted = suggestions.filter(
        all_non_empty(*_STORE_KEYS[1:], "base_sku", "comp_sku")
    ).join(accepted_ids, "suggestion_id")
    latest_suggestions = last_per_key(
        _select_join_keys(
            accepted, "suggestion_id", "load_date", "score", "match_type"
        ),
        _PAIR_KEYS,
        ["load_date", "score", bitwise_not("suggestion_id")],
    )
    non_deleted_matches = matches.filter(isnull("deleted_date"))
    existing_matches = first_per_key(
        _select_join_keys(
            non_deleted_matches,
            "active IS NOT TRUE AS dormant",
            "match_id",
            "match_type AS type",
        ),
        _PAIR_KEYS,
        ["dormant", "match_id"],
    )
    return latest_suggestions.join(existing_matches, _PAIR_KEYS, "left").selectExpr(
        "suggestion_id",
        "company_code",
        "CASE WHEN match_id IS NULL THEN 'insert' WHEN dormant THEN 'reactivate' ELSE 'unchanged' END AS action",
        "match_id AS existing_match_id",
        "IF(match_id IS NULL, match_type, type) AS match_type",
    )


def build_new_matches(
    matches: DataFrame, suggestions: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Build a row with the ``matches`` schema for each (``match_id``, ``suggestion_id``, ``inserted_at``) in ``lineage``."""
    new_matches = suggestions.join(
        lineage.select("match_id", "suggestion_id", "inserted_at"), "suggestion_id"
    ).select(
        "match_id",
        *(name for name in suggestions.columns if name in matches.columns),
        lit(PRODUCT_FOUND).alias("match_status"),
        lit(True).alias("active"),
        unix_seconds("inserted_at").alias("match_date"),
        lit("unverified").alias("customer_review_state"),
    )
    return (
        matches.limit(0)
        .unionByName(new_matches, allowMissingColumns=True)
        .select(matches.columns)
    )


def apply_upsert(
    transaction: Transaction,
    affected_matches: DataFrame,
    actions: DataFrame,
    new_matches: DataFrame,
) -> None:
    """Insert ``new_matches`` and apply the reactivations in ``actions``. ``affected_matches`` must cover both sets."""
    reactivations = actions.filter("action = 'reactivate'").selectExpr(
        "existing_match_id AS match_id", "true AS active"
    )
    MatchTable(transaction.warehouse).update(
        transaction,
        affected_matches,
        lambda df: df.unionByName(new_matches, allowMissingColumns=True),
        then=lambda df: update_rows(df, reactivations, "match_id", place=SHARD_COLUMN),
    )

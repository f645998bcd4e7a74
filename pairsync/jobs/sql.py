"""DuckDB reference SQL for the job queries."""

from pairsync.catalog.sql import SYNC_CHANGES
from pairsync.export.sql import EXPORTED
from pairsync.functions.sql import VERIFIED, utc
from pairsync.ingestion.sql import SUGGESTION_GROUPS
from pairsync.refresh.sql import (
    COMP_BRAND_TYPES,
    GPC_ATTRIBUTE_CHANGES,
    MATCHES_REFRESHED_FROM_FEED,
    UPDATE_MERGED_MATCHES,
    listing_outcome_ctes,
)
from pairsync.sources.schemas import PRODUCT_MATCHES

MATCH_EXPORT_JOB = f"""WITH {EXPORTED}
SELECT company_code, base_source_store, comp_source_store, scanned_rows, internal_rows, internal_rows AS external_rows
FROM (SELECT company_code, base_source_store, comp_source_store, count(*) AS scanned_rows FROM scanned GROUP BY ALL)
NATURAL JOIN (
    SELECT company_code, base_source_store, comp_source_store, count(*) AS internal_rows FROM exported GROUP BY ALL)"""

EXPORT_SEGMENT_FILES = f"""WITH {EXPORTED}
SELECT company_code, name AS segment, if(grouping(base_source_store) = 1, 'all', 'competitor') AS scope,
       base_source_store, comp_source_store, count(*) AS row_count
FROM (SELECT company_code, base_source_store, comp_source_store, segment AS own_segment,
             unnest(list_distinct(list_filter(base_segments, lambda e: e.banner = base_source_store)[1].segments))
                 AS name
      FROM exported JOIN exporters USING (company_code) WHERE segment_view)
WHERE lower(name) = lower(own_segment)
GROUP BY GROUPING SETS ((company_code, name), (company_code, name, base_source_store, comp_source_store))"""

CATALOG_SYNC_JOB = f"""WITH {SYNC_CHANGES}
SELECT target_table, match_id, column_name, company_code, base_sku, comp_source_store, old_value, new_value
FROM changes"""

CATALOG_SYNC_RESTART = f"""WITH {SYNC_CHANGES}
SELECT company_code, coalesce(latest_capture_date, s.synced_capture_date) AS synced_capture_date,
       (SELECT count(*) FROM product_matches m WHERE m.company_code = s.company_code) AS match_rows,
       (SELECT count(*) FROM review_matches m WHERE m.company_code = s.company_code) AS review_rows,
       coalesce(matches, 0) AS changed_matches, coalesce(reviews, 0) AS changed_reviews,
       coalesce(reported, 0) AS reported_changes
FROM status s LEFT JOIN (
    SELECT company_code, count(DISTINCT match_id) FILTER (target_table = 'matches') AS matches,
           count(DISTINCT match_id) FILTER (target_table = 'tpvr') AS reviews, count(*) AS reported
    FROM changes GROUP BY company_code) USING (company_code)
WHERE status <> 'disabled'"""

_EXPORTED_COLUMNS = [
    "base_upc",
    "base_title",
    "base_url",
    "base_size",
    "base_uom",
    "base_pack_size",
]
_SYNCED_COLUMNS_SQL = ", ".join(
    f"nullif(if(map_contains(new, '{name}'), new['{name}'], {name}), '') AS {name}"
    for name in _EXPORTED_COLUMNS
)

SYNC_THEN_EXPORT = f"""WITH {SYNC_CHANGES}, {EXPORTED}
SELECT match_id, company_code, {_SYNCED_COLUMNS_SQL}, new IS NOT NULL AS refreshed
FROM exported LEFT JOIN (
    SELECT match_id, map_from_entries(list((column_name, new_value))) AS new FROM changes
    WHERE target_table = 'matches' AND list_contains({_EXPORTED_COLUMNS}, column_name) GROUP BY match_id) USING (match_id)"""

MATCH_UPDATE_JOB = f"""WITH {listing_outcome_ctes()}
SELECT request_id, process_id, ending[1] AS ingestion_status, ending[2] AS status_comments FROM endings"""

_OUTCOMES = f"WITH {listing_outcome_ctes()} SELECT process_id, match_id, status, modified FROM outcomes"
GPC_UPDATE_JOB = f"{_OUTCOMES} WHERE process_type = 'gpc'"
PRICING_UPDATE_JOB = f"{_OUTCOMES} WHERE process_type = 'pricing_parquet'"

AUTO_INGESTION_JOB = f"""
WITH counted AS (
    SELECT request_id, r.company_code, t.company_code IS NOT NULL AS known, ml_driven_upc_approval AS enabled,
           count(suggestion_id) AS found,
           count(*) FILTER (typed AND NOT fastlane AND accepted) AS success_count,
           count(*) FILTER (typed AND NOT fastlane AND NOT accepted) AS failed_count,
           count(*) FILTER (typed AND fastlane) AS skipped_count
    FROM ingestion_requests r LEFT JOIN tenants t ON t.company_code = r.company_code
    LEFT JOIN (
        SELECT *, match_type IN ('exact', 'equivalent', 'undetermined', 'similar') AS typed,
               model_used = 'Customer Fastlane' AS fastlane,
               suggestion_id IN (SELECT suggestion_id FROM ingest_replies WHERE success) AS accepted
        FROM match_suggestions WHERE model_used <> 'automation-reactivated-matches') s
        ON s.company_code = if(ml_driven_upc_approval, r.company_code, NULL)
       AND s.load_date = {utc("created_timestamp")}::DATE
    WHERE ingestion_status = 'pending' GROUP BY ALL)
SELECT request_id, company_code,
       CASE WHEN NOT known THEN 'failed' WHEN enabled THEN 'completed' ELSE 'skipped' END AS ingestion_status,
       CASE WHEN NOT known THEN 'Unknown company_code ' || company_code
            WHEN enabled IS NOT TRUE THEN 'mlDrivenUpcApproval not enabled'
            WHEN found = 0 THEN 'No Athena suggestions found'
            ELSE 'success=' || success_count || ' failed=' || failed_count END AS status_comments,
       success_count, failed_count, skipped_count
FROM counted"""

ACCEPTED_SUGGESTIONS_UPSERT = """
WITH winners AS (
    SELECT * FROM match_suggestions
    WHERE suggestion_id IN (SELECT suggestion_id FROM ingest_replies WHERE success)
      AND base_source_store <> '' AND comp_source_store <> '' AND base_sku <> '' AND comp_sku <> ''
    QUALIFY row_number() OVER (
        PARTITION BY company_code, base_source_store, comp_source_store, lower(base_sku), lower(comp_sku)
        ORDER BY load_date DESC, score DESC NULLS LAST, suggestion_id) = 1)
SELECT w.suggestion_id, w.company_code,
       CASE WHEN match_id IS NULL THEN 'insert' WHEN active THEN 'unchanged' ELSE 'reactivate' END AS action,
       match_id AS existing_match_id, if(match_id IS NULL, w.match_type, m.match_type) AS match_type
FROM winners w LEFT JOIN product_matches m ON m.company_code = w.company_code AND m.deleted_date IS NULL
    AND m.base_source_store = w.base_source_store AND m.comp_source_store = w.comp_source_store
    AND lower(m.base_sku) = lower(w.base_sku) AND lower(m.comp_sku) = lower(w.comp_sku)
QUALIFY row_number() OVER (PARTITION BY w.suggestion_id ORDER BY active IS TRUE DESC, match_id) = 1"""

PRICING_FEED_LOAD = """
WITH distinct_rows AS (
    SELECT *, count(*) AS copies, coalesce(base_sku <> '' AND source_store <> '' AND sku <> '', false) AS has_key,
           CASE WHEN regexp_full_match(feed_year, '[0-9]{4}') AND feed_year <> '0000'
                 AND regexp_full_match(feed_month, '[0-9]{1,2}') AND regexp_full_match(feed_day, '[0-9]{1,2}')
                THEN TRY_CAST(feed_year || '-' || feed_month || '-' || feed_day AS DATE) END AS delivery_date
    FROM pricing_feed GROUP BY ALL)
SELECT client, feed_year, feed_month, feed_day, delivery_date, sum(copies)::BIGINT AS input_rows,
       sum(if(delivery_date IS NULL, copies, 0))::BIGINT AS bad_date,
       sum(if(delivery_date IS NOT NULL AND NOT has_key, copies, 0))::BIGINT AS bad_key,
       sum(if(delivery_date IS NOT NULL AND has_key, copies - 1, 0))::BIGINT AS repeated,
       count(*) FILTER (delivery_date IS NOT NULL AND has_key) AS loaded
FROM distinct_rows GROUP BY ALL"""

REVIEW_METRICS_JOB = f"""
SELECT match_id, company_code || '-' || if(kind = 'tpvr', 'external', kind[6:]) AS report_name,
       {utc("coalesce(manager_verified_date, customer_verified_date)")}::DATE AS metric_date, company_code, base_sku,
       comp_source_store, match_type
FROM product_matches
JOIN (SELECT company_code, unnest(list_distinct(reports_available)) AS kind FROM tenants WHERE tpvr_level >= 1)
    USING (company_code)
WHERE {VERIFIED} AND coalesce(tpvr_worker, '') = '' AND coalesce(tpvr_manager, '') = '' AND metric_date IS NOT NULL
  AND kind IN ('tpvr', 'tpvr_manager', 'tpvr_upc', 'tpvr_equivalent')"""

QUEUE_RECOVERY = """
SELECT queue_name, request_id, process_id, company_code,
       floor((epoch_us(TIMESTAMP '2025-01-06 22:00:00') - epoch_us(last_seen)) / 1000000)::BIGINT AS idle_seconds,
       if(idle_seconds > allowed, 'pending', 'processing') AS new_status
FROM (SELECT 'update' AS queue_name, request_id, process_id, company_code, 1800 AS allowed,
             max(coalesce(updated_timestamp, ingested_timestamp)) OVER (PARTITION BY process_id) AS last_seen
      FROM update_requests WHERE ingestion_status = 'processing'
      UNION ALL
      SELECT 'ingestion', request_id, process_id, company_code, 3600, coalesce(updated_timestamp, created_timestamp)
      FROM ingestion_requests WHERE ingestion_status = 'processing')"""

LANDED_FEED_REFRESH = MATCHES_REFRESHED_FROM_FEED


def _subquery_with_tables(statement: str, **tables: str) -> str:
    """Wrap ``statement`` in a subquery whose CTEs shadow its input tables with the given replacements."""
    ctes = ", ".join(
        f"{name} AS (FROM {replacement})" for name, replacement in tables.items()
    )
    return f"(WITH {ctes} FROM ({statement}))"


def _apply_cell_updates(matches: str, updates: str, columns: list[str]) -> str:
    """Build a query that applies ``updates`` (match_id, column_name, new_value) to ``columns`` of ``matches``."""
    replacements = ", ".join(
        f"if(map_contains(new, '{name}'), new['{name}'], {name}) AS {name}"
        for name in columns
    )
    return f"""SELECT m.* REPLACE ({replacements}) FROM {matches} m LEFT JOIN (
        SELECT match_id, map_from_entries(list((column_name, new_value))) AS new FROM {updates} GROUP BY match_id)
        USING (match_id)"""


def _post_intake_value_sql(column: str, stored_value: str) -> str:
    """Build a three-way merge expression: ``stored_value`` if both deliveries agree, else the ``later`` value."""
    is_unchanged = f"earlier.match_id = later.match_id AND earlier.{column} IS NOT DISTINCT FROM later.{column}"
    return f"if({is_unchanged}, {stored_value}, later.{column})"


_EXPORTED_IDS = f"WITH {EXPORTED} SELECT match_id FROM exported"
_COLUMN_CHANGED_PREDICATES = {
    name: f"earlier.{name} IS DISTINCT FROM later.{name}"
    for name in PRODUCT_MATCHES.names
}
_CHANGED_COLUMNS_SQL = (
    "list_distinct(["
    + ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in _COLUMN_CHANGED_PREDICATES.items()
    )
    + "])"
)
_MATCH_CHANGES = f"(FROM ({CATALOG_SYNC_JOB}) WHERE target_table = 'matches')"

MATCH_INTAKE_CHANGES = f"""WITH {SYNC_CHANGES},
rewritten AS (SELECT company_code FROM status SEMI JOIN product_matches USING (company_code) WHERE status = 'eligible'),
paired AS (
    SELECT match_id, coalesce(later.company_code, earlier.company_code) AS company_code,
           CASE WHEN earlier.match_id IS NULL THEN 'added' WHEN later.match_id IS NULL THEN 'removed' ELSE 'edited' END
               AS change_kind,
           if(change_kind = 'edited', {_CHANGED_COLUMNS_SQL}, []) AS names
    FROM (FROM product_matches WHERE company_code IN (FROM rewritten)) earlier
    FULL JOIN later_matches later USING (match_id)
    WHERE earlier.match_id IS NOT NULL OR later.company_code IN (FROM rewritten))
SELECT match_id, company_code, change_kind, coalesce(array_to_string(list_sort(names), ','), '') AS edited,
       coalesce(array_to_string(list_sort(list_intersect(names, written)), ','), '') AS overruled
FROM paired LEFT JOIN (SELECT match_id, list_append(list(column_name), 'internal_notes') AS written FROM changes
                       WHERE target_table = 'matches' GROUP BY match_id) USING (match_id)
WHERE change_kind <> 'edited' OR len(names) > 0"""

MATCH_EDITS_TO_EXPORT = f"""
SELECT id AS match_id,
       CASE WHEN earlier.match_id IS NULL THEN 'added' WHEN later.match_id IS NULL THEN 'removed'
            WHEN len({_CHANGED_COLUMNS_SQL}) > 0 THEN 'edited' ELSE 'unchanged' END AS change_kind,
       if(change_kind = 'edited', len({_CHANGED_COLUMNS_SQL}), 0) AS edited_columns,
       later.company_code, later.active, later.base_sku, later.comp_sku, later.match_type,
       {_post_intake_value_sql("base_title", "synced.base_title")} AS base_title,
       {_post_intake_value_sql("base_size", "synced.base_size")} AS base_size,
       {_post_intake_value_sql("comp_title", "updated.comp_title")} AS comp_title,
       {_post_intake_value_sql("comp_price", "updated.comp_price")} AS comp_price,
       id IN {_subquery_with_tables(_EXPORTED_IDS, product_matches="later_matches")} AS exported
FROM (SELECT match_id AS id FROM product_matches UNION SELECT match_id FROM later_matches)
LEFT JOIN product_matches earlier ON earlier.match_id = id LEFT JOIN later_matches later ON later.match_id = id
LEFT JOIN ({_apply_cell_updates("product_matches", _MATCH_CHANGES, ["base_title", "base_size"])}) synced ON synced.match_id = id
LEFT JOIN ({UPDATE_MERGED_MATCHES}) updated ON updated.match_id = id"""


def _inserted_matches_sql(actions: str, id_offset: str = "0") -> str:
    return f"""
    SELECT 4611686018427387904 + {id_offset} + row_number() OVER (ORDER BY suggestion_id) AS match_id,
           * EXCLUDE (load_date, suggested_at), 'product_found' AS match_status, true AS active
    FROM match_suggestions WHERE suggestion_id IN (SELECT suggestion_id FROM {actions} WHERE action = 'insert')"""


def _reactivated_flag_sql(table_alias: str, actions: str) -> str:
    reactivated_ids = (
        f"SELECT existing_match_id FROM {actions} WHERE action = 'reactivate'"
    )
    return (
        f"if({table_alias}.match_id IN ({reactivated_ids}), true, {table_alias}.active)"
    )


MATCH_ID_HANDOVER = f"""
WITH older AS (FROM match_suggestions WHERE load_date < '2025-01-06'),
newer AS (FROM match_suggestions WHERE load_date >= '2025-01-06'),
first_actions AS {_subquery_with_tables(ACCEPTED_SUGGESTIONS_UPSERT, match_suggestions="older")},
taken_in AS (
    SELECT later.* REPLACE ({_post_intake_value_sql("active", _reactivated_flag_sql("earlier", "first_actions"))} AS active)
    FROM later_matches later LEFT JOIN product_matches earlier ON earlier.match_id = later.match_id
    UNION ALL BY NAME SELECT *, 1 AS run_no FROM ({_inserted_matches_sql("first_actions")})),
second_actions AS {_subquery_with_tables(ACCEPTED_SUGGESTIONS_UPSERT, match_suggestions="newer", product_matches="taken_in")}
SELECT if(run_no IS NULL, 'source', 'suggestion') AS origin, coalesce(suggestion_id, match_id) AS origin_id, match_id,
       run_no, company_code, base_source_store, base_sku, comp_source_store, comp_sku, match_type, active
FROM (SELECT * REPLACE ({_reactivated_flag_sql("taken_in", "second_actions")} AS active) FROM taken_in
      UNION ALL BY NAME
      SELECT *, 2 AS run_no FROM ({_inserted_matches_sql("second_actions", "(SELECT count(run_no) FROM taken_in)")}))"""

_FORCED_CHANGES = (
    f"WITH {SYNC_CHANGES} FROM forced_changes WHERE target_table = 'matches'"
)
_TENANT_CATALOG_CHANGES = _subquery_with_tables(
    _FORCED_CHANGES, product_matches="inserted"
)
_GLOBAL_CATALOG_CHANGES = _subquery_with_tables(
    GPC_ATTRIBUTE_CHANGES, product_matches="inserted"
)

NEW_MATCH_ONBOARDING = f"""
WITH sent AS (
    FROM match_suggestions s WHERE suggestion_id IN (SELECT suggestion_id FROM ({SUGGESTION_GROUPS})) AND EXISTS (
        SELECT 1 FROM ingestion_requests r JOIN tenants USING (company_code)
        WHERE ingestion_status = 'pending' AND ml_driven_upc_approval AND r.company_code = s.company_code
          AND {utc("created_timestamp")}::DATE = s.load_date)),
actions AS {_subquery_with_tables(ACCEPTED_SUGGESTIONS_UPSERT, match_suggestions="sent")},
old_and_new AS MATERIALIZED (FROM product_matches UNION ALL BY NAME {_inserted_matches_sql("actions")}),
inserted AS (FROM old_and_new WHERE suggestion_id IS NOT NULL),
based AS ({_apply_cell_updates("inserted", _TENANT_CATALOG_CHANGES, ["base_title", "base_upc", "base_size", "base_brandtype"])})
SELECT suggestion_id, company_code, base_sku, comp_source_store, comp_sku, match_type, base_title, base_upc, base_size,
       comp_title, typed.comp_brand, typed.comp_brandtype, comp_price,
       match_id IN {_subquery_with_tables(_EXPORTED_IDS, product_matches="old_and_new")} AS exported
FROM ({_apply_cell_updates("based", _GLOBAL_CATALOG_CHANGES, ["comp_title", "comp_price"])})
JOIN {_subquery_with_tables(COMP_BRAND_TYPES, product_matches="based")} typed USING (match_id)"""

"""DuckDB SQL equivalents of the suggestion queries."""

_SUBMITTED_CTE = """
submitted AS (
    SELECT *, list_position(['exact', 'equivalent', 'undetermined', 'similar'], match_type) AS type_rank
    FROM match_suggestions
    WHERE type_rank > 0 AND model_used NOT IN ('automation-reactivated-matches', 'Customer Fastlane'))"""

SUGGESTION_GROUPS = f"""WITH {_SUBMITTED_CTE}
SELECT suggestion_id, company_code, load_date, group_name,
       (row_number() OVER (PARTITION BY company_code, load_date, group_name ORDER BY type_rank, suggestion_id) - 1)
           // if(group_name = 'duplicate', 1, 50) + 1 AS chunk_no
FROM (SELECT *, if(suggestion_id = min(suggestion_id) OVER same_key, match_type, 'duplicate') AS group_name
      FROM submitted
      WINDOW same_key AS (PARTITION BY company_code, load_date, lower(base_sku), comp_source_store, match_type))"""

SUGGESTION_GROUP_SIZES = f"""
SELECT company_code, load_date, group_name, count(*) AS suggestions, max(chunk_no) AS chunks
FROM ({SUGGESTION_GROUPS}) GROUP BY ALL"""

INGESTION_RESULT_REPORT = f"""WITH {_SUBMITTED_CTE}
SELECT s.suggestion_id, company_code, load_date, base_sku, comp_sku, comp_source_store, r.success IS TRUE AS success,
       if(r.suggestion_id IS NULL, 'request_failed', r.reason) AS reason,
       count(r.suggestion_id) OVER (PARTITION BY s.suggestion_id) AS replies
FROM submitted s LEFT JOIN (SELECT DISTINCT * FROM ingest_replies) r ON r.suggestion_id = s.suggestion_id
QUALIFY row_number() OVER (PARTITION BY s.suggestion_id
                           ORDER BY r.success IS TRUE DESC, replied_at DESC NULLS LAST, r.reason NULLS LAST) = 1"""

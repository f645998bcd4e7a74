"""DuckDB reference queries for the streaming output tables after all input has been processed."""

from pairsync.functions.sql import LIVE, is_placeholder, number, utc
from pairsync.jobs.sql import AUTO_INGESTION_JOB
from pairsync.refresh.sql import listing_outcome_ctes

STREAM_UPDATE_REQUESTS = f"""WITH {listing_outcome_ctes("request_id")}
SELECT request_id, process_id, ending[1] AS ingestion_status, ending[2] AS status_comments, modified_matches
FROM endings"""

STREAM_INGESTION_REQUESTS = f"""
SELECT o.company_code, count(*) FILTER (o.ingestion_status = 'completed') AS completed_requests,
       count(*) FILTER (o.ingestion_status = 'skipped') AS skipped_requests,
       count(*) FILTER (o.ingestion_status = 'failed') AS failed_requests,
       sum(success_count)::BIGINT AS success_count, sum(failed_count)::BIGINT AS failed_count,
       max({utc("created_timestamp")}) AS last_request
FROM ({AUTO_INGESTION_JOB}) o JOIN ingestion_requests USING (request_id) GROUP BY o.company_code"""

STREAM_GPC_PRICE_REFRESH = f"""
SELECT match_id, gpc_id, capture_date, list_price AS comp_price
FROM product_matches JOIN gpc_snapshots ON sku = lower(comp_sku) AND source_store = comp_source_store
WHERE {LIVE} AND NOT {is_placeholder("list_price")}
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY capture_date DESC NULLS LAST, gpc_id DESC) = 1"""

STREAM_CATALOG_ACTIVE_FLAGS = """
WITH home AS (SELECT * FROM catalog_snapshots WHERE source_store = company_code || '_' || company_code)
SELECT match_id, company_code, last_active_date, coalesce(last_active_date = latest, false) AS is_catalog_active
FROM (SELECT *, (SELECT max(capture_date) FROM home
                 WHERE home.company_code = r.company_code AND lower(sku) = lower(base_sku) AND is_active)
                AS last_active_date
      FROM review_matches r WHERE deleted_date IS NULL)
JOIN (SELECT company_code, max(capture_date) AS latest FROM home GROUP BY ALL) USING (company_code)"""

STREAM_SUGGESTION_REPLIES = f"""
SELECT s.suggestion_id, company_code,
       CASE WHEN bool_or(success) THEN 'accepted' WHEN count(replied_at) > 0 THEN 'rejected' ELSE 'timed_out' END
           AS outcome,
       min({utc("replied_at")}) AS first_reply_at
FROM match_suggestions s LEFT JOIN ingest_replies r ON r.suggestion_id = s.suggestion_id
    AND epoch_us(replied_at) - epoch_us(suggested_at) BETWEEN 0 AND 3600000000
WHERE suggested_at IS NOT NULL GROUP BY ALL"""

STREAM_PRICE_ALERTS = f"""
WITH observations AS (
    SELECT client, source_store, sku, {utc("crawled_at")} AS crawled_at, min(price) AS lowest
    FROM (SELECT *, {number("effective_price", "DECIMAL(30,10)")} AS price FROM pricing_feed)
    WHERE crawled_at IS NOT NULL AND source_store <> '' AND sku <> '' AND price > 0 GROUP BY ALL)
SELECT client, source_store, sku, crawled_at, previous_at, earlier::DOUBLE AS old_price, lowest::DOUBLE AS new_price
FROM (SELECT *, lag(crawled_at) OVER in_time AS previous_at, lag(lowest) OVER in_time AS earlier FROM observations
      WINDOW in_time AS (PARTITION BY client, source_store, sku ORDER BY crawled_at))
WHERE 10 * abs(lowest - earlier) >= earlier"""

STREAM_AUDIT_ACTIVITY = f"""
SELECT time_bucket(INTERVAL 6 HOUR, {utc("updated_timestamp")}) - to_hours(earlier_by) AS window_start, company_code,
       updated_reason, count(*) AS change_count,
       count(*) FILTER (old_value IS NOT DISTINCT FROM new_value) AS idle_changes
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier_by FROM (SELECT DISTINCT * EXCLUDE (audit_id) FROM match_audit))
GROUP BY ALL"""

STREAM_REVIEWER_SESSIONS = f"""
WITH verdicts AS (
    SELECT company_code, tpvr_worker, tpvr_worker_choice, {utc("customer_verified_date")} AS given,
           epoch(given - lag(given) OVER (PARTITION BY company_code, tpvr_worker ORDER BY given)) AS pause
    FROM review_matches WHERE customer_verified_date IS NOT NULL AND tpvr_worker <> '')
SELECT company_code, tpvr_worker, min(given) AS first_review, max(given) AS last_review, count(*) AS reviews,
       count(*) FILTER (tpvr_worker_choice = 'verify_match') AS confirmed
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY company_code, tpvr_worker ORDER BY given) AS session
      FROM verdicts)
GROUP BY company_code, tpvr_worker, session"""

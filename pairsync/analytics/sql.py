"""DuckDB SQL reference implementations of the analytical queries."""

from pairsync.functions.sql import (
    CURRENT_CATALOG,
    PRICING_ROW_JOIN,
    LIVE,
    OPEN_BANNERS,
    PRICING_ROWS,
    VERIFIED,
    digits,
    digits_agree,
    normalize_text,
    from_epoch,
    is_placeholder,
    json_object,
    member,
    number,
    text_differs,
    utc,
)

MATCH_COVERAGE = f"""WITH {CURRENT_CATALOG}, {OPEN_BANNERS}
SELECT company_code, comp_source_store, category, count(DISTINCT base_sku) AS products,
       count(DISTINCT base_sku) FILTER (match_id IS NOT NULL) AS matched_products,
       count(DISTINCT base_sku) FILTER (match_type = 'exact') AS exact_products,
       matched_products / products AS coverage
FROM (SELECT company_code, sku AS base_sku, min(category) AS category FROM current_catalog
      WHERE is_active AND sku IS NOT NULL GROUP BY company_code, sku)
JOIN (SELECT company_code, store_key AS comp_source_store FROM open_banners WHERE store_key IS NOT NULL)
    USING (company_code)
LEFT JOIN (SELECT * FROM product_matches WHERE {LIVE} AND active) USING (company_code, base_sku, comp_source_store)
GROUP BY company_code, comp_source_store, category"""


def _conflict_query(
    issue: str, condition: str, partition_by: str, distinct_expr: str
) -> str:
    return f"""
    SELECT match_id, '{issue}' AS issue, company_code, count(DISTINCT {distinct_expr}) OVER alike AS alternatives,
           min(match_id) OVER alike AS first_match_id
    FROM product_matches WHERE {LIVE} AND base_sku <> '' AND comp_source_store <> '' AND comp_sku <> '' AND {condition}
    WINDOW alike AS (PARTITION BY company_code, base_source_store, lower(comp_source_store), {partition_by})
    QUALIFY alternatives > 1"""


CONFLICTING_MATCHES = " UNION ALL ".join(
    [
        _conflict_query(
            "type_conflict", "true", "lower(base_sku), lower(comp_sku)", "match_type"
        ),
        _conflict_query(
            "shared_listing",
            "match_type = 'exact'",
            "lower(comp_sku)",
            "lower(base_sku)",
        ),
        _conflict_query(
            "several_listings",
            "match_type = 'exact'",
            "lower(base_sku)",
            "lower(comp_sku)",
        ),
    ]
)


def _any_differs(column_names: str) -> str:
    return " OR ".join(
        text_differs(f"m.{name}", f"r.{name}") for name in column_names.split()
    )


REVIEW_MATCH_RECONCILE = f"""
SELECT company_code,
       CASE WHEN r.match_id IS NULL THEN 'matches_only' WHEN m.match_id IS NULL THEN 'review_only'
            WHEN {_any_differs("base_sku comp_source_store comp_sku")} THEN 'pair_differs'
            WHEN {_any_differs("match_type")} THEN 'type_differs'
            WHEN {_any_differs("base_title base_size comp_title comp_size")} THEN 'attributes_differ'
            ELSE 'agrees' END AS outcome,
       count(*) AS match_count, min(match_id) AS first_match_id
FROM (SELECT * FROM product_matches WHERE deleted_date IS NULL) m
FULL JOIN (SELECT * FROM review_matches WHERE deleted_date IS NULL) r USING (company_code, match_id)
GROUP BY ALL"""

UPC_AGREEMENT = f"""
SELECT company_code, model_used, count(*) AS match_count, count(*) FILTER (NOT comparable) AS not_comparable,
       count(*) FILTER (comparable AND short) AS too_short,
       count(*) FILTER (comparable AND NOT short AND agree) AS agreeing,
       count(*) FILTER (comparable AND NOT short AND NOT agree) AS disagreeing
FROM (SELECT company_code, model_used, {digits("base_upc")} AS ours, {digits("comp_upc")} AS theirs,
             ours IS NOT NULL AND theirs IS NOT NULL AS comparable, length(ours) < 3 OR length(theirs) < 3 AS short,
             {digits_agree("ours", "theirs")} AS agree
      FROM product_matches WHERE {LIVE} AND match_type = 'exact')
GROUP BY ALL"""

ATTRIBUTE_COMPLETENESS = f"""
SELECT company_code, comp_source_store, column_name, count(*) - count(value) AS null_count,
       count(value) FILTER ({is_placeholder("value")}) AS marker_count,
       count(*) FILTER (NOT {is_placeholder("value")}) AS filled_count,
       count(DISTINCT {normalize_text("value")}) FILTER (NOT {is_placeholder("value")}) AS distinct_values,
       filled_count / count(*) AS filled_share
FROM (SELECT * FROM product_matches WHERE {LIVE})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    comp_upc, comp_title, comp_url, comp_brand, comp_category, comp_size, comp_uom, comp_pack_size, comp_price))
GROUP BY company_code, comp_source_store, column_name"""

REVIEW_PROGRESS_ROLLUP = f"""
SELECT (3 - bit_count(grouping(company_code, comp_source_store, match_type)))::INTEGER AS depth, company_code,
       comp_source_store, match_type, count(*) AS match_count, count(*) FILTER ({VERIFIED}) AS verified,
       count(*) FILTER ({VERIFIED} AND coalesce(tpvr_worker, '') = '' AND coalesce(tpvr_manager, '') = '')
           AS auto_verified,
       median((epoch_us(customer_verified_date) - match_date * 1000000) / 3600000000) FILTER ({VERIFIED})
           AS median_wait_hours
FROM review_matches WHERE deleted_date IS NULL GROUP BY ROLLUP (company_code, comp_source_store, match_type)"""

COMPETITOR_PRICE_INDEX = f"""WITH {CURRENT_CATALOG}, {PRICING_ROWS}
SELECT company_code, comp_source_store, base_category, count(*) AS pairs,
       count(*) FILTER (theirs < ours) AS cheaper_pairs, 100 * geomean(theirs / ours) AS price_index
FROM (SELECT m.*, {number("p.effective_price", "DECIMAL(30,10)")} AS theirs,
             (SELECT min(c.effective_price) FROM current_catalog c
              WHERE c.company_code = m.company_code AND c.sku = m.base_sku AND c.effective_price > 0) AS ours
      FROM (SELECT DISTINCT company_code, base_sku, comp_source_store, comp_sku, base_category FROM product_matches
            WHERE {LIVE} AND active AND match_type = 'exact') m
      JOIN {PRICING_ROW_JOIN})
WHERE theirs > 0 AND ours > 0 GROUP BY ALL"""

_PRICE, _SIZE = (
    f"({number(name, 'DECIMAL(26,10)')} * 10000000000)::HUGEINT"
    for name in ("comp_price", "normalized_comp_total_size")
)

CHEAPEST_UNIT_OFFERS = f"""
WITH offers AS (
    SELECT *, {_PRICE} AS price, {_SIZE} AS size FROM product_matches
    WHERE {LIVE} AND active AND match_type IN ('exact', 'equivalent') AND base_sku <> '' AND comp_source_store <> ''
      AND comp_sku <> '' AND normalized_comp_uom <> ''),
per_listing AS (
    SELECT *, (2000000 * price + size) // (2 * size) AS millionths FROM offers WHERE price > 0 AND size > 0
    QUALIFY row_number() OVER (PARTITION BY company_code, base_sku, normalized_comp_uom, comp_source_store, comp_sku
                               ORDER BY millionths, match_id) = 1)
SELECT company_code, base_sku, normalized_comp_uom,
       row_number() OVER (PARTITION BY company_code, base_sku, normalized_comp_uom
                          ORDER BY millionths, match_id)::INTEGER AS offer_rank,
       match_id, comp_source_store, comp_sku, millionths / 1000000 AS unit_price
FROM per_listing QUALIFY offer_rank <= 3"""

PRICE_AT_MATCH_TIME = f"""
SELECT match_id, max(capture_date) FILTER (earlier) AS then_date,
       first(price ORDER BY capture_date DESC, gpc_id DESC) FILTER (earlier) AS then_price,
       first(price ORDER BY capture_date DESC, gpc_id DESC) AS now_price, now_price / then_price AS drift
FROM (SELECT match_id, g.*, capture_date <= {from_epoch("match_date")}::DATE AS earlier FROM product_matches m
      LEFT JOIN (SELECT *, {number("list_price")} AS price FROM gpc_snapshots
                 WHERE price > 0 AND capture_date IS NOT NULL) g
          ON g.sku = lower(m.comp_sku) AND g.source_store = m.comp_source_store
      WHERE {LIVE})
GROUP BY match_id"""

SUSPECT_MATCH_PRICES = f"""
SELECT match_id, company_code, base_sku, exact::DOUBLE AS price, middle::DOUBLE AS median_price, offers,
       if(exact > middle, 'high', 'low') AS direction
FROM (SELECT *, median(exact) OVER product AS middle, count(*) OVER product AS offers
      FROM (SELECT *, {number("comp_price", "DECIMAL(30,10)")} AS exact FROM product_matches)
      WHERE {LIVE} AND match_type = 'exact' AND base_sku IS NOT NULL AND exact > 0
      WINDOW product AS (PARTITION BY company_code, base_sku))
WHERE offers >= 3 AND (exact > 3 * middle OR 3 * exact < middle)"""

DAILY_PRICE_SERIES = f"""
WITH observed AS (
    SELECT source_store, sku, {utc("crawled_at")}::DATE AS day, {number("effective_price")} AS price FROM pricing_feed
    WHERE crawled_at IS NOT NULL AND source_store <> '' AND sku <> '' AND price > 0
    QUALIFY row_number() OVER (PARTITION BY source_store, sku, day ORDER BY crawled_at DESC, price) = 1),
calendar AS (
    SELECT source_store, sku, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS price_date
    FROM observed GROUP BY source_store, sku)
SELECT c.source_store, c.sku, price_date, price, (price_date - day)::INTEGER AS days_stale,
       min(price) OVER (PARTITION BY c.source_store, c.sku ORDER BY price_date ROWS 6 PRECEDING) AS week_low
FROM calendar c ASOF JOIN observed o ON o.source_store = c.source_store AND o.sku = c.sku AND c.price_date >= o.day"""

AUDIT_ATTRIBUTE_HISTORY = f"""
WITH events AS (
    SELECT *, {json_object("old_value")} AS old, {json_object("new_value")} AS new FROM match_audit
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, updated_timestamp, old_value, new_value ORDER BY audit_id) = 1),
changes AS (
    SELECT audit_id, column_name, match_id,
           if(json_type(old, '/' || column_name) = 'VARCHAR', {member("old", "column_name")}, NULL) AS value_before,
           {member("new", "column_name")} AS value_after, {utc("updated_timestamp")} AS valid_from
    FROM (SELECT *, unnest(json_keys(new)) AS column_name FROM events)
    WHERE json_type(new, '/' || column_name) IN ('VARCHAR', 'NULL'))
SELECT *, lead(valid_from) OVER in_time AS valid_to,
       row_number() OVER in_time > 1 AND value_before IS DISTINCT FROM lag(value_after) OVER in_time AS has_gap,
       row_number() OVER in_time > 1 AND value_after IS DISTINCT FROM lag(value_after) OVER in_time
           AND value_after IS NOT DISTINCT FROM lag(value_before) OVER in_time AS is_reversal
FROM changes WINDOW in_time AS (PARTITION BY match_id, column_name ORDER BY valid_from, audit_id)"""

_RESTORABLE = ["comp_title", "comp_brand", "comp_price", "comp_pack_size"]
_RESTORED_EXPRS = ", ".join(
    f"if(map_contains(old, '{name}'), old['{name}'], {name}) AS {name}"
    for name in _RESTORABLE
)

MATCHES_AS_OF = f"""
WITH first_changes AS (
    SELECT match_id, name, {member("old_value", "name")} AS value
    FROM (SELECT *, unnest(json_keys({json_object("old_value")})) AS name FROM match_audit)
    WHERE {utc("updated_timestamp")} > TIMESTAMP '2024-12-15' AND list_contains({_RESTORABLE}, name)
    QUALIFY row_number() OVER (PARTITION BY match_id, name ORDER BY updated_timestamp, audit_id) = 1)
SELECT match_id, {_RESTORED_EXPRS}, coalesce(cardinality(old), 0)::INTEGER AS restored_columns
FROM product_matches
LEFT JOIN (SELECT match_id, map_from_entries(list((name, value))) AS old FROM first_changes GROUP BY match_id)
    USING (match_id)"""

HEAVY_BASE_PRODUCTS = """
SELECT client, base_sku, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows FROM pricing_feed
WHERE base_sku <> '' GROUP BY client, base_sku QUALIFY 100 * estimated_rows >= total_rows"""

# Exact baselines for the two approximate queries.
EXACT_LISTING_COUNTS = """
SELECT scope, scope_value, count(*) AS row_count, count(DISTINCT (lower(source_store), lower(sku))) AS listings
FROM (SELECT *, unnest(['client', 'store', 'all']) AS scope, unnest([client, lower(source_store), 'all']) AS scope_value
      FROM pricing_feed WHERE source_store <> '' AND sku <> '')
GROUP BY ALL"""

SORTED_PRICES = f"""
SELECT if({is_placeholder("source_store")}, NULL, {normalize_text("source_store")}) AS source_store,
       if({is_placeholder("category")}, NULL, {normalize_text("category")}) AS category, list(price ORDER BY price) AS prices
FROM (SELECT *, {number("effective_price")} AS price FROM pricing_feed) WHERE price > 0 GROUP BY 1, 2"""

SOURCE_FRESHNESS = """
SELECT *, DATE '2025-01-06' - newest_date AS days_old FROM (
    SELECT company_code, 'catalog' AS source, source_store, max(capture_date) AS newest_date
    FROM (SELECT company_code, unnest(list_distinct(base_banners)) AS source_store FROM tenants)
    LEFT JOIN catalog_snapshots USING (company_code, source_store) GROUP BY ALL
    UNION ALL
    SELECT company_code, 'pricing', NULL,
           CASE WHEN regexp_full_match(folders, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(folders, '0000')
                THEN TRY_CAST(folders AS DATE) END
    FROM tenants LEFT JOIN (SELECT client, array_to_string(max([feed_year, feed_month, feed_day]), '-') AS folders
                            FROM pricing_feed GROUP BY client) ON client = company_code)"""

MATCH_DELIVERY_REVIEW = """WITH
paired AS (
    SELECT coalesce(later.company_code, earlier.company_code) AS company_code,
           later.company_code <> earlier.company_code AS has_moved,
           CASE WHEN earlier.match_id IS NULL THEN 'added' WHEN later.match_id IS NULL THEN 'removed'
                WHEN earlier IS DISTINCT FROM later THEN 'edited' ELSE 'unchanged' END AS kind
    FROM product_matches earlier FULL JOIN later_matches later ON earlier.match_id = later.match_id
    UNION ALL SELECT company_code, false, 'earlier' FROM product_matches
    UNION ALL SELECT company_code, false, 'later' FROM later_matches)
SELECT company_code, count(*) FILTER (kind = 'earlier') AS earlier_matches,
       count(*) FILTER (kind = 'later') AS later_matches, count(*) FILTER (kind = 'added') AS added,
       count(*) FILTER (kind = 'edited') AS edited, count(*) FILTER (kind = 'removed') AS removed,
       count(*) FILTER (kind = 'unchanged') AS unchanged, count(*) FILTER (has_moved) AS moved_in,
       removed / nullif(earlier_matches, 0) AS removed_share
FROM paired GROUP BY company_code"""

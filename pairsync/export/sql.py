"""DuckDB reference SQL defining the expected results of the export queries."""

from pairsync.functions.sql import (
    LIVE,
    OPEN_BANNERS,
    VERIFIED,
    document,
    from_epoch,
    json_object,
    trim,
    utc,
)

_EXPORTERS_CTE = f"""
exporters AS (
    SELECT *, {document("feature.feature_config")} -> 'export_config' AS config,
           coalesce(json_extract_string(config, '$.additional_columns[*]'), []) AS additional,
           coalesce(json_extract_string(config, '$.custom_attributes.base_keys[*]'), []) AS base_keys,
           coalesce(json_extract_string(config, '$.custom_attributes.comp_keys[*]'), []) AS comp_keys,
           coalesce(json_keys(config, '$.external_columns'), []) AS headings,
           coalesce((config ->> 'competitor_name_enabled') = 'true', false) AS names_shown,
           coalesce((config ->> 'extended_category_enabled') = 'true', false) AS five_levels,
           coalesce((config ->> 'reference_review_state_enabled') = 'true', false) AS tracked
    FROM (SELECT *, list_filter(features, lambda f: lower(f.feature_name) = 'match_library' AND f.is_enabled)[-1]
                 AS feature FROM tenants)
    WHERE feature IS NOT NULL)"""

EXPORTED = f"""
{_EXPORTERS_CTE}, {OPEN_BANNERS},
checked AS (
    SELECT m.*, latest,
           CASE WHEN t.company_code IS NULL THEN 'tenant_off'
                WHEN match_status IS DISTINCT FROM 'product_found' THEN 'not_found'
                WHEN deleted_date IS NOT NULL THEN 'deleted'
                WHEN (match_type IN ('exact', 'equivalent', 'reference', 'similar')) IS NOT TRUE THEN 'match_type'
                WHEN list_contains(base_banners, base_source_store) IS NOT TRUE THEN 'base_store'
                WHEN NOT EXISTS (SELECT 1 FROM open_banners b
                                 WHERE b.company_code = m.company_code AND b.store_key = m.comp_source_store)
                THEN 'competitor' END AS refusal
    FROM product_matches m LEFT JOIN exporters t ON t.company_code = m.company_code
    LEFT JOIN (SELECT company_code, source_store, max(capture_date) AS latest FROM catalog_snapshots GROUP BY ALL) c
        ON c.company_code = m.company_code AND c.source_store = m.base_source_store),
scanned AS (
    SELECT m.*, c.segment FROM checked m
    LEFT JOIN catalog_snapshots c ON c.company_code = m.company_code AND c.capture_date = m.latest
        AND c.source_store = m.company_code || '_' || m.company_code AND c.sku = m.base_sku
    WHERE refusal IS NULL AND (latest IS NULL OR c.sku IS NOT NULL)),
exported AS (
    SELECT * FROM scanned
    QUALIFY row_number() OVER (PARTITION BY company_code, base_source_store, comp_source_store, base_sku, comp_sku
                               ORDER BY match_id, segment NULLS LAST) = 1)"""

_MATCH_TIME = f"""coalesce({utc("manager_verified_date")}, {utc("customer_verified_date")},
                           {from_epoch("coalesce(match_date, 0)")})"""

EXPORT_INTERNAL_ROWS = f"""WITH {EXPORTED}
SELECT match_id, company_code, base_source_store, base_sku, comp_source_store, comp_sku, match_type, segment,
       strftime({_MATCH_TIME}, '%Y/%m/%d %H:%M') AS match_date,
       strftime({from_epoch("coalesce(client_sku_first_seen_date, 0)")}, '%Y/%m/%d %H:%M')
           AS client_sku_first_seen_date,
       CASE WHEN coalesce(match_reason, '') = '' THEN ''
            WHEN equivalent_mappings IS NULL THEN match_reason
            ELSE lower(list_filter(equivalent_mappings, lambda e: e.reason_value = match_reason)[1].modified_key)
       END AS match_reason
FROM exported JOIN exporters USING (company_code)"""

EXPORT_EXTERNAL_ROWS = rf"""WITH {EXPORTED}
SELECT match_id, m.company_code,
       CASE WHEN regexp_matches(matcher, '[^\s\pZ]+@[^\s\pZ]+\.[^\s\pZ]+')
             AND NOT regexp_matches(lower(matcher), 'inhouse|backoffice') THEN {trim("matcher")} END AS uploaded_by,
       string_split(base_source_store, '_')[2] AS base,
       chr(9) || coalesce(base_sku, 'null') AS base_sku, chr(9) || coalesce(base_upc, 'null') AS base_upc,
       coalesce(nullif(client_specific_store_name, ''), nullif(display, ''), string_split(comp_source_store, '_')[2])
           AS competitor,
       CASE WHEN names_shown THEN coalesce(nullif(display, ''), string_split(comp_source_store, '_')[2]) END
           AS competitor_name,
       chr(9) || coalesce(nullif(comp_custom_sku, ''), comp_sku, 'null') AS comp_sku,
       chr(9) || coalesce(comp_upc, 'null') AS comp_upc,
       regexp_replace(comp_title, '[^a-zA-Z0-9 &-]', '', 'g') AS comp_title,
       coalesce(upper(internal_review_state[1]) || internal_review_state[2:], '') AS internal_review_state,
       coalesce(segment, '') AS segment
FROM exported m JOIN exporters t ON t.company_code = m.company_code
JOIN open_banners b ON b.company_code = m.company_code AND b.store_key = m.comp_source_store
QUALIFY b.position = max(b.position) OVER (PARTITION BY match_id)"""

EXPORT_REVIEW_STATES = f"""WITH {_EXPORTERS_CTE},
states AS (
    SELECT *, customer_review_state = 'customer_verified' AS by_worker,
           customer_review_state = 'both_customer_manager_verified' AS by_both,
           verification_queue_enabled AND NOT tracked AND {VERIFIED} AS queued,
           if(tracked AND match_type = 'reference', ' Reference', '') AS suffix
    FROM product_matches JOIN exporters USING (company_code))
SELECT match_id, company_code,
       CASE WHEN customer_review_state = 'unverified' THEN 'Unverified'
            WHEN queued AND by_both AND tpvr_worker_choice = 'verify_match' THEN 'Manager Verified'
            WHEN queued OR by_worker THEN 'Worker Verified' || suffix
            WHEN by_both THEN 'Manager Verified' || suffix ELSE customer_review_state END AS review_state,
       strftime(CASE WHEN tracked AND by_worker THEN {utc("customer_verified_date")}
                     WHEN tracked AND by_both THEN {utc("manager_verified_date")} END, '%Y-%m-%d %H:%M')
           AS worker_review_timestamp,
       CASE WHEN queued THEN strftime({utc("customer_verified_date")}, '%Y-%m-%d') END AS customer_verified_date,
       CASE WHEN queued AND by_both AND tpvr_worker_choice = 'verify_match'
            THEN strftime({utc("manager_verified_date")}, '%Y-%m-%d') END AS manager_verified_date
FROM states"""

_ATTRIBUTE_SIDES = " UNION ALL ".join(
    f"""SELECT match_id, '{side}' AS side, unnest(list_distinct({side}_keys)) AS attribute_name, company_code,
               CASE WHEN list_contains(additional, '{side}_custom_attributes')
                    THEN {json_object(f"{side}_custom_attributes")} END AS attributes
        FROM product_matches JOIN exporters USING (company_code)"""
    for side in ("base", "comp")
)
_ATTRIBUTES_CTE = f"""
attribute_cells AS (
    SELECT match_id, side, attribute_name, company_code,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN nullif(rtrim(rtrim(text::DECIMAL(38,12)::VARCHAR, '0'), '.'), '0')
                WHEN kind = 'BOOLEAN' THEN nullif(text, 'false')
                WHEN text NOT IN ('', ' ', 'NA', 'null', 'n/a') THEN text END AS attribute_value
    FROM (SELECT *, json_type(attributes, '/' || attribute_name) AS kind,
                 json_extract_string(attributes, '/' || attribute_name) AS text FROM ({_ATTRIBUTE_SIDES})))"""

EXPORT_CUSTOM_ATTRIBUTES = (
    f"WITH {_EXPORTERS_CTE}, {_ATTRIBUTES_CTE} SELECT * FROM attribute_cells"
)

EXPORT_CONFIGURED_COLUMNS = f"""WITH {_EXPORTERS_CTE}, {_ATTRIBUTES_CTE},
configured AS (
    SELECT *, CASE WHEN list_contains(comp_keys, field) THEN 'comp' WHEN list_contains(base_keys, field) THEN 'base' END
              AS side
    FROM (SELECT company_code, base_keys, comp_keys, unnest(headings) AS heading,
                 generate_subscripts(headings, 1) AS position,
                 unnest(json_extract_string(config, '$.external_columns.*')) AS field FROM exporters))
SELECT m.match_id, heading, m.company_code, position::INTEGER AS column_position,
       CASE WHEN c.side IS NOT NULL THEN attribute_value
            WHEN field IN (SELECT column_name FROM (DESCRIBE product_matches) WHERE column_type = 'VARCHAR')
            THEN json_extract_string(to_json(m), '/' || field) END AS cell_value
FROM product_matches m JOIN configured c ON c.company_code = m.company_code
LEFT JOIN attribute_cells a ON a.match_id = m.match_id AND a.side = c.side AND a.attribute_name = c.field"""

EXPORT_EXTERNAL_LAYOUT = f"""WITH {_EXPORTERS_CTE},
named AS (
    SELECT *, [coalesce(nullif(category_names.category, ''), 'category'),
               coalesce(nullif(category_names.subcategory, ''), 'Subscategory'),
               coalesce(nullif(category_names.sub_subcategory, ''), 'Sub Subcategory'),
               coalesce(nullif(category_names.sub_sub_subcategory, ''), 'sub_sub_subcategory'),
               coalesce(nullif(category_names.sub_sub_sub_subcategory, ''), 'sub_sub_sub_subcategory')] AS levels
    FROM exporters),
listed AS (
    SELECT company_code, flatten([
        ['active', 'match_date', 'match_type', 'tpvr_worker', 'tpvr_manager', 'uploaded_by', 'base', 'base_sku',
         'base_upc', 'base_title', 'base_url', 'base_size', 'base_uom'],
        if(uom_normalization_flag_enabled, ['normalized_base_uom'], []),
        ['base_pack_size', 'base_total_size'],
        list_transform(levels[1:if(five_levels, 5, 3)], lambda name: 'base_' || name),
        ['competitor'], if(names_shown, ['competitor_name'], []),
        ['comp_sku', 'comp_upc', 'comp_title', 'comp_url', 'comp_size', 'comp_uom'],
        if(pack_size_enabled, ['comp_pack_size', 'comp_total_size'], []),
        if(uom_normalization_flag_enabled,
           ['normalized_comp_uom', 'normalized_comp_size', 'normalized_comp_total_size'], []),
        list_transform(levels[1:3], lambda name: 'comp_' || name),
        ['internal_review_state', 'match_reason', 'segment', 'customer_review_state'],
        CASE WHEN tracked THEN ['worker_review_timestamp']
             WHEN verification_queue_enabled THEN ['customer_verified_date', 'manager_verified_date'] ELSE [] END,
        if(tpvr_comment_enabled, ['tpvr_comment'], []),
        headings]) AS everything
    FROM named)
SELECT company_code, row_number() OVER (PARTITION BY company_code ORDER BY min(position))::INTEGER AS column_position,
       heading
FROM (SELECT company_code, unnest(everything) AS heading, generate_subscripts(everything, 1) AS position FROM listed)
GROUP BY company_code, heading"""

EXPORT_DROPPED_MATCHES = f"""WITH {EXPORTED},
kept AS (
    SELECT DISTINCT match_id, min(match_id) OVER (
        PARTITION BY company_code, base_source_store, comp_source_store, base_sku, comp_sku) AS kept_match_id
    FROM scanned)
SELECT match_id, company_code, coalesce(refusal, if(kept_match_id IS NULL, 'not_in_catalog', 'duplicate')) AS reason,
       kept_match_id
FROM checked LEFT JOIN kept USING (match_id) WHERE kept_match_id IS DISTINCT FROM match_id"""

EXPORT_CSV_ROUND_TRIP = """
SELECT match_id, company_code, active, chr(9) || coalesce(base_sku, 'null') AS base_sku,
       chr(9) || coalesce(base_upc, 'null') AS base_upc, chr(9) || coalesce(comp_upc, 'null') AS comp_upc,
       nullif(base_title, '') AS base_title, nullif(base_description, '') AS base_description,
       nullif(tpvr_rejection_comment, '') AS tpvr_rejection_comment
FROM product_matches"""

TENANT_COMPETITORS = f"""WITH {OPEN_BANNERS}
SELECT company_code, position::INTEGER AS banner_position, store_key AS source_store, display,
       coalesce(nullif(client_specific_store_name, ''), display) AS store_name,
       is_banner_inactive IS FALSE AS confirmed_active,
       (SELECT count(*) FROM product_matches m
        WHERE {LIVE} AND m.company_code = b.company_code AND m.comp_source_store = b.store_key) AS live_matches
FROM open_banners b"""

COMPETITOR_LOOKUP = f"""WITH {OPEN_BANNERS},
confirmed AS (SELECT *, position AS banner_position FROM open_banners WHERE NOT is_banner_inactive),
by_store AS (SELECT * FROM confirmed WHERE store_key = 'zolquimart_zolquimart')
SELECT 'names' AS lookup_name, company_code, banner_position, 'display' AS field_name, display AS field_value
FROM confirmed
UNION ALL SELECT 'by_store', company_code, banner_position, 'display', display FROM by_store
UNION ALL SELECT 'by_store', company_code, banner_position, 'client_specific_store_name', client_specific_store_name
FROM by_store
UNION ALL SELECT 'by_names', company_code, banner_position, 'store_key', store_key FROM confirmed
WHERE display = 'Abrivo' AND client_specific_store_name = 'Rival 2'"""

"""DuckDB SQL reference implementations of the catalog queries."""

from pairsync.functions.sql import (
    CURRENT_CATALOG,
    LIVE,
    split_barcodes,
    digits,
    digits_agree,
    document,
    member,
    text_differs,
    trim,
)


def _amount(value: str, data_type: str = "DECIMAL(38,18)") -> str:
    return f"TRY_CAST(nullif(regexp_replace({value}, '[^0-9.]', '', 'g'), '.') AS {data_type})"


def _first_numeral(value: str) -> str:
    return rf"nullif(regexp_extract({value}, '[0-9]+\.?[0-9]*'), '')"


def _first_number(value: str) -> str:
    return f"coalesce({_first_numeral(value)}, split_part({value}, ' ', 1))"


def _canonical_json(value: str) -> str:
    return f"""(SELECT list((fullkey, CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN atom::DOUBLE::VARCHAR
                                          ELSE coalesce(atom::VARCHAR, type) END) ORDER BY fullkey)
                FROM json_tree({document(value)}) HAVING count(*) = count(DISTINCT fullkey))"""


def _unpivot(table: str, id_columns: str) -> str:
    """Build SQL that unpivots a table to ``id_columns`` plus every column's ``name`` and ``value`` as text."""
    return f"""(SELECT * FROM (SELECT {id_columns}, COLUMNS(*)::VARCHAR AS "cell_\\0" FROM {table})
                UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^cell_'))))"""


_PLAIN_TEXT_MAPPING = {
    "base_upc": "upc",
    "base_parent_sku": "parent_sku",
    "base_custom_sku": "custom_sku",
    "base_brand": "brand",
    "base_dimensions": "dimensions",
    "base_category": "category",
    "base_subcategory": "subcategory",
    "base_sub_subcategory": "sub_subcategory",
    "base_sub_sub_subcategory": "sub_sub_subcategory",
    "base_title": "product_title",
    "base_description": "product_description",
    "base_url": "product_url",
    "base_img": "image_url",
    "base_brandtype": "brand_type",
    "base_size": "coalesce(nullif(size, ''), product_weight_size::VARCHAR)",
    "base_uom": "coalesce(nullif(uom, ''), nullif(product_weight_uom, ''))",
    "base_mfr_part_number": "coalesce(nullif(manufacturer_part_number, ''), nullif(model_number, ''))",
}
_TOTAL_SIZE = f"({_amount('size', 'DECIMAL(20,10)')} * TRY_CAST({_first_numeral('pack_size')} AS DECIMAL(18,6)))::VARCHAR"
_FIFTH_LEVEL_CATEGORY = member("additional_attributes", "'sub_sub_sub_subcategory'")
_DEFAULT_EXPRS = _PLAIN_TEXT_MAPPING | {
    "base_price": "coalesce(effective_price, reg_price, list_price)::VARCHAR",
    "base_pack_size": _first_number("pack_size"),
    "base_total_size": f"""CASE WHEN total_size_from_size_and_pack THEN rtrim(rtrim({_TOTAL_SIZE}, '0'), '.')
                                ELSE nullif(total_size, '') END""",
    "base_custom_attributes": document("additional_attributes"),
    "base_sub_sub_sub_subcategory": f"CASE WHEN starts_with(additional_attributes, '{{') THEN {_FIFTH_LEVEL_CATEGORY} END",
}
_DEFAULT_STRUCTS = ", ".join(
    f"{{'column_name': '{name}', 'value': {value}}}"
    for name, value in _DEFAULT_EXPRS.items()
)

_STATUS_CTE = """
status AS (
    SELECT company_code, latest_capture_date, synced_capture_date,
           CASE WHEN catalog_syncup_process IS NOT TRUE THEN 'disabled'
                WHEN latest_capture_date IS NULL THEN 'no_catalog'
                WHEN latest_capture_date = synced_capture_date THEN 'in_sync' ELSE 'eligible' END AS status
    FROM tenants LEFT JOIN (
        SELECT company_code, max(capture_date) AS latest_capture_date FROM catalog_snapshots
        WHERE source_store = company_code || '_' || company_code GROUP BY ALL) USING (company_code))"""

_RULES_CTE = f"""
synced AS (SELECT * FROM tenants WHERE catalog_syncup_process),
catalog_columns AS (
    SELECT list(column_name) AS readable, list(column_name) FILTER (column_type LIKE 'DECIMAL%') AS decimals
    FROM (DESCRIBE catalog_snapshots) WHERE column_name <> 'sku'),
default_rules AS (
    SELECT company_code, column_name,
           CASE WHEN column_name = 'base_price' THEN 'numeric'
                WHEN column_name = 'base_total_size' AND total_size_from_size_and_pack THEN 'numeric'
                WHEN column_name = 'base_custom_attributes' THEN 'json' ELSE 'text' END AS comparison
    FROM (SELECT *, unnest({list(_DEFAULT_EXPRS)}) AS column_name FROM synced)
    WHERE CASE column_name WHEN 'base_custom_attributes' THEN allow_additional_attribute
               WHEN 'base_sub_sub_sub_subcategory' THEN json_category_override_enabled ELSE true END),
overrides AS (
    SELECT company_code, settings, entry.target_column AS column_name, entry.*
    FROM (SELECT company_code, to_json(synced) AS settings, unnest(mapping_overrides) AS entry,
                 generate_subscripts(mapping_overrides, 1) AS position FROM synced)
    WHERE entry.target_column NOT IN ('base_sku', 'base_source_store', 'base_total_size')
    QUALIFY position = max(position) OVER (PARTITION BY company_code, entry.target_column)),
override_rules AS (
    SELECT company_code, column_name, transform_name, json_key,
           list_filter(sources, lambda source: list_contains(readable, source)) AS usable,
           CASE WHEN transform_name IS NULL AND list_has_all(decimals, usable) THEN 'numeric' ELSE 'text' END
               AS comparison
    FROM overrides, catalog_columns
    WHERE (enabled_by_flag IS NULL OR json_extract(settings, '/' || enabled_by_flag)::VARCHAR = 'true')
      AND coalesce(transform_name IN ('json_extract', 'first_number'), true) AND len(usable) > 0)"""

_MATCH_CONTEXT = (
    "match_id, company_code, base_sku, comp_source_store, comp_upc, model_used"
)
_HOME_MATCHES = f"product_matches WHERE {LIVE} AND base_source_store = company_code || '_' || company_code"
_BARCODE_AGREES = f"""{digits("candidate")} IS NOT NULL AND their_digits IS NOT NULL
    AND (length({digits("candidate")}) < 3 OR length(their_digits) < 3
         OR {digits_agree(digits("candidate"), "their_digits")})"""

# ``differences`` holds discrepancies from both default and override rules; ``changes`` holds those a sync applies.
SYNC_CHANGES = f"""
{CURRENT_CATALOG}, {_STATUS_CTE}, {_RULES_CTE},
usable_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, c.*, t.total_size_from_size_and_pack
    FROM current_catalog c JOIN synced t USING (company_code)
    WHERE c.is_active OR t.catalog_active_only_sync IS NOT TRUE),
override_inputs AS (
    SELECT company_code, sku, column_name, comparison, transform_name, json_key,
           first(value ORDER BY list_position(usable, name[6:])) FILTER (len(usable) = 1 OR value <> '') AS input
    FROM override_rules JOIN {_unpivot("usable_rows", "row_id, company_code, sku")} USING (company_code)
    WHERE list_contains(usable, name[6:])
    GROUP BY row_id, company_code, sku, column_name, comparison, transform_name, json_key),
row_values AS (
    SELECT company_code, sku, column_name, comparison, false AS overridden, value
    FROM (SELECT company_code, sku, unnest([{_DEFAULT_STRUCTS}], recursive := true) FROM usable_rows)
    JOIN default_rules USING (company_code, column_name)
    UNION ALL
    SELECT company_code, sku, column_name, comparison, true,
           CASE transform_name WHEN 'json_extract' THEN {member("input", "json_key")}
                               WHEN 'first_number' THEN {_first_number("input")} ELSE input END
    FROM override_inputs),
wanted AS (
    SELECT company_code, sku AS base_sku, column_name, comparison, overridden, value AS new_value FROM row_values
    QUALIFY row_number() OVER (PARTITION BY company_code, sku, column_name, overridden
        ORDER BY CASE WHEN comparison = 'numeric' THEN value::DECIMAL(38,12) END NULLS LAST, value NULLS LAST) = 1),
stored AS (
    SELECT target_table, {_MATCH_CONTEXT}, name[6:] AS column_name, value AS old_value
    FROM (SELECT 'matches' AS target_table, * FROM {_unpivot(_HOME_MATCHES, _MATCH_CONTEXT)}
          UNION ALL SELECT 'tpvr', * FROM {_unpivot(f"review_matches WHERE {LIVE}", _MATCH_CONTEXT)})),
compared AS MATERIALIZED (SELECT * FROM stored JOIN wanted USING (company_code, base_sku, column_name)),
documents AS MATERIALIZED (SELECT * FROM compared WHERE comparison = 'json'),
differences AS (
    SELECT * FROM compared WHERE comparison = 'text' AND {text_differs("old_value", "new_value")}
    UNION ALL
    SELECT * FROM compared
    WHERE comparison = 'numeric' AND {_amount("old_value")} IS DISTINCT FROM {_amount("new_value")}
    UNION ALL
    SELECT * FROM documents WHERE {_canonical_json("old_value")} IS DISTINCT FROM {_canonical_json("new_value")}),
barcode_choices AS (
    SELECT * EXCLUDE (entries, their_digits) REPLACE (coalesce(
        CASE WHEN model_used ILIKE '%upc%' THEN list_filter(entries, lambda candidate: {_BARCODE_AGREES})[1] END,
        entries[1]) AS new_value)
    FROM (SELECT *, {split_barcodes("new_value")} AS entries, {digits("comp_upc")} AS their_digits FROM differences)
    WHERE column_name = 'base_upc'
      AND company_code IN (SELECT company_code FROM synced WHERE multi_upc_resolution_enabled)),
barcode_changes AS (
    SELECT * FROM barcode_choices
    WHERE CASE WHEN new_value IS NULL THEN {trim("old_value")} <> '' ELSE old_value IS DISTINCT FROM new_value END),
forced_changes AS (
    SELECT * FROM (
        SELECT * FROM differences ANTI JOIN barcode_choices USING (target_table, match_id, column_name, overridden)
        UNION ALL SELECT * FROM barcode_changes) found
    WHERE overridden = EXISTS (
        SELECT 1 FROM overrides o WHERE o.company_code = found.company_code AND o.column_name = found.column_name)),
changes AS (
    SELECT * FROM forced_changes WHERE company_code IN (SELECT company_code FROM status WHERE status = 'eligible'))"""

_FLAG_CHANGES_CTE = """
flags AS (
    SELECT match_id, company_code, base_sku, is_catalog_active AS stored, EXISTS (
        SELECT 1 FROM current_catalog c
        WHERE c.company_code = r.company_code AND lower(c.sku) = lower(r.base_sku) AND c.is_active) AS on_sale
    FROM review_matches r
    WHERE deleted_date IS NULL
      AND company_code IN (SELECT company_code FROM status WHERE status IN ('eligible', 'in_sync'))),
flag_changes AS (
    SELECT match_id, company_code, base_sku, on_sale AS is_catalog_active,
           CASE WHEN on_sale THEN 'reactivated' ELSE 'deactivated' END AS action
    FROM flags WHERE stored IS DISTINCT FROM on_sale)"""


def _default_discrepancies_query(columns: list[str]) -> str:
    return f"""WITH {SYNC_CHANGES}
        SELECT match_id, column_name, company_code, old_value, new_value FROM differences
        WHERE target_table = 'matches' AND NOT overridden AND list_contains({columns}, column_name)"""


CATALOG_TEXT_DISCREPANCIES = _default_discrepancies_query(list(_PLAIN_TEXT_MAPPING))
CATALOG_PRICE_DISCREPANCIES = f"SELECT * EXCLUDE (column_name) FROM ({_default_discrepancies_query(['base_price'])})"
CATALOG_JSON_DISCREPANCIES = _default_discrepancies_query(
    ["base_custom_attributes", "base_sub_sub_sub_subcategory"]
)
CATALOG_SIZE_SYNC = _default_discrepancies_query(["base_pack_size", "base_total_size"])

CATALOG_OVERRIDE_SYNC = f"""WITH {SYNC_CHANGES}
SELECT match_id, column_name, company_code, old_value, new_value FROM differences
WHERE target_table = 'matches' AND overridden"""

CATALOG_DISCREPANCY_DETAILS = f"""WITH {SYNC_CHANGES}
SELECT match_id, column_name, m.company_code, m.base_sku, m.comp_source_store, comp_sku, match_type, active,
       m.model_used, base_title, base_brand, base_url, base_category, base_upc, base_size, base_uom, base_pack_size,
       base_total_size, m.comp_upc, comp_brand, old_value, new_value, column_name || ' is not matching' AS update_reason
FROM forced_changes JOIN product_matches m USING (match_id) WHERE target_table = 'matches'"""

MULTI_UPC_RESOLUTION = f"""WITH {SYNC_CHANGES}
SELECT match_id, company_code, old_value, new_value FROM barcode_changes
WHERE target_table = 'matches' AND NOT overridden"""

_DISPLAY_COLUMNS = ["base_title", "base_brand", "base_url", "base_category"]
_MERGED_EXPRS = ", ".join(
    f"if(map_contains(new, '{name}'), new['{name}'], {name}) AS {name}"
    for name in _DISPLAY_COLUMNS
)

CATALOG_SYNC_MERGE = f"""
SELECT match_id, company_code, {_MERGED_EXPRS},
       if(new IS NULL, internal_notes, 'match_update_by_catalog_processor: 2025-01-07T01:00:00.000Z') AS internal_notes,
       new IS NOT NULL AS changed
FROM product_matches LEFT JOIN (
    SELECT match_id, map_from_entries(list((column_name, new_value))) AS new
    FROM ({_default_discrepancies_query(_DISPLAY_COLUMNS)}) GROUP BY match_id) USING (match_id)"""

CATALOG_ACTIVE_FLAG_SYNC = f"WITH {CURRENT_CATALOG}, {_STATUS_CTE}, {_FLAG_CHANGES_CTE} SELECT * FROM flag_changes"

CATALOG_VERSION_UPSERT = f"""WITH {_STATUS_CTE}
SELECT company_code, latest_capture_date, status,
       CASE WHEN status <> 'eligible' THEN 'none' WHEN synced_capture_date IS NULL THEN 'insert' ELSE 'update' END
           AS action,
       if(status = 'eligible', latest_capture_date, synced_capture_date) AS version_date
FROM status"""

CATALOG_SYNC_COLUMNS = f"""WITH {_RULES_CTE}
SELECT company_code, target_table, column_name, comparison, overridden
FROM (SELECT *, false AS overridden FROM default_rules ANTI JOIN overrides USING (company_code, column_name)
      UNION ALL SELECT company_code, column_name, comparison, true FROM override_rules)
JOIN (SELECT 'matches' AS target_table, column_name FROM (DESCRIBE product_matches)
      UNION ALL SELECT 'tpvr', column_name FROM (DESCRIBE review_matches)) USING (column_name)
WHERE starts_with(column_name, 'base_')"""

CATALOG_SYNC_SUMMARY = f"""WITH {SYNC_CHANGES}, {_FLAG_CHANGES_CTE}
SELECT company_code, target_table, count(column_name) AS total_changes,
       count(DISTINCT base_sku) AS distinct_base_skus,
       count(*) FILTER (column_name = 'base_url') AS url_changes,
       count(*) FILTER (column_name = 'base_size') AS size_changes,
       count(*) FILTER (column_name = 'base_uom') AS uom_changes,
       count(*) FILTER (action = 'deactivated') AS deactivated, count(*) FILTER (action = 'reactivated') AS reactivated
FROM (SELECT company_code, unnest(['matches', 'tpvr']) AS target_table FROM status WHERE status = 'eligible')
LEFT JOIN (SELECT company_code, target_table, column_name, base_sku, NULL AS action FROM changes
           UNION ALL SELECT company_code, 'tpvr', NULL, NULL, action FROM flag_changes)
    USING (company_code, target_table)
GROUP BY ALL"""

CATALOG_SYNC_TOTALS = f"""
SELECT company_code, max(total_changes) FILTER (target_table = 'matches') AS match_changes,
       max(total_changes) FILTER (target_table = 'tpvr') AS review_changes,
       max(deactivated + reactivated) AS flag_changes, match_changes + review_changes + flag_changes AS all_changes
FROM ({CATALOG_SYNC_SUMMARY}) GROUP BY company_code"""

# Dense grid of products and capture dates per store, with a null state where the product is absent.
_STATE_GRID_CTE = """
states AS (
    SELECT company_code, source_store, sku, capture_date,
           {'title': min(product_title), 'price': min(coalesce(effective_price, reg_price, list_price)),
            'active': bool_or(is_active IS TRUE)} AS state
    FROM catalog_snapshots WHERE sku IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT *, lag(state) OVER in_time AS earlier, lag(capture_date) OVER in_time AS earlier_date,
           lead(capture_date) OVER in_time AS later_date
    FROM (SELECT DISTINCT company_code, source_store, sku FROM states)
    JOIN (SELECT DISTINCT company_code, source_store, capture_date FROM states) USING (company_code, source_store)
    LEFT JOIN states USING (company_code, source_store, sku, capture_date)
    WINDOW in_time AS (PARTITION BY company_code, source_store, sku ORDER BY capture_date))"""

CATALOG_SNAPSHOT_DELTA = f"""WITH {_STATE_GRID_CTE}
SELECT company_code, source_store, sku, capture_date,
       CASE WHEN earlier IS NULL THEN 'added' WHEN state IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       earlier.price AS old_price, state.price AS new_price, earlier.active AS was_active, state.active AS is_active,
       change_kind = 'changed' AND earlier.title IS DISTINCT FROM state.title AS title_changed
FROM grid WHERE earlier_date IS NOT NULL AND earlier IS DISTINCT FROM state"""

CATALOG_HISTORY = f"""WITH {_STATE_GRID_CTE}
SELECT company_code, source_store, sku, capture_date AS valid_from,
       lead(capture_date) OVER (PARTITION BY company_code, source_store, sku ORDER BY capture_date) AS valid_to,
       state.title AS product_title, state.price AS price, state.active AS is_active
FROM grid WHERE earlier IS DISTINCT FROM state QUALIFY state IS NOT NULL"""

VARIANT_FAMILY_ROOTS = f"""WITH RECURSIVE {CURRENT_CATALOG},
products AS (
    SELECT company_code, sku, min(parent_sku) FILTER (parent_sku NOT IN ('', sku)) AS parent
    FROM current_catalog WHERE sku <> '' GROUP BY company_code, sku),
walks AS (
    SELECT company_code, sku, sku AS reached, [sku] AS path FROM products
    UNION ALL
    SELECT w.company_code, w.sku, p.parent, list_append(path, p.parent)
    FROM walks w JOIN products p ON p.company_code = w.company_code AND p.sku = w.reached
    WHERE NOT list_contains(path, p.parent))
SELECT w.company_code, w.sku, if(p.parent IS NULL, reached, NULL) AS root_sku,
       if(p.parent IS NULL, len(path) - 1, NULL)::INTEGER AS depth,
       CASE WHEN p.sku IS NULL THEN 'dangling' WHEN p.parent IS NULL THEN 'ok' ELSE 'loop' END AS status
FROM walks w LEFT JOIN products p ON p.company_code = w.company_code AND p.sku = w.reached
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY w.company_code, w.sku)"""

"""Expected results of the refresh queries, expressed in DuckDB SQL."""

from pairsync.functions.sql import (
    PRICING_ROW_JOIN,
    SNAPSHOT_JOIN,
    LIVE,
    NEWEST_SNAPSHOTS,
    PRICING_ROWS,
    document,
    normalize_text,
    is_placeholder,
    json_object,
    member,
    number,
    text_differs,
    trim,
    utc,
)

_SAME_NAME_COLUMNS = (
    "upc",
    "brand",
    "category",
    "subcategory",
    "sub_subcategory",
    "size",
    "uom",
    "pack_size",
)
_SHARED_COLUMN_MAPPING = {f"comp_{name}": name for name in _SAME_NAME_COLUMNS} | {
    "comp_title": "product_title",
    "comp_description": "product_description",
    "comp_url": "product_url",
    "comp_mfr_part_number": "model_number",
}
_GPC_COLUMN_MAPPING = _SHARED_COLUMN_MAPPING | {
    "comp_price": "list_price",
    "comp_custom_sku": "custom_sku",
    "comp_dimensions": "dimensions",
}
_FEED_COLUMN_MAPPING = _SHARED_COLUMN_MAPPING | {
    "comp_price": "effective_price",
    "comp_custom_sku": "comp_custom_sku",
    "comp_dimensions": "dimension",
}
_MAPPED_COLUMNS = list(_GPC_COLUMN_MAPPING)

_GPC_ATTRIBUTE_MAPPING = {
    "comp_product_total_size": "g.product_total_size",
    "comp_product_total_uom": "g.product_total_uom",
    "comp_strength_concentration": "g.pharmacy.strength_concentration",
    "comp_strength_concentration_uom": "g.pharmacy.strength_concentration_uom",
    "comp_pharmacy_package_quantity": "g.pharmacy.pharmacy_package_quantity",
    "comp_pharmacy_package_quantity_uom": "g.pharmacy.pharmacy_package_quantity_uom",
    "comp_total_quantity": "g.pharmacy.package_quantity",
    "comp_total_quantity_uom": "g.pharmacy.package_quantity_uom",
}
_FEED_ATTRIBUTE_MAPPING = {
    "comp_product_total_size": "p.pricing_comp_product_total_size",
    "comp_product_total_uom": "p.pricing_comp_product_total_uom",
    "comp_strength_concentration": "p.pricing_comp_strength_concentration_size",
    "comp_strength_concentration_uom": "p.pricing_comp_strength_concentration_uom",
}


def _value_by_column_name(alias: str, column_mapping: dict[str, str]) -> str:
    """Build a CASE expression that selects the column of ``alias`` mapped to ``column_name``."""
    return (
        "CASE column_name "
        + " ".join(
            f"WHEN '{key}' THEN {alias}.{name}" for key, name in column_mapping.items()
        )
        + " END"
    )


def _stored(alias: str) -> str:
    return _value_by_column_name(alias, {name: name for name in _MAPPED_COLUMNS})


def _stored_attribute(alias: str, name: str) -> str:
    return member(f"{alias}.comp_custom_attributes", f"'{name}'")


def _attributes_differ(alias: str, attribute_mapping: dict[str, str]) -> str:
    conditions = (
        f"(NOT {is_placeholder(source)} AND {source} IS DISTINCT FROM {_stored_attribute(alias, name)})"
        for name, source in attribute_mapping.items()
    )
    return "(" + " OR ".join(conditions) + ")"


def _gpc_overwrites(old: str, new: str) -> str:
    return f"(NOT {is_placeholder(new)} AND {normalize_text(new)} <> coalesce({normalize_text(old)}, ''))"


def _feed_overwrites(old: str, new: str) -> str:
    left, right = (
        f"if({trim(value)} = '', 0, {number(value, 'DECIMAL(38,2)')})"
        for value in (old, new)
    )
    return f"coalesce({left} <> {right}, {trim(old)} IS DISTINCT FROM {trim(new)})"


def _first_non_placeholder(values: list[str]) -> str:
    return (
        "coalesce("
        + ", ".join(
            f"CASE WHEN NOT {is_placeholder(value)} THEN {trim(value)} END"
            for value in values
        )
        + ")"
    )


_PACK_SIZE_SOURCES = ("title", "size_attribute", "item_weight")
_FEED_PACK_SIZES = document(
    f"""(CASE WHEN json_type({json_object("p.extradetails")}, '$.all_pack_sizes') = 'VARCHAR'
              THEN {member("p.extradetails", "'all_pack_sizes'")} END)"""
)


def _gpc_pack_value(field: str) -> str:
    return _first_non_placeholder(
        [
            f"g.extra_details.all_pack_sizes.{source}.{field}"
            for source in _PACK_SIZE_SOURCES
        ]
    )


def _feed_pack_value(field: str) -> str:
    return _first_non_placeholder(
        [
            f"json_extract_string({_FEED_PACK_SIZES}, '$.{source}.{field}')"
            for source in _PACK_SIZE_SOURCES
        ]
    )


_CANDIDATE = "if(column_name = 'comp_pack_size', split_part(offered, ' ', 1), offered)"

GPC_LATEST_SNAPSHOTS = f"""WITH {NEWEST_SNAPSHOTS}
SELECT sku, source_store, gpc_id, capture_date, product_title, brand, list_price,
       pharmacy.strength_concentration AS strength_concentration, snapshots
FROM newest_snapshots"""

GPC_ATTRIBUTE_CHANGES = f"""WITH {NEWEST_SNAPSHOTS}
SELECT match_id, column_name, old_value, {_CANDIDATE} AS new_value
FROM (SELECT match_id, column_name, {_stored("m")} AS old_value, {_value_by_column_name("g", _GPC_COLUMN_MAPPING)} AS offered
      FROM (SELECT *, unnest({_MAPPED_COLUMNS}) AS column_name FROM product_matches WHERE comp_sku <> '') m
      JOIN {SNAPSHOT_JOIN})
WHERE {_gpc_overwrites("old_value", "new_value")}"""

PRICING_ATTRIBUTE_CHANGES = f"""WITH {PRICING_ROWS}
SELECT match_id, column_name, old_value, {_CANDIDATE} AS new_value
FROM (SELECT match_id, column_name, {_stored("m")} AS old_value, {_value_by_column_name("p", _FEED_COLUMN_MAPPING)} AS offered
      FROM (SELECT *, unnest({_MAPPED_COLUMNS}) AS column_name FROM product_matches) m JOIN {PRICING_ROW_JOIN})
WHERE {_feed_overwrites("old_value", "new_value")}"""

_HAS_TOTAL = f"NOT {is_placeholder('g.product_total_size')} AND NOT {is_placeholder('g.product_total_uom')}"
_REBUILT_ATTRIBUTES = ", ".join(
    f"CASE WHEN {_HAS_TOTAL if 'product_total' in name else 'true'} THEN nullif({source}, '') END AS {name}"
    for name, source in _GPC_ATTRIBUTE_MAPPING.items()
)

GPC_CUSTOM_ATTRIBUTES = f"""WITH {NEWEST_SNAPSHOTS}
SELECT match_id, {_REBUILT_ATTRIBUTES} FROM product_matches m JOIN {SNAPSHOT_JOIN}
WHERE comp_sku <> '' AND {_attributes_differ("m", _GPC_ATTRIBUTE_MAPPING)}"""

PRICING_CURRENT_ROWS = f"""WITH {PRICING_ROWS}
SELECT match_id, feed_year, feed_month, feed_day, {utc("crawled_at")} AS crawled_at, product_title,
       pack_size, effective_price, versions
FROM product_matches m JOIN {PRICING_ROW_JOIN}"""

_SOURCE_ATTRIBUTE_CASES = " ".join(
    f"WHEN '{name}' THEN {source}" for name, source in _FEED_ATTRIBUTE_MAPPING.items()
)

PRICING_CUSTOM_ATTRIBUTES = f"""WITH {PRICING_ROWS}
SELECT match_id, attribute_name,
       if({is_placeholder("offered")}, {member("comp_custom_attributes", "attribute_name")}, offered) AS attribute_value
FROM (SELECT m.*, CASE attribute_name {_SOURCE_ATTRIBUTE_CASES} END AS offered
      FROM (SELECT *, unnest(list_distinct(list_concat(
                {list(_FEED_ATTRIBUTE_MAPPING)}, json_keys({json_object("comp_custom_attributes")})))) AS attribute_name
            FROM product_matches) m
      JOIN {PRICING_ROW_JOIN} WHERE {_attributes_differ("m", _FEED_ATTRIBUTE_MAPPING)})"""

PACK_SIZE_PRECEDENCE = f"""WITH {NEWEST_SNAPSHOTS}, {PRICING_ROWS},
marketplace AS (
    SELECT * FROM product_matches JOIN tenants USING (company_code)
    WHERE pack_size_store_family <> '' AND contains(comp_source_store, pack_size_store_family))
SELECT match_id, origin, size_reading, uom_reading, coalesce(size_reading, size) AS comp_size,
       coalesce(uom_reading, uom) AS comp_uom
FROM (SELECT match_id, 'gpc' AS origin, {_gpc_pack_value("size")} AS size_reading, {_gpc_pack_value("uom")} AS uom_reading,
             size, uom
      FROM marketplace m JOIN {SNAPSHOT_JOIN}
      UNION ALL
      SELECT match_id, 'pricing', {_feed_pack_value("size")}, {_feed_pack_value("uom")}, size, uom
      FROM marketplace m JOIN {PRICING_ROW_JOIN})"""

COMP_BRAND_TYPES = f"""WITH {NEWEST_SNAPSHOTS},
branded AS (
    SELECT m.* REPLACE (if({_gpc_overwrites("comp_brand", "g.brand")}, g.brand, comp_brand) AS comp_brand), copy_brand_type
    FROM product_matches m LEFT JOIN {SNAPSHOT_JOIN} LEFT JOIN tenants USING (company_code)),
classified AS (
    SELECT *, CASE WHEN {is_placeholder("comp_brand")} THEN if(copy_brand_type, 'copied', 'kept')
                   WHEN coalesce(comp_source_store, '') = '' THEN 'kept'
                   WHEN listed IS NULL THEN 'default' ELSE 'master' END AS basis
    FROM (SELECT *, (SELECT min(brand_type) FROM brand_master b
                     WHERE lower(b.source_store) = lower(comp_source_store) AND lower(b.brand) = lower(comp_brand)
                       AND brand_type <> '') AS listed FROM branded))
SELECT match_id, comp_brand,
       CASE basis WHEN 'master' THEN listed WHEN 'default' THEN 'NB' WHEN 'copied' THEN base_brandtype
                  ELSE comp_brandtype END AS comp_brandtype, basis
FROM classified"""


def _total_size(size_column: str) -> str:
    pack_size, unit_size = (
        number(f"coalesce(nullif({factor}, ''), '1')")
        for factor in ("comp_pack_size", size_column)
    )
    return f"coalesce(nullif({pack_size} * {unit_size}, 0), 1)"


COMP_TOTAL_SIZES = f"""
SELECT match_id, {_total_size("comp_size")} AS comp_total_size,
       {_total_size("normalized_comp_size")} AS normalized_comp_total_size
FROM product_matches WHERE coalesce(comp_pack_size, '') = '' OR NOT {is_placeholder("comp_pack_size")}"""

SOURCE_DISAGREEMENT = f"""WITH {NEWEST_SNAPSHOTS}, {PRICING_ROWS}
SELECT comp_source_store, if(column_name = 'comp_title', 'product_title', column_name[6:]) AS attribute_name,
       count(*) AS compared, count(*) FILTER (in_gpc <> in_feed) AS disagreeing,
       count(*) FILTER (in_gpc <> in_feed AND stored = in_gpc) AS follows_gpc,
       count(*) FILTER (in_gpc <> in_feed AND stored = in_feed) AS follows_pricing
FROM (SELECT comp_source_store, column_name, {normalize_text(_stored("m"))} AS stored, {normalize_text(_value_by_column_name("g", _GPC_COLUMN_MAPPING))} AS in_gpc,
             {normalize_text(_value_by_column_name("p", _FEED_COLUMN_MAPPING))} AS in_feed
      FROM (SELECT *, unnest(['comp_title', 'comp_brand', 'comp_size', 'comp_uom']) AS column_name
            FROM product_matches WHERE {LIVE}) m
      JOIN {SNAPSHOT_JOIN} JOIN {PRICING_ROW_JOIN})
WHERE NOT {is_placeholder("in_gpc")} AND NOT {is_placeholder("in_feed")} GROUP BY ALL"""

_FEED_REFRESH_COLUMNS = (
    "comp_title",
    "comp_price",
    "comp_brand",
    "comp_size",
    "comp_uom",
    "comp_pack_size",
)
_UPDATED_COLUMNS_SQL = ", ".join(
    f"if(map_contains(new, '{name}'), new['{name}'], m.{name}) AS {name}"
    for name in _FEED_REFRESH_COLUMNS
)
_DERIVATION_INPUTS_SQL = ", ".join(
    f"if(map_contains(new, '{name}'), coalesce(nullif(coalesce(new['{name}'], 'null'), ''), {name}), {name}) AS {name}"
    for name in ("comp_brand", "comp_size", "comp_pack_size")
)

# All matches after refreshing every mapped column from the pricing feed.
MATCHES_REFRESHED_FROM_FEED = f"""WITH {PRICING_ROWS},
offers AS MATERIALIZED (
    SELECT match_id, column_name, {_stored("m")} AS stored, {_value_by_column_name("p", _FEED_COLUMN_MAPPING)} AS offered,
           CASE WHEN pack_size_store_family <> '' AND contains(comp_source_store, pack_size_store_family)
                THEN CASE column_name WHEN 'comp_size' THEN {_feed_pack_value("size")}
                                      WHEN 'comp_uom' THEN {_feed_pack_value("uom")} END END AS reading,
           {_attributes_differ("m", _FEED_ATTRIBUTE_MAPPING)} AS members_differ
    FROM (SELECT *, unnest({_MAPPED_COLUMNS}) AS column_name FROM product_matches JOIN tenants USING (company_code)) m
    JOIN {PRICING_ROW_JOIN}),
modified AS (
    SELECT match_id,
           map_from_entries(list((column_name, candidate)) FILTER ({_feed_overwrites("stored", "candidate")})) AS new
    FROM (SELECT *, coalesce(reading, {_CANDIDATE}) AS candidate FROM offers) GROUP BY match_id
    HAVING bool_or(members_differ
                   OR if(reading IS NULL, {_feed_overwrites("stored", "offered")}, {text_differs("stored", "reading")}))),
derived AS (
    SELECT match_id, new, coalesce(comp_pack_size, '') = '' OR NOT {is_placeholder("comp_pack_size")} AS has_pack,
           {_total_size("comp_size")} AS total, {_total_size("normalized_comp_size")} AS normalized_total,
           CASE WHEN {is_placeholder("comp_brand")} THEN if(copy_brand_type, base_brandtype, comp_brandtype)
                WHEN coalesce(comp_source_store, '') = '' THEN comp_brandtype
                ELSE (SELECT coalesce(min(brand_type), 'NB') FROM brand_master b
                      WHERE lower(b.source_store) = lower(comp_source_store) AND lower(b.brand) = lower(comp_brand)
                        AND brand_type <> '') END AS brand_type
    FROM (SELECT m.* REPLACE ({_DERIVATION_INPUTS_SQL}), new, copy_brand_type
          FROM product_matches m JOIN modified USING (match_id) JOIN tenants USING (company_code)))
SELECT m.match_id, d.match_id IS NOT NULL AS modified, {_UPDATED_COLUMNS_SQL},
       if(modified, brand_type, comp_brandtype) AS comp_brandtype,
       if(has_pack, total, {number("comp_total_size")}) AS comp_total_size,
       if(has_pack, normalized_total, {number("normalized_comp_total_size")}) AS normalized_comp_total_size
FROM product_matches m LEFT JOIN derived d ON d.match_id = m.match_id"""


def _process_ctes(group_column: str) -> str:
    return f"""
pending AS (SELECT *, {group_column} AS unit FROM update_requests WHERE ingestion_status = 'pending'),
heads AS (
    SELECT *, count(*) OVER (PARTITION BY unit) AS pending_rows, {json_object("additional_attributes")} AS options
    FROM pending QUALIFY row_number() OVER (PARTITION BY unit ORDER BY ingested_timestamp, request_id) = 1),
processes AS (
    SELECT h.*, pack_size_store_family, json_extract_string(options, '$.keys[*]') AS keys,
           nullif(options ->> 'start_date', '') AS first_day,
           coalesce(nullif(options ->> 'end_date', ''), first_day) AS last_day,
           CASE WHEN t.company_code IS NULL THEN 'unknown_tenant' WHEN coalesce(len(keys), 0) = 0 THEN 'no_keys'
                WHEN process_type IN ('gpc', 'pricing_parquet') THEN 'ready' ELSE 'unknown_type' END AS verdict
    FROM heads h LEFT JOIN tenants t ON t.company_code = h.company_code)"""


def _listing_ctes(group_column: str) -> str:
    return f"""{_process_ctes(group_column)},
asked AS (
    SELECT h.unit, m.match_id, h.request_id, m.base_source_store, m.base_sku, m.comp_source_store, m.comp_sku
    FROM processes h JOIN product_matches m ON m.company_code = h.company_code
        AND m.base_source_store = h.base_source_store AND lower(m.comp_source_store) = lower(h.comp_source_store)
    WHERE h.update_level = 'competitor'
      AND CASE WHEN (options -> 'active')::VARCHAR = 'true' THEN m.active
               WHEN (options -> 'inactive_only')::VARCHAR = 'true'
               THEN NOT m.active AND deleted_date IS NULL AND match_status = 'product_found' ELSE true END
      AND (first_day IS NULL
           OR match_date BETWEEN epoch(TRY_CAST(first_day AS DATE)) AND epoch(TRY_CAST(last_day AS DATE)) + 86399)
    UNION ALL
    SELECT h.unit, r.match_id, r.request_id, r.base_source_store, r.base_sku, r.comp_source_store, r.comp_sku
    FROM processes h JOIN pending r USING (unit) WHERE h.update_level IS DISTINCT FROM 'competitor'
    QUALIFY row_number() OVER (PARTITION BY h.unit, r.match_id ORDER BY r.ingested_timestamp, r.request_id) = 1),
listings AS (
    SELECT a.*, process_id, company_code, process_type, ingested_timestamp, keys,
           pack_size_store_family <> '' AND contains(a.comp_source_store, pack_size_store_family) AS marketplace,
           (row_number() OVER (PARTITION BY unit ORDER BY a.match_id NULLS FIRST) + 499) // 500 AS batch_no,
           (count(*) OVER (PARTITION BY unit) + 499) // 500 AS total_batches
    FROM asked a JOIN processes USING (unit) WHERE verdict IN ('ready', 'unknown_type'))"""


def listing_outcome_ctes(group_column: str = "process_id") -> str:
    """Build the ``outcomes`` (per listing) and ``cells`` (per listing and key) CTEs, with one process per ``group_column`` value."""
    return f"""{NEWEST_SNAPSHOTS}, {PRICING_ROWS}, {_listing_ctes(group_column)},
offers AS MATERIALIZED (
    SELECT m.*, process_type = 'gpc' AS from_gpc, s.match_id IS NOT NULL AS has_match,
           if(from_gpc, g.sku, p.sku) IS NOT NULL AS has_source, list_contains({_MAPPED_COLUMNS}, column_name) AS is_copy,
           {_stored("s")} AS stored, if(from_gpc, {_value_by_column_name("g", _GPC_COLUMN_MAPPING)}, {_value_by_column_name("p", _FEED_COLUMN_MAPPING)}) AS offered,
           CASE WHEN marketplace AND column_name = 'comp_size'
                THEN if(from_gpc, {_gpc_pack_value("size")}, {_feed_pack_value("size")})
                WHEN marketplace AND column_name = 'comp_uom'
                THEN if(from_gpc, {_gpc_pack_value("uom")}, {_feed_pack_value("uom")}) END AS reading,
           CASE WHEN column_name = 'comp_custom_attributes'
                THEN if(from_gpc, {_attributes_differ("s", _GPC_ATTRIBUTE_MAPPING)}, {_attributes_differ("s", _FEED_ATTRIBUTE_MAPPING)})
           END AS members_differ
    FROM (SELECT *, unnest(keys) AS column_name, generate_subscripts(keys, 1) AS position FROM listings
          WHERE process_type IN ('gpc', 'pricing_parquet')) m
    LEFT JOIN {SNAPSHOT_JOIN} LEFT JOIN {PRICING_ROW_JOIN}
    LEFT JOIN product_matches s
        ON s.match_id = m.match_id AND s.company_code = m.company_code AND s.base_source_store = m.base_source_store),
cells AS (
    SELECT *, if(from_gpc, {_gpc_overwrites("stored", "candidate")}, {_feed_overwrites("stored", "candidate")}) AS writes,
           CASE WHEN is_copy IS NOT TRUE THEN members_differ
                WHEN from_gpc THEN coalesce(candidate, '') NOT IN ('', '-') AND {text_differs("stored", "candidate")}
                WHEN reading IS NOT NULL THEN {text_differs("stored", "reading")}
                ELSE {_feed_overwrites("stored", "offered")} END AS differs
    FROM (SELECT *, coalesce(reading, {_CANDIDATE}) AS candidate FROM offers)),
outcomes AS (
    SELECT *, CASE WHEN coalesce(comp_sku, '') = '' THEN 'Sku Missing'
                   WHEN from_gpc AND NOT has_source THEN 'GPC Data Missing'
                   WHEN NOT has_match THEN 'Aurora Data Missing'
                   WHEN NOT has_source THEN 'Pricing Parquet Data Missing'
                   WHEN from_gpc AND first_differing < first_unknown
                   THEN 'Error: Cannot read properties of undefined (reading ''val'')'
                   WHEN from_gpc AND first_unknown IS NOT NULL THEN 'Error in Processing Updation of GPC Data'
                   WHEN first_differing < first_unknown THEN 'Invalid Pricing Parquet Key'
                   WHEN first_unknown IS NOT NULL THEN 'Error in Processing Pricing Parquet Data'
                   WHEN first_differing IS NOT NULL THEN 'Successfully Updated to DB'
                   ELSE 'No Changes Detected' END AS status, status = 'Successfully Updated to DB' AS modified
    FROM (SELECT unit, process_id, match_id, batch_no, company_code, process_type, base_sku, comp_source_store,
                 comp_sku, from_gpc, has_source, has_match, min(position) FILTER (differs IS NULL) AS first_unknown,
                 min(position) FILTER (differs) AS first_differing
          FROM cells GROUP BY ALL)),
copies AS (
    SELECT c.*, status, modified, modified AND writes AS written
    FROM cells c JOIN outcomes o ON o.unit = c.unit AND o.match_id IS NOT DISTINCT FROM c.match_id WHERE is_copy),
endings AS (
    SELECT r.request_id, r.process_id,
           CASE WHEN verdict = 'unknown_tenant' THEN ['failed', 'Unknown company_code']
                WHEN verdict = 'no_keys' THEN ['failed', 'No Keys Received']
                WHEN h.unit NOT IN (SELECT unit FROM listings) THEN ['completed', 'No Matches retrieved for processing']
                WHEN verdict = 'unknown_type' THEN ['processing', r.status_comments]
                WHEN h.update_level = 'competitor' THEN ['completed', 'successfully processed the request']
                ELSE [if(starts_with(status, 'Error'), 'failed', 'completed'), status] END AS ending,
           (SELECT count(*) FROM outcomes every WHERE every.unit = r.unit AND every.modified) AS modified_matches
    FROM pending r JOIN processes h ON h.unit = r.unit
    LEFT JOIN outcomes o ON o.unit = r.unit AND o.match_id IS NOT DISTINCT FROM r.match_id)"""


UPDATE_QUEUE_CLAIM_ORDER = f"""WITH {_process_ctes("process_id")}
SELECT process_id, row_number() OVER (ORDER BY ingested_timestamp, process_id) AS claim_rank,
       {utc("ingested_timestamp")} AS oldest_timestamp, company_code, pending_rows, verdict
FROM processes"""

UPDATE_REQUEST_LISTINGS = f"""WITH {_listing_ctes("process_id")}
SELECT process_id, match_id, request_id, base_source_store, base_sku, comp_source_store, comp_sku, batch_no,
       total_batches
FROM listings"""

_OUTPUT_COLUMNS = (
    "comp_title",
    "comp_brand",
    "comp_price",
    "comp_size",
    "comp_uom",
    "comp_pack_size",
)
_MERGED_COLUMNS_SQL = ", ".join(
    f"if(map_contains(new, '{name}'), new['{name}'], {name}) AS {name}"
    for name in _OUTPUT_COLUMNS
)

UPDATE_MERGED_MATCHES = f"""WITH {listing_outcome_ctes()},
last_writes AS (
    SELECT match_id, map_from_entries(list((column_name, candidate))) AS new
    FROM (SELECT * FROM copies WHERE written QUALIFY row_number() OVER (
              PARTITION BY match_id, column_name ORDER BY ingested_timestamp DESC, process_id DESC) = 1)
    GROUP BY match_id)
SELECT match_id, {_MERGED_COLUMNS_SQL},
       (SELECT count(*) FROM outcomes o WHERE o.match_id = m.match_id AND modified) AS modifying_processes
FROM product_matches m LEFT JOIN last_writes USING (match_id)"""

# The appended audit rows, excluding their IDs and JSON documents, whose exact format is unspecified.
APPENDED_AUDIT_FIELDS = f"""WITH {listing_outcome_ctes()}
SELECT 'match_update_processor - ' || process_id AS updated_by, match_id, company_code,
       if(from_gpc, 'GPC_SYNC', 'PRICING_PARQUET_SYNC') AS updated_reason, 'update' AS update_action, base_sku,
       comp_sku, comp_source_store,
       (SELECT coalesce(string_agg(DISTINCT column_name, ',' ORDER BY column_name), '') FROM copies c
        WHERE c.unit = o.unit AND c.match_id = o.match_id AND written) AS changed_columns
FROM outcomes o WHERE modified"""

UPDATE_REPORT_ROWS = f"""WITH {listing_outcome_ctes()}
SELECT DISTINCT process_id, match_id, column_name, modified, status,
       CASE WHEN modified THEN nullif(stored, '') END AS current_value,
       CASE WHEN written AND candidate <> '' THEN candidate
            WHEN modified AND NOT {is_placeholder("stored")} THEN stored END AS updated_value
FROM copies"""

UPDATE_BATCH_SUMMARY = f"""WITH {listing_outcome_ctes()}
SELECT process_id, batch_no, company_code, process_type, count(*) FILTER (modified) AS success_count,
       count(*) FILTER (NOT modified) AS failed_count, count(*) FILTER (starts_with(status, 'Error')) AS error_count
FROM outcomes GROUP BY ALL"""

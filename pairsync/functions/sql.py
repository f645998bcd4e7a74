"""Shared DuckDB SQL fragments for the reference queries.

Each package's ``sql`` module provides simple, unoptimized reference queries that the tests compare with the Spark
results. Nothing here is shared with the Spark code, so a bug in common logic cannot mask a mismatch.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"

LIVE = (
    "(match_status = 'product_found' AND deleted_by IS NULL AND deleted_date IS NULL)"
)
VERIFIED = (
    "customer_review_state IN ('customer_verified', 'both_customer_manager_verified')"
)

CURRENT_CATALOG = """
current_catalog AS (
    SELECT * FROM catalog_snapshots
    WHERE source_store = company_code || '_' || company_code
    QUALIFY capture_date = max(capture_date) OVER (PARTITION BY company_code))"""

OPEN_BANNERS = """
open_banners AS (
    SELECT company_code, position, banner.*
    FROM (SELECT company_code, unnest(competitor_banners) AS banner,
                 generate_subscripts(competitor_banners, 1) AS position FROM tenants)
    WHERE banner.is_banner_inactive IS NOT TRUE)"""

NEWEST_SNAPSHOTS = """
newest_snapshots AS (
    SELECT *, count(*) OVER (PARTITION BY sku, source_store) AS snapshots FROM gpc_snapshots
    QUALIFY row_number() OVER (PARTITION BY sku, source_store
                               ORDER BY capture_date DESC NULLS LAST, gpc_id DESC) = 1)"""

_TIEBREAK_COLUMNS = """crawled_at upc comp_custom_sku product_title product_description product_url brand category subcategory
    sub_subcategory size uom pack_size model_number dimension effective_price pricing_comp_product_total_size
    pricing_comp_product_total_uom pricing_comp_strength_concentration_size pricing_comp_strength_concentration_uom
    extradetails""".split()

PRICING_ROWS = f"""
delivered AS (
    SELECT DISTINCT * FROM pricing_feed
    QUALIFY rank() OVER (PARTITION BY client ORDER BY feed_year DESC, feed_month DESC, feed_day DESC) = 1),
pricing_rows AS (
    SELECT *, count(*) OVER (PARTITION BY client, base_sku, source_store, sku) AS versions FROM delivered
    WHERE base_sku <> '' AND source_store <> '' AND sku <> ''
    QUALIFY row_number() OVER (PARTITION BY client, base_sku, source_store, sku
                               ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in _TIEBREAK_COLUMNS)}) = 1)"""

# Join clauses from a match ``m`` to its snapshot ``g`` and to its pricing row ``p``.
SNAPSHOT_JOIN = "newest_snapshots g ON g.sku = lower(m.comp_sku) AND g.source_store = m.comp_source_store"
PRICING_ROW_JOIN = """pricing_rows p ON p.client = m.company_code AND p.base_sku = m.base_sku
    AND p.source_store = m.comp_source_store AND p.sku = m.comp_sku"""


def trim(value: str) -> str:
    return f"regexp_replace({value}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(value: str) -> str:
    return f"lower({trim(value)})"


def is_placeholder(value: str) -> str:
    return f"({value} IS NULL OR {normalize_text(value)} IN ('', '-', '_', '0', 'n/a', 'na', 'nan', 'none', 'null', 'undefined'))"


def number(value: str, data_type: str = "DOUBLE") -> str:
    is_number = rf"regexp_full_match({trim(value)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({trim(value)} AS {data_type}) END"


def text_differs(left: str, right: str) -> str:
    return f"(lower(coalesce({left}, '')) <> lower(coalesce({right}, '')))"


def document(value: str) -> str:
    return f"(CASE WHEN json_valid({value}) THEN {value} END)"


def json_object(value: str) -> str:
    return f"(CASE WHEN json_type({document(value)}) = 'OBJECT' THEN {value} END)"


def member(value: str, key: str) -> str:
    return f"json_extract_string({json_object(value)}, '/' || {key})"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def from_epoch(seconds: str) -> str:
    return f"make_timestamp({seconds} * 1000000)"


def split_barcodes(value: str) -> str:
    return f"list_filter(regexp_split_to_array({value}, '{_WHITESPACE_PATTERN}|,'), lambda entry: entry <> '')"


def digits(value: str) -> str:
    return f"(CASE WHEN regexp_full_match({trim(value)}, '[0-9]+') THEN ltrim({trim(value)}, '0') END)"


def digits_agree(left: str, right: str) -> str:
    return f"""(CASE length({left}) - length({right})
        WHEN -1 THEN starts_with({right}, left({left}, -1))
        WHEN 0 THEN starts_with({right}, left({left}, -1))
        WHEN 1 THEN starts_with({left}, left({right}, -1)) ELSE false END)"""

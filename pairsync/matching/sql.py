"""Brute-force DuckDB reference SQL for the matching queries, evaluating every pair and every path."""

from pairsync.functions.sql import (
    CURRENT_CATALOG,
    LIVE,
    NEWEST_SNAPSHOTS,
    OPEN_BANNERS,
    split_barcodes,
    digits,
    digits_agree,
)

UPC_MATCH_CANDIDATES = f"""WITH {CURRENT_CATALOG}, {OPEN_BANNERS}, {NEWEST_SNAPSHOTS},
products AS (
    SELECT company_code, sku AS base_sku, {digits("entry")} AS ours
    FROM (SELECT *, unnest({split_barcodes("upc")}) AS entry FROM current_catalog WHERE is_active AND sku IS NOT NULL)),
listings AS (SELECT source_store AS store_key, sku AS comp_sku, {digits("upc")} AS theirs FROM newest_snapshots)
SELECT company_code, base_sku, store_key AS comp_source_store, comp_sku, bool_or(ours = theirs) AS identical
FROM products p JOIN open_banners b USING (company_code) JOIN listings l USING (store_key)
WHERE length(ours) >= 8 AND length(theirs) >= 8 AND {digits_agree("ours", "theirs")}
  AND NOT EXISTS (
      SELECT 1 FROM product_matches m
      WHERE m.company_code = p.company_code AND lower(m.base_sku) = lower(p.base_sku)
        AND lower(m.comp_source_store) = lower(b.store_key) AND lower(m.comp_sku) = lower(l.comp_sku))
GROUP BY ALL"""

TITLE_MATCH_CANDIDATES = f"""WITH {CURRENT_CATALOG}, {OPEN_BANNERS}, {NEWEST_SNAPSHOTS},
products AS (
    SELECT company_code, sku AS base_sku,
           list_distinct(regexp_extract_all(lower(min(product_title)), '[a-z0-9]+')) AS ours
    FROM current_catalog WHERE sku IS NOT NULL GROUP BY company_code, sku),
listings AS (
    SELECT source_store AS store_key, sku AS comp_sku,
           list_distinct(regexp_extract_all(lower(product_title), '[a-z0-9]+')) AS theirs
    FROM newest_snapshots)
SELECT company_code, base_sku, store_key AS comp_source_store, comp_sku, shared / together AS similarity
FROM (SELECT *, len(list_intersect(ours, theirs)) AS shared, len(ours) + len(theirs) - shared AS together
      FROM products JOIN (SELECT DISTINCT company_code, store_key FROM open_banners) USING (company_code)
      JOIN listings USING (store_key) WHERE len(ours) >= 3 AND len(theirs) >= 3)
WHERE 10 * shared >= 7 * together"""

# ``reach`` holds the shortest path length between every pair of connected products.
_PATHS = f"""
links AS (
    SELECT match_id, company_code, lower(base_sku) AS sku, lower(comp_source_store) AS store,
           lower(comp_sku) AS listing, dense_rank() OVER (ORDER BY company_code, lower(base_sku)) AS product
    FROM product_matches
    WHERE {LIVE} AND match_type = 'exact' AND base_sku <> '' AND comp_source_store <> '' AND comp_sku <> ''),
neighbours AS MATERIALIZED (
    SELECT DISTINCT a.product AS near, b.product AS far FROM links a JOIN links b USING (store, listing)),
reach(start, product, steps) USING KEY (start, product) AS (
    SELECT DISTINCT product, product, 0 FROM links
    UNION ALL
    SELECT DISTINCT r.start, far, r.steps + 1 FROM reach r JOIN neighbours ON near = r.product
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reach seen WHERE seen.start = r.start AND seen.product = far))"""

PRODUCT_CLUSTERS = f"""WITH RECURSIVE {_PATHS}
SELECT match_id, cluster_id, products, listings, tenants
FROM links JOIN (
    SELECT start, min(match_id) AS cluster_id, count(DISTINCT product) AS products,
           count(DISTINCT (store, listing)) AS listings, count(DISTINCT company_code) AS tenants
    FROM reach JOIN links USING (product) GROUP BY start) ON start = product"""

TRANSITIVE_MATCH_CANDIDATES = f"""WITH RECURSIVE {OPEN_BANNERS}, {_PATHS}
SELECT p.company_code, p.sku AS base_sku, l.store AS comp_source_store,
       first(l.listing ORDER BY steps, l.listing) AS comp_sku, 2 * min(steps) + 1 AS hops
FROM (SELECT DISTINCT product, company_code, sku FROM links) p
JOIN reach r ON r.start = p.product JOIN links l ON l.product = r.product
JOIN open_banners b ON b.company_code = p.company_code AND lower(b.store_key) = l.store
GROUP BY ALL HAVING hops > 1"""

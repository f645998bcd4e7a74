"""Test queries on small synthetic datasets against hand-calculated results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal

import pytest

from pairsync.analytics import queries as analytics
from pairsync.catalog import queries as catalog
from pairsync.export import queries as export
from pairsync.matching import queries as matching
from pairsync.refresh import queries as refresh
from tests.support import (
    NOW,
    TODAY,
    crawl,
    match,
    product,
    collect_sorted_rows,
    snapshot,
    tenant,
    write_tables,
)

RIVAL, HOME = "rival_north", "acme_acme"
WORKER = "customer_verified"
BOTH = "both_customer_manager_verified"
HUGE_NUMBER = "1" + "0" * 25

EXAMPLES = {}


def example(query, expected, *columns, **tables):
    """Register the ``expected`` rows for ``query`` run on ``tables``, comparing ``columns`` (all by default)."""
    EXAMPLES[query] = (expected, columns, tables)


def days_before_now(days):
    return NOW - timedelta(days=days)


def day(days_ago):
    return days_before_now(days_ago).date()


def audit_record(audit_id, match_id, days_ago, old, new):
    return dict(
        audit_id=audit_id,
        match_id=match_id,
        updated_timestamp=days_before_now(days_ago),
        old_value=old,
        new_value=new,
    )


def banner(store_key, inactive=None):
    return {"store_key": store_key, "is_banner_inactive": inactive}


example(
    analytics.match_coverage,
    [
        ("acme", "quiet", "Tea", 3, 0, 0, 0.0),
        ("acme", "quiet", None, 1, 0, 0, 0.0),
        ("acme", RIVAL, "Tea", 3, 2, 1, 2 / 3),
        ("acme", RIVAL, None, 1, 0, 0, 0.0),
    ],
    tenants=[
        tenant(
            competitor_banners=[
                banner(RIVAL),
                banner(RIVAL),
                banner("quiet"),
                banner("closed", True),
            ]
        )
    ],
    catalog_snapshots=[
        *(product(sku, category="Tea") for sku in ("P1", "P2", "P3")),
        product("P1", category="Toys"),
        product("P4"),
        product("P5", is_active=False),
        product("P6", capture_date=day(7)),
    ],
    product_matches=[
        match(1),
        match(9, base_sku="P1"),
        match(2, match_type="similar"),
        match(3, active=False),
    ],
)

example(
    analytics.conflicting_matches,
    [
        (1, "several_listings", "acme", 2, 1),
        (1, "shared_listing", "acme", 2, 1),
        (1, "type_conflict", "acme", 2, 1),
        (2, "type_conflict", "acme", 2, 1),
        (3, "shared_listing", "acme", 2, 1),
        (4, "several_listings", "acme", 2, 1),
    ],
    product_matches=[
        match(1),
        match(2, base_sku="p1", comp_sku="L1", match_type="similar"),
        match(3, comp_sku="l1"),
        match(4, base_sku="P1"),
        match(5, base_sku="P1", deleted_by="someone"),
        match(6),
        match(7, base_sku="P6", comp_sku="l6"),
    ],
)

example(
    analytics.review_match_reconcile,
    [
        ("acme", "agrees", 1, 1),
        ("acme", "attributes_differ", 1, 2),
        ("acme", "matches_only", 2, 5),
        ("acme", "pair_differs", 1, 4),
        ("acme", "review_only", 1, 7),
        ("acme", "type_differs", 1, 3),
    ],
    product_matches=[
        match(1, base_title="TEA", comp_size=""),
        *map(match, range(2, 7)),
    ],
    review_matches=[
        match(1, base_title="tea"),
        match(2, base_title=" "),
        match(3, match_type="similar", base_title="x"),
        match(4, match_type="similar", comp_sku=None),
        match(5, deleted_date=NOW),
        match(7),
    ],
)

example(
    analytics.attribute_completeness,
    [
        ("comp_brand", 1, 1, 3, 2, 0.6),
        *(
            (f"comp_{name}", 5, 0, 0, 0, 0.0)
            for name in "category pack_size price size title uom upc url".split()
        ),
    ],
    *"column_name null_count marker_count filled_count distinct_values filled_share".split(),
    product_matches=[
        *(
            match(i, comp_brand=brand)
            for i, brand in enumerate([None, " N/A", "00", "Own", " OWN\t"])
        ),
        match(9, comp_brand="Gone", deleted_date=NOW),
    ],
)


def reviewed_match(match_id, hours_to_review, **overrides):
    dates = {
        "match_date": int(NOW.timestamp() - 3600 * hours_to_review),
        "customer_verified_date": NOW,
    }
    return match(match_id, **{"customer_review_state": WORKER, **dates, **overrides})


example(
    analytics.review_progress_rollup,
    [
        (0, None, None, None, 4, 3, 2, 1.5),
        (1, "acme", None, None, 4, 3, 2, 1.5),
        (2, "acme", RIVAL, None, 4, 3, 2, 1.5),
        (3, "acme", RIVAL, "exact", 3, 2, 1, 0.25),
        (3, "acme", RIVAL, None, 1, 1, 1, 10.0),
    ],
    review_matches=[
        reviewed_match(1, -1, tpvr_worker=""),
        reviewed_match(2, 1.5, customer_review_state=BOTH, tpvr_manager="m"),
        reviewed_match(3, 99, customer_review_state="unverified"),
        reviewed_match(4, 10, match_type=None),
        reviewed_match(5, 99, deleted_date=NOW),
    ],
)

# The three price ratios are 1/2, 8 and 2, whose geometric mean is 2.
example(
    analytics.competitor_price_index,
    [("acme", RIVAL, None, 3, 1, pytest.approx(200))],
    product_matches=[*map(match, (1, 2, 3, 4)), match(5, base_sku="P1", comp_sku="l1")],
    catalog_snapshots=[
        product(sku, effective_price=Decimal(price))
        for sku, price in (
            ("P1", 4),
            ("P1", 9),
            ("P1", 0),
            ("P2", 1),
            ("P3", 5),
            ("P4", 5),
        )
    ],
    pricing_feed=[
        crawl(i, effective_price=price)
        for i, price in enumerate(["2", " 8.0", "10", "$4"], 1)
    ],
)


def offer(match_id, price, size="1", **overrides):
    size_fields = {"normalized_comp_uom": "g", "normalized_comp_total_size": size}
    return match(
        match_id, **{"base_sku": "P", "comp_price": price, **size_fields, **overrides}
    )


example(
    analytics.cheapest_unit_offers,
    [
        ("g", 1, 1, 0.000001),
        ("g", 2, 3, 0.666667),
        ("g", 3, 4, 0.666667),
        ("ml", 1, 8, 5e24),
    ],
    *"normalized_comp_uom offer_rank match_id unit_price".split(),
    product_matches=[
        offer(1, "1", "2000000"),
        offer(2, "0.1", comp_sku="l1"),
        offer(3, "0.6666674"),
        offer(4, "2", "3", match_type="equivalent"),
        offer(5, "1"),
        offer(6, "0.2", match_type="similar"),
        offer(7, "1", "0"),
        offer(8, HUGE_NUMBER, "2", normalized_comp_uom="ml"),
    ],
)

# The median is 0.3, so 0.1 and 0.9 fall exactly on the outlier thresholds.
example(
    analytics.suspect_match_prices,
    [(0, "acme", "P", 0.09, 0.3, 6, "low"), (5, "acme", "P", 1e25, 0.3, 6, "high")],
    product_matches=[
        *(
            offer(i, price)
            for i, price in enumerate(
                ["0.09", "0.1", "0.2", "0.4", "0.9", HUGE_NUMBER, "call"]
            )
        ),
        offer(8, "1", base_sku="few"),
        offer(9, "99", base_sku="few"),
    ],
)

example(
    analytics.daily_price_series,
    [
        (day(8), 2.0, 0, 2.0),
        *((day(7 - days_stale), 5.0, days_stale, 2.0) for days_stale in range(6)),
        (day(1), 5.0, 6, 5.0),
        (TODAY, 9.0, 0, 5.0),
    ],
    *"price_date price days_stale week_low".split(),
    pricing_feed=[
        crawl(1, crawled_at=days_before_now(days), effective_price=price)
        for days, price in (
            (8.5, "1"),
            (8, "3"),
            (8, "2"),
            (7, "5"),
            (3, "-1"),
            (0, "9"),
        )
    ],
)

example(
    analytics.audit_attribute_history,
    [
        ("a", "t", 1, "x", "y", days_before_now(3), days_before_now(2), False, False),
        ("c", "t", 1, "y", "x", days_before_now(2), days_before_now(1), False, True),
        ("d", "t", 1, None, None, days_before_now(1), None, True, False),
    ],
    match_audit=[
        audit_record("a", 1, 3, '{"t": "x"}', '{"t": "y", "n": 1}'),
        audit_record("b", 1, 3, '{"t": "x"}', '{"t": "y", "n": 1}'),
        audit_record("c", 1, 2, '{"t": "y"}', '{"t": "overruled", "t": "x"}'),
        audit_record("d", 1, 1, '{"t": 5}', '{"t": null}'),
        audit_record("e", None, 1, "{}", '{"t": "x"}'),
    ],
)

example(
    analytics.matches_as_of,
    [(1, "Then", None, "9", None, 2), (2, "Kept", None, None, None, 0)],
    product_matches=[
        match(1, comp_title="Now", comp_brand="Now", comp_price="9"),
        match(2, comp_title="Kept"),
    ],
    match_audit=[
        audit_record("a", 1, 30, '{"comp_price": "before the moment"}', "{}"),
        audit_record(
            "b", 1, 9, '{"comp_title": "overruled", "comp_title": "Then"}', "{}"
        ),
        audit_record("c", 1, 8, '{"comp_title": "Between", "comp_brand": null}', "{}"),
    ],
)

CATALOG_SNAPSHOTS = [
    *(
        product("steady", capture_date=day(days), list_price=Decimal(1))
        for days in (14, 7)
    ),
    product("steady", reg_price=Decimal(2), list_price=Decimal(1), product_title="New"),
    *(product("away", capture_date=day(days), is_active=None) for days in (14, 0)),
    product(None),
]

example(
    catalog.catalog_history,
    [
        ("acme", HOME, "away", day(14), day(7), None, None, False),
        ("acme", HOME, "away", TODAY, None, None, None, False),
        ("acme", HOME, "steady", day(14), TODAY, None, 1, True),
        ("acme", HOME, "steady", TODAY, None, "New", 2, True),
    ],
    catalog_snapshots=CATALOG_SNAPSHOTS,
)

example(
    catalog.catalog_snapshot_delta,
    [
        ("acme", HOME, "away", day(7), "removed", None, None, False, None, False),
        ("acme", HOME, "away", TODAY, "added", None, None, None, False, False),
        ("acme", HOME, "steady", TODAY, "changed", 1, 2, True, True, True),
    ],
    catalog_snapshots=CATALOG_SNAPSHOTS,
)

example(
    catalog.catalog_size_sync,
    [
        (2, "base_total_size", "acme", "1", "250000000000"),
        (3, "base_total_size", "acme", None, "9"),
    ],
    tenants=[tenant(total_size_from_size_and_pack=True)],
    catalog_snapshots=[
        product("P1", size="0.333333333", pack_size="3"),
        product("P2", size="2.5 oz", pack_size="100000000000"),
        *(product("P3", size=size, pack_size="3") for size in ("3", "10", "none")),
    ],
    product_matches=[
        match(1, base_pack_size="3", base_total_size="0.9999999990"),
        match(2, base_pack_size="100000000000", base_total_size="1"),
        match(3, base_pack_size="3"),
    ],
)


def verified(match_id, tenant_code, review_state, **overrides):
    dates = {"customer_verified_date": days_before_now(1), "manager_verified_date": NOW}
    return match(
        match_id, tenant_code, customer_review_state=review_state, **dates, **overrides
    )


example(
    export.export_review_states,
    [
        (1, "acme", "Manager Verified", None, None, None),
        (2, "acme", "disputed", None, None, None),
        (3, "labels", "Worker Verified Reference", "2025-01-05 22:00", None, None),
        (4, "labels", "Manager Verified", "2025-01-06 22:00", None, None),
        (5, "queue", "Worker Verified", None, "2025-01-05", None),
        (6, "queue", "Manager Verified", None, "2025-01-05", "2025-01-06"),
        (7, "queue", "Unverified", None, None, None),
    ],
    tenants=[
        tenant(),
        tenant(
            "labels",
            {"reference_review_state_enabled": True},
            verification_queue_enabled=True,
        ),
        tenant("queue", verification_queue_enabled=True),
    ],
    product_matches=[
        verified(1, "acme", BOTH, match_type="reference"),
        verified(2, "acme", "disputed"),
        verified(3, "labels", WORKER, match_type="reference"),
        verified(4, "labels", BOTH),
        verified(5, "queue", BOTH),
        verified(6, "queue", BOTH, tpvr_worker_choice="verify_match"),
        verified(7, "queue", "unverified"),
        verified(8, "unknown", WORKER),
    ],
)

example(
    export.export_dropped_matches,
    [
        (1, "off", "tenant_off", None),
        (2, "acme", "not_found", None),
        (3, "acme", "deleted", None),
        (4, "acme", "match_type", None),
        (5, "acme", "base_store", None),
        (6, "acme", "competitor", None),
        (7, "acme", "not_in_catalog", None),
        (9, "acme", "duplicate", 8),
    ],
    tenants=[tenant(), tenant("off", features=[])],
    catalog_snapshots=[product("P7", capture_date=day(7)), product("P8")],
    product_matches=[
        match(1, "off", match_status=None),
        match(2, match_status=None, deleted_date=NOW),
        match(3, base_sku="P8", comp_sku=None, deleted_date=NOW),
        match(4, match_type="Exact"),
        match(5, base_source_store="acme_outlet"),
        match(6, comp_source_store=None),
        match(7),
        *(
            match(
                match_id, base_sku="P8", comp_sku=None, deleted_by="only half deleted"
            )
            for match_id in (8, 9)
        ),
    ],
)

FLATTEN_ATTRIBUTES_CONFIG = {
    "additional_columns": ["base_custom_attributes"],
    "custom_attributes": {"base_keys": ["a", "keep"]},
}

example(
    export.export_custom_attributes,
    [("a", "2"), ("keep", "x")],
    "attribute_name",
    "attribute_value",
    tenants=[tenant(export_config=FLATTEN_ATTRIBUTES_CONFIG)],
    product_matches=[
        match(1, base_custom_attributes='{"a": "1", "a": "2", "keep": "x"}')
    ],
)

SIZE_CANDIDATES = {
    "title": {"size": "n/a", "uom": " oz "},
    "size_attribute": {"size": "12"},
    "item_weight": {"size": "3"},
}

example(
    refresh.pack_size_precedence,
    [
        (1, "gpc", "12", "oz", "12", "oz"),
        (1, "pricing", "12", "oz", "12", "oz"),
        (2, "pricing", None, None, " 7", None),
    ],
    tenants=[
        tenant(pack_size_store_family="north"),
        tenant("other", pack_size_store_family="NORTH"),
    ],
    product_matches=[match(1), match(2), match(3, "other", comp_sku="l1")],
    gpc_snapshots=[
        snapshot(1, size="1", extra_details={"all_pack_sizes": SIZE_CANDIDATES})
    ],
    pricing_feed=[
        crawl(
            1,
            size="1",
            extradetails=json.dumps({"all_pack_sizes": json.dumps(SIZE_CANDIDATES)}),
        ),
        crawl(
            2, size=" 7", extradetails=json.dumps({"all_pack_sizes": SIZE_CANDIDATES})
        ),
    ],
)

example(
    refresh.source_disagreement,
    [(RIVAL, "brand", 4, 3, 1, 1)],
    product_matches=[
        match(i, comp_brand=brand)
        for i, brand in enumerate(["x", " A", "b", "neither", "a"])
    ],
    gpc_snapshots=[snapshot(i, brand="a") for i in range(5)],
    pricing_feed=[
        crawl(i, brand=brand) for i, brand in enumerate(["A ", "B", "B", "B", "n/a"])
    ],
)

example(
    matching.upc_match_candidates,
    [
        ("acme", "P1", RIVAL, "l1", True),
        ("acme", "P1", RIVAL, "l2", False),
        ("acme", "P1", RIVAL, "l3", False),
    ],
    tenants=[tenant()],
    catalog_snapshots=[
        product("P1", upc="1234567, 00123456789"),
        product("P2", upc="123456789", is_active=False),
    ],
    gpc_snapshots=[
        *(
            snapshot(i, upc=upc)
            for i, upc in enumerate(
                [" 0123456789", "123456780", "12345670", "12345678900"], 1
            )
        ),
        snapshot(5, upc="1234567"),
        snapshot(6, upc="123456789"),
        snapshot(7, upc="123456789", source_store="elsewhere"),
    ],
    product_matches=[match(6, base_sku="p1", comp_sku="L6", deleted_date=NOW)],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_example(query, data_dir):
        _, columns, tables = EXAMPLES[query]
        return collect_sorted_rows(
            query(spark, write_tables(data_dir, **tables)), *columns
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(run_example, query, tmp_path_factory.mktemp("example"))
            for query in EXAMPLES
        }


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert results[query].result() == EXAMPLES[query][0]


def test_duplicate_custom_attribute_keys_preserve_other_attributes(spark, tmp_path):
    attributes_json = '{"keep": "x", "comp_strength_concentration": "1", "comp_strength_concentration": "10"}'
    data = write_tables(
        tmp_path,
        product_matches=[match(1, comp_custom_attributes=attributes_json)],
        gpc_snapshots=[snapshot(1, pharmacy={"strength_concentration": "10"})],
        pricing_feed=[crawl(1, pricing_comp_product_total_size="5")],
    )
    assert collect_sorted_rows(refresh.gpc_custom_attributes(spark, data)) == []
    merged = {
        row[1]: row[2]
        for row in collect_sorted_rows(refresh.pricing_custom_attributes(spark, data))
        if row[2]
    }
    assert merged == {
        "keep": "x",
        "comp_strength_concentration": "10",
        "comp_product_total_size": "5",
    }

"""Tests for the catalog sync job: outputs, idempotency, restarts and tenant failure isolation."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from pairsync.catalog import reports, sync
from pairsync.catalog.active_flags import apply_flag_changes, flag_changes
from pairsync.catalog.families import resolve_family_roots
from pairsync.jobs.catalog_sync import (
    CHANGE_LOG_TABLES,
    FLAG_LOG_TABLE,
    catalog_versions,
    logged_changes,
)
from pairsync.jobs.registry import run_job
from pairsync.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    TODAY,
    append_parquet_file,
    collect_by_key,
    csv_files,
    match,
    create_warehouse,
    product,
    collect_sorted_rows,
    table,
    tenant,
)

AUDIT_NOTE = "match_update_by_catalog_processor: 2025-01-06T22:00:00.000Z"
DAY_PARTITION = "company_code=acme/year=2025/month=01/day=06"

TABLES = {
    "tenants": [
        tenant(),
        tenant("done", synced_capture_date=TODAY),
        tenant("off", catalog_syncup_process=None),
    ],
    "catalog_snapshots": [
        product("P1", product_title="Last week", capture_date=date(2024, 12, 30)),
        product(
            "P1", product_title="New", brand="BRAND", effective_price=Decimal("4.50")
        ),
        product("P1", product_title="Newer", brand="BRAND"),
        product("P4", "done", product_title="New"),
        product("P5", "off", product_title="New"),
    ],
    "product_matches": [
        match(
            1, base_title="Old", base_brand="Brand", base_price="$4.5", base_url="stale"
        ),
        match(2, base_sku="P1", base_title="Old", deleted_by="someone"),
        match(3, base_sku="P1", base_title="Old", base_source_store="acme_outlet"),
        match(4, "done", base_title="Old"),
        match(5, "off", base_title="Old"),
    ],
    "review_matches": [
        match(
            3,
            base_sku="P1",
            base_brand="brand",
            base_price="4.5",
            base_source_store="acme_outlet",
        ),
        match(6, is_catalog_active=True),
    ],
}


def read_report_files(warehouse, name):
    return csv_files(*warehouse.folders(name).values())


def snapshot_outputs(warehouse):
    table_names = (
        "product_matches",
        "review_matches",
        *CHANGE_LOG_TABLES.values(),
        FLAG_LOG_TABLE,
    )
    tables = [collect_sorted_rows(warehouse.read(name)) for name in table_names]
    report_files = [
        {
            partition: sorted(records)
            for partition, records in read_report_files(warehouse, name).items()
        }
        for name in (reports.CHANGE_REPORT, reports.FLAG_REPORT, reports.SUMMARY_REPORT)
    ]
    return tables, report_files, collect_sorted_rows(catalog_versions(warehouse))


@pytest.fixture(scope="module")
def synced(spark, tmp_path_factory):
    warehouse = create_warehouse(spark, tmp_path_factory.mktemp("sync"), **TABLES)
    run_job("catalog-sync", warehouse, NOW).raise_unless_succeeded()
    return warehouse


def test_updates_only_changed_columns_of_in_scope_matches(spark, synced):
    expected = collect_by_key(
        table(spark, "product_matches", TABLES["product_matches"]), "match_id"
    )
    expected[1] |= {"base_title": "New", "base_url": None, "internal_notes": AUDIT_NOTE}
    assert collect_by_key(synced.read("product_matches"), "match_id") == expected


def test_syncs_review_queue_across_stores_and_sets_active_flags(synced):
    actual = collect_sorted_rows(
        synced.read("review_matches"),
        "match_id",
        "base_title",
        "is_catalog_active",
        "internal_notes",
    )
    assert actual == [(3, "New", True, AUDIT_NOTE), (6, None, False, None)]


def test_writes_reports_and_catalog_versions(synced):
    changes = read_report_files(synced, reports.CHANGE_REPORT)
    assert changes[f"{DAY_PARTITION}/target_table=tpvr"] == [
        [
            "match_id",
            "column_name",
            "base_sku",
            "comp_source_store",
            "old_value",
            "new_value",
        ],
        ["3", "base_title", "P1", "rival_north", "", "New"],
    ]
    assert {
        partition: records[1]
        for partition, records in read_report_files(
            synced, reports.SUMMARY_REPORT
        ).items()
    } == {
        f"{DAY_PARTITION}/target_table=matches": ["2", "1", "1", "0", "0", "0", "0"],
        f"{DAY_PARTITION}/target_table=tpvr": ["1", "1", "0", "0", "0", "1", "1"],
    }
    assert len(read_report_files(synced, reports.FLAG_REPORT)[DAY_PARTITION]) == 3
    assert collect_sorted_rows(catalog_versions(synced)) == [
        ("acme", TODAY),
        ("done", TODAY),
    ]


def test_rerun_is_noop_and_force_reprocesses_synced_tenants(synced):
    warehouse = synced.reopened()
    assert run_job("catalog-sync", warehouse, NOW).version == synced.version
    run_job("catalog-sync", warehouse, NOW, force=True).raise_unless_succeeded()
    assert collect_sorted_rows(
        logged_changes(warehouse, synced.version), "match_id", "new_value"
    ) == [(4, "New")]
    assert (
        collect_sorted_rows(warehouse.read_since(FLAG_LOG_TABLE, synced.version)) == []
    )


@pytest.mark.parametrize("last_step", ["product_matches", "review_matches"])
def test_restart_produces_same_output_as_uninterrupted_run(
    spark, tmp_path, synced, last_step
):
    interrupted = create_warehouse(spark, tmp_path, **TABLES)
    assert (
        run_job("catalog-sync", interrupted, NOW, lambda step: step == last_step).status
        == "stopped"
    )
    restarted = interrupted.reopened()
    assert collect_sorted_rows(catalog_versions(restarted)) == [("done", TODAY)]
    run_job("catalog-sync", restarted, NOW).raise_unless_succeeded()
    assert snapshot_outputs(restarted) == snapshot_outputs(synced)


def test_corrupt_catalog_does_not_block_other_tenants(spark, tmp_path):
    data_dir = tmp_path / "data"
    append_parquet_file(data_dir, "tenants", [tenant(), tenant("broken")])
    append_parquet_file(data_dir, "product_matches", [match(1), match(2, "broken")])
    append_parquet_file(data_dir, "review_matches", [])
    catalog = [
        product("P1", product_title="New"),
        product("P2", "broken", product_title="New"),
    ]
    table(spark, "catalog_snapshots", catalog).write.partitionBy(
        "company_code"
    ).parquet(f"{data_dir}/catalog_snapshots.parquet")
    # Add a deliberately corrupt file to one tenant's partition.
    Path(
        data_dir, "catalog_snapshots.parquet/company_code=broken/zz.parquet"
    ).write_bytes(b"not parquet at all")

    warehouse = Warehouse(spark, str(data_dir), str(tmp_path / "warehouse"))
    result = run_job("catalog-sync", warehouse, NOW)
    assert (result.status, result.failed_tenants) == ("failed", ("broken",))
    assert collect_sorted_rows(
        warehouse.read("product_matches"), "match_id", "base_title"
    ) == [(1, "New"), (2, None)]
    assert collect_sorted_rows(catalog_versions(warehouse)) == [("acme", TODAY)]


def test_table_without_flag_column_is_unchanged(spark):
    matches_df = table(spark, "product_matches", [match(1)])
    changes_df = flag_changes(
        matches_df, table(spark, "catalog_snapshots", [product("P1")])
    )
    assert collect_sorted_rows(changes_df) == []
    assert apply_flag_changes(matches_df, changes_df) is matches_df


def test_resolve_family_roots_handles_deep_hierarchies_cycles_and_missing_parents(
    spark,
):
    chain = [
        product(f"c{depth}", parent_sku=f"c{max(depth - 1, 0)}") for depth in range(70)
    ]
    parent_by_sku = {
        "a": "b",
        "b": "c",
        "c": "a",
        "tail": "a",
        "orphan": "gone",
        "grandchild": "orphan",
    }
    edge_cases = [
        product(sku, parent_sku=parent) for sku, parent in parent_by_sku.items()
    ]
    catalog_df = table(
        spark,
        "catalog_snapshots",
        [*chain, *edge_cases, product("x", "other", parent_sku="c5")],
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            resolve_family_roots(catalog_df), "sku", "root_sku", "depth", "status"
        )
    } == {
        **{f"c{depth}": ("c0", depth, "ok") for depth in range(70)},
        **dict.fromkeys(["a", "b", "c", "tail"], (None, None, "loop")),
        "orphan": ("gone", 1, "dangling"),
        "grandchild": ("gone", 2, "dangling"),
        "x": ("c5", 1, "dangling"),
    }


def test_skips_parsing_when_stored_price_string_is_unchanged(
    spark, tmp_path, monkeypatch
):
    def parse_amount_or_raise(column):
        is_stored_price = (col(column) == "4.50") & (column == "base_price")
        return when(is_stored_price, raise_error(lit("parsed"))).otherwise(
            sync.amount(column)
        )

    monkeypatch.setitem(
        sync._COMPARISON_NORMALIZERS, sync.NUMERIC, parse_amount_or_raise
    )
    prices = dict.fromkeys(
        ["effective_price", "reg_price", "list_price"], Decimal("4.50")
    )
    matches = [
        match(index, base_sku="P1", base_price=price)
        for index, price in enumerate(["4.50", "$4.5", "5", None])
    ]
    tables = {
        "tenants": [tenant()],
        "catalog_snapshots": [product("P1", **prices)],
        "product_matches": matches,
    }
    run_job(
        "catalog-sync", warehouse := create_warehouse(spark, tmp_path, **tables), NOW
    ).raise_unless_succeeded()
    actual = collect_sorted_rows(
        warehouse.read("product_matches"), "match_id", "base_price"
    )
    assert actual == [(0, "4.50"), (1, "$4.5"), (2, "4.50"), (3, "4.50")]

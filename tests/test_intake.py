"""Tests that intake merges source inserts, updates and deletes while preserving updates and inserts made by jobs."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from pairsync import match_tables
from pairsync.export.changes import read_exported_values
from pairsync.ingestion.submission import SUBMITTED_TABLE
from pairsync.jobs.accept_suggestions import ORIGINS_TABLE
from pairsync.jobs.catalog_sync import VERSIONS_TABLE
from pairsync.jobs.registry import run_job
from pairsync.match_tables import INTAKE_LOG_TABLE, MAX_SOURCE_ID, MatchIdConflictError
from tests.awkward_tables import generate_edge_case_tables, mutate_matches
from tests.support import (
    NOW,
    TODAY,
    append_parquet_file,
    collect_by_key,
    delivered,
    ingestion_request,
    corrupt_files,
    match,
    create_warehouse,
    product,
    collect_sorted_rows,
    run,
    snapshot,
    suggestion,
    tenant,
    update_request,
    update_match_columns,
)

FIRST_GENERATED_ID = MAX_SOURCE_ID + 1


def approvals(*suggestion_ids):
    return [
        {"suggestion_id": suggestion_id, "success": True}
        for suggestion_id in suggestion_ids
    ]


def test_source_changes_propagate_to_next_export(spark, tmp_path):
    match_ids = range(1, 7)
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant()],
        catalog_snapshots=[product(f"P{i}", product_title="Synced") for i in match_ids],
        product_matches=[match(i, comp_title="Old") for i in match_ids[:5]],
        gpc_snapshots=[snapshot(i, product_title="Updated") for i in match_ids],
        update_requests=[update_request(1, i, ["comp_title"]) for i in match_ids[:5]],
    )
    run("catalog-sync", warehouse)
    run("match-update", warehouse)
    edits = {
        1: {"active": False},
        2: {"comp_sku": "fixed"},
        4: {"comp_title": None},
        5: {"base_title": "By hand"},
    }
    delivery = [
        match(i, comp_title="Old") | edits.get(i, {}) for i in match_ids if i != 3
    ]
    next_warehouse = delivered(warehouse, tmp_path, delivery)
    run("match-export", next_warehouse)

    exported_df = read_exported_values(
        next_warehouse, TODAY, ["active", "comp_sku", "base_title", "comp_title"]
    ).drop("company_code")
    assert collect_sorted_rows(exported_df) == [
        (1, "false", "l1", "Synced", "Updated"),
        (2, "true", "fixed", "Synced", "Updated"),
        (4, "true", "l4", "Synced", None),
        (5, "true", "l5", "By hand", "Updated"),
        (6, "true", "l6", None, "Old"),
    ]
    assert collect_sorted_rows(
        next_warehouse.read(INTAKE_LOG_TABLE),
        "match_id",
        "change_kind",
        "edited",
        "overruled",
    ) == [
        (1, "edited", ["active"], []),
        (2, "edited", ["comp_sku"], []),
        (3, "removed", [], []),
        (4, "edited", ["comp_title"], ["comp_title"]),
        (5, "edited", ["base_title"], ["base_title"]),
        (6, "added", [], []),
    ]


def test_interleaved_deliveries_and_writes_match_reference_three_way_merge(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(match_tables, "ROWS_PER_BUCKET", 20)
    rng, source_rows = (
        random.Random(3),
        generate_edge_case_tables(seed=3)["product_matches"][:300],
    )
    warehouse, expected = create_warehouse(
        spark, tmp_path, product_matches=source_rows
    ), {row["match_id"]: row for row in source_rows}
    # Both timestamps map to the same local time in the test time zone (DST overlap).
    timestamps = [datetime(2024, 11, 3, hour, 30, 0, 1, UTC) for hour in (8, 9)]
    values_by_column = {
        "active": [True, False],
        "comp_title": ["Tea", ""],
        "updated_manager_verified_date": timestamps,
    }
    for codes in (["aa", ""], ["bb", "c c/é'*"], ["aa", "dd"]):
        sampled_rows = [
            row
            for row in expected.values()
            if row["company_code"] in codes and rng.random() < 0.7
        ]
        updated_rows = [
            row
            | {
                column: rng.choice([*values, None])
                for column, values in values_by_column.items()
            }
            for row in sampled_rows
        ]
        update_match_columns(warehouse, updated_rows, values_by_column)
        expected |= {row["match_id"]: row for row in updated_rows}

        previous_by_id, source_rows = {
            row["match_id"]: row for row in source_rows
        }, mutate_matches(rng, source_rows)
        edits = {
            row["match_id"]: row.items()
            - previous_by_id.get(row["match_id"], {}).items()
            for row in source_rows
        }
        expected = {
            match_id: expected.get(match_id, {}) | dict(changes)
            for match_id, changes in edits.items()
        }
        warehouse = delivered(warehouse, tmp_path, source_rows)
        run("match-intake", warehouse)
        stored_df = warehouse.read("product_matches")
        assert (
            stored_df.count() == len(expected)
            and collect_by_key(stored_df, "match_id") == expected
        )


def test_replayed_delivery_does_not_revert_writes_or_restore_deleted_matches(
    spark, tmp_path
):
    warehouse = create_warehouse(
        spark, tmp_path, product_matches=[match(1), match(2, "gone")]
    )
    update_match_columns(
        warehouse,
        [match(1, comp_title="First"), match(2, "gone", comp_title="First")],
        ["comp_title"],
    )
    delivery = [match(1, comp_title="Edited")]
    run("match-intake", warehouse := delivered(warehouse, tmp_path, delivery))
    update_match_columns(warehouse, [match(1, comp_title="Second")], ["comp_title"])
    partitions = warehouse.partitions("product_matches")

    run("match-intake", warehouse := delivered(warehouse, tmp_path, delivery))
    assert collect_sorted_rows(
        warehouse.read("product_matches"), "match_id", "comp_title"
    ) == [(1, "Second")]
    assert warehouse.partitions("product_matches") == partitions and list(
        partitions
    ) == [("acme", "0")]
    assert warehouse.read(INTAKE_LOG_TABLE).count() == 2


def test_reads_only_new_files(spark, tmp_path, written_plans):
    warehouse = create_warehouse(spark, tmp_path, product_matches=[match(1)])
    update_match_columns(warehouse, [match(1, comp_title="Written")], ["comp_title"])
    corrupt_files(warehouse.read_input("product_matches").inputFiles())
    run("match-intake", reopened_warehouse := warehouse.reopened())
    assert reopened_warehouse.version == warehouse.version

    append_parquet_file(warehouse.data_dir, "product_matches", [match(2)])
    run("match-intake", warehouse := warehouse.reopened())
    assert collect_sorted_rows(
        warehouse.read_since("product_matches", 0), "match_id", "comp_title"
    ) == [(1, "Written"), (2, None)]
    assert "GreaterThanOrEqual(match_id,2)" in "".join(written_plans)


def test_skips_processed_file_even_when_listed_first(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path, product_matches=[match(1)])
    (old_file,) = tmp_path.glob("data/product_matches.parquet/*")
    old_file = old_file.rename(old_file.with_name("0.parquet"))
    update_match_columns(warehouse, [match(1, comp_title="Written")], ["comp_title"])
    corrupt_files([str(old_file)])
    append_parquet_file(warehouse.data_dir, "product_matches", [match(2)])
    run("match-intake", warehouse := warehouse.reopened())
    assert collect_sorted_rows(
        warehouse.read_since("product_matches", 0), "match_id", "comp_title"
    ) == [(1, "Written"), (2, None)]


def test_empty_delivery_deletes_all_except_job_inserted_matches(spark, tmp_path):
    warehouse = create_warehouse(
        spark,
        tmp_path,
        product_matches=[match(1)],
        match_suggestions=[suggestion(2)],
        ingest_replies=approvals(2),
    )
    run("accept-suggestions", warehouse)
    run("match-intake", warehouse := delivered(warehouse, tmp_path, []))
    assert collect_sorted_rows(warehouse.read("product_matches"), "match_id") == [
        (FIRST_GENERATED_ID,)
    ]


def test_schema_evolution_adds_new_source_column(spark, tmp_path):
    warehouse = create_warehouse(
        spark, tmp_path, product_matches=[match(1), match(2, "other")]
    )
    update_match_columns(
        warehouse,
        [match(1, comp_title="Written"), match(2, "other", comp_title="Written")],
        ["comp_title"],
    )
    tagged_df = warehouse.read_input("product_matches").withColumn(
        "tags", expr("IF(match_id = 1, array('a'), NULL)")
    )
    tagged_df.write.parquet(f"{tmp_path}/tagged")
    run(
        "match-intake",
        warehouse := warehouse.reopened(product_matches=f"{tmp_path}/tagged"),
    )
    actual = collect_sorted_rows(
        warehouse.read("product_matches"), "match_id", "comp_title", "tags"
    )
    assert actual == [(1, "Written", ["a"]), (2, "Written", None)]


def test_source_and_generated_ids_coexist_and_id_conflict_fails(spark, tmp_path):
    warehouse = create_warehouse(
        spark,
        tmp_path,
        product_matches=[match(3)],
        match_suggestions=[suggestion(9, TODAY - timedelta(days=1)), suggestion(8)],
        ingest_replies=approvals(8, 9),
    )
    run("accept-suggestions", warehouse, before=str(TODAY))
    for code in ("acme", "never stored"):
        conflicting_warehouse = delivered(
            warehouse, tmp_path, [match(4), match(FIRST_GENERATED_ID, code)]
        )
        result = run_job("match-intake", conflicting_warehouse, NOW)
        assert (
            isinstance(result.error, MatchIdConflictError)
            and result.version == warehouse.version
        )

    warehouse = delivered(
        warehouse,
        tmp_path,
        [match(4, match_type="similar"), match(5, base_sku="P9", comp_sku="l9")],
    )
    run("accept-suggestions", warehouse)
    assert collect_sorted_rows(
        warehouse.read("product_matches"), "match_id", "base_sku", "match_type"
    ) == [
        (4, "P4", "similar"),
        (5, "P9", "exact"),
        (FIRST_GENERATED_ID, "P9", "exact"),
        (FIRST_GENERATED_ID + 1, "P8", "exact"),
    ]
    assert collect_sorted_rows(
        warehouse.read(ORIGINS_TABLE), "match_id", "suggestion_id"
    ) == [(FIRST_GENERATED_ID, 9), (FIRST_GENERATED_ID + 1, 8)]


@pytest.mark.parametrize("stopped_after", ["auto-ingestion", "accept-suggestions"])
def test_onboarding_enriches_only_new_matches_and_resumes_without_reprocessing(
    spark, tmp_path, stopped_after
):
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant(ml_driven_upc_approval=True)],
        catalog_snapshots=[product(f"P{i}", product_title="Ours") for i in (1, 2, 3)],
        gpc_snapshots=[
            snapshot(i, product_title="Theirs", brand="Own") for i in (1, 2)
        ],
        brand_master=[
            {"source_store": "rival_north", "brand": "own", "brand_type": "PL"}
        ],
        product_matches=[match(1, active=False)],
        ingestion_requests=[ingestion_request(1), ingestion_request(2)],
        match_suggestions=[
            *(suggestion(i, comp_brand="Suggested") for i in (1, 2, 3)),
            suggestion(4, TODAY - timedelta(days=1)),
            suggestion(5, model_used="Customer Fastlane"),
        ],
        ingest_replies=approvals(1, 2, 3, 4, 5),
    )
    assert (
        run_job(
            "match-onboarding", warehouse, NOW, lambda step: step == stopped_after
        ).status
        == "stopped"
    )
    run("match-onboarding", warehouse := warehouse.reopened())

    exported_df = read_exported_values(
        warehouse,
        TODAY,
        ["active", "base_title", "comp_title", "comp_brand", "comp_brandtype"],
    )
    assert collect_sorted_rows(exported_df.drop("company_code")) == [
        (1, "true", None, None, None, None),
        (FIRST_GENERATED_ID, "true", "Ours", "Theirs", "Own", "PL"),
        (FIRST_GENERATED_ID + 1, "true", "Ours", None, "Suggested", "NB"),
    ]
    assert warehouse.read(SUBMITTED_TABLE).count() == 3 and not warehouse.has(
        VERSIONS_TABLE
    )

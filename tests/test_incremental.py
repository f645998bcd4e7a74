"""Tests for incremental processing, partition pruning and shuffle behavior across jobs."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, input_file_name, lit, regexp_extract

from pairsync import match_tables
from pairsync.catalog.current import current_catalog, get_latest_captures
from pairsync.catalog.queries import multi_upc_resolution
from pairsync.export.changes import diff_exports
from pairsync.functions import documents
from pairsync.ingestion.feed import DELIVERIES_TABLE
from pairsync.jobs.feed_load import LOAD_LOG_TABLE
from pairsync.jobs.match_update import OUTCOMES
from pairsync.match_tables import MatchTable
from pairsync.operators.joins import build_key_prefilter
from pairsync.refresh.pricing import filter_latest_deliveries
from pairsync.refresh.snapshots import LATEST_SNAPSHOTS, update_latest_snapshots
from pairsync.refresh.sql import GPC_LATEST_SNAPSHOTS
from pairsync.sources import layout
from pairsync.sources.tables import read_table
from pairsync.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    NOW,
    TODAY,
    UNSCALABLE_OPERATORS,
    append_parquet_file,
    assert_matches_sql,
    crawl,
    delivered,
    ingestion_request,
    local_path,
    corrupt_files,
    match,
    create_warehouse,
    product,
    collect_sorted_rows,
    count_scanned_rows,
    run,
    snapshot,
    suggestion,
    table,
    tenant,
    update_request,
    update_match_columns,
    write_partitioned,
    write_tables,
)

LAST_WEEK = TODAY - timedelta(days=7)


def written_files(warehouse):
    return set(warehouse.read_since("product_matches", 0).inputFiles())


def test_sync_rewrites_due_tenants_and_update_rewrites_one_bucket(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(match_tables, "ROWS_PER_BUCKET", 10)
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant(), tenant("other"), tenant("done", synced_capture_date=TODAY)],
        catalog_snapshots=[
            product("P1", code, product_title="Ours")
            for code in ("acme", "other", "done")
        ],
        product_matches=[*map(match, range(40)), match(40, "other"), match(41, "done")],
        gpc_snapshots=[snapshot(1, product_title="Theirs")],
        update_requests=[
            update_request(1, 1, ["comp_title"]),
            update_request(2, 2, [], ingestion_status="failed"),
        ],
    )
    run("catalog-sync", warehouse)
    synced_files = written_files(warehouse)
    assert sorted(code for code, _ in warehouse.partitions("product_matches")) == [
        *["acme"] * 4,
        "other",
    ]

    run("match-update", warehouse)
    (replaced_file,) = synced_files - written_files(warehouse)
    assert (
        "company_code=acme" in replaced_file
        and warehouse.read_since("update_requests", 0).count() == 1
    )
    matches_df = warehouse.read("product_matches")
    assert matches_df.dtypes == warehouse.read_input("product_matches").dtypes
    assert collect_sorted_rows(matches_df, "match_id", "base_title", "comp_title") == [
        (i, *(("Ours", "Theirs") if i == 1 else (None, None))) for i in range(42)
    ]
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in written_plans
        if operator in plan
    ]


def test_next_run_merges_new_reviewed_and_deleted_matches(spark, tmp_path):
    def write_inputs(subdir, capture_date, matches):
        catalog = [
            product(f"P{i}", capture_date=capture_date, product_title="Synced")
            for i in (1, 2, 3)
        ]
        tables = {"product_matches": matches, "review_matches": matches}
        return write_tables(
            tmp_path / subdir, tenants=[tenant()], catalog_snapshots=catalog, **tables
        )

    first_dir = write_inputs("first", LAST_WEEK, [match(1), match(2)])
    second_dir = write_inputs(
        "second",
        TODAY,
        [match(1, tpvr_worker="w"), match(2, deleted_date=NOW), match(3)],
    )
    for data_dir, run_at in ((first_dir, NOW - timedelta(days=7)), (second_dir, NOW)):
        warehouse = Warehouse(spark, data_dir, str(tmp_path / "warehouse"))
        run("catalog-sync", warehouse, run_at)
        run("match-export", warehouse, run_at)

    for table_name in ("product_matches", "review_matches"):
        actual = collect_sorted_rows(
            warehouse.read(table_name),
            "match_id",
            "base_title",
            "tpvr_worker",
            "deleted_date",
        )
        assert actual == [
            (1, "Synced", "w", None),
            (2, "Synced", None, NOW),
            (3, "Synced", None, None),
        ]
    changes_df = diff_exports(warehouse, LAST_WEEK, TODAY)
    assert collect_sorted_rows(changes_df, "match_id", "change_kind") == [
        (1, "unchanged"),
        (2, "removed"),
        (3, "added"),
    ]
    version = warehouse.version
    MatchTable(warehouse).take_in_arrivals()
    assert warehouse.version == version


def test_table_can_be_updated_after_full_overwrite(spark, tmp_path):
    warehouse = create_warehouse(
        spark, tmp_path, product_matches=[match(1), match(2, "other"), match(3)]
    )
    source_df = warehouse.read("product_matches")
    match_table = MatchTable(warehouse)

    def with_score(value):
        return lambda df: df.withColumn("score", lit(value).cast("double"))

    steps = (
        lambda transaction: transaction.replace(
            "product_matches", source_df.filter("match_id < 3")
        ),
        lambda transaction: match_table.update(transaction, source_df, with_score(1.0)),
        lambda transaction: match_table.rewrite_tenants(
            transaction, ["acme"], with_score(None)
        ),
    )
    for step in steps:
        with warehouse.transaction() as transaction:
            step(transaction)
    assert collect_sorted_rows(
        warehouse.read("product_matches"), "match_id", "score"
    ) == [(1, None), (2, 1.0)]


@pytest.mark.parametrize(
    ("job", "column"),
    [("match-export", "capture_date"), ("auto-ingestion", "load_date")],
)
def test_scans_only_required_date_partitions(
    spark, tmp_path, written_plans, job, column
):
    data_dir = tmp_path / "data"
    days = (LAST_WEEK, TODAY)
    append_parquet_file(data_dir, "tenants", [tenant(ml_driven_upc_approval=True)])
    append_parquet_file(data_dir, "product_matches", [match(1)])
    append_parquet_file(data_dir, "ingestion_requests", [ingestion_request(1)])
    append_parquet_file(data_dir, "ingest_replies", [])
    captures = [product("P1", capture_date=day) for day in days]
    write_partitioned(spark, data_dir, "catalog_snapshots", captures, ["capture_date"])
    write_partitioned(
        spark,
        data_dir,
        "match_suggestions",
        [suggestion(day.day, day) for day in days],
        ["load_date"],
    )
    run(job, Warehouse(spark, str(data_dir), str(tmp_path / "warehouse")))

    scans = re.findall(
        r"\) Scan parquet.*?ReadSchema", "".join(written_plans), re.DOTALL
    )
    scans = [
        scan for scan in scans if re.search("catalog_snapshots|match_suggestions", scan)
    ]
    assert scans and all(
        re.search(rf"PartitionFilters: .*{column}#.* = {TODAY}", scan) for scan in scans
    )
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in written_plans
        if operator in plan
    ]


@pytest.mark.parametrize(
    ("job", "options"), [("feed-refresh", {}), ("match-update", {"landed_feed": True})]
)
def test_refresh_reads_only_latest_landed_delivery(spark, tmp_path, job, options):
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant()],
        product_matches=[match(1)],
        pricing_feed=[
            crawl(1, product_title="Older"),
            crawl(1, feed_day="99", product_title="Newest, as text"),
        ],
        update_requests=[update_request(1, 1, ["comp_title"], "pricing_parquet")],
    )
    run("feed-load", warehouse)
    # The files that must not be read are corrupted on purpose.
    older_files = [
        path
        for path in warehouse.read(DELIVERIES_TABLE).inputFiles()
        if "feed_day=06" in path
    ]
    for path in (*older_files, *warehouse.read("pricing_feed").inputFiles()):
        local_path(path).write_bytes(b"not parquet at all")
    warehouse = warehouse.reopened()
    run(job, warehouse, **options)
    assert older_files and warehouse.read("match_audit").count() == 1
    actual = collect_sorted_rows(
        warehouse.read("product_matches"), "comp_title", "updated_manager_verified_date"
    )
    assert actual == [("Newest, as text", NOW)]


def test_reloads_only_deliveries_with_new_files(spark, tmp_path):
    warehouse = create_warehouse(
        spark, tmp_path, pricing_feed=[crawl(1, feed_day="04"), crawl(2, feed_day="05")]
    )
    run("feed-load", warehouse)
    append_parquet_file(
        warehouse.data_dir, "pricing_feed", [crawl(3, feed_day="05"), crawl(4)]
    )
    for _ in range(2):
        run("feed-load", warehouse := warehouse.reopened())
    assert collect_sorted_rows(
        warehouse.read_since(LOAD_LOG_TABLE, 1), "feed_day", "loaded"
    ) == [("05", 2), ("06", 1)]
    assert warehouse.read(DELIVERIES_TABLE).count() == 4


def test_incremental_latest_snapshots_match_full_recompute(spark, tmp_path):
    captures = random.Random(5).sample(
        generate_edge_case_tables(seed=5)["gpc_snapshots"], 150
    )
    warehouse = create_warehouse(spark, tmp_path)

    def update_and_verify_snapshots(rows):
        with warehouse.transaction() as transaction:
            update_latest_snapshots(transaction)
        reference_dir = write_tables(
            tmp_path / f"whole-{warehouse.version}", gpc_snapshots=rows
        )
        stored_df = warehouse.read(LATEST_SNAPSHOTS).select(
            "sku", "source_store", "gpc_id", "product_title"
        )
        listings_sql = f"({GPC_LATEST_SNAPSHOTS}) WHERE sku IS NOT NULL AND source_store IS NOT NULL"
        assert_matches_sql(
            stored_df.toArrow(),
            reference_dir,
            f"SELECT {', '.join(stored_df.columns)} FROM {listings_sql}",
        )

    for batch_end in (50, 100, 150):
        append_parquet_file(
            warehouse.data_dir, "gpc_snapshots", captures[batch_end - 50 : batch_end]
        )
        warehouse.refresh()
        update_and_verify_snapshots(captures[:batch_end])
        corrupt_files(
            [str(path) for path in tmp_path.glob("data/gpc_snapshots.parquet/*")]
        )
    warehouse = warehouse.reopened(
        gpc_snapshots=f"{tmp_path}/whole-1/gpc_snapshots.parquet"
    )
    update_and_verify_snapshots(captures[:50])


def test_second_update_reads_only_new_captures_and_third_is_noop(
    spark, tmp_path, written_plans
):
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant()],
        product_matches=[match(i) for i in (1, 2, 3)],
        gpc_snapshots=[snapshot(i, product_title="First") for i in (1, 2, 3)],
        update_requests=[update_request(1, 1, ["comp_title"])],
    )
    run("match-update", warehouse)
    corrupt_files(
        [
            path
            for name in ("gpc_snapshots", "pricing_feed")
            for path in warehouse.read(name).inputFiles()
        ]
    )
    late_snapshot = snapshot(12, sku="l2", product_title="Late", capture_date=LAST_WEEK)
    append_parquet_file(
        warehouse.data_dir,
        "gpc_snapshots",
        [snapshot(11, sku="l1", product_title="Second"), late_snapshot],
    )
    append_parquet_file(
        warehouse.data_dir,
        "update_requests",
        [update_request(2, i, ["comp_title"]) for i in (1, 2, 3)],
    )
    written_plans.clear()
    for _ in range(2):
        run("match-update", warehouse := warehouse.reopened())

    assert warehouse.version == 2
    assert collect_sorted_rows(
        warehouse.read_since(OUTCOMES, 1), "match_id", "gpc_id"
    ) == [(1, 11), (2, 2), (3, 3)]
    assert collect_sorted_rows(warehouse.read("product_matches"), "comp_title") == [
        ("First",),
        ("First",),
        ("Second",),
    ]
    assert all(
        re.search(rf"PushedFilters: .*In\({key}, ", "".join(written_plans))
        for key in ("match_id", "sku")
    )
    assert "_digest" not in "".join(written_plans)


def test_key_prefilter_skips_row_groups_for_500_row_request(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_GROUP", 500)
    match_ids = random.Random(7).sample(range(30_000), 30_000)
    requested_ids = [*range(10_000, 10_250), *range(29_000, 29_250)]
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant()],
        product_matches=list(map(match, match_ids)),
        gpc_snapshots=[snapshot(i, product_title="New") for i in match_ids],
        pricing_feed=list(map(crawl, match_ids)),
        update_requests=[update_request(1, i, ["comp_title"]) for i in requested_ids],
    )
    run("feed-load", warehouse)
    run("match-update", warehouse)
    prefilter = build_key_prefilter(warehouse.read_input("update_requests"))
    keys_by_table = {
        "product_matches": ["match_id"],
        LATEST_SNAPSHOTS: {"sku": "comp_sku"},
        DELIVERIES_TABLE: {"sku": "comp_sku"},
    }
    for table_name, join_keys in keys_by_table.items():
        filtered_df = prefilter(warehouse.read_since(table_name, 0), join_keys)
        assert (
            filtered_df.count() == 500 and count_scanned_rows(filtered_df) <= 2_000
        ), table_name


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_sync_shuffles_each_match_table_once_on_first_run_only(
    spark, tmp_path, monkeypatch, configured, written_plans, broadcast_limit
):
    monkeypatch.setattr(match_tables, "ROWS_PER_BUCKET", 10)
    configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    codes = ["acme", "it's ${odd}/é"]
    matches = [match(i, codes[i % 5 == 0], base_sku=f"P{i % 3}") for i in range(60)]

    def build_catalog(day):
        return [
            product(sku, code, capture_date=day, product_title=str(day))
            for sku in ("P0", "P1")
            for code in codes
        ]

    def count_and_reset_match_shuffles():
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", "".join(written_plans))
        written_plans.clear()
        return sum("comp_title" in columns for columns in exchange_inputs)

    tables = {
        "product_matches": matches,
        "review_matches": matches,
        "catalog_snapshots": build_catalog(LAST_WEEK),
    }
    run(
        "catalog-sync",
        warehouse := create_warehouse(
            spark, tmp_path, tenants=list(map(tenant, codes)), **tables
        ),
    )
    assert count_and_reset_match_shuffles() == 2
    append_parquet_file(warehouse.data_dir, "catalog_snapshots", build_catalog(TODAY))
    run("catalog-sync", warehouse := warehouse.reopened())
    assert count_and_reset_match_shuffles() == 0 and spark.catalog.listTables() == []
    expected = [
        (i, codes[i % 5 == 0], str(TODAY) if i % 3 < 2 else None) for i in range(60)
    ]
    for table_name in ("product_matches", "review_matches"):
        assert (
            collect_sorted_rows(
                warehouse.read(table_name), "match_id", "company_code", "base_title"
            )
            == expected
        )


def test_finds_latest_partitions_without_reading_older_ones(spark, tmp_path):
    catalog = [
        product("P1"),
        product("P0", capture_date=LAST_WEEK),
        product("P2", "other", capture_date=LAST_WEEK),
    ]
    write_partitioned(
        spark, tmp_path, "catalog_snapshots", catalog, ["company_code", "capture_date"]
    )
    crawls = [
        crawl(1),
        crawl(0, feed_day="05"),
        crawl(2, client="a/b %41", feed_day="04"),
    ]
    write_partitioned(
        spark,
        tmp_path,
        "pricing_feed",
        crawls,
        ["client", "feed_year", "feed_month", "feed_day"],
    )
    catalog, feed = (
        read_table(spark, str(tmp_path), name)
        for name in ("catalog_snapshots", "pricing_feed")
    )
    corrupt_files(
        [
            path
            for path in catalog.inputFiles()
            if f"acme/capture_date={LAST_WEEK}" in path
        ]
    )
    corrupt_files([path for path in feed.inputFiles() if "feed_day=05" in path])
    assert collect_sorted_rows(current_catalog(catalog), "sku") == [("P1",), ("P2",)]
    assert collect_sorted_rows(filter_latest_deliveries(feed), "sku") == [
        ("l1",),
        ("l2",),
    ]


@pytest.mark.parametrize(
    "folders", [[], ["capture_date"], ["company_code", "capture_date"]]
)
def test_store_missing_from_latest_partition_falls_back_to_older_one(
    spark, tmp_path, folders
):
    rows = [
        product("P1", source_store="acme_outlet"),
        product("P2", capture_date=LAST_WEEK),
    ]
    rows += [
        product("P3", code, capture_date=LAST_WEEK - timedelta(days=7))
        for code in ("acme", "other")
    ]
    write_partitioned(spark, tmp_path, "catalog_snapshots", rows, folders)
    catalog_df = read_table(spark, str(tmp_path), "catalog_snapshots")
    stores = ["acme_acme", "acme_outlet", "without_catalog", None]
    tenants_df = table(spark, "tenants", [tenant(base_banners=stores), tenant("other")])
    assert collect_sorted_rows(
        get_latest_captures(catalog_df, tenants_df, col("base_banners"))
    ) == [
        ("acme", "acme_acme", LAST_WEEK),
        ("acme", "acme_outlet", TODAY),
        ("other", "other_other", LAST_WEEK - timedelta(days=7)),
    ]
    assert collect_sorted_rows(current_catalog(catalog_df), "company_code", "sku") == [
        ("acme", "P2"),
        ("other", "P3"),
    ]


def test_update_shuffles_matches_only_on_first_write(
    spark, tmp_path, configured, written_plans
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant()],
        product_matches=list(map(match, range(3))),
        gpc_snapshots=[snapshot(i, product_title="Theirs") for i in range(3)],
    )
    for i, expected_shuffles in enumerate([1, 0]):
        written_plans.clear()
        append_parquet_file(
            warehouse.data_dir,
            "update_requests",
            [update_request(i, i, ["comp_title"])],
        )
        run("match-update", warehouse := warehouse.reopened())
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", "".join(written_plans))
        assert (
            sum("base_title" in columns for columns in exchange_inputs)
            == expected_shuffles
        )
    actual = collect_sorted_rows(
        warehouse.read("product_matches"), "match_id", "comp_title"
    )
    assert actual == [(0, "Theirs"), (1, "Theirs"), (2, None)]


def writer_task_ids(files):
    return {re.search(r"/part-(\d+)", path)[1] for path in files}


def test_skewed_tenant_is_split_across_tasks(spark, tmp_path):
    ids_df = spark.range(60_000).toDF("match_id")
    ids_df.crossJoin(
        table(spark, "product_matches", [match(0)]).drop("match_id")
    ).write.parquet(f"{tmp_path}/many")
    warehouse = create_warehouse(spark, tmp_path).reopened(
        product_matches=f"{tmp_path}/many"
    )
    update_match_columns(warehouse, [match(1, comp_title="Written")], ["comp_title"])
    stored_df = warehouse.read_since("product_matches", 0)
    shard_sizes = [
        size
        for _, size in stored_df.groupBy(match_tables.SHARD_COLUMN).count().collect()
    ]
    assert (
        sum(shard_sizes) == 60_000
        and max(shard_sizes) < 15_000
        and len(writer_task_ids(stored_df.inputFiles())) > 1
    )


def test_write_parallelism_scales_with_many_small_tenants(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(match_tables, "ROWS_PER_BUCKET", 10)
    matches = [match(i, f"shop{i % 20}") for i in range(200)]
    update_match_columns(
        warehouse := create_warehouse(spark, tmp_path, product_matches=matches),
        matches,
        ["comp_title"],
    )
    assert len(writer_task_ids(written_files(warehouse))) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_large_delivery_is_written_to_multiple_files_with_one_shuffle(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr("pairsync.ingestion.feed.ROWS_PER_SLICE", 10)
    crawls = [*map(crawl, range(40)), *map(crawl, range(20)), crawl(40, client="other")]
    run(
        "feed-load", warehouse := create_warehouse(spark, tmp_path, pricing_feed=crawls)
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", "".join(written_plans))
    assert sum("product_title" in columns for columns in exchange_inputs) == 1
    landed_df = warehouse.read(DELIVERIES_TABLE)
    assert collect_sorted_rows(landed_df, "sku", "copies") == sorted(
        (f"l{i}", 1 + (i < 20)) for i in range(41)
    )
    clients = [re.search(r"client=(\w+)", path)[1] for path in landed_df.inputFiles()]
    assert 1 < clients.count("acme") <= 6 and clients.count("other") == 1


def rows_per_task(warehouse):
    task_id = regexp_extract(input_file_name(), r"/part-(\d+)", 1).alias("task")
    tasks_df = warehouse.read_since("product_matches", 0).select(task_id)
    return [row_count for _, row_count in tasks_df.groupBy("task").count().collect()]


def test_full_buckets_are_balanced_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(match_tables, "ROWS_PER_BUCKET", 10)
    matches = [match(i, f"shop{i // 10}") for i in range(240)]
    warehouse = create_warehouse(spark, tmp_path, product_matches=matches)
    update_match_columns(warehouse, matches[:120], ["comp_title"])
    assert rows_per_task(warehouse) == [10] * 12
    for batch in (matches[120:180], matches[180:]):
        update_match_columns(warehouse := warehouse.reopened(), batch, ["comp_title"])
    assert rows_per_task(warehouse) == [20] * 12


def test_sync_handles_tenants_stored_without_shard_assignments(
    spark, tmp_path, monkeypatch, configured
):
    monkeypatch.setattr(match_tables, "ROWS_PER_BUCKET", 10)
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    codes = ["acme", "other"]
    matches = [match(i, codes[i // 30], base_sku="P1") for i in range(60)]
    catalog = [product("P1", code, product_title=code) for code in codes]
    tables = {
        "tenants": list(map(tenant, codes)),
        "product_matches": matches,
        "catalog_snapshots": catalog,
    }
    warehouse = create_warehouse(spark, tmp_path, **tables)
    with monkeypatch.context() as patch:
        patch.setattr(MatchTable, "_deal_shards", lambda *_: None)
        update_match_columns(warehouse, matches[:1], ["comp_title"])
    run("catalog-sync", warehouse)
    actual = collect_sorted_rows(
        warehouse.read("product_matches"), "match_id", "base_title"
    )
    assert actual == [(i, codes[i // 30]) for i in range(60)]


def count_match_shuffles(plans):
    return sum(
        "tpvr_worker" in columns
        for columns in re.findall(r"\) Exchange\nInput.*", "".join(plans))
    )


def test_accept_suggestions_shuffles_matches_once(
    spark, tmp_path, configured, written_plans
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = create_warehouse(
        spark,
        tmp_path,
        product_matches=[match(1, active=False), match(2, active=False)],
        match_suggestions=[suggestion(1), suggestion(3)],
        ingest_replies=[{"suggestion_id": i, "success": True} for i in (1, 3)],
    )
    run("accept-suggestions", warehouse)
    assert count_match_shuffles(written_plans) == 1
    actual = collect_sorted_rows(
        warehouse.read("product_matches"), "base_sku", "active"
    )
    assert actual == [("P1", True), ("P2", False), ("P3", True)]


def test_multi_upc_resolution_shuffles_matches_once(
    spark, tmp_path, monkeypatch, configured, written_plans
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant(multi_upc_resolution_enabled=True)],
        catalog_snapshots=[product("P1", upc="111, 222"), product("P2")],
        product_matches=[match(i, base_upc="999") for i in (1, 2, 3)],
    )
    monkeypatch.setattr(Warehouse, "temporary", lambda *_: warehouse)
    multi_upc_resolution(spark, warehouse.data_dir)
    assert count_match_shuffles(written_plans) == 1
    assert collect_sorted_rows(
        warehouse.read("product_matches"), "match_id", "base_upc"
    ) == [(1, "111"), (2, None), (3, "999")]


def test_intake_shuffles_rewritten_buckets_once(
    spark, tmp_path, configured, written_plans
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = create_warehouse(
        spark, tmp_path, product_matches=[match(1), match(2), match(3)]
    )
    update_match_columns(warehouse, [match(1, comp_title="Written")], ["comp_title"])
    written_plans.clear()
    run(
        "match-intake",
        next_warehouse := delivered(
            warehouse, tmp_path, [match(1, active=False), match(2), match(4)]
        ),
    )
    assert (
        count_match_shuffles(
            plan for plan in written_plans if "hashpartitioning(shard" in plan
        )
        == 1
    )
    actual = collect_sorted_rows(
        next_warehouse.read("product_matches"), "match_id", "comp_title", "active"
    )
    assert actual == [(1, "Written", False), (2, None, True), (4, None, True)]


def test_second_update_reuses_json_parsers(spark, tmp_path, monkeypatch):
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant()],
        product_matches=[match(1), match(2)],
        gpc_snapshots=[snapshot(i, product_title="Theirs") for i in (1, 2)],
    )
    for i in (1, 2):
        append_parquet_file(
            warehouse.data_dir,
            "update_requests",
            [update_request(i, i, ["comp_title"])],
        )
        run("match-update", warehouse := warehouse.reopened())
        monkeypatch.delattr(documents, "parse", raising=False)
    assert (
        collect_sorted_rows(warehouse.read("match_audit"), "new_value")
        == [('{"comp_title":"Theirs"}',)] * 2
    )

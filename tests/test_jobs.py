"""Tests for the ingestion, metrics, recovery and load jobs, the daily cycle and the CLI."""

import json
from datetime import timedelta
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from pairsync import cli
from pairsync.ingestion import feed, submission, suggestions
from pairsync.jobs import daily_cycle
from pairsync.jobs.accept_suggestions import ACTIONS_TABLE
from pairsync.jobs.match_export import EXPORT_LOG_TABLE
from pairsync.jobs.registry import run_job
from pairsync.jobs.review_metrics import METRICS_TABLE
from pairsync.jobs.run import JobRun
from pairsync.match_tables import MAX_SOURCE_ID
from pairsync.plans import tenants
from pairsync.queues import record_statuses
from pairsync.sources.schemas import SchemaError
from pairsync.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    TODAY,
    append_parquet_file,
    crawl,
    csv_files,
    ingestion_request,
    corrupt_files,
    match,
    create_warehouse,
    product,
    collect_sorted_rows,
    run,
    snapshot,
    suggestion,
    table,
    tenant,
    update_request,
    write_tables,
)

YESTERDAY = NOW - timedelta(days=1)
AUTO_VERIFIED = {
    "customer_review_state": "customer_verified",
    "customer_verified_date": NOW,
}


def test_ingestion_processes_oldest_request_first_without_resubmitting(spark, tmp_path):
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant(ml_driven_upc_approval=True)],
        ingestion_requests=[
            ingestion_request(1),
            ingestion_request(2, created_timestamp=YESTERDAY),
        ],
        match_suggestions=[
            suggestion(1),
            suggestion(2, base_sku="p1"),
            suggestion(3, model_used="Customer Fastlane"),
        ],
        ingest_replies=[
            {"suggestion_id": 1, "success": True, "reason": "ok"},
            {"suggestion_id": 1, "success": False},
        ],
    )
    run("auto-ingestion", warehouse, max_requests=1)
    assert collect_sorted_rows(
        warehouse.read("ingestion_requests"), "request_id", "status_comments"
    ) == [
        ("i1", None),
        ("i2", "No Athena suggestions found"),
    ]
    run("auto-ingestion", warehouse)
    version = warehouse.version
    run("auto-ingestion", warehouse)

    assert warehouse.version == version
    assert (
        collect_sorted_rows(
            warehouse.read("ingestion_requests"), "request_id", "status_comments"
        )[0][1]
        == "success=1 failed=1"
    )
    ((partition_path, csv_rows),) = csv_files(
        *warehouse.folders(submission.RESULT_REPORT).values()
    ).items()
    assert partition_path == "company_code=acme/year=2025/month=01/day=06/request_id=i1"
    assert sorted(row[-5:-1] for row in csv_rows[1:]) == [
        ["duplicate", "1", "false", "request_failed"],
        ["exact", "1", "true", "ok"],
    ]


def test_requests_arriving_after_a_run_are_enqueued(spark, tmp_path):
    warehouse = create_warehouse(
        spark, tmp_path, ingestion_requests=[ingestion_request(1)]
    )
    completed_df = table(
        spark,
        "ingestion_requests",
        [ingestion_request(1, ingestion_status="completed")],
    )
    with warehouse.transaction() as transaction:
        record_statuses(
            transaction,
            "ingestion_requests",
            warehouse.read("ingestion_requests"),
            completed_df,
            NOW,
        )
    append_parquet_file(
        warehouse.data_dir, "ingestion_requests", [ingestion_request(2)]
    )
    queue_df = warehouse.reopened().read("ingestion_requests")
    assert collect_sorted_rows(queue_df, "request_id", "ingestion_status") == [
        ("i1", "completed"),
        ("i2", "pending"),
    ]


def test_duplicates_get_single_row_chunks_ordered_by_match_type(spark):
    duplicates = [suggestion(i, base_sku="same", match_type="similar") for i in (1, 2)]
    duplicates += [suggestion(i, base_sku="same") for i in (3, 4)]
    suggestions_df = table(
        spark, "match_suggestions", [*duplicates, suggestion(5), suggestion(6)]
    )
    chunked_df = suggestions.with_chunks(
        suggestions.with_groups(suggestions_df), chunk_size=2
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            chunked_df, "suggestion_id", "group_name", "chunk_no"
        )
    ] == [
        ("similar", 1),
        ("duplicate", 2),
        ("exact", 1),
        ("duplicate", 1),
        ("exact", 1),
        ("exact", 2),
    ]


def test_accept_suggestions_upserts_active_matches_idempotently(spark, tmp_path):
    warehouse = create_warehouse(
        spark,
        tmp_path,
        product_matches=[
            match(1),
            match(2, active=None),
            match(30, deleted_date=NOW, active=False),
        ],
        match_suggestions=[suggestion(i) for i in (1, 2, 30, 4, 5)],
        ingest_replies=[
            {"suggestion_id": i, "success": i != 5} for i in (1, 2, 30, 4, 4, 5)
        ],
    )
    for _ in range(2):
        run("accept-suggestions", warehouse)
        assert collect_sorted_rows(
            warehouse.read("product_matches"), "match_id", "base_sku", "active"
        ) == [
            (1, "P1", True),
            (2, "P2", True),
            (30, "P30", False),
            (MAX_SOURCE_ID + 1, "P4", True),
            (MAX_SOURCE_ID + 2, "P30", True),
        ]
    assert (
        collect_sorted_rows(warehouse.read(ACTIONS_TABLE), "action")
        == [("unchanged",)] * 4
    )


def test_reloaded_delivery_overwrites_only_its_own_partition(spark, tmp_path):
    initial_rows = [
        crawl(1),
        crawl(1),
        crawl(2, sku=""),
        crawl(3, feed_day="5"),
        crawl(4, feed_day="05"),
    ]
    warehouse = create_warehouse(spark, tmp_path, pricing_feed=initial_rows)
    run("feed-load", warehouse)
    assert collect_sorted_rows(feed.read_loaded_rows(warehouse), "feed_day", "sku") == [
        ("05", "l4"),
        ("06", "l1"),
        ("5", "l3"),
    ]
    assert collect_sorted_rows(
        feed.read_quarantined_rows(warehouse), "base_sku", "reason"
    ) == [("P2", "bad_key")]

    reload_dir = write_tables(
        tmp_path / "again", pricing_feed=[crawl(7), crawl(8, feed_day="5", sku=None)]
    )
    warehouse = Warehouse(spark, reload_dir, warehouse.root)
    run("feed-load", warehouse)
    assert collect_sorted_rows(feed.read_loaded_rows(warehouse), "feed_day", "sku") == [
        ("05", "l4"),
        ("06", "l7"),
    ]
    assert collect_sorted_rows(
        feed.read_quarantined_rows(warehouse), "base_sku", "reason"
    ) == [("P8", "bad_key")]


def test_rejects_feed_with_schema_mismatch(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path)
    with pytest.raises(SchemaError), warehouse.transaction() as transaction:
        feed.land_feed(warehouse.read("pricing_feed").drop("brand"), transaction)


def test_metrics_are_recorded_once_per_day(spark, tmp_path):
    verified_yesterday = AUTO_VERIFIED | {"manager_verified_date": YESTERDAY}
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant(tpvr_level=1, reports_available=["tpvr", "tpvr", "other"])],
        product_matches=[
            match(1, **AUTO_VERIFIED),
            match(2, **verified_yesterday),
            match(3, **AUTO_VERIFIED, tpvr_worker="w"),
        ],
    )
    run("review-metrics", warehouse)
    run("review-metrics", warehouse)
    assert collect_sorted_rows(
        warehouse.read(METRICS_TABLE), "match_id", "report_name", "metric_date"
    ) == [(1, "acme-external", TODAY)]
    run("review-metrics", warehouse, all_days=True)
    assert collect_sorted_rows(
        warehouse.read(METRICS_TABLE), "match_id", "metric_date"
    ) == [(1, TODAY), (2, YESTERDAY.date())]


def test_recovery_requeues_only_fully_stale_processes_and_is_idempotent(
    spark, tmp_path
):
    def make_processing_state(idle_seconds):
        return {
            "ingestion_status": "processing",
            "updated_timestamp": NOW - timedelta(seconds=idle_seconds),
        }

    warehouse = create_warehouse(
        spark,
        tmp_path,
        update_requests=[
            update_request(1, 1, [], **make_processing_state(9999)),
            update_request(1, 2, [], **make_processing_state(1800.9)),
            update_request(2, 1, [], **make_processing_state(1801)),
            update_request(2, 2, [], ingestion_status="completed"),
        ],
        ingestion_requests=[
            ingestion_request(1, **make_processing_state(3600)),
            ingestion_request(2, **make_processing_state(3601)),
        ],
    )
    run("queue-recovery", warehouse)
    queues = [
        collect_sorted_rows(warehouse.read(name))
        for name in ("update_requests", "ingestion_requests")
    ]
    statuses = [[row[-4] for row in queue] for queue in queues]
    assert statuses == [
        ["processing", "processing", "pending", "completed"],
        ["processing", "pending"],
    ]
    run("queue-recovery", warehouse)
    assert [
        collect_sorted_rows(warehouse.read(name))
        for name in ("update_requests", "ingestion_requests")
    ] == queues


def test_daily_cycle_shares_tables_and_resumes_from_failed_job(
    spark, tmp_path, monkeypatch
):
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant(tpvr_level=1, reports_available=["tpvr"])],
        catalog_snapshots=[product("P1", product_title="Ours")],
        product_matches=[match(1, **AUTO_VERIFIED)],
        gpc_snapshots=[snapshot(1, product_title="Theirs")],
        update_requests=[update_request(1, 1, ["comp_title"])],
    )
    with monkeypatch.context() as patch:
        patch.setitem(daily_cycle.STEPS, "match-update", lambda job: 1 / 0)
        assert run_job("daily-cycle", warehouse, NOW).status == "failed"
    assert not warehouse.has(METRICS_TABLE)

    warehouse = warehouse.reopened()
    run("daily-cycle", warehouse)
    assert collect_sorted_rows(
        warehouse.read("product_matches"), "base_title", "comp_title"
    ) == [("Ours", "Theirs")]
    assert warehouse.read(EXPORT_LOG_TABLE).agg(F.sum("exported_rows")).first()[0] == 1
    assert warehouse.read(METRICS_TABLE).count() == 1
    assert (
        run_job("daily-cycle", warehouse.reopened(), NOW).version == warehouse.version
    )


@pytest.mark.parametrize("failing", ["cf", "abcd"])
def test_failing_tenants_are_isolated_with_one_retry_each_regardless_of_position(
    failing,
):
    codes = list(ascii_lowercase[:24])
    succeeded = []
    attempts = []

    def process_batch(batch):
        attempts.append(batch)
        if failing_codes := sorted(set(failing) & set(batch)):
            raise OSError(
                f"[FAILED_READ_FILE.NO_HINT] made-up error in file:/t/company_code={failing_codes[0]}/part.parquet"
            )
        succeeded.extend(batch)

    job = JobRun(None, NOW)
    job.for_tenants([codes], process_batch)
    assert (succeeded, list(job.failed_tenants)) == (
        [code for code in codes if code not in failing],
        list(failing),
    )
    assert len(attempts) == len(failing) + 1


def test_non_tenant_error_fails_without_retry():
    attempts = []

    def process_batch(batch):
        attempts.append(batch)
        raise OSError(
            "made-up error: no space left for /reports/company_code=a/part.csv"
        )

    job = JobRun(None, NOW)
    with pytest.raises(OSError):
        job.for_tenants([list("abcd"), list("efgh")], process_batch)
    assert (len(attempts), job.failed_tenants) == (1, {})


def test_missing_shared_table_fails_job_without_marking_tenants_failed(spark, tmp_path):
    append_parquet_file(
        tmp_path / "data",
        "tenants",
        [tenant(tpvr_level=1), tenant("other", tpvr_level=1)],
    )
    result = run_job(
        "review-metrics",
        Warehouse(spark, str(tmp_path / "data"), str(tmp_path / "warehouse")),
        NOW,
    )
    assert (result.status, result.failed_tenants) == ("failed", ())


def test_tenants_over_per_pass_limit_are_processed_in_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tenants, "TENANTS_PER_PASS", 2)
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[
            tenant(code, tpvr_level=1, reports_available=["tpvr"]) for code in "abcde"
        ],
        product_matches=[
            match(i, code, **AUTO_VERIFIED) for i, code in enumerate("abcde")
        ],
    )
    run("review-metrics", warehouse)
    assert (warehouse.version, warehouse.read(METRICS_TABLE).count()) == (3, 5)


def test_cli_reports_success_and_failure(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = write_tables(
        tmp_path / "data",
        tenants=[tenant(tpvr_level=1, reports_available=["tpvr"])],
        product_matches=[match(1, **AUTO_VERIFIED)],
    )
    command = [
        "run",
        "review-metrics",
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--run-at",
        "2030-01-01",
    ]
    assert cli.main([*command, "--data", data_dir, "--option", "all_days"]) == 0
    assert json.loads(capsys.readouterr().out)["status"] == "succeeded"
    assert (
        Warehouse(spark, data_dir, f"{tmp_path}/warehouse").read(METRICS_TABLE).count()
        == 1
    )

    assert cli.main([*command, "--data", f"{tmp_path}/missing"]) == 1
    assert json.loads(capsys.readouterr().out)["status"] == "failed"


def test_cli_runs_update_service_with_input_path_override(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    requests = [update_request(1, 1, ["comp_title"], "pricing_parquet")]
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant()],
        pricing_feed=[crawl(1, product_title="New")],
        update_requests=requests,
    )
    run("feed-load", warehouse)
    corrupt_files(warehouse.read("pricing_feed").inputFiles())
    append_parquet_file(
        tmp_path / "today", "product_matches", [match(1, comp_title="Old")]
    )
    path_args = ["--data", warehouse.data_dir, "--warehouse", warehouse.root]
    path_args += [
        "--input",
        f"product_matches={tmp_path}/today/product_matches.parquet",
    ]
    assert (
        cli.main(["stream", "update-service", *path_args, "--option", "landed_feed"])
        == 0
    )
    assert collect_sorted_rows(
        warehouse.reopened().read("match_changelog"), "old_value", "new_value"
    ) == [("Old", "New")]

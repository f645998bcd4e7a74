"""Tests that larger inputs increase task count rather than task size, regardless of the shuffle partition setting."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from pairsync import match_tables
from pairsync.jobs import accept_suggestions, match_export
from pairsync.refresh.snapshots import update_latest_snapshots
from pairsync.sources.csv_files import write_ragged_csv
from pairsync.sources.named_files import write_named_files
from pairsync.sources.scratch import materialize
from tests.support import (
    csv_files,
    delivered,
    match,
    create_warehouse,
    collect_sorted_rows,
    run,
    snapshot,
    suggestion,
    tenant,
    update_match_columns,
)

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
NUMBERS = range(1, 201)


@pytest.fixture
def tiny_tasks(monkeypatch, configured):
    """Target ten rows per task so that a few hundred rows behave like a large table."""
    monkeypatch.setattr("pairsync.operators.shuffles.ROWS_PER_TASK", 10)
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )


def max_rows_per_group(df, group_col):
    return (
        df.groupBy(group_col.alias("group")).count().agg(F.max("count")).first()[0] or 0
    )


def track_max_task_rows(monkeypatch, module, column):
    """Record the maximum rows written per task for each DataFrame with ``column`` that ``module`` materializes."""
    max_task_rows = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if column in materialized_df.columns:
            max_task_rows.append(max_rows_per_group(materialized_df, input_file_name()))
        return materialized_df

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return max_task_rows


@pytest.mark.parametrize(
    "files, most", [(200, 150_000), (10, 80_000)], ids=["small files", "large files"]
)
def test_csv_writer_limits_rows_per_sort_task(
    spark, tmp_path, monkeypatch, files, most
):
    max_task_rows, total_rows = [], 800_000

    def write_named_files_spy(chunks_df, path):
        max_task_rows.append(
            max_rows_per_group(chunks_df.filter("name IS NULL"), spark_partition_id())
        )
        write_named_files(chunks_df, path)

    monkeypatch.setattr(
        "pairsync.sources.csv_files.write_named_files", write_named_files_spy
    )
    columns = (
        "id",
        f"string(id % {files}) AS file",
        "array('id') AS headings",
        "array(string(id)) AS cells",
    )
    write_ragged_csv(
        spark.range(total_rows).selectExpr(*columns), f"{tmp_path}/out", ["file"], "id"
    )
    assert max(max_task_rows) <= most
    expected = {
        f"file={i}": [
            ["id"],
            *([str(row_id)] for row_id in range(i, total_rows, files)),
        ]
        for i in range(files)
    }
    assert csv_files(f"{tmp_path}/out") == expected


def test_match_export_limits_rows_per_join_task(
    spark, tmp_path, monkeypatch, tiny_tasks
):
    warehouse = create_warehouse(
        spark, tmp_path, tenants=[tenant()], product_matches=list(map(match, NUMBERS))
    )
    max_task_rows = track_max_task_rows(monkeypatch, match_export, "lines")
    run("match-export", warehouse)
    assert max(max_task_rows) <= 25
    assert collect_sorted_rows(
        warehouse.read(match_export.EXPORT_LOG_TABLE), "exported_rows"
    ) == [(len(NUMBERS),)]
    assert spark.conf.get(INITIAL_PARTITIONS) is None


def test_update_latest_snapshots_limits_rows_per_task(spark, tmp_path, tiny_tasks):
    warehouse = create_warehouse(
        spark, tmp_path, gpc_snapshots=list(map(snapshot, NUMBERS))
    )
    with warehouse.transaction() as transaction:
        latest_df = update_latest_snapshots(transaction)
    assert max_rows_per_group(latest_df, input_file_name()) <= 25
    assert collect_sorted_rows(latest_df, "gpc_id") == [(number,) for number in NUMBERS]


def test_match_intake_limits_rows_per_merge_task(
    spark, tmp_path, monkeypatch, tiny_tasks
):
    warehouse = create_warehouse(
        spark, tmp_path, product_matches=list(map(match, NUMBERS))
    )
    update_match_columns(
        warehouse,
        [match(number, comp_title="Written") for number in NUMBERS],
        ["comp_title"],
    )
    max_task_rows = track_max_task_rows(monkeypatch, match_tables, "overruled")
    warehouse = delivered(
        warehouse, tmp_path, [match(number, active=False) for number in NUMBERS]
    )
    run("match-intake", warehouse)
    assert max(max_task_rows) <= 25
    actual = collect_sorted_rows(
        warehouse.read("product_matches"), "match_id", "comp_title", "active"
    )
    assert actual == [(number, "Written", False) for number in NUMBERS]
    assert spark.conf.get(INITIAL_PARTITIONS) is None


def test_accept_suggestions_limits_rows_per_task(
    spark, tmp_path, monkeypatch, tiny_tasks
):
    replies = [{"suggestion_id": number, "success": True} for number in NUMBERS]
    warehouse = create_warehouse(
        spark,
        tmp_path,
        match_suggestions=list(map(suggestion, NUMBERS)),
        ingest_replies=replies,
    )
    max_task_rows = track_max_task_rows(monkeypatch, accept_suggestions, "match_id")
    run("accept-suggestions", warehouse)
    assert max(max_task_rows) <= 25
    actual = collect_sorted_rows(
        warehouse.read("product_matches"), "match_id", "base_sku"
    )
    assert actual == [
        (match_tables.MAX_SOURCE_ID + number, f"P{number}") for number in NUMBERS
    ]

"""Tests for validating match deliveries and resolving the current one when jobs reference different deliveries."""

import pytest

from pairsync.deliveries import DeliveryRejectedError, summarize_delivery_changes
from pairsync.jobs.registry import run_job
from pairsync.streaming.captures import start_price_refresh
from tests.support import (
    NOW,
    append_parquet_file,
    delivered,
    match,
    create_warehouse,
    collect_sorted_rows,
    run,
    table,
    update_match_columns,
)


def titles(warehouse):
    return collect_sorted_rows(
        warehouse.read("product_matches"), "match_id", "comp_title"
    )


def test_job_referencing_stale_delivery_uses_latest_delivery(spark, tmp_path):
    first = create_warehouse(
        spark, tmp_path, product_matches=[match(1), match(2), match(7, "never stored")]
    )
    update_match_columns(first, [match(1, comp_title="Written")], ["comp_title"])
    run(
        "match-intake",
        second := delivered(
            first, tmp_path, [match(1), match(3), match(8, "never stored")]
        ),
    )
    update_match_columns(second, [match(3, comp_title="Written too")], ["comp_title"])
    run(
        "match-intake",
        third := delivered(
            second, tmp_path, [match(1), match(3), match(9, "never stored")]
        ),
    )

    for stale_warehouse in (first.reopened(), second.reopened()):
        run("match-intake", stale_warehouse)
        assert titles(stale_warehouse) == [
            (1, "Written"),
            (3, "Written too"),
            (9, None),
        ]
        assert stale_warehouse.version == third.version

    append_parquet_file(first.data_dir, "product_matches", [match(3, active=False)])
    run("match-intake", rewritten := first.reopened())
    assert titles(rewritten) == [
        (1, "Written"),
        (2, None),
        (3, "Written too"),
        (7, None),
    ]


def test_jobs_reject_delivery_exceeding_tenant_removal_threshold_unless_forced(
    spark, tmp_path
):
    large = [match(match_id) for match_id in range(10)]
    small = [match(match_id, "small") for match_id in range(10, 14)]
    warehouse = create_warehouse(spark, tmp_path, product_matches=large + small)
    update_match_columns(
        warehouse,
        [row | {"comp_title": "Written"} for row in large + small],
        ["comp_title"],
    )
    run(
        "match-intake",
        warehouse := delivered(warehouse, tmp_path, large + small[:3]),
        max_removed_share=0.25,
    )

    truncated = delivered(warehouse, tmp_path, large + small[:2])
    result = run_job("match-export", truncated, NOW)
    assert isinstance(
        result.error, DeliveryRejectedError
    ) and "1 of 3 for 'small'" in str(result.error)
    assert result.version == warehouse.version and titles(truncated) == [
        (match_id, "Written") for match_id in range(13)
    ]
    run("match-intake", truncated, force=True)
    assert titles(truncated) == [(match_id, "Written") for match_id in range(12)]


@pytest.mark.parametrize(
    "extra", [match(1, active=False), match(None)], ids=["repeated id", "no id"]
)
def test_rejects_delivery_with_duplicate_or_null_match_ids(spark, tmp_path, extra):
    warehouse = create_warehouse(spark, tmp_path, product_matches=[match(1)])
    update_match_columns(warehouse, [match(1, comp_title="Written")], ["comp_title"])
    result = run_job(
        "match-intake",
        delivered(warehouse, tmp_path, [match(1), extra]),
        NOW,
        force=True,
    )
    assert (
        isinstance(result.error, DeliveryRejectedError)
        and result.version == warehouse.version
    )


def test_summary_counts_moved_match_under_new_tenant_and_not_as_removed(spark):
    previous = [match(1), match(2), match(3), match(4, comp_title="Tea")]
    current = [
        match(1),
        match(2, "other"),
        match(4, comp_brand="Tea"),
        match(5, "other"),
    ]
    summary_df = summarize_delivery_changes(
        table(spark, "product_matches", previous),
        table(spark, "product_matches", current),
    )
    assert collect_sorted_rows(summary_df) == [
        ("acme", 4, 2, 0, 1, 1, 1, 0, 0.25),
        ("other", 0, 2, 1, 1, 0, 0, 1, None),
    ]

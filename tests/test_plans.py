"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, spark_partition_id

from pairsync.analytics.queries import cheapest_unit_offers
from pairsync.catalog.queries import (
    catalog_price_discrepancies,
    catalog_text_discrepancies,
)
from pairsync.operators.joins import lookup
from pairsync.operators.ordered import row_numbers
from pairsync.refresh.pricing import filter_latest_deliveries
from pairsync.refresh.queries import gpc_latest_snapshots
from pairsync.sources.tables import read_table
from tests.support import crawl, create_warehouse, table


@pytest.fixture
def final_plan(configured):
    configured({"spark.sql.maxMetadataStringLength": "10000"})

    def execute_and_get_plan(df):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )

    return execute_and_get_plan


@pytest.fixture
def one_hot_key(spark):
    return spark.range(60_000, numPartitions=12).selectExpr(
        "id", "IF(id % 3 = 0, 0, 1 + id % 1000) AS key"
    )


def test_lookup_against_aggregate_uses_skew_join(configured, final_plan, one_hot_key):
    configured(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    counts_df = one_hot_key.groupBy("key").count()
    assert "skew=true" not in final_plan(one_hot_key.join(counts_df, "key", "left"))
    assert "skew=true" in final_plan(lookup(one_hot_key, counts_df, ["key"]))


def test_row_numbers_distributes_hot_key_across_partitions(configured, one_hot_key):
    configured(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    numbered_df = row_numbers(one_hot_key, ["key"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    hot_key_stats = (
        numbered_df.filter("key = 0")
        .agg(count_distinct("task"), F.max("row_number"))
        .first()
    )
    assert hot_key_stats[0] >= 5 and hot_key_stats[1] == 20_000


def test_all_columns_are_compared_in_one_join(spark, samples, final_plan):
    plan = final_plan(catalog_text_discrepancies(spark, f"{samples}/sf0.001"))
    assert (len(re.findall(r"\w+Join", plan)), plan.count("FileScan")) == (1, 2)


def test_single_column_sync_uses_column_pruning_and_predicate_pushdown(
    spark, samples, final_plan
):
    plan = final_plan(catalog_price_discrepancies(spark, f"{samples}/sf0.001"))
    assert "title" not in plan and "description" not in plan
    assert (
        "EqualTo(match_status,product_found)" in plan
        and "EqualTo(capture_date,2025-01-06)" in plan
    )


def test_older_feed_partitions_are_pruned(spark, tmp_path, final_plan):
    rows = [crawl(1), crawl(2, feed_day="05"), crawl(3, client="other", feed_day="05")]
    partition_cols = ["client", "feed_year", "feed_month", "feed_day"]
    table(spark, "pricing_feed", rows).write.partitionBy(partition_cols).parquet(
        f"{tmp_path}/pricing_feed.parquet"
    )
    latest_df = filter_latest_deliveries(
        read_table(spark, str(tmp_path), "pricing_feed")
    )
    plan = final_plan(latest_df)
    assert (
        re.search(r"PartitionFilters: \[[^\]]*feed_day#\d+ = 06", plan)
        and "Exchange" not in plan
    )
    assert sorted(row.sku for row in latest_df.collect()) == ["l1", "l3"]


def test_semi_join_is_pushed_below_upsert_deduplication(spark, tmp_path, final_plan):
    warehouse = create_warehouse(spark, tmp_path)
    for value in range(2):
        with warehouse.transaction() as transaction:
            transaction.upsert(
                "state", spark.range(100).withColumn("value", lit(value)), ["id"]
            )
    plan = final_plan(
        lookup(warehouse.read("state"), spark.range(3), ["id"], "left_semi")
    )
    assert plan.index("partial_max_by") < plan.index("BroadcastHashJoin")


def test_partial_aggregation_and_group_limit_run_before_shuffle(
    spark, samples, final_plan
):
    assert "partial_max_by" in final_plan(
        gpc_latest_snapshots(spark, f"{samples}/sf0.001")
    )
    assert re.search(
        r"WindowGroupLimit.*Partial",
        final_plan(cheapest_unit_offers(spark, f"{samples}/sf0.001")),
    )

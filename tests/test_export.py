"""Tests for the files published by the export job."""

import re
from datetime import timedelta

import pytest

from pairsync.export.files import AUDIENCES, EXPORT, SEGMENT_EXPORT
from pairsync.jobs.registry import run_job
from pairsync.jobs.run import FAULTS_TABLE
from pairsync.plans.tenants import look_up_competitors
from pairsync.sources.csv_files import write_ragged_csv
from tests.support import (
    NOW,
    csv_files,
    match,
    create_warehouse,
    product,
    collect_sorted_rows,
    table,
    tenant,
)

DAY_PARTITION = "year=2025/month=01/day=06"
STORE_PARTITION = "base_store=acme_acme/competitor_store=rival_north"

EXPORT_CONFIG = {
    "additional_columns": [
        "base_custom_attributes",
        "base_description",
        "base_sku",
        "no_such_column",
    ],
    "custom_attributes": {"base_keys": ["colour"]},
    "external_columns": {"Colour, shade": "colour", "Segment": "base_brand"},
}
ACME_TENANT = tenant(
    export_config=EXPORT_CONFIG,
    segment_view=True,
    base_segments=[{"banner": "acme_acme", "segments": ["../Gifts / Toys", "Empty"]}],
    category_names={"category": "department"},
)
TABLES = {
    "tenants": [ACME_TENANT, tenant("plain"), tenant("idle")],
    "catalog_snapshots": [product("007", segment="../gifts / toys"), product("P2")],
    "product_matches": [
        match(
            1,
            base_sku="007",
            base_custom_attributes='{"colour": "red"}',
            base_brand="B",
            base_category="Toys",
        ),
        match(2, manager_verified_date=NOW, score=0.5),
        match(3, "plain"),
    ],
}


def read_tenant_files(warehouse, company_code, day_partition=DAY_PARTITION):
    return csv_files(
        warehouse.folders(EXPORT)[f"company_code={company_code}/{day_partition}"]
    )


def rows_to_dicts(records):
    return [dict(zip(records[0], record, strict=True)) for record in records[1:]]


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    warehouse = create_warehouse(spark, tmp_path_factory.mktemp("export"), **TABLES)
    run_job("match-export", warehouse, NOW).raise_unless_succeeded()
    return warehouse


def test_writes_all_non_empty_partitions_under_tenant_directory(exported):
    segment = "subset=segment-..%2FGifts %2F Toys"
    expected_counts = {
        f"competitor/subset=all/{STORE_PARTITION}": 2,
        f"competitor/{segment}/{STORE_PARTITION}": 1,
        "all/subset=all": 2,
        f"all/{segment}": 1,
    }
    assert {
        partition: len(records) - 1
        for partition, records in read_tenant_files(exported, "acme").items()
    } == {
        f"audience={audience}/scope={path}": count
        for audience in AUDIENCES
        for path, count in expected_counts.items()
    }
    assert sorted(exported.folders(EXPORT)) == [
        f"company_code={code}/{DAY_PARTITION}" for code in ("acme", "plain")
    ]


def test_external_files_include_tenant_specific_columns(exported):
    records = read_tenant_files(exported, "acme")[
        "audience=external/scope=all/subset=all"
    ]
    actual = next(row for row in rows_to_dicts(records) if row["base_sku"] == "\t007")
    assert records[0][-2:] == ["Colour, shade", "Segment"]
    expected = {
        "base_department": "Toys",
        "competitor": "Rival",
        "Colour, shade": "red",
        "Segment": "B",
    }
    assert (
        actual.items()
        >= (
            expected | {"segment": "../gifts / toys", "match_date": "1970/01/01 00:00"}
        ).items()
    )

    default_header = read_tenant_files(exported, "plain")[
        "audience=external/scope=all/subset=all"
    ][0]
    assert (
        "base_category" in default_header
        and default_header[-1] == "customer_review_state"
    )


def test_internal_files_deduplicate_additional_columns_and_flatten_attributes(exported):
    records = read_tenant_files(exported, "acme")[
        f"audience=internal/scope=competitor/subset=all/{STORE_PARTITION}"
    ]
    default_header = read_tenant_files(exported, "plain")[
        "audience=internal/scope=all/subset=all"
    ][0]
    assert records[0] == [*default_header[:-1], "base_description", "segment", "colour"]
    assert len(set(records[0])) == len(records[0])
    assert {
        (row["company_code"], row["base_sku"], row["colour"])
        for row in rows_to_dicts(records)
    } == {
        ("acme", "007", "red"),
        ("acme", "P2", ""),
    }
    expected = {
        "active": "true",
        "score": "0.5",
        "manager_verified_date": "2025-01-06T22:00:00.000Z",
    }
    assert (
        rows_to_dicts(records)[1].items() >= expected.items()
        and rows_to_dicts(records)[0]["manager_verified_date"] == ""
    )


def test_rerun_overwrites_only_its_day_partition(spark, exported):
    warehouse = exported.reopened()
    run_job("match-export", warehouse, NOW - timedelta(days=1)).raise_unless_succeeded()
    with warehouse.transaction() as transaction:
        transaction.replace(
            "product_matches", table(spark, "product_matches", [match(2)])
        )
    run_job("match-export", warehouse, NOW).raise_unless_succeeded()

    assert [
        len(records) for records in read_tenant_files(warehouse, "acme").values()
    ] == [2, 2, 2, 2]
    assert f"company_code=plain/{DAY_PARTITION}" not in warehouse.folders(EXPORT)
    assert len(read_tenant_files(warehouse, "plain", "year=2025/month=01/day=05")) == 4


def test_segments_only_export_preserves_published_full_export(exported):
    warehouse = exported.reopened()
    published = warehouse.folders(EXPORT)
    with warehouse.transaction() as transaction:
        transaction.replace("product_matches", warehouse.read_input("product_matches"))
    run_job("match-export", warehouse, NOW, segments_only=True).raise_unless_succeeded()
    assert warehouse.folders(EXPORT) == published
    assert [
        len(records)
        for records in csv_files(*warehouse.folders(SEGMENT_EXPORT).values()).values()
    ] == [2, 2, 2, 2]


def test_isolates_invalid_tenant_config_and_allows_arbitrary_headers(
    spark, tmp_path, written_plans
):
    oversized_segment_name = "x" * 300
    segments = [{"banner": "bad_bad", "segments": [oversized_segment_name]}]
    unwritable_tenant = tenant("bad", segment_view=True, base_segments=segments)
    column_names = [
        "subset",
        "base_store",
        "competitor_store",
        "company_code",
        'a "b",\nc',
    ]
    special_char_tenant = tenant(
        "odd: one/é",
        export_config={"external_columns": dict.fromkeys(column_names, "base_brand")},
    )
    malformed_tenant = tenant(
        "garbled", export_config={"external_columns": ["x"], "additional_columns": 5}
    )
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[unwritable_tenant, special_char_tenant, malformed_tenant],
        catalog_snapshots=[product("P2", "bad", segment=oversized_segment_name)],
        product_matches=[
            match(1, "odd: one/é", base_brand="B"),
            match(2, "bad"),
            match(3, "garbled"),
        ],
    )
    result = run_job("match-export", warehouse, NOW)
    assert (result.status, result.failed_tenants) == ("failed", ("bad",))
    assert collect_sorted_rows(warehouse.read(FAULTS_TABLE), "match_id", "fault") == [
        (2, "the folder name for subset is too long")
    ]
    assert sum("MapInArrow" in plan for plan in written_plans) == 1
    escaped_code = "odd%3A one%2Fé"
    assert sorted(warehouse.folders(EXPORT)) == [
        f"company_code={code}/{DAY_PARTITION}" for code in ("garbled", escaped_code)
    ]
    header, row = read_tenant_files(warehouse, escaped_code)[
        "audience=external/scope=all/subset=all"
    ]
    assert (header[-5:], row[-5:]) == (column_names, ["B"] * 5)


def test_lookup_returns_only_explicitly_active_competitors_and_known_fields(spark):
    banners = [
        {"store_key": key, "display": key.upper(), "is_banner_inactive": is_inactive}
        for key, is_inactive in (("c", None), ("a", False), ("b", False), ("d", True))
    ]
    tenants_df = table(
        spark,
        "tenants",
        [tenant(competitor_banners=banners), tenant("none", competitor_banners=None)],
    )
    assert collect_sorted_rows(look_up_competitors(tenants_df)) == [
        ("acme", 2, "display", "A"),
        ("acme", 3, "display", "B"),
    ]
    competitors_df = look_up_competitors(
        tenants_df,
        {"display": "B"},
        ["store_key", "client_specific_store_name", "region"],
    )
    assert collect_sorted_rows(competitors_df) == [
        ("acme", 3, "client_specific_store_name", None),
        ("acme", 3, "store_key", "b"),
    ]
    for filters, keys in (
        ({"region": "north"}, []),
        ({"display": "b"}, []),
        ({}, ["region"]),
    ):
        assert collect_sorted_rows(look_up_competitors(tenants_df, filters, keys)) == []


def test_csv_writer_sorts_rows_by_single_precomputed_partition_key(
    spark, tmp_path, written_plans
):
    partitions = [("a", "bc"), ("ab", "c"), ("abc", None), (None, "abc"), ("abc", "-")]
    rows = [
        (*values, pos, ["n"], [f"{index}.{pos}"])
        for index, values in enumerate(partitions)
        for pos in (2, 1)
    ]
    schema = (
        "top string, below string, at int, headings array<string>, cells array<string>"
    )
    write_ragged_csv(
        spark.createDataFrame(rows, schema), f"{tmp_path}/out", ["top", "below"], "at"
    )
    partition_paths = [
        "top=a/below=bc",
        "top=ab/below=c",
        "top=abc",
        "below=abc",
        "top=abc/below=-",
    ]
    expected = {
        path: [["n"], [f"{index}.1"], [f"{index}.2"]]
        for index, path in enumerate(partition_paths)
    }
    assert csv_files(f"{tmp_path}/out") == expected
    (sort_order,) = re.findall(r"Arguments: .*_place#\d+ ASC.*", written_plans[-1])
    assert "xxhash64" not in sort_order and "below" not in sort_order


def test_custom_attributes_are_flattened_once_per_row(spark, tmp_path, written_plans):
    matches = [match(1, base_custom_attributes='{"colour": "teal"}')]
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant(export_config=EXPORT_CONFIG)],
        product_matches=matches,
    )
    run_job("match-export", warehouse, NOW).raise_unless_succeeded()
    export_files = csv_files(*warehouse.folders(EXPORT).values())
    assert len(export_files) == 4 and all(
        "teal" in row for _, row in export_files.values()
    )
    (plan,) = [plan for plan in written_plans if "map_from_arrays(base_keys" in plan]
    assert not re.search(r"lambda \w+#\d+\) THEN map_from_arrays\(base_keys", plan)

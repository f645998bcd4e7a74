"""Tests for the match update job: derived values, audit rows, reports, queue claiming and serial ordering."""

import json
import random
from uuid import UUID

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, to_json, transform_values, when

from pairsync.jobs.match_update import BATCH_SUMMARY_TABLE, OUTCOMES
from pairsync.jobs.registry import run_job
from pairsync.refresh import outcomes, pricing, reports, requests, rules, serial
from pairsync.refresh.drain import UpdateQueueProcessor
from pairsync.refresh.queries import update_audit_append
from pairsync.refresh.serial import replay_in_claim_order
from pairsync.refresh.sql import APPENDED_AUDIT_FIELDS
from pairsync.refresh.steps import (
    RefreshTables,
    _requested_readings,
    build_refresh_steps,
)
from pairsync.sources.scratch import materialize
from tests.support import (
    NOW,
    assert_matches_sql,
    collect_by_key,
    crawl,
    csv_files,
    match,
    create_warehouse,
    collect_sorted_rows,
    snapshot,
    table,
    tenant,
    update_request,
)

SIZES = {"comp_size": "2", "comp_pack_size": "1", "normalized_comp_size": "0.5"}
EARLIER_AUDIT = {
    "audit_id": "earlier",
    "company_code": "acme",
    "updated_timestamp": NOW,
}
TABLES = {
    "tenants": [tenant(copy_brand_type=True)],
    "brand_master": [
        {"source_store": "Rival_North", "brand": "OWN", "brand_type": "PL"}
    ]
    * 2,
    "match_audit": [EARLIER_AUDIT],
    "product_matches": [
        match(1, comp_brand="Old", comp_title="Old", comp_price="1"),
        match(2, active=False, **SIZES),
        match(3, **SIZES),
        match(4, comp_custom_attributes='{"seller": "x", "comp_total_quantity": "9"}'),
        match(
            5,
            comp_custom_attributes='{"stock": [1, true], "comp_product_total_uom": "g"}',
            comp_price="1",
        ),
        match(6, comp_brand="Old", base_brandtype="EB"),
        match(7, comp_title="Tea"),
    ],
    "gpc_snapshots": [
        snapshot(1, brand="Own", product_title="n/a", list_price="2"),
        snapshot(2, size="2.5", pack_size="6 ct"),
        snapshot(3, size="2.5", pack_size="6 ct"),
        snapshot(
            4,
            product_total_size="5",
            product_total_uom="-",
            pharmacy={"strength_concentration": "10"},
        ),
        snapshot(7, product_title=" Tea "),
    ],
    "pricing_feed": [
        crawl(
            5, pricing_comp_product_total_size="5", pricing_comp_product_total_uom="n/a"
        ),
        crawl(6, brand="n/a"),
    ],
    "update_requests": [
        update_request(1, 1, ["comp_title", "comp_brand"]),
        update_request(1, 99, ["ignored: not the head"]),
        update_request(2, 2, ["comp_size", "comp_pack_size"]),
        update_request(3, 3, ["comp_pack_size", "comp_size"]),
        update_request(4, 4, ["comp_custom_attributes"]),
        update_request(
            5, 5, ["comp_custom_attributes", "comp_price"], "pricing_parquet"
        ),
        update_request(6, 6, ["comp_brand"], "pricing_parquet"),
        update_request(7, 7, ["comp_title"]),
        update_request(
            8, 1, ["comp_price"], ingestion_status="failed", status_comments="earlier"
        ),
    ],
}


@pytest.fixture(scope="module")
def drained(spark, tmp_path_factory):
    warehouse = create_warehouse(spark, tmp_path_factory.mktemp("update"), **TABLES)
    run_job("match-update", warehouse, NOW).raise_unless_succeeded()
    return warehouse


@pytest.fixture(scope="module")
def changes(spark, drained):
    """Return the changed columns and their new values, keyed by match ID."""
    before = collect_by_key(
        table(spark, "product_matches", TABLES["product_matches"]), "match_id"
    )
    after = collect_by_key(drained.read("product_matches"), "match_id")
    assert after.keys() == before.keys()
    return {key: dict(row.items() - before[key].items()) for key, row in after.items()}


def test_writes_only_requested_valid_values_and_derives_brand_type(changes):
    assert changes[1] == {
        "comp_brand": "Own",
        "comp_brandtype": "PL",
        "updated_manager_verified_date": NOW,
    }
    assert changes[6] == {
        "comp_brand": "n/a",
        "comp_brandtype": "EB",
        "updated_manager_verified_date": NOW,
    }


def test_totals_depend_on_key_order_and_inactive_matches_keep_verified_date(changes):
    common_changes = {
        "comp_size": "2.5",
        "comp_pack_size": "6",
        "normalized_comp_total_size": "3",
    }
    assert changes[2] == common_changes | {"comp_total_size": "15"}
    assert changes[3] == common_changes | {
        "comp_total_size": "12",
        "updated_manager_verified_date": NOW,
    }


def test_gpc_replaces_custom_attributes_and_pricing_feed_merges_them(changes):
    gpc_attributes = json.loads(changes[4]["comp_custom_attributes"])
    assert len(gpc_attributes) == 8
    assert {name: value for name, value in gpc_attributes.items() if value} == {
        "comp_strength_concentration": "10"
    }
    assert json.loads(changes[5]["comp_custom_attributes"]) == {
        "stock": [1, True],
        "comp_product_total_size": "5",
        "comp_product_total_uom": "g",
        "comp_strength_concentration": None,
        "comp_strength_concentration_uom": None,
    }
    assert changes[5]["comp_price"] is None


def test_audit_rows_record_old_and_new_values(drained, changes):
    audit_rows = collect_by_key(drained.read("match_audit"), "match_id")
    assert audit_rows.pop(None).items() >= EARLIER_AUDIT.items()
    assert len({UUID(row["audit_id"]) for row in audit_rows.values()}) == 7
    assert json.loads(audit_rows[1]["old_value"]) == {
        "comp_brand": "Old",
        "comp_brandtype": None,
    }
    assert json.loads(audit_rows[1]["new_value"]) == {
        "comp_brand": "Own",
        "comp_brandtype": "PL",
    }
    assert json.loads(audit_rows[5]["new_value"]) == {
        "comp_price": None,
        "comp_custom_attributes": json.loads(changes[5]["comp_custom_attributes"]),
    }
    whitespace_only_audit = audit_rows[7]
    assert (whitespace_only_audit["old_value"], whitespace_only_audit["new_value"]) == (
        "{}",
        "{}",
    )


def test_each_process_gets_a_report_with_its_own_columns(drained):
    files = csv_files(*drained.folders(reports.PROCESS_REPORT).values())
    assert len(files) == 7
    header, modified, missing = files[
        "process_type=gpc/company_code=acme/year=2025/month=01/day=06/report=1-1"
    ]
    value_cols = [
        name
        for key in ("title", "brand", "brandtype")
        for name in (f"updated_comp_{key}", f"comp_{key}")
    ]
    assert header == [*reports.REPORT_ID_COLUMNS, *value_cols]
    assert modified[6:] == ["true", rules.UPDATED, "Old", "Old", "Own", "Old", "PL", ""]
    assert missing[6:] == ["false", rules.GPC_MISSING, "", "", "", "", "", ""]
    assert collect_sorted_rows(
        drained.read(BATCH_SUMMARY_TABLE), "process_id", "success_count", "failed_count"
    )[0] == (1, 1, 1)


def test_requests_are_marked_completed_and_rerun_is_noop(drained):
    queue = collect_by_key(drained.read("update_requests"), "request_id")
    assert (
        queue["r8-1"]["status_comments"],
        queue.pop("r8-1")["updated_timestamp"],
    ) == ("earlier", None)
    assert {
        (row["ingestion_status"], row["updated_timestamp"]) for row in queue.values()
    } == {("completed", NOW)}
    assert run_job("match-update", drained.reopened(), NOW).version == drained.version


def test_append_audit_is_idempotent(spark, tmp_path, drained):
    warehouse = create_warehouse(spark, tmp_path)
    for _ in range(2):
        with warehouse.transaction() as transaction:
            reports.append_audit(transaction, drained.read(OUTCOMES), NOW)
    assert warehouse.read("match_audit").count() == 7


def test_derived_values_fall_back_on_blank_feed_and_status_depends_on_unknown_key_position(
    spark, tmp_path
):
    stored = {
        "comp_brand": "Own",
        "base_brandtype": "EB",
        "comp_size": "2",
        "comp_pack_size": "3",
    }
    keys = ["comp_brand", "comp_size", "comp_pack_size"]
    tables = TABLES | {
        "product_matches": [match(i, **stored) for i in (1, 2, 3)],
        "pricing_feed": [
            crawl(1, brand="", size="", pack_size=""),
            crawl(2),
            crawl(3, brand="Own", pack_size="4"),
        ],
        "update_requests": [
            *(update_request(i, i, keys, "pricing_parquet") for i in (1, 2, 3)),
            update_request(4, 1, ["colour", "comp_price"]),
            update_request(5, 1, ["comp_price", "colour"]),
        ],
    }
    actual = collect_by_key(
        UpdateQueueProcessor(create_warehouse(spark, tmp_path, **tables)).outcomes(),
        "process_id",
    )
    derived = [
        {name: value for name, value in actual[i]["written"] if name not in keys}
        for i in (1, 2, 3)
    ]
    assert derived == [
        {
            "comp_brandtype": "PL",
            "comp_total_size": "6",
            "normalized_comp_total_size": "3",
        },
        {"comp_brandtype": "EB"},
        {
            "comp_brandtype": "PL",
            "comp_total_size": "1",
            "normalized_comp_total_size": "4",
        },
    ]
    assert [actual[i]["status"] for i in (4, 5)] == [
        rules.GPC_ERROR,
        rules.GPC_INVALID_KEY,
    ]


def test_max_processes_claims_oldest_processes_of_requested_type(spark, tmp_path):
    claimed_df = UpdateQueueProcessor(
        create_warehouse(spark, tmp_path, **TABLES), process_type="gpc", max_processes=5
    ).processes
    assert collect_sorted_rows(claimed_df, "process_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (7,),
    ]


def test_assign_batches_orders_null_match_id_first(spark):
    df = spark.createDataFrame(
        [(1, 5), (1, None), (1, 3), (2, 9)], "process_id int, match_id int"
    )
    assert collect_sorted_rows(requests.assign_batches(df, 2)) == [
        (1, 3, 1, 2),
        (1, 5, 2, 2),
        (1, None, 1, 2),
        (2, 9, 1, 1),
    ]


def test_appended_audit_rows_match_sample_data(spark, samples):
    appended = update_audit_append(spark, f"{samples}/sf0.01").toArrow()
    comparable_fields = appended.drop(["audit_id", "old_value", "new_value"])
    assert_matches_sql(comparable_fields, f"{samples}/sf0.01", APPENDED_AUDIT_FIELDS)
    stored = collect_by_key(
        spark.read.parquet(f"{samples}/sf0.01/product_matches.parquet"), "match_id"
    )
    for row in appended.to_pylist():
        old, new = json.loads(row["old_value"]), json.loads(row["new_value"])
        copied_cols = old.keys() - rules.DERIVED_COLUMNS
        assert old.keys() == new.keys()
        assert all(
            old[name] == stored[row["match_id"]][name] != new[name]
            for name in copied_cols
        )
    assert len(set(appended["audit_id"].to_pylist())) == appended.num_rows


def test_serial_mode_makes_earlier_updates_visible_to_later_processes(spark, tmp_path):
    queue = [
        update_request(1, 1, ["comp_size"]),
        update_request(2, 1, ["comp_size"]),
        update_request(3, 1, ["comp_pack_size", "comp_price"]),
        update_request(4, 1, ["comp_price"], "pricing_parquet"),
    ]
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant()],
        product_matches=[match(1, comp_price="1", **SIZES)],
        gpc_snapshots=[snapshot(1, size="5", pack_size="3", list_price="2")],
        pricing_feed=[crawl(1, effective_price="1")],
        update_requests=queue,
    )
    run_job("match-update", warehouse, NOW, serial=True).raise_unless_succeeded()
    assert collect_sorted_rows(warehouse.read(OUTCOMES), "process_id", "modified") == [
        (1, True),
        (2, False),
        (3, True),
        (4, True),
    ]
    assert collect_sorted_rows(
        warehouse.read("product_matches"), "comp_total_size", "comp_price"
    ) == [("15", "1")]


@pytest.mark.parametrize("steps_per_run", [4, 1000])
def test_batched_replay_matches_sequential_updates(spark, tmp_path, steps_per_run):
    """Writes depend on earlier requests: feed comparisons are case-sensitive and global catalog comparisons are not."""
    rng = random.Random(6)
    source_values = {
        "gpc": {"comp_title": "TEA", "comp_url": "from gpc", "comp_uom": "g"},
        "pricing_parquet": {
            "comp_title": "Tea",
            "comp_url": "from feed",
            "comp_uom": "g",
        },
    }
    queue = [(1, "gpc", ["comp_uom"])]
    for _ in range(40):
        keys = rng.sample(["comp_title", "comp_url"], rng.randint(1, 2))
        queue.append((rng.choice([1, 1, 1, 2]), rng.choice(list(source_values)), keys))
    queue += [(1, "pricing_parquet", ["comp_uom"])]
    stored, expected = {1: {}, 2: {}}, {}
    for process_id, (match_id, source, keys) in enumerate(queue):
        normalize = str.lower if source == "gpc" else str
        new = {k: source_values[source][k] for k in keys}
        expected[process_id] = {
            k: new[k]
            for k in keys
            if normalize(new[k]) != normalize(stored[match_id].get(k, ""))
        }
        stored[match_id] |= expected[process_id]

    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant()],
        product_matches=[match(1), match(2)],
        gpc_snapshots=[
            snapshot(i, product_title="TEA", product_url="from gpc", uom="g")
            for i in (1, 2)
        ],
        pricing_feed=[
            crawl(i, product_title="Tea", product_url="from feed", uom="g")
            for i in (1, 2)
        ],
        update_requests=[
            update_request(i, match_id, keys, source)
            for i, (match_id, source, keys) in enumerate(queue)
        ],
    )
    steps_df = materialize(
        build_refresh_steps(
            UpdateQueueProcessor(warehouse).listings(), RefreshTables.of(warehouse)
        )
    )
    actual = collect_by_key(
        outcomes.listing_outcomes(replay_in_claim_order(steps_df, steps_per_run)),
        "process_id",
    )
    assert {
        process_id: dict(row["written"] or []) for process_id, row in actual.items()
    } == expected


def test_single_batch_replay_shuffles_steps_once(spark, tmp_path, written_plans):
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant()],
        product_matches=[match(1)],
        gpc_snapshots=[snapshot(1, product_title="Tea")],
        update_requests=[
            update_request(process_id, 1, ["comp_title"]) for process_id in (3, 1, 2)
        ],
    )
    steps_df = materialize(
        build_refresh_steps(
            UpdateQueueProcessor(warehouse).listings(), RefreshTables.of(warehouse)
        )
    )
    written_plans.clear()
    outcomes_df = outcomes.listing_outcomes(replay_in_claim_order(steps_df))
    assert collect_sorted_rows(outcomes_df, "process_id", "modified") == [
        (1, True),
        (2, False),
        (3, False),
    ]
    shuffle_inputs = [
        part.partition("\n")[0]
        for part in "".join(written_plans).split(") Exchange\n")[1:]
    ]
    assert (
        sum("step" in columns or "buf#" in columns for columns in shuffle_inputs) == 1
    )


def test_last_step_per_match_is_not_replayed(spark, tmp_path, monkeypatch):
    def gpc_only_effect(stored, step, original_effect=rules.effect):
        return when(step["from_gpc"], original_effect(stored, step)).otherwise(
            raise_error(lit("replayed"))
        )

    monkeypatch.setattr(rules, "effect", gpc_only_effect)
    monkeypatch.setattr(serial, "_replayed_run", serial._replayed_run.__wrapped__)
    queue = [(1, "gpc"), (1, "pricing_parquet"), (2, "pricing_parquet")]
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant()],
        product_matches=[match(1), match(2)],
        gpc_snapshots=[snapshot(1, product_title="Tea")],
        pricing_feed=[crawl(i, product_title="Tea") for i in (1, 2)],
        update_requests=[
            update_request(i, match_id, ["comp_title"], source)
            for i, (match_id, source) in enumerate(queue)
        ],
    )
    outcomes_df = UpdateQueueProcessor(warehouse, serial=True).outcomes()
    assert collect_sorted_rows(outcomes_df, "process_id", "modified") == [
        (0, True),
        (1, False),
        (2, True),
    ]


def test_pack_sizes_are_parsed_only_when_size_or_uom_is_requested(
    spark, tmp_path, monkeypatch
):
    def fail_on_first_match(details, original_pack_sizes=pricing.pack_sizes):
        return when(col("match_id") == 0, raise_error(lit("parsed"))).otherwise(
            original_pack_sizes(details)
        )

    monkeypatch.setattr(pricing, "pack_sizes", fail_on_first_match)
    monkeypatch.setattr(
        "pairsync.refresh.steps._requested_readings", _requested_readings.__wrapped__
    )
    details = json.dumps(
        {"all_pack_sizes": json.dumps({"title": {"size": "24", "uom": "oz"}})}
    )
    expected = {"comp_title": "Tea", "comp_size": "24", "comp_uom": "oz"}
    warehouse = create_warehouse(
        spark,
        tmp_path,
        tenants=[tenant(pack_size_store_family="rival")],
        product_matches=list(map(match, range(3))),
        pricing_feed=[
            crawl(i, product_title="Tea", size="1", uom="g", extradetails=details)
            for i in range(3)
        ],
        update_requests=[
            update_request(i, i, [key], "pricing_parquet")
            for i, key in enumerate(expected)
        ],
    )
    outcomes_df = UpdateQueueProcessor(warehouse).outcomes()
    assert collect_sorted_rows(outcomes_df, "match_id", "written") == [
        (i, [entry]) for i, entry in enumerate(expected.items())
    ]


def test_audit_json_serializes_strings_identically_with_and_without_custom_attributes(
    spark, monkeypatch
):
    values = {
        "comp_title": 'a "b"\\/\n\x00\x1f\x7f é \N{TEACUP WITHOUT HANDLE}',
        "comp_size": "1.0",
        "comp_uom": None,
    }
    df = spark.createDataFrame([(values,)], "cells map<string,string>")
    (variant_json,) = df.select(
        to_json(transform_values("cells", lambda _, text: text.cast("variant")))
    ).first()
    monkeypatch.setattr(
        F,
        "transform_values",
        lambda *_: raise_error(lit("variants")).cast("map<string,string>"),
    )
    (actual_json,) = df.select(reports._to_json_object(col("cells"))).first()
    assert actual_json == variant_json and json.loads(actual_json) == values

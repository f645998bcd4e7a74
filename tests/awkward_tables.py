"""Generate small input tables from low-cardinality value pools to force key collisions and each rule's edge cases.

All data is synthetic, including the addresses and the deliberately malformed JSON.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    StructType,
    TimestampType,
)

from pairsync.sources.schemas import INPUT_TABLES

ROW_COUNTS = {
    "brand_master": 40,
    "catalog_snapshots": 400,
    "product_matches": 900,
    "review_matches": 300,
    "gpc_snapshots": 150,
    "pricing_feed": 1500,
    "match_suggestions": 500,
    "ingest_replies": 700,
    "ingestion_requests": 25,
    "update_requests": 300,
    "match_audit": 400,
}

TENANTS = ["aa", "bb", "c c/é'*", "dd", "AA", ""]
STORES = ["x_one"] * 3 + ["mart_two_b"] * 3 + ["X_One", "solo", "a/b c=d", "", None]
SKUS = ["s1", "s1", "S1", "s2", "s3", "s4", "s5", "s6", " s1", "", None]
LISTINGS = ["L1", "", None, *(f"l{i}" for i in range(14))]
TEXTS = [
    *("Tea", "tea", " Tea\xa0", "", " ", None, "n/a", "-", "0", "00", "NA"),
    *('Straße "5", a\\b\r\nc\r', "ÉCRU", "écru", "#x"),
]
TITLES = TEXTS + [
    "Green tea bags 20 ct",
    "GREEN TEA, bags; 20 ct!",
    "Green tea bags 20 ct refill",
    "green tea bags",
    "a b c d e f g",
    "a b c d e f g h i j",
    *(
        " ".join(f"w{i}" for i in range(length))
        for length in (14, 15, 20, 21, 22, 30, 31)
    ),
]
NUMBERS = [
    *(
        "1",
        "2.5",
        " 2.50\t",
        "019.90",
        "19.9",
        ".5",
        "5.",
        "-3",
        "+4",
        "0",
        "0.00",
        "1.005",
        "1.01",
        "7.5",
        "2.75",
    ),
    *(
        "$4.50",
        "1.2.3",
        "6 ct",
        "Case of 24",
        " 2 ct",
        "nan",
        "1e3",
        ".",
        "",
        " ",
        "-",
        None,
    ),
]
BARCODES = [
    *(
        "012345678905",
        "12345678905",
        "1234567890",
        "12345678901",
        "123456789",
        "0099887766554",
        " 99887766554\xa0",
    ),
    *(
        "12345678905, 99887766554",
        "5,\t1234567890 ,",
        "000",
        "12",
        "EAN1234567890",
        ",",
        " ",
        "",
        None,
    ),
]
JSON_DOCUMENTS = [
    '{"colour": "red", "n": 1.0, "sub_sub_sub_subcategory": "Fine"}',
    '{"sub_sub_sub_subcategory":"Fine","n":1,"colour":"red"}',
    ' {"sub_sub_sub_subcategory": "padded", "colour": "NA", "n": 0}',
    '{"colour": {"z": 1, "a": [true, null]}, "n": 1e2, "comp_product_total_size": "2.5"}',
    '{"colour": "0", "n": 100, "comp_product_total_size": 1, "comp_strength_concentration": null}',
    '{"colour": false, "n": 2.5, "comp_product_total_uom": "Tea"}',
    '{"colour": "N/A", "n": true}',
    *(
        '{"colour": "red"} trailing',
        '{"colour": "5/8" wide"}',
        "{'colour': 'red'}",
        '["a", "b"]',
        '["b","a"]',
    ),
    *('[{"colour": "red"}]', "{}", "7", "", None),
]
AUDIT_PAYLOADS = [
    *(
        json.dumps({"comp_title": title, "comp_price": price})
        for title in ("a", "b", None)
        for price in ("1", 2)
    ),
    *(
        '{"comp_brand": "x"}',
        '{"comp_brand": {"nested": "x"}}',
        '{"comp_title": "a"} x',
        "[]",
        "{}",
        None,
    ),
]
PACK_SIZES_JSON = '{"title": {"size": "n/a", "uom": " oz "}, "item_weight": {"size": " 2.5", "uom": "g"}}'
EXTRA_DETAILS = [
    json.dumps({"all_pack_sizes": value})
    for value in (
        PACK_SIZES_JSON,
        PACK_SIZES_JSON,
        json.loads(PACK_SIZES_JSON),
        "{x",
        "[]",
    )
]
UPDATE_KEYS = [
    *(
        ["comp_title"],
        ["comp_size", "comp_uom"],
        ["comp_pack_size", "comp_size"],
        ["comp_brand", "comp_brand"],
    ),
    *(
        ["comp_price", "comp_upc"],
        ["comp_custom_attributes"],
        ["comp_price", "nope"],
        ["nope", "comp_title"],
    ),
    *(["comp_sku"], [], "comp_title", None),
]
FLAGS = [
    None,
    None,
    None,
    "segment_view",
    "copy_brand_type",
    "no_such_flag",
    "tpvr_level",
]
DAYS = [date(2024, 12, 30), date(2025, 1, 4), date(2025, 1, 5), date(2025, 1, 6)]
TIMESTAMPS = [
    start + timedelta(minutes=minutes)
    for start in (datetime(2024, 12, 15, tzinfo=UTC), datetime(2025, 1, 5, tzinfo=UTC))
    for minutes in (-0.01, 0, 30, 60, 60.01, 90.02, 45 * 60, 45.5 * 60)
]

# Each column uses the value pool of the first suffix that matches its name.
VALUES_BY_SUFFIX = {
    "company_code client": TENANTS + ["unknown"],
    "source_store store_key": STORES,
    "base_sku parent_sku": SKUS,
    "comp_sku": LISTINGS,
    "upc": BARCODES,
    "title": TITLES,
    "size price quantity concentration": NUMBERS,
    "attributes": JSON_DOCUMENTS,
    "extradetails": EXTRA_DETAILS + ["{", None],
    "old_value new_value": AUDIT_PAYLOADS,
    "match_type": ["exact"] * 6
    + ["equivalent", "similar", "reference", "undetermined", "Exact", None],
    "match_status": ["product_found"] * 9 + ["gone", None],
    "deleted_by": [None] * 12 + [""],
    "deleted_date": [None] * 12 + TIMESTAMPS[:1],
    "match_date seen_date": [
        None,
        0,
        -1,
        1_736_035_199,
        1_736_035_200,
        1_736_121_599,
        1_736_121_600,
        1_710_037_800,
    ],
    "capture_date load_date": DAYS,
    "matcher": [
        " a@b.example\xa0",
        "x@InHouse.example",
        "a@b",
        "a @b.example",
        "by a@b.example too",
        "",
        None,
    ],
    "model_used": [
        "UPC_a",
        "titles",
        "titles",
        "Customer Fastlane",
        "automation-reactivated-matches",
        None,
    ],
    "score": [0.1, 0.3, 0.5, 0.7, 0.9, None],
    "customer_review_state": [
        "unverified",
        "customer_verified",
        "both_customer_manager_verified",
        "other",
        None,
    ],
    "tpvr_worker tpvr_manager": ["w", "W", "", None, None],
    "worker_choice": ["verify_match", "reject", None],
    "segment segments": ["Core", "core", "A / b", "..", "all", "", None],
    "match_reason reason_value reason": ["size", "Size", "brand", "", None],
    "feed_year": ["2025"] * 30 + ["2024", "0000", "125"],
    "feed_month": ["01"] * 30 + ["00", ""],
    "feed_day": ["9"] * 8 + ["30", "32", "09"],
    "ingestion_status": ["pending"] * 5 + ["processing", "completed"],
    "process_type": ["gpc", "pricing_parquet"] * 4 + ["recrawl", None],
    "update_level": ["match", "match", "competitor", None],
    "updated_by updated_reason update_action update_source": ["one", "two"],
    "tpvr_level": [0, 1, 2, 2, None],
    "reports_available": ["tpvr", "tpvr", "tpvr_upc", "tpvr_manager", "TPVR", None],
    "store_family": ["mart", "mart", "_", "", None],
    "target_column": [
        "base_title",
        "base_price",
        "base_alt_price",
        "base_upc",
        "base_total_size",
        "base_img",
        None,
    ],
    "sources": [
        "sku",
        "size",
        "brand",
        "upc",
        "list_price",
        "reg_price",
        "additional_attributes",
        "nope",
        None,
    ],
    "transform_name": [None, None, None, "first_number", "json_extract", "nope"],
    "json_key": ["colour", "n", None],
    "enabled_by_flag": FLAGS,
    "is_banner_inactive": [False, False, None, True],
}


def _value(rng, name, data_type):
    if isinstance(data_type, StructType):
        return _row(rng, data_type) if rng.random() < 0.9 else None
    if isinstance(data_type, ArrayType):
        elements = [
            _value(rng, name, data_type.elementType)
            for _ in range(rng.choice([0, 1, 2, 6, 8, 8]))
        ]
        return elements if rng.random() < 0.9 else None
    for suffixes, values in VALUES_BY_SUFFIX.items():
        if name.endswith(tuple(suffixes.split())) and not isinstance(
            data_type, DecimalType
        ):
            return rng.choice(values)
    values_by_type = {
        BooleanType: [True, True, True, False, None],
        DecimalType: [
            *map(Decimal, ("4.50", "-4.50", "0.00", "19.90", "2.50")),
            None,
            None,
        ],
        TimestampType: [*TIMESTAMPS, None, None],
    }
    return rng.choice(values_by_type.get(type(data_type), TEXTS))


def _row(rng, schema):
    return {field.name: _value(rng, field.name, field.dataType) for field in schema}


def _random_base_store(rng, company_code):
    return f"{company_code}_{rng.choice([company_code, company_code, company_code, company_code, 'outlet'])}"


def _tenant(rng, company_code):
    config = {
        "competitor_name_enabled": rng.choice([True, False]),
        "extended_category_enabled": rng.choice([True, None]),
        "reference_review_state_enabled": rng.choice([True, False]),
        "additional_columns": rng.sample(
            ["base_custom_attributes", "comp_custom_attributes", "base_sku", "nope"], 3
        ),
        "custom_attributes": {
            "base_keys": ["colour", "n", "n"],
            "comp_keys": rng.choice([["colour"], [], "colour"]),
        },
        "external_columns": {
            "Z.b`x": "colour",
            "Segment": "base_title",
            "base_url": "n",
            "A": "score",
            "B": "nope",
        },
    }
    configs = [json.dumps({"export_config": config})] * 5 + ['{"export_config": ', None]
    features = [
        {
            "feature_name": name,
            "is_enabled": enabled,
            "feature_config": rng.choice(configs),
        }
        for name, enabled in (
            ("match_library", company_code != "dd"),
            ("MATCH_library", company_code == "aa"),
            ("other", True),
        )
    ]
    row = _row(rng, INPUT_TABLES["tenants"])
    segments = [
        {
            "banner": _random_base_store(rng, company_code),
            "segments": rng.choices(VALUES_BY_SUFFIX["segment segments"], k=5),
        }
    ]
    return row | {
        "company_code": company_code,
        "base_banners": [
            f"{company_code}_{company_code}",
            f"{company_code}_{company_code}",
            f"{company_code}_outlet",
            None,
        ],
        "competitor_banners": [
            {"store_key": "x_one"},
            *(row["competitor_banners"] or []),
        ],
        "base_segments": segments * 2,
        "features": features,
        "catalog_syncup_process": company_code != "AA" or None,
        "synced_capture_date": (
            DAYS[-1]
            if company_code == "dd"
            else rng.choice([None, DAYS[0], date(2026, 1, 1)])
        ),
    }


def mutate_matches(rng, matches):
    """Return the matches with random deletes, inserts and updates to a few or most columns, including the tenant."""

    def mutate_row(row):
        source_row = rng.choice(matches)
        columns = rng.sample(
            sorted(row.keys() - {"match_id"}), rng.choice([0, 0, 0, 1, 5, 50])
        )
        return row | {column: source_row[column] for column in columns}

    max_id = max(row["match_id"] for row in matches)
    new_matches = [
        rng.choice(matches) | {"match_id": max_id + offset} for offset in range(1, 60)
    ]
    return [mutate_row(row) for row in matches + new_matches if rng.random() < 0.9]


def generate_edge_case_tables(seed):
    """Return all input tables as lists of dicts. Only nullability and unique ID constraints are guaranteed."""
    rng = random.Random(seed)
    tables = {
        name: [_row(rng, INPUT_TABLES[name]) for _ in range(row_count)]
        for name, row_count in ROW_COUNTS.items()
    }
    tables["tenants"] = [_tenant(rng, company_code) for company_code in TENANTS]
    for name, rows in tables.items():
        for i, row in enumerate(rows):
            overrides = {
                **dict.fromkeys(("gpc_id", "suggestion_id", "match_id"), i),
                **dict.fromkeys(
                    ("request_id", "audit_id"), f"id-{rng.getrandbits(40)}"
                ),
                **dict.fromkeys(
                    ("created_timestamp", "ingested_timestamp"), rng.choice(TIMESTAMPS)
                ),
                "process_id": rng.randrange(70),
                "base_source_store": _random_base_store(rng, row.get("company_code")),
                "sku": rng.choice(SKUS if name == "catalog_snapshots" else LISTINGS),
            }
            row.update(
                {column: value for column, value in overrides.items() if column in row}
            )

    for row in tables["catalog_snapshots"]:
        row["source_store"] = _random_base_store(rng, row["company_code"])
        row["parent_sku"] = rng.choice([row["parent_sku"], "missing", None, None, None])
    for row in tables["gpc_snapshots"][::9]:
        row["capture_date"] = None
    for row in tables["pricing_feed"][::2]:
        source_match = rng.choice(tables["product_matches"])
        row.update(
            client=source_match["company_code"], base_sku=source_match["base_sku"]
        )
        row.update(
            source_store=source_match["comp_source_store"], sku=source_match["comp_sku"]
        )
    for row in tables["ingest_replies"]:
        row["suggestion_id"] = rng.randrange(ROW_COUNTS["match_suggestions"] + 20)
    for row in tables["match_audit"]:
        row.update(
            match_id=rng.choice([None, -1, *range(12)]),
            updated_timestamp=rng.choice(TIMESTAMPS),
        )
    for row in tables["update_requests"]:
        company_code = TENANTS[row["process_id"] % len(TENANTS)]
        source_match = rng.choice(
            [
                match
                for match in tables["product_matches"][:200]
                if match["company_code"] == company_code
            ]
        )
        row.update(
            {
                column: source_match[column]
                for column in source_match
                if column in row and rng.random() < 0.96
            }
        )
        options = {
            "keys": rng.choice(UPDATE_KEYS),
            "active": rng.choice([True, False, None, "true"]),
            "inactive_only": rng.choice([True, None, None]),
            "start_date": rng.choice([None, None, "", "2025-01-05", "2025-02-30"]),
            "end_date": rng.choice([None, "", "2025-01-06", "soon"]),
        }
        row["additional_attributes"] = rng.choice(
            [json.dumps(options)] * 15 + ["{", None]
        )
        row["match_id"] = rng.choice([row["match_id"]] * 15 + [None])
    for name in ("brand_master", "catalog_snapshots", "pricing_feed", "ingest_replies"):
        tables[name] += tables[name][::7]
    tables["match_audit"] += [
        row | {"audit_id": f"retry-{row['audit_id']}"}
        for row in tables["match_audit"][::7]
    ]
    tables["later_matches"] = mutate_matches(rng, tables["product_matches"])
    return tables

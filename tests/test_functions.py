"""Unit tests for scalar column expressions."""

import itertools
import json
import random
from datetime import date
from decimal import Decimal, localcontext
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import pytest
from pyspark.sql.functions import map_values, to_json

from pairsync.functions import barcodes, documents, numbers, text, times
from pairsync.functions.columns import map_of, merge_maps
from pairsync.functions.identifiers import uuid_v5
from pairsync.functions.matches import store_short_name


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configured):
    """Return a helper that checks a column function against `{argument or argument tuple: expected}` cases."""
    configured({"spark.sql.ansi.enabled": request.param})

    def assert_cases(function, cases):
        arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = spark.createDataFrame(
            pa.table(
                {f"a{index}": values for index, values in enumerate(zip(*arguments))}
            )
        )
        results = [row[0] for row in df.select(function(*df.columns)).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(
        text.trim,
        {"\t a b\xa0\N{IDEOGRAPHIC SPACE}\n": "a b", " ": "", "": "", None: None},
    )


def test_detects_placeholder_values(check):
    check(
        text.is_marker,
        {None: True, "": True, " N/A\xa0": True, "0": True, "00": False, "nah": False},
    )


def test_comparison_ignores_case_but_not_whitespace(check):
    check(
        text.differs_ignoring_case,
        {
            ("ÉCRU", "écru"): False,
            ("", None): False,
            (None, None): False,
            ("a", "a "): True,
            ("a", None): True,
        },
    )


def test_formats_customer_facing_text(check):
    check(
        text.capitalize_first,
        {"in REVIEW now": "In REVIEW now", "é": "É", "": "", None: ""},
    )
    check(text.spreadsheet_code, {"007": "\t007", "": "\t", None: "\tnull"})
    check(
        store_short_name,
        {"acme_north_2": "north", "acme": None, "acme_": "", None: None},
    )


def test_word_set_returns_sorted_distinct_tokens(check):
    check(
        text.word_set,
        {"Tea, TEA & crème 20ct": ["20ct", "cr", "me", "tea"], "–": [], None: None},
    )


def test_number_parses_only_plain_decimals(check):
    invalid_cases = dict.fromkeys(
        ["$4", "6 ct", "nan", "Infinity", "1e3", "4d", ".", "", "1.2.3", "٣", None]
    )
    check(
        numbers.number,
        {"7": 7.0, "\xa0-1.50\n": -1.5, ".5": 0.5, "+5.": 5.0} | invalid_cases,
    )
    check(
        numbers.positive_number,
        {"0.01": 0.01, "+007": 7.0, "0.00": None, "-3": None} | invalid_cases,
    )


def test_amount_keeps_only_digits_and_decimal_points(check):
    cases = {
        "$4.50": "4.5",
        "-04.5 USD": "4.5",
        "100": "100",
        "10.": "10",
        ".50": "0.5",
        "0.0": "0",
    }
    check(
        numbers.amount,
        cases | {"9" * 50: "9" * 50} | dict.fromkeys(["1.2.3", "call", ".", None]),
    )


def test_exact_product_supports_arbitrary_precision(check):
    rng = random.Random(1)

    def generate_decimal_string():
        return ".".join(
            "".join(rng.choices("0123456789", k=rng.choice([1, 3, 12, 30])))
            for _ in range(2)
        )

    with localcontext(prec=200):
        pairs = [
            (generate_decimal_string(), generate_decimal_string()) for _ in range(60)
        ]
        cases = {
            pair: f"{(Decimal(pair[0]) * Decimal(pair[1])).normalize():f}"
            for pair in pairs
        }
    cases |= {
        ("0.333333333", "3"): "0.999999999",
        ("2.5", "400000000000"): "1000000000000",
        ("0", "5"): "0",
    }
    check(
        lambda *factors: numbers.exact_product(*map(numbers.amount, factors)),
        cases | {("2", None): None},
    )


def test_price_comparison_supports_arbitrary_precision(check):
    cases = {
        ("0.1", "0.3"): False,
        ("0.1", "0.3000000000000001"): True,
        ("5", "9" * 30): True,
        ("0", "1"): None,
    }
    cases |= {("0." + "0" * 20 + "1", "0." + "0" * 20 + "4"): True}
    check(
        lambda low, high: numbers.sign_of_sum(
            (3, numbers.price(low)), (-1, numbers.price(high))
        )
        < 0,
        cases,
    )


def test_least_significant_digit_affects_comparison_and_rounding(check):
    base_values = [
        "1.1",
        "100",
        "0." + "0" * 30 + "7",
        "9" * 40 + ".5",
        "12345678.12345678",
    ]
    epsilon = Decimal("1e-45")
    with localcontext(prec=200):
        comparison_cases = {
            (old, f"{Decimal(old) * Decimal('1.1') + sign * epsilon:f}"): sign
            for old in base_values
            for sign in (-1, 0, 1)
        }
        rounding_cases = {
            (
                f"{Decimal(divisor) * Decimal('2.0000015') + sign * epsilon:f}",
                divisor,
            ): (2.000001 if sign < 0 else 2.000002)
            for divisor in base_values
            for sign in (-1, 0, 1)
        }
    comparison_cases[("1.1", "1.21000000000000000001")] = 1
    check(
        lambda old, new: numbers.sign_of_sum(
            (10, numbers.price(new)), (-11, numbers.price(old))
        ),
        comparison_cases,
    )
    rounding_cases |= {
        ("1", "3"): 0.333333,
        ("0.3", "0.1"): 3.0,
        ("1" + "0" * 30, "4"): 2.5e29,
        ("1", "0"): None,
    }
    check(
        lambda *operands: numbers.rounded_quotient(
            *map(numbers.price, operands), places=6
        ),
        rounding_cases,
    )


def test_price_ordering_is_exact_beyond_double_precision(check):
    cases = {
        ("9." + "9" * 30, "10"): True,
        ("10", "10." + "0" * 30 + "1"): True,
        ("010.0", "+10"): False,
    }
    check(lambda low, high: numbers.price(low) < numbers.price(high), cases)


def test_extracts_first_number_or_word(check):
    check(
        numbers.first_numeral_or_word,
        {"Case of 24": "24", "2.5 lb": "2.5", "Single pack": "Single", None: None},
    )


def test_plain_text_has_no_exponent_and_no_trailing_zeros(check):
    check(
        numbers.plain_text,
        {3.0: "3", 2.5: "2.5", 1e10: "10000000000", 1e-7: "0.0000001", 0.0: "0"},
    )


def test_cents_or_text(check):
    cases = {
        "019.9": "19.90",
        "1.005": "1.01",
        "-0.001": "0.00",
        " ": "0.00",
        " Tea ": "Tea",
        None: None,
    }
    check(numbers.cents_or_text, cases)


# These JSON documents are deliberately malformed.
MALFORMED_JSON = [
    '{"a": 1} x',
    '{"a": 1}]',
    '{"a": 1}, {}',
    "{'a': 1}",
    '{"a": NaN}',
    "{",
    "",
    None,
]


def test_canonical_json(check):
    cases = {
        '{"b": [2, 1.0], "a": "1.0"}': '{"a":"1.0","b":[2,1]}',
        "[1e2, 10.05]": "[100,10.05]",
        " null ": "null",
    }
    check(
        documents.canonical,
        cases | dict.fromkeys([*MALFORMED_JSON, '{"a": 1, "a": 2}']),
    )


def test_json_members_preserve_key_order_and_value_text(check):
    def serialize_member_values(value):
        return to_json(map_values(documents.members(value)))

    cases = {
        '{"z": "x", "a": {"k": 1, "b": true}, "n": null}': r'["x","{\"k\":1,\"b\":true}",null]',
        "{}": "[]",
    }
    check(
        serialize_member_values,
        cases | dict.fromkeys([*MALFORMED_JSON, '[{"a": 1}]', "7", "null"]),
    )


def test_duplicate_json_keys_keep_last_value(check):
    duplicate_key_json = (
        r'{"z": 1, "a": "0", "q\"": "[1]", "n": null, "l": [true], "z": 2}'
    )
    check(
        documents.members,
        {
            duplicate_key_json: {
                "z": "2",
                "a": "0",
                'q"': "[1]",
                "n": None,
                "l": "[true]",
            }
        },
    )
    cases = {
        duplicate_key_json: r'{"a":"0","l":[true],"n":null,"q\"":"[1]","z":2}',
        '{"o": {"k": 1, "k": 2}}': '{"o":{"k":2}}',
    }
    check(
        lambda value: to_json(documents.parse(value)),
        cases | dict.fromkeys(MALFORMED_JSON),
    )


def test_json_accessors_do_not_coerce_types(check):
    def get_member(value):
        return documents.parse_variant_map(value)["a"]

    check(
        lambda value: documents.as_string(get_member(value)),
        {'{"a": "0"}': "0", '{"a": 0}': None, "[]": None},
    )
    check(
        lambda value: documents.is_true(get_member(value)),
        {'{"a": true}': True, '{"a": "true"}': False, "{}": False},
    )


def test_barcode_check_digit_handling_matches_reference_implementation(check):
    def reference_barcodes_agree(left, right):
        short, long = sorted((left.lstrip("0"), right.lstrip("0")), key=len)
        return len(short) < 3 or short[:-1] in (long[:-1], long[:-2])

    rng = random.Random(0)
    codes = {"".join(rng.choices("012", k=rng.randint(1, 6))) for _ in range(90)}
    cases = {
        pair: reference_barcodes_agree(*pair)
        for pair in itertools.product(codes, codes)
    }
    check(
        barcodes.barcodes_agree,
        cases | {("12", "x"): False, ("12", None): False, ("", "12"): False},
    )


def test_choose_barcode(check):
    candidates = "111111111111, 222222222222\t333333333333,"
    cases = {
        (candidates, " 022222222222", "Fuzzy_UPC"): "222222222222",
        (candidates, "22222222222", "titles"): "111111111111",
        (candidates, "999999999999", "upc"): "111111111111",
        (candidates, None, None): "111111111111",
        (" , ", "1", "upc"): None,
    }
    check(barcodes.choose_barcode, cases)


def test_epoch_conversions_use_utc_regardless_of_session_time_zone(check):
    dst_gap_epoch_seconds = 1_710_037_800
    check(
        times.minute_text,
        {
            dst_gap_epoch_seconds: "2024-03-10 02:30",
            -1: "1969-12-31 23:59",
            2**62: None,
        },
    )
    check(
        times.epoch_date,
        {86_399: date(1970, 1, 1), 86_400: date(1970, 1, 2), None: None},
    )


def test_uuid_v5_matches_standard_library(check):
    names = ["", "é", *map(str, range(40))]
    check(
        lambda name: uuid_v5(NAMESPACE_URL, name),
        {name: str(uuid5(NAMESPACE_URL, name)) for name in names},
    )


def test_merge_maps_applies_updates_including_nulls(check):
    def apply_update(old, new):
        return merge_maps(map_of({"kept": old, "set": old}), map_of({"set": new}))

    check(
        apply_update,
        {
            ("a", "b"): {"kept": "a", "set": "b"},
            ("a", None): {"kept": "a", "set": None},
        },
    )


def test_duplicate_json_keys_keep_last_value_at_any_depth(check):
    rng = random.Random(4)

    def generate_json(depth):
        if not depth or rng.random() < 0.2:
            return rng.choice(
                ["1", "null", '"x,{\\"a\\":["', '"0"', "[]", "{ }", "true"]
            )
        entries = [generate_json(depth - 1) for _ in range(rng.randint(1, 3))]
        if depth < 6 and rng.random() < 0.3:
            return f"[{' , '.join(entries)}]"
        keys = ['"a"', '"\\u0061"', '"b,}"', '""']
        return (
            "{" + ",".join(f" {rng.choice(keys)} :{entry}" for entry in entries) + "}"
        )

    json_docs = [generate_json(6) for _ in range(40)]
    cases = {
        doc: json.dumps(json.loads(doc), sort_keys=True, separators=(",", ":"))
        for doc in json_docs
    }
    check(
        lambda doc: to_json(documents.parse(doc)),
        cases | {'{"a": x, "a": 1}': None, '{"a": 1, "a": 2]': None},
    )

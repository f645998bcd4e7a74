"""Parse JSON string columns. Malformed documents are treated as null, and duplicate keys resolve to the last value.

Spark's parsers stop after the first value, so they accept invalid trailing content. Each input is therefore parsed as
the first element of a two-element array, and is valid only if the parser reaches the sentinel in the second.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    concat,
    element_at,
    expr,
    from_json,
    get,
    lit,
    map_contains_key,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from pairsync.functions.columns import ColumnOrName, bind

_END_SENTINEL = "end of document"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrap_in_array(text: ColumnOrName, sentinel: str) -> Column:
    return concat(lit("["), text, lit(f",{sentinel}]"))


def _parse_wrapped_members(text: ColumnOrName) -> Column:
    return from_json(
        _wrap_in_array(text, f'{{"{_END_SENTINEL}":null}}'),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )


def parse_strict(text: ColumnOrName) -> Column:
    """Parse JSON into a variant. Return null if it is malformed or has duplicate keys."""
    wrapped = try_parse_json(_wrap_in_array(text, f'"{_END_SENTINEL}"')).cast(
        "array<variant>"
    )
    return bind(
        wrapped,
        lambda pair: when(get(pair, 1).cast("string") == _END_SENTINEL, get(pair, 0)),
    )


def parse(text: ColumnOrName) -> Column:
    """Parse JSON into a variant, returning null on failure.

    Spark's variant parser rejects duplicate keys, so rejected objects are retried with keys deduplicated at every depth.
    """
    is_object = map_contains_key(get(_parse_wrapped_members(text), 1), _END_SENTINEL)
    return coalesce(
        parse_strict(text), when(is_object, try_parse_json(_deduplicate_keys(text)))
    )


def _deduplicate_keys(text: ColumnOrName) -> Column:
    """Deduplicate the keys of every object in valid JSON, keeping the last occurrence.

    Tokens are accumulated on a stack with one frame per open bracket. Each frame holds its entries as strings, last first.
    """

    def deduplicate_entries(entries: Column) -> Column:
        quoted_keys = transform(
            entries, lambda entry: regexp_extract(entry, _STRING_PATTERN, 0)
        )
        decoded_keys = transform(
            quoted_keys, lambda key: coalesce(try_parse_json(key).cast("string"), key)
        )
        return bind(
            decoded_keys,
            lambda keys: F.filter(
                entries, lambda _, i: array_position(keys, keys[i]) == i + 1
            ),
        )

    def tail(values: Column) -> Column:
        return F.slice(values, 2, size(values))

    def append_to_entry(stack: Column, suffix: Column) -> Column:
        return array_prepend(
            tail(stack), array_prepend(tail(stack[0]), concat(stack[0][0], suffix))
        )

    def consume_token(stack: Column, token: Column) -> Column:
        entries = array_join(
            reverse(
                when(token == "}", deduplicate_entries(stack[0])).otherwise(stack[0])
            ),
            ",",
        )
        return (
            when(
                token.isin("{", "["),
                array_prepend(append_to_entry(stack, token), array(lit(""))),
            )
            .when(
                token.isin("}", "]"),
                append_to_entry(tail(stack), concat(entries, token)),
            )
            .when(token == ",", array_prepend(tail(stack), array_prepend(stack[0], "")))
            .otherwise(append_to_entry(stack, token))
        )

    tokens = regexp_extract_all(
        text, lit(_STRING_PATTERN + r'|[{}\[\],]|[^"{}\[\],]++'), 0
    )
    return aggregate(
        tokens, expr("CAST(array(array('')) AS array<array<string>>)"), consume_token
    )[0][0]


def canonical(text: ColumnOrName) -> Column:
    """Return canonical JSON, normalizing key order, whitespace and number format (1 versus 1.0).

    Documents with duplicate keys return null.
    """
    # Numbers with an exponent serialize as '100.0'. Match string literals first so they are left unchanged.
    return regexp_replace(
        to_json(parse_strict(text)), r'("(?:[^"\\]++|\\.)*+")|\.0(?![0-9E])', "$1"
    )


def members(text: ColumnOrName) -> Column:
    """Parse a JSON object into a string map in first-seen key order. Strings are unquoted; other values are compact JSON."""

    def deduplicate_map(raw_map: Column) -> Column:
        keys = reverse(map_keys(raw_map))
        values = reverse(map_values(raw_map))
        unique_keys = array_distinct(map_keys(raw_map))
        last_values = transform(
            unique_keys,
            lambda key: element_at(values, array_position(keys, key).cast("int")),
        )
        return when(
            size(unique_keys) < size(raw_map), map_from_arrays(unique_keys, last_values)
        ).otherwise(raw_map)

    wrapped = _parse_wrapped_members(text)
    return bind(
        wrapped,
        lambda pair: when(
            map_contains_key(get(pair, 1), _END_SENTINEL), deduplicate_map(get(pair, 0))
        ),
    )


def parse_variant_map(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of variants, which distinguish the string '0' from the number 0."""
    return parse(text).try_cast("map<string,variant>")


def get_path(document: ColumnOrName, path: str, data_type: str = "variant") -> Column:
    """Extract the value at a dotted path of a parsed document, or null if it is missing or the cast fails."""
    return try_variant_get(document, f"$.{path}", data_type)


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return bind(
        value,
        lambda variant: when(
            schema_of_variant(variant) == "STRING", variant.cast("string")
        ),
    )


def is_true(value: Column) -> Column:
    """Check whether a variant is the JSON literal ``true``."""
    return to_json(value).eqNullSafe("true")

"""Helpers for building column expressions, maps and array literals."""

import json
import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    create_map,
    expr,
    from_json,
    get,
    lit,
    map_concat,
    map_filter,
    map_keys,
    transform,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def sql_literal(value: str | int) -> str:
    """Format a string or integer as a Spark SQL literal, Unicode-escaping characters outside a safe ASCII set."""
    if isinstance(value, int):
        return f"{value}L"
    return (
        "'"
        + re.sub("[^0-9A-Za-z_./=: -]", lambda match: rf"\U{ord(match[0]):08X}", value)
        + "'"
    )


def is_in(expression: str, values: Iterable[str | int]) -> Column:
    """Build an IN predicate for a column name or SQL expression, avoiding the per-value JVM calls of ``isin``."""
    literals = ", ".join(map(sql_literal, sorted(values)))
    return expr(f"{expression} IN ({literals})") if literals else lit(False)


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (lit(name), value))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``func`` references it.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches. It also inlines a column's
    definition into a lambda that references it once, causing it to be recomputed for every element.
    """
    return get(transform(array(value), func), 0)


def literal_string_array(values: Iterable[str]) -> Column:
    """Build a literal string array, avoiding the per-element JVM calls of ``lit``."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def literal_struct_array(rows: Iterable[Mapping], fields: str) -> Column:
    """Build a literal array of structs, with the struct schema given as DDL in ``fields``."""
    return from_json(lit(json.dumps(list(rows))), f"array<struct<{fields}>>")


def map_of(entries: Mapping[str, ColumnOrName]) -> Column:
    return create_map(
        *(arg for key, value in entries.items() for arg in (lit(key), value))
    )


def merge_maps(base: ColumnOrName, updates: ColumnOrName) -> Column:
    """Merge ``updates`` into the ``base`` map, overwriting existing keys."""
    return bind(
        as_column(updates),
        lambda new: map_concat(
            map_filter(base, lambda key, _: ~array_contains(map_keys(new), key)), new
        ),
    )

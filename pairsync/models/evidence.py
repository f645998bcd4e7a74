"""Non-null categorical features that compare the two sides of a match or suggestion."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    floor,
    least,
    lit,
    nullifzero,
    try_divide,
    when,
)

from pairsync.functions.barcodes import compare_barcodes
from pairsync.functions.columns import bind
from pairsync.functions.numbers import first_numeral
from pairsync.functions.text import normalize_text, is_marker, word_set


def _compare_attribute(name: str, normalize: Callable[[str], Column]) -> Column:
    is_equal = normalize(f"base_{name}") == normalize(f"comp_{name}")
    return coalesce(is_equal.cast("string"), lit("unknown"))


def compare_text(name: str) -> Column:
    return _compare_attribute(
        name, lambda column: when(~is_marker(column), normalize_text(column))
    )


def compare_quantity(name: str) -> Column:
    return _compare_attribute(
        name, lambda column: nullifzero(first_numeral(column).try_cast("double"))
    )


def compare_upc() -> Column:
    return compare_barcodes("base_upc", "comp_upc")


def title_overlap() -> Column:
    """Return the fraction of the shorter title's words found in the other title, binned into quarters."""

    def overlap_coefficient(word_sets: Column) -> Column:
        base, comp = word_sets[0], word_sets[1]
        min_size = least(array_size(base), array_size(comp))
        return try_divide(array_size(array_intersect(base, comp)), min_size)

    overlap_bin = floor(
        bind(array(word_set("base_title"), word_set("comp_title")), overlap_coefficient)
        * 4
    )
    return coalesce(overlap_bin.cast("string"), lit("unknown"))

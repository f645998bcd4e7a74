"""Parse and compare barcodes, which stores publish with or without leading zeros and a check digit."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    least,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_substr,
    when,
)

from pairsync.functions.columns import ColumnOrName, bind
from pairsync.functions.text import WHITE_SPACE, trim

MIN_SIGNIFICANT_DIGITS = 3
VERDICTS = NOT_COMPARABLE, TOO_SHORT, AGREEING, DISAGREEING = (
    "not_comparable",
    "too_short",
    "agreeing",
    "disagreeing",
)


def split_barcodes(value: ColumnOrName) -> Column:
    """Split a whitespace- or comma-separated list of barcodes into an array."""
    return regexp_extract_all(value, lit(f"[^,{WHITE_SPACE}]+"), 0)


def significant_digits(value: ColumnOrName) -> Column:
    """Trim a barcode and strip its leading zeros. Return null unless the trimmed value is all digits."""
    return ltrim(regexp_substr(trim(value), lit(r"\A[0-9]++\z")), lit("0"))


def compare_barcodes(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compare two barcodes and return one of ``VERDICTS``, ignoring the check digit, which either may lack."""

    def classify_pair(digits: Column) -> Column:
        left_digits, right_digits = digits[0], digits[1]
        min_length = least(length(left_digits), length(right_digits))
        same_prefix = F.left(left_digits, min_length - 1) == F.left(
            right_digits, min_length - 1
        )
        return (
            when(left_digits.isNull() | right_digits.isNull(), NOT_COMPARABLE)
            .when(min_length < MIN_SIGNIFICANT_DIGITS, TOO_SHORT)
            .when(
                (F.abs(length(left_digits) - length(right_digits)) <= 1) & same_prefix,
                AGREEING,
            )
            .otherwise(DISAGREEING)
        )

    return bind(
        array(significant_digits(left), significant_digits(right)), classify_pair
    )


def barcodes_agree(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two numeric barcodes could identify the same product. Those too short to compare count as a match."""
    return compare_barcodes(left, right).isin(AGREEING, TOO_SHORT)


def choose_barcode(
    listed: ColumnOrName, competitor_barcode: ColumnOrName, model: ColumnOrName
) -> Column:
    """Select the first listed barcode. For UPC models, prefer the first that matches the competitor's barcode."""
    barcodes = split_barcodes(listed)
    matching_barcodes = F.filter(
        barcodes, lambda barcode: barcodes_agree(barcode, competitor_barcode)
    )
    return coalesce(
        when(lower(model).contains("upc"), get(matching_barcodes, 0)), get(barcodes, 0)
    )

"""Parsing, exact arithmetic and formatting for numbers stored as free text."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    floor,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    repeat,
    replace,
    sequence,
    signum,
    substr,
    substring_index,
    try_divide,
    try_multiply,
    when,
)

from pairsync.functions.columns import ColumnOrName, as_column, bind, named_struct
from pairsync.functions.text import WHITE_SPACE, first_word, trim

_NUMBER_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PADDING_PATTERN = f"[{WHITE_SPACE}]*+"


def _parse_number(value: ColumnOrName, pattern: str, data_type: str) -> Column:
    return regexp_extract(
        value, rf"\A{_PADDING_PATTERN}({pattern}){_PADDING_PATTERN}\z", 1
    ).try_cast(data_type)


def number(value: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a plain, optionally signed decimal. Return null for anything else, such as '$4', '6 ct', '1e3' or 'nan'."""
    return _parse_number(value, f"[+-]?{_NUMBER_PATTERN}", data_type)


def positive_number(value: ColumnOrName, data_type: str = "double") -> Column:
    """Parse like ``number``, but return null for zero and negative values."""
    return _parse_number(value, rf"\+?(?=[0.]*+[1-9]){_NUMBER_PATTERN}", data_type)


def price(text: ColumnOrName) -> Column:
    """Parse a positive number of any length into a struct with a double ``value`` and exact ``digits``, or null if invalid.

    The structs sort by exact value, even when two prices round to the same double.
    """

    def build_struct(digits: Column) -> Column:
        integer_length = length(substring_index(digits, ".", 1))
        return when(
            digits.isNotNull(),
            named_struct(
                value=digits.cast("double"), whole_digits=integer_length, digits=digits
            ),
        )

    return bind(amount(positive_number(text, "string")), build_struct)


def sign_of_sum(*terms: tuple[int | Column, ColumnOrName]) -> Column:
    """Return the exact sign of a weighted sum of ``price`` structs, with integer weights of up to 16 digits."""
    weights = [lit(weight).cast("long") for weight, _ in terms]
    amounts = [as_column(price_col)["digits"] for _, price_col in terms]
    products = (
        weight.cast("decimal(16,0)") * _try_cast_decimal(digits)
        for weight, digits in zip(weights, amounts)
    )
    return coalesce(
        signum(reduce(add, products)).cast("int"),
        _arbitrary_precision_sign(weights, amounts),
    )


def _try_cast_decimal(digits: Column) -> Column:
    """Cast to a decimal narrow enough to keep products and sums exact. Return null if the digits do not fit."""
    return when(
        digits.rlike(r"\A[0-9]*+(?:\.[0-9]{0,8})?\z"), digits.try_cast("decimal(16,8)")
    )


def _arbitrary_precision_sign(
    weights: Sequence[Column], amounts: Sequence[Column]
) -> Column:
    """Compute the sign of a weighted sum digit by digit, for prices that exceed decimal precision."""

    def accumulate_digit(acc: Column, place: Column) -> Column:
        total = acc["carry"]
        for weight, digits in zip(weights, amounts):
            integer_length = length(substring_index(digits, ".", 1))
            position = integer_length - place + (place < 0).cast("int")
            digit = when(
                position > 0, substr(digits, position, lit(1)).try_cast("long")
            )
            total += weight * coalesce(digit, lit(0))
        last_digit = pmod(total, 10)
        carry = call_function("div", total - last_digit, lit(10))
        return named_struct(
            carry=carry, has_digits=acc["has_digits"] | (last_digit > 0)
        )

    def get_sign(acc: Column) -> Column:
        return when(acc["carry"] < 0, -1).otherwise(
            ((acc["carry"] > 0) | acc["has_digits"]).cast("int")
        )

    max_places = reduce(add, map(length, amounts))
    initial_state = named_struct(carry=lit(0).cast("long"), has_digits=lit(False))
    return aggregate(
        sequence(-max_places, max_places), initial_state, accumulate_digit, get_sign
    )


def mean_price(*prices: ColumnOrName) -> Column:
    """Return the mean of ``price`` structs as a double. Sums use decimals when all prices fit, so 0.1 and 0.2 give 0.15."""
    decimal_sum = reduce(
        add, (_try_cast_decimal(as_column(col)["digits"]) for col in prices)
    )
    return coalesce(
        decimal_sum.cast("double"),
        reduce(add, (as_column(col)["value"] for col in prices)),
    ) / len(prices)


def rounded_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, places: int
) -> Column:
    """Return the exact quotient of two ``price`` structs, rounded half up to ``places`` decimals, as a double.

    Floating-point division determines all but the last digit, which is resolved by an exact comparison. Rounding is
    skipped when the quotient is too large for a double to represent that digit.
    """
    estimate = try_divide(as_column(dividend)["value"], as_column(divisor)["value"])
    scale = 10**places

    def round_half_up(scaled_floor: Column) -> Column:
        should_round_up = (
            sign_of_sum((2 * scale, dividend), (-2 * scaled_floor - 1, divisor)) >= 0
        )
        return (scaled_floor + should_round_up.cast("int")) / scale

    return when(
        estimate * scale < 2**49, bind(floor(estimate * scale), round_half_up)
    ).otherwise(estimate)


def amount(value: ColumnOrName) -> Column:
    """Extract a decimal from only the digits and dots ('$4.50' and '-04.5 USD' both give '4.5'), or null if invalid.

    The result is a string without redundant zeros, so equal amounts compare equal at any precision.
    """
    digits = regexp_substr(
        regexp_replace(value, "[^0-9.]+", ""), lit(rf"\A{_NUMBER_PATTERN}\z")
    )
    without_leading_zeros = regexp_replace(
        concat(lit("0"), digits), r"\A0+(?=[0-9])", ""
    )
    return regexp_replace(without_leading_zeros, r"\.0*+\z|(\.[0-9]*[1-9])0*+\z", "$1")


def smallest_amount(value: Column) -> Column:
    """Aggregate ``amount`` strings to their minimum. Prefixing the integer part's length makes them sort numerically."""
    integer_length = length(substring_index(value, ".", 1)).cast("string")
    return substr(F.min(concat(lpad(integer_length, 10, "0"), value)), lit(11))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two ``amount`` strings exactly by treating them as integers, then reinserting the decimal point."""

    def multiply(factors: Column) -> Column:
        digits = [replace(factors[i], lit(".")) for i in (0, 1)]
        scale = sum(length(regexp_extract(factors[i], r"\.(.*)", 1)) for i in (0, 1))
        decimal_product = try_multiply(
            *(factor.try_cast("decimal(38,0)") for factor in digits)
        ).cast("string")
        padded = concat(
            repeat(lit("0"), scale),
            coalesce(decimal_product, _arbitrary_precision_product(*digits)),
        )
        return bind(
            padded,
            lambda product: overlay(product, lit("."), length(product) - scale + 1, 0),
        )

    return amount(bind(array(left, right), multiply))


def _arbitrary_precision_product(left: Column, right: Column) -> Column:
    """Multiply digit strings by long multiplication, for products that exceed the 38-digit decimal limit."""

    def get_digit(digits: Column, place: Column) -> Column:
        return substr(digits, -1 - place, lit(1)).try_cast("long")

    def accumulate_digit(state: Column, place: Column) -> Column:
        total = aggregate(
            sequence(lit(0), place),
            state["carry"],
            lambda acc, i: acc
            + coalesce(get_digit(left, i) * get_digit(right, place - i), lit(0)),
        )
        return bind(
            total,
            lambda x: named_struct(
                carry=floor(x / 10), text=concat((x % 10).cast("string"), state["text"])
            ),
        )

    places = sequence(lit(0), length(left) + length(right))
    return aggregate(
        places, named_struct(carry=lit(0).cast("long"), text=lit("")), accumulate_digit
    )["text"]


def first_numeral(value: ColumnOrName) -> Column:
    """Extract the first numeric substring ('24' in 'Case of 24'), or null if there is none."""
    return regexp_substr(value, lit(r"[0-9]+\.?[0-9]*"))


def first_numeral_or_word(value: ColumnOrName) -> Column:
    return coalesce(first_numeral(value), first_word(value))


def plain_text(value: ColumnOrName) -> Column:
    """Format a number without scientific notation or trailing fractional zeros: 3.0 becomes '3'."""
    return call_function("format_number", value, lit("0." + "#" * 38))


def cents_or_text(value: ColumnOrName) -> Column:
    """Normalize numbers to two decimals, so '019.90' equals '19.9'. Blanks become zero and other text is trimmed."""
    rounded = number(value, "decimal(38,2)").cast("string")
    return coalesce(rounded, when(trim(value) == "", "0.00").otherwise(trim(value)))

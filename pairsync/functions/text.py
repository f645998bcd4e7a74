"""String normalization, placeholder detection and comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    equal_null,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    sort_array,
    substr,
    substring,
    substring_index,
    upper,
    when,
)

from pairsync.functions.columns import ColumnOrName, all_of, as_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that crawlers emit for missing values, trimmed and lowercased.
PLACEHOLDERS = ("", "-", "_", "0", "n/a", "na", "nan", "none", "null", "undefined")


def trim(value: ColumnOrName) -> Column:
    """Strip Unicode whitespace; Spark's built-in ``trim`` strips only the ASCII space."""
    return btrim(value, lit(WHITE_SPACE))


def or_empty(value: ColumnOrName) -> Column:
    return coalesce(value, lit(""))


def non_empty(value: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(value, lit(""))


def is_empty(value: ColumnOrName) -> Column:
    return or_empty(value) == ""


def all_non_empty(*values: ColumnOrName) -> Column:
    """Build a filter that drops rows in which any value is null or ''. Supports predicate pushdown."""
    return all_of(as_column(value) != "" for value in values)


def normalize_text(value: ColumnOrName) -> Column:
    """Trim and lowercase a string, treating null as ''."""
    return lower(trim(or_empty(value)))


def is_marker(value: ColumnOrName) -> Column:
    """Check whether the value is null or a placeholder such as 'N/A'."""
    return normalize_text(value).isin(*PLACEHOLDERS)


def null_if_placeholder(value: ColumnOrName) -> Column:
    """Replace placeholders with null, leaving other values unchanged."""
    return when(~is_marker(value), as_column(value))


def differs_ignoring_case(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check for case-insensitive inequality, treating null as ''. Identical values, the common case, skip lowercasing."""
    return ~(
        equal_null(left, right)
        | equal_null(lower(or_empty(left)), lower(or_empty(right)))
    )


def first_word(value: ColumnOrName) -> Column:
    """Return the text before the first space."""
    return substring_index(value, " ", 1)


def capitalize_first(value: ColumnOrName) -> Column:
    """Uppercase the first character and leave the rest unchanged; null becomes ''."""
    return or_empty(concat(upper(substring(value, 1, 1)), substr(value, lit(2))))


def spreadsheet_code(value: ColumnOrName) -> Column:
    """Prefix a code with a tab so that spreadsheets treat it as text and preserve leading zeros."""
    return concat(lit("\t"), coalesce(value, lit("null")))


def word_set(value: ColumnOrName) -> Column:
    """Tokenize lowercased text into a sorted array of distinct ASCII alphanumeric tokens."""
    return sort_array(
        array_distinct(regexp_extract_all(lower(value), lit("[a-z0-9]+"), 0))
    )

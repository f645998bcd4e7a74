"""UTC date and time expressions that do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    get,
    lit,
    replace,
    split,
    substring,
    timestamp_add,
    unix_seconds,
    when,
)

from pairsync.functions.columns import ColumnOrName, as_column

# Supported range in epoch seconds, covering the years 1 to 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799

DATE_PARTITION_COLUMNS = ("year", "month", "day")


def _epoch_to_timestamp_ntz(seconds: ColumnOrName) -> Column:
    seconds = as_column(seconds)
    valid_seconds = when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    return timestamp_add(
        "SECOND", valid_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def epoch_date(seconds: ColumnOrName) -> Column:
    return _epoch_to_timestamp_ntz(seconds).cast("date")


def utc_date(timestamp: ColumnOrName) -> Column:
    return epoch_date(unix_seconds(timestamp))


def minute_text(seconds: ColumnOrName, date_separator: str = "-") -> Column:
    """Format epoch seconds to minute precision, e.g. '2024-03-09 17:05'."""
    return replace(
        substring(_epoch_to_timestamp_ntz(seconds).cast("string"), 1, 16),
        lit("-"),
        lit(date_separator),
    )


def date_partition_values(day: ColumnOrName | date) -> dict[str, Column]:
    """Return the zero-padded year, month and day partition values for a date."""
    parts = split(
        (lit(day) if isinstance(day, date) else as_column(day)).cast("string"), "-"
    )
    return {
        name: get(parts, position)
        for position, name in enumerate(DATE_PARTITION_COLUMNS)
    }

"""As-of joins for point-in-time lookups by day."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import last, lit

from pairsync.functions.columns import ColumnOrName, as_column
from pairsync.operators.joins import lookup


def join_as_of_day(
    rows: DataFrame,
    history: DataFrame,
    on: Mapping[str, ColumnOrName],
    day: ColumnOrName,
) -> DataFrame:
    """Add ``then``, the latest ``state`` in ``history`` on or before the row's ``day``, and ``now``, the latest overall.

    ``history`` has one row per key and ``day``. The distinct lookup days are unioned into each key's timeline, whose
    size is bounded by the number of calendar days, so a hot key's rows are never joined to its entire history.
    """
    join_keys = {**on, "day": day}
    probes = rows.select(
        *(as_column(value).alias(name) for name, value in join_keys.items()),
        lit(True).alias("asked"),
    )
    window = Window.partitionBy(*on).orderBy("day", "asked")
    latest_state = last("state", ignorenulls=True)
    as_of_states = (
        history.unionByName(
            probes.dropna(subset=list(on)).distinct(), allowMissingColumns=True
        )
        .select(
            *join_keys,
            "asked",
            latest_state.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ).alias("then"),
            latest_state.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ).alias("now"),
        )
        .filter("asked AND now IS NOT NULL")
    )
    return lookup(rows, as_of_states.drop("asked"), join_keys, nulls_equal=True)

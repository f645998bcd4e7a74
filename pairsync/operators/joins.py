"""Skew-tolerant joins."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from pairsync.functions.columns import ColumnOrName, all_of, as_column, is_in

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_HASHES = 1_000_000
MAX_PUSHED_KEYS = 4_000

# A table's join key columns, optionally mapped to the matching expressions on the other side of the join.
Key = Sequence[str] | Mapping[str, ColumnOrName]

_KEY = "_lookup_key"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Key,
    how: str = "left",
    nulls_equal: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` so that adaptive query execution (AQE) can split skewed partitions.

    The result omits the key columns of ``table``.

    Spark splits a skewed join only if both sides read directly from a shuffle. A table that was just aggregated by
    the join key reuses its partitioning instead, so a single task would receive all rows of a hot key. Wrapping the
    key in a struct forces a separate exchange for the table, whose runtime size also determines whether it is
    broadcast. The leading hash lets the sort compare numbers instead of strings with a common prefix.
    """
    join_keys = _normalize_join_keys(on)
    if not nulls_equal:
        table = table.dropna(subset=list(join_keys))
    table = table.withColumn(_KEY, struct(*join_keys)).drop(*join_keys)
    probe_key = struct(*join_keys.values()).cast(
        table.schema[_KEY].dataType.simpleString()
    )
    return rows.join(
        table, (xxhash64(probe_key) == xxhash64(_KEY)) & (probe_key == col(_KEY)), how
    ).drop(_KEY)


def partition_local_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    partition_col: str,
    needs_lookup: Column,
    narrow: bool = False,
) -> DataFrame:
    """Run a left ``lookup`` without shuffling ``rows``, which must be partitioned by ``partition_col``.

    The keys of rows that satisfy ``needs_lookup`` are deduplicated per partition, and only their matches are shuffled
    back, so a hot key costs one row per partition. Other rows are matched only if they share a partition and key with
    such a row. For a ``narrow`` table, a shuffle hash join is used to avoid sorting ``rows``.
    """
    join_keys = [partition_col, *on.values()]
    matches = lookup(
        rows.filter(needs_lookup).select(join_keys).distinct(), table, on, "inner"
    )
    hashed_rows, hashed_matches = (
        df.withColumn(_KEY, xxhash64(*join_keys)) for df in (rows, matches)
    )
    if narrow:
        hashed_matches = hashed_matches.hint("shuffle_hash")
    return hashed_rows.join(hashed_matches, [_KEY, *join_keys], "left").drop(_KEY)


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly evaluate an aggregate and mark it for broadcast if it is small; otherwise return it unchanged.

    Spark estimates an aggregate to be about as large as its input, so it starts shuffling the other side of a join
    before discovering that the aggregate has only, for example, one row per store.
    """
    head = table.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return table
    return broadcast(table.sparkSession.createDataFrame(head, table.schema))


def build_key_prefilter(
    rows: DataFrame,
    max_rows: int = MAX_BROADCAST_HASHES,
    max_pushed: int = MAX_PUSHED_KEYS,
) -> Callable[[DataFrame, Key], DataFrame]:
    """Return a function that prefilters a large table to the join keys in the materialized ``rows``.

    Up to ``max_pushed`` rows, the keys (strings or integers) are pushed down as a literal filter on each key column.
    The scan can then prune partitions and skip row groups using statistics and Bloom filters (see ``sources.layout``).
    Up to ``max_rows`` rows, 64-bit key hashes are broadcast, so unmatched rows are dropped on read instead of being
    aggregated and shuffled. Above that, the table is returned unchanged. The subsequent lookup's result is unaffected.
    """
    row_count = rows.count()

    def prefilter(table: DataFrame, on: Key) -> DataFrame:
        if row_count > max_rows:
            return table
        join_keys = _normalize_join_keys(on)
        typed_keys = [
            as_column(expr).cast(table.schema[name].dataType).alias(name)
            for name, expr in join_keys.items()
        ]
        if row_count <= max_pushed:
            key_values = rows.select(typed_keys).dropna().toArrow()
            return table.filter(
                all_of(
                    is_in(name, key_values[name].unique().to_pylist())
                    for name in join_keys
                )
            )
        key_hashes = broadcast(rows.select(xxhash64(*typed_keys).alias(_KEY)))
        return table.join(key_hashes, xxhash64(*join_keys) == col(_KEY), "left_semi")

    return prefilter


def filter_by_dates(rows: DataFrame, date_col: str, dates: DataFrame) -> DataFrame:
    """Return the rows whose ``date_col`` appears in the single-column DataFrame ``dates``.

    Dates have low cardinality, so they are collected into a literal filter that lets the scan skip all other dates.
    """
    return rows.filter(
        col(date_col).isin([day for (day,) in dates.dropna().distinct().collect()])
    )


def _normalize_join_keys(on: Key) -> dict[str, ColumnOrName]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}

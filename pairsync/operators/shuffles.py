"""Scale the number of shuffle partitions with data volume to bound how much each task reads and sorts."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairsync.session import setting

ROWS_PER_TASK = 100_000

_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, at least the session's shuffle partition count."""
    return max(int(spark.conf.get(_PARTITIONS)), ceil(row_count / ROWS_PER_TASK))


@contextmanager
def shuffles_sized_for(*tables: DataFrame) -> Iterator[None]:
    """Size the shuffles of joins and aggregates in this context for the total row count of the materialized ``tables``.

    Adaptive query execution coalesces small partitions but does not split uniformly oversized ones. Only its initial
    partition count is raised, so small shuffles in the context still use few tasks.
    """
    spark = tables[0].sparkSession
    required_partitions = estimate_task_count(
        spark,
        reduce(DataFrame.union, (table.select(lit(1)) for table in tables)).count(),
    )
    current_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS) or spark.conf.get(_PARTITIONS)
    )
    with (
        setting(spark, _INITIAL_PARTITIONS, str(required_partitions))
        if required_partitions > current_partitions
        else nullcontext()
    ):
        yield

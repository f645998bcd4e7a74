"""Hash-partition tables by store so that a micro-batch reads only the partitions for its own stores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

STORE_PARTITION = "store_folder"

# The partition count is fixed, regardless of the number of stores.
_NUM_PARTITIONS = 256


def with_store_partition(df: DataFrame, store_col: str = "source_store") -> DataFrame:
    return df.withColumn(
        STORE_PARTITION, pmod(xxhash64(store_col), lit(_NUM_PARTITIONS)).cast("string")
    )


def prune_to_batch_partitions(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``table`` to the partitions for the ``source_store`` values in ``batch``."""
    batch_partitions = (
        with_store_partition(batch).select(STORE_PARTITION).distinct().collect()
    )
    return table.filter(
        col(STORE_PARTITION).isin([partition for (partition,) in batch_partitions])
    )

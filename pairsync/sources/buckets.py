"""Read and write bucketed Parquet files, which can be joined on the bucket column without a shuffle.

Spark supports bucketing only through a catalog, so the files are temporarily registered in the session catalog as
a uniquely named external table. Dropping the table does not delete its files.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod, sort_array
from pyspark.sql.types import StructType

from pairsync.functions.columns import sql_literal
from pairsync.sources.storage import HIVE_DEFAULT_PARTITION
from pairsync.sources.tables import restore_empty_partition_values


def clamp_bucket_count(spark: SparkSession, requested_count: int) -> int:
    return max(
        1,
        min(
            requested_count,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        ),
    )


def find_keys_for_buckets(
    spark: SparkSession, bucket_ids: Sequence[int], buckets: int
) -> list[int]:
    """Return a distinct bigint key that hashes to each entry of ``bucket_ids``, given the bucket count ``buckets``."""
    required_counts, keys_by_bucket = Counter(bucket_ids), {}
    max_keys = max(required_counts.values(), default=0)
    num_candidates = 16 * buckets * max_keys
    while any(
        len(keys_by_bucket.get(bucket, ())) < count
        for bucket, count in required_counts.items()
    ):
        by_bucket = spark.range(num_candidates).groupBy(
            pmod(F.hash("id"), lit(buckets))
        )
        keys_by_bucket = dict(
            by_bucket.agg(
                F.slice(sort_array(collect_list("id")), 1, max_keys)
            ).collect()
        )
        num_candidates *= 2
    return [keys_by_bucket[bucket].pop() for bucket in bucket_ids]


@contextmanager
def table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit."""
    name = f"pairsync_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    df: DataFrame, path: str, bucket_column: str, buckets: int, **options: str
) -> DataFrame:
    """Write ``df`` as bucketed files to a new path and read it back. Each task writes one file per non-empty bucket."""
    spark = df.sparkSession
    with table_name(spark) as name:
        df.write.bucketBy(
            clamp_bucket_count(spark, buckets), bucket_column
        ).saveAsTable(name, "parquet", path=path, **options)
        return spark.table(name)


@contextmanager
def bucketed_folders(
    spark: SparkSession,
    root: str,
    schema: StructType,
    folders: Sequence[str],
    paths: Mapping[tuple[str, ...], str],
    buckets: tuple[int, str],
) -> Iterator[DataFrame]:
    """Yield a DataFrame over ``paths``, which maps values of the partition columns ``folders`` to locations.

    All partitions must share the bucket spec ``buckets``. The DataFrame is valid until the context exits.
    """

    def build_partition_clause(values: tuple[str, ...]) -> str:
        spec = ", ".join(
            f"{column} = {sql_literal(value or HIVE_DEFAULT_PARTITION)}"
            for column, value in zip(folders, values)
        )
        return f"PARTITION ({spec}) LOCATION {sql_literal(paths[values])}"

    num_buckets, bucket_column = buckets
    with table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet PARTITIONED BY ({', '.join(folders)})"
            f" CLUSTERED BY ({bucket_column}) INTO {num_buckets} BUCKETS LOCATION {sql_literal(root)}"
        )
        spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(map(build_partition_clause, paths))}"
        )
        yield restore_empty_partition_values(spark.table(name), folders)

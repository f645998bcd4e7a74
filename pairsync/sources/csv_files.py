"""Read and write RFC 4180 CSV, preserving tabs, leading and trailing spaces, quotes and line breaks."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    format_string,
    lit,
    pmod,
    replace,
    sequence,
    struct,
    to_csv,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from pairsync.functions.columns import ColumnOrName, any_of
from pairsync.operators.shuffles import ROWS_PER_TASK, estimate_task_count
from pairsync.sources.named_files import write_named_files
from pairsync.sources.scratch import materialize
from pairsync.sources.storage import partition_dir_name_expr
from pairsync.sources.tables import restore_empty_partition_values

# Keeps every file within the spreadsheet limit of 1,048,576 rows.
ROWS_PER_FILE = 1_000_000
# Files up to this size can be assigned to tasks by hash without significant skew.
_SMALL_FILE_ROWS = ROWS_PER_TASK // 4

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_WRITE_OPTIONS = _CSV_OPTIONS | {
    "emptyValue": "",
    # On mounted disks, avoid writing a hidden checksum file next to each exported file.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
    # Commit files from the tasks instead of the driver. The directory is published only after all tasks commit.
    "mapreduce.fileoutputcommitter.algorithm.version": 2,
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write partitioned CSV files with headers to a new path. Empty partitions get no directory."""
    writer = df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.partitionBy(*partition_columns).csv(path, compression=compression)


def repartition_by_folder(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Distribute output partitions of bounded size across all tasks.

    The cost of writing small files depends on file count rather than size, so the task count is fixed to prevent
    adaptive query execution from coalescing them into one task.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *partition_columns,
    )


def format_csv_cell(value: Column, data_type: DataType) -> Column:
    """Format a value as a string, matching the output of ``write_csv``."""
    is_timestamp = isinstance(data_type, TimestampType | TimestampNTZType)
    return (
        to_csv(struct(value), {"timeZone": "UTC"})
        if is_timestamp
        else value.cast("string")
    )


def format_csv_line(cells: ColumnOrName) -> Column:
    """Format an array of strings as one CSV record."""

    def quote_if_needed(cell: Column) -> Column:
        escaped = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(
            any_of(cell.contains(char) for char in '",\r\n'), escaped
        ).otherwise(cell)

    return array_join(transform(cells, quote_if_needed), ",", "")


def write_csv_lines(
    lines: DataFrame,
    partitions: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    sort_column: str,
) -> None:
    """Write CSV files with per-partition headers to a new path in a single pass.

    ``lines`` holds each record's partition columns, sort column and ``line``; null partition values are omitted from
    the path. ``partitions`` is a materialized table with each output partition's header (``heading``), row count
    (``rows``) and ``compressed`` flag. Large partitions are split across several files. Each task sorts and writes
    either one large file or small files totaling about ``ROWS_PER_TASK`` rows.
    """
    # Rows are assigned to files by hash, so target half the row limit to allow for skew.
    partitions = partitions.withColumn(
        "_files", ceil(2 * col("rows") / ROWS_PER_FILE).cast("int")
    )
    lines, partitions = (
        df.withColumn("_set", _partition_key(partition_columns))
        for df in (lines, partitions)
    )
    large_partitions, shared_tasks = _allocate_tasks(partitions)

    def assign_file_and_task(
        df: DataFrame, file_index: Column, *columns: ColumnOrName
    ) -> DataFrame:
        file_key = concat("_set", file_index.cast("string"))
        hashed_task_id = shared_tasks.start + pmod(
            F.hash(file_key), lit(len(shared_tasks))
        )
        task_id = coalesce(col("_first_task") + file_index, hashed_task_id)
        return df.join(large_partitions, "_set", "left").select(
            file_key.alias("_key"), task_id.alias("_task"), *columns
        )

    file_name = format_string(
        "part-%05d.csv%s", "_file", when(col("compressed"), ".gz").otherwise("")
    )
    file_path = concat_ws(
        "/",
        *(partition_dir_name_expr(column, col(column)) for column in partition_columns),
        file_name,
    )
    files = partitions.withColumn(
        "_file", explode(sequence(lit(0), col("_files") - 1))
    ).drop("_files")
    header_and_trailer = expr(
        "stack(2, -1, heading || '\\n', 1, '') AS (_place, _content)"
    )
    boundary_rows = assign_file_and_task(
        files, col("_file"), file_path.alias("_name"), header_and_trailer
    )
    data_rows = assign_file_and_task(
        lines,
        coalesce(pmod(F.hash(sort_column), "_files"), lit(0)),
        lit(0).alias("_place"),
        concat("line", lit("\n")).alias("_content"),
        sort_column,
    )
    repartitioned_df = data_rows.unionByName(
        boundary_rows, allowMissingColumns=True
    ).repartitionById(shared_tasks.stop, "_task")
    # Precompute the hash as a column because a sort re-evaluates its expressions on every comparison.
    sorted_df = repartitioned_df.withColumn(
        "_hash", xxhash64("_key")
    ).sortWithinPartitions("_hash", "_key", "_place", sort_column)
    write_named_files(
        sorted_df.selectExpr("_name AS name", "_content AS content"), path
    )


def _allocate_tasks(partitions: DataFrame) -> tuple[DataFrame, range]:
    """Return the task assignments for large output partitions and the range of task IDs shared by the rest.

    A large partition gets one task for each of its ``_files``, starting at ``_first_task``. There are fewer large
    partitions than tasks, so the assignments are broadcast. Their tasks run longest and are scheduled first.
    """
    is_large = (col("rows") > _SMALL_FILE_ROWS) | (col("_files") > 1)
    sizes = (
        partitions.groupBy(when(is_large, col("_set")), "_files")
        .agg(F.sum("rows"))
        .collect()
    )
    file_counts = {key: count for key, count, _ in sizes if key is not None}
    *first_task_ids, num_dedicated_tasks = accumulate(file_counts.values(), initial=0)
    schema = pa.schema(
        {"_set": pa.string(), "_files": pa.int32(), "_first_task": pa.int32()}
    )
    large_partitions = partitions.sparkSession.createDataFrame(
        pa.table(
            [list(file_counts), list(file_counts.values()), first_task_ids],
            schema=schema,
        )
    )
    num_shared_tasks = estimate_task_count(
        partitions.sparkSession,
        sum(row_count for key, _, row_count in sizes if key is None),
    )
    return broadcast(large_partitions), range(
        num_dedicated_tasks, num_dedicated_tasks + num_shared_tasks
    )


def _partition_key(partition_columns: Sequence[str]) -> Column:
    """Build a unique string key for each output partition. Values are length-prefixed, so they may contain any text."""
    return concat(
        *(
            expr(f"coalesce(octet_length(`{name}`) || ':' || `{name}`, '-')")
            for name in partition_columns
        )
    )


def write_ragged_csv(
    df: DataFrame, path: str, partition_columns: Sequence[str], sort_column: str
) -> None:
    """Write CSV from a materialized DataFrame with array columns ``cells`` (per row) and ``headings`` (per partition)."""
    partitions = df.groupBy(
        *partition_columns, format_csv_line("headings").alias("heading")
    ).agg(F.count("*").alias("rows"))
    lines = df.select(
        *partition_columns, sort_column, format_csv_line("cells").alias("line")
    )
    write_csv_lines(
        lines,
        materialize(partitions).withColumn("compressed", lit(False)),
        path,
        partition_columns,
        sort_column,
    )


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema_ddl: str,
    base_path: str,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the leading columns in ``schema_ddl`` and the partition columns under ``base_path``. Empty fields become null."""
    reader = spark.read.schema(
        ", ".join([schema_ddl, *(f"{name} string" for name in partition_columns)])
    )
    reader = reader.options(
        **_CSV_OPTIONS, multiLine=True, **({"basePath": base_path} if paths else {})
    )
    return restore_empty_partition_values(reader.csv(list(paths)), partition_columns)

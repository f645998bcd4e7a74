"""Readers for the input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pairsync.functions.text import or_empty
from pairsync.sources.schemas import INPUT_TABLES
from pairsync.sources.storage import Storage

# Caps the micro-batch size, which also limits how many rows a hot key can send to one task.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(16 * 2**30)}

_GLOB_METACHARACTERS = re.compile(r"[][{}*?\\]")


class InputTables:
    """Reads tables from ``data_dir`` or per-table ``paths`` overrides. File listings are cached on first access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, paths: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._data_dir = data_dir
        self.paths = dict(paths or {})
        self._rows: dict[str, DataFrame] = {}
        self._files: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self._data_dir}/{name}.parquet")

    def redirect(self, name: str, path: str) -> None:
        """Override a table's path for subsequent reads."""
        self.paths[name] = path
        self._rows.pop(name, None)
        self._files.pop(name, None)

    def read(self, name: str) -> DataFrame:
        """Read a table, applying the declared types to the columns present in its files. Extra columns are kept."""
        if name not in self._rows:
            self._rows[name] = self._typed(name, [self.path(name)])
        return self._rows[name]

    def files(self, name: str) -> DataFrame:
        """List the ``path``, ``length`` and ``modificationTime`` of a table's files without opening them.

        Subsequent ``read`` calls return a snapshot at least as recent, so they include every listed file.
        """
        if name not in self._files:
            files_df = self._spark.read.load(
                self.path(name), "binaryFile", recursiveFileLookup=True
            ).drop("content")
            self._files[name] = files_df.coalesce(
                self._spark.sparkContext.defaultParallelism
            )
            self._rows.pop(name, None)
        return self._files[name]

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of a table's ``files``, including partition columns."""
        root = self.path(name)
        options = (
            {"basePath": root} if Storage(self._spark, root).is_folder(root) else {}
        )
        return self._typed(
            name,
            [_GLOB_METACHARACTERS.sub(r"\\\g<0>", path) for path in paths],
            **options,
        )

    def stream(
        self, name: str, batch_limit: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read a table as a file stream, using its declared schema."""
        schema, path = INPUT_TABLES[name], self.path(name)
        if not Storage(self._spark, path).is_folder(path):
            # The file source accepts a single file only as a glob. Globbing a directory would lose partition columns.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir or '.'}/{{{file_name}}}"
        # The default maxFileAge would skip files much older than the latest one seen.
        reader = self._spark.readStream.options(
            **(batch_limit or DEFAULT_BATCH_LIMIT), maxFileAge="36500d"
        )
        return reader.schema(schema).parquet(path).select(schema.names)

    def _typed(self, name: str, paths: Sequence[str], **options: str) -> DataFrame:
        """Read with the declared types, so a partition such as ``feed_month=01`` is not inferred as the integer 1."""
        reader = self._spark.read.options(**options)
        df = reader.parquet(*paths)
        declared_fields = {field.name: field for field in INPUT_TABLES[name]}
        schema = StructType(
            [declared_fields.get(field.name, field) for field in df.schema]
        )
        return (
            df
            if schema.simpleString() == df.schema.simpleString()
            else reader.schema(schema).parquet(*paths)
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return InputTables(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def restore_empty_partition_values(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Restore '' in non-nullable string partition columns, since Spark writes '' and null to the same partition."""
    return (
        df.withColumns({name: or_empty(name) for name in partition_cols})
        if partition_cols
        else df
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(lit(None).cast(schema).alias("row")).select("row.*")

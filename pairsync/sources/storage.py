"""File utilities for any file system accessible to the Spark session."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    format_string,
    lit,
    octet_length,
    regexp_extract_all,
    transform,
    when,
)

# Spark's placeholder for an empty partition value, and the characters it escapes in other values.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Maximum file or directory name length on HDFS and common local file systems.
MAX_NAME_BYTES = 255


def folder_name(column: str, value: str) -> str:
    """Return Spark's partition directory name for a column value. Escaping slashes prevents path traversal."""
    escaped = _ESCAPED_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{column}={escaped or HIVE_DEFAULT_PARTITION}"


def partition_dir_name_expr(column: str, value: Column) -> Column:
    """Build the column expression equivalent of ``folder_name``. Null input yields null."""

    def escape_char(char: Column) -> Column:
        return when(
            char.rlike(_ESCAPED_CHARS.pattern), format_string("%%%02X", F.ascii(char))
        ).otherwise(char)

    escaped = array_join(
        transform(regexp_extract_all(value, lit("(?s)."), 0), escape_char), ""
    )
    dir_value = (
        when(value == "", HIVE_DEFAULT_PARTITION)
        .when(value.rlike(_ESCAPED_CHARS.pattern), escaped)
        .otherwise(value)
    )
    return concat(lit(f"{column}="), dir_value)


def is_valid_partition_value(column: str, value: str) -> bool:
    return (
        len(folder_name(column, value).encode()) <= MAX_NAME_BYTES and "\0" not in value
    )


def partition_value_error(column: str, value: Column) -> Column:
    """Apply the ``is_valid_partition_value`` checks to a column, returning an error message or null if valid."""
    too_long = octet_length(partition_dir_name_expr(column, value)) > MAX_NAME_BYTES
    reason = when(too_long, "is too long").when(
        value.contains("\0"), "has a NUL character"
    )
    return concat(lit(f"the folder name for {column} "), reason)


def list_partitions(df: DataFrame) -> list[dict[str, str]]:
    """Return the partition spec of each directory containing input files, reusing Spark's existing file listing."""
    file_listing = df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).mkString("\n")
    directories = {unquote(uri.rpartition("/")[0]) for uri in file_listing.splitlines()}
    partition_segments = (
        [name for name in directory.split("/") if "=" in name]
        for directory in directories
    )
    return [
        {name.partition("=")[0]: folder_value(name) for name in names}
        for names in partition_segments
    ]


def folder_value(name: str) -> str:
    """Parse the partition value from a directory name produced by ``folder_name``."""
    escaped = name.partition("=")[2]
    return "" if escaped == HIVE_DEFAULT_PARTITION else unquote(escaped)


class Storage:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._files.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def modified_at(self) -> int:
        """Return the root's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path(self.root)).getModificationTime()

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path)
            and self._files.getFileStatus(self._path(path)).isDirectory()
        )

    def glob(self, pattern: str) -> list[str]:
        return sorted(
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or ()
        )

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False without overwriting if it already exists."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.exists(target) and self._files.rename(temp_path, target):
            return True
        if not self._files.exists(target):
            raise OSError(f"could not create {path}")
        return False

    def make_root(self) -> None:
        self._files.mkdirs(self._path(self.root))

    def folder_for_application(self) -> str:
        """Create a unique temporary directory under the root that is deleted when the application exits."""
        temp_dir = self._new_folder()
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def folder_for_block(self) -> Iterator[str]:
        """Create a unique temporary directory under the root that is deleted when the ``with`` block exits."""
        temp_dir = self._new_folder()
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def _new_folder(self):
        directory = self._path(self.root, f"pairsync-{uuid4().hex}")
        self._files.mkdirs(directory)
        return directory

"""Helpers for keying documents, joining results back to them, and materializing intermediate results."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from pairsync.operators.joins import lookup
from pairsync.session import setting
from pairsync.sources.scratch import scratch_path, scratch_scope
from pairsync.sources.storage import Storage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SUCCESS_MARKER = "/_SUCCESS"


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def split_lowercase_words(text: Column) -> Column:
    """Split text into runs of digits, letters and non-ASCII characters, with A-Z lowercased.

    ASCII-only text uses ``lower``, which is faster than ``translate``.
    """
    is_ascii = octet_length(text) == F.length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return array_remove(split(lowercased, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with a null or duplicate ``doc_id``."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(document_key(), text_or_empty())


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Key each document and nest its columns in a ``row`` struct to avoid name collisions with operator columns."""
    return documents.select(document_key(), struct("*").alias("row"))


def replace_text(rows: DataFrame, text: Column) -> DataFrame:
    """Unnest the ``row`` struct with its text replaced. If present, ``n_chars`` is recomputed for changed texts."""
    row = col("row").withField("text", col("text"))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(expr("text <=> row.text"), col("row.n_chars")).otherwise(length),
        )
    return (
        rows.select("row", text.alias("text")).select(row.alias("row")).select("row.*")
    )


def join_results(texts: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join narrow ``results`` to wide rows on ``key``, using a shuffle hash join to avoid sorting the texts."""
    return lookup(texts, results.hint("shuffle_hash"), ["key"], how, nulls_equal=True)


def get_column_type(rows: DataFrame, column: str) -> str:
    return rows.schema[column].dataType.simpleString()


def fingerprint(value: Column | str) -> Column:
    """Return the first 128 bits of the SHA-256 of a string or binary value, for use as a join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def store(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write ``rows`` as Parquet, by default to the shared scratch directory, and read them back.

    Upstream shuffle files are never read again, so they are cleaned up immediately rather than at the next JVM garbage
    collection. Peak local disk usage is then that of an operator's largest step, not the sum of its steps.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_result(
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str | None = None,
) -> DataFrame:
    """Materialize ``transform(rows)`` and clean up the intermediate tables it wrote."""
    path = path or scratch_path(rows.sparkSession)
    with scratch_scope(rows.sparkSession):
        return store(transform(rows), path)


def materialize_once(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame], output_dir: str
) -> str:
    """Materialize ``transform(rows)`` under ``output_dir`` and return its path, reusing a successful attempt if any.

    Each attempt writes to its own subdirectory, so partial output from a failed attempt is never read or overwritten.
    """
    storage = Storage(rows.sparkSession, output_dir)
    if success_markers := storage.glob(f"{storage.root}/*{_SUCCESS_MARKER}"):
        return success_markers[0].removesuffix(_SUCCESS_MARKER)
    path = f"{storage.root}/{uuid4().hex}"
    materialize_result(rows, transform, path)
    return path

"""Read and write web archives (WARC) with one gzip member per record. Each archive is processed by a single task."""

import base64
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count, islice
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    row_number,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pairsync.llm.corpus import fingerprint, store
from pairsync.llm.warc_records import decode_records, encode_record, sha1_digest
from pairsync.operators.joins import lookup
from pairsync.sources.named_files import ARROW_SCHEMES, to_arrow_uri, write_named_files
from pairsync.sources.storage import Storage

PAGE_ID_FIELD = "WARC-Page-ID"
UNKNOWN_URI = "about:blank"
MAX_ARCHIVE_BYTES = 10**9

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 2**23
_BATCH_ROWS = 256
_ROW_BYTES = 2**11
_CHUNK_SCHEMA = pa.schema({"name": pa.string(), "content": pa.binary()})
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    keep_payload: bool = True,
    streamed: bool | None = None,
) -> DataFrame:
    """Read the archives at ``path`` (a file, directory or glob) into a DataFrame with one row per record.

    The columns are ``path``, ``offset``, the WARC ``fields`` keyed by lowercase name, ``http_header``, ``payload``,
    ``payload_bytes``, ``payload_digest`` and ``error``. Block and payload digests are verified. Corrupt data never
    fails the job: it produces a row with an ``error``, and later records are still read. Empty files produce no rows.

    If ``streamed``, tasks read archives incrementally through Arrow file systems, which is the default for local
    disks, HDFS and cloud storage. Otherwise Spark loads each compressed archive in full, which works on any storage
    that Spark supports but limits archives to 2 GB.
    """
    if streamed is None:
        streamed = Storage(spark, path).root.partition(":")[0] in ARROW_SCHEMES

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for batch in batches:
            for i, uri in enumerate(batch["path"].to_pylist()):
                with (
                    _open_input_file(uri)
                    if streamed
                    else pa.BufferReader(batch["content"][i].as_buffer())
                ) as stream:
                    for record in decode_records(stream, keep_payload):
                        buffered_rows.append({"path": uri, **record})
                        buffered_bytes += _ROW_BYTES + len(record.get("payload") or b"")
                        if buffered_bytes >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(
                                buffered_rows, _RECORD_SCHEMA
                            )
                            buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)

    archives = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", *([] if streamed else ["content"]))
    )
    return archives.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit in the output of ``read_warc`` to the valid record it refers to, as the struct ``original``.

    The struct holds that record's ``fields``, ``payload`` and ``payload_bytes``. A revisit gets an ``error`` if its
    original is missing or does not match the declared digest. Duplicate records are preserved and do not cause join
    fan-out. Empty input returns no rows.
    """
    records = store(records)
    is_revisit = col("fields")["warc-type"] == "revisit"
    originals = records.where(~is_revisit & col("error").isNull()).select(
        col("fields")["warc-record-id"].alias("id"),
        col("payload_digest").alias("digest"),
        struct("fields", "payload", "payload_bytes").alias("original"),
    )
    join_keys = {"id": col("fields")["warc-refers-to"], "digest": "payload_digest"}
    revisits = lookup(
        records.where(is_revisit), originals.dropDuplicates(["id", "digest"]), join_keys
    )
    unmatched_error = when(col("original").isNull(), "the revisited record is missing")
    revisits = revisits.withColumn("error", coalesce("error", unmatched_error))
    return records.where(~is_revisit.eqNullSafe(True)).unionByName(
        revisits, allowMissingColumns=True
    )


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id (nulls last, then by URL)
    becomes a response, and the rest, including exact duplicates of that row, become revisits of it. A null ``html`` is
    written as an empty payload, a null ``url`` as ``about:blank``, and a null id is omitted from the record. Long pages
    are not truncated, empty input writes no records, and other columns are ignored. An archive exceeds
    ``max_archive_bytes`` only if a single record does.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Yield one gzip member per page, with a file name marker at the start and end of each archive."""
        file_names = (
            f"part-{TaskContext.get().partitionId():05d}-{index:04d}.warc.gz"
            for index in count()
        )
        sub_batches = (
            batch[i : i + _BATCH_ROWS]
            for batch in batches
            for i in range(0, len(batch), _BATCH_ROWS)
        )
        file_marker, remaining_bytes = [], 0
        for member in (
            _encode_page(page, date)
            for sub_batch in sub_batches
            for page in sub_batch.to_pylist()
        ):
            if len(member) > remaining_bytes:
                yield from file_marker
                file_marker = [{"name": next(file_names), "content": b""}]
                remaining_bytes = max_archive_bytes
                yield from file_marker
            remaining_bytes -= len(member)
            yield {"content": member}
        yield from file_marker

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_chunks(batches)
        while buffered_rows := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(buffered_rows, _CHUNK_SCHEMA)

    # Sort so that a retried task writes the same archives regardless of input order.
    records = _plan_records(pages, min_revisit_bytes).sortWithinPartitions(
        "content", "page", "copy"
    )
    write_named_files(
        records.mapInArrow(encode_partition, from_arrow_schema(_CHUNK_SCHEMA)),
        path,
        compress=False,
    )


def _open_input_file(uri: str) -> io.IOBase:
    filesystem, path = FileSystem.from_uri(to_arrow_uri(uri))
    return filesystem.open_input_file(path)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Plan one response per distinct payload and revisits for its duplicates. Each task shuffles a payload once."""
    payload = coalesce("html", lit("")).cast("binary")
    page = struct(col("page_id").isNull().alias("lacks_id"), "page_id", "url")
    pages = pages.select(page.alias("page"), payload.alias("payload")).withColumn(
        "content", fingerprint("payload")
    )
    can_deduplicate = length("payload") >= min_revisit_bytes
    copy_num = row_number().over(Window.partitionBy("content", "page").orderBy("page"))

    deduplicated = (
        pages.where(can_deduplicate).groupBy("payload").agg(F.min("page").alias("page"))
    )
    responses = deduplicated.withColumns(
        {"content": fingerprint("payload"), "copy": lit(1)}
    )
    if min_revisit_bytes > 0:
        responses = responses.unionByName(
            pages.where(~can_deduplicate).withColumn("copy", copy_num)
        )

    payload_metadata = {"sha1": unhex(sha1("payload")), "size": length("payload")}
    captures = store(
        pages.where(can_deduplicate).withColumns(payload_metadata).drop("payload")
    )
    originals = captures.groupBy("content").agg(F.min("page").alias("original"))
    revisits = lookup(
        captures.withColumn("copy", copy_num), originals, ["content"]
    ).where("page != original OR copy > 1")
    return responses.unionByName(revisits, allowMissingColumns=True)


def _encode_page(row: dict, date: str) -> bytes:
    def build_record_id(page: dict, copy_num: int) -> str:
        """Build a deterministic record id, so that a retried task writes the same ids."""
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, repr((date, row['content'], page, copy_num)))}>"

    def escape_field(value: object) -> str | None:
        return (
            None
            if value is None
            else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), str(value))
        )

    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page, row["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": escape_field(page["url"]) or UNKNOWN_URI,
        PAGE_ID_FIELD: escape_field(page["page_id"]),
        "WARC-Payload-Digest": (
            f"sha1:{base64.b32encode(row['sha1']).decode()}"
            if original
            else sha1_digest(payload)
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(original, 1)
        fields["WARC-Refers-To-Target-URI"] = (
            escape_field(original["url"]) or UNKNOWN_URI
        )
        fields["WARC-Refers-To-Date"] = date
    size = row["size"] if original else len(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return encode_record(fields, http_header.encode() + (payload or b""))

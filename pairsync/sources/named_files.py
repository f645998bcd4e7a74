"""Write files under their final names from the executors, avoiding per-file work on the driver.

Spark's built-in writers generate their own file names and have the driver move the files on job commit. Here tasks
write through Arrow file systems, which support mounted disks, HDFS, S3, GCS and Azure. Partial output is visible to
readers, so write to a new directory and publish it afterwards.
"""

import gzip
import re
from collections.abc import Iterator
from contextlib import nullcontext
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pairsync.sources.storage import Storage

# Hadoop URI schemes that Arrow file systems also support.
ARROW_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "s3n", "gs", "abfs", "abfss")

_GZIP_LEVEL = 6


def to_arrow_uri(path: str) -> str:
    """Convert a fully qualified Hadoop path to an Arrow file system URI."""
    return quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")


def write_named_files(chunks_df: DataFrame, root: str, compress: bool = True) -> None:
    """Write each partition's ``content`` in order to files under ``root``.

    The first and last row of each file carry its ``name``. A file becomes visible only after its last row is written,
    so truncated input never leaves a partial file. A retried task skips files completed by an earlier attempt, so the
    rows for a given name must be deterministic. With ``compress``, files whose names end in ``.gz`` are gzipped.
    """
    storage = Storage(chunks_df.sparkSession, root)
    storage.make_root()
    uri = to_arrow_uri(storage.root)

    # Nested functions are serialized with the task, so executors do not need this package installed.
    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, np.ndarray]]:
        name, is_open = None, False
        for batch in batches:
            content = batch["content"].cast(pa.large_binary())
            _, offsets, data = content.buffers()
            offsets = np.frombuffer(
                offsets, np.int64, len(content) + 1, 8 * content.offset
            )
            bounds = np.union1d(
                np.flatnonzero(batch["name"].is_valid()), [0, len(batch)]
            )
            for start, end in pairwise(bounds):
                if batch["name"][start].is_valid:
                    name = batch["name"][start].as_py()
                    is_open = not is_open
                yield name, np.frombuffer(data or b"", np.uint8)[
                    offsets[start] : offsets[end]
                ]
        if is_open:
            raise EOFError(f"the rows of {name} break off")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for name, chunks in groupby(iter_file_chunks(batches), itemgetter(0)):
            path = f"{base_path}/{name}"
            if fs.get_file_info(path).is_file:
                continue
            parent_dir = path.rpartition("/")[0]
            temp_path = f"{parent_dir}/.attempt-{TaskContext.get().taskAttemptId()}"
            fs.create_dir(parent_dir)
            with fs.open_output_stream(temp_path) as stream:
                use_gzip = compress and name.endswith(".gz")
                with (
                    gzip.GzipFile("", "wb", _GZIP_LEVEL, stream, 0)
                    if use_gzip
                    else nullcontext(stream)
                ) as target:
                    for _, chunk in chunks:
                        target.write(chunk)
            fs.move(temp_path, path)
        yield from ()

    chunks_df.select("name", "content").mapInArrow(
        write_partition, "name string"
    ).write.format("noop").mode("append").save()

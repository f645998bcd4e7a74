"""Parquet file layout (sorting, bucketing and Bloom filters) for data skipping."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pairsync.sources.buckets import table_name

ROWS_PER_GROUP = 50_000

# A lookup probes each Bloom filter with thousands of keys, so the per-key false positive rate must be very low.
_FALSE_POSITIVE_RATE = 1e-6
_MAX_FILTER_BYTES = 2**18


@dataclass(frozen=True)
class FileLayout:
    """Layout for files sorted by ``order``, whose last column is the lookup key.

    Files use small row groups with a Bloom filter on that column, so a scan filtered by key (as with
    ``build_key_prefilter``) reads only the matching row groups. ``buckets`` is the bucket count and bucket column.
    """

    order: Sequence[str] = ()
    buckets: tuple[int, str] | None = None

    def write(self, rows: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
        if self.order and not self.buckets:
            rows = rows.sortWithinPartitions(*folders, *self.order)
        writer = (
            rows.write.format("parquet")
            .partitionBy(*folders)
            .options(path=path, **self._lookup_options())
        )
        if self.buckets:
            with table_name(rows.sparkSession) as name:
                writer.bucketBy(*self.buckets).sortBy(*self.order).saveAsTable(name)
        else:
            writer.save()

    def _lookup_options(self) -> dict[str, object]:
        if not self.order:
            return {}
        return {
            "parquet.block.row.count.limit": ROWS_PER_GROUP,
            f"parquet.bloom.filter.enabled#{self.order[-1]}": True,
            f"parquet.bloom.filter.fpp#{self.order[-1]}": _FALSE_POSITIVE_RATE,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": _MAX_FILTER_BYTES,
        }

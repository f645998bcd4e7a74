"""Lloyd's k-means in exact integer arithmetic, with the dimensions sharded across tasks.

The vectors are split into *tiles*: a block of rows by a *shard* of columns. Squared distance is a sum over columns,
so each tile computes partial distances against its slice of the centroids, and ``reduceByKey`` sums them per block.
The cluster assignments are joined back to the tiles, and each shard updates its own centroid slice.

Tiles are shuffled only once. Blocks are split by row position and sums are combined map-side, so neither duplicate
vectors nor one large cluster can cause skew. Tiles are also written to the shared scratch directory, and each
iteration depends only on them and the centroids, so losing an executor recomputes only part of one iteration.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from math import ceil, inf
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    forall,
    inline,
    lit,
    sha2,
    size,
    transform,
    when,
)

from pairsync.llm.arrays import run_offsets
from pairsync.llm.corpus import store, get_column_type
from pairsync.sources.scratch import scratch_path, scratch_scope

# Limits the size of the centroid matrix, which is collected and broadcast in every iteration.
MAX_CENTROID_CELLS = 2**24

_BLOCK_CELLS = 2**18
_TASK_CELLS = 2**23
_MAX_LONG = 2**63 - 1

# A block is keyed by (source partition id, index within that partition); a tile by (block, shard).
_BlockId = tuple[int, int]


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids`` indexed by cluster, and each vector's ``vec_id``, ``cluster`` and squared ``distance``."""

    centroids: list[list[int]]
    assignments: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 0,
    shard_width: int = 32,
) -> ClusteringResult:
    """Run k-means on (``vec_id``, ``embedding``) rows, quantizing each component x to ``floor(scale * x)``.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, with null ids last and
    ties broken by component values. Each iteration assigns every vector to its nearest centroid (lowest index on ties)
    and updates each centroid to the floor of its cluster's mean. An empty cluster keeps its centroid. A final
    assignment step produces the result.

    A vector is dropped if it is null, its length differs from ``dimensions``, or a scaled component is null or not
    finite. With fewer than ``k`` vectors there is one centroid per vector, so empty input returns no centroids.
    Duplicate rows are counted and assigned individually, and other columns are ignored. Arithmetic is exact for
    components of any size, but a ``distance`` that overflows 64 bits is returned as null.
    """
    if min(k, dimensions, shard_width) < 1 or k * dimensions > MAX_CENTROID_CELLS:
        raise ValueError(
            f"k, dimensions and shard_width must be positive, and k * dimensions <= {MAX_CENTROID_CELLS}"
        )
    spark = vectors.sparkSession
    path = scratch_path(vectors.sparkSession)
    scaled = vectors.select(
        "vec_id",
        transform("embedding", lambda x: x.cast("double") * scale).alias("values"),
    )
    valid_vectors = scaled.filter(
        (size("values") == dimensions) & forall("values", lambda x: F.abs(x) < inf)
    )
    shards = [
        slice(start, start + shard_width) for start in range(0, dimensions, shard_width)
    ]
    initial_centroids = _init_centroids(valid_vectors, k, seed).reshape(-1, dimensions)
    slices = [initial_centroids[:, columns] for columns in shards]

    with scratch_scope(spark):
        tiles = _build_tiles(
            valid_vectors, shards, cells_per_row=max(k, shard_width)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for _ in range(rounds if len(initial_centroids) else 0):
                slices = _update_centroid_slices(tiles, slices)
            assigned = _assign_clusters(
                tiles, [tiles.context.broadcast(part) for part in slices]
            ).flatMap(_extract_assignments)
            schema = f"vec_id array<{get_column_type(vectors, 'vec_id')}>, cluster array<int>, distance array<long>"
            blocks = spark.createDataFrame(assigned, schema, verifySchema=False)
            assignments = store(
                blocks.select(inline(arrays_zip(*blocks.columns))), path
            )
        finally:
            tiles.unpersist()
    return ClusteringResult(np.hstack(slices).tolist(), assignments)


def with_inertia(assignments: DataFrame) -> DataFrame:
    """Add the sum of squared distances per cluster (``cluster_inertia``) and overall (``inertia``).

    A sum that overflows 64 bits is null. Only one row per cluster is collected to the driver.
    """
    exact_sum = when(
        count("distance") == count("*"), F.sum(col("distance").cast("decimal(20,0)"))
    )
    inertia_by_cluster = dict(
        assignments.groupBy("cluster").agg(exact_sum.try_cast("long")).collect()
    )
    total_inertia = (
        None
        if None in inertia_by_cluster.values()
        else _to_long_or_none(sum(inertia_by_cluster.values()))
    )
    summary_rows = [
        (cluster, inertia, total_inertia)
        for cluster, inertia in inertia_by_cluster.items()
    ]
    summary = assignments.sparkSession.createDataFrame(
        summary_rows, "cluster int, cluster_inertia long, inertia long"
    )
    return assignments.join(broadcast(summary), "cluster").select(
        *assignments.columns, *summary.columns[1:]
    )


def _init_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sampled_rows = (
        vectors.orderBy(sample_key.asc_nulls_last(), "values").select("values").take(k)
    )
    return _downcast_integers(np.floor([row["values"] for row in sampled_rows]))


def _build_tiles(
    vectors: DataFrame, shards: Sequence[slice], cells_per_row: int
) -> RDD:
    """Build an RDD of tiles keyed by ``(block, shard)``, with each partition holding tiles from a single shard.

    Every tile contains ``values``. Tiles in the first shard also contain ``ids``.
    """
    block_rows = max(1, _BLOCK_CELLS // cells_per_row)
    n_shards = len(shards)

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[start : start + block_rows]
            for batch in batches
            for start in range(0, len(batch), block_rows)
        )
        for block_index, rows in enumerate(blocks):
            block_id = TaskContext.get().partitionId(), block_index
            matrix = np.floor(rows["values"].flatten().to_numpy()).reshape(
                len(rows), -1
            )
            block_tiles = [
                {"values": _downcast_integers(matrix[:, columns])} for columns in shards
            ]
            block_tiles[0]["ids"] = rows["vec_id"].to_pylist()
            serialized = [
                pickle.dumps(((block_id, shard), tile))
                for shard, tile in enumerate(block_tiles)
            ]
            yield pa.record_batch({"rows": [len(rows)], "tiles": [serialized]})

    def get_partition(tile_key: tuple[_BlockId, int]) -> int:
        block_id, shard = tile_key
        return sum(block_id) * n_shards + shard

    stored_blocks = store(
        vectors.mapInArrow(split_into_tiles, "rows long, tiles array<binary>")
    )
    n_blocks, n_rows = stored_blocks.agg(
        count("*"), coalesce(F.sum("rows"), lit(0))
    ).first()
    parallelism = min(n_blocks, vectors.sparkSession.sparkContext.defaultParallelism)
    tasks_per_shard = max(1, parallelism, ceil(n_rows * cells_per_row / _TASK_CELLS))
    tiles = stored_blocks.select(explode("tiles")).rdd.map(
        lambda row: pickle.loads(row[0])
    )
    return tiles.partitionBy(tasks_per_shard * n_shards, get_partition)


def _assign_clusters(tiles: RDD, slices: Sequence[Broadcast]) -> RDD:
    """Add each row's nearest centroid to the tiles as ``clusters``, plus squared ``distances`` in the first shard."""
    n_shards = len(slices)
    partitioning = (tiles.getNumPartitions(), tiles.partitioner.partitionFunc)

    def compute_partial_distances(item: tuple) -> tuple[_BlockId, np.ndarray]:
        (block_id, shard), tile = item
        return block_id, _squared_distances(tile["values"], slices[shard].value)

    def assign_nearest(item: tuple[_BlockId, np.ndarray]) -> Iterator[tuple]:
        block_id, distances = item
        assignments = {"clusters": _downcast_integers(distances.argmin(axis=1))}
        yield (block_id, 0), assignments | {"distances": distances.min(axis=1)}
        yield from (((block_id, shard), assignments) for shard in range(1, n_shards))

    total_distances = tiles.map(compute_partial_distances).reduceByKey(
        _add_without_overflow, max(1, partitioning[0] // n_shards), sum
    )
    # Both sides are co-partitioned, so the union and reduceByKey need no further shuffle.
    return tiles.union(
        total_distances.flatMap(assign_nearest).partitionBy(*partitioning)
    ).reduceByKey(or_, *partitioning)


def _update_centroid_slices(
    tiles: RDD, slices: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Run one k-means iteration and return the updated centroid slices.

    Shuffle files are cleaned up at the end, so local disks hold only one iteration's partial distances.
    """
    broadcasts = [tiles.context.broadcast(part) for part in slices]

    def sum_by_cluster(item: tuple) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        """Return the column sums followed by the row count, keyed by ``(shard, cluster)``."""
        (_, shard), tile = item
        order = np.argsort(tile["clusters"], kind="stable")
        offsets = run_offsets(tile["clusters"][order])
        sums = np.column_stack(
            [
                np.add.reduceat(_upcast_integers(tile["values"][order]), offsets[:-1]),
                np.diff(offsets),
            ]
        )
        return zip(
            product([shard], tile["clusters"][order[offsets[:-1]]].tolist()),
            _downcast_integers(sums),
        )

    n_reducers = min(tiles.getNumPartitions(), len(slices) * len(slices[0]))
    totals = (
        _assign_clusters(tiles, broadcasts)
        .flatMap(sum_by_cluster)
        .reduceByKey(_add_without_overflow, n_reducers)
    )
    means = totals.mapValues(lambda sums: sums[:-1] // sums[-1])
    updated_slices = [part.astype(object) for part in slices]
    for (shard, cluster), mean in means.collect():
        updated_slices[shard][cluster] = mean.tolist()
    means.cleanShuffleDependencies(blocking=True)
    for part in broadcasts:
        part.destroy()
    return list(map(_downcast_integers, updated_slices))


def _extract_assignments(item: tuple) -> Iterator[tuple[list, list, list]]:
    _, tile = item
    if "ids" in tile:
        yield tile["ids"], tile["clusters"].tolist(), [
            _to_long_or_none(value) for value in tile["distances"].tolist()
        ]


def _squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, in float64 if every intermediate is exact and Python integers otherwise."""
    fits_float64 = (_max_abs(rows) + _max_abs(centroids)) ** 2 * rows.shape[1] < 2**53
    rows, centroids = (
        values.astype(np.float64 if fits_float64 else object)
        for values in (rows, centroids)
    )
    return _downcast_integers(
        (rows * rows).sum(axis=1)[:, None]
        + (centroids * centroids).sum(axis=1)
        - 2 * rows @ centroids.T
    )


def _add_without_overflow(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _downcast_integers(_upcast_integers(left) + _upcast_integers(right))


def _max_abs(values: np.ndarray) -> int:
    return int(abs(values).max(initial=0))


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integer values to the smallest dtype that can hold them and their negations."""
    min_dtype = np.min_scalar_type(-_max_abs(values) - 1)
    return (
        np.frompyfunc(int, 1, 1)(values)
        if min_dtype.hasobject
        else values.astype(min_dtype)
    )


def _upcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integers to a dtype wide enough to sum a full block without overflow."""
    return values.astype(
        np.int64 if _max_abs(values) <= _MAX_LONG // _BLOCK_CELLS else object
    )


def _to_long_or_none(value: int) -> int | None:
    return value if value <= _MAX_LONG else None

"""Test dimension-sharded k-means against a pure-Python integer reference implementation, using synthetic vectors."""

import random
from collections import Counter
from hashlib import sha256
from math import floor, inf, isfinite, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pairsync.llm import clustering
from pairsync.llm.clustering import cluster_vectors, with_inertia
from pairsync.llm.queries import cluster_report
from tests.llm.support import assert_same_rows, read_sample_rows


def reference_kmeans(rows, k, dimensions, rounds, seed):
    """Return the final centroids and each valid row's ID, cluster and squared distance."""
    points = [
        (vec_id, [floor(256 * x) for x in vector])
        for vec_id, vector, *_ in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and isfinite(x) for x in vector)
    ]
    candidates = sorted(
        (vec_id is None, sha256(f"{seed}:{vec_id}".encode()).hexdigest(), point)
        for vec_id, point in points
    )
    centroids = [point for *_, point in candidates[:k]]

    def find_nearest_centroid(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), cluster)
            for cluster, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(rounds):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ]


def reference_report(rows, k=40, dimensions=64, rounds=5, seed=2):
    centroids, assignments = reference_kmeans(rows, k, dimensions, rounds, seed)
    cluster_inertia = Counter()
    for _, cluster, distance in assignments:
        cluster_inertia[cluster] += distance
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return [
        (
            vec_id,
            cluster,
            *(
                value if value < 2**63 else None
                for value in (
                    distance,
                    cluster_inertia[cluster],
                    cluster_inertia.total(),
                )
            ),
            digests[cluster],
        )
        for vec_id, cluster, distance in assignments
    ]


def vector_table(rows, element_type=pa.float64()):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(element_type))
    conflicting_columns = dict.fromkeys(
        ["values", "cluster", "distance", "tiles", "a.b"], ids
    )
    return pa.table({"vec_id": ids, "embedding": vectors, **conflicting_columns})


def random_vectors(count, dimensions):
    rng = random.Random(count)
    return [
        (vec_id, [rng.gauss(vec_id % 3 - 1, 0.4) for _ in range(dimensions)])
        for vec_id in range(count)
    ]


def test_sample_clusters_match_reference_kmeans(spark, samples):
    expected = reference_report(read_sample_rows(samples, "embeddings", "sf0.01"))
    assert len({row[1] for row in expected}) == 40
    assert_same_rows(cluster_report(spark, f"{samples}/sf0.01"), expected)


@pytest.mark.parametrize("shard_width", [1, 3, 7])
def test_edge_case_vectors_and_ties_match_reference_across_shard_widths(
    spark, monkeypatch, shard_width
):
    monkeypatch.setattr(clustering, "_BLOCK_CELLS", 200)
    rows = random_vectors(120, 7) + [(200 + i, [0.5] * 7) for i in range(60)]
    rows += [rows[0], (rows[1][0], [-0.001] * 7), (None, [1.0] * 7), (None, [-1.0] * 7)]
    rows += [
        (300, None),
        (301, []),
        (302, [1.0] * 8),
        *((303, [0.0] * 6 + [invalid]) for invalid in (None, nan, inf, -inf)),
    ]
    vectors = spark.createDataFrame(vector_table(rows)).repartition(3)
    result = cluster_vectors(
        vectors, k=12, dimensions=7, rounds=3, seed=5, shard_width=shard_width
    )
    expected_centroids, expected_assignments = reference_kmeans(rows, 12, 7, 3, 5)
    assert (
        result.centroids == expected_centroids
        and len({row[1] for row in expected_assignments}) < 12
    )
    assert_same_rows(result.assignments, expected_assignments)


@pytest.mark.parametrize("outlier", [3e5, 1e7, 3e38])
def test_large_vector_components_do_not_lose_precision(spark, outlier):
    rows = [
        *random_vectors(30, 4),
        (100, [outlier, 1.0, -outlier, 0.0]),
        (101, [0.7 * outlier, 1.0, -outlier, 1.0]),
    ]
    result = cluster_vectors(
        spark.createDataFrame(vector_table(rows)),
        k=3,
        dimensions=4,
        rounds=2,
        shard_width=2,
    )
    assert_same_rows(
        with_inertia(result.assignments),
        [row[:-1] for row in reference_report(rows, 3, 4, 2, 0)],
    )


@pytest.mark.parametrize("count", [0, 3])
def test_each_vector_is_a_centroid_when_k_exceeds_vector_count(spark, tmp_path, count):
    pq.write_table(
        vector_table(random_vectors(count, 64) + [(9, None)], pa.float32()),
        tmp_path / "embeddings.parquet",
    )
    report = cluster_report(spark, str(tmp_path))
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert sorted((row.cluster, row.inertia) for row in report.collect()) == [
        (cluster, 0) for cluster in range(count)
    ]


def test_tiles_are_partitioned_by_shard_and_not_reshuffled(spark):
    vectors = spark.range(90, numPartitions=3).selectExpr(
        "id AS vec_id", "array_repeat(double(id), 4) AS values"
    )
    tiles = clustering._build_tiles(
        vectors, [slice(0, 2), slice(2, 4)], cells_per_row=2
    )
    assert (
        tiles.keys().glom().map(lambda keys: {shard for _, shard in keys}).collect()
        == [{0}, {1}] * 3
    )
    lineage = clustering._assign_clusters(tiles, [None, None]).toDebugString().decode()
    assert lineage.index("PartitionerAwareUnionRDD") < lineage.index("ShuffledRDD")


def test_rejects_centroids_too_large_to_broadcast(spark):
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame(vector_table([])), k=2**20, dimensions=64)

"""Connected components and nearest-seed search for graphs of any diameter with 64-bit integer node IDs."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pairsync.functions.columns import named_struct
from pairsync.operators.joins import lookup
from pairsync.operators.kernels import link_to_smallest, spread_labels, coalesce_batches
from pairsync.sources.scratch import materialize

# Maximum number of edges that a task processes at a time.
MAX_ROWS_PER_TASK = 1_000_000

_VERTEX_KEYS = ["is_group", "id"]


def connected_components(
    edges: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node ID connected to it. Root nodes are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which converge in a polylogarithmic number of iterations and never add edges. Between iterations,
    each task also contracts its local edges, which eliminates most of the iterations.
    """
    edges = edges.toDF("node", "other")
    while True:
        stars = edges.mapInPandas(
            lambda batches: map(
                link_to_smallest, coalesce_batches(batches, max_rows_per_task)
            ),
            edges.schema,
        )
        edges = materialize(stars)
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "inline(array((node AS node, true AS is_leaf), (other AS node, false AS is_leaf)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_leaf) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )


def _with_smallest_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    return lookup(
        edges,
        neighbours.groupBy("node").agg(F.min("other").alias("smallest")),
        ["node"],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour. Edges point from larger to smaller IDs."""
    reversed_edges = _with_smallest_neighbour(
        edges.selectExpr("other AS node", "node AS other"), edges
    )
    return reversed_edges.selectExpr(
        "other AS node", "coalesce(smallest, node) AS other"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = _with_smallest_neighbour(edges, edges)
    return edges_with_min.selectExpr(
        "IF(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()


def find_nearest_seeds(
    memberships: DataFrame,
    seeds: DataFrame,
    components: DataFrame,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """For each node and ``label`` it lacks, return the ``steps`` to the nearest seeds and their minimum ``value``.

    Nodes are one step apart if they share a group in ``memberships`` (node, group); pairs within a group are never
    enumerated. ``seeds`` must be unique by (node, label), and ``components`` is the output of ``connected_components``.

    Memberships are partitioned into blocks of about ``max_rows_per_task`` rows, with each component spanning as few
    blocks as possible. Each iteration searches every block fully and passes the results at boundary vertices to the
    next. The iteration count therefore depends on how often a shortest path crosses blocks, not on its length.
    """
    blocks = _assign_blocks(memberships, components, max_rows_per_task)
    endpoints = inline(
        array(
            named_struct(is_group=lit(False), id="node"),
            named_struct(is_group=lit(True), id="group"),
        )
    )
    vertex_blocks = materialize(blocks.select(endpoints, "block").distinct())
    boundary_vertices = materialize(
        vertex_blocks.groupBy(_VERTEX_KEYS).count().where("count > 1").drop("count")
    )
    seeds = materialize(
        seeds.selectExpr(
            "false AS is_group", "node AS id", "label", "value", "0L AS hops"
        )
    )

    # Replicate each block across several tasks, each of which handles a subset of the labels.
    num_labels = seeds.select("label").distinct().count()
    min_replicas = ceil(num_labels * min(blocks.count() / max_rows_per_task, 1))
    num_replicas = max(
        min(
            num_labels,
            max(min_replicas, memberships.sparkSession.sparkContext.defaultParallelism),
        ),
        1,
    )
    replicated_blocks = blocks.withColumn(
        "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
    ).groupBy("block", "copy")

    def search_blocks(sources: DataFrame) -> DataFrame:
        block_sources = lookup(
            vertex_blocks, sources, _VERTEX_KEYS, "inner"
        ).withColumn("copy", pmod(F.hash("label"), lit(num_replicas)))
        return replicated_blocks.cogroup(
            block_sources.groupBy("block", "copy")
        ).applyInPandas(spread_labels, seeds.schema)

    best_paths = seeds
    while not boundary_vertices.isEmpty():
        updated_paths = materialize(
            _select_shortest_paths(
                lookup(
                    search_blocks(best_paths),
                    boundary_vertices,
                    _VERTEX_KEYS,
                    "left_semi",
                ).unionByName(seeds)
            )
        )
        if updated_paths.subtract(best_paths).isEmpty():
            break
        best_paths = updated_paths
    nearest_seeds = _select_shortest_paths(
        search_blocks(best_paths).where("NOT is_group")
    ).where("hops > 0")
    return nearest_seeds.selectExpr(
        "id AS node", "label", "value", "int(hops DIV 2) AS steps"
    )


def _assign_blocks(
    memberships: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Assign each membership to a ``block``, colocating a group's rows unless they would fill much of a block."""
    with_components = lookup(memberships, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )
    with_components = materialize(with_components)

    def add_split_count(df: DataFrame, key: str, max_rows: int) -> DataFrame:
        split_counts = with_components.groupBy(key).agg(
            F.ceil(count("*") / max_rows).alias(f"{key}_parts")
        )
        return lookup(df, split_counts.where(f"{key}_parts > 1"), [key]).fillna(
            1, f"{key}_parts"
        )

    with_split_counts = add_split_count(
        add_split_count(with_components, "component", block_size),
        "group",
        ceil(block_size / 10),
    )
    block_offset = pmod(
        xxhash64("group", pmod(xxhash64("node"), "group_parts")), "component_parts"
    )
    num_blocks = lit(max(ceil(with_components.count() / block_size), 1))
    block = (pmod(xxhash64("component"), num_blocks) + block_offset) % num_blocks
    return materialize(with_split_counts.select("node", "group", block.alias("block")))


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest = paths.groupBy(*_VERTEX_KEYS, "label").agg(
        F.min(struct("hops", "value")).alias("best")
    )
    return shortest.select(*_VERTEX_KEYS, "label", "best.value", "best.hops")

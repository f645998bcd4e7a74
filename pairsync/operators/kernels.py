"""Vectorized NumPy and pandas kernels that run inside Spark tasks on bounded batches of data."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A path's cost packs its hop count into the high 32 bits and the rank of its seed's value into the low 32 bits.
_HOP_INCREMENT = 2**32
_UNREACHED = np.iinfo(np.int64).max


def coalesce_batches(
    batches: Iterator[pd.DataFrame], min_rows: int
) -> Iterator[pd.DataFrame]:
    """Concatenate consecutive batches until they have at least ``min_rows`` rows. The last batch may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pd.concat(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pd.concat(buffer)


def link_to_smallest(edges: pd.DataFrame) -> pd.DataFrame:
    """Return an edge from each non-root ``node`` to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges.to_numpy().ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    stars = pd.DataFrame({"node": nodes, "other": nodes[root]})
    return stars[stars.node != stars.other]


def spread_labels(edges: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Return the minimum ``hops`` from ``starts`` per vertex and ``label``, breaking ties by smallest ``value``.

    The result has the same schema as ``starts``. A vertex (``is_group``, ``id``) is an endpoint of an edge (``node``,
    ``group``). All labels propagate together, one hop at a time, from the frontier of vertices the last hop improved.
    """
    nodes, node_idx = np.unique(edges.node, return_inverse=True)
    groups, group_idx = np.unique(edges.group, return_inverse=True)
    vertex_ids = np.concatenate([nodes, groups])
    edge_sources = np.concatenate([node_idx, group_idx + len(nodes)])
    neighbours = np.roll(edge_sources, len(edges))[
        np.argsort(edge_sources, kind="stable")
    ]
    degrees = np.bincount(edge_sources)
    neighbour_offsets = np.cumsum(degrees) - degrees

    label_idx, labels = pd.factorize(starts.label)
    value_idx, values = pd.factorize(starts.value, sort=True)
    vertex_idx = np.where(
        starts.is_group,
        len(nodes) + groups.searchsorted(starts.id),
        nodes.searchsorted(starts.id),
    )
    costs = np.full(len(labels) * len(vertex_ids), _UNREACHED)
    frontier = label_idx * len(vertex_ids) + vertex_idx
    np.minimum.at(
        costs, frontier, starts.hops.to_numpy(np.int64) * _HOP_INCREMENT + value_idx
    )
    while len(frontier):
        vertices = frontier % len(vertex_ids)
        fanout = degrees[vertices]
        neighbour_idx = np.arange(fanout.sum()) + np.repeat(
            neighbour_offsets[vertices] - (np.cumsum(fanout) - fanout), fanout
        )
        targets = np.repeat(frontier - vertices, fanout) + neighbours[neighbour_idx]
        new_costs = np.repeat(costs[frontier] + _HOP_INCREMENT, fanout)
        is_improved = new_costs < costs[targets]
        np.minimum.at(costs, targets[is_improved], new_costs[is_improved])
        frontier = np.unique(targets[is_improved])

    reached = np.flatnonzero(costs != _UNREACHED)
    (label_idx, vertex_idx), (hops, value_idx) = np.divmod(
        reached, len(vertex_ids)
    ), np.divmod(costs[reached], _HOP_INCREMENT)
    vertex_cols = {"is_group": vertex_idx >= len(nodes), "id": vertex_ids[vertex_idx]}
    return pd.DataFrame(
        {
            **vertex_cols,
            "label": labels[label_idx],
            "value": values[value_idx],
            "hops": hops,
        }
    )


def pool_violators(points: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent violators per ``key`` until ``rate`` is increasing; ``block`` is each pool's first ``position``.

    Pools are the segments of the lower convex hull of the cumulative sums. Starting from one pool per key, each
    iteration splits every pool at the point farthest below its chord, converging in a logarithmic number of iterations.
    """
    points = points.sort_values(["key", "position"], ignore_index=True)
    cum_hits, cum_trials = (
        np.append(0, points[name].cumsum()).astype(float) for name in ("hits", "trials")
    )
    is_pool_start = (points.key != points.key.shift()).to_numpy(copy=True)
    while True:
        starts = np.flatnonzero(is_pool_start)
        pool_idx = np.cumsum(is_pool_start) - 1
        start = starts[pool_idx]
        stop = np.append(starts[1:], len(points))[pool_idx]
        pool_hits = cum_hits[stop] - cum_hits[start]
        pool_trials = cum_trials[stop] - cum_trials[start]
        chord_gap = (cum_trials[:-1] - cum_trials[start]) * pool_hits - (
            cum_hits[:-1] - cum_hits[start]
        ) * pool_trials
        is_split = (chord_gap > 0) & (
            chord_gap == np.maximum.reduceat(chord_gap, starts)[pool_idx]
        )
        if not is_split.any():
            return points.assign(
                block=points.position.to_numpy()[start], rate=pool_hits / pool_trials
            )
        is_pool_start |= is_split

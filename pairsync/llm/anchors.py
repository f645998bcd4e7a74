"""Split texts into chunks so that identical byte windows always fall in chunks with the same anchor.

A window's *anchor* is its fixed-length substring with the smallest hash, called a minimizer in
Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison" (2004). It depends only on the
window's bytes, and adjacent windows usually share it. A *chunk* is a run of consecutive windows with the same anchor.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pairsync.llm.arrays import run_start_mask, flatten_strings, run_offsets, mix64

_WINDOWS_PER_TILE = 2**15


def split_into_anchored_chunks(
    texts: pa.Array, window: int, anchor_length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each chunk's text index and metadata columns. Every text must be at least ``window`` bytes long.

    The columns are ``anchor`` (anchor hash), ``start`` (first window's offset), ``windows`` (window count) and
    ``places`` (number of selected anchor positions). A chunk can contain duplicate windows only if ``places`` > 1.
    """
    data, offsets = flatten_strings(texts)
    run_starts, anchor_positions, anchors = map(
        np.concatenate, zip(*_iter_anchor_runs(data, window, anchor_length))
    )
    position_changed = run_start_mask(anchor_positions)
    run_starts = run_starts[position_changed]
    anchors = anchors[position_changed]

    # Split the runs at each text's first and last windows, and drop windows that span two texts.
    window_limits = offsets[1:] - window + 1
    bounds = np.unique(np.concatenate([run_starts, offsets[:-1], window_limits]))
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    within_text = bounds[:-1] < window_limits[text_indices]
    starts = bounds[:-1][within_text]
    stops = bounds[1:][within_text]
    text_indices = text_indices[within_text]
    anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]

    # In periodic text the same anchor recurs at many positions. Merge those runs, but keep chunk length bounded.
    group_starts = np.maximum.accumulate(
        np.where(run_start_mask(text_indices, anchors), starts, 0)
    )
    chunk_offsets = run_offsets(group_starts, (starts - group_starts) // window)
    first_run = chunk_offsets[:-1]
    last_run = chunk_offsets[1:] - 1
    return text_indices[first_run], {
        "anchor": anchors[first_run].view(np.int64),
        "start": (starts[first_run] - offsets[text_indices[first_run]]).astype(
            np.int32
        ),
        "windows": (stops[last_run] - starts[first_run]).astype(np.int32),
        "places": np.diff(chunk_offsets),
    }


def _iter_anchor_runs(
    data: np.ndarray, window: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each tile, yield the window offsets where the anchor moves, with its new positions and hashes.

    Anchors are selected by a 32-bit hash, which is much faster to compute at every byte, then identified by a 64-bit
    hash. Ties resolve to the leftmost position.
    """
    positions = np.arange(_WINDOWS_PER_TILE + window, dtype=np.uint64)
    for tile_start in range(0, len(data) - window + 1, _WINDOWS_PER_TILE):
        tile = data[tile_start : tile_start + _WINDOWS_PER_TILE + window - 1]
        hashes = _reduce_sliding_windows(
            tile.astype(np.uint32), anchor_length, _combine_hashes
        )
        packed_keys = (
            _combine_hashes(hashes, np.uint32(0)).astype(np.uint64) << 32
            | positions[: len(hashes)]
        )
        minimizers = _reduce_sliding_windows(
            packed_keys, window - anchor_length + 1, np.minimum
        )
        starts = np.flatnonzero(run_start_mask(minimizers))
        anchor_positions = minimizers[starts].astype(np.uint32).astype(np.int64)
        yield tile_start + starts, tile_start + anchor_positions, _hash64_at_positions(
            tile, anchor_positions, anchor_length
        )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> 15) * np.uint32(0x9E3779B1) + right


def _hash64_at_positions(
    data: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each position, eight bytes at a time."""
    padded = np.zeros((len(positions), -(-length // 8) * 8), np.uint8)
    padded[:, :length] = sliding_window_view(data, length)[positions]
    words = padded.view("<u8")
    return mix64(words + mix64(np.arange(1, words.shape[1] + 1, dtype=np.uint64))).sum(
        axis=1
    )


def _reduce_sliding_windows(
    values: np.ndarray, length: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values with ``combine``, doubling the span at each step."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values

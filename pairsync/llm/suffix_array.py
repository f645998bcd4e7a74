"""Blockwise suffix sorting with a difference cover, for the corpus partition processed by a single task.

This follows Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). A difference cover modulo
``PERIOD`` is a set of residues such that any two positions can be shifted into it by a common offset below
``PERIOD``. The suffixes at the covered positions, the *sample*, are ranked first. Two suffixes that share their first
``PERIOD`` bytes can then be ordered by a single rank comparison, however long their common prefix is. Suffixes are
range-partitioned by splitters and sorted one bucket at a time, so the full suffix array is never materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from pairsync.llm.arrays import unflatten_strings, run_start_mask, run_offsets

# A perfect difference set: every nonzero residue is the difference of exactly one pair of its members.
PERIOD = 73
DIFFERENCE_COVER = (0, 1, 3, 7, 15, 31, 36, 54, 63)

SUFFIXES_PER_BUCKET = 2**15


class SuffixSorter:
    """Sorts suffixes of the byte array ``text``, keeping ranks for an eighth of them and one bucket in memory."""

    def __init__(self, text: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET):
        self._size = len(text)
        self._bucket_suffixes = bucket_size
        self._windows = sliding_window_view(
            np.concatenate([text, np.zeros(PERIOD, np.uint8)]), PERIOD
        )
        self._cover_index = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
        # Map each distance d to a cover member m such that (m + d) % PERIOD is also in the cover.
        self._meeting = np.zeros(PERIOD, np.int64)
        for member in DIFFERENCE_COVER:
            self._meeting[(np.array(DIFFERENCE_COVER) - member) % PERIOD] = member
        self._rank_sample()

    def sorted_buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the given start positions in lexicographic suffix order, one bucket at a time."""
        for bucket, is_run_start in self._sorted_by_heads(suffixes):
            yield self._break_ties(bucket, is_run_start)

    def _heads(self, suffixes: np.ndarray) -> np.ndarray:
        return self._windows[suffixes].view(f"S{PERIOD}").ravel()

    def _sorted_by_heads(
        self, suffixes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield buckets sorted by ``PERIOD``-byte prefix, each with a mask of where runs of equal prefixes start.

        Suffixes whose prefix equals a splitter get a dedicated bucket that needs no prefix sort, so highly
        repetitive text does not skew the other buckets.
        """
        if not len(suffixes):
            return
        n_buckets = len(suffixes) // self._bucket_suffixes + 1
        oversampling = 16
        candidates = np.random.default_rng(0).choice(suffixes, n_buckets * oversampling)
        splitters = np.unique(
            np.sort(self._heads(candidates))[oversampling::oversampling]
        )
        bucket_ids = np.empty(len(suffixes), np.min_scalar_type(2 * n_buckets))
        for start in range(0, len(suffixes), self._bucket_suffixes):
            keys = self._heads(suffixes[start : start + self._bucket_suffixes])
            bucket_ids[start : start + len(keys)] = splitters.searchsorted(
                keys
            ) + splitters.searchsorted(keys, "right")
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            bucket = suffixes[bucket_ids == bucket_id]
            if bucket_id % 2:
                yield bucket, np.arange(len(bucket)) == 0
            else:
                keys = self._heads(bucket)
                order = np.argsort(keys)
                yield bucket[order], run_start_mask(keys[order])

    def _slot(self, samples: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(samples, PERIOD)
        return periods * len(DIFFERENCE_COVER) + self._cover_index[residues]

    def _rank_sample(self) -> None:
        """Rank the sample by prefix, then by prefix doubling, as a shift by whole periods stays within the sample."""
        samples = (
            np.arange(0, self._size + 2 * PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        # Positions past the end get decreasing negative ranks, so that a suffix sorts before its extensions.
        self._ranks = self._size - 1 - samples
        buckets = list(self._sorted_by_heads(samples[samples < self._size]))
        if not buckets:
            return
        tied, is_run_start = map(np.concatenate, zip(*buckets))
        indices, distance = np.arange(len(tied)), PERIOD
        while len(tied):
            ranks = np.maximum.accumulate(np.where(is_run_start, indices, 0))
            self._ranks[self._slot(tied)] = ranks
            is_tied = _tie_mask(is_run_start)
            tied = tied[is_tied]
            ranks = ranks[is_tied]
            indices = indices[is_tied]
            shifted = tied + distance
            next_ranks = np.where(
                shifted < self._size,
                self._ranks.take(self._slot(shifted), mode="clip"),
                -1 - shifted,
            )
            order = np.lexsort((next_ranks, ranks))
            tied = tied[order]
            is_run_start = run_start_mask(ranks, next_ranks[order])
            distance *= 2

    def _break_ties(self, bucket: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
        """Quicksort all runs of equal prefixes at once, comparing each suffix with its run's pivot by sample rank."""
        indices = np.arange(len(bucket))
        rng = np.random.default_rng(0)
        while (is_tied := _tie_mask(is_run_start)).any():
            indices = indices[is_tied]
            run_ids = np.cumsum(is_run_start[is_tied]) - 1
            tied = bucket[indices]
            offsets = run_offsets(run_ids)
            pivots = tied[rng.integers(offsets[:-1], offsets[1:])][run_ids]
            shifts = (self._meeting[(pivots - tied) % PERIOD] - tied) % PERIOD
            signs = np.sign(
                self._ranks[self._slot(tied + shifts)]
                - self._ranks[self._slot(pivots + shifts)]
            )
            partition_ids = 3 * run_ids + signs
            order = np.argsort(partition_ids, kind="stable")
            bucket[indices], is_run_start = tied[order], run_start_mask(
                partition_ids[order]
            )
        return bucket


def _tie_mask(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.append(is_run_start[1:], True))


def share_prefix(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the given suffixes that share their first ``length`` bytes with another.

    Each suffix must have at least ``length`` bytes. Matches are adjacent once sorted, so only neighbours are compared.
    """
    windows = sliding_window_view(text, length)
    is_duplicate = np.zeros(len(text), bool)
    previous = suffixes[:0]
    batch_size = 2**19 // length + 1
    for bucket in SuffixSorter(text).sorted_buckets(suffixes):
        sorted_suffixes = np.concatenate([previous, bucket])
        previous = bucket[-1:]
        for start in range(0, len(sorted_suffixes) - 1, batch_size):
            neighbours = sorted_suffixes[start : start + batch_size + 1]
            prefixes = unflatten_strings(
                windows[neighbours].ravel(), np.arange(len(neighbours) + 1) * length
            )
            is_equal = pc.equal(prefixes[1:], prefixes[:-1]).to_numpy(
                zero_copy_only=False
            )
            is_duplicate[neighbours[1:][is_equal]] = is_duplicate[
                neighbours[:-1][is_equal]
            ] = True
    return is_duplicate[suffixes]

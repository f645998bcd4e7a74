"""Positional inverted index and phrase search over a corpus.

The corpus is split into *segments* of a few megabytes. The index is a Parquet table with one row per segment and term,
holding the term's posting list of segment-relative word positions. This bounds posting list size regardless of corpus
size or term frequency, and colocates all lists needed for a match in one task. The row for the empty term stores the
start positions and keys of the segment's documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, posexplode

from pairsync.llm.arrays import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    run_offsets,
    segments,
    split_words,
)
from pairsync.llm.corpus import select_keyed_texts, store, get_column_type

SEGMENT_BYTES = 2**23
# All ASCII characters except digits and lowercase letters.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_BOUNDARY_TOKEN = b""
_POSITION_BITS = 32
_MAX_CANDIDATES_PER_BATCH = 2**19


def build_index(
    documents: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build and persist a positional index of every word in ``documents``. Pass ``path`` to reuse the index later.

    Duplicate rows are indexed separately, and empty input produces an empty index.
    """
    documents_type = f"array<struct<key: {get_column_type(select_keyed_texts(documents), 'key')}, n_words: long>>"

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, batch in segments(batches, segment_bytes):
            words, doc_offsets = split_words(batch["text"], SEPARATORS)
            term_ids = words.indices.to_numpy().astype(np.int64)
            positions = np.sort(
                term_ids << _POSITION_BITS | np.arange(len(term_ids))
            ).astype(np.int32)
            doc_metadata = to_list_array(
                pa.StructArray.from_arrays(
                    [batch["key"], np.diff(doc_offsets)], ["key", "n_words"]
                )
            )
            boundary_row = (
                pa.array([_BOUNDARY_TOKEN]),
                to_list_array(doc_offsets.astype(np.int32)),
                doc_metadata,
            )
            posting_lists = to_list_array(
                positions, lengths_to_offsets(np.bincount(term_ids))
            )
            posting_rows = (
                words.dictionary.cast(pa.binary()),
                posting_lists,
                pa.nulls(len(posting_lists), doc_metadata.type),
            )
            for columns in (boundary_row, posting_rows):
                segment_ids = np.full(len(columns[0]), segment_id)
                yield pa.record_batch(
                    [segment_ids, *columns],
                    ["segment", "term", "positions", "documents"],
                )

    schema = (
        f"segment long, term binary, positions array<int>, documents {documents_type}"
    )
    # Parquet v2 pages delta-encode the positions. Small row groups increase search parallelism.
    write_options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(2**24),
    }
    return store(
        select_keyed_texts(documents).mapInArrow(index_segments, schema),
        path,
        **write_options,
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return one row per indexed document: ``segment``, ``slot`` (index in the segment), ``key`` and ``n_words``."""
    exploded_df = index.filter(col("term") == _BOUNDARY_TOKEN).select(
        "segment", posexplode("documents").alias("slot", "entry")
    )
    return exploded_df.select("segment", "slot", "entry.*")


def search_windows(
    index: DataFrame, texts: pa.Array, window: int, slop: int
) -> DataFrame:
    """Search the index for every sliding window of ``window`` words in ``texts``.

    The windows are broadcast, so the caller must limit the size of ``texts``. A text shorter than ``window`` counts as
    one window. A window matches if its words appear in order with at most ``slop`` other words between them, and the
    match is ``exact`` if there are none.

    Each output row is a run of overlapping matches: ``segment``, ``slot``, ``item`` (index into ``texts``), ``exact``,
    ``first_word`` and ``last_word``. Runs may still overlap each other.
    """
    spark = index.sparkSession
    words, text_offsets = split_words(texts, SEPARATORS)
    broadcast_phrases = spark.sparkContext.broadcast(
        vars(_Phrases.of(words.indices.to_numpy() + 1, text_offsets, window))
    )
    terms = pa.concat_arrays(
        [pa.array([_BOUNDARY_TOKEN]), words.dictionary.cast(pa.binary())]
    )
    n_terms = len(terms)
    vocabulary_df = spark.createDataFrame(
        pa.table({"term": terms, "number": np.arange(n_terms)})
    )

    def search_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        postings = _Postings.of(pa.Table.from_batches(batches), n_terms)
        for runs in _search_segment(
            postings, _Phrases(**broadcast_phrases.value), slop
        ):
            yield pa.record_batch(
                {"segment": pa.repeat(group_key[0], len(runs["slot"])), **runs}
            )

    postings_df = index.join(broadcast(vocabulary_df), "term").select(
        "segment", "number", "positions"
    )
    schema = "segment long, slot int, item long, exact boolean, first_word long, last_word long"
    return postings_df.groupBy("segment").applyInArrow(search_group, schema)


@dataclass(frozen=True)
class _Phrases:
    """Distinct query windows as zero-padded rows of 1-based term IDs, with the items that contain each window."""

    terms: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, text_offsets: np.ndarray, window: int) -> "_Phrases":
        lengths = np.diff(text_offsets)
        window_counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        item_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), window_counts)
        positions = concat_ranges(text_offsets[:-1], window_counts)[
            :, None
        ] + np.arange(window)
        term_ids = np.where(
            positions < text_offsets[item_ids + 1, None],
            words.take(positions, mode="clip"),
            0,
        )
        distinct_rows = np.unique(np.column_stack([term_ids, item_ids]), axis=0)
        item_offsets = run_offsets(*distinct_rows[:, :-1].T)
        return cls(
            distinct_rows[item_offsets[:-1], :-1], item_offsets, distinct_rows[:, -1]
        )


@dataclass(frozen=True)
class _Postings:
    """A segment's concatenated posting lists. The term ID in each entry's high bits keeps the whole array sorted."""

    entries: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, posting_lists: pa.Table, n_terms: int) -> "_Postings":
        posting_lists = posting_lists.sort_by("number")
        positions = posting_lists["positions"].combine_chunks()
        term_ids = posting_lists["number"].to_numpy()
        lengths = np.zeros(n_terms, np.int64)
        lengths[term_ids] = positions.value_lengths().to_numpy()
        entries = (
            np.repeat(term_ids << _POSITION_BITS, lengths[term_ids])
            | positions.flatten().to_numpy()
        )
        return cls(
            np.append(entries, (n_terms + 1) << _POSITION_BITS),
            lengths_to_offsets(lengths),
        )

    def first_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value far past the segment if none."""
        term_prefixes = term_ids.astype(np.int64) << _POSITION_BITS
        return (
            self.entries.take(
                np.searchsorted(self.entries, term_prefixes + positions), mode="clip"
            )
            - term_prefixes
        )

    def last_until(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position at or before the given one, or a large negative value if none."""
        term_prefixes = term_ids.astype(np.int64) << _POSITION_BITS
        return (
            self.entries.take(
                np.searchsorted(self.entries, term_prefixes + positions, "right") - 1,
                mode="clip",
            )
            - term_prefixes
        )


def _search_segment(
    postings: _Postings, phrases: _Phrases, slop: int
) -> Iterator[dict[str, np.ndarray]]:
    doc_offsets = postings.entries[: postings.offsets[1]]
    frequencies = np.diff(postings.offsets).astype(np.int32)
    frequencies[0] = np.iinfo(np.int32).max
    min_frequencies = frequencies[phrases.terms].min(axis=1)
    candidate_phrases = np.flatnonzero(min_frequencies)
    for phrase_slice in slice_by_weight(
        min_frequencies[candidate_phrases], _MAX_CANDIDATES_PER_BATCH
    ):
        term_ids = phrases.terms[candidate_phrases[phrase_slice]]
        rows, first, last = _intersect_postings(
            postings,
            term_ids,
            np.argsort(frequencies[term_ids], axis=1, kind="stable"),
            slop,
        )
        slots = np.searchsorted(doc_offsets, first, "right") - 1
        is_exact = last - first + 1 == np.count_nonzero(term_ids, axis=1)[rows]
        matched_phrases = candidate_phrases[phrase_slice][rows]
        item_counts = np.diff(phrases.item_offsets)[matched_phrases] * (
            last < doc_offsets[slots + 1]
        )
        for match_slice in slice_by_weight(item_counts, _MAX_CANDIDATES_PER_BATCH):
            match_ids = np.repeat(
                np.arange(match_slice.start, match_slice.stop), item_counts[match_slice]
            )
            item_ids = phrases.items[
                concat_ranges(
                    phrases.item_offsets[matched_phrases[match_slice]],
                    item_counts[match_slice],
                )
            ]
            doc_starts = doc_offsets[slots[match_ids]]
            yield _merge_runs(
                slots[match_ids],
                item_ids,
                is_exact[match_ids],
                first[match_ids] - doc_starts,
                last[match_ids] - doc_starts,
            )


def _intersect_postings(
    postings: _Postings, term_ids: np.ndarray, frequency_order: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the row in ``term_ids``, first position and last position of each phrase match.

    Every position of a phrase's rarest term is a candidate. Candidates are pruned against the other terms' posting
    lists, shifted by their offsets in the phrase. Checking terms in ascending frequency order minimizes lookups in the
    longest lists.
    """
    rarest_terms = term_ids[np.arange(len(term_ids)), frequency_order[:, 0]]
    candidate_counts = np.diff(postings.offsets)[rarest_terms]
    rows = np.repeat(np.arange(len(term_ids)), candidate_counts)
    anchors = postings.entries[
        concat_ranges(postings.offsets[rarest_terms], candidate_counts)
    ] & (2**_POSITION_BITS - 1)
    for rank in range(1, term_ids.shape[1]):
        offsets = frequency_order[rows, rank]
        probe_terms = term_ids[rows, offsets]
        expected_positions = anchors + offsets - frequency_order[rows, 0]
        is_match = (probe_terms == 0) | (
            postings.first_from(probe_terms, expected_positions - slop)
            <= expected_positions + slop
        )
        rows, anchors = rows[is_match], anchors[is_match]

    # Expand greedily from the anchor to the nearest occurrence of each word to get the shortest in-order span.
    first, last = anchors.copy(), anchors.copy()
    for offset in range(term_ids.shape[1]):
        after_anchor = (
            (offset > frequency_order[rows, 0])
            & (term_ids[rows, offset] > 0)
            & (last < 2**31)
        )
        last[after_anchor] = postings.first_from(
            term_ids[rows[after_anchor], offset], last[after_anchor] + 1
        )
    for offset in reversed(range(term_ids.shape[1])):
        before_anchor = (offset < frequency_order[rows, 0]) & (first >= 0)
        first[before_anchor] = postings.last_until(
            term_ids[rows[before_anchor], offset], first[before_anchor] - 1
        )
    within_slop = last - first < np.count_nonzero(term_ids, axis=1)[rows] + slop
    return rows[within_slop], first[within_slop], last[within_slop]


def _merge_runs(
    slots: np.ndarray,
    item_ids: np.ndarray,
    is_exact: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> dict[str, np.ndarray]:
    order = np.lexsort((first, is_exact, item_ids, slots))
    slots, item_ids, is_exact, first, last = (
        column[order] for column in (slots, item_ids, is_exact, first, last)
    )
    run_starts = np.flatnonzero(
        run_start_mask(slots, item_ids, is_exact) | (first > np.roll(last, 1) + 1)
    )
    return {
        "slot": slots[run_starts].astype(np.int32),
        "item": item_ids[run_starts].astype(np.int64),
        "exact": is_exact[run_starts],
        "first_word": first[run_starts],
        "last_word": np.maximum.reduceat(last, run_starts),
    }

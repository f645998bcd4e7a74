"""Exact substring deduplication with suffix arrays, based on Lee et al., "Deduplicating Training Data" (2022).

A *window* is the first ``min_length`` bytes of a suffix. It is repeated if an adjacent suffix in the suffix array has
the same prefix. A global suffix array would require the whole corpus in every task, so suffixes are instead partitioned
by the anchors of their windows (see ``anchors``). This colocates identical windows and lets a run of suffixes be
shuffled as one short chunk of text. Each task then builds its shard's suffix array blockwise (see ``suffix_array``).

Four optimizations reduce cost and skew without changing the result:

- Suffixes whose anchor occurs only once in the corpus cannot match anything, so their text is not shuffled.
- Identical chunks are deduplicated and shuffled once, with a count.
- Sorting is skipped for an anchor whose chunks all have duplicates.
- An anchor with too many distinct chunks for one task, such as at the edge of a very common passage, is split using
  longer anchors.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from pairsync.functions.columns import named_struct
from pairsync.llm.anchors import split_into_anchored_chunks
from pairsync.llm.arrays import (
    split_batches,
    flatten_strings,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)
from pairsync.llm.corpus import (
    join_results,
    fingerprint,
    select_keyed_texts,
    store,
    materialize_result,
    get_column_type,
)
from pairsync.llm.suffix_array import share_prefix
from pairsync.operators.joins import lookup

MIN_LENGTH = 400
MAX_CHUNKS_PER_ANCHOR = 1024

_CHUNKS_PER_SHARD = 2**13
_BATCH_BYTES = 2**21


def remove_repeated_substrings(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    max_chunks_per_anchor: int = MAX_CHUNKS_PER_ANCHOR,
    report_length: int | None = None,
) -> DataFrame:
    """Remove repeated substrings of at least ``min_length`` bytes from each document.

    Return ``doc_id``, ``n_bytes``, the removed ``spans`` (start, exclusive end), the remaining bytes as ``kept``, and
    ``repeats``: the spans that would be removed at the shorter ``report_length``, or the same as ``spans`` if unset.

    A UTF-8 byte is removed if it falls in a ``min_length``-byte window that also occurs at another position, in the
    same or another document. Occurrences may overlap and all are removed. A span boundary may split a multibyte
    character. Null text is treated as empty, and long text is not truncated. Duplicate rows are separate documents, so
    they match each other. Empty input returns no rows, and other columns are ignored.
    """
    report_length = min_length if report_length is None else report_length
    if not 1 <= report_length <= min_length:
        raise ValueError(
            "lengths must be positive, and report_length at most min_length"
        )

    def find_report_spans(texts: DataFrame) -> DataFrame:
        return _merge_runs_into_spans(
            _find_repeated_runs(
                texts, report_length, max_chunks_per_anchor, _build_shared_anchor_chunks
            ),
            report_length,
        )

    def find_all_spans(texts: DataFrame) -> DataFrame:
        """Find the spans to report, then search only those for spans to remove, since they cover every longer repeat."""
        if report_length == min_length:
            return find_report_spans(texts).withColumn("repeats", col("spans"))
        repeats_df = materialize_result(texts, find_report_spans).withColumnRenamed(
            "spans", "repeats"
        )
        runs_df = _find_repeated_runs(
            _extract_repeated_substrings(texts, repeats_df, min_length),
            min_length,
            max_chunks_per_anchor,
            _build_all_chunks,
        )
        doc_runs_df = runs_df.selectExpr(
            "key.start + start AS start", "windows", "key.document AS key"
        )
        return join_results(repeats_df, _merge_runs_into_spans(doc_runs_df, min_length))

    texts = select_keyed_texts(documents).withColumn("text", col("text").cast("binary"))
    spans_df = join_results(texts, materialize_result(texts, find_all_spans))
    spans_df = spans_df.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "repeats")}
    )
    deduplicated_text = _remove_spans(col("text"), col("spans")).alias("kept")
    return spans_df.select(
        "key.doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        deduplicated_text,
        "repeats",
    )


def _find_repeated_runs(
    texts: DataFrame, window: int, max_chunks: int, build_chunks: Callable
) -> DataFrame:
    anchor_lengths = sorted({(window + 3) // 4, window - window // 25, window})
    eligible_df = texts.filter(length("text") >= window).withColumn(
        "copies", lit(1).cast("long")
    )
    return _find_repeated_windows(
        eligible_df, window, anchor_lengths, max_chunks, build_chunks
    )


def _merge_runs_into_spans(runs_df: DataFrame, window: int) -> DataFrame:
    """Merge the runs of windows for each ``key`` into maximal ``spans``."""
    span = named_struct(start="start", end=col("start") + col("windows") + (window - 1))
    return _collect_sorted_set(runs_df, span, "runs").select(
        "key", _merged(col("runs")).alias("spans")
    )


def _collect_sorted_set(rows: DataFrame, item: Column, name: str) -> DataFrame:
    """Collect the sorted distinct items per ``key``. A leading key hash speeds up Spark's sort-based aggregation."""
    groups = rows.groupBy(xxhash64("key").alias("key_hash"), "key")
    return groups.agg(sort_array(collect_set(item)).alias(name)).drop("key_hash")


def _extract_repeated_substrings(
    texts: DataFrame, repeats_df: DataFrame, min_length: int
) -> DataFrame:
    """Extract ``repeats`` of at least ``min_length`` bytes as separate texts, keyed by document and start offset."""

    def extract_span(span: Column) -> Column:
        text = substring("text", span["start"] + 1, span["end"] - span["start"])
        return named_struct(
            key=named_struct(document="key", start=span["start"]), text=text
        )

    long_spans = F.filter(
        "repeats", lambda span: span["end"] - span["start"] >= min_length
    ).alias("long")
    candidates_df = repeats_df.select("key", long_spans).filter("size(long) > 0")
    return join_results(texts, candidates_df, "inner").select(
        inline(transform("long", extract_span))
    )


def _find_repeated_windows(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    max_chunks: int,
    build_chunks: Callable,
) -> DataFrame:
    """Return runs (``key``, ``start``, ``windows``) of repeated windows, counting each text ``copies`` times.

    Skewed anchors are split recursively using the next anchor length. The last length equals the window length, at
    which point an anchor's chunks can differ only in how often the anchor recurs.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    occurrences_df = materialize_result(
        texts, partial(build_chunks, window=window, anchor_length=anchor_length)
    )
    chunks_df = occurrences_df.groupBy("anchor", "piece", "text").agg(
        F.sum("copies").alias("copies")
    )
    chunks_df = chunks_df.withColumnRenamed("piece", "key")
    n_shards = max(
        occurrences_df.count() // _CHUNKS_PER_SHARD,
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    chunk_counts_df = occurrences_df.groupBy("anchor").agg(
        count_distinct("piece").alias("pieces")
    )
    skewed_anchors_df = (
        store(chunk_counts_df.filter(col("pieces") > max_chunks).select("anchor"))
        if remaining_lengths
        else None
    )
    if skewed_anchors_df is None or skewed_anchors_df.isEmpty():
        runs_df = _find_repeats_in_shards(chunks_df, window, n_shards)
    else:
        runs_df = store(
            _find_repeats_in_shards(
                chunks_df.join(skewed_anchors_df, "anchor", "left_anti"),
                window,
                n_shards,
            )
        )
        skewed_chunks_df = store(
            chunks_df.join(skewed_anchors_df, "anchor", "left_semi").drop("anchor")
        )
        runs_df = runs_df.unionByName(
            _find_repeated_windows(
                skewed_chunks_df,
                window,
                remaining_lengths,
                max_chunks,
                _build_shared_anchor_chunks,
            )
        )

    runs_df = runs_df.select(
        col("key").alias("piece"), col("start").alias("offset"), "windows"
    )
    joined_df = lookup(
        occurrences_df.select("key", "start", "piece"),
        runs_df.hint("shuffle_hash"),
        ["piece"],
        "inner",
    )
    return joined_df.select(
        "key", (col("start") + col("offset")).alias("start"), "windows"
    )


def _build_shared_anchor_chunks(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return the chunks whose anchor occurs more than once, with their ``text`` and its fingerprint as ``piece``."""

    def compute_chunk_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            text_indices, columns = split_into_anchored_chunks(
                batch["text"], window, anchor_length
            )
            columns["places"] *= batch["copies"].to_numpy()[text_indices]
            yield pa.record_batch({"key": batch["key"].take(text_indices), **columns})

    def extract_chunk(chunk: Column) -> Column:
        text = substring("text", chunk["start"] + 1, chunk["windows"] + (window - 1))
        return named_struct(anchor=chunk["anchor"], start=chunk["start"], text=text)

    schema = f"key {get_column_type(texts, 'key')}, anchor long, start int, windows int, places long"
    chunk_bounds_df = store(texts.mapInArrow(compute_chunk_bounds, schema))
    shared_anchors_df = (
        chunk_bounds_df.groupBy("anchor")
        .agg(F.sum("places").alias("total"))
        .filter("total > 1")
        .select("anchor")
    )
    candidates_df = lookup(
        chunk_bounds_df,
        store(shared_anchors_df).hint("shuffle_hash"),
        ["anchor"],
        "left_semi",
    )
    candidates_df = store(
        _collect_sorted_set(candidates_df, struct("start", "windows", "anchor"), "cuts")
    )
    chunks_df = join_results(texts, candidates_df, "inner").select(
        "key", "copies", inline(transform("cuts", extract_chunk))
    )
    return chunks_df.withColumn("piece", fingerprint("text"))


def _build_all_chunks(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return all chunks, without the anchor filter of ``_build_shared_anchor_chunks``.

    Used for texts already known to be repeats, where the filter would drop too few chunks to be worthwhile.
    """

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            text_indices, columns = split_into_anchored_chunks(
                batch["text"], window, anchor_length
            )
            data, offsets = flatten_strings(batch["text"])
            data, starts, sizes = (
                data.tobytes(),
                offsets[text_indices] + columns["start"],
                columns["windows"] + (window - 1),
            )
            for rows in slice_by_weight(sizes, _BATCH_BYTES):
                chunks = [
                    data[start : start + size]
                    for start, size in zip(starts[rows].tolist(), sizes[rows].tolist())
                ]
                source_columns = {
                    name: batch[name].take(text_indices[rows])
                    for name in ("key", "copies")
                }
                chunk_columns = {
                    name: columns[name][rows] for name in ("anchor", "start")
                }
                yield pa.record_batch(
                    {
                        **source_columns,
                        **chunk_columns,
                        "text": pa.array(chunks, pa.binary()),
                    }
                )

    schema = f"key {get_column_type(texts, 'key')}, copies long, anchor long, start int, text binary"
    return texts.mapInArrow(extract_chunks, schema).withColumn(
        "piece", fingerprint("text")
    )


def _find_repeats_in_shards(
    chunks_df: DataFrame, window: int, n_shards: int
) -> DataFrame:
    """Find runs of repeated windows in distinct chunks, sharding by anchor and building one suffix array per shard.

    A chunk with multiple copies is repeated in full. It is sorted only if a single-copy chunk shares its anchor and
    could therefore match it.
    """

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        anchors = shard["anchor"].to_numpy()
        has_duplicates = shard["copies"].to_numpy() > 1
        window_counts = pc.binary_length(shard["text"]).to_numpy() - window + 1
        chunk_indices = np.repeat(np.arange(len(shard)), window_counts)
        is_repeated = np.repeat(has_duplicates, window_counts)
        if (needs_sort := np.isin(anchors, anchors[~has_duplicates])).any():
            text, offsets = flatten_strings(
                shard["text"].filter(needs_sort).combine_chunks()
            )
            is_repeated[needs_sort[chunk_indices]] |= share_prefix(
                text, concat_ranges(offsets[:-1], window_counts[needs_sort]), window
            )
        run_bounds = run_offsets(chunk_indices, is_repeated)
        is_repeated_run = is_repeated[run_bounds[:-1]]
        run_starts = run_bounds[:-1][is_repeated_run]
        run_lengths = np.diff(run_bounds)[is_repeated_run].astype(np.int32)
        starts_in_chunk = (
            run_starts - lengths_to_offsets(window_counts)[chunk_indices[run_starts]]
        ).astype(np.int32)
        return pa.table(
            {
                "key": shard["key"].take(chunk_indices[run_starts]),
                "start": starts_in_chunk,
                "windows": run_lengths,
            }
        )

    sharded_df = chunks_df.withColumn(
        "shard", pmod("anchor", lit(n_shards)).cast("int")
    )
    # Use one task per shard. AQE would coalesce the shards because they are small, but they are expensive to sort.
    by_shard = sharded_df.repartitionById(n_shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        find_shard_repeats, "key binary, start int, windows int"
    )


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both the starts and the ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < get(spans, i + 1)["start"]),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: named_struct(start=first["start"], end=last["end"]),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return ``text`` with ``spans`` removed. The string cast is only needed for ``array_join`` and alters no bytes."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    fragments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(fragments, "").cast("binary")

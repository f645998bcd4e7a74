"""Convert documents to sets of word shingles, ordered by ascending document frequency.

Every shingle of every document is counted. One row per shingle would take several times the size of the corpus, so
shingles are packed into binary messages for the shuffle. The corpus is split into *segments* of a few megabytes, and
the hash range into *buckets* of similar size:

1. Each segment sends each distinct shingle to its bucket as an 8-byte *entry*: 48 bits of the hash plus a tag. The tag
   holds the document's index if only one document in the segment contains the shingle, or else the document count.
2. Each bucket computes document frequencies and returns the entries and frequencies of shingles found in multiple
   documents.
3. Each segment groups the returned entries by document.

A shingle unique to one document cannot contribute to any intersection, so it counts towards the set size and is then
dropped. A bucket receives at most one entry per shingle from each segment, which limits skew from frequent shingles.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64

from pairsync.llm.arrays import (
    MAX_BATCH_ROWS,
    unflatten_strings,
    run_start_mask,
    flatten_strings,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    segments,
    split_words,
)
from pairsync.llm.corpus import select_keyed_texts, store, get_column_type

SEGMENT_BYTES = 2**22
WHITE_SPACE = b" \t\n\v\f\r"

_MIN_BUCKET_BITS = 8
_TAG_BITS = 16
# Set when a tag holds a document count instead of a document index.
_MULTI_DOC_FLAG = MAX_BATCH_ROWS + 1


def build_ordered_shingle_sets(
    documents: DataFrame,
    width: int,
    min_shared_ratio: Fraction,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Build and persist one row per document: ``key``, a unique ``row`` ID, set ``size``, ``shared`` and ``content``.

    ``shared`` lists the hashes of shingles that also occur in another document, in a consistent global order.
    ``content`` is a fingerprint that matches only for identical sets. Both are null unless at least
    ``min_shared_ratio`` of the set is shared.
    """
    texts = select_keyed_texts(documents)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    bucket_bits = max((total_bytes // segment_bytes).bit_length(), _MIN_BUCKET_BITS)

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, batch in segments(batches, segment_bytes):
            yield from _build_bucket_messages(segment_id, batch, width, bucket_bits)

    def assemble_segment_sets(messages: pa.Table) -> pa.Table:
        return _assemble_sets(messages, bucket_bits, min_shared_ratio)

    key_type = get_column_type(texts, "key")
    documents_type = f"array<struct<key: {key_type}, size: long>>"
    message_schema = f"segment long, bucket int, entries binary, levels binary, documents {documents_type}"
    # Sort so that a retried task produces the same segments regardless of input order.
    messages_df = texts.sortWithinPartitions(xxhash64("key"), "key").mapInArrow(
        emit_messages, message_schema
    )
    # Buckets are equally sized, so round-robin assignment balances tasks better than hash partitioning.
    partitioned_df = messages_df.repartitionById(
        int(messages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bucket"
    )
    replies_by_segment = (
        partitioned_df.groupBy("bucket")
        .applyInArrow(_filter_shared_shingles, message_schema)
        .groupBy("segment")
    )
    return store(
        replies_by_segment.applyInArrow(
            assemble_segment_sets,
            f"key {key_type}, row long, size long, shared array<long>, content binary",
        )
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of each shingle.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words, offsets = split_words(texts, WHITE_SPACE)
    vocabulary_hashes = pd.util.hash_array(
        words.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    word_hashes = np.insert(
        vocabulary_hashes[words.indices.to_numpy()], np.repeat(offsets[1:], padding), 0
    )
    shingle_counts = np.maximum(lengths + padding - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths + padding)[:-1], shingle_counts)
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingle_hashes = mix64(shingle_hashes + word_hashes[offset:][starts])
    return (
        np.repeat(np.arange(len(texts), dtype=np.uint16), shingle_counts),
        shingle_hashes,
    )


def _token_bits(bucket_bits: int) -> int:
    """Return the number of leading hash bits that identify a shingle: the bucket bits plus those in the entry."""
    return min(bucket_bits + 64 - _TAG_BITS, 64)


def _build_bucket_messages(
    segment_id: int, batch: pa.RecordBatch, width: int, bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield one message per bucket, plus a metadata message routed back to the segment via its own negative bucket ID.

    The metadata message lists the segment's documents. Its ``entries`` hold the document indices for each shingle that
    occurs in more than one of them.
    """
    slots, hashes = hash_shingles(batch["text"], width)
    tokens = hashes >> (64 - _token_bits(bucket_bits))
    order = np.argsort(tokens, kind="stable")
    order = order[run_start_mask(tokens[order], slots[order])]
    tokens, slots = tokens[order], slots[order]
    token_offsets = run_offsets(tokens)
    doc_counts = np.diff(token_offsets)
    tokens = tokens[token_offsets[:-1]]
    entries = tokens << _TAG_BITS | np.where(
        doc_counts > 1, _MULTI_DOC_FLAG | doc_counts, slots[token_offsets[:-1]]
    ).astype(np.uint64)
    buckets = (tokens >> (_token_bits(bucket_bits) - bucket_bits)).astype(np.int32)
    bucket_offsets = run_offsets(buckets)

    set_sizes = np.bincount(slots, minlength=len(batch))
    doc_metadata = to_list_array(
        pa.StructArray.from_arrays([batch["key"], set_sizes], ["key", "size"])
    )
    metadata_bucket = np.array([-1 - segment_id % (2**31 - 1)], np.int32)
    metadata_message = (
        metadata_bucket,
        pa.array([slots[np.repeat(doc_counts > 1, doc_counts)].tobytes()]),
        doc_metadata,
    )
    bucket_messages = (
        buckets[bucket_offsets[:-1]],
        _pack_binary(entries, bucket_offsets),
        pa.nulls(len(bucket_offsets) - 1, doc_metadata.type),
    )
    for bucket_ids, payloads, documents in (metadata_message, bucket_messages):
        columns = (
            np.full(len(bucket_ids), segment_id),
            pa.array(bucket_ids),
            payloads,
            pa.nulls(len(bucket_ids), pa.binary()),
            documents,
        )
        yield pa.record_batch(
            [*columns], ["segment", "bucket", "entries", "levels", "documents"]
        )


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return unflatten_strings(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )


def _unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_strings(column.combine_chunks())
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize


def _filter_shared_shingles(messages: pa.Table) -> pa.Table:
    """Drop single-document shingles from a bucket's messages and set ``levels`` to log-scaled document frequencies."""
    if messages["bucket"][0].as_py() < 0:
        return messages
    entries, offsets = _unpack_binary(messages["entries"], np.uint64)
    order = np.argsort(entries, kind="stable")
    token_offsets = run_offsets(entries[order] >> _TAG_BITS)
    frequencies = np.empty(len(entries), np.int64)
    frequencies[order] = np.repeat(
        np.add.reduceat(_decode_document_counts(entries)[order], token_offsets[:-1]),
        np.diff(token_offsets),
    )
    is_shared = frequencies > 1
    log_frequencies = np.minimum(8 * np.log2(frequencies[is_shared]), 255).astype(
        np.uint8
    )
    offsets = lengths_to_offsets(is_shared)[offsets]
    replies = messages.set_column(
        2, "entries", _pack_binary(entries[is_shared], offsets)
    )
    return replies.set_column(
        3, "levels", _pack_binary(log_frequencies, offsets)
    ).filter(np.diff(offsets) > 0)


def _decode_document_counts(entries: np.ndarray) -> np.ndarray:
    return np.where(entries & _MULTI_DOC_FLAG, entries & MAX_BATCH_ROWS, 1).astype(
        np.int64
    )


def _assemble_sets(
    messages: pa.Table, bucket_bits: int, min_shared_ratio: Fraction
) -> pa.Table:
    messages = messages.sort_by("bucket")
    metadata_message = messages[:1]
    replies = messages[1:]
    documents = pc.list_flatten(metadata_message["documents"]).combine_chunks()
    set_sizes = documents.field("size").to_numpy()
    row_ids = metadata_message["segment"][0].as_py() * _MULTI_DOC_FLAG + np.arange(
        len(set_sizes)
    )

    entries, offsets = _unpack_binary(replies["entries"], np.uint64)
    buckets = np.repeat(
        replies["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    doc_counts = _decode_document_counts(entries)
    tokens = np.repeat(
        buckets << (_token_bits(bucket_bits) - bucket_bits) | entries >> _TAG_BITS,
        doc_counts,
    )
    log_frequencies = np.repeat(
        _unpack_binary(replies["levels"], np.uint8)[0], doc_counts
    )
    slots = np.repeat(entries.astype(np.uint16), doc_counts)
    slots[slots >= _MULTI_DOC_FLAG] = _unpack_binary(
        metadata_message["entries"], np.uint16
    )[0]

    shared_counts = np.bincount(slots, minlength=len(set_sizes))
    is_candidate = (set_sizes > 0) & (
        shared_counts * min_shared_ratio.denominator
        >= set_sizes * min_shared_ratio.numerator
    )
    order = np.lexsort((log_frequencies, slots))
    tokens, offsets = tokens[order[is_candidate[slots[order]]]].view(
        np.int64
    ), lengths_to_offsets(shared_counts * is_candidate)
    # A set with a unique shingle cannot equal any other set, so its row ID serves as the fingerprint.
    fingerprints = [
        (
            hashlib.sha256(tokens[start:stop]).digest()[:16]
            if stop - start == size
            else row_id.tobytes()
        )
        for (start, stop), size, row_id in zip(pairwise(offsets), set_sizes, row_ids)
    ]
    shared_shingles = pa.ListArray.from_arrays(
        offsets.astype(np.int32), tokens, mask=pa.array(~is_candidate)
    )
    columns = (
        documents.field("key"),
        row_ids,
        set_sizes,
        shared_shingles,
        pa.array(fingerprints, pa.binary(), mask=~is_candidate),
    )
    return pa.table([*columns], ["key", "row", "size", "shared", "content"])

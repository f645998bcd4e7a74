"""Byte-pair encoding via a lookup table of the corpus's distinct words, and decoding via a vocabulary table.

Merges never cross word boundaries, so each distinct word is encoded only once:

1. Spark splits the texts into words. Each *segment* (several megabytes of consecutive documents) is dictionary-encoded:
   it stores its distinct words and, for every position, the word's dictionary index, or *slot*.
2. The words are deduplicated across segments, encoded, and joined back to their slots. Even the most frequent word
   contributes only one row per segment, so there is no hot key.
3. Each segment is cogrouped with its slots' token ids, which are assembled in position order. Segments are bucketed,
   so the per-position slots, which make up most of the data, are never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    flatten,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from pairsync.llm.arrays import (
    unflatten_strings,
    flatten_strings,
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
)
from pairsync.llm.corpus import store, get_column_type, text_or_empty
from pairsync.llm.vocabularies import ByteLevelBpe, java_word_pattern
from pairsync.sources.buckets import write_bucketed
from pairsync.sources.scratch import scratch_path

SEGMENT_BYTES = 2**26
# Limits the size of the vocabulary table, which is broadcast.
MAX_VOCAB_SIZE = 2**20

_TOKEN_ID_DTYPE = np.dtype("<i4")
_WORDS_PER_BATCH = 2**18
_IDS_PER_BATCH = 2**19


def split_into_words(text: Column, tokenizer: ByteLevelBpe) -> Column:
    """Pre-tokenize the text into words and added tokens. Concatenating them reproduces the text."""

    def extract_words(part: Column) -> Column:
        return regexp_extract_all(part, lit(java_word_pattern()), 0)

    if not tokenizer.added_tokens:
        return extract_words(text)
    longest_first = sorted(tokenizer.added_tokens, key=len, reverse=True)
    added_token_pattern = "|".join(
        "".join(rf"\x{{{ord(char):x}}}" for char in token) for token in longest_first
    )
    parts = split(text, added_token_pattern)
    tokens = regexp_extract_all(text, lit(added_token_pattern), 0)
    interleaved = flatten(
        zip_with(
            parts, tokens, lambda part, token: array_append(extract_words(part), token)
        )
    )
    return when(text.rlike(added_token_pattern), array_compact(interleaved)).otherwise(
        extract_words(text)
    )


def encode_documents(
    documents: DataFrame,
    tokenizer: ByteLevelBpe,
    and_decode: bool = False,
    passes: int = 3,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids``, and those ids ``packed`` as little-endian 32-bit integers.

    The ids match the ``tokenizers`` library with no special tokens added around the text; an added token that appears
    in a text gets its own id. Null or empty texts have no ids, and long texts or words are not truncated. Duplicate
    rows are preserved, empty input returns no rows, and other columns are ignored.

    ``and_decode`` adds the ``text`` that ``decode_documents`` would return, computed in the same Python worker.
    Words are hash-partitioned across ``passes`` sequential joins, so local disks hold only one pass's data at a time.
    """
    if passes < 1:
        raise ValueError("there must be at least one pass")
    spark = documents.sparkSession
    segments = _write_segments(documents, tokenizer, segment_bytes)
    slots = segments.select("segment", posexplode("words").alias("slot", "word"))
    encoder = spark.sparkContext.broadcast(tokenizer.word_encoder)

    def encode_slots(pass_index: int) -> DataFrame:
        pass_slots = slots.filter(pmod(xxhash64("word"), lit(passes)) == pass_index)
        lookup = _word_table(pass_slots.select("word").distinct(), encoder)
        return store(
            pass_slots.join(lookup.hint("merge"), "word").select(
                "segment", "slot", "packed"
            ),
            compression="zstd",
        )

    vocab = _broadcast_vocabulary(spark, tokenizer) if and_decode else None

    def assemble_segment(segment: pa.Table, encoded_slots: pa.Table) -> pa.Table:
        batches = _assemble_documents(segment, encoded_slots)
        if and_decode:
            batches = (
                batch.append_column(
                    "text", _decode_token_ids(batch["ids"], vocab.value)
                )
                for batch in batches
            )
        return pa.Table.from_batches(batches)

    all_slots = reduce(DataFrame.union, map(encode_slots, range(passes)))
    cogrouped = (
        segments.drop("words").groupBy("segment").cogroup(all_slots.groupBy("segment"))
    )
    schema = (
        f"doc_id {get_column_type(documents, 'doc_id')}, ids array<int>, packed binary"
    )
    return cogrouped.applyInArrow(
        assemble_segment, f"{schema}, text string" if and_decode else schema
    )


def decode_documents(encoded: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, overwriting any existing ``text`` column.

    As in the ``tokenizers`` library, unknown ids are skipped and invalid UTF-8 becomes U+FFFD; added tokens are kept in
    the output. Null ids are also skipped, and a null or empty list decodes to ''. Long lists are not truncated,
    duplicate rows are preserved, empty input returns no rows, and other columns are passed through.
    """
    vocab = _broadcast_vocabulary(encoded.sparkSession, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["ids"].value_lengths().to_numpy(), _IDS_PER_BATCH
            ):
                yield pa.record_batch(
                    {
                        "row": batch["row"][row_slice],
                        "text": _decode_token_ids(batch["ids"][row_slice], vocab.value),
                    }
                )

    passthrough = (
        struct("*").withField("text", lit(None).cast("string")).dropFields("ids")
    )
    tokens = encoded.select(
        passthrough.alias("row"), coalesce("ids", array()).alias("ids")
    )
    decoded = tokens.mapInArrow(
        decode, StructType([tokens.schema["row"]]).add("text", "string")
    )
    return decoded.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _write_segments(
    documents: DataFrame, tokenizer: ByteLevelBpe, segment_bytes: int
) -> DataFrame:
    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 20)
        buffer = []
        buffered_bytes = 0
        for batch in batches:
            if buffer and buffered_bytes + batch.nbytes > segment_bytes:
                yield _build_segment_row(next(segment_ids), *zip(*buffer))
                buffer, buffered_bytes = [], 0
            # Buffer only copies, so the batch and its texts can be freed.
            doc_ids = pa.concat_arrays([batch["doc_id"]])
            words = batch["words"]
            buffer.append(
                (doc_ids, words.value_lengths(), words.flatten().dictionary_encode())
            )
            buffered_bytes += batch.nbytes
        if buffer:
            yield _build_segment_row(next(segment_ids), *zip(*buffer))

    pretokenized = documents.select(
        "doc_id", split_into_words(text_or_empty(), tokenizer).alias("words")
    )
    id_type = get_column_type(documents, "doc_id")
    schema = f"segment long, doc_ids array<{id_type}>, n_words array<int>, words array<string>, slots binary"
    path = scratch_path(documents.sparkSession)
    n_buckets = pretokenized.rdd.getNumPartitions()
    return write_bucketed(
        pretokenized.mapInArrow(build_segments, schema),
        path,
        "segment",
        n_buckets,
        compression="zstd",
    )


def _build_segment_row(
    number: int,
    doc_ids: Sequence[pa.Array],
    n_words: Sequence[pa.Array],
    words: Sequence[pa.DictionaryArray],
) -> pa.RecordBatch:
    """Build a segment's row. Slots are mostly small, so they are split into byte planes to compress better."""
    all_words = pa.chunked_array(words).unify_dictionaries().combine_chunks()
    byte_planes = (
        all_words.indices.to_numpy()
        .astype(_TOKEN_ID_DTYPE, copy=False)
        .view(np.uint8)
        .reshape(-1, _TOKEN_ID_DTYPE.itemsize)
        .T
    )
    arrays = {
        "doc_ids": pa.concat_arrays(doc_ids),
        "n_words": pa.concat_arrays(n_words),
        "words": all_words.dictionary,
    }
    columns = {name: to_list_array(values) for name, values in arrays.items()}
    return pa.record_batch(
        {
            "segment": [number],
            **columns,
            "slots": [pa.compress(byte_planes.tobytes(), "zstd", True)],
        }
    )


def _word_table(words: DataFrame, encoder: Broadcast) -> DataFrame:
    """Build a lookup table from each distinct ``word`` to its ``packed`` token ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or Tokenizer.from_str(encoder.value)
            ids = [
                tokenizer.encode(word, add_special_tokens=False).ids
                for word in batch["word"].to_pylist()
            ]
            id_lists = pa.array(ids, pa.large_list(pa.int32()))
            data = id_lists.values.to_numpy().astype(_TOKEN_ID_DTYPE)
            offsets = id_lists.offsets.to_numpy() * _TOKEN_ID_DTYPE.itemsize
            yield batch.append_column(
                "packed", unflatten_strings(data, offsets).cast(pa.binary())
            )

    return words.mapInArrow(encode, "word string, packed binary")


def _assemble_documents(
    segment: pa.Table, encoded_slots: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield batches of encoded documents from a single segment row and the token ids of all its slots."""
    doc_ids = segment["doc_ids"][0].values
    word_counts = segment["n_words"][0].values.to_numpy()
    doc_starts = lengths_to_offsets(word_counts)
    byte_planes = pa.decompress(
        segment["slots"][0].as_buffer(),
        int(doc_starts[-1]) * _TOKEN_ID_DTYPE.itemsize,
        "zstd",
    )
    byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(
        _TOKEN_ID_DTYPE.itemsize, -1
    )
    packed_by_slot = encoded_slots.sort_by("slot")["packed"].combine_chunks()
    for row_slice in slice_by_weight(word_counts, _WORDS_PER_BATCH):
        batch_doc_starts = doc_starts[row_slice.start : row_slice.stop + 1]
        slots = (
            byte_planes[:, batch_doc_starts[0] : batch_doc_starts[-1]]
            .T.copy()
            .view(_TOKEN_ID_DTYPE)
            .ravel()
        )
        data, word_offsets = flatten_strings(packed_by_slot.take(slots))
        offsets = word_offsets[batch_doc_starts - batch_doc_starts[0]]
        ids = to_list_array(
            data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize
        )
        packed = unflatten_strings(data, offsets)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_slice],
                "ids": ids,
                "packed": packed.cast(pa.binary()),
            }
        )


def _broadcast_vocabulary(spark: SparkSession, tokenizer: ByteLevelBpe) -> Broadcast:
    if len(tokenizer.pieces) > MAX_VOCAB_SIZE:
        raise ValueError(f"a vocabulary may have at most {MAX_VOCAB_SIZE} pieces")
    ids = pa.array(tokenizer.pieces, pa.int32())
    pieces = list(tokenizer.pieces.values())
    return spark.sparkContext.broadcast(pa.table({"id": ids, "piece": pieces}))


def _decode_token_ids(ids: pa.ListArray, vocab: pa.Table) -> pa.Array:
    """Look up token ids in the vocabulary and concatenate each list's pieces into a string.

    This is a vectorized broadcast hash join. It preserves token order and avoids creating a Spark row per token.
    """
    pieces = vocab["piece"].take(pc.index_in(ids.flatten(), vocab["id"])).fill_null(b"")
    data, piece_offsets = flatten_strings(pieces.combine_chunks())
    texts = unflatten_strings(
        data, piece_offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )

"""Sample documents that resemble a target corpus, using importance resampling over hashed word n-grams.

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Features from both
corpora are counted in hash buckets, and a document's weight is the mean log ratio of its features' buckets. Taking the
top weights after adding Gumbel noise samples without replacement. Logarithms are stored in fixed point (thousandths),
so sums are exact.

The corpus is scanned twice and its texts are never shuffled. Each distinct feature is hashed once per batch, in
``crc_matrices``. Each task emits one count per bucket, regardless of word frequency. A score histogram determines the
sampling cutoff, so only documents at or above it are sorted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    isnull,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from pairsync.llm.arrays import split_batches, split_words
from pairsync.llm.corpus import store, get_column_type, text_or_empty
from pairsync.llm.crc_matrices import crc32
from pairsync.llm.positional_index import SEPARATORS
from pairsync.operators.ordered import row_numbers

# Limits the size of the collected counts and the broadcast log ratios.
MAX_BUCKETS = 2**22

_FIXED_POINT_SCALE = 1000
_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into buckets by CRC-32 modulo ``n_buckets``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
    """

    n_buckets: int = 10_000
    max_words: int = 2

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features have at least one word, and there are 1 to {MAX_BUCKETS} buckets"
            )

    def occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1 to ``max_words``, yield the text indices and hash buckets of all n-gram occurrences."""
        words, offsets = split_words(texts, SEPARATORS)
        vocab = words.dictionary
        space = pa.scalar(b" ", pa.large_binary())
        word_ids = words.indices.to_numpy().astype(np.int64)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        starts = np.arange(len(word_ids))
        distinct_ngrams = vocab
        ngram_ids = word_ids
        for prefix_len in range(self.max_words):
            if prefix_len:
                in_bounds = starts + prefix_len < offsets[1:][text_indices[starts]]
                starts = starts[in_bounds]
                pairs = pa.array(
                    ngram_ids[in_bounds] * len(vocab) + word_ids[starts + prefix_len]
                ).dictionary_encode()
                prefix_ids, suffix_ids = np.divmod(
                    pairs.dictionary.to_numpy(), len(vocab)
                )
                distinct_ngrams = pc.binary_join_element_wise(
                    distinct_ngrams.take(prefix_ids), vocab.take(suffix_ids), space
                )
                ngram_ids = pairs.indices.to_numpy().astype(np.int64)
            yield text_indices[starts], (crc32(distinct_ngrams) % self.n_buckets)[
                ngram_ids
            ]


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 0,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank``.

    The sample is the top ``percent`` by score (rounded down) of documents with at least ``min_words`` words. Ties are
    broken by ascending ``doc_id``, nulls last. Duplicate rows are counted individually and get consecutive ranks. Null
    or empty texts have no features and a weight of 0, and long texts are not truncated. An empty ``target`` is treated
    as a uniform distribution over buckets, an empty corpus returns no rows, and other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    log_ratios = compute_bucket_log_ratios(
        count_buckets(documents, features), count_buckets(target, features)
    )
    scored = store(score_documents(documents, log_ratios, seed, features))
    is_eligible = col("n_words") >= min_words
    sample_size, cutoff = _compute_score_cutoff(scored.filter(is_eligible), percent)
    is_candidate = is_eligible & (col("score") >= cutoff)
    candidates = scored.filter(is_candidate).withColumns(
        {"shortfall": -col("score"), "lacks_id": isnull("doc_id")}
    )
    rank = when(col("row_number") <= sample_size, col("row_number"))
    numbered = row_numbers(candidates, [], ["shortfall", "lacks_id", *scored.columns])
    ranked = numbered.select(*scored.columns, rank.alias("rank"))
    return ranked.unionByName(scored.filter(~is_candidate), allowMissingColumns=True)


def count_buckets(
    texts: DataFrame, features: HashedNgramFeatures = HashedNgramFeatures()
) -> np.ndarray:
    """Count the features of the ``text`` column per hash bucket, including repeated occurrences."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in split_batches(batches, _BATCH_BYTES):
            for _, buckets in features.occurrences(batch["text"]):
                counts += np.bincount(buckets, minlength=len(counts))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select(text_or_empty()).mapInArrow(
        count_partition, "bucket long, count long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(features.n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return totals


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus probability, with add-one smoothing."""
    corpus_counts = corpus_counts + 1
    target_counts = target_counts + 1
    ratios = (target_counts * float(corpus_counts.sum())) / (
        corpus_counts * float(target_counts.sum())
    )
    return np.floor(_FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)


def score_documents(
    documents: DataFrame,
    log_ratios: np.ndarray,
    seed: int = 0,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Score each document, returning the same columns as ``resample`` except ``rank``.

    ``weight`` is the floor of the mean log ratio, and ``score`` is the weight plus Gumbel noise.
    """
    broadcast_log_ratios = documents.sparkSession.sparkContext.broadcast(
        log_ratios.astype(np.float64)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            ngram_counts = []
            log_ratio_sums = np.zeros(len(batch))
            for text_indices, buckets in features.occurrences(batch["text"]):
                ngram_counts.append(np.bincount(text_indices, minlength=len(batch)))
                log_ratio_sums += np.bincount(
                    text_indices, broadcast_log_ratios.value[buckets], len(batch)
                )
            weights = log_ratio_sums.astype(np.int64) // np.maximum(
                sum(ngram_counts), 1
            )
            scores = weights + batch["noise"].to_numpy()
            metrics = {
                "n_words": ngram_counts[0],
                "n_features": sum(ngram_counts),
                "weight": weights,
                "score": scores,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **metrics})

    schema = f"doc_id {get_column_type(documents, 'doc_id')}, n_words long, n_features long, weight long, score long"
    return documents.select(
        "doc_id", text_or_empty(), _gumbel_noise(seed).alias("noise")
    ).mapInArrow(score_partition, schema)


def _compute_score_cutoff(eligible: DataFrame, percent: int) -> tuple[int, int]:
    """Return the sample size and the minimum score needed to be sampled.

    Scores are logarithms of 64-bit counts in thousandths, so the collected histogram has fewer than 120,000 rows.
    """
    histogram = (
        eligible.groupBy("score").count().toArrow().sort_by([("score", "descending")])
    )
    if not histogram.num_rows:
        return 0, 0
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    sample_size = int(cumulative_counts[-1]) * percent // 100
    return (
        sample_size,
        histogram["score"][np.searchsorted(cumulative_counts, sample_size)].as_py(),
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from 32 bits of the SHA-256 of ``<seed>:<doc_id>``, using the text if the id is null."""
    hash_input = concat(
        lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), text_or_empty())
    )
    uniform = (
        conv(substring(sha2(hash_input, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2**32
    return floor(-_FIXED_POINT_SCALE * ln(-ln(uniform)))

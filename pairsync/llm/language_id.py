"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task counts n-grams per language and hash bucket, and Spark aggregates the partial counts. The model is a matrix of
log-probabilities whose size depends only on the number of languages. It is broadcast, and each batch of documents
is scored against it as a sparse count matrix.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairsync.llm.arrays import split_batches, run_start_mask
from pairsync.llm.corpus import get_column_type, text_or_empty

UNDETERMINED = "und"
MAX_MODEL_CELLS = 2**25

_BATCH_BYTES = 2**17
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods`` has one row per language and one column per hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int
    bucket_bits: int


def train_language_model(
    labelled: DataFrame,
    max_order: int = 3,
    bucket_bits: int = 16,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full ``text`` of every row that has a non-null ``lang`` and contains at least one letter.

    Features are character n-grams of length 1 to ``max_order``, hashed into ``2 ** bucket_bits`` buckets, with
    ``smoothing`` added to each count. Rows are not deduplicated. If no rows are usable, the model has no languages.
    """
    labelled = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    n_buckets = 2**bucket_bits
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    doc_counts = dict(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"a model of over {max_languages} languages is too large to broadcast; lower bucket_bits"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for batch in split_batches(batches, 4 * _BATCH_BYTES):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for _, buckets in _hash_ngrams(texts, max_order, bucket_bits):
                    counts_by_language[language.as_py()] += np.bincount(
                        buckets, minlength=n_buckets
                    )
        for language, bucket_counts in counts_by_language.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "n": bucket_counts[nonzero],
                }
            )

    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, bucket long, n long"
    )
    sparse_counts = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(doc_counts)
    counts = np.full((len(languages), n_buckets), smoothing)
    rows = pc.index_in(
        sparse_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[rows, sparse_counts["bucket"].to_numpy()] += sparse_counts["n"].to_numpy()
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(languages, log_priors, log_likelihoods, max_order, bucket_bits)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, most likely language (``lang_pred``) and posterior probability (``score``).

    Predictions use only the text, without truncation. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with score 0. Ties are broken by language name in ascending order. Duplicate rows
    each get a result, and empty input returns no rows.
    """
    labels = np.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    max_order = model.max_order
    bucket_bits = model.bucket_bits
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        model.log_likelihoods
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            predictions = np.full(len(batch), -1)
            scores = np.zeros(len(batch))
            rows, columns, counts = _build_count_matrix(
                batch["text"], max_order, bucket_bits
            )
            if len(rows) and len(log_priors):
                starts = np.flatnonzero(run_start_mask(rows))
                log_joint = np.stack(
                    [
                        np.add.reduceat(weights[columns] * counts, starts)
                        for weights in broadcast_weights.value
                    ],
                    1,
                )
                log_joint += log_priors
                predictions[rows[starts]] = log_joint.argmax(axis=1)
                scores[rows[starts]] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels[predictions],
                    "score": scores,
                }
            )

    schema = (
        f"doc_id {get_column_type(documents, 'doc_id')}, lang_pred string, score double"
    )
    return documents.select("doc_id", text_or_empty()).mapInArrow(predict, schema)


def _build_count_matrix(
    texts: pa.Array, max_order: int, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse text-by-bucket count matrix in COO format, as (rows, columns, counts) sorted by row."""
    index_dtype = np.uint32 if len(texts) << bucket_bits <= 2**32 else np.int64
    ngrams = _hash_ngrams(texts, max_order, bucket_bits)
    flat_indices = np.concatenate(
        [
            text_indices.astype(index_dtype) << bucket_bits | buckets
            for text_indices, buckets in ngrams
        ]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return (
        flat_indices >> bucket_bits,
        (flat_indices & (2**bucket_bits - 1)).astype(np.intp),
        counts,
    )


def _hash_ngrams(
    texts: pa.Array, max_order: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hash buckets of all n-grams, one order at a time.

    Texts are normalized to lowercase runs of letters surrounded by spaces, so a text without letters has no n-grams.
    """
    padded = [
        f" {text.decode(errors='replace').lower()} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(text) for text in padded])
    starts = np.cumsum(lengths) - lengths
    is_letter = np.char.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = np.logical_or.reduceat(is_letter, starts)
    text_indices = np.repeat(np.arange(len(padded), dtype=np.uint32), lengths)[
        keep_mask
    ]
    code_points = np.where(is_letter, code_points, _SPACE)[keep_mask]
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(max_order):
        hashes = ((hashes[:-1] ^ hashes[:-1] >> 15) + code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        in_same_text = text_indices[offset:] == text_indices[: len(hashes)]
        yield text_indices[offset:][in_same_text], hashes[in_same_text] >> (
            32 - bucket_bits
        )

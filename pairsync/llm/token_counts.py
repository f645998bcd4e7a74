"""Token counting for a unigram tokenizer, using dynamic programming over a trie of pre-tokens.

A unigram tokenizer (Kudo, "Subword Regularization", 2018) segments text into the pieces with the highest total score.
The forward scores of a string depend only on its prefixes, so each batch's distinct pre-tokens are inserted into a
trie and scores are computed once per node. The token count at a pre-token's terminal node is reused for all of its
occurrences. Batches are independent, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from math import exp, inf, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pairsync.llm.arrays import (
    split_batches,
    unflatten_strings,
    run_start_mask,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
)
from pairsync.llm.corpus import get_column_type, text_or_empty
from pairsync.llm.vocabularies import resolve_vocabulary_path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_BATCH_BYTES = 2**22
# Subtracted from the lowest piece score to score an out-of-vocabulary byte, as in SentencePiece.
_FALLBACK_PENALTY = 10
# With fewer active pre-tokens than this, vectorizing a trie level costs more than scoring each one byte by byte.
_MIN_LEVEL_WIDTH = 8


def read_piece_scores(model_path: str | None = None) -> dict[str, float]:
    """Read the log-probability of each piece from a SentencePiece model, by default the one in ``TOKENIZER_DIR``.

    Unigram models store log-probabilities directly. BPE models only store integer ranks, which are converted to
    probabilities using Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(model_path, DEFAULT_MODEL_FILE)
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        zipf_weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return {
        piece.replace("▁", " "): float(score)
        for piece, score in zip(model.id_to_piece(ids), scores)
    }


def count_tokens(documents: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_pretokens``, ``n_tokens``, ``best_score`` and ``log_likelihood``.

    ``n_tokens`` and ``best_score`` describe the Viterbi (best) segmentation, with ties broken by fewest tokens.
    ``log_likelihood`` marginalizes over all segmentations. Each text is prefixed with a space, and each
    out-of-vocabulary byte counts as one token. Null or empty texts produce zeros, and long texts are not truncated.
    Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        vars(_Vocabulary.of(piece_scores))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _Vocabulary(**broadcast_vocab.value)
        for batch in split_batches(batches, _BATCH_BYTES):
            pretokens, n_pretokens = _pretokenize(batch["text"], vocab)
            row_ids, pretoken_ids = (
                np.repeat(np.arange(len(batch)), n_pretokens),
                pretokens.indices.to_numpy(),
            )
            n_tokens, best_score, log_prob = (
                np.bincount(row_ids, metric[pretoken_ids], len(batch)).astype(float)
                for metric in _score_in_trie(pretokens.dictionary, vocab)
            )
            sizes = {
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_pretokens": n_pretokens,
            }
            scores = {
                "n_tokens": n_tokens.astype(np.int64),
                "best_score": best_score,
                "log_likelihood": log_prob,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **sizes, **scores})

    metric_fields = "n_bytes long, n_pretokens long, n_tokens long, best_score double, log_likelihood double"
    schema = f"doc_id {get_column_type(documents, 'doc_id')}, {metric_fields}"
    return documents.select("doc_id", text_or_empty()).mapInArrow(
        count_partition, schema
    )


@dataclass(frozen=True)
class _Vocabulary:
    """A byte-level automaton with one state per piece prefix. State 0 is the empty prefix.

    ``edges`` holds ``256 * state + byte`` in ascending order, and edge ``i`` leads to state ``i + 1``. ``scores`` is
    ``-inf`` for states that are not complete pieces. ``joined`` flags the byte pairs that occur within a piece.
    """

    edges: np.ndarray
    scores: np.ndarray
    joined: np.ndarray

    @classmethod
    def of(cls, piece_scores: Mapping[str, float]) -> "_Vocabulary":
        fallback_score = min(piece_scores.values(), default=0) - _FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)}
        pieces |= {
            piece.encode(): score for piece, score in piece_scores.items() if piece
        }
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        states = {
            prefix: state
            for state, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        bigram_mask = np.zeros(256 * 256, bool)
        bigram_mask[
            [256 * prefix[-2] + prefix[-1] for prefix in states if len(prefix) > 1]
        ] = True
        edges = np.array(
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix]
        )
        return cls(
            edges,
            np.array([pieces.get(prefix, -np.inf) for prefix in states]),
            bigram_mask,
        )

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the states reached by consuming one byte each, or 0 where there is no transition."""
        edge_keys = 256 * states + next_bytes
        indices = np.minimum(
            np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
        )
        return np.where(self.edges[indices] == edge_keys, indices + 1, 0)

    @cached_property
    def steps(self) -> dict[int, tuple[int, float]]:
        """Transition table mapping each edge to its target state and that state's score."""
        return dict(zip(self.edges.tolist(), enumerate(self.scores[1:].tolist(), 1)))


def _pretokenize(
    texts: pa.Array, vocab: _Vocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded pre-tokens of all texts and the pre-token count per text.

    Texts are split between any two bytes that are never adjacent within a piece, usually before spaces. Every
    segmentation has these boundaries, so splitting does not change the result, even for scripts without spaces.
    """
    data, offsets = flatten_strings(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_nonempty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocab.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_strings(data, boundaries).dictionary_encode(), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _score_in_trie(pretokens: pa.Array, vocab: _Vocabulary) -> np.ndarray:
    """Return a ``(3, n)`` array of each pre-token's token count, best score and log-likelihood.

    The trie is built level by level. Each node tracks its partial *matches*: pieces that start at the node or an
    ancestor and match the bytes so far, each with the forward values of its start node. The last few branches can be
    as long as an entire text (e.g. a single repeated character), so they are scored individually.
    """
    data, offsets = flatten_strings(pretokens)
    results = np.zeros((3, len(pretokens)))
    active_ids = np.arange(len(pretokens))
    node_ids = np.zeros(len(pretokens), np.int64)
    match_offsets = np.array([0, 1])
    match_states = np.zeros(1, np.int64)
    match_values = np.zeros((3, 1))
    depth = 0
    while len(active_ids) >= _MIN_LEVEL_WIDTH:
        nodes, node_ids = np.unique(
            256 * node_ids + data[offsets[active_ids] + depth], return_inverse=True
        )
        parents, next_bytes = np.divmod(nodes, 256)
        counts = np.diff(match_offsets)[parents]
        match_nodes = np.repeat(np.arange(len(nodes)), counts)
        sources = concat_ranges(match_offsets[parents], counts)
        states = vocab.advance(match_states[sources], next_bytes[match_nodes])
        matched = np.flatnonzero(states)
        match_nodes = match_nodes[matched]
        states = states[matched]
        values = match_values[:, sources[matched]]

        starts = np.flatnonzero(run_start_mask(match_nodes))
        forward = _compute_forward_values(
            values, vocab.scores[states], match_nodes, starts
        )
        match_states = np.insert(states, starts, 0)
        match_values = np.insert(values, starts, forward, axis=1)
        match_offsets = np.append(starts + np.arange(len(starts)), len(match_states))

        depth += 1
        is_terminal = offsets[active_ids] + depth == offsets[active_ids + 1]
        results[:, active_ids[is_terminal]] = forward[:, node_ids[is_terminal]]
        active_ids = active_ids[~is_terminal]
        node_ids = node_ids[~is_terminal]

    for pretoken, node in zip(active_ids, node_ids):
        node_slice = slice(match_offsets[node], match_offsets[node + 1])
        matches = list(
            zip(
                match_states[node_slice].tolist(),
                match_values[:, node_slice].T.tolist(),
            )
        )
        results[:, pretoken] = _score_branch(
            data[offsets[pretoken] + depth : offsets[pretoken + 1]], matches, vocab
        )
    return results


def _score_branch(
    suffix: np.ndarray, matches: list[tuple[int, list[float]]], vocab: _Vocabulary
) -> list[float]:
    """Return the forward values after consuming ``suffix``, given a node's partial ``matches`` (empty match first)."""
    transitions = vocab.steps
    for byte in suffix.tobytes():
        min_tokens = inf
        best_score = -inf
        log_likelihood = -inf
        next_matches = []
        for state, prev_values in matches:
            state, score = transitions.get(256 * state + byte, (0, -inf))
            if state:
                next_matches.append((state, prev_values))
            if score > -inf:
                n_tokens = prev_values[0] + 1
                candidate = prev_values[1] + score
                log_prob = prev_values[2] + score
                if candidate > best_score or (
                    candidate == best_score and n_tokens < min_tokens
                ):
                    min_tokens, best_score = n_tokens, candidate
                log_likelihood = max(log_likelihood, log_prob) + log1p(
                    exp(-abs(log_likelihood - log_prob))
                )
        matches = [(0, [min_tokens, best_score, log_likelihood]), *next_matches]
    return matches[0][1]


def _compute_forward_values(
    previous: np.ndarray, scores: np.ndarray, nodes: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute each node's token count, best score and log-likelihood from the values preceding its final pieces."""
    prev_tokens, prev_scores, prev_log_probs = previous
    candidates = prev_scores + scores
    best_scores = np.maximum.reduceat(candidates, starts)
    min_tokens = np.minimum.reduceat(
        np.where(candidates == best_scores[nodes], prev_tokens + 1, np.inf), starts
    )
    return np.stack(
        [
            min_tokens,
            best_scores,
            np.logaddexp.reduceat(prev_log_probs + scores, starts),
        ]
    )

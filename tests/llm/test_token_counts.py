import random

import numpy as np
import pytest

from pairsync.llm.queries import token_count_report
from pairsync.llm.token_counts import count_tokens, read_piece_scores
from tests.llm.support import (
    create_df,
    edge_case_documents,
    read_sample_rows,
    write_corpus,
)


def segment(text, scores):
    """Return the whole text's byte length, token count, Viterbi score and log-likelihood, without pre-tokenization or a trie."""
    data = f" {text}".encode() if text else b""
    max_piece_length = max(map(len, scores))
    viterbi, log_likelihoods = [(0.0, 0)], [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - max_piece_length, 0), end)
            if data[start:end] in scores
        ]
        viterbi.append(
            max(
                (viterbi[start][0] + scores[data[start:end]], viterbi[start][1] - 1)
                for start in starts
            )
        )
        log_likelihoods.append(
            np.logaddexp.reduce(
                [log_likelihoods[start] + scores[data[start:end]] for start in starts]
            )
        )
    return (
        len((text or "").encode()),
        -viterbi[-1][1],
        viterbi[-1][0],
        log_likelihoods[-1],
    )


def assert_counts(counts_df, rows, pieces):
    scores = {bytes([byte]): min(pieces.values()) - 10 for byte in range(256)}
    scores |= {piece.encode(): score for piece, score in pieces.items()}
    actual = sorted(counts_df.drop("n_pretokens").fillna(-1, "doc_id").collect())
    expected = sorted(
        (-1 if row[0] is None else row[0], *segment(row[1], scores)) for row in rows
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)


def test_report_matches_whole_text_segmentation(spark, samples, tmp_path):
    rows = [
        (500, "a" * 3000),
        (501, "  two  spaces   "),
        *edge_case_documents(),
        *read_sample_rows(samples)[:30],
    ]
    assert_counts(
        token_count_report(spark, write_corpus(tmp_path, documents=rows)),
        rows,
        read_piece_scores(),
    )


def test_ties_break_by_fewest_tokens_and_unknown_characters_use_byte_fallback(spark):
    pieces = {
        "a": -1.0,
        "b": -2.0,
        " ": -1.0,
        "aa": -2.0,
        "ab": -2.0,
        "bab": -4.0,
        " a": -3.0,
        "a b": -1.0,
        "é": -3.0,
    }
    rng = random.Random(9)
    rows = [
        (i, "".join(rng.choices("aaab é😀", k=rng.randint(0, 40)))) for i in range(300)
    ]
    assert_counts(count_tokens(create_df(spark, rows), pieces), rows, pieces)


def test_long_pretoken_counts_match_reference_in_wide_and_narrow_trie_levels(spark):
    pieces = {
        "a": -1.0,
        "b": -2.0,
        " ": -1.0,
        "aa": -2.0,
        "ab": -2.0,
        "bab": -4.0,
        "bb": -3.0,
        "aaaba": -5.0,
    }
    base_text = "".join(random.Random(4).choices("aab", k=3000))
    rows = [(i, base_text[: 100 * i] + "ab"[i % 2] * i) for i in range(30)]
    assert_counts(
        count_tokens(create_df(spark, rows).coalesce(1), pieces), rows, pieces
    )


def test_ranked_piece_scores_form_probability_distribution():
    scores = read_piece_scores()
    assert (
        np.exp(list(scores.values())).sum() == pytest.approx(1)
        and scores[" the"] > scores[" theory"]
    )

import math
import re
import zlib
from collections import Counter

import pytest

from pairsync.llm.language_id import identify_languages, train_language_model
from pairsync.llm.queries import language_report
from tests.llm.support import (
    assert_same_rows,
    create_df,
    edge_case_documents,
    write_corpus,
)

LABELLED_DOCUMENTS = [
    (1, "the cat, THE hat", "en"),
    (2, "that", "en"),
    (3, "été à thé", "fr"),
    (4, "кот и чай", "ru"),
]


def ngrams(text):
    padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [
        padded[i : i + order]
        for order in (1, 2, 3)
        for i in range(len(padded) - order + 1)
    ]


def reference_posteriors(text, training_rows, n_buckets):
    joint_scores = {}
    for language in {lang for *_, lang in training_rows}:
        language_texts = [
            training_text
            for _, training_text, lang in training_rows
            if lang == language
        ]
        counts = Counter(
            ngram for training_text in language_texts for ngram in ngrams(training_text)
        )
        likelihoods = (
            (counts[ngram] + 0.1) / (counts.total() + 0.1 * n_buckets)
            for ngram in ngrams(text)
        )
        joint_scores[language] = len(language_texts) * math.prod(likelihoods)
    return {
        language: score / sum(joint_scores.values())
        for language, score in joint_scores.items()
    }


def test_held_out_accuracy_exceeds_threshold(spark, samples):
    ground_truth_df = spark.read.parquet(f"{samples}/sf0.01/documents.parquet")
    held_out_df = (
        language_report(spark, f"{samples}/sf0.01")
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    row_count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()
    assert row_count > 250 and accuracy > 0.98


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(spark):
    model = train_language_model(
        create_df(spark, [*LABELLED_DOCUMENTS, (5, "ignored", None), (6, "123", "xx")]),
        bucket_bits=20,
    )
    assert model.languages == ["en", "fr", "ru"]
    texts = ["t", "É", "hé", "чай", "a 1 b"]
    for doc_id, language, score in identify_languages(
        create_df(spark, enumerate(texts)), model
    ).collect():
        expected = reference_posteriors(texts[doc_id], LABELLED_DOCUMENTS, 2**20)
        assert language == max(expected, key=expected.get) and score == pytest.approx(
            expected[language], rel=1e-4
        )


def test_report_matches_naive_bayes_trained_without_held_out_rows(spark, tmp_path):
    rows = [
        *LABELLED_DOCUMENTS,
        *(
            (doc_id, text, "fr")
            for doc_id, text in enumerate(["thé", "chat", "hat", "à", "et"], 5)
        ),
    ]
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 3 != 1]
    report = {
        row.doc_id: row
        for row in language_report(
            spark, write_corpus(tmp_path, documents=rows)
        ).collect()
    }
    assert 3 < len(training_rows) < len(rows)
    for row in rows:
        actual = report[row[0]]
        expected = reference_posteriors(row[1], training_rows, 2**16)
        assert (actual.held_out, actual.lang_pred) == (
            row not in training_rows,
            max(expected, key=expected.get),
        )
        assert actual.score == pytest.approx(expected[actual.lang_pred], rel=1e-4)


def test_language_ties_break_alphabetically(spark):
    documents = create_df(spark, [(1, "same words", "sv"), (2, "same words", "da")])
    predictions = identify_languages(documents, train_language_model(documents))
    assert_same_rows(predictions, [(1, "da", 0.5), (2, "da", 0.5)])


def test_predicts_trained_language_or_und_for_edge_cases(spark, tmp_path):
    # Document 2 is held out, so its language must be excluded from training.
    rows = [(0, "some words", "en"), (2, "autres mots", "fr"), *edge_case_documents()]
    report = language_report(spark, write_corpus(tmp_path, documents=rows))
    has_letter = [any(map(str.isalpha, row[1] or "")) for row in rows]
    expected = [
        (row[0], "en" if is_classifiable else "und", float(is_classifiable))
        for row, is_classifiable in zip(rows, has_letter)
    ]
    assert_same_rows(report.drop("held_out"), expected)
    assert_same_rows(
        report.filter("doc_id IS NULL OR doc_id < 3"),
        [(0, False), (2, True), *[(None, False)] * 3],
    )


def test_model_without_languages_predicts_und(spark):
    documents = create_df(spark, [(1, "words")])
    assert_same_rows(
        identify_languages(documents, train_language_model(documents)),
        [(1, "und", 0.0)],
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too large"):
        train_language_model(create_df(spark, LABELLED_DOCUMENTS), bucket_bits=24)

"""Test importance resampling against a reference implementation that hashes every feature with zlib."""

import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from math import floor, log

import pyarrow as pa
import pytest

from pairsync.llm.crc_matrices import crc32
from pairsync.llm.importance import HashedNgramFeatures, resample
from pairsync.llm.queries import resampling_report
from tests.llm.support import (
    assert_same_rows,
    create_df,
    edge_case_documents,
    generate_prose,
    read_sample_rows,
    write_corpus,
)


def reference_report(
    documents, target, n_buckets=10_000, max_words=2, percent=25, min_words=20, seed=7
):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, max_words + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(bucket for row in rows for bucket in hash_ngrams(row[1]))
        for rows in (documents, target)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        bucket: floor(
            1000
            * log(
                (target_counts[bucket] + 1)
                * source_total
                / ((source_counts[bucket] + 1) * target_total)
            )
        )
        for bucket in source_counts
    }
    scored_rows = []
    for doc_id, text, *_ in documents:
        buckets = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        doc_hash = int(
            sha256(
                f"{seed}:{text or '' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + floor(-1000 * log(-log((doc_hash + 0.5) / 2**32)))
        scored_rows.append(
            (
                len(tokenize(text)) < min_words,
                -score,
                doc_id is None,
                doc_id,
                len(buckets),
                weight,
                score,
            )
        )
    sample_size = percent * sum(not too_short for too_short, *_ in scored_rows) // 100
    return [
        (*row[3:], rank if rank <= sample_size else None)
        for rank, row in enumerate(sorted(scored_rows), 1)
    ]


def test_crc32_matches_zlib_across_input_lengths():
    rng = random.Random(0)
    strings = [
        rng.randbytes(length)
        for length in [*range(600), *range(600), 1024, 70_001]
        for _ in range(2)
    ]
    rng.shuffle(strings)
    assert crc32(pa.array(strings)[1:]).tolist() == [
        zlib.crc32(string) for string in strings[1:]
    ]
    assert crc32(pa.array([], pa.binary())).tolist() == []


def test_report_matches_reference_on_sample_data(spark, samples):
    expected = reference_report(
        read_sample_rows(samples), read_sample_rows(samples, "benchmark")
    )
    report = resampling_report(spark, f"{samples}/sf0.001")
    assert report.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_same_rows(report, expected)


@pytest.mark.parametrize(
    ("documents", "target"),
    [
        (
            [*edge_case_documents(), (1, "Long " + "z" * 200_000)],
            [(1, generate_prose(95, "same id")), (None, None), (2, "")],
        ),
        (edge_case_documents(), []),
        ([(1, None)], [(1, "word")]),
        ([], [(1, "word")]),
    ],
    ids=["odd rows", "no target", "no words", "no documents"],
)
def test_report_matches_reference_on_edge_cases(spark, tmp_path, documents, target):
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=target)
    assert_same_rows(
        resampling_report(spark, data_dir), reference_report(documents, target)
    )


def test_score_ties_break_by_lowest_id_with_custom_features(spark):
    documents = [
        (doc_id, "One same text, again") for doc_id in range(600)
    ] + edge_case_documents()[:7]
    target = [(1, "one same word")]
    features = HashedNgramFeatures(n_buckets=97, max_words=3)
    expected = reference_report(
        documents, target, 97, 3, percent=60, min_words=2, seed=1
    )
    assert len({row[3] for row in expected if row[4]}) < sum(
        row[4] is not None for row in expected
    )
    resampled_df = resample(
        create_df(spark, documents).repartition(3),
        create_df(spark, target, "benchmark"),
        60,
        2,
        1,
        features,
    )
    assert_same_rows(resampled_df.drop("n_words"), expected)


@pytest.mark.parametrize("percent", [0, 50, 100])
def test_sample_cutoff_can_fall_within_duplicate_rows(spark, percent):
    documents = [(1, "the same row")] * 9 + [(2, "another row")]
    target = [(1, "row")]
    expected = reference_report(
        documents, target, 97, 2, percent=percent, min_words=1, seed=1
    )
    resampled_df = resample(
        create_df(spark, documents),
        create_df(spark, target, "benchmark"),
        percent,
        1,
        1,
        HashedNgramFeatures(97),
    )
    assert_same_rows(resampled_df.drop("n_words"), expected)


def test_resampling_favors_documents_similar_to_target(spark):
    rng = random.Random(2)
    topics = [generate_prose(80, topic).split() for topic in ("wanted", "other")]
    documents = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 5 > 0], k=60)))
        for doc_id in range(500)
    ]
    target = [
        (item_id, " ".join(rng.choices(topics[0], k=500))) for item_id in range(100)
    ]
    selected_df = resample(
        create_df(spark, documents), create_df(spark, target, "benchmark"), percent=10
    ).filter("rank IS NOT NULL")
    ids = [row.doc_id for row in selected_df.collect()]
    assert len(ids) == 50 and sum(doc_id % 5 == 0 for doc_id in ids) >= 40

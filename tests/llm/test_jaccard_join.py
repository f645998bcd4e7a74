import random
from fractions import Fraction
from itertools import combinations

import pytest

from pairsync.llm import jaccard_join
from pairsync.llm.jaccard_join import (
    count_similar_documents,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from pairsync.llm.queries import near_duplicate_report
from tests.llm import brute_force
from tests.llm.support import (
    assert_same_rows,
    create_df,
    edge_case_documents,
    generate_prose,
    read_sample_rows,
    write_corpus,
)


def edited(text, rng, n_edits, vocabulary=None):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            rng.choice(vocabulary or [f"w{rng.random()}"])
        ]
    return " ".join(words)


def test_report_matches_brute_force(spark, samples, tmp_path):
    # 102 words yield 100 shingles, so the 92-word prefix just meets the threshold and links the 91-word prefix transitively.
    words = generate_prose(102, 1).split()
    other_words = generate_prose(102, 2).split()
    texts = [
        words,
        words[:92],
        words[:91],
        other_words,
        other_words[:91],
        ["TWO", "\twords"],
        ["two"],
        ["ünï"],
        ["ÜNÏ"],
    ]
    rows = (
        [(500 + i, " ".join(text)) for i, text in enumerate(texts)]
        + edge_case_documents()
        + read_sample_rows(samples)
    )
    rows += [(None, " ".join(other_words))]
    report = near_duplicate_report(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(report, brute_force.jaccard_clusters(rows, 3, 90))


@pytest.mark.parametrize(
    ("width", "percent", "vocabulary"),
    [(2, 75, "abcdefgh"), (1, 80, "abcdefghijklmnopqr")],
)
def test_transitive_clusters_across_segments_match_brute_force(
    spark, width, percent, vocabulary
):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 22))) for _ in range(120)
    ]
    for _ in range(280):
        texts.append(edited(rng.choice(texts), rng, rng.randint(0, 3), vocabulary))
    rows = list(enumerate(rng.sample(texts, len(texts))))
    clusters = cluster_near_duplicates(
        create_df(spark, rows), width, percent / 100, segment_bytes=1500
    )
    assert_same_rows(clusters, brute_force.jaccard_clusters(rows, width, percent))


def test_similar_pairs_of_distinct_sets_match_brute_force(spark):
    rng = random.Random(10)
    texts = [
        " ".join(rng.sample("abcdefghij", rng.randint(3, 9)) + [f"own{i}"] * (i % 2))
        for i in range(300)
    ]
    pairs, members = find_similar_pairs(
        create_df(spark, enumerate(texts)), width=1, threshold=0.75
    )
    words_by_set_id = {
        set_id: frozenset(texts[doc_id].split()) for doc_id, set_id in members.collect()
    }
    actual = [
        ({words_by_set_id[left_id], words_by_set_id[right_id]}, similarity)
        for left_id, right_id, similarity in pairs.collect()
    ]
    all_pairs = combinations({frozenset(text.split()) for text in texts}, 2)
    expected = [
        ({a, b}, len(a & b) / len(a | b))
        for a, b in all_pairs
        if 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert len(actual) == len(expected) > 100 and all(
        pair in actual for pair in expected
    )


def test_similar_document_counts_match_brute_force(spark):
    rng = random.Random(11)
    texts = [
        " ".join(rng.sample("abcdefg", rng.randint(3, 7)) + [f"own{i}"] * (i % 2))
        for i in range(150)
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    word_sets = [frozenset((text or "").split()) for _, text in rows]
    counts = [
        (
            sum(4 * len(left & right) >= 3 * len(left | right) for right in word_sets)
            - 1
            if left
            else 0
        )
        for left in word_sets
    ]
    pairs, members = find_similar_pairs(create_df(spark, rows), width=1, threshold=0.75)
    assert max(counts) > 20
    assert_same_rows(
        count_similar_documents(pairs, members),
        [(doc_id, count) for (doc_id, _), count in zip(rows, counts)],
    )
    assert count_similar_documents(pairs.limit(0), members.limit(0)).isEmpty()


def test_verification_count_is_linear_for_large_cluster(spark, monkeypatch):
    verification_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(pairs, sets, unit, other_unit, similarity):
        verification_counts.append(
            original_verify(pairs, sets, unit, other_unit, Fraction(0)).count()
        )
        return original_verify(pairs, sets, unit, other_unit, similarity)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    rng = random.Random(8)
    original_text = generate_prose(120)
    rows = [(i, edited(original_text, rng, i % 3)) for i in range(1500)]
    assert_same_rows(
        cluster_near_duplicates(create_df(spark, rows)).select("component_id"),
        [(0,)] * len(rows),
    )
    assert sum(verification_counts) < 10 * len(rows)


@pytest.mark.parametrize(
    ("width", "threshold", "own_words"), [(3, 0.9, 14), (5, 0.8, 30), (5, 0.8, 14)]
)
def test_candidate_count_is_linear_for_templated_pages(
    spark, monkeypatch, width, threshold, own_words
):
    candidate_counts = []
    original_lookup = jaccard_join.lookup

    def lookup_spy(*args):
        candidate_counts.append(original_lookup(*args).count())
        return original_lookup(*args)

    monkeypatch.setattr(jaccard_join, "lookup", lookup_spy)
    template = generate_prose(200)
    rows = [
        (i, " ".join([template, *(f"w{i}x{n}" for n in range(own_words + i % 3))]))
        for i in range(2000)
    ]
    clusters = cluster_near_duplicates(create_df(spark, rows), width, threshold)
    assert clusters.select("component_id").distinct().count() == (
        1 if (width, own_words) == (5, 14) else len(rows)
    )
    assert sum(candidate_counts) < 20 * len(rows)


def test_deduplication_is_deterministic_for_identical_id_and_text(spark):
    rows = [(1, generate_prose(60), lang) for lang in ("fr", "de", "en")]
    assert_same_rows(
        drop_near_duplicates(create_df(spark, rows).repartition(3)), [rows[1]]
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_prose(200)
    duplicate_rows = [
        (None, text),
        (7, text),
        (8, f"{text} and more"),
        edge_case_documents()[-2],
    ]
    expected_rows = [
        (3, f"first {text}"),
        (None, None),
        *edge_case_documents()[:-2],
        edge_case_documents()[-1],
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, duplicate_rows + expected_rows)
    )
    assert_same_rows(
        deduplicated_df, map(tuple, create_df(spark, expected_rows).collect())
    )

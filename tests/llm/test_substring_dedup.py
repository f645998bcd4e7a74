import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairsync.llm import substring_dedup
from pairsync.llm.anchors import split_into_anchored_chunks
from pairsync.llm.queries import repeated_substring_report
from pairsync.llm.substring_dedup import remove_repeated_substrings
from pairsync.llm.suffix_array import (
    DIFFERENCE_COVER,
    PERIOD,
    SuffixSorter,
    share_prefix,
)
from tests.llm import brute_force
from tests.llm.support import (
    assert_same_rows,
    create_df,
    edge_case_documents,
    generate_prose,
    read_sample_rows,
    write_corpus,
)

REPEATED_BYTE_RUNS = st.lists(
    st.tuples(st.sampled_from([b"\0", b"a", b"ab", b"\xff\0b"]), st.integers(1, 120)),
    max_size=6,
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(REPEATED_BYTE_RUNS, st.sampled_from([16, 100, 10_000]))
def test_concatenated_buckets_form_suffix_array(runs, bucket_suffixes):
    text = b"".join(pattern * count for pattern, count in runs) * 2
    buckets = SuffixSorter(
        np.frombuffer(text, np.uint8), bucket_suffixes
    ).sorted_buckets(np.arange(len(text)))
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_chunks_cover_each_window_once_and_equal_windows_share_an_anchor():
    passage = generate_prose(30)
    texts = [
        f"{generate_prose(7000, 1)} {passage}",
        "ab" * 20_000,
        passage,
        "x" * 40,
        f"{passage} {passage}",
    ]
    doc_indices, chunks = split_into_anchored_chunks(pa.array(texts), 40, 10)
    anchors, covered_offsets = {}, [[] for _ in texts]
    for doc_index, anchor, start, count in zip(
        doc_indices, chunks["anchor"], chunks["start"], chunks["windows"]
    ):
        covered_offsets[doc_index] += range(start, start + count)
        assert all(
            anchors.setdefault(texts[doc_index][offset : offset + 40], anchor) == anchor
            for offset in covered_offsets[doc_index][-count:]
        )
    assert covered_offsets == [list(range(len(text) - 39)) for text in texts]
    assert (
        chunks["windows"].max() <= 80 and len(doc_indices) < sum(map(len, texts)) / 10
    )


def test_report_matches_brute_force(spark, samples, tmp_path):
    passage = generate_prose(100, "passage")
    texts = [
        "a" * 400,
        "b" * 401,
        "é" * 900,
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"({passage[1:400]})",
    ]
    texts += [
        f"{generate_prose(90, 1)} | {generate_prose(90, 1)}",
        f"é{generate_prose(90, 2)}é",
        f"ũ{generate_prose(90, 2)}è",
    ]
    rows = [*enumerate(texts, 500), *edge_case_documents(), *read_sample_rows(samples)]
    long_results, short_results = (
        brute_force.without_repeats([row[1] for row in rows], length)
        for length in (400, 200)
    )
    expected = [
        (
            row[0],
            size,
            size - len(long_deduplicated),
            len(spans),
            brute_force.sha256(long_deduplicated),
            size - len(short_deduplicated),
        )
        for row, (size, spans, long_deduplicated), (_, _, short_deduplicated) in zip(
            rows, long_results, short_results
        )
    ]
    assert_same_rows(
        repeated_substring_report(spark, write_corpus(tmp_path, documents=rows)),
        expected,
    )


@pytest.mark.parametrize("report_length", [28, 20])
def test_splitting_skewed_anchors_preserves_results(spark, report_length):
    rng = random.Random(6)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 25)))

    texts = [
        generate_noise()
        + "a passage that many share"[: rng.randint(12, 25)]
        + generate_noise()
        for _ in range(150)
    ]
    result_rows = remove_repeated_substrings(
        create_df(spark, enumerate(texts)), 28, 2, report_length
    ).collect()
    actual = [
        (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in sorted(result_rows)
    ]
    assert actual == list(brute_force.without_repeats(texts, 28))
    expected_repeats = [
        spans for _, spans, _ in brute_force.without_repeats(texts, report_length)
    ]
    assert [
        list(map(tuple, row.repeats)) for row in sorted(result_rows)
    ] == expected_repeats


def test_duplicate_suffixes_are_sorted_only_where_another_text_may_match(
    spark, monkeypatch
):
    sorted_suffix_count = spark.sparkContext.accumulator(0)

    def share_prefix_spy(text, suffixes, length):
        sorted_suffix_count.add(len(suffixes))
        return share_prefix(text, suffixes, length)

    monkeypatch.setattr(substring_dedup, "share_prefix", share_prefix_spy)
    original = generate_prose(3000, "original")
    texts = [original, original, f"<{original[1000:1450]}>"]
    result_rows = remove_repeated_substrings(
        create_df(spark, enumerate(texts)), 400, report_length=200
    ).collect()
    assert [list(map(tuple, row.spans)) for row in sorted(result_rows)] == [
        [(0, len(original))]
    ] * 2 + [[(1, 451)]]
    assert 0 < sorted_suffix_count.value < len(original) / 5


def test_anchors_are_not_refiltered_within_short_repeats(spark, written_plans):
    passage = generate_prose(200, "passage")
    texts = [
        f"<{passage[:500]}>",
        f"[{passage[:500]}]",
        f"({passage[:399]})",
        f"{{{passage[100:500]}}}",
    ]
    documents = create_df(spark, enumerate(texts))
    result_rows = remove_repeated_substrings(
        documents, 400, report_length=200
    ).collect()
    assert [list(map(tuple, row.spans)) for row in sorted(result_rows)] == [
        [(1, 501)],
        [(1, 501)],
        [],
        [(1, 401)],
    ]
    assert sum("LeftSemi" in plan for plan in written_plans) == 1

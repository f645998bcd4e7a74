import random
import re

from pairsync.llm.license_scan import scan_licenses
from pairsync.llm.queries import license_report
from tests.llm import brute_force
from tests.llm.support import (
    assert_native_plan,
    assert_same_rows,
    create_df,
    edge_case_documents,
    generate_prose,
    read_sample_rows,
    write_corpus,
)


def test_phrase_stats_match_brute_force_and_templates_add_labels(
    spark, samples, tmp_path
):
    notices = {
        "Licensed under CC BY-NC 4.0. ALL rights\nreserved; cc by": (
            "cc-by,cc-by-nc,reserved",
            1.0,
        ),
        f"{generate_prose(40)}.\nReleased under the MIT License.": ("mit", 1.0),
        "Released under the NIT License.": ("", 0.0),
        "the MIT.\nLicense": ("", 0.0),
        " * Redistribution and use in source and object forms, with or\n * without modification, are permitted\n"
        " * provided that the following conditions are met:": ("bsd", 0.9),
    }
    rows = (
        [(500 + i, text) for i, text in enumerate(notices)] * 2
        + edge_case_documents()
        + read_sample_rows(samples)
    )
    report = license_report(spark, write_corpus(tmp_path, documents=rows))
    assert_native_plan(report)
    assert_same_rows(
        report, [(row[0], *brute_force.license_phrase_stats(row[1])) for row in rows]
    )
    labelled_df = report.filter("doc_id BETWEEN 500 AND 599").select(
        "doc_id", "labels", "score"
    )
    assert_same_rows(
        labelled_df,
        [(500 + i, *expected) for i, expected in enumerate(notices.values())] * 2,
    )


def test_candidate_filters_preserve_all_matching_blocks(spark):
    rng = random.Random(5)
    words = [*"abcde" * 8, ".\n", "\n\n", "\n"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(80)]
    templates = {
        f"t{i}": [" ".join(rng.choices("abcdef", k=rng.randint(1, 14)))]
        for i in range(25)
    }

    def get_bigrams(text):
        return set(
            zip(
                brute_force.normalized_words(text),
                brute_force.normalized_words(text)[1:],
            )
        )

    expected = [
        (
            doc_id,
            block_index,
            label,
            len(get_bigrams(block) & get_bigrams(template))
            / len(get_bigrams(template)),
        )
        for doc_id, text in enumerate(texts)
        for block_index, block in enumerate(re.split(r"\. *\n|\n[ .]*\n", text))
        for label, (template,) in templates.items()
        if get_bigrams(template)
        and 10 * len(get_bigrams(block) & get_bigrams(template))
        >= 7 * len(get_bigrams(template))
    ]
    scanned_df = scan_licenses(
        create_df(spark, enumerate(texts)), templates, threshold=0.7
    )
    assert len(expected) > 100
    assert_same_rows(scanned_df.selectExpr("doc_id", "inline(matches)"), expected)


def test_only_ascii_letters_are_lowercased(spark):
    documents = create_df(
        spark, [(1, "LICENCE école Libre"), (2, "licence École libre")]
    )
    scanned_df = scan_licenses(documents, {"x": ["licence école libre"]})
    assert {row.doc_id: len(row.matches) for row in scanned_df.collect()} == {
        1: 1,
        2: 0,
    }

import random

import pytest

from pairsync.llm.quality import QualityRule, assess_quality, filter_by_quality
from pairsync.llm.queries import quality_report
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


def test_counts_match_brute_force_without_shuffle(spark, samples, tmp_path):
    rng = random.Random(4)
    parts = ["a", "b", "😀", "#", " ", " ", "\n", "\r\n", "\v", " "]
    rows = [
        (1000 + i, "".join(rng.choices(parts, k=rng.randint(0, 300))))
        for i in range(200)
    ]
    rows += [
        (1, "a a a"),
        (2, "a a a a"),
        (3, generate_prose(49)),
        (4, generate_prose(50)),
        (5, "ab " * 20_000),
    ]
    rows += edge_case_documents() + read_sample_rows(samples)
    report = quality_report(spark, write_corpus(tmp_path, documents=rows))
    assert_native_plan(report)
    assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        report, [(row[0], *brute_force.quality_counts(row[1])) for row in rows]
    )
    assert report.filter("base_failed AND kept").isEmpty()


def test_each_rule_rejects_only_its_target_defect(spark):
    # Start from clean text and introduce one defect at a time.
    text = generate_prose(120)
    lines = [generate_prose(12, seed) for seed in range(10)]
    text_without_stop_words = " ".join(
        word for i, word in enumerate(text.split()) if i % 4
    )
    cases = [
        (text, "en", []),
        (None, None, ["n_words"]),
        (f"{text} {text}", "en", ["repeat_word_ratio"]),
        (f"{text} {'x' * 900}", "en", ["mean_word_length"]),
        (text_without_stop_words, "en", ["stop_word_ratio"]),
        (text_without_stop_words, None, ["stop_word_ratio"]),
        (text_without_stop_words, "fi", []),
        (f"{text} a{'#' * 20}", "en", ["symbol_ratio"]),
        (
            " ".join(map(str, range(100, 160))) + " " + text,
            "en",
            ["letterless_word_ratio"],
        ),
        (f"{text} {generate_prose(100, 1).upper()}", "en", ["capital_ratio"]),
        ("\nmenu\nhome\n".join(lines), "en", ["dup_line_ratio"]),
        ("\n".join(f" •{line}" for line in lines), "en", ["bullet_line_ratio"]),
        ("... \n".join(lines), "en", ["ellipsis_line_ratio"]),
    ]
    assessed_df = assess_quality(
        create_df(spark, [(i, text, lang) for i, (text, lang, _) in enumerate(cases)])
    )
    assert [(row.failed_rules, row.kept) for row in sorted(assessed_df.collect())] == [
        (failures, not failures) for _, _, failures in cases
    ]


def test_custom_rules_replace_defaults_but_not_base_rules(spark):
    documents = create_df(
        spark,
        [
            (1, generate_prose(40)),
            (2, generate_prose(60).upper()),
            (3, generate_prose(61)),
        ],
    )
    assert_same_rows(
        filter_by_quality(documents, [QualityRule("n_words", maximum=60)]), [(2,)]
    )
    with pytest.raises(ValueError, match="unknown metric"):
        assess_quality(documents, [QualityRule("charm", minimum=1)])


def test_filter_returns_passing_rows_unchanged(spark):
    documents = create_df(spark, edge_case_documents())
    expected = [
        tuple(row) for row in documents.collect() if len((row.text or "").split()) >= 50
    ]
    assert_same_rows(filter_by_quality(documents), expected)


def test_filter_decisions_match_quality_labels(spark, samples):
    labels = spark.read.parquet(f"{samples}/sf0.01/labels.parquet")
    assessed_df = (
        quality_report(spark, f"{samples}/sf0.01")
        .filter("n_words >= 50")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        assessed_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05

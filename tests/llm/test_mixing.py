import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from pairsync.llm.mixing import (
    DEFAULT_MARGINS,
    Margin,
    RakingConvergenceError,
    sample_copy_counts,
    compute_sampling_rates,
    with_topic_and_length,
)
from pairsync.llm.queries import mixture_report
from tests.llm.support import (
    arrow_table,
    assert_native_plan,
    assert_same_rows,
    create_df,
    edge_case_documents,
    generate_prose,
)

SCHEMA = "doc_id long, source string, lang string, n_tokens long"


def test_rates_match_reference_raking_and_sample_meets_targets(spark):
    rng, rows = random.Random(7), []
    for doc_id in range(20_000):
        source = rng.choices("abc", [6, 3, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                rng.choices("xy", [3, 2 + (source == "a")])[0],
                rng.randint(50, 150),
            )
        )
    tokens = np.array(
        [
            [sum(row[3] for row in rows if row[1:3] == (s, lang)) for lang in "xy"]
            for s in "abc"
        ]
    )
    source_targets = np.array([0.2, 0.5, 0.3])
    lang_targets = np.sqrt(tokens.sum(0)) / np.sqrt(tokens.sum(0)).sum()
    weights = tokens.astype(float)
    budget = 0.5 * tokens.sum()
    for _ in range(100):
        weights *= (budget * source_targets / weights.sum(1))[:, None]
        weights *= budget * lang_targets / weights.sum(0)

    documents = spark.createDataFrame(rows, SCHEMA)
    margins = [
        Margin("source", {"a": 2, "b": 5, "c": 3, "absent": 9}),
        Margin("lang", exponent=0.5),
    ]
    rates = compute_sampling_rates(documents, margins)
    assert [row.rate for row in sorted(rates.collect())] == pytest.approx(
        (weights / tokens).ravel(), rel=1e-4
    )
    sampled_pdf = sample_copy_counts(documents, rates, margins).toPandas()
    mixture_pdf = sampled_pdf.assign(tokens=sampled_pdf.n_tokens * sampled_pdf.copies)
    assert sampled_pdf.copies.max() == 2
    assert list(mixture_pdf.groupby("source").tokens.sum() / budget) == pytest.approx(
        source_targets, abs=0.01
    )
    assert list(mixture_pdf.groupby("lang").tokens.sum() / budget) == pytest.approx(
        lang_targets, abs=0.015
    )
    repartitioned_sample_df = sample_copy_counts(
        documents.repartition(3), rates, margins
    ).select("doc_id", "copies")
    assert_same_rows(
        repartitioned_sample_df, zip(sampled_pdf.doc_id, sampled_pdf.copies)
    )


def test_conflicting_margins_satisfy_last_margin_and_exclude_unlisted_values(
    spark, caplog
):
    documents = spark.createDataFrame(
        [(1, "a", "x", 100), (2, None, "y", 100), (3, "unlisted", "y", 200)], SCHEMA
    )
    rates = compute_sampling_rates(
        documents, [Margin("source", {"a": 9, "": 1}), Margin("lang", {"x": 1, "y": 3})]
    )
    assert {row.cell[0]: row.rate for row in rates.collect()} == pytest.approx(
        {"a": 0.5, "": 1.5}
    )
    assert "cannot all be met" in caplog.text


def test_samples_nothing_when_no_value_has_a_weight(spark):
    documents = spark.createDataFrame([(1, "a", "x", 100)], SCHEMA)
    margins = [Margin("source", {"absent": 1})]
    assert_same_rows(
        sample_copy_counts(
            documents, compute_sampling_rates(documents, margins), margins
        ).select("rate", "copies"),
        [(0, 0)],
    )


def test_raises_when_raking_does_not_converge(spark):
    documents = spark.createDataFrame(
        [(1, "a", "x", 900), (2, "a", "y", 10), (3, "b", "y", 500)], SCHEMA
    )
    with pytest.raises(RakingConvergenceError, match="not settled after 1 sweeps"):
        compute_sampling_rates(
            documents,
            [Margin("source", exponent=0), Margin("lang", {"x": 2, "y": 3})],
            max_sweeps=1,
        )


def test_infers_topics_across_languages_and_preserves_existing_topics(spark):
    rng = random.Random(1)

    def generate_text(doc_id):
        subject_words, language_words = (
            generate_prose(12, seed).split() for seed in (doc_id % 3, "xy"[doc_id % 2])
        )
        return " ".join(rng.choices(subject_words + language_words, k=300))

    documents = create_df(
        spark,
        [(doc_id, generate_text(doc_id), "xy"[doc_id % 2]) for doc_id in range(120)],
    )
    result_rows = with_topic_and_length(documents.drop("topic")).collect()
    topic_subject_pairs = {(row.topic, row.doc_id % 3) for row in result_rows}
    assert len(topic_subject_pairs) == len(dict(topic_subject_pairs)) >= 3 and {
        row.n_tokens for row in result_rows
    } == {300}
    assert len({(row.topic, row.lang) for row in result_rows}) > len(
        topic_subject_pairs
    )

    prelabelled_df = documents.selectExpr(
        "doc_id", "text", "'sport' AS topic", "999 AS n_tokens"
    )
    assert_same_rows(
        with_topic_and_length(prelabelled_df).select("topic", "n_tokens"),
        [("sport", 999)] * 120,
    )


def test_report_matches_reference_raking_with_three_margins(spark, samples):
    report_pdf = (
        mixture_report(spark, f"{samples}/sf0.01").where("n_tokens > 0").toPandas()
    )
    weights = report_pdf.n_tokens.astype(float)
    budget = report_pdf.n_tokens.sum() / 2
    for _ in range(200):
        for margin in DEFAULT_MARGINS:
            levels = report_pdf[margin.column].astype(str)
            shares = report_pdf.n_tokens.groupby(levels).sum() ** margin.exponent
            weights *= levels.map(
                budget * shares / shares.sum() / weights.groupby(levels).sum()
            )
    assert report_pdf.topic.nunique() == 8
    assert list(report_pdf.rate) == pytest.approx(
        list(weights / report_pdf.n_tokens), rel=0.01
    )


@pytest.mark.parametrize("has_topics", [True, False])
def test_assigns_sampling_rate_to_every_edge_case_row(spark, tmp_path, has_topics):
    pq.write_table(
        arrow_table("documents", edge_case_documents(), clashing=has_topics),
        tmp_path / "documents.parquet",
    )
    report = mixture_report(spark, str(tmp_path))
    assert_native_plan(report)
    rows = report.collect()
    assert len(rows) == len(edge_case_documents()) and all(
        (row.rate > 0) == (row.n_tokens > 0) for row in rows
    )
    assert sum(row.rate * row.n_tokens for row in rows) == pytest.approx(
        sum(row.n_tokens for row in rows) / 2
    )
    if has_topics:
        assert [row.rate for row in rows] == pytest.approx(
            [0.5 if row.n_tokens else 0 for row in rows]
        )

import inspect
import json
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from pairsync.llm import queries
from pairsync.llm.corpus import store
from tests.llm.support import edge_case_documents, generate_prose, write_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The token is a dummy value, not a real credential.
    benchmark_item = generate_prose(20, "item")
    secret = "0123456789abcdef" * 2
    rows = [
        (i, generate_prose(150, i), "en", "web" if i % 4 else "books")
        for i in range(10, 90)
    ]
    rows += [
        (1, "buy now " * 60),
        (100, generate_prose(150, 10) + " again"),
        (3, f"{generate_prose(90, 3)} {benchmark_item}"),
    ]
    rows += [(4, f"{generate_prose(90, 4)} token={secret}"), *edge_case_documents()]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_item)])

    docs, removed_ids = queries.read_corpus_table(spark, data_dir), {}
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, store(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        removed_ids[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        }
    assert removed_ids == {
        "quality_rules": {1, None, *range(9000, 9007)},
        "ngram_jaccard_join": {100, 9050},
        "benchmark_decontamination": {3},
        "secret_scans": set(),
    }
    assert (
        docs.filter("doc_id = 4").first().text
        == f"{generate_prose(90, 4)} token=[REDACTED]"
    )

    mixture_rows = corpus_pipeline.STAGES[-1][1](
        spark, docs.filter("doc_id BETWEEN 10 AND 89"), data_dir
    ).collect()
    rates = {row.source: row.rate for row in mixture_rows}
    assert 20 < len(mixture_rows) < 60 and rates["books"] > 0.5 > rates["web"]


def test_pipeline_runs_end_to_end_with_custom_weights(
    spark, samples, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda master: spark)
    path_args = ["--data", f"{samples}/sf0.01", "--output", str(tmp_path)]
    corpus_pipeline.main([*path_args, "--weights", '{"lang": {"en": 1, "de": 1}}'])
    stages = list(map(json.loads, capsys.readouterr().out.splitlines()))
    counts = [stage["documents"] for stage in stages]
    assert 1000 > counts[0] > counts[1] > counts[2] == counts[3] > counts[4] > 100
    tokens_df = spark.read.parquet(stages[-1]["path"]).selectExpr(
        "lang", "n_tokens * copies AS tokens"
    )
    tokens_by_lang = dict(tokens_df.groupBy("lang").sum().collect())
    assert tokens_by_lang.keys() == {"en", "de"} and tokens_by_lang[
        "en"
    ] == pytest.approx(tokens_by_lang["de"], rel=0.35)


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    data_dir = write_corpus(
        tmp_path / "data", documents=[(i, generate_prose(5, i)) for i in range(10)]
    )
    args = ["--data", data_dir, "--output", str(tmp_path / "output")]
    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda master: spark)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            even_stage,
            make_filter_stage("low", "assert_true(doc_id < 5, 'broken') IS NULL"),
        ],
    )
    with pytest.raises(Exception, match="broken"):
        corpus_pipeline.main(args)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [even_stage, make_filter_stage("low", "doc_id < 5")]
    )
    corpus_pipeline.main(args)

    first_summary, rerun_summary, last_summary = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert started_stages == ["even", "low", "low"] and first_summary == rerun_summary
    assert (first_summary["documents"], last_summary["documents"]) == (5, 3)
    assert (
        spark.read.parquet(last_summary["path"]).dtypes
        == queries.read_corpus_table(spark, data_dir).dtypes
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    reports = [
        query
        for _, query in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
    ]
    assert len(reports) == 13
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(
                lambda query: query(spark, data_dir).collect(),
                [corpus_pipeline.run, *reports],
            )
        )

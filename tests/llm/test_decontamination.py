import random

from pairsync.llm.decontamination import (
    drop_contaminated,
    find_contaminated_passages,
    measure_contamination,
)
from pairsync.llm.positional_index import build_index
from pairsync.llm.queries import contamination_report
from tests.llm import brute_force
from tests.llm.support import (
    assert_same_rows,
    create_df,
    edge_case_documents,
    generate_prose,
    read_sample_rows,
    write_corpus,
)

BENCHMARK_ITEM = generate_prose(14, "item")


def test_report_matches_brute_force(spark, samples, tmp_path):
    words = BENCHMARK_ITEM.split()
    benchmark = [
        (900, BENCHMARK_ITEM),
        (1000, BENCHMARK_ITEM),
        (900, "TWO words"),
        (None, "one"),
        (901, None),
        (902, "!"),
        (903, "ünï"),
    ]
    benchmark += read_sample_rows(samples, "benchmark")
    rows = [
        (1, ", ".join(words).upper()),
        (2, " ".join(words[:9])),
        (3, "x"),
        (4, " ".join(words[9:])),
        (5, BENCHMARK_ITEM * 3),
    ]
    rows += edge_case_documents() + read_sample_rows(samples)
    report = contamination_report(
        spark, write_corpus(tmp_path, documents=rows, benchmark=benchmark)
    )
    assert_same_rows(
        report,
        [(row[0], *brute_force.contamination_stats(row[1], benchmark)) for row in rows],
    )


def test_frequent_words_across_segments_and_blocks_match_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (i, " ".join(rng.choices("abcde", k=rng.randint(0, 25)))) for i in range(120)
    ]
    benchmark = [
        (i, " ".join(rng.choices("abcdef", k=rng.randint(3, 8)))) for i in range(25)
    ]
    index = build_index(create_df(spark, rows), segment_bytes=300)
    contamination_df = measure_contamination(
        index,
        create_df(spark, benchmark, "benchmark"),
        window=5,
        slop=2,
        block_bytes=1000,
    )
    stats_by_id = {row.doc_id: row for row in contamination_df.collect()}

    def find_matching_items(text, slop):
        return {
            item_id
            for item_id, item in benchmark
            for window in brute_force.windows(item.split(), 5)
            if brute_force.has_fuzzy_match(window, text.split(), slop)
        }

    assert any(row.near_items for row in stats_by_id.values())
    for doc_id, text in rows:
        assert (
            stats_by_id[doc_id].n_hit
            == brute_force.contamination_stats(text, benchmark, 5)[1]
        )
        assert stats_by_id[doc_id]["items"] == sorted(find_matching_items(text, 0))
        assert stats_by_id[doc_id].near_items == sorted(
            find_matching_items(text, 2) - find_matching_items(text, 0)
        )


def test_finds_exact_and_fuzzy_passages_in_persisted_index(spark, tmp_path):
    build_index(
        create_df(spark, [(1, "x a b c d y"), (2, "a b x c"), (3, "c b a")]),
        str(tmp_path / "index"),
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    passages = find_contaminated_passages(
        index, create_df(spark, [(7, "a b c d")], "benchmark"), window=3, slop=1
    )
    assert_same_rows(passages, [(1, 7, 1, 4, True), (2, 7, 0, 3, False)])


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [(1, generate_prose(60)), *edge_case_documents()]
    documents = create_df(
        spark,
        [
            (1, f"{generate_prose(20)} {BENCHMARK_ITEM}"),
            (None, BENCHMARK_ITEM),
            (2, BENCHMARK_ITEM),
            (2, BENCHMARK_ITEM),
            *clean_rows,
        ],
    )
    decontaminated_df = drop_contaminated(
        documents, create_df(spark, [(1, BENCHMARK_ITEM)], "benchmark")
    )
    assert_same_rows(
        decontaminated_df, map(tuple, create_df(spark, clean_rows).collect())
    )


def test_empty_benchmark_reports_no_contamination(spark, tmp_path):
    report = contamination_report(spark, write_corpus(tmp_path, documents=[(1, "a b")]))
    assert_same_rows(report, [(1, 2, 0, 0, brute_force.sha256(""), False, 0)])

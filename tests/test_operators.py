"""Test the generic operators against brute-force results, including low limits that force many partitions."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    lower,
)

from pairsync.operators import merge, ordered
from pairsync.operators.asof import join_as_of_day
from pairsync.operators.graph import connected_components, find_nearest_seeds
from pairsync.operators.isotonic import fit_isotonic_rates
from pairsync.operators.joins import broadcast_if_small, lookup, build_key_prefilter
from pairsync.operators.newest import (
    first_per_key,
    last_per_key,
    filter_latest_partitions,
)
from pairsync.operators.similarity import _blocking_keys, set_id, set_similarity_join
from tests.support import collect_sorted_rows


@pytest.fixture
def skewed_rows():
    """Return (key, id, value) rows with a null key and a hot key that holds about half of the rows."""
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None, "a", "b", "c", "d"]
    rows = [
        (rng.choice(keys), row_id, rng.choice([1, 2, 3, 8, 9, None]))
        for row_id in range(300)
    ]
    return rng.sample(rows, len(rows)) + [("hot", None, 5), ("alone", 999, 1)]


def group_rows(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: -1 if row[1] is None else row[1]):
        groups[row[0]].append(row)
    return groups.values()


def test_lookup_matches_null_keys_only_with_nulls_equal(spark):
    df = spark.createDataFrame(
        [(1, "A"), (1, None), (2, "a")], "number int, name string"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a", "x"), (1, None, "y")], "id bigint, lower string, found string"
    )
    join_keys = {"id": "number", "lower": lower("name")}
    assert collect_sorted_rows(lookup(df, lookup_df, join_keys)) == [
        (1, "A", "x"),
        (1, None, None),
        (2, "a", None),
    ]
    assert collect_sorted_rows(
        lookup(df, lookup_df, join_keys, "inner", nulls_equal=True)
    ) == [(1, "A", "x"), (1, None, "y")]
    assert collect_sorted_rows(lookup(df, lookup_df, join_keys, "left_anti")) == [
        (1, None),
        (2, "a"),
    ]


def test_only_small_tables_are_broadcast(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert collect_sorted_rows(
        broadcast_if_small(df, max_rows=10)
    ) == collect_sorted_rows(df)


def test_key_prefilter_applies_only_within_row_limit(spark):
    keys_df = spark.range(3).selectExpr("int(id) AS half")
    lookup_df = spark.range(10)
    join_keys = {"id": col("half") * 2}
    assert collect_sorted_rows(
        build_key_prefilter(keys_df, max_rows=3)(lookup_df, join_keys)
    ) == [(0,), (2,), (4,)]
    assert collect_sorted_rows(
        build_key_prefilter(keys_df, max_pushed=2)(lookup_df, join_keys)
    ) == [(0,), (2,), (4,)]
    assert build_key_prefilter(keys_df, max_rows=2)(lookup_df, join_keys) is lookup_df


def test_first_and_last_per_key_return_whole_rows(spark, skewed_rows):
    df = spark.createDataFrame(skewed_rows, "key string, id int, value int")
    assert set(collect_sorted_rows(first_per_key(df, ["key"], ["id"]))) == {
        group[0] for group in group_rows(skewed_rows)
    }
    last_df = last_per_key(df, ["key"], ["id"], rows=count("*"))
    assert set(collect_sorted_rows(last_df)) == {
        (*group[-1], len(group)) for group in group_rows(skewed_rows)
    }


@pytest.mark.parametrize("max_owners", [1, 100])
def test_filter_latest_partitions_compares_lexicographically(spark, max_owners):
    rows = [
        ("a", "12", "30"),
        ("a", "12", "9"),
        ("a", "12", "9"),
        ("b", "12", "30"),
        ("b", "01", "9"),
    ]
    df = spark.createDataFrame(rows, "owner string, month string, day string")
    assert (
        collect_sorted_rows(
            filter_latest_partitions(df, "owner", ["month", "day"], max_owners)
        )
        == rows[1:4]
    )


@pytest.mark.parametrize("slices", [None, 23])
def test_row_numbers(spark, skewed_rows, slices):
    df = spark.createDataFrame(skewed_rows, "key string, id int, value int")
    expected = {
        (*row, number, len(group))
        for group in group_rows(skewed_rows)
        for number, row in enumerate(group, 1)
    }
    assert Counter(
        collect_sorted_rows(ordered.row_numbers(df, ["key"], ["id"], slices))
    ) == Counter(expected)


def test_row_numbers_without_keys(spark):
    numbered_df = ordered.row_numbers(spark.range(100, 0, -2), [], ["id"], slices=7)
    assert collect_sorted_rows(numbered_df) == [
        (2 * number, number, 50) for number in range(1, 51)
    ]


@pytest.mark.parametrize("slices", [None, 23])
def test_with_adjacent_rows(spark, skewed_rows, slices):
    df = spark.createDataFrame(skewed_rows, "key string, id int, value int")
    result_df = ordered.with_adjacent_rows(df, ["key"], ["id"], ["value"], slices)
    expected = {}
    for group in group_rows(skewed_rows):
        values = [None, *({"value": row[2]} for row in group), None]
        expected |= {
            row[1]: (lag, lead) for row, lag, lead in zip(group, values, values[2:])
        }
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(result_df, "id", "previous", "next")
    } == expected


def test_middle_values(spark, skewed_rows):
    non_null_rows = [row for row in skewed_rows if row[2]] + [
        ("even", 0, 1),
        ("even", 0, 4),
    ]
    counts_df = (
        spark.createDataFrame(non_null_rows, "key string, id int, value int")
        .groupBy("key", "value")
        .count()
    )
    groups = {
        group[0][0]: [row[2] for row in group] for group in group_rows(non_null_rows)
    }
    assert set(
        collect_sorted_rows(
            ordered.middle_values(counts_df, ["key"], "value", slices=11)
        )
    ) == {
        (
            key,
            statistics.median_low(values),
            statistics.median_high(values),
            len(values),
        )
        for key, values in groups.items()
    }


def test_updates_distinguish_null_from_unset(spark):
    target_df = spark.createDataFrame(
        [(1, "a", 1), (2, "b", 2), (3, "c", 3)], "id int, name string, size int"
    )
    source_df = spark.createDataFrame(
        [(1, None), (9, "unknown")], "id int, name string"
    )
    assert collect_sorted_rows(merge.update_rows(target_df, source_df, "id")) == [
        (1, None, 1),
        (2, "b", 2),
        (3, "c", 3),
    ]

    writes = [(1, 1, {"name": "x", "size": "7"}), (1, 2, {"name": None}), (2, 1, {})]
    updates_df = spark.createDataFrame(
        writes, "id int, at int, written map<string,string>"
    )
    result_df = merge.update_cells(
        target_df, merge.last_writes(updates_df, "id", ["at"]), "id", ["name", "size"]
    )
    assert collect_sorted_rows(result_df) == [(1, None, 7), (2, "b", 2), (3, "c", 3)]


def test_join_as_of_day(spark):
    def day(offset):
        return date(2025, 1, 1) + timedelta(offset)

    history_df = spark.createDataFrame(
        [("a", day(2), "old"), ("a", day(5), "new")],
        "key string, day date, state string",
    )
    rows = [
        (1, "a", day(1)),
        (2, "a", day(2)),
        (3, "a", day(4)),
        (4, "a", day(9)),
        (5, "a", None),
        (6, None, day(9)),
    ]
    result_df = join_as_of_day(
        spark.createDataFrame(rows, "id int, name string, on date"),
        history_df,
        {"key": "name"},
        "on",
    )
    assert collect_sorted_rows(result_df, "id", "then", "now") == [
        (1, None, "new"),
        (2, "old", "new"),
        (3, "old", "new"),
        (4, "new", "new"),
        (5, None, "new"),
        (6, None, None),
    ]


def shortest_distances(start, adjacency):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    return adjacency


@pytest.mark.parametrize("task_capacity", [1, 1000])
def test_connected_components(spark, configured, task_capacity):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": str(task_capacity)})
    rng = random.Random(5)
    chain = rng.sample(range(2**60, 2**60 + 60), 60)
    star = [(500, leaf) for leaf in range(480, 520)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *star,
        *((rng.randrange(-40, 40), rng.randrange(40)) for _ in range(45)),
    ]
    adjacency = build_adjacency_list(edges)
    root_by_node = {
        node: min(shortest_distances(node, adjacency)) for node in list(adjacency)
    }
    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), task_capacity
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in root_by_node.items() if node != root
    )


@pytest.mark.parametrize("task_capacity", [12, 10_000])
def test_find_nearest_seeds(spark, task_capacity):
    rng = random.Random(8)
    ring = [(node, 100 + (node + step) % 9) for node in range(9) for step in (0, 1)]
    edges = [
        *ring,
        *((node, 100) for node in range(10, 16)),
        (20, 200),
        (21, 200),
        (30, 300),
        (31, 300),
    ]
    seed_labels = [
        (0, "a"),
        (4, "a"),
        (11, "b"),
        (12, "b"),
        (5, "c"),
        (20, "a"),
        (77, "a"),
    ]
    seeds = [(node, label, rng.choice("zyxéZ")) for node, label in seed_labels]
    adjacency = build_adjacency_list(edges)
    expected = []
    for node, label in itertools.product({node for node, _ in edges}, "abc"):
        distances = shortest_distances(node, adjacency)
        candidates = [
            (distances[seed] // 2, value)
            for seed, seed_label, value in seeds
            if seed_label == label and seed in distances
        ]
        if candidates and min(candidates)[0]:
            expected.append((node, label, *min(candidates)[::-1]))
    edges_df = spark.createDataFrame(edges, "node bigint, group bigint")
    seeds_df = spark.createDataFrame(seeds, "node bigint, label string, value string")
    assert collect_sorted_rows(
        find_nearest_seeds(
            edges_df, seeds_df, connected_components(edges_df), task_capacity
        )
    ) == sorted(expected)


@pytest.mark.parametrize("max_points", [3, 1000])
def test_isotonic_rates_match_min_max_formula(spark, configured, max_points):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng = random.Random(2)
    series = {
        "noisy": [
            (rng.randint(0, trials), trials)
            for trials in rng.choices(range(1, 6), k=40)
        ],
        "rising": [(hits, 9) for hits in range(10)],
        "falling": [(1, 1)] * 20 + [(0, 50)],
        "single": [(0, 1)],
    }

    def pooled_rate(points):
        return sum(hits for hits, _ in points) / sum(trials for _, trials in points)

    rows, expected = [], []
    for key, points in sorted(series.items()):
        for i, point in enumerate(points):
            rows.append((key, i / 10, *point))
            ends = range(i + 1, len(points) + 1)
            expected.append(
                max(
                    min(pooled_rate(points[start:end]) for end in ends)
                    for start in range(i + 1)
                )
            )
    df = spark.createDataFrame(
        rows, "key string, position double, hits bigint, trials bigint"
    )
    assert [
        row[-1] for row in collect_sorted_rows(fit_isotonic_rates(df, max_points))
    ] == pytest.approx(expected)


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(9, 10)])
def test_set_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(4)
    vocabulary = [f"w{number}" for number in range(150)]
    base_sets = [
        rng.sample(vocabulary, size)
        for size in (3, 4, 5, 7, 10, 13, 15, 17, 20, 21, 24, 29, 40, 60, 95) * 2
    ]

    def perturb(words):
        subset = rng.sample(words, max(3, len(words) - rng.randint(0, len(words) // 3)))
        return frozenset(subset + rng.sample(vocabulary, rng.randint(0, 2)))

    left, right = (
        {perturb(words) for words in base_sets for _ in range(14)} for _ in range(2)
    )
    dfs = [
        spark.createDataFrame(
            [(sorted(words),) for words in side] * 2, "words array<string>"
        ).select(
            "words",
            set_id("words").alias("set_id"),
            explode(lit(["shared", side_scope])).alias("scope"),
        )
        for side, side_scope in ((left, "left"), (right, "right"))
    ]
    sets_by_id = {
        key: frozenset(words) for df in dfs for words, key, _ in collect_sorted_rows(df)
    }
    actual = [
        (sets_by_id[a], sets_by_id[b], jaccard)
        for a, b, _, jaccard in collect_sorted_rows(
            set_similarity_join(*dfs, threshold)
        )
    ]
    pairs = [(a, b, Fraction(len(a & b), len(a | b))) for a in left for b in right]
    expected = [
        (a, b, float(jaccard)) for a, b, jaccard in pairs if jaccard >= threshold
    ]
    assert Counter(actual) == Counter(expected) and len(expected) > 50


def test_large_sets_with_one_common_word_share_no_blocking_key(spark):
    sets_df = spark.range(1, 51).selectExpr(
        "concat(array(0L), sequence(1000 * id, 1000 * id + 14 + 10 * id)) AS ranked"
    )
    keys_df = sets_df.select(
        F.size("ranked").alias("size"), inline(_blocking_keys(Fraction(7, 10)))
    )
    assert (
        keys_df.groupBy("key")
        .agg(count_distinct("size").alias("sets"))
        .filter("sets > 1")
        .isEmpty()
    )
    assert keys_df.groupBy("size").count().filter("count > 5 * size").isEmpty()


def test_set_similarity_join_rejects_unsupported_threshold(spark):
    with pytest.raises(ValueError):
        set_similarity_join(spark.range(0), spark.range(0), Fraction(1, 2))

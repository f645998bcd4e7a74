"""Tests for input tables, CSV I/O, scratch storage and warehouse transactions."""

import gzip
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from pairsync.functions.columns import is_in
from pairsync.sources import scratch
from pairsync.sources.csv_files import read_csv, write_csv, write_ragged_csv
from pairsync.sources.named_files import write_named_files
from pairsync.sources.schemas import INPUT_TABLES, SchemaError, check_schema
from pairsync.sources.storage import (
    is_valid_partition_value,
    partition_value_error,
    folder_name,
    partition_dir_name_expr,
)
from pairsync.sources.tables import read_table
from pairsync.sources.warehouse import MAX_UPSERTS, ConcurrentCommitError, Warehouse
from tests.support import (
    crawl,
    csv_files,
    local_path,
    create_warehouse,
    collect_sorted_rows,
    table,
)


def test_declared_schemas_match_sample_data(spark, samples):
    for name, expected_schema in INPUT_TABLES.items():
        check_schema(
            spark.read.parquet(f"{samples}/sf0.001/{name}.parquet").schema,
            expected_schema,
        )


def test_check_schema_reports_missing_and_unexpected_columns(spark):
    invalid_df = table(spark, "brand_master", []).withColumn("brand", lit(1))
    with pytest.raises(
        SchemaError, match="missing.*brand:string.*unexpected.*brand:int"
    ):
        check_schema(invalid_df.schema, INPUT_TABLES["brand_master"])


def test_read_table_preserves_partition_leading_zeros_and_extra_columns(
    spark, tmp_path
):
    feed_df = table(spark, "pricing_feed", [crawl(1)]).withColumn("extra", lit("kept"))
    feed_df.write.partitionBy("client", "feed_month").parquet(
        f"{tmp_path}/pricing_feed.parquet"
    )
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "pricing_feed"), "feed_month", "extra"
    ) == [("01", "kept")]


CSV_TEXT = st.text(
    st.sampled_from('",\\\r\n\t #\x00') | st.characters(codec="utf-8"), max_size=8
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CSV_TEXT, CSV_TEXT), min_size=60, max_size=60))
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, pairs):
    rows = [
        (left, row_id, right)
        for row_id, (left, right) in enumerate([*pairs, ("x" * 100_000, None)])
    ]
    df = spark.createDataFrame(rows, "a string, id int, b string")
    path = f"{tmp_path_factory.mktemp('csv')}/out"
    write_csv(df, path)
    result_df = read_csv(spark, [path], df.schema.toDDL(), path)
    assert set(collect_sorted_rows(result_df)) == {
        (a or None, n, b or None) for a, n, b in rows
    }
    assert sorted(csv_files(path)["."][1:]) == sorted(
        [a, str(n), b or ""] for a, n, b in rows
    )


def test_ragged_csv_files_start_with_their_own_header(spark, tmp_path):
    rows = [
        ("one", 2, ["a", "A"], ["x,y", None]),
        ("one", None, ["a", "A"], ["first", "\tz"]),
        ("two", 1, ["b", "c"], ["1", "2"]),
        ("three", 1, ["d", "e", "f"], ["1\r\n", '"', "\\ é\0"]),
    ]
    df = spark.createDataFrame(
        rows, "file string, id int, headings array<string>, cells array<string>"
    )
    write_ragged_csv(df, f"{tmp_path}/out", ["file"], "id")
    assert csv_files(f"{tmp_path}/out") == {
        "file=one": [["a", "A"], ["first", "\tz"], ["x,y", ""]],
        "file=two": [["b", "c"], ["1", "2"]],
        "file=three": [["d", "e", "f"], ["1\r\n", '"', "\\ é\0"]],
    }


def test_large_partition_is_split_into_files_with_headers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pairsync.sources.csv_files.ROWS_PER_FILE", 100)
    df = spark.range(500).selectExpr(
        "'big' AS file", "id", "array('id') AS headings", "array(string(id)) AS cells"
    )
    write_ragged_csv(df, f"{tmp_path}/out", ["file"], "id")
    files = [path.read_text().split() for path in tmp_path.glob("out/file=big/*.csv")]
    assert all(lines[0] == "id" and len(lines) <= 100 for lines in files)
    assert sorted(int(line) for lines in files for line in lines[1:]) == list(
        range(500)
    )


def test_write_named_files_resumes_after_partial_failure(spark, tmp_path, configured):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [
        ("a b/%2F/one.csv", "1"),
        (None, "é"),
        ("a b/%2F/one.csv", "3"),
        *[("empty.csv", "")] * 2,
    ]
    rows += [("two.csv.gz", "4"), (None, "5"), (None, "6"), ("two.csv.gz", "")]
    chunks_df, root = (
        spark.createDataFrame(rows, "name string, content string").coalesce(1),
        tmp_path / "odd: #root%20",
    )
    with pytest.raises(PythonException, match="break off"):
        write_named_files(chunks_df.limit(7), str(root))
    stat_before_retry = (root / "a b/%2F/one.csv").stat()
    assert not (root / "two.csv.gz").exists()

    write_named_files(chunks_df, str(root))
    contents = {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("[!.]*")
        if path.is_file()
    }
    assert gzip.decompress(contents.pop("two.csv.gz")) == b"456"
    assert contents == {"a b/%2F/one.csv": "1é3".encode(), "empty.csv": b""}
    assert (root / "a b/%2F/one.csv").stat().st_ino == stat_before_retry.st_ino


def test_partition_dir_names_and_literals_match_between_python_and_spark(spark):
    values = [
        "",
        "plain",
        "é😀\\u0041",
        "${spark.master}",
        "x" * 300,
        *(f"a{chr(code)}b" for code in range(128)),
    ]
    value, df = col("value"), spark.createDataFrame(
        [(value,) for value in values], "value string"
    )
    result_df = df.filter(is_in("value", values)).select(
        value, partition_dir_name_expr("c", value), partition_value_error("c", value)
    )
    assert {
        text: (name, error is None) for text, name, error in result_df.collect()
    } == {
        text: (folder_name("c", text), is_valid_partition_value("c", text))
        for text in values
    }


def fake_session(master, **conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_requires_explicit_checkpoint_dir():
    assert (
        scratch.get_checkpoint_dir(
            fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:/shared"})
        )
        == "hdfs:/shared"
    )
    assert scratch.get_checkpoint_dir(fake_session("local[2]"))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError):
            scratch.get_checkpoint_dir(fake_session(master))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_path = local_path(scratch.materialize(spark.range(3)).inputFiles()[0])
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


@pytest.fixture
def warehouse(spark, tmp_path):
    return create_warehouse(spark, tmp_path, brand_master=[{"brand": "input"}])


def create_brands_df(spark, *names):
    return table(spark, "brand_master", [{"brand": name} for name in names])


def test_uncommitted_writes_are_invisible_and_old_versions_remain_readable(
    spark, warehouse
):
    for name in ("one", "two", "three"):
        before = collect_sorted_rows(warehouse.read("brand_master"), "brand")
        with warehouse.transaction() as transaction:
            transaction.replace("brand_master", create_brands_df(spark, name))
            assert (
                collect_sorted_rows(warehouse.reopened().read("brand_master"), "brand")
                == before
            )
    assert warehouse.reopened().version == 3
    for version, name in enumerate(("input", "one", "two", "three")):
        snapshot = Warehouse(spark, warehouse.data_dir, warehouse.root, version)
        assert collect_sorted_rows(snapshot.read("brand_master"), "brand") == [(name,)]


def test_failed_transaction_rolls_back(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        transaction.replace("brand_master", create_brands_df(spark, "lost"))
        transaction.set_mark("progress", 1 / 0)
    assert collect_sorted_rows(warehouse.reopened().read("brand_master"), "brand") == [
        ("input",)
    ]


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    other_writer = warehouse.reopened()
    with pytest.raises(ConcurrentCommitError), warehouse.transaction() as slow_txn:
        slow_txn.replace("brand_master", create_brands_df(spark, "slow"))
        with other_writer.transaction() as fast_txn:
            fast_txn.replace("brand_master", create_brands_df(spark, "fast"))
    assert collect_sorted_rows(warehouse.reopened().read("brand_master"), "brand") == [
        ("fast",)
    ]


def test_concurrent_transactions_on_different_tables_commit(spark, warehouse):
    other_writer = warehouse.reopened()
    with warehouse.transaction() as slow_txn:
        slow_txn.replace("brand_master", create_brands_df(spark, "slow"))
        for name in ("one", "two"):
            with other_writer.transaction() as fast_txn:
                fast_txn.append("log", create_brands_df(spark, name))
    other_writer.refresh()
    assert other_writer.version == warehouse.version == 3
    assert collect_sorted_rows(
        other_writer.read("brand_master").union(other_writer.read("log")), "brand"
    ) == [("one",), ("slow",), ("two",)]


def test_append_preserves_input_rows(spark, warehouse):
    for name in ("one", "two"):
        with warehouse.transaction() as transaction:
            transaction.append("brand_master", create_brands_df(spark, name))
    assert collect_sorted_rows(warehouse.read("brand_master"), "brand") == [
        ("input",),
        ("one",),
        ("two",),
    ]
    assert collect_sorted_rows(warehouse.read_since("brand_master", 1), "brand") == [
        ("two",)
    ]
    assert collect_sorted_rows(warehouse.read_since("brand_master", 2)) == []


def test_upserts_keep_latest_row_per_key_and_are_compacted(spark, warehouse):
    expected = {}
    for step in range(MAX_UPSERTS + 2):
        key = "first" if step == 0 else [None, "a", "b"][step % 3]
        expected[key] = step
        df = spark.range(1, numPartitions=1).select(
            lit(key).cast("string").alias("key"), lit(step).alias("step")
        )
        with warehouse.transaction() as transaction:
            transaction.upsert("latest", df, ["key"])
    assert sorted(collect_sorted_rows(warehouse.read("latest")), key=str) == sorted(
        expected.items(), key=str
    )
    assert len(warehouse.read("latest").inputFiles()) == 2

"""Test helpers for building small input tables and comparing results."""

import csv
import gzip
import inspect
import json
import os
from collections import Counter
from datetime import UTC, date, datetime
from importlib import import_module
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pairsync.jobs.registry import run_job
from pairsync.match_tables import MatchTable
from pairsync.operators.merge import update_rows
from pairsync.sources.schemas import INPUT_TABLES
from pairsync.sources.warehouse import Warehouse

NOW = datetime(2025, 1, 6, 22, tzinfo=UTC)
TODAY = NOW.date()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def arrow_table(name, rows):
    """Build an Arrow table from dicts using the named input schema. Omitted columns are null."""
    unknown_columns = {column for row in rows for column in row} - set(
        INPUT_TABLES[name].names
    )
    assert not unknown_columns, unknown_columns
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), INPUT_TABLES[name])


def append_parquet_file(data_dir, name, rows):
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir, **tables):
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_partitioned(spark, data_dir, name, rows, partition_columns):
    """Write a table partitioned by the given columns, matching the layout of large tables."""
    table(spark, name, rows).coalesce(1).write.partitionBy(partition_columns).parquet(
        f"{data_dir}/{name}.parquet"
    )


def create_warehouse(spark, base_dir, **tables):
    return Warehouse(
        spark, write_tables(base_dir / "data", **tables), str(base_dir / "warehouse")
    )


def delivered(warehouse, base_dir, matches):
    """Write a new full delivery of matches and reopen the warehouse with it as input."""
    delivery_dir = base_dir / uuid4().hex
    append_parquet_file(delivery_dir, "product_matches", matches)
    return warehouse.reopened(product_matches=f"{delivery_dir}/product_matches.parquet")


def run(name, warehouse, at=NOW, **options):
    run_job(name, warehouse, at, **options).raise_unless_succeeded()


def update_match_columns(warehouse, rows, columns):
    """Update the given columns by `match_id` in a transaction, as a job would."""
    updates_df = table(warehouse.spark, "product_matches", rows)
    with warehouse.transaction() as transaction:
        values_df = updates_df.select("match_id", *columns)
        MatchTable(warehouse).update(
            transaction, updates_df, lambda df: update_rows(df, values_df, "match_id")
        )


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def corrupt_files(files):
    """Corrupt files so a test can verify they are never read. Sizes and timestamps are preserved."""
    assert files
    for path in map(local_path, files):
        original_stat = path.stat()
        path.write_bytes(b"x" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def count_scanned_rows(df):
    """Return the number of rows scanned after row group pruning. The plan must not contain a shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(index).metrics().apply("numOutputRows").value()
        for index in range(leaves.size())
    )


def csv_files(*directories):
    """Read CSV part files recursively and return their records, header first, keyed by relative directory."""
    records_by_dir = {}
    for root in map(local_path, directories):
        for path in sorted(root.rglob("part-*.csv*")):
            with (gzip.open if path.suffix == ".gz" else open)(
                path, "rt", newline="", encoding="utf-8"
            ) as csv_file:
                records = list(csv.reader(csv_file))
            records_by_dir.setdefault(
                str(path.parent.relative_to(root)), records[:1]
            ).extend(records[1:])
    return records_by_dir


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is None, value) for value in row],
    )


def collect_by_key(df, key):
    return {row[key]: row for row in df.toArrow().to_pylist()}


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the input tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value


def assert_matches_sql(result: pa.Table, data_dir, statement):
    columns, rows = run_sql(data_dir, statement)
    assert result.column_names == columns
    actual = Counter(
        tuple(map(_comparable, row.values())) for row in result.to_pylist()
    )
    expected = Counter(tuple(map(_comparable, row)) for row in rows)
    assert (
        not actual - expected and not expected - actual
    ), f"only in Spark: {sorted(actual - expected, key=str)[:3]}; only in SQL: {sorted(expected - actual, key=str)[:3]}"


def all_queries():
    """Yield each public query function with its reference SQL statement, or None if it has none."""
    for (
        package
    ) in "jobs streaming catalog export refresh ingestion analytics matching models".split():
        module = import_module(f"pairsync.{package}.queries")
        statements = (
            {}
            if package == "models"
            else vars(import_module(f"pairsync.{package}.sql"))
        )
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                yield query, statements.get(name.upper())


# The tenants, stores and products below are synthetic test data.


def tenant(code="acme", export_config=None, **settings):
    feature = {"feature_name": "match_library", "is_enabled": True}
    return {
        "company_code": code,
        "base_banners": [f"{code}_{code}"],
        "competitor_banners": [
            {
                "store_key": "rival_north",
                "display": "Rival",
                "is_banner_inactive": False,
            }
        ],
        "features": [
            feature | {"feature_config": json.dumps({"export_config": export_config})}
        ],
        "catalog_syncup_process": True,
    } | settings


def match(match_id, code="acme", **columns):
    return {
        "match_id": match_id,
        "company_code": code,
        "base_source_store": f"{code}_{code}",
        "base_sku": f"P{match_id}",
        "comp_source_store": "rival_north",
        "comp_sku": f"l{match_id}",
        "match_type": "exact",
        "match_status": "product_found",
        "active": True,
    } | columns


def product(sku, code="acme", **columns):
    row = {
        "company_code": code,
        "source_store": f"{code}_{code}",
        "capture_date": TODAY,
        "sku": sku,
        "is_active": True,
    }
    return row | columns


def snapshot(number, **columns):
    return {
        "gpc_id": number,
        "sku": f"l{number}",
        "source_store": "rival_north",
        "capture_date": TODAY,
    } | columns


def crawl(number, **columns):
    delivery = {
        "client": "acme",
        "feed_year": "2025",
        "feed_month": "01",
        "feed_day": "06",
        "crawled_at": NOW,
    }
    return (
        delivery
        | {"base_sku": f"P{number}", "source_store": "rival_north", "sku": f"l{number}"}
        | columns
    )


def update_request(process_id, match_id, keys, process_type="gpc", **columns):
    key_columns = (
        "company_code",
        "base_source_store",
        "comp_source_store",
        "match_id",
        "base_sku",
        "comp_sku",
    )
    return {name: match(match_id)[name] for name in key_columns} | {
        "request_id": f"r{process_id}-{match_id}",
        "process_id": process_id,
        "process_type": process_type,
        "update_level": "match",
        "additional_attributes": json.dumps({"keys": keys}),
        "ingestion_status": "pending",
        "ingested_timestamp": datetime.fromtimestamp(1_736_000_000 + process_id, UTC),
        **columns,
    }


def suggestion(number, day: date = TODAY, **columns):
    match_columns = (
        "company_code",
        "base_source_store",
        "base_sku",
        "comp_source_store",
        "comp_sku",
        "match_type",
    )
    row = {
        "suggestion_id": number,
        "load_date": day,
        "suggested_at": NOW,
        "model_used": "titles",
        "score": 0.9,
    }
    return {name: match(number)[name] for name in match_columns} | row | columns


def ingestion_request(number, code="acme", **columns):
    row = {
        "request_id": f"i{number}",
        "process_id": number,
        "company_code": code,
        "ingestion_status": "pending",
    }
    return row | {"created_timestamp": NOW} | columns

"""Versioned storage for output tables and report directories, with atomic commits.

Data files are never modified or deleted. Each write goes to a new directory, ``<root>/<name>/write=<version>-<id>``,
and becomes visible only once a numbered commit file references it. Readers therefore never see partial writes,
earlier versions stay readable, and a job that fails before committing has no visible effect.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from pairsync.functions.columns import is_in
from pairsync.operators.newest import last_per_key
from pairsync.sources.layout import FileLayout
from pairsync.sources.schemas import INPUT_TABLES
from pairsync.sources.scratch import scratch_path
from pairsync.sources.storage import Storage, folder_name, folder_value
from pairsync.sources.tables import (
    InputTables,
    empty_table,
    restore_empty_partition_values,
)

Names = Sequence[str]

WRITE_PARTITION_COLUMN = "write"

# A keyed table is compacted once it has accumulated this many upserts.
MAX_UPSERTS = 16


class ConcurrentCommitError(RuntimeError):
    """Raised when another run changed the same table first. Nothing was committed, so the step is safe to retry."""


class Warehouse:
    """A snapshot of one deployment at one version. Inputs come from ``data_dir`` or per-table ``paths`` overrides."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str,
        version: int | None = None,
        **paths: str,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.storage = Storage(spark, root)
        self.root = self.storage.root
        self.version = self._newest_version(0) if version is None else version
        self.state = self._state_at(self.version)
        self.inputs = InputTables(spark, data_dir, paths)

    @classmethod
    def temporary(cls, spark: SparkSession, data_dir: str, **paths: str) -> "Warehouse":
        """Create a warehouse that lasts as long as the application, for runs whose output is read immediately."""
        return cls(spark, data_dir, scratch_path(spark), **paths)

    def reopened(self, version: int | None = None, **paths: str) -> "Warehouse":
        """Open a new instance of this warehouse, optionally at an earlier version or with different input paths."""
        return Warehouse(
            self.spark, self.data_dir, self.root, version, **self.inputs.paths | paths
        )

    def refresh(self) -> None:
        """Advance to the latest committed version and pick up new input files."""
        self.version = self._newest_version(self.version)
        self.state = self._state_at(self.version)
        self.inputs = InputTables(self.spark, self.data_dir, self.inputs.paths)

    def has(self, name: str) -> bool:
        """Return whether a job has written this table."""
        return name in self.state["tables"]

    def extends_input(self, name: str) -> bool:
        """Return whether reads still include this table's input data, which holds until a job fully overwrites it."""
        return (
            self.state["tables"][name]["extends_input"]
            if self.has(name)
            else name in INPUT_TABLES
        )

    def read(self, name: str) -> DataFrame:
        """Read committed rows, plus input rows whose key or top-level partition has not been overwritten."""
        if not self.has(name):
            return self.read_input(name)
        table = self.state["tables"][name]
        written_df = self.read_since(name, 0).drop(*table.get("hidden", ()))
        if not table["extends_input"]:
            return written_df
        input_df = self.read_input(name)
        if table["key"]:
            input_df = input_df.join(written_df, table["key"], "left_anti").select(
                input_df.columns
            )
        if replaced_values := sorted({values[0] for values in self.partitions(name)}):
            input_df = input_df.filter(~is_in(table["folders"][0], replaced_values))
        return input_df.unionByName(written_df, allowMissingColumns=True)

    def written_columns(self, name: str) -> list[str]:
        """Return the visible columns of a table's latest write, using only commit metadata."""
        table = self.state["tables"][name]
        columns = StructType.fromJson(table["schema"]).names
        return [column for column in columns if column not in table.get("hidden", ())]

    def partitions(self, name: str) -> dict[tuple[str, ...], str]:
        """Map the values of each partition written by ``replace_partitions`` to its path, using only metadata."""
        parts = self.state["tables"].get(name, {}).get("parts", {}).items()
        return {
            tuple(map(folder_value, key.split("/"))): self.path(name, part)
            for key, part in parts
            if key != part
        }

    def read_input(self, name: str) -> DataFrame:
        """Read a table's input data, ignoring warehouse writes."""
        return self.inputs.read(name)

    def read_or_empty(self, name: str, schema_ddl: str) -> DataFrame:
        """Read the columns in ``schema_ddl``, or return an empty DataFrame if no job has written the table yet."""
        schema = StructType.fromDDL(schema_ddl)
        return (
            self.read(name).select(schema.names)
            if self.has(name)
            else empty_table(self.spark, schema)
        )

    def read_since(self, name: str, version: int) -> DataFrame:
        """Read the rows written by transactions that started at ``version`` or later."""
        parts = self.state["tables"][name]["parts"].values()
        return self.read_at(
            name,
            [self.path(name, part) for part in parts if _parse_version(part) > version],
        )

    def read_at(self, name: str, paths: Names) -> DataFrame:
        """Read the given paths from a table's ``partitions`` without listing any other directory."""
        table = self.state["tables"][name]
        schema = StructType.fromJson(table["schema"])
        key = table["key"]
        reader = self.spark.read.schema(
            StructType(list(schema)).add(WRITE_PARTITION_COLUMN, StringType())
        )
        df = reader.option("basePath", self.path(name)).parquet(*paths)
        if key and len(paths) > 1:
            df = last_per_key(df, key, [WRITE_PARTITION_COLUMN])
        return restore_empty_partition_values(df.select(schema.names), table["folders"])

    def folders(self, name: str) -> dict[str, str]:
        """Return a report's published directories, indexed by the key they were published under."""
        return {
            key: self.path(name, part)
            for key, part in self.state["folders"].get(name, {}).items()
        }

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker that a job committed atomically with its data."""
        return self.state["marks"].get(name, default)

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit the block's writes atomically unless it raises. Concurrent commits to other tables are allowed."""
        txn = Transaction(self)
        yield txn
        version, state = self.version, txn.state
        while not self.storage.create_text(
            self._commit_file(version + 1), json.dumps(state)
        ):
            version = self._newest_version(version)
            state = _rebase_state(self.state, txn.state, self._state_at(version))
        self.version, self.state = version + 1, state

    def _state_at(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "folders": {}, "marks": {}}
        return json.loads(self.storage.read_text(self._commit_file(version)))

    def _commit_file(self, version: int) -> str:
        return self.path("_commits", f"{version:010d}.json")

    def _newest_version(self, known_version: int) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = known_version, 1
        while step:
            if self.storage.exists(self._commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Transaction:
    """A set of writes committed atomically. Each write returns a DataFrame backed by the new files."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.state = deepcopy(warehouse.state)

    def replace(
        self,
        name: str,
        df: DataFrame,
        hidden: Names = (),
        folders: Names = (),
        layout: FileLayout = FileLayout(),
    ) -> DataFrame:
        """Overwrite a table with a new version. ``hidden`` columns are returned but are not part of the table."""
        part, written_df = self._write(name, df, folders, layout)
        self._register(
            name, df.schema, {part: part}, folders, hidden=hidden, is_whole=True
        )
        return written_df

    def append(
        self,
        name: str,
        df: DataFrame,
        folders: Names = (),
        layout: FileLayout = FileLayout(),
    ) -> DataFrame:
        """Append rows without rewriting existing data. Partition columns (``folders``) must be non-null strings."""
        part, written_df = self._write(name, df, folders, layout)
        self._register(name, df.schema, {**self._parts(name), part: part}, folders)
        return written_df

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Names,
        folders: Names = (),
        layout: FileLayout = FileLayout(),
    ) -> DataFrame:
        """Upsert rows by ``key``, which must be unique in ``df`` and include the partition columns (``folders``)."""
        parts = self._parts(name)
        if len(parts) >= MAX_UPSERTS:
            existing_df = self.warehouse.read_since(name, 0).selectExpr(
                "*", f"0 AS {WRITE_PARTITION_COLUMN}"
            )
            union_df = existing_df.unionByName(
                df.selectExpr("*", f"1 AS {WRITE_PARTITION_COLUMN}"),
                allowMissingColumns=True,
            )
            df = last_per_key(union_df, key, [WRITE_PARTITION_COLUMN]).select(
                *df.columns
            )
            parts = {}
        part, written_df = self._write(
            name, df.hint("rebalance", *folders) if folders else df, folders, layout
        )
        self._register(name, df.schema, {**parts, part: part}, folders, key)
        return written_df

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_cols: Names,
        subpartition_cols: Names = (),
        hidden: Names = (),
        layout: FileLayout = FileLayout(),
        partitions_to_clear: Sequence[tuple[str, ...]] = (),
    ) -> DataFrame:
        """Overwrite the partitions present in ``df``, plus ``partitions_to_clear`` even if it has no rows for them."""
        part, written_df = self._write(
            name, df, [*partition_cols, *subpartition_cols], layout
        )
        for values in partitions_to_clear:
            self._parts(name).pop(
                "/".join(map(folder_name, partition_cols, values)), None
            )
        write_dir = self.warehouse.path(name, part)
        partition_paths = self.warehouse.storage.glob(
            "/".join([write_dir, *(f"{column}=*" for column in partition_cols)])
        )
        new_parts = {
            path.removeprefix(f"{write_dir}/"): part + path.removeprefix(write_dir)
            for path in partition_paths
        }
        self._register(
            name,
            df.schema,
            {**self._parts(name), **new_parts},
            [*partition_cols, *subpartition_cols],
            hidden=hidden,
        )
        return written_df

    def new_folder(self, name: str) -> str:
        """Return a unique output path for report ``name``. It is not visible to readers until published."""
        return self.warehouse.path(name, self._new_part())

    def publish(self, name: str, path: str, key: str | None = None) -> None:
        """Register a report directory, replacing any previously published under the same key."""
        part = path.removeprefix(self.warehouse.path(name) + "/")
        self.state["folders"].setdefault(name, {})[key or part] = part

    def withdraw(self, name: str, key: str) -> None:
        """Unpublish a report directory without deleting its files."""
        self.state["folders"].get(name, {}).pop(key, None)

    def report_folder(self, name: str) -> str:
        """Return a new report directory that is published on commit, alongside the existing ones."""
        path = self.new_folder(name)
        self.publish(name, path)
        return path

    def mark(self, name: str, default: Any = None) -> Any:
        return self.state["marks"].get(name, default)

    def set_mark(self, name: str, value: Any) -> None:
        self.state["marks"][name] = value

    def _new_part(self) -> str:
        return f"{WRITE_PARTITION_COLUMN}={self.warehouse.version + 1:010d}-{uuid4().hex[:12]}"

    def _parts(self, name: str) -> dict[str, str]:
        return self.state["tables"].get(name, {}).get("parts", {})

    def _write(
        self, name: str, df: DataFrame, folders: Names, layout: FileLayout
    ) -> tuple[str, DataFrame]:
        part = self._new_part()
        path = self.warehouse.path(name, part)
        layout.write(df, path, folders)
        return part, restore_empty_partition_values(
            self.warehouse.spark.read.schema(df.schema).parquet(path), folders
        )

    def _register(
        self,
        name: str,
        schema: StructType,
        parts: dict[str, str],
        folders: Names = (),
        key: Names = (),
        hidden: Names = (),
        is_whole: bool = False,
    ) -> None:
        self.state["tables"][name] = {
            "schema": schema.jsonValue(),
            "parts": parts,
            "folders": list(folders),
            "key": list(key),
            "hidden": list(hidden),
            "extends_input": self.warehouse.extends_input(name) and not is_whole,
        }


def _rebase_state(base: dict, pending: dict, latest: dict) -> dict:
    """Apply the changes between ``base`` and ``pending`` to ``latest`` in place, raising on conflict."""
    for section, entries in pending.items():
        for name, entry in entries.items():
            if entry != base[section].get(name):
                if latest[section].get(name) != base[section].get(name):
                    raise ConcurrentCommitError(f"{name} was changed by another run")
                latest[section][name] = entry
    return latest


def _parse_version(part: str) -> int:
    return int(part.removeprefix(f"{WRITE_PARTITION_COLUMN}=").partition("-")[0])

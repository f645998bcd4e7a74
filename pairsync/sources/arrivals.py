"""Detect files added to or removed from an input table since its last ingestion.

Ingested files are recorded in a warehouse table, in the same commit as the data derived from them. Comparing that
table with the input's file listing opens no input files, so checking an unchanged table is cheap at any size.
"""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bool_or, count, lit

from pairsync.sources.storage import Storage
from pairsync.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Above this many changed files, reload the whole table instead of reading individual paths.
MAX_EXPLICIT_FILES = 100_000


class InputFileChanges:
    """File-level changes to an input table. A rewritten file counts as both removed and added."""

    def __init__(self, warehouse: Warehouse, table: str):
        self._warehouse = warehouse
        self._table = table
        self._ledger = f"files_of_{table}"
        self._files = warehouse.inputs.files(table)

    @property
    def is_unchanged(self) -> bool:
        return self._differences == []

    @property
    def only_added(self) -> bool:
        """Whether the table was previously ingested and all changes since then are append-only."""
        return self._differences is not None and all(
            file.is_new for file in self._differences
        )

    def new_rows(self) -> DataFrame:
        """Return the rows of newly added files, or all rows on an initial load or full reload."""
        if self._differences is None:
            return self.all_rows()
        paths = [file.path for file in self._differences if file.is_new]
        return (
            self._warehouse.inputs.read_files(self._table, paths)
            if paths
            else self.all_rows().limit(0)
        )

    def all_rows(self) -> DataFrame:
        return self._warehouse.read_input(self._table)

    def note_taken_in(self, transaction: Transaction) -> None:
        transaction.replace(self._ledger, self._files)

    @cached_property
    def _differences(self) -> list[Row] | None:
        if not self._warehouse.has(self._ledger):
            return None
        ingested_files = self._warehouse.read(self._ledger)
        all_files = self._files.withColumn("is_new", lit(True)).union(
            ingested_files.withColumn("is_new", lit(False))
        )
        file_counts = all_files.groupBy(self._files.columns).agg(
            bool_or("is_new").alias("is_new"), count("*").alias("sides")
        )
        changed_files = (
            file_counts.filter("sides = 1")
            .select("path", "is_new")
            .take(MAX_EXPLICIT_FILES + 1)
        )
        return changed_files if len(changed_files) <= MAX_EXPLICIT_FILES else None


class DeliveryTracker(InputFileChanges):
    """Track changes to a table delivered as a full snapshot, possibly to a different path each time.

    A stream or scheduled job may still point to an earlier delivery. Re-ingesting it would revert the later ones,
    so files from superseded deliveries are also recorded. An input that contains only superseded files is redirected
    to the latest delivery. A path that has since been written to counts as a new delivery.
    """

    def __init__(self, warehouse: Warehouse, table: str):
        self._place = f"delivered_to/{table}"
        self._superseded = f"superseded_files_of_{table}"
        inputs = warehouse.inputs
        latest_path = warehouse.mark(self._place)
        if (
            warehouse.has(self._superseded)
            and _qualified_input_path(warehouse, table) != latest_path
        ):
            files = inputs.files(table)
            if files.join(
                warehouse.read(self._superseded), files.columns, "left_anti"
            ).isEmpty():
                log.warning(
                    "%s is superseded; reading %s from %s",
                    inputs.path(table),
                    table,
                    latest_path,
                )
                inputs.redirect(table, latest_path)
        super().__init__(warehouse, table)

    def note_taken_in(self, transaction: Transaction) -> None:
        warehouse = self._warehouse
        input_path = _qualified_input_path(self._warehouse, self._table)
        if warehouse.has(self._ledger) and warehouse.mark(self._place) != input_path:
            transaction.append(self._superseded, warehouse.read(self._ledger))
        transaction.set_mark(self._place, input_path)
        super().note_taken_in(transaction)


def _qualified_input_path(warehouse: Warehouse, table: str) -> str:
    """Return the input's fully qualified path, which is independent of the job's working directory."""
    return Storage(warehouse.spark, warehouse.inputs.path(table)).root

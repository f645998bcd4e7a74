"""Detect and update the ``base_`` columns of matches that differ from the current catalog.

All tenants and columns are processed in a single pass. The catalog is first aggregated to one row of expected values
per product, so duplicate SKUs cannot fan out the join. One join then yields both the change report and updated table.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    equal_null,
    explode,
    expr,
    lit,
    nvl2,
    when,
)

from pairsync.concurrency import run_concurrently
from pairsync.functions import documents
from pairsync.functions.barcodes import choose_barcode
from pairsync.functions.columns import bind, is_in, named_struct
from pairsync.functions.matches import is_home_store, is_live
from pairsync.functions.numbers import (
    amount,
    exact_product,
    first_numeral,
    first_numeral_or_word,
    smallest_amount,
)
from pairsync.functions.text import differs_ignoring_case, non_empty, trim
from pairsync.operators.joins import lookup, partition_local_lookup
from pairsync.operators.newest import reduce_by_key
from pairsync.operators.three_way import overwrite_with_tracking
from pairsync.plans import sync_rules
from pairsync.plans.sync_rules import JSON, NUMERIC, TEXT, SyncRule, SyncPlan
from pairsync.sources.scratch import materialize

CHANGES_COLUMN = "sync_changes"

_PRODUCT_JOIN_KEYS = {"company_code": "company_code", "sku": "base_sku"}
_CHANGE_TYPE = "struct<column_name: string, old_value: string, new_value: string>"
_COMPARISON_NORMALIZERS = {NUMERIC: amount, JSON: documents.canonical}


@dataclass(frozen=True)
class SyncTarget:
    """A target table of the sync, identified in reports by ``label``."""

    label: str
    table: str
    home_store_only: bool

    def scope(self) -> Column:
        return (
            is_live() & is_home_store("base_source_store")
            if self.home_store_only
            else is_live()
        )


MATCHES = SyncTarget("matches", "product_matches", home_store_only=True)
REVIEWS = SyncTarget("tpvr", "review_matches", home_store_only=False)
TARGETS = (MATCHES, REVIEWS)


def format_sync_note(run_at: datetime) -> str:
    """Return the ``internal_notes`` value for rows updated by the sync."""
    timestamp = (
        run_at.astimezone(UTC).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )
    return f"match_update_by_catalog_processor: {timestamp}"


def build_catalog_value(rule: SyncRule) -> Column:
    """Build the rule's expected value from a catalog row: a decimal for decimal sources, otherwise a string."""
    if rule.transform == sync_rules.SIZE_TIMES_PACK:
        size, pack = rule.sources
        return exact_product(amount(size), amount(first_numeral(pack)))
    if rule.comparison == NUMERIC:
        return coalesce(*rule.sources)
    string_cols = [col(source).cast("string") for source in rule.sources]
    value = (
        string_cols[0]
        if len(string_cols) == 1
        else coalesce(*map(non_empty, string_cols))
    )
    match rule.transform:
        case sync_rules.FIRST_NUMBER:
            return first_numeral_or_word(value)
        case sync_rules.NON_EMPTY:
            return non_empty(value)
        case sync_rules.VALID_JSON:
            return when(documents.parse_strict(value).isNotNull(), value)
        case sync_rules.JSON_EXTRACT:
            return documents.members(value)[lit(rule.json_key).cast("string")]
        case sync_rules.OBJECT_MEMBER:
            is_object = (
                value.startswith("{") & documents.parse_strict(value).isNotNull()
            )
            return when(is_object, documents.members(value)[rule.json_key])
    return value


@dataclass(frozen=True)
class _RuleGroup:
    """Rules with the same target column and comparison type. They share one column in the expected values table."""

    column: str
    comparison: str
    rules: dict[SyncRule, frozenset[str]]

    @property
    def name(self) -> str:
        return f"_{self.column}_{self.comparison}"

    @property
    def tenants(self) -> frozenset[str]:
        return frozenset().union(*self.rules.values())


class CatalogSync:
    """A sync plan bound to the current catalog. Set ``reused`` if it will be applied to multiple tables."""

    def __init__(self, plan: SyncPlan, catalog_df: DataFrame, reused: bool = False):
        self.plan = plan
        self._is_tenant = cache(
            lambda company_codes: is_in("company_code", company_codes)
        )
        grouped_rules = defaultdict(dict)
        for rule, company_codes in plan.rules.items():
            grouped_rules[rule.column_name, rule.comparison][rule] = company_codes
        self._slots = [
            _RuleGroup(column, comparison, rules)
            for (column, comparison), rules in grouped_rules.items()
        ]
        expected_df = self._wanted_values(catalog_df)
        # The comparison expressions are slow to build, so build them while Spark aggregates the catalog.
        self._wanted, self._changes = run_concurrently(
            catalog_df.sparkSession,
            lambda: materialize(expected_df) if reused else expected_df,
            self._comparisons,
        )

    def discrepancies(
        self,
        df: DataFrame,
        target: SyncTarget,
        extra_cols: Sequence[str] = ("company_code",),
    ) -> DataFrame:
        """Return one row per match and column that the sync would change, passing through ``extra_cols``."""
        changes = self._changes_for(df)
        joined_df = lookup(
            df.filter(target.scope()), self._wanted, _PRODUCT_JOIN_KEYS, "inner"
        )
        return explode_changes(
            joined_df, extra_cols, _to_change_array(list(changes.values()))
        )

    def apply(
        self, df: DataFrame, target: SyncTarget, note: str, place: str | None = None
    ) -> DataFrame:
        """Return all rows of ``df`` with the sync applied and each row's changes added in ``CHANGES_COLUMN``.

        If ``df`` is partitioned by the column ``place``, the catalog values are joined with a partition-local lookup.
        """
        changes = self._changes_for(df)
        change_cols = {column: f"_change_{column}" for column in changes}
        in_scope = target.scope() & self._is_tenant(self.plan.tenants)
        if place:
            joined_df = partition_local_lookup(
                df, self._wanted, _PRODUCT_JOIN_KEYS, place, in_scope
            )
        else:
            joined_df = lookup(df, self._wanted, _PRODUCT_JOIN_KEYS)
        should_sync = col("_in_catalog")
        compared_df = joined_df.withColumn(
            "_in_catalog", should_sync & in_scope
        ).withColumns(
            {
                change_cols[column]: when(should_sync, change)
                for column, change in changes.items()
            }
        )
        updates = {
            column: expr(f"nvl2({name}, {name}.new_value, {column})")
            for column, name in change_cols.items()
        }
        updates["internal_notes"] = nvl2(
            coalesce(lit(None), *change_cols.values()), lit(note), "internal_notes"
        )
        updates[CHANGES_COLUMN] = array_compact(
            _to_change_array(list(change_cols.values()))
        )
        return overwrite_with_tracking(compared_df, updates).select(
            *df.columns, CHANGES_COLUMN
        )

    def _for_tenants(self, company_codes: frozenset[str], value: Column) -> Column:
        return (
            value
            if company_codes == self.plan.tenants
            else when(self._is_tenant(company_codes), value)
        )

    def _wanted_values(self, catalog_df: DataFrame) -> DataFrame:
        """Return one row of expected values per product, taking each column's minimum across duplicate SKUs."""
        include_inactive = ~self._is_tenant(self.plan.active_rows_only)
        is_eligible = self._is_tenant(self.plan.tenants) & (
            col("is_active") | include_inactive
        )
        min_aggs, normalized_cols = {}, {}
        for group in self._slots:
            min_aggs[group.name] = self._smallest(group)
            if group.comparison != TEXT:
                normalized_cols[f"{group.name}_form"] = _COMPARISON_NORMALIZERS[
                    group.comparison
                ](group.name)
        products_df = reduce_by_key(
            catalog_df.filter(is_eligible),
            ["company_code", "sku"],
            _in_catalog=lit(True),
            **min_aggs,
        )
        return products_df.withColumns(normalized_cols)

    def _smallest(self, group: _RuleGroup) -> Column:
        """Build an aggregate for a product's minimum value as a string, using only its own tenant's rule."""
        values_by_agg = defaultdict(list)
        for rule, company_codes in group.rules.items():
            min_fn = (
                smallest_amount
                if rule.transform == sync_rules.SIZE_TIMES_PACK
                else F.min
            )
            values_by_agg[min_fn].append(
                self._for_tenants(company_codes, build_catalog_value(rule))
            )
        return coalesce(
            *(
                min_fn(coalesce(*values)).cast("string")
                for min_fn, values in values_by_agg.items()
            )
        )

    def _changes_for(self, df: DataFrame) -> dict[str, Column]:
        return {
            column: change
            for column, change in self._changes.items()
            if column in df.columns
        }

    def _comparisons(self) -> dict[str, Column]:
        """Build a change struct expression for each column, which is null if the value is unchanged."""
        changes_by_column = defaultdict(list)
        for group in self._slots:
            changes_by_column[group.column].append(
                self._for_tenants(group.tenants, self._change(group))
            )
        return {
            column: coalesce(*changes) for column, changes in changes_by_column.items()
        }

    def _change(self, group: _RuleGroup) -> Column:
        change = _build_change_struct(group.column, group.name)
        if group.comparison == TEXT:
            differs = differs_ignoring_case(group.column, group.name)
        else:
            # Skip parsing when the strings are identical, which is the common case.
            is_equivalent = equal_null(
                _COMPARISON_NORMALIZERS[group.comparison](group.column),
                f"{group.name}_form",
            )
            differs = when(equal_null(group.column, group.name), False).otherwise(
                ~is_equivalent
            )
        if group.column == "base_upc" and self.plan.resolve_barcode_lists:
            barcode_change = bind(
                choose_barcode(group.name, "comp_upc", "model_used"),
                _build_barcode_change,
            )
            change = when(
                self._is_tenant(self.plan.resolve_barcode_lists), barcode_change
            ).otherwise(change)
        return when(differs, change)


def explode_changes(
    synced_df: DataFrame,
    extra_cols: Sequence[str],
    changes: Column | str = CHANGES_COLUMN,
) -> DataFrame:
    """Explode the changes recorded by ``CatalogSync.apply`` into one row per change."""
    exploded_df = synced_df.select(
        "match_id", *extra_cols, explode(changes).alias("_change")
    ).dropna(subset="_change")
    return exploded_df.select(
        "match_id",
        "_change.column_name",
        *extra_cols,
        "_change.old_value",
        "_change.new_value",
    )


def _to_change_array(changes: Sequence[Column | str]) -> Column:
    return array(*changes).cast(f"array<{_CHANGE_TYPE}>")


def _build_change_struct(column: str, value: Column | str) -> Column:
    return named_struct(column_name=lit(column), old_value=column, new_value=value)


def _build_barcode_change(chosen: Column) -> Column:
    """Build the ``base_upc`` change by exact comparison. An empty barcode list clears it unless it is already blank."""
    current_barcode = nvl2(chosen, "base_upc", non_empty(trim("base_upc")))
    return when(
        ~equal_null(current_barcode, chosen), _build_change_struct("base_upc", chosen)
    )

"""Column mappings from the catalog to a match's ``base_`` columns, including defaults and tenant overrides."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    concat,
    forall,
    size,
    when,
)
from pyspark.sql.types import NumericType, StructType

from pairsync.functions.columns import (
    literal_struct_array,
    literal_string_array,
    named_struct,
)
from pairsync.plans.tenants import enabled_flags

TEXT, NUMERIC, JSON = "text", "numeric", "json"

# Transforms allowed in tenant overrides.
JSON_EXTRACT = "json_extract"
FIRST_NUMBER = "first_number"
# Transforms reserved for the default mapping.
VALID_JSON = "valid_json"
OBJECT_MEMBER = "object_member"
NON_EMPTY = "non_empty"
SIZE_TIMES_PACK = "size_times_pack"

# The join keys and the computed total.
NOT_OVERRIDABLE = ("base_sku", "base_source_store", "base_total_size")


@dataclass(frozen=True)
class MappingEntry:
    """A column mapping entry with the same schema as the elements of ``tenants.mapping_overrides``."""

    target_column: str
    sources: Sequence[str]
    transform_name: str | None = None
    json_key: str | None = None
    enabled_by_flag: str | None = None


_MAPPING_ENTRY_SCHEMA = "target_column string, sources array<string>, transform_name string, json_key string, enabled_by_flag string"

# Catalog source columns for each match column, in priority order. The last enabled entry for a column applies.
DEFAULT_MAPPING = (
    MappingEntry("base_upc", ["upc"]),
    MappingEntry("base_parent_sku", ["parent_sku"]),
    MappingEntry("base_custom_sku", ["custom_sku"]),
    MappingEntry(
        "base_custom_attributes",
        ["additional_attributes"],
        VALID_JSON,
        None,
        "allow_additional_attribute",
    ),
    MappingEntry("base_price", ["effective_price", "reg_price", "list_price"]),
    MappingEntry("base_alt_price", ["list_price_alt"]),
    MappingEntry("base_url", ["product_url"]),
    MappingEntry("base_img", ["image_url"]),
    MappingEntry("base_brand", ["brand"]),
    MappingEntry("base_brandtype", ["brand_type"]),
    MappingEntry("base_title", ["product_title"]),
    MappingEntry("base_description", ["product_description"]),
    MappingEntry("base_category", ["category"]),
    MappingEntry("base_subcategory", ["subcategory"]),
    MappingEntry("base_sub_subcategory", ["sub_subcategory"]),
    MappingEntry("base_sub_sub_subcategory", ["sub_sub_subcategory"]),
    MappingEntry(
        "base_sub_sub_sub_subcategory",
        ["additional_attributes"],
        OBJECT_MEMBER,
        "sub_sub_sub_subcategory",
        "json_category_override_enabled",
    ),
    MappingEntry("base_size", ["size", "product_weight_size"]),
    MappingEntry("base_uom", ["uom", "product_weight_uom"]),
    MappingEntry("base_shipping_weight", ["shipping_weight"]),
    MappingEntry("base_dimensions", ["dimension", "dimensions"]),
    MappingEntry("base_match_sku", ["match_sku"]),
    MappingEntry("base_mfr_part_number", ["manufacturer_part_number", "model_number"]),
    MappingEntry("base_pack_size", ["pack_size"], FIRST_NUMBER),
    MappingEntry("base_total_size", ["total_size"], NON_EMPTY),
    MappingEntry(
        "base_total_size",
        ["size", "pack_size"],
        SIZE_TIMES_PACK,
        None,
        "total_size_from_size_and_pack",
    ),
)


def without_overrides(tenants: DataFrame) -> DataFrame:
    return tenants.withColumn(
        "mapping_overrides", literal_struct_array([], _MAPPING_ENTRY_SCHEMA)
    )


def with_tenant_rules(
    tenants: DataFrame, catalog_schema: StructType, target_columns: Sequence[str]
) -> DataFrame:
    """Add a ``rules`` column with the tenant's mapping entries that apply to the catalog and target schemas.

    Invalid settings, such as unknown columns, transforms or flags, disable syncing for the affected target
    column only.
    """
    source_fields = [field for field in catalog_schema if field.name != "sku"]
    source_names = [field.name for field in source_fields]
    numeric_sources = literal_string_array(
        field.name for field in source_fields if isinstance(field.dataType, NumericType)
    )
    targets = literal_string_array(
        name for name in target_columns if name.startswith("base_")
    )
    supported_defaults = [
        asdict(entry)
        for entry in DEFAULT_MAPPING
        if entry.transform_name != SIZE_TIMES_PACK
        or set(entry.sources) <= set(source_names)
    ]

    def is_enabled(entry: Column) -> Column:
        return entry["enabled_by_flag"].isNull() | array_contains(
            "_flags", entry["enabled_by_flag"]
        )

    def build_rule(entry: Column, index: Column) -> Column:
        target = entry["target_column"]
        transform = entry["transform_name"]
        is_override = index >= size("_defaults")
        later_targets = F.slice("_entries.target_column", index + 2, size("_entries"))
        sources = F.filter(
            entry["sources"],
            lambda source: array_contains(literal_string_array(source_names), source),
        )
        is_transform_allowed = (
            ~is_override
            | transform.isNull()
            | transform.isin(JSON_EXTRACT, FIRST_NUMBER)
        )
        is_numeric_copy = transform.isNull() & forall(
            sources, lambda source: array_contains(numeric_sources, source)
        )
        comparison = (
            when(transform == VALID_JSON, JSON)
            .when((transform == SIZE_TIMES_PACK) | is_numeric_copy, NUMERIC)
            .otherwise(TEXT)
        )
        is_applicable = (
            array_contains(targets, target)
            & ~array_contains(later_targets, target)
            & is_enabled(entry)
            & is_transform_allowed
        )
        rule = named_struct(
            column_name=target,
            sources=sources,
            transform=transform,
            json_key=entry["json_key"],
            comparison=comparison,
            overridden=is_override,
        )
        return when(is_applicable & (size(sources) > 0), rule)

    overrides = F.filter(
        "mapping_overrides",
        lambda entry: ~entry["target_column"].isin(*NOT_OVERRIDABLE),
    )
    return (
        tenants.withColumn("_flags", enabled_flags(tenants))
        .withColumn(
            "_defaults",
            F.filter(
                literal_struct_array(supported_defaults, _MAPPING_ENTRY_SCHEMA),
                is_enabled,
            ),
        )
        .withColumn("_entries", concat("_defaults", coalesce(overrides, array())))
        .withColumn("rules", array_compact(F.transform("_entries", build_rule)))
        .drop("_flags", "_defaults", "_entries")
    )


@dataclass(frozen=True)
class SyncRule:
    """Defines how a match column is derived from a catalog row and compared with the stored value."""

    column_name: str
    sources: tuple[str, ...]
    transform: str | None
    json_key: str | None
    comparison: str
    overridden: bool


@dataclass(frozen=True)
class SyncPlan:
    """Distinct rules mapped to their tenants, plus the tenants that use active-only sync or multi-UPC resolution."""

    rules: Mapping[SyncRule, frozenset[str]]
    active_rows_only: frozenset[str]
    resolve_barcode_lists: frozenset[str]

    @property
    def tenants(self) -> frozenset[str]:
        return frozenset().union(*self.rules.values())

    def only(self, predicate: Callable[[SyncRule], bool]) -> "SyncPlan":
        return replace(
            self,
            rules={
                rule: codes for rule, codes in self.rules.items() if predicate(rule)
            },
        )


def plan_sync(
    tenants: DataFrame, catalog_schema: StructType, target_columns: Sequence[str]
) -> SyncPlan:
    """Build the sync plan for the given tenants. Resolving the rules up front enables column pruning in the scans.

    This collects one settings row per tenant, so jobs plan one batch from ``iter_tenant_groups`` at a time.
    """
    tenant_rules = with_tenant_rules(tenants, catalog_schema, target_columns)
    flags = ("catalog_active_only_sync", "multi_upc_resolution_enabled")
    settings = tenant_rules.select("company_code", "rules", *flags).collect()
    tenants_by_rule = defaultdict(set)
    for tenant in settings:
        for rule in tenant.rules:
            tenants_by_rule[
                SyncRule(**rule.asDict() | {"sources": tuple(rule.sources)})
            ].add(tenant.company_code)
    return SyncPlan(
        {rule: frozenset(codes) for rule, codes in tenants_by_rule.items()},
        frozenset(
            tenant.company_code
            for tenant in settings
            if tenant.catalog_active_only_sync
        ),
        frozenset(
            tenant.company_code
            for tenant in settings
            if tenant.multi_upc_resolution_enabled
        ),
    )

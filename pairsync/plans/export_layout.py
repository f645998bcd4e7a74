"""Export settings and file column layouts for each tenant."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    format_string,
    lit,
    lower,
    map_entries,
    size,
    transform,
    try_element_at,
    when,
)

from pairsync.functions import documents
from pairsync.functions.columns import (
    bind,
    literal_struct_array,
    literal_string_array,
    map_of,
    named_struct,
)
from pairsync.functions.text import non_empty
from pairsync.plans.tenants import enabled_flags

EXPORT_FEATURE = "match_library"
EXPORT_FLAGS = (
    "competitor_name_enabled",
    "extended_category_enabled",
    "reference_review_state_enabled",
)
SIDES = ("base", "comp")

# Default names of the five category levels, which tenants can override. Customers' tools expect these spellings.
DEFAULT_LEVEL_NAMES = {
    "category": "category",
    "subcategory": "Subscategory",
    "sub_subcategory": "Sub Subcategory",
    "sub_sub_subcategory": "sub_sub_subcategory",
    "sub_sub_sub_subcategory": "sub_sub_sub_subcategory",
}

# Match columns included in the internal export only if a tenant lists them under additional_columns.
OPT_IN_COLUMNS = (
    "deleted_by",
    "deleted_date",
    "base_description",
    "base_mfr_part_number",
    "base_custom_attributes",
    "comp_description",
    "comp_custom_attributes",
)


class _ExportColumn(NamedTuple):
    """An export column: ``field`` is its source in an export row, and ``level`` selects the heading suffix."""

    heading: str
    field: str
    flag: str | None = None
    level: str | None = None


def _stored(names: str, flag: str | None = None) -> list[_ExportColumn]:
    return [_ExportColumn(name, name, flag) for name in names.split()]


def _display_columns(names: str, flag: str | None = None) -> list[_ExportColumn]:
    return [_ExportColumn(name, f"shown.{name}", flag) for name in names.split()]


def _category_level_columns(
    side: str, levels: str, flag: str | None = None
) -> list[_ExportColumn]:
    return [
        _ExportColumn(f"{side}_", f"{side}_{level}", flag, level)
        for level in levels.split()
    ]


# Columns of the customer-facing export, in order, each with the flag that enables it, if any.
_EXTERNAL_COLUMNS = [
    *_stored("active match_date match_type tpvr_worker tpvr_manager"),
    *_display_columns("uploaded_by base base_sku base_upc"),
    *_stored("base_title base_url base_size base_uom"),
    *_stored("normalized_base_uom", "uom_normalization_flag_enabled"),
    *_stored("base_pack_size base_total_size"),
    *_category_level_columns("base", "category subcategory sub_subcategory"),
    *_category_level_columns(
        "base",
        "sub_sub_subcategory sub_sub_sub_subcategory",
        "extended_category_enabled",
    ),
    *_display_columns("competitor"),
    *_display_columns("competitor_name", "competitor_name_enabled"),
    *_display_columns("comp_sku comp_upc comp_title"),
    *_stored("comp_url comp_size comp_uom"),
    *_stored("comp_pack_size comp_total_size", "pack_size_enabled"),
    *_stored(
        "normalized_comp_uom normalized_comp_size normalized_comp_total_size",
        "uom_normalization_flag_enabled",
    ),
    *_category_level_columns("comp", "category subcategory sub_subcategory"),
    *_display_columns("internal_review_state"),
    *_stored("match_reason"),
    *_display_columns("segment customer_review_state"),
    *_display_columns("worker_review_timestamp", "reference_review_state_enabled"),
    *_display_columns(
        "customer_verified_date manager_verified_date", "verified_dates_shown"
    ),
    _ExportColumn("tpvr_comment", "tpvr_rejection_comment", "tpvr_comment_enabled"),
]


def export_settings(tenants: DataFrame) -> DataFrame:
    """Return tenants with the export feature enabled, with its configuration parsed into columns.

    Missing, malformed or wrongly typed settings default to false or empty.
    """

    def is_enabled_export_feature(feature: Column) -> Column:
        return (lower(feature["feature_name"]) == EXPORT_FEATURE) & feature[
            "is_enabled"
        ]

    def parse_name_list(path: str) -> Column:
        names = documents.get_path("_config", path, "array<string>")
        return coalesce(array_distinct(array_compact(names)), array())

    # Read the raw JSON because variants do not preserve key order, which determines the column order here.
    config_json = documents.members("_feature.feature_config")["export_config"]
    headings = map_entries(
        documents.members(documents.members(config_json)["external_columns"])
    )
    has_headings = documents.get_path(
        "_config", "external_columns", "map<string,variant>"
    ).isNotNull()
    config_columns = {
        **{
            flag: documents.is_true(documents.get_path("_config", flag))
            for flag in EXPORT_FLAGS
        },
        **{
            f"{side}_keys": parse_name_list(f"custom_attributes.{side}_keys")
            for side in SIDES
        },
        "additional_columns": parse_name_list("additional_columns"),
        "external_columns": coalesce(when(has_headings, headings), array()).cast(
            "array<struct<heading: string, field: string>>"
        ),
    }
    return (
        tenants.withColumn(
            "_feature",
            try_element_at(F.filter("features", is_enabled_export_feature), lit(-1)),
        )
        .dropna(subset="_feature")
        .withColumn(
            "_config",
            documents.get_path(
                documents.parse("_feature.feature_config"), "export_config"
            ),
        )
        .withColumns(config_columns)
        .withColumn(
            "verified_dates_shown",
            expr("verification_queue_enabled AND NOT reference_review_state_enabled"),
        )
        .drop("_feature", "_config")
    )


def level_names() -> Column:
    """Map each category level to the tenant's name for it, falling back to the default."""
    return map_of(
        {
            level: coalesce(non_empty(f"category_names.{level}"), lit(default))
            for level, default in DEFAULT_LEVEL_NAMES.items()
        }
    )


def attribute_names() -> Column:
    """Return the names of the custom attributes that a tenant flattens into separate columns."""
    return array_union("base_keys", "comp_keys")


def external_layout(settings: DataFrame) -> Column:
    """Return the ``heading`` and ``field`` of each column in a tenant's customer-facing export."""
    column_specs = literal_struct_array(
        map(_ExportColumn._asdict, _EXTERNAL_COLUMNS),
        "heading string, field string, flag string, level string",
    )
    flags = enabled_flags(settings)
    labels = level_names()
    standard_specs = transform(
        F.filter(
            column_specs,
            lambda spec: spec["flag"].isNull() | array_contains(flags, spec["flag"]),
        ),
        lambda spec: named_struct(
            heading=concat_ws("", spec["heading"], labels[spec["level"]]),
            field=spec["field"],
        ),
    )
    return _deduplicate_headings(
        concat(
            standard_specs,
            _positional_columns(col("external_columns.heading"), "configured_cells"),
        )
    )


def internal_layout(match_columns: Sequence[str]) -> Column:
    """Return the ``heading`` and ``field`` of each column in a tenant's internal export.

    Flattened custom attributes replace their source JSON columns.
    """
    standard_names = literal_string_array(
        name for name in match_columns if name not in OPT_IN_COLUMNS
    )
    additional_names = array_intersect(
        "additional_columns", literal_string_array(match_columns)
    )
    excluded_names = when(
        size(attribute_names()) > 0,
        lit([f"{side}_custom_attributes" for side in SIDES]),
    )
    names = array_except(
        concat(standard_names, additional_names, lit(["segment"])),
        coalesce(excluded_names, array()),
    )
    stored_specs = transform(names, lambda name: named_struct(heading=name, field=name))
    return _deduplicate_headings(
        concat(stored_specs, _positional_columns(attribute_names(), "attribute_cells"))
    )


def cell_positions(layout: Column, shared_fields: Sequence[str]) -> Column:
    """Return each layout field's 1-based index among ``shared_fields``, the attributes and the configured columns."""
    attribute_fields = _positional_columns(attribute_names(), "attribute_cells")[
        "field"
    ]
    configured_fields = _positional_columns(
        col("external_columns.heading"), "configured_cells"
    )["field"]
    return bind(
        concat(
            literal_string_array(shared_fields), attribute_fields, configured_fields
        ),
        lambda all_fields: transform(
            layout["field"], lambda field: array_position(all_fields, field).cast("int")
        ),
    )


def _positional_columns(headings: Column, array_column: str) -> Column:
    """Reference tenant-defined columns by position so that their names cannot collide with shared fields."""
    return transform(
        headings,
        lambda heading, index: named_struct(
            heading=heading, field=format_string(f"{array_column}[%d]", index)
        ),
    )


def _deduplicate_headings(column_specs: Column) -> Column:
    """Deduplicate columns by heading, keeping the first position and the last definition."""

    def keep_last_definitions(specs: Column) -> Column:
        return transform(
            array_distinct(specs["heading"]),
            lambda heading: element_at(
                F.filter(specs, lambda spec: spec["heading"] == heading), -1
            ),
        )

    return bind(column_specs, keep_last_definitions)

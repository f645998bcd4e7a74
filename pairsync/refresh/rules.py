"""Column expressions that apply one refresh ``step`` to a match's ``stored`` values.

``stored`` maps the match's column names to their values. ``step`` holds the inputs that do not depend on them: the
requested keys with their source values, and the tenant settings. Separating the two lets the same rules evaluate
independent requests and replay a match's requests sequentially. Only requested keys are compared.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    create_map,
    get,
    lit,
    map_concat,
    map_contains_key,
    map_from_arrays,
    map_from_entries,
    to_json,
    transform,
    when,
)

from pairsync.functions import documents
from pairsync.functions.columns import bind, named_struct
from pairsync.plans.refresh_columns import CUSTOM_ATTRIBUTES
from pairsync.refresh import derived, gpc, pricing

# Listing statuses. Requesters and their tools depend on this wording.
SKU_MISSING = "Sku Missing"
MATCH_MISSING = "Aurora Data Missing"
GPC_MISSING = "GPC Data Missing"
GPC_ERROR = "Error in Processing Updation of GPC Data"
GPC_INVALID_KEY = "Error: Cannot read properties of undefined (reading 'val')"
PRICING_MISSING = "Pricing Parquet Data Missing"
PRICING_ERROR = "Error in Processing Pricing Parquet Data"
PRICING_INVALID_KEY = "Invalid Pricing Parquet Key"
NO_CHANGES = "No Changes Detected"
UPDATED = "Successfully Updated to DB"

TOTAL_SIZE_SOURCES = {
    "comp_total_size": "comp_size",
    "normalized_comp_total_size": "normalized_comp_size",
}
DERIVED_COLUMNS = (CUSTOM_ATTRIBUTES, "comp_brandtype", *TOTAL_SIZE_SOURCES)
# Match columns that the rules read but never write.
CONTEXT_COLUMNS = ("comp_source_store", "base_brandtype", "normalized_comp_size")
# Extra key in ``stored`` that holds the stored brand's type from the brand master.
LISTED_BRAND_TYPE = "listed_brand_type"

_SAME, _DIFFERS, _UNKNOWN = range(3)


def status(stored: Column, step: Column) -> Column:
    """Return the step's status. It can be ``UPDATED`` even if the stricter write comparison finds nothing to write."""

    def compare_key(request: Column) -> Column:
        old = stored[request["key"]]
        differs = (
            when(
                request["key"] == CUSTOM_ATTRIBUTES,
                derived.attributes_differ(old, step["members"]),
            )
            .when(~request["is_copy"], None)
            .when(
                step["from_gpc"] | request["is_reading"],
                gpc.is_modified_heuristic(old, request["candidate"]),
            )
            .otherwise(pricing.should_write(old, request["offered"]))
        )
        return coalesce(differs.cast("int"), lit(_UNKNOWN))

    def resolve_status(comparisons: Column) -> Column:
        first_is_unknown = get(comparisons, 0) == _UNKNOWN
        invalid_key_status = (
            when(
                step["from_gpc"],
                when(first_is_unknown, GPC_ERROR).otherwise(GPC_INVALID_KEY),
            )
            .when(first_is_unknown, PRICING_ERROR)
            .otherwise(PRICING_INVALID_KEY)
        )
        return (
            when(array_contains(comparisons, _UNKNOWN), invalid_key_status)
            .when(array_contains(comparisons, _DIFFERS), UPDATED)
            .otherwise(NO_CHANGES)
        )

    return coalesce(
        step["obstacle"],
        bind(
            array_remove(transform(step["requests"], compare_key), _SAME),
            resolve_status,
        ),
    )


def build_write_map(stored: Column, step: Column) -> Column:
    """Build the map of values that an update writes: the changed mapped columns plus the derived columns."""

    def needs_update(request: Column) -> Column:
        old = stored[request["key"]]
        new = request["candidate"]
        should_write = when(step["from_gpc"], gpc.should_write(old, new)).otherwise(
            pricing.should_write(old, new)
        )
        return request["is_copy"] & should_write

    mapped_writes = bind(
        F.filter(step["requests"], needs_update),
        lambda updates: map_from_arrays(updates["key"], updates["candidate"]),
    )
    return bind(
        mapped_writes,
        lambda written: map_concat(written, _derived_writes(stored, written, step)),
    )


def _derived_writes(stored: Column, copies: Column, step: Column) -> Column:
    keys = step["requests"]["key"]

    def refreshed_value(name: str) -> Column:
        """Return the written value, or the stored one if it is absent or ''. A written null becomes a placeholder."""
        written = when(
            map_contains_key(copies, name), coalesce(copies[name], lit("null"))
        )
        return when(written != "", written).otherwise(stored[name])

    def map_entry(name: str, value: Column) -> Column:
        return named_struct(key=lit(name), value=value)

    old_json = stored[CUSTOM_ATTRIBUTES]
    source_attributes = step["members"]
    new_json = when(
        step["from_gpc"], to_json(gpc.rebuild_custom_attributes(source_attributes))
    ).otherwise(
        to_json(
            pricing.merge_custom_attributes(
                documents.parse_variant_map(old_json), source_attributes, "variant"
            )
        )
    )
    attributes_changed = array_contains(
        keys, CUSTOM_ATTRIBUTES
    ) & derived.attributes_differ(old_json, source_attributes)
    attributes_entry = when(attributes_changed, map_entry(CUSTOM_ATTRIBUTES, new_json))

    classification = derived.classify_brand(
        refreshed_value("comp_brand"),
        stored["comp_source_store"],
        when(copies["comp_brand"] != "", step["offered_brand_type"]).otherwise(
            stored[LISTED_BRAND_TYPE]
        ),
        stored["base_brandtype"],
        step["copy_brand_type"],
    )
    brand_type_entry = when(
        array_contains(keys, "comp_brand"),
        bind(
            classification,
            lambda result: when(
                result.isNotNull(), map_entry("comp_brandtype", result["brand_type"])
            ),
        ),
    )

    # GPC keys are applied in request order: if the size comes after the pack size, the total uses the stored size.
    is_size_after_pack = array_position(keys, "comp_size") > array_position(
        keys, "comp_pack_size"
    )
    pack_size = refreshed_value("comp_pack_size")
    has_pack_size = array_contains(
        keys, "comp_pack_size"
    ) & derived.has_usable_pack_size(pack_size)
    unit_sizes = {
        total_column: when(
            step["from_gpc"] & is_size_after_pack, stored[size_column]
        ).otherwise(refreshed_value(size_column))
        for total_column, size_column in TOTAL_SIZE_SOURCES.items()
    }
    total_entries = [
        when(has_pack_size, map_entry(name, derived.total_size(pack_size, size)))
        for name, size in unit_sizes.items()
    ]
    return map_from_entries(
        array_compact(array(attributes_entry, brand_type_entry, *total_entries))
    )


def effect(stored: Column, step: Column) -> Column:
    """Return the updates to apply to ``stored`` before the next step, or null if the status is not ``UPDATED``."""

    def with_listed_brand_type(written: Column) -> Column:
        brand_type_map = create_map(lit(LISTED_BRAND_TYPE), step["offered_brand_type"])
        return when(
            map_contains_key(written, "comp_brand"), map_concat(written, brand_type_map)
        ).otherwise(written)

    return when(
        status(stored, step) == UPDATED,
        bind(build_write_map(stored, step), with_listed_brand_type),
    )

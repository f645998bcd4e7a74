"""Values derived during a refresh: extracted pack sizes, brand types and total sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    contains,
    equal_null,
    exists,
    lit,
    lower,
    map_entries,
    nullifzero,
    nvl2,
    when,
)

from pairsync.functions import documents
from pairsync.functions.columns import ColumnOrName, as_column, bind, named_struct
from pairsync.functions.numbers import number, plain_text
from pairsync.functions.text import (
    all_non_empty,
    is_empty,
    is_marker,
    non_empty,
    trim,
    null_if_placeholder,
)
from pairsync.operators.joins import lookup

# Marketplace listing fields that pack sizes are extracted from, most reliable first.
PACK_SIZE_SOURCE_PRIORITY = ("title", "size_attribute", "item_weight")

NATIONAL_BRAND = "NB"
BASIS_KEPT = "kept"


def prefers_extracted_pack_size() -> Column:
    """Check whether the competitor is in the store family for which the tenant prefers extracted pack sizes."""
    return contains("comp_source_store", non_empty("pack_size_store_family"))


def first_valid_pack_value(
    pack_sizes: Column,
    field: str,
    source_priority: Sequence[str] = PACK_SIZE_SOURCE_PRIORITY,
) -> Column:
    """Return the first non-placeholder 'size' or 'uom' among a listing's extracted pack sizes, trimmed."""
    return trim(
        coalesce(
            *(
                null_if_placeholder(pack_sizes[source][field])
                for source in source_priority
            )
        )
    )


def attributes_differ(
    stored_json: ColumnOrName, source_attributes: ColumnOrName
) -> Column:
    """Check whether any non-placeholder value in the ``source_attributes`` map differs from its stored value."""
    return bind(
        documents.members(stored_json),
        lambda stored: exists(
            map_entries(source_attributes),
            lambda entry: ~equal_null(entry["value"], stored[entry["key"]])
            & ~is_marker(entry["value"]),
        ),
    )


def build_brand_type_lookup(brand_master: DataFrame) -> DataFrame:
    """Deduplicate to one ``brand_type`` per lowercased store and brand to prevent join fan-out."""
    keys = [lower(name).alias(name) for name in ("source_store", "brand")]
    return (
        brand_master.filter(all_non_empty("brand_type"))
        .groupBy(keys)
        .agg(F.min("brand_type").alias("brand_type"))
    )


def with_brand_type(
    df: DataFrame,
    brand_type_lookup: DataFrame,
    store: ColumnOrName,
    brand: ColumnOrName,
    output_column: str,
) -> DataFrame:
    """Add the store and brand's type from ``build_brand_type_lookup`` as ``output_column``, or null if not found."""
    renamed_lookup = brand_type_lookup.withColumnRenamed("brand_type", output_column)
    return lookup(
        df, renamed_lookup, {"source_store": lower(store), "brand": lower(brand)}
    )


def classify_brand(
    brand: ColumnOrName,
    store: ColumnOrName,
    master_type: ColumnOrName,
    base_type: ColumnOrName,
    copy_enabled: ColumnOrName,
) -> Column:
    """Return a struct of the new ``brand_type`` and its ``basis``, or null to keep the stored type.

    Brands missing from the brand master default to national. A listing with a missing or placeholder brand
    inherits the type of the tenant's base product if ``copy_enabled`` is true.
    """
    basis = nvl2(master_type, lit("master"), lit("default"))
    lookup_result = named_struct(
        brand_type=coalesce(master_type, lit(NATIONAL_BRAND)), basis=basis
    )
    copied_result = named_struct(brand_type=base_type, basis=lit("copied"))
    return when(is_marker(brand), when(as_column(copy_enabled), copied_result)).when(
        ~is_empty(store), lookup_result
    )


def has_usable_pack_size(pack_size: ColumnOrName) -> Column:
    """Check whether totals can be recomputed. A missing pack size means a single item; a placeholder is unusable."""
    return is_empty(pack_size) | ~is_marker(pack_size)


def total_size(pack_size: ColumnOrName, unit_size: ColumnOrName) -> Column:
    """Return pack size times unit size as a string. Missing factors and zero or null results default to 1."""
    pack, unit = (
        when(is_empty(factor), 1.0).otherwise(number(factor))
        for factor in (pack_size, unit_size)
    )
    return plain_text(coalesce(nullifzero(pack * unit), lit(1.0)))

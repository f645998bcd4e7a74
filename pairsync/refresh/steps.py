"""Join each requested listing to its refresh inputs: its match, its source row and their brand types."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    concat,
    create_map,
    get,
    isnull,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    transform,
    when,
)

from pairsync.functions.columns import bind, literal_string_array, named_struct
from pairsync.functions.text import first_word, is_empty
from pairsync.operators.joins import Key, lookup, build_key_prefilter
from pairsync.plans.refresh_columns import (
    GPC,
    GPC_COLUMN_MAPPING,
    GPC_ATTRIBUTE_MAPPING,
    PRICING,
    PRICING_COLUMN_MAPPING,
    PRICING_ATTRIBUTE_MAPPING,
    applicable_column_mapping,
)
from pairsync.refresh import derived, gpc, pricing, rules
from pairsync.sources.schemas import PACK_SIZES
from pairsync.sources.warehouse import Warehouse

_TABLES = {
    "matches": "product_matches",
    "snapshots": "gpc_snapshots",
    "feed": "pricing_feed",
    "brand_master": "brand_master",
}


@dataclass(frozen=True)
class RefreshTables:
    """Input tables for a refresh."""

    matches: DataFrame
    snapshots: DataFrame
    feed: DataFrame
    brand_master: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse, **overrides: DataFrame) -> Self:
        """Read the tables from the warehouse, except those supplied in ``overrides``."""
        return cls(
            **overrides,
            **{
                field: warehouse.read(name)
                for field, name in _TABLES.items()
                if field not in overrides
            }
        )


def writable_columns(matches: DataFrame) -> list[str]:
    return [
        name
        for name in (*GPC_COLUMN_MAPPING, *rules.DERIVED_COLUMNS)
        if name in matches.columns
    ]


def _is_gpc_process() -> Column:
    return col("process_type") == GPC


def _by_source(gpc_value: Column | str, feed_value: Column | str) -> Column:
    return when(_is_gpc_process(), gpc_value).otherwise(feed_value)


def _with_source_rows(
    listings: DataFrame,
    tables: RefreshTables,
    column_mappings: Mapping[str, Mapping[str, str]],
    prefilter: Callable[[DataFrame, Key], DataFrame],
) -> DataFrame:
    """Add each listing's source row as ``offer``. Both sources are projected to one schema, so a single join suffices."""
    source_dfs = []
    if GPC in column_mappings:
        snapshots = gpc.newest_snapshots(
            prefilter(tables.snapshots, gpc.listing_join_key()),
            copies=array(*column_mappings[GPC].values()),
            members=array(*GPC_ATTRIBUTE_MAPPING.values()),
            readings="extra_details.all_pack_sizes",
            details=lit(None).cast("string"),
            gpc_id="gpc_id",
        )
        source_dfs.append(
            snapshots.select(
                lit(GPC), lit(""), lit(""), "source_store", "sku", "snapshot"
            )
        )
    if PRICING in column_mappings:
        source_struct = named_struct(
            copies=array(*column_mappings[PRICING].values()),
            members=array(*PRICING_ATTRIBUTE_MAPPING.values()),
            readings=lit(None).cast(PACK_SIZES),
            details="extradetails",
            gpc_id=lit(None).cast("long"),
        )
        crawls = pricing.deduplicate_crawls(
            prefilter(
                pricing.filter_latest_deliveries(tables.feed), pricing.MATCH_JOIN_KEY
            )
        )
        source_dfs.append(
            crawls.select(lit(PRICING), *pricing.MATCH_JOIN_KEY, source_struct)
        )
    key = {
        "source": "process_type",
        "client": _by_source("", col("company_code")),
        "product": _by_source("", col("base_sku")),
        "source_store": "comp_source_store",
        "sku": _by_source(lower("comp_sku"), col("comp_sku")),
    }
    return lookup(
        listings, reduce(DataFrame.union, source_dfs).toDF(*key, "offer"), key
    )


def _label_values(
    values_column: str, mappings: Mapping[str, Mapping[str, str]]
) -> Column:
    """Build a map from the source's mapping keys to its values, which pass through the joins as an array."""
    keys = (
        when(col("process_type") == source, literal_string_array(mapping))
        for source, mapping in mappings.items()
    )
    return map_from_arrays(coalesce(*keys), values_column)


def build_refresh_steps(
    listings: DataFrame,
    tables: RefreshTables,
    sources: tuple[str, ...] = (GPC, PRICING),
) -> DataFrame:
    """Add the ``stored`` and ``step`` columns used by ``rules``, plus ``active`` and the snapshot's ``gpc_id``.

    ``listings`` is read several times. The queue is usually tiny relative to the tables, so prefiltering skips most data.
    """
    prefilter = build_key_prefilter(listings)
    column_mappings = {
        GPC: applicable_column_mapping(
            GPC_COLUMN_MAPPING, tables.matches, tables.snapshots
        ),
        PRICING: applicable_column_mapping(
            PRICING_COLUMN_MAPPING, tables.matches, tables.feed
        ),
    }
    stored_columns = [*writable_columns(tables.matches), *rules.CONTEXT_COLUMNS]
    match_key = ["match_id", "company_code", "base_source_store"]
    matches = prefilter(tables.matches, match_key).select(
        *match_key, "active", array(*stored_columns).alias("_stored")
    )
    df = _with_source_rows(
        listings,
        tables,
        {source: column_mappings[source] for source in sources},
        prefilter,
    )
    df = lookup(df, matches, match_key)

    df = df.withColumns(
        {
            "_offered": _label_values("offer.copies", column_mappings),
            "_readings": _requested_readings(),
        }
    )
    brand_types = derived.build_brand_type_lookup(tables.brand_master)
    store, brand = (
        get("_stored", stored_columns.index(name))
        for name in ("comp_source_store", "comp_brand")
    )
    df = derived.with_brand_type(df, brand_types, store, brand, "_stored_type")
    df = derived.with_brand_type(
        df, brand_types, store, "_offered.comp_brand", "_offered_type"
    )

    skip_reason = (
        when(is_empty("comp_sku"), rules.SKU_MISSING)
        .when(_is_gpc_process() & isnull("offer"), rules.GPC_MISSING)
        .when(isnull("_stored"), rules.MATCH_MISSING)
        .when(isnull("offer"), rules.PRICING_MISSING)
    )
    step = named_struct(
        obstacle=skip_reason,
        from_gpc=_is_gpc_process(),
        requests=transform("keys", _requested_key_struct),
        members=_label_values(
            "offer.members",
            {GPC: GPC_ATTRIBUTE_MAPPING, PRICING: PRICING_ATTRIBUTE_MAPPING},
        ),
        offered_brand_type="_offered_type",
        copy_brand_type="copy_brand_type",
    )
    stored = map_from_arrays(
        literal_string_array([*stored_columns, rules.LISTED_BRAND_TYPE]),
        concat("_stored", array("_stored_type")),
    )
    snapshot_id = when(~is_empty("comp_sku"), col("offer.gpc_id")).alias("gpc_id")
    return df.select(
        *listings.columns,
        "active",
        snapshot_id,
        stored.alias("stored"),
        step.alias("step")
    )


@cache
def _requested_readings() -> Column:
    """Return extracted pack sizes, parsing the feed's double-encoded JSON only when a size or unit is requested."""
    is_requested = arrays_overlap(
        "keys", literal_string_array(["comp_size", "comp_uom"])
    )
    pack_sizes = coalesce("offer.readings", pricing.pack_sizes("offer.details"))
    return when(
        derived.prefers_extracted_pack_size() & is_requested,
        bind(pack_sizes, _pack_size_map),
    )


def _pack_size_map(pack_sizes: Column) -> Column:
    size, uom = (
        derived.first_valid_pack_value(pack_sizes, field) for field in ("size", "uom")
    )
    return create_map(lit("comp_size"), size, lit("comp_uom"), uom)


def _requested_key_struct(key: Column) -> Column:
    source_value = col("_offered")[key]
    extracted_value = col("_readings")[key]
    return named_struct(
        key=key,
        is_copy=array_contains(map_keys("_offered"), key).eqNullSafe(True),
        is_reading=extracted_value.isNotNull(),
        offered=source_value,
        candidate=coalesce(
            extracted_value,
            when(key == "comp_pack_size", first_word(source_value)).otherwise(
                source_value
            ),
        ),
    )

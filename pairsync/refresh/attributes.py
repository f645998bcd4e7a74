"""Preview the changes a full refresh would make to matches, independently of update requests."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    nvl2,
    to_json,
    when,
)

from pairsync.functions import documents
from pairsync.functions.columns import map_of, named_struct
from pairsync.functions.matches import is_live
from pairsync.functions.text import PLACEHOLDERS, first_word, normalize_text
from pairsync.operators.joins import lookup
from pairsync.plans.refresh_columns import (
    CUSTOM_ATTRIBUTES,
    GPC_COLUMN_MAPPING,
    GPC_ATTRIBUTE_MAPPING,
    PRICING_COLUMN_MAPPING,
    PRICING_ATTRIBUTE_MAPPING,
    applicable_column_mapping,
)
from pairsync.refresh import derived, gpc, pricing

CROSS_CHECKED_COLUMNS = ("comp_title", "comp_brand", "comp_size", "comp_uom")


def _candidate_values(mapping: Mapping[str, str]) -> dict[str, Column | str]:
    return {
        target: first_word(source) if target == "comp_pack_size" else source
        for target, source in mapping.items()
    }


def _changes(
    joined: DataFrame, source_struct: str, should_write: Callable[[str, str], Column]
) -> DataFrame:
    columns = joined.schema[source_struct].dataType.names
    stack_args = ", ".join(
        f"'{name}', {name}, {source_struct}.{name}" for name in columns
    )
    unpivoted = joined.selectExpr(
        "match_id",
        f"stack({len(columns)}, {stack_args}) AS (column_name, old_value, new_value)",
    )
    return unpivoted.filter(should_write("old_value", "new_value"))


def gpc_changes(matches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per match and mapped column that the latest snapshot would overwrite."""
    candidates = _candidate_values(
        applicable_column_mapping(GPC_COLUMN_MAPPING, matches, snapshots)
    )
    return _changes(
        gpc.with_latest_snapshot(
            gpc.filter_refreshable(matches), snapshots, **candidates
        ),
        "snapshot",
        gpc.should_write,
    )


def pricing_changes(matches: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per match and mapped column that the pricing row would overwrite."""
    candidates = _candidate_values(
        applicable_column_mapping(PRICING_COLUMN_MAPPING, matches, feed)
    )
    return _changes(
        pricing.with_pricing_row(matches, feed, **candidates),
        "pricing",
        pricing.should_write,
    )


def current_pricing_rows(matches: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each ``match_id`` with its pricing row and the number of distinct ``versions`` delivered."""
    pricing_rows = pricing.deduplicate_crawls(
        pricing.filter_latest_deliveries(feed).distinct(), versions=count("*")
    )
    join_keys = pricing.MATCH_JOIN_KEY
    return lookup(
        matches.select("match_id", *join_keys.values()),
        pricing_rows,
        join_keys,
        "inner",
    ).drop(*join_keys.values())


def gpc_attribute_replacements(matches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return matches with outdated custom attributes, with the replacements as JSON and as separate columns."""
    joined = gpc.with_latest_snapshot(
        gpc.filter_refreshable(matches), snapshots, **GPC_ATTRIBUTE_MAPPING
    )
    source_attributes = map_of(
        {name: f"snapshot.{name}" for name in GPC_ATTRIBUTE_MAPPING}
    )
    outdated = joined.filter(
        derived.attributes_differ(CUSTOM_ATTRIBUTES, source_attributes)
    )
    rebuilt = outdated.select(
        "match_id", gpc.rebuild_custom_attributes(source_attributes).alias("rebuilt")
    )
    attribute_columns = (f"rebuilt.{name}" for name in GPC_ATTRIBUTE_MAPPING)
    return rebuilt.select(
        "match_id", to_json("rebuilt").alias(CUSTOM_ATTRIBUTES), *attribute_columns
    )


def pricing_attribute_merges(matches: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per merged attribute for each match with outdated custom attributes."""
    joined = pricing.with_pricing_row(matches, feed, **PRICING_ATTRIBUTE_MAPPING)
    source_attributes = map_of(
        {name: f"pricing.{name}" for name in PRICING_ATTRIBUTE_MAPPING}
    )
    merged = pricing.merge_custom_attributes(
        documents.members(CUSTOM_ATTRIBUTES), source_attributes, "string"
    )
    outdated = joined.filter(
        derived.attributes_differ(CUSTOM_ATTRIBUTES, source_attributes)
    )
    return outdated.select(
        "match_id", explode(merged).alias("attribute_name", "attribute_value")
    )


def preferred_pack_sizes(
    matches: DataFrame, tenants: DataFrame, snapshots: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the size and unit that each source (``origin``) would supply for marketplace matches."""
    store_families = tenants.select("company_code", "pack_size_store_family")
    marketplace_matches = matches.join(store_families, "company_code").filter(
        derived.prefers_extracted_pack_size()
    )
    gpc_sizes = gpc.with_latest_snapshot(
        marketplace_matches,
        snapshots,
        size="size",
        uom="uom",
        readings="extra_details.all_pack_sizes",
    )
    pricing_sizes = pricing.with_pricing_row(
        marketplace_matches, feed, size="size", uom="uom", details="extradetails"
    )
    combined_sizes = gpc_sizes.select(
        "match_id", lit("gpc").alias("origin"), "snapshot.*"
    ).union(
        pricing_sizes.select(
            "match_id",
            lit("pricing"),
            "pricing.size",
            "pricing.uom",
            pricing.pack_sizes("pricing.details"),
        )
    )
    extracted_columns = {
        f"{field}_reading": derived.first_valid_pack_value(col("readings"), field)
        for field in ("size", "uom")
    }
    return combined_sizes.withColumns(extracted_columns).selectExpr(
        "match_id",
        "origin",
        *extracted_columns,
        "coalesce(size_reading, size) AS comp_size",
        "coalesce(uom_reading, uom) AS comp_uom",
    )


def refreshed_brand_types(
    matches: DataFrame,
    tenants: DataFrame,
    snapshots: DataFrame,
    brand_master: DataFrame,
) -> DataFrame:
    """Return each match's brand, brand type and classification ``basis`` after a refresh from the global catalog."""
    new_brand = when(
        gpc.should_write("comp_brand", "snapshot.brand"), col("snapshot.brand")
    )
    enriched = (
        gpc.with_latest_snapshot(matches, snapshots, "left", brand="brand")
        .join(tenants.select("company_code", "copy_brand_type"), "company_code", "left")
        .withColumn("comp_brand", coalesce(new_brand, "comp_brand"))
    )
    enriched = derived.with_brand_type(
        enriched,
        derived.build_brand_type_lookup(brand_master),
        "comp_source_store",
        "comp_brand",
        "listed",
    )
    classification = derived.classify_brand(
        "comp_brand", "comp_source_store", "listed", "base_brandtype", "copy_brand_type"
    )
    return enriched.withColumn("verdict", classification).select(
        "match_id",
        "comp_brand",
        nvl2("verdict", "verdict.brand_type", "comp_brandtype").alias("comp_brandtype"),
        coalesce("verdict.basis", lit(derived.BASIS_KEPT)).alias("basis"),
    )


def recomputed_totals(matches: DataFrame) -> DataFrame:
    """Recompute the raw and normalized total sizes, as strings, for matches with a usable pack size."""
    return matches.filter(derived.has_usable_pack_size("comp_pack_size")).select(
        "match_id",
        derived.total_size("comp_pack_size", "comp_size").alias("comp_total_size"),
        derived.total_size("comp_pack_size", "normalized_comp_size").alias(
            "normalized_comp_total_size"
        ),
    )


def disagreement_by_store(
    matches: DataFrame, snapshots: DataFrame, feed: DataFrame
) -> DataFrame:
    """Count source conflicts per store and attribute, and how often the stored value agrees with each source."""
    mapping = {name: GPC_COLUMN_MAPPING[name] for name in CROSS_CHECKED_COLUMNS}
    matches_with_pricing = pricing.with_pricing_row(
        matches.filter(is_live()), feed, **mapping
    )
    comparison_structs = [
        named_struct(
            attribute_name=lit(source),
            stored=target,
            in_gpc=normalize_text(f"snapshot.{target}"),
            in_feed=normalize_text(f"pricing.{target}"),
        )
        for target, source in mapping.items()
    ]
    comparisons = (
        gpc.with_latest_snapshot(matches_with_pricing, snapshots, **mapping)
        .select("comp_source_store", inline(array(*comparison_structs)))
        .filter(
            ~col("in_gpc").isin(*PLACEHOLDERS) & ~col("in_feed").isin(*PLACEHOLDERS)
        )
    )
    sources_differ = expr("in_gpc <> in_feed")
    return comparisons.groupBy("comp_source_store", "attribute_name").agg(
        count("*").alias("compared"),
        count_if(sources_differ).alias("disagreeing"),
        count_if(sources_differ & (normalize_text("stored") == col("in_gpc"))).alias(
            "follows_gpc"
        ),
        count_if(sources_differ & (normalize_text("stored") == col("in_feed"))).alias(
            "follows_pricing"
        ),
    )

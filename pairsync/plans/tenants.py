"""Views of the ``tenants`` table, which holds one settings document per tenant."""

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
)

from pairsync.functions.columns import all_of, map_of
from pairsync.functions.matches import is_live
from pairsync.functions.text import non_empty

TENANTS_PER_PASS = 5_000


def iter_tenant_groups(rows: DataFrame) -> Iterator[list[str]]:
    """Yield sorted, distinct ``company_code`` values in batches small enough to plan in one pass."""
    codes = remaining = rows.select("company_code").dropna().distinct()
    while batch := [
        code for (code,) in remaining.orderBy("company_code").take(TENANTS_PER_PASS)
    ]:
        yield batch
        if len(batch) < TENANTS_PER_PASS:
            return
        remaining = codes.filter(col("company_code") > batch[-1])


def collect_tenant_codes(rows: DataFrame) -> list[str]:
    """Collect sorted, distinct ``company_code`` values. Intended for rows from one ``iter_tenant_groups`` batch."""
    return [code for batch in iter_tenant_groups(rows) for code in batch]


def enabled_flags(tenants: DataFrame) -> Column:
    """Return the names of a tenant's enabled boolean settings."""
    flags = [name for name, data_type in tenants.dtypes if data_type == "boolean"]
    flag_exprs = ", ".join(f"IF(`{flag}`, '{flag}', NULL)" for flag in flags)
    return expr(f"array_compact(array({flag_exprs}))")


def filter_sync_enabled_tenants(tenants: DataFrame) -> DataFrame:
    return tenants.filter("catalog_syncup_process")


def open_banners() -> Column:
    """Return a tenant's active competitor banners, treating a null ``is_banner_inactive`` as active."""
    return F.filter(
        "competitor_banners",
        lambda banner: ~banner["is_banner_inactive"].eqNullSafe(True),
    )


def competitor_keys() -> Column:
    """Return the distinct store keys of a tenant's active banners."""
    return array_distinct(array_compact(open_banners()["store_key"]))


def competitor_stores(tenants: DataFrame) -> DataFrame:
    """Return one row per tenant (``company_code``) and active competitor store (``comp_source_store``)."""
    return tenants.select(
        "company_code", explode(competitor_keys()).alias("comp_source_store")
    )


def competitors(tenants: DataFrame) -> DataFrame:
    """Return one row per active banner, with its tenant-specific store name.

    ``confirmed_active`` is stricter: it requires ``is_banner_inactive`` to be false rather than null.
    """
    banners = tenants.select(
        "company_code", posexplode("competitor_banners").alias("index", "banner")
    )
    return banners.filter("banner.is_banner_inactive IS NOT TRUE").select(
        "company_code",
        expr("index + 1 AS banner_position"),
        col("banner.store_key").alias("source_store"),
        "banner.display",
        coalesce(
            non_empty("banner.client_specific_store_name"), "banner.display"
        ).alias("store_name"),
        isnotnull("banner.is_banner_inactive").alias("confirmed_active"),
    )


def look_up_competitors(
    tenants: DataFrame,
    filters: Mapping[str, Any] | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the fields in ``keys`` (default: display name) for confirmed active banners matching ``filters``.

    The result has one row per banner and field. Null or unknown fields never match, and unknown keys are skipped.
    """
    banners = tenants.select(
        "company_code", posexplode("competitor_banners").alias("index", "banner")
    )
    field_names = banners.schema["banner"].dataType.names
    banner = col("banner")
    predicate = all_of(
        banner[name] == value if name in field_names else lit(False)
        for name, value in (filters or {}).items()
    )
    fields = map_of(
        {
            name: banner[name].cast("string")
            for name in keys or ["display"]
            if name in field_names
        }
    )
    return banners.filter(~banner["is_banner_inactive"] & predicate).select(
        "company_code",
        expr("index + 1 AS banner_position"),
        explode(fields.cast("map<string,string>")).alias("field_name", "field_value"),
    )


def competitor_match_counts(tenants: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``competitors`` with the tenant's live match count for each competitor."""
    counts = (
        matches.filter(is_live())
        .groupBy("company_code", col("comp_source_store").alias("source_store"))
        .agg(count("*").alias("live_matches"))
    )
    active_banners = competitors(tenants)
    joined = active_banners.join(counts, ["company_code", "source_store"], "left")
    return joined.select(*active_banners.columns, "live_matches").fillna(
        0, "live_matches"
    )

"""Column expressions for export fields, evaluated on matches joined with their tenant's export settings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    get,
    isnull,
    left,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    unix_seconds,
    when,
)

from pairsync.functions import documents
from pairsync.functions.columns import any_of, bind, map_of
from pairsync.functions.matches import (
    MANAGER_VERIFIED,
    WORKER_VERIFIED,
    is_verified,
    store_short_name,
)
from pairsync.functions.numbers import plain_text
from pairsync.functions.text import (
    capitalize_first,
    is_empty,
    non_empty,
    or_empty,
    spreadsheet_code,
    trim,
)
from pairsync.functions.times import minute_text, utc_date
from pairsync.plans.export_layout import SIDES
from pairsync.plans.tenants import open_banners

# Keywords that identify internal staff email addresses, which must be hidden from customers.
STAFF_KEYWORDS = ("inhouse", "backoffice")

# Customer-facing labels for review states.
REVIEW_LABELS = {
    "unverified": "Unverified",
    WORKER_VERIFIED: "Worker Verified",
    MANAGER_VERIFIED: "Manager Verified",
}

# The JSON values of a custom attribute that are exported as an empty cell.
BLANK_ATTRIBUTE_VALUES = ("null", "false", "0", '""', '" "', '"NA"', '"null"', '"n/a"')


def internal_fields() -> dict[str, Column]:
    """Build the columns reformatted in every export: two dates and the tenant's label for the match reason."""
    verified_at = unix_seconds(
        coalesce("manager_verified_date", "customer_verified_date")
    )
    labels = F.filter(
        "equivalent_mappings",
        lambda entry: entry["reason_value"] == col("match_reason"),
    )
    return {
        "match_date": minute_text(coalesce(verified_at, "match_date", lit(0)), "/"),
        "client_sku_first_seen_date": minute_text(
            coalesce("client_sku_first_seen_date", lit(0)), "/"
        ),
        "match_reason": when(is_empty("match_reason"), "")
        .when(isnull("equivalent_mappings"), col("match_reason"))
        .otherwise(lower(get(labels, 0)["modified_key"])),
    }


def customer_fields() -> dict[str, Column]:
    """Build the customer-facing name, code and text columns."""
    is_email = col("matcher").rlike(r"(?U)\S@\S+\.\S")
    is_staff = any_of(lower("matcher").contains(keyword) for keyword in STAFF_KEYWORDS)
    banners = F.filter(
        open_banners(), lambda banner: banner["store_key"] == col("comp_source_store")
    )
    banner = try_element_at(banners, lit(-1))
    display_name = coalesce(
        non_empty(banner["display"]), store_short_name("comp_source_store")
    )
    return {
        "uploaded_by": when(is_email & ~is_staff, trim("matcher")),
        "base": store_short_name("base_source_store"),
        "base_sku": spreadsheet_code("base_sku"),
        "base_upc": spreadsheet_code("base_upc"),
        "competitor": coalesce(
            non_empty(banner["client_specific_store_name"]), display_name
        ),
        "competitor_name": when(col("competitor_name_enabled"), display_name),
        "comp_sku": spreadsheet_code(
            coalesce(non_empty("comp_custom_sku"), "comp_sku")
        ),
        "comp_upc": spreadsheet_code("comp_upc"),
        "comp_title": regexp_replace("comp_title", "[^a-zA-Z0-9 &-]", ""),
        "internal_review_state": capitalize_first("internal_review_state"),
        "segment": or_empty("segment"),
    }


def review_fields() -> dict[str, Column]:
    """Build the review label and date columns.

    For tenants with a verification queue, manager verification counts only if the worker confirmed the match. Tenants
    that track reference matches get a separate label for them, and one timestamp instead of two dates.
    """
    state = col("customer_review_state")
    is_manager_verified = state == MANAGER_VERIFIED
    use_reference_state = col("reference_review_state_enabled") & is_verified()
    show_dates = col("verified_dates_shown") & is_verified()
    is_confirmed = col("tpvr_worker_choice").eqNullSafe("verify_match")
    effective_state = when(show_dates & ~is_confirmed, WORKER_VERIFIED).otherwise(state)
    suffix = when(
        use_reference_state & (col("match_type") == "reference"), " Reference"
    ).otherwise("")
    reviewed_at = when(is_manager_verified, col("manager_verified_date")).otherwise(
        col("customer_verified_date")
    )
    return {
        "customer_review_state": concat(
            coalesce(_review_label_map()[effective_state], state), suffix
        ),
        "worker_review_timestamp": when(
            use_reference_state, minute_text(unix_seconds(reviewed_at))
        ),
        "customer_verified_date": when(
            show_dates, utc_date("customer_verified_date").cast("string")
        ),
        "manager_verified_date": when(
            show_dates & is_manager_verified & is_confirmed,
            utc_date("manager_verified_date").cast("string"),
        ),
    }


def _review_label_map() -> Column:
    return map_of({state: lit(label) for state, label in REVIEW_LABELS.items()})


def flattened_attributes() -> dict[str, Column]:
    """Build ``base_attributes`` and ``comp_attributes``, which map the tenant's configured keys to cell values.

    A JSON column is read only for tenants that list it under ``additional_columns``, and is parsed once per row.
    """
    return {
        f"{side}_attributes": _flatten_json(f"{side}_custom_attributes", f"{side}_keys")
        for side in SIDES
    }


def _flatten_json(json_column: str, keys_column: str) -> Column:
    def format_cell(value: Column, key: Column) -> Column:
        def format_json_value(json_text: Column) -> Column:
            double_value = when(
                schema_of_variant(value) == "DOUBLE", value.try_cast("double")
            )
            return (
                when(
                    json_text.isin(*BLANK_ATTRIBUTE_VALUES) | (double_value == 0), None
                )
                .when(double_value.isNotNull(), plain_text(double_value))
                .when(
                    left(json_text, lit(1)).isin("{", "["),
                    documents.members(json_column)[key],
                )
                .otherwise(value.cast("string"))
            )

        return bind(to_json(value), format_json_value)

    should_parse = array_contains("additional_columns", json_column) & (
        size(keys_column) > 0
    )
    parsed = when(should_parse, documents.parse_variant_map(json_column))
    return map_from_arrays(
        keys_column,
        bind(
            parsed,
            lambda attrs: transform(
                keys_column, lambda key: format_cell(attrs[key], key)
            ),
        ),
    )


def make_field_reader(
    matches_df: DataFrame, settings_df: DataFrame
) -> Callable[[Column, Column], Column]:
    """Return a function that resolves a configured field name, given a struct of the row's ``flattened_attributes``.

    Competitor attributes take precedence over base attributes, followed by match columns. Only string columns
    referenced by a tenant are read, so the number of collected names is bounded by the table's column count.
    """
    string_cols = [
        name for name, data_type in matches_df.dtypes if data_type == "string"
    ]
    referenced_df = settings_df.select(
        explode("external_columns.field").alias("name")
    ).filter(col("name").isin(string_cols))
    referenced_cols = sorted(row.name for row in referenced_df.distinct().collect())

    def read_field(field: Column, attributes: Column) -> Column:
        value = when(
            array_contains("comp_keys", field), attributes["comp_attributes"][field]
        )
        value = value.when(
            array_contains("base_keys", field), attributes["base_attributes"][field]
        )
        for name in referenced_cols:
            value = value.when(field == name, col(name))
        return value

    return read_field


def explode_custom_attributes(
    matches_df: DataFrame, settings_df: DataFrame
) -> DataFrame:
    """Return one row per match, side and tenant-configured custom attribute."""
    joined_df = matches_df.join(
        settings_df.filter("size(base_keys) + size(comp_keys) > 0"), "company_code"
    )
    attributes_by_side = map_of(dict(zip(SIDES, flattened_attributes().values())))
    return (
        joined_df.select(
            "match_id",
            "company_code",
            explode_outer(attributes_by_side).alias("side", "attributes"),
        )
        .select("*", explode("attributes").alias("attribute_name", "attribute_value"))
        .select("match_id", "side", "attribute_name", "company_code", "attribute_value")
    )


def configured_cells(matches_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Return one row per match and extra customer column configured by its tenant."""
    read_field = make_field_reader(matches_df, settings_df)
    joined_df = matches_df.join(
        settings_df.filter("size(external_columns) > 0"), "company_code"
    )
    attributes = flattened_attributes()
    exploded_df = joined_df.withColumns(attributes).select(
        "*", posexplode("external_columns").alias("at", "cell")
    )
    return exploded_df.select(
        "match_id",
        "cell.heading",
        "company_code",
        (col("at") + 1).alias("column_position"),
        read_field(col("cell.field"), struct(*attributes)).alias("cell_value"),
    )


def row_segments() -> Column:
    """Return the configured segments that an exported match belongs to, preserving their configured casing."""
    entries = F.filter(
        "base_segments", lambda entry: entry["banner"] == col("base_source_store")
    )
    segment_names = array_distinct(get(entries, 0)["segments"])
    matching_segments = F.filter(
        segment_names, lambda name: lower(name) == lower("segment")
    )
    return coalesce(when(col("segment_view"), matching_segments), array())

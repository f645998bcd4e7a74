"""The declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING_ARRAY = ArrayType(StringType())
MONEY = DecimalType(12, 2)


class SchemaError(ValueError):
    """Raised when a table does not match its declared schema."""


def _struct(*groups: str | tuple[str, DataType]) -> StructType:
    """Build a schema from groups of space-separated field names, each with an optional type (string by default)."""
    typed_groups = [
        (group, StringType()) if isinstance(group, str) else group for group in groups
    ]
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in typed_groups
            for name in names.split()
        ]
    )


TENANTS = _struct(
    "company_code",
    ("base_banners", STRING_ARRAY),
    (
        "competitor_banners",
        ArrayType(
            _struct(
                "store_key display client_specific_store_name",
                ("is_banner_inactive", BooleanType()),
            )
        ),
    ),
    ("base_segments", ArrayType(_struct("banner", ("segments", STRING_ARRAY)))),
    ("equivalent_mappings", ArrayType(_struct("reason_value modified_key"))),
    (
        "mapping_overrides",
        ArrayType(
            _struct(
                "target_column",
                ("sources", STRING_ARRAY),
                "transform_name json_key enabled_by_flag",
            )
        ),
    ),
    (
        "features",
        ArrayType(
            _struct("feature_name", ("is_enabled", BooleanType()), "feature_config")
        ),
    ),
    (
        "category_names",
        _struct(
            "category subcategory sub_subcategory sub_sub_subcategory sub_sub_sub_subcategory"
        ),
    ),
    ("synced_capture_date", DateType()),
    ("tpvr_level", IntegerType()),
    ("reports_available", STRING_ARRAY),
    "pack_size_store_family",
    (
        """catalog_syncup_process catalog_active_only_sync multi_upc_resolution_enabled total_size_from_size_and_pack
        allow_additional_attribute json_category_override_enabled segment_view uom_normalization_flag_enabled
        pack_size_enabled verification_queue_enabled tpvr_comment_enabled copy_brand_type ml_driven_upc_approval""",
        BooleanType(),
    ),
)

BRAND_MASTER = _struct("source_store brand brand_type")

CATALOG_SNAPSHOTS = _struct(
    "company_code source_store",
    ("capture_date", DateType()),
    "sku parent_sku custom_sku upc product_title product_description product_url image_url brand brand_type",
    "category subcategory sub_subcategory sub_sub_subcategory size",
    ("product_weight_size", MONEY),
    "uom product_weight_uom pack_size total_size",
    ("effective_price reg_price list_price", MONEY),
    "dimensions manufacturer_part_number model_number segment",
    ("is_active", BooleanType()),
    "additional_attributes",
)

PRODUCT_MATCHES = _struct(
    ("match_id", LongType()),
    "company_code base_source_store base_sku comp_source_store comp_sku match_type match_status",
    ("active", BooleanType()),
    "deleted_by",
    ("deleted_date", TimestampType()),
    ("match_date client_sku_first_seen_date", LongType()),
    "matcher model_used",
    ("score", DoubleType()),
    "match_reason customer_review_state internal_review_state",
    (
        "customer_verified_date manager_verified_date updated_manager_verified_date",
        TimestampType(),
    ),
    "tpvr_worker tpvr_worker_choice tpvr_manager tpvr_rejection_comment internal_notes",
    "base_upc base_parent_sku base_custom_sku base_title base_description base_url base_img base_brand base_brandtype",
    "base_category base_subcategory base_sub_subcategory base_sub_sub_subcategory base_sub_sub_sub_subcategory",
    "base_size base_uom base_pack_size base_total_size base_price base_alt_price base_dimensions",
    "base_mfr_part_number base_custom_attributes normalized_base_uom",
    "comp_upc comp_custom_sku comp_title comp_description comp_url comp_brand comp_brandtype",
    "comp_category comp_subcategory comp_sub_subcategory comp_size comp_uom comp_pack_size comp_total_size",
    "comp_price comp_mfr_part_number comp_dimensions comp_custom_attributes",
    "normalized_comp_uom normalized_comp_size normalized_comp_total_size",
)

_REVIEW_EXCLUDED_COLUMNS = (
    "base_description",
    "base_img",
    "base_dimensions",
    "comp_description",
)
REVIEW_MATCHES = StructType(
    [field for field in PRODUCT_MATCHES if field.name not in _REVIEW_EXCLUDED_COLUMNS]
).add("is_catalog_active", BooleanType())

PACK_SIZES = _struct(("title size_attribute item_weight", _struct("size uom")))

GPC_SNAPSHOTS = _struct(
    ("gpc_id", LongType()),
    "sku source_store",
    ("capture_date", DateType()),
    "upc custom_sku product_title product_description product_url brand category subcategory sub_subcategory",
    "size uom pack_size model_number dimensions list_price product_total_size product_total_uom",
    (
        "pharmacy",
        _struct(
            "strength_concentration strength_concentration_uom pharmacy_package_quantity",
            "pharmacy_package_quantity_uom package_quantity package_quantity_uom",
        ),
    ),
    ("extra_details", _struct(("all_pack_sizes", PACK_SIZES))),
)

PRICING_FEED = _struct(
    "client feed_year feed_month feed_day base_sku source_store sku",
    ("crawled_at", TimestampType()),
    "upc comp_custom_sku product_title product_description product_url brand category subcategory sub_subcategory",
    "size uom pack_size model_number dimension effective_price",
    "pricing_comp_product_total_size pricing_comp_product_total_uom",
    "pricing_comp_strength_concentration_size pricing_comp_strength_concentration_uom extradetails",
)

MATCH_SUGGESTIONS = _struct(
    ("suggestion_id", LongType()),
    ("load_date", DateType()),
    ("suggested_at", TimestampType()),
    "company_code base_source_store base_sku comp_source_store comp_sku match_type model_used",
    ("score", DoubleType()),
    "base_upc comp_upc base_brand comp_brand base_size comp_size",
)

INGEST_REPLIES = _struct(
    ("suggestion_id", LongType()),
    ("replied_at", TimestampType()),
    ("success", BooleanType()),
    "reason",
)

INGESTION_REQUESTS = _struct(
    "request_id",
    ("process_id", LongType()),
    "company_code ingestion_status status_comments",
    ("created_timestamp updated_timestamp", TimestampType()),
)

UPDATE_REQUESTS = _struct(
    "request_id",
    ("process_id", LongType()),
    "company_code process_type update_level ingestion_user base_source_store comp_source_store",
    ("match_id", LongType()),
    "base_sku comp_sku additional_attributes ingestion_status status_comments",
    ("ingested_timestamp updated_timestamp", TimestampType()),
)

MATCH_AUDIT = _struct(
    "audit_id company_code",
    ("match_id", LongType()),
    "updated_by",
    ("updated_timestamp", TimestampType()),
    "updated_reason update_action old_value new_value base_sku comp_sku comp_source_store update_source",
)

INPUT_TABLES = {
    "tenants": TENANTS,
    "brand_master": BRAND_MASTER,
    "catalog_snapshots": CATALOG_SNAPSHOTS,
    "product_matches": PRODUCT_MATCHES,
    # The next upstream delivery of matches, used by runs that simulate ingesting one.
    "later_matches": PRODUCT_MATCHES,
    "review_matches": REVIEW_MATCHES,
    "gpc_snapshots": GPC_SNAPSHOTS,
    "pricing_feed": PRICING_FEED,
    "match_suggestions": MATCH_SUGGESTIONS,
    "ingest_replies": INGEST_REPLIES,
    "ingestion_requests": INGESTION_REQUESTS,
    "update_requests": UPDATE_REQUESTS,
    "match_audit": MATCH_AUDIT,
}


def check_schema(actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` if the column names or types differ, ignoring column order."""
    actual_fields, expected_fields = (
        {field.simpleString() for field in schema} for schema in (actual, expected)
    )
    if actual_fields != expected_fields:
        raise SchemaError(
            f"missing columns: {sorted(expected_fields - actual_fields)}; unexpected columns: {sorted(actual_fields - expected_fields)}"
        )

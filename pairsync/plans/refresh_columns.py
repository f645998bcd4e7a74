"""Column mappings from the two listing sources to a match's ``comp_`` columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

GPC, PRICING = "gpc", "pricing_parquet"
CUSTOM_ATTRIBUTES = "comp_custom_attributes"

# Maps each match column to its source column in the global product catalog.
GPC_COLUMN_MAPPING = {
    "comp_upc": "upc",
    "comp_custom_sku": "custom_sku",
    "comp_parent_sku": "parent_sku",
    "comp_title": "product_title",
    "comp_size": "size",
    "comp_uom": "uom",
    "comp_mfr_part_number": "model_number",
    "comp_url": "product_url",
    "comp_img": "image_url",
    "comp_brand": "brand",
    "comp_category": "category",
    "comp_subcategory": "subcategory",
    "comp_sub_subcategory": "sub_subcategory",
    "comp_price": "list_price",
    "comp_alt_price": "reg_price_alt",
    "comp_alt_size": "size_alt",
    "comp_alt_uom": "uom_alt",
    "comp_shipping_weight": "shipping_weight",
    "comp_dimensions": "dimensions",
    "comp_description": "product_description",
    "comp_pack_size": "pack_size",
}

# The pricing feed uses different names for four source columns.
PRICING_COLUMN_MAPPING = GPC_COLUMN_MAPPING | {
    "comp_custom_sku": "comp_custom_sku",
    "comp_price": "effective_price",
    "comp_alt_price": "list_price_alt",
    "comp_dimensions": "dimension",
}

# Source column for each key of comp_custom_attributes, in the global product catalog and in the pricing feed.
GPC_ATTRIBUTE_MAPPING = {
    "comp_product_total_size": "product_total_size",
    "comp_product_total_uom": "product_total_uom",
    "comp_strength_concentration": "pharmacy.strength_concentration",
    "comp_strength_concentration_uom": "pharmacy.strength_concentration_uom",
    "comp_pharmacy_package_quantity": "pharmacy.pharmacy_package_quantity",
    "comp_pharmacy_package_quantity_uom": "pharmacy.pharmacy_package_quantity_uom",
    "comp_total_quantity": "pharmacy.package_quantity",
    "comp_total_quantity_uom": "pharmacy.package_quantity_uom",
}
PRICING_ATTRIBUTE_MAPPING = {
    "comp_product_total_size": "pricing_comp_product_total_size",
    "comp_product_total_uom": "pricing_comp_product_total_uom",
    "comp_strength_concentration": "pricing_comp_strength_concentration_size",
    "comp_strength_concentration_uom": "pricing_comp_strength_concentration_uom",
}


def applicable_column_mapping(
    mapping: Mapping[str, str], matches: DataFrame, source_df: DataFrame
) -> dict[str, str]:
    """Return the mapping entries whose target and source columns both exist."""
    target_cols = set(matches.columns)
    source_cols = set(source_df.columns)
    return {
        target: source
        for target, source in mapping.items()
        if target in target_cols and source in source_cols
    }

"""Compare two published exports to report changes to customers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, isnull, struct, when

from pairsync.export import files
from pairsync.plans.export_layout import OPT_IN_COLUMNS
from pairsync.sources.warehouse import Warehouse

COMPARED_COLUMNS = (
    "base_upc",
    "base_title",
    "base_size",
    "base_uom",
    "base_pack_size",
    "base_price",
)


def read_exported_values(
    warehouse: Warehouse, export_date: date, columns: Sequence[str]
) -> DataFrame:
    """Read ``match_id``, ``company_code`` and ``columns`` from a date's consolidated internal files.

    Empty strings are read as null.
    """
    leading_cols = [
        name
        for name in warehouse.read("product_matches").columns
        if name not in OPT_IN_COLUMNS
    ]
    # company_code is both a data column and a partition column, so rename one to avoid a name collision.
    leading_cols[leading_cols.index("company_code")] = "company_code_in_file"
    schema_ddl = ", ".join(f"`{name}` string" for name in leading_cols)
    export_df = files.read_export(
        warehouse, export_date, files.CONSOLIDATED, schema_ddl, ["internal"]
    )
    all_segments_df = export_df.filter(col("subset") == files.EVERY_SEGMENT)
    return all_segments_df.select(
        col("match_id").cast("bigint"), "company_code", *columns
    )


def diff_exports(
    warehouse: Warehouse,
    old_date: date,
    new_date: date,
    columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Return each match in either export with its latest values and a ``change_kind`` based on ``columns``."""
    old_df, new_df = (
        read_exported_values(warehouse, export_date, columns).select(
            "match_id", "company_code", struct(*columns).alias(side)
        )
        for export_date, side in ((old_date, "old"), (new_date, "new"))
    )
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(equal_null("old", "new"), "unchanged")
        .otherwise("changed")
    )
    joined_df = old_df.join(new_df, ["match_id", "company_code"], "full").withColumn(
        "latest", coalesce("new", "old")
    )
    return joined_df.select(
        "match_id", "company_code", change_kind.alias("change_kind"), "latest.*"
    )

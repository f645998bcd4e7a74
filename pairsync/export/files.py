"""Write and read partitioned export files.

Each tenant's directory layout under ``company_code=/year=/month=/day=/audience=internal|external`` is::

    scope=competitor/subset=all/base_store=/competitor_store=/*.csv
    scope=competitor/subset=segment-<name>/base_store=/competitor_store=/*.csv
    scope=all/subset=all/*.csv.gz
    scope=all/subset=segment-<name>/*.csv.gz

Each row is serialized to a CSV line using its tenant's layout, and headers are treated as data, not as column names.
This lets all tenants share a single write and allows any string as a header.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    lit,
    transform,
    when,
)

from pairsync.export import fields
from pairsync.export.selection import STORE_PAIR_KEYS, get_exported_matches
from pairsync.functions.columns import bind, map_of, named_struct
from pairsync.functions.text import spreadsheet_code
from pairsync.functions.times import DATE_PARTITION_COLUMNS, date_partition_values
from pairsync.plans.export_layout import (
    attribute_names,
    cell_positions,
    external_layout,
    internal_layout,
)
from pairsync.sources.csv_files import (
    format_csv_cell,
    format_csv_line,
    read_csv,
    write_csv,
    write_csv_lines,
)
from pairsync.sources.scratch import materialize
from pairsync.sources.storage import partition_value_error, folder_name
from pairsync.sources.warehouse import Warehouse

EXPORT = "match_export"
SEGMENT_EXPORT = "match_segment_export"
AUDIENCES = ("internal", "external")
PER_COMPETITOR, CONSOLIDATED = "competitor", "all"
EVERY_SEGMENT, SEGMENT_PREFIX = "all", "segment-"

_STORE_FOLDERS = {
    "base_store": "base_source_store",
    "competitor_store": "comp_source_store",
}


def day_folder(export_date: date) -> str:
    return f"year={export_date:%Y}/month={export_date:%m}/day={export_date:%d}"


def tenant_folder(company_code: str, export_date: date) -> str:
    return f"{folder_name('company_code', company_code)}/{day_folder(export_date)}"


def with_layouts(settings_df: DataFrame, match_columns: Sequence[str]) -> DataFrame:
    """Add each tenant's ``headings`` by audience, and each audience's indices into a row's cell array."""
    layouts = {
        "internal": internal_layout(match_columns),
        "external": external_layout(settings_df),
    }
    common_cols = [
        *match_columns,
        "segment",
        *(f"shown.{name}" for name in _display_fields()),
    ]
    positions = {
        audience: cell_positions(col(audience), common_cols) for audience in AUDIENCES
    }
    headers = map_of(
        {audience: format_csv_line(col(audience)["heading"]) for audience in AUDIENCES}
    )
    return settings_df.withColumns(layouts).withColumns(
        {**positions, "headings": headers}
    )


def build_export_lines(
    matches_df: DataFrame,
    settings_df: DataFrame,
    catalog_df: DataFrame,
    segments_only: bool = False,
) -> DataFrame:
    """Build each exported match's CSV ``lines`` by audience, target ``subsets`` and any validation error (``fault``).

    ``settings_df`` must include the columns added by ``with_layouts``.
    """
    read_field = fields.make_field_reader(matches_df, settings_df)
    df = get_exported_matches(matches_df, settings_df, catalog_df)
    custom_fields = concat(attribute_names(), "external_columns.field")
    attributes = fields.flattened_attributes()
    custom_cells = bind(
        named_struct(**attributes),
        lambda attrs: transform(custom_fields, lambda field: read_field(field, attrs)),
    )
    df = df.withColumns(
        {
            **fields.internal_fields(),
            "shown": named_struct(**_display_fields()),
            "own_cells": custom_cells,
        }
    )
    match_cells = [
        format_csv_cell(col(name), df.schema[name].dataType)
        for name in (*matches_df.columns, "segment")
    ]
    cells = concat(array(*match_cells, "shown.*"), "own_cells")

    def build_line(audience: str) -> Column:
        return format_csv_line(
            transform(audience, lambda position: element_at("cells", position))
        )

    segments = transform(
        fields.row_segments(), lambda name: concat(lit(SEGMENT_PREFIX), name)
    )
    df = df.withColumn(
        "subsets", segments if segments_only else array_prepend(segments, EVERY_SEGMENT)
    )
    df = df.filter("size(subsets) > 0") if segments_only else df
    lines = map_of({audience: build_line(audience) for audience in AUDIENCES}).alias(
        "lines"
    )
    df = df.withColumns({"cells": cells, "fault": _validation_error()})
    return df.select(
        "match_id", *STORE_PAIR_KEYS, "scanned_rows", "subsets", lines, "fault"
    )


def _validation_error() -> Column:
    """Return the partition value error that prevents a match from being written, or null if there is none."""
    store_errors = (
        partition_value_error(partition, col(column))
        for partition, column in _STORE_FOLDERS.items()
    )
    return coalesce(
        *store_errors,
        array_min(
            transform("subsets", lambda subset: partition_value_error("subset", subset))
        ),
    )


def write_files(
    staged_df: DataFrame, settings_df: DataFrame, root: str, export_date: date
) -> None:
    """Write the materialized output of ``build_export_lines`` to each tenant's ``tenant_folder`` under ``root``."""

    def explode_with_partitions(
        df: DataFrame, map_col: str, value_col: str
    ) -> DataFrame:
        exploded_df = df.select(
            "*", explode(map_col).alias("audience", value_col)
        ).drop(map_col)
        return exploded_df.withColumns(date_partition_values(export_date))

    is_consolidated = col("scope") == CONSOLIDATED
    lines_df = (
        staged_df.withColumn("subset", explode("subsets"))
        .withColumn("scope", explode(lit([PER_COMPETITOR, CONSOLIDATED])))
        .withColumns(
            {
                partition: when(~is_consolidated, col(column))
                for partition, column in _STORE_FOLDERS.items()
            }
        )
    )
    counts_df = lines_df.groupBy(
        "company_code", "scope", "subset", *_STORE_FOLDERS
    ).agg(count("*").alias("rows"))
    headers_df = counts_df.join(
        settings_df.select("company_code", "headings"), "company_code"
    )
    partitions_df = materialize(
        explode_with_partitions(headers_df, "headings", "heading").withColumn(
            "compressed", is_consolidated
        )
    )
    partition_cols = [
        "company_code",
        *DATE_PARTITION_COLUMNS,
        "audience",
        "scope",
        "subset",
        *_STORE_FOLDERS,
    ]
    write_csv_lines(
        explode_with_partitions(lines_df, "lines", "line"),
        partitions_df,
        root,
        partition_cols,
        "match_id",
    )


def _display_fields() -> dict[str, Column]:
    return fields.customer_fields() | fields.review_fields()


def read_export(
    warehouse: Warehouse,
    export_date: date,
    scope: str,
    schema_ddl: str,
    audiences: Sequence[str],
    report: str = EXPORT,
) -> DataFrame:
    """Read a date's published files, returning the leading columns in ``schema_ddl`` and the partition columns."""
    partition_cols = [
        "company_code",
        "audience",
        "subset",
        *(_STORE_FOLDERS if scope == PER_COMPETITOR else ()),
    ]
    paths = [
        f"{folder}/audience={audience}/scope={scope}"
        for key, folder in warehouse.folders(report).items()
        if key.endswith(day_folder(export_date))
        for audience in audiences
    ]
    return read_csv(
        warehouse.spark, paths, schema_ddl, warehouse.path(report), partition_cols
    )


def count_written_rows(
    warehouse: Warehouse, export_date: date, scope: str, report: str = EXPORT
) -> DataFrame:
    """Count the ``internal_rows`` and ``external_rows`` in a date's files per tenant, subset and store pair."""
    store_cols = [
        (col(partition) if scope == PER_COMPETITOR else lit(None).cast("string")).alias(
            column
        )
        for partition, column in _STORE_FOLDERS.items()
    ]
    export_df = read_export(
        warehouse, export_date, scope, "first_cell string", AUDIENCES, report
    )
    return export_df.groupBy("company_code", "subset", *store_cols).agg(
        *(
            count_if(col("audience") == audience).alias(f"{audience}_rows")
            for audience in AUDIENCES
        )
    )


def round_trip_customer_csv(
    matches_df: DataFrame, path: str, code_cols: Sequence[str]
) -> DataFrame:
    """Write matches as customer CSV, with ``code_cols`` escaped for spreadsheets, and read the files back."""
    escaped_df = matches_df.withColumns(
        {name: spreadsheet_code(name) for name in code_cols}
    )
    write_csv(escaped_df, path, ["company_code"])
    schema_ddl = escaped_df.drop("company_code").schema.toDDL()
    return read_csv(
        matches_df.sparkSession, [path], schema_ddl, path, ["company_code"]
    ).select(matches_df.columns)

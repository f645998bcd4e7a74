"""Resolve variant families, the product hierarchies defined by ``parent_sku``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nullif

from pairsync.functions.text import all_non_empty, non_empty
from pairsync.operators.joins import lookup, build_key_prefilter
from pairsync.operators.newest import reduce_by_key
from pairsync.sources.scratch import materialize


def resolve_family_roots(catalog: DataFrame) -> DataFrame:
    """Return each current product's ``root_sku``, ``depth`` and ``status`` ('ok', 'dangling' or 'loop').

    Uses pointer jumping: each iteration replaces an unresolved product's pointer with its ancestor's pointer,
    doubling the distance covered, so a chain of a million variants takes twenty iterations. Each iteration resolves
    at least the topmost unresolved product of every acyclic chain, so if none is resolved, only cycles remain.
    """
    parent = F.min(nullif(non_empty("parent_sku"), "sku"))
    products = reduce_by_key(
        catalog.filter(all_non_empty("sku")), ["company_code", "sku"], parent=parent
    )
    paths, unresolved_count = _materialize_iteration(
        products.selectExpr(
            "company_code",
            "sku",
            "coalesce(parent, sku) AS root_sku",
            "IF(parent IS NULL, 0L, 1L) AS depth",
            "IF(parent IS NULL, 'ok', NULL) AS status",
        )
    )
    resolved = paths.filter("status IS NOT NULL")
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        unresolved = paths.filter("status IS NULL")
        previous_count = unresolved_count
        join_keys = {"company_code": "company_code", "sku": "root_sku"}
        ancestors = build_key_prefilter(unresolved)(
            resolved.union(unresolved), join_keys
        )
        ancestors = ancestors.selectExpr(
            "company_code", "sku", "(root_sku, depth, status) AS up"
        )
        paths, unresolved_count = _materialize_iteration(
            lookup(unresolved, ancestors, join_keys).selectExpr(
                "company_code",
                "sku",
                "coalesce(up.root_sku, root_sku) AS root_sku",
                "depth + coalesce(up.depth, 0) AS depth",
                "IF(up IS NULL, 'dangling', up.status) AS status",
            )
        )
        resolved = resolved.union(paths.filter("status IS NOT NULL"))
    cycles = paths.filter("status IS NULL").selectExpr(
        "company_code", "sku", "'loop' AS status"
    )
    return resolved.withColumn("depth", col("depth").cast("int")).unionByName(
        cycles, allowMissingColumns=True
    )


def _materialize_iteration(paths: DataFrame) -> tuple[DataFrame, int]:
    """Materialize an iteration's result and return it with the number of unresolved paths."""
    materialized = materialize(paths)
    return materialized, materialized.filter("status IS NULL").count()

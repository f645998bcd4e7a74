"""Predicates for rows with the ``product_matches`` schema, and store key helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, get, isnull, split

from pairsync.functions.columns import ColumnOrName
from pairsync.functions.text import is_empty

PRODUCT_FOUND = "product_found"
WORKER_VERIFIED = "customer_verified"
MANAGER_VERIFIED = "both_customer_manager_verified"

# Match types visible to customers.
PUBLISHED_TYPES = ("exact", "equivalent", "reference", "similar")


def is_found() -> Column:
    return col("match_status") == PRODUCT_FOUND


def is_live() -> Column:
    """Check whether the product was found at the competitor and neither soft-delete column is set."""
    return is_found() & isnull("deleted_by") & isnull("deleted_date")


def is_exact() -> Column:
    return col("match_type") == "exact"


def is_verified() -> Column:
    return col("customer_review_state").isin(WORKER_VERIFIED, MANAGER_VERIFIED)


def is_auto_verified() -> Column:
    """Check whether the match was verified without manual review."""
    return is_verified() & is_empty("tpvr_worker") & is_empty("tpvr_manager")


def home_store() -> Column:
    """Return the key of the tenant's main store: ``<company_code>_<company_code>``."""
    return concat_ws("_", "company_code", "company_code")


def is_home_store(store: str) -> Column:
    return col(store) == home_store()


def store_short_name(store: ColumnOrName) -> Column:
    """Return the second segment of a store key ('north' for 'acme_north'), or null if there is none."""
    return get(split(store, "_"), 1)

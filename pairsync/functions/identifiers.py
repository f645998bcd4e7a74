"""Deterministic identifiers that are stable across task retries."""

from uuid import UUID

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    encode,
    lit,
    sha1,
    substring,
    translate,
    unhex,
)

from pairsync.functions.columns import ColumnOrName


def uuid_v5(namespace: UUID, name: ColumnOrName) -> Column:
    """Generate a version 5 UUID (RFC 9562) from a namespace and a name."""
    digest = sha1(concat(unhex(lit(namespace.hex)), encode(name, "UTF-8")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return concat_ws(
        "-",
        substring(digest, 1, 8),
        substring(digest, 9, 4),
        concat(lit("5"), substring(digest, 14, 3)),
        concat(variant, substring(digest, 18, 3)),
        substring(digest, 21, 12),
    )

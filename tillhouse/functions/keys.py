"""Column expressions for surrogate keys and row hashes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, md5, xxhash64

# Surrogate key serialization before hashing. Changing either value invalidates stored keys.
KEY_SEPARATOR = "-"
NULL_KEY_PLACEHOLDER = "_null_"


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic, non-null key: the hex MD5 of the concatenated columns, with a placeholder for nulls."""
    parts = [
        coalesce(col(name).cast("string"), lit(NULL_KEY_PLACEHOLDER))
        for name in columns
    ]
    return md5(concat_ws(KEY_SEPARATOR, *parts))


def row_hash(*columns: str) -> Column:
    """Compute a 64-bit hash of the columns that, unlike plain `xxhash64`, is sensitive to null positions."""
    return xxhash64(*[part for name in columns for part in (isnull(name), col(name))])

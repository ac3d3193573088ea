"""Surrogate keys for sources whose natural keys are not unique."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, md5, xxhash64

# Null placeholder and field separator for surrogate keys. Keys already stored downstream were
# generated with these values, so they must not change.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and concatenated."""
    parts = [coalesce(col(name).cast("string"), lit(NULL_TOKEN)) for name in columns]
    return md5(concat_ws(SEPARATOR, *parts))


def fast_key(*columns: str) -> Column:
    """Return a 64-bit hash of the columns' binary values, as a cheaper alternative to a string key.

    Spark's hash skips nulls, so ``(1, null)`` and ``(null, 1)`` would collide. Including each
    column's null flag makes the hash sensitive to the position of nulls.
    """
    return xxhash64(*(part for name in columns for part in (isnull(name), col(name))))

"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL field before hashing, so that ('a', NULL) and
# (NULL, 'a') hash differently. It must stay exactly this string: published
# keys depend on it.
KEY_NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the fields cast to text and joined by '-'.

    Integers hash as decimal text, dates as yyyy-MM-dd; a NULL field hashes as
    :data:`KEY_NULL_SENTINEL`. Field order matters.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(KEY_NULL_SENTINEL))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))

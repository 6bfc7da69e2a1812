"""Repeatable pseudo-random draws computed from a key, so samples survive re-execution.

``unit_hash(salt, key)`` is the first 32 bits of MD5 of the text ``salt + ':' + key`` read as an
unsigned integer and divided by 2^32, a uniform draw in [0, 1).  It depends only on the key, so
the same rows are chosen whatever the partitioning, task order or number of retries, and the
same value can be computed by any SQL engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def unit_hash(salt: str | Column, key: str | Column) -> Column:
    """Uniform draw in [0, 1) from ``md5(salt || ':' || key)``."""
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(salt_col, F.lit(":"), key_col.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(TWO_TO_32)

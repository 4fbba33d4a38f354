"""Seeded, layout-independent pseudo-random numbers.

u(seed, key) = first 8 hex digits of md5(seed || ':' || key), read as an
unsigned 32-bit integer and divided by 2^32.  The value depends only on the
seed and the key text, never on partitioning or file order, so every split,
sample and shuffle built on it is reproducible on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_text(key: Column | str) -> Column:
    """Decimal text of a key, with the literal 'null' for a missing key."""
    col = F.col(key) if isinstance(key, str) else key
    return F.coalesce(col.cast("string"), F.lit("null"))


def unit_hash(seed: str, key: Column | str) -> Column:
    """Uniform value in [0, 1) derived from md5 of '<seed>:<key>'."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def unit_hash_sql(seed: str, key_sql: str) -> str:
    """The same value as a DuckDB expression, for reference queries."""
    return (
        f"(('0x' || substr(md5('{seed}:' || coalesce(CAST({key_sql} AS VARCHAR), 'null')), 1, 8))"
        f"::BIGINT / 4294967296.0)"
    )

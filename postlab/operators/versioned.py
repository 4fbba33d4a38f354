"""A keyed table on shared storage that grows by versions.

Plain Parquet cannot be changed in place.  A version folder holds either the
whole table or only the rows that a merge changed; readers take each key's row
from its newest version.  A version counts once its number is in the pointer
log, so nobody sees a half-written one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_current"

#: Versions of changes after which a merge also writes the whole table anew.
MAX_CHANGES = 16


def _pointer(spark: SparkSession, location: str) -> tuple[int, int] | None:
    """The newest version and the whole table that it builds on."""
    try:
        rows = spark.read.schema("version int, base int").json(f"{location.rstrip('/')}/{POINTER}").collect()
    except AnalysisException:
        return None
    return max((r["version"], r["base"] or r["version"]) for r in rows) if rows else None


def _commit(spark: SparkSession, location: str, version: int, base: int) -> int:
    """Append to the pointer log, which leaves the current version valid at every moment."""
    spark.createDataFrame([(version, base)], "version int, base int").coalesce(1).write.mode("append").json(
        f"{location.rstrip('/')}/{POINTER}"
    )
    return version


def current_version(spark: SparkSession, location: str) -> int | None:
    pointer = _pointer(spark, location)
    return None if pointer is None else pointer[0]


def version_path(location: str, version: int) -> str:
    return f"{location.rstrip('/')}/v{version:06d}"


def read_current(spark: SparkSession, location: str, key: str = "ids") -> DataFrame | None:
    """The table as of its newest version, or None before the first."""
    pointer = _pointer(spark, location)
    if pointer is None:
        return None
    version, base = pointer
    table = spark.read.parquet(version_path(location, base))
    if version == base:
        return table
    parts = [spark.read.parquet(version_path(location, v)).withColumn("_version", F.lit(v)) for v in range(base, version + 1)]
    newest = reduce(DataFrame.unionByName, parts).groupBy(key).agg(F.max_by(F.struct(*table.columns), "_version").alias("_row"))
    return newest.select("_row.*")


def commit_version(df: DataFrame, location: str) -> int:
    """Write ``df`` as the whole table of the next version."""
    version = (current_version(df.sparkSession, location) or 0) + 1
    df.write.mode("overwrite").parquet(version_path(location, version))
    return _commit(df.sparkSession, location, version, version)


def commit_changes(changes: DataFrame, location: str, key: str = "ids") -> int:
    """Add new and changed rows, at most one per key, as the next version; without any, none is made."""
    spark = changes.sparkSession
    pointer = _pointer(spark, location)
    if pointer is None:
        return commit_version(changes, location)
    version, base = pointer
    path = version_path(location, version + 1)
    changes.write.mode("overwrite").parquet(path)
    if spark.read.parquet(path).isEmpty():
        return version
    version = _commit(spark, location, version + 1, base)
    return commit_version(read_current(spark, location, key), location) if version - base >= MAX_CHANGES else version


def null_safe_differs(cols: list[str], left: str, right: str):
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond

"""Committed outputs on shared storage, using only Spark reads and writes.

A folder counts as committed only when its completion marker exists.  The
marker is a one-row table written *after* all data, so a reader never trusts
a folder whose writer stopped half way.  Writes go through Spark (executors
write their own partitions); no file passes through the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MARKER = "_committed"


def marker_path(location: str) -> str:
    return f"{location.rstrip('/')}/{MARKER}"


def is_committed(spark: SparkSession, location: str) -> bool:
    """True when the folder's completion marker exists and says 'complete'."""
    try:
        rows = spark.read.json(marker_path(location)).collect()
    except AnalysisException:
        return False
    return any(r["state"] == "complete" for r in rows) if rows and "state" in rows[0].asDict() else False


def mark(spark: SparkSession, location: str, state: str) -> None:
    now = _dt.datetime.now(_dt.timezone.utc).isoformat()
    spark.createDataFrame([(state, now)], "state string, at string").coalesce(1).write.mode("overwrite").json(
        marker_path(location)
    )


def write_committed(df: DataFrame, location: str, fmt: str = "parquet", **options) -> None:
    """Replace the folder's data, which takes the marker away, and commit it with a new marker.

    The data lie in the folder itself, where any reader finds them; readers skip the marker's name.
    """
    df.write.mode("overwrite").format(fmt).options(**options).save(location.rstrip("/"))
    mark(df.sparkSession, location, "complete")


def read_committed(spark: SparkSession, location: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    if not is_committed(spark, location):
        raise FileNotFoundError(f"no committed output at {location}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location.rstrip("/"))


def load_if_absent(df: DataFrame, location: str, fmt: str = "parquet", schema=None, **options) -> tuple[DataFrame, bool]:
    """Write ``df`` unless a committed copy exists; return (rows read back, written?)."""
    spark = df.sparkSession
    written = False
    if not is_committed(spark, location):
        write_committed(df, location, fmt, **options)
        written = True
    return read_committed(spark, location, fmt, schema=schema, **options), written


def publish(tables: dict[str, DataFrame], base: str, fmt: str = "parquet", **options) -> dict[str, str]:
    """Write each named table under base/name, replacing only the names given."""
    out = {}
    for name, df in tables.items():
        location = f"{base.rstrip('/')}/{name}"
        write_committed(df, location, fmt, **options)
        out[name] = location
    return out


def batch_folder(location: str, batch_id: int) -> str:
    """Folder of one batch's output; rewriting it makes a retried batch idempotent."""
    return f"{location.rstrip('/')}/batch_id={batch_id}"


def earlier_batches(spark: SparkSession, location: str, batch_id: int | None = None) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (all batches when None), or None if none exist."""
    try:
        rows = spark.read.parquet(location)
    except AnalysisException:
        return None
    return rows if batch_id is None else rows.where(rows["batch_id"] < batch_id)


def next_batch_id(spark: SparkSession, location: str) -> int:
    rows = earlier_batches(spark, location)
    if rows is None:
        return 0
    top = rows.agg({"batch_id": "max"}).first()[0]
    return 0 if top is None else int(top) + 1

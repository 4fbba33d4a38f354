"""Tables written to the shared folder between the steps of a job.

A written table fixes rows that later steps must see unchanged, cuts lineage,
and survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from postlab.session import checkpoint_dir


def stage(df: DataFrame, label: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back, under another ``schema`` if given."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/llm/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

"""Named Parquet tables under a base location, and the post schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POST_COLUMNS = ["target", "ids", "date", "flag", "user", "text"]

POST_SCHEMA = T.StructType([
    T.StructField("target", T.ByteType()),
    T.StructField("ids", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("text", T.StringType()),
])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base``."""
    return spark.read.parquet(table_path(base, name))


def tweets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tweets")


def incoming(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "incoming_tweets")


def models(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "models")


def model_terms(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_terms")


def landed_files(spark: SparkSession, base: str) -> DataFrame:
    """Landed files, one row per file."""
    return read_table(spark, base, "landed_files")

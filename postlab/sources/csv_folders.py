"""CSV folders written and read by Spark, lossless for post text.

Writing: headerless (or headered) part files, quotes escaped by doubling,
leading and trailing blanks kept, null written as an empty unquoted field and
the empty string as a quoted empty field, so the two stay distinct.  Fields
holding newlines are quoted; reading uses ``multiLine`` so such records stay
whole.  Many part files keep reading parallel even though a multi-line CSV
file is not splittable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postlab.sources.tables import POST_SCHEMA

WRITE_OPTIONS = dict(
    sep=",", quote='"', escape='"', header="false", nullValue="", emptyValue='""',
    ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", encoding="UTF-8",
)
# An unquoted empty field is null and a quoted empty field is the empty string.  The
# parser reports the former as its null marker, so the marker must be a value that
# never occurs as text.
NULL_MARKER = "\u0000null\u0000"
READ_OPTIONS = dict(
    sep=",", quote='"', escape='"', header="false", multiLine="true", mode="PERMISSIVE",
    nullValue=NULL_MARKER, emptyValue="", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    encoding="UTF-8", lineSep="\n",  # else the first line break of a file, maybe inside a post, counts as its separator
)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> None:
    opts = dict(WRITE_OPTIONS, header=str(header).lower())
    df.write.mode(mode).options(**opts).csv(path)


def read_post_csv(spark: SparkSession, path: str, schema: T.StructType = POST_SCHEMA,
                  encoding: str = "UTF-8") -> DataFrame:
    """Read headerless post CSV under a fixed positional schema; bad fields become null."""
    return spark.read.schema(schema).options(**dict(READ_OPTIONS, encoding=encoding)).csv(path)


def read_header_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Read headered CSV from any Hadoop-compatible URI with every column as text."""
    return spark.read.options(**dict(READ_OPTIONS, header="true", inferSchema="false")).csv(uri)

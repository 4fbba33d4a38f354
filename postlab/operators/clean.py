"""Naming, column dropping, null filtering and validity checks for post rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlab.functions.text import is_blank
from postlab.functions.times import parse_post_time
from postlab.sources.tables import POST_COLUMNS

TRAINING_COLUMNS = ["target", "ids", "user", "text"]


def name_columns(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Name the post columns by position; any other width is an error."""
    names = names or POST_COLUMNS
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def drop_columns(df: DataFrame, columns: list[str] = ("date", "flag")) -> DataFrame:
    return df.drop(*columns)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no null in any remaining column.

    Written as IsNotNull conjuncts so the Parquet scan can push them down.
    """
    cond = None
    for c in df.columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def clean_posts(df: DataFrame) -> DataFrame:
    """Name the six columns, drop date and flag first, then drop rows with nulls.

    Dropping first matters: a bad or missing date never removes a row.
    """
    return drop_null_rows(drop_columns(name_columns(df)))


def labelled(df: DataFrame, codes: tuple[int, ...] = (0, 4)) -> DataFrame:
    return df.where(F.col("target").isin(*codes))


def rejection_reason() -> F.Column:
    """First failed check of a post row, or null for a valid row."""
    return (
        F.when(F.col("ids").isNull(), F.lit("null_ids"))
        .when(F.col("target").isNull() | ~F.col("target").isin(0, 4), F.lit("bad_target"))
        .when(F.col("user").isNull(), F.lit("null_user"))
        .when(F.col("text").isNull(), F.lit("null_text"))
        .when(is_blank("text"), F.lit("blank_text"))
        .when(parse_post_time("date").isNull(), F.lit("bad_date"))
    )


def with_rejection_reason(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", rejection_reason())


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with a reason); together they are the input."""
    tagged = with_rejection_reason(df)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())

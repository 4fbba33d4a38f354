"""Data-quality operators: duplicates, conflicting ids and labels, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlab.functions.text import WIDE_SPACE, normalised_text, strip_retweet_prefix
from postlab.sources.tables import POST_COLUMNS


def duplicate_rows(df: DataFrame, columns: list[str] = POST_COLUMNS) -> DataFrame:
    """Distinct rows occurring at least twice, with n_copies; nulls compare equal."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)


def conflicting_ids(df: DataFrame) -> DataFrame:
    """Ids carried by rows with different content (target, date, flag, user, text).

    Versions are first reduced to one row per (ids, content) -- a shuffle keyed
    by the whole content, so one id with many versions is spread over tasks --
    and then counted per id with map-side partial aggregation.
    """
    content = ["target", "date", "flag", "user", "text"]
    versions = df.where(F.col("ids").isNotNull()).groupBy("ids", *content).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("ids")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.count_distinct("target").alias("n_targets"),
        )
        .where(F.col("n_versions") >= 2)
        .select("ids", F.col("n_rows").cast("long"), "n_versions", "n_targets")
    )


def dedupe_by_id(df: DataFrame) -> DataFrame:
    """One row per ids, preferring complete rows.

    Preference: most non-null values among target, date, flag, user, text;
    then target 0 or 4; then smallest text, user, date, flag, target (nulls
    last).  ``min`` over a struct is a partial aggregate, so an id held by a
    third of all rows is reduced inside each task before the shuffle.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in ("target", "date", "flag", "user", "text"))
    pref = F.struct(
        (-filled).alias("k0"),
        (~F.coalesce(F.col("target").isin(0, 4), F.lit(False))).alias("k1"),
        F.col("text").isNull().alias("k2"), F.col("text").alias("k3"),
        F.col("user").isNull().alias("k4"), F.col("user").alias("k5"),
        F.col("date").isNull().alias("k6"), F.col("date").alias("k7"),
        F.col("flag").isNull().alias("k8"), F.col("flag").alias("k9"),
        F.col("target").isNull().alias("k10"), F.col("target").alias("k11"),
    )
    best = (
        df.where(F.col("ids").isNotNull())
        .groupBy("ids")
        .agg(F.min(F.struct(pref.alias("p"), F.struct(*POST_COLUMNS).alias("row"))).alias("best"))
    )
    return best.select(*[F.col("best.row").getField(c).alias(c) for c in POST_COLUMNS])


def rows_of_repeated_texts(df: DataFrame) -> DataFrame:
    """``norm, ids, user, target`` of the posts whose normalised text occurs more than once.

    Texts are told apart by a 64-bit hash, so a text that occurs once may stay in rare cases.
    """
    norm = normalised_text(strip_retweet_prefix(F.col("text")))
    rows = (
        df.where(F.col("text").isNotNull())
        .select(norm.alias("norm"), "ids", "user", "target")
        .where(F.col("norm") != "")
        .withColumn("key", F.xxhash64("norm"))
    )
    repeated = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return rows.join(repeated, "key", "left_semi").drop("key")


def repeated_texts(df: DataFrame) -> DataFrame:
    """Groups of posts whose text is the same after light normalisation.

    Counting distinct values takes memory for every row, so posts with a text of their own are left out before.
    """
    return (
        rows_of_repeated_texts(df)
        .groupBy("norm")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("ids").alias("n_ids"),
            F.count_distinct("user").alias("n_users"),
            F.count_distinct("target").alias("n_targets"),
        )
        .where(F.col("n_rows") >= 2)
    )


def conflicting_labels(df: DataFrame) -> DataFrame:
    """Normalised texts that occur with both sentiment codes."""
    return (
        df.where(F.col("target").isin(0, 4) & F.col("text").isNotNull())
        .withColumn("norm", normalised_text("text"))
        .where(F.col("norm") != "")
        .groupBy("norm")
        .agg(
            F.count_if(F.col("target") == 0).alias("n_negative"),
            F.count_if(F.col("target") == 4).alias("n_positive"),
            F.count_distinct("user").alias("n_users"),
        )
        .where((F.col("n_negative") > 0) & (F.col("n_positive") > 0))
    )


def profile_columns(df: DataFrame, string_columns: tuple[str, ...] = ("date", "flag", "user", "text")) -> DataFrame:
    """Per column: rows, nulls, distinct values, text-length range and blank values.

    The table is unpivoted to (column, value) so one pass serves every column;
    distinct counts group by (column, value) first, which spreads a column
    with many values over many tasks.
    """
    cols = df.columns
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {pairs}) AS (column, value)")
    is_string = F.col("column").isin(*string_columns)
    return long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_distinct("value").alias("n_distinct"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
        F.count_if(is_string & F.col("value").rlike("^" + WIDE_SPACE + "*\\z")).alias("n_blank"),
    )

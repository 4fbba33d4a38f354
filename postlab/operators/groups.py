"""Groups of rows linked through shared keys, at any size and length of chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlab.functions.text import normalised_text, strip_retweet_prefix
from postlab.session import checkpoint_dir


def _priority(step: int, node: str) -> Column:
    """A node with its rank in the pseudo-random order of this step."""
    return F.struct(F.xxhash64(F.lit(step), node).alias("rank"), F.col(node).alias("node"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``id, group_id`` for every id in ``links`` (``one, other``): the smallest id that can be reached.

    Randomised contraction: every id moves to the first of itself and its
    neighbours in an order drawn anew for each step, and links follow their
    ends.  Each step removes a constant share of the remaining ids on average,
    also along a chain, so the number of steps grows with the logarithm of the input.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("one <> other").select("one", "other").distinct().checkpoint()
    places = edges.select("one").union(edges.select("other")).distinct().select(F.col("one").alias("id"), F.col("one").alias("at"))
    step = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("other", "one"))
        near = both.groupBy("one").agg(F.min(_priority(step, "other")).alias("best"))
        moves = near.select(F.col("one").alias("at"), F.least(_priority(step, "one"), "best")["node"].alias("to")).checkpoint()
        places = places.join(moves, "at", "left").select("id", F.coalesce("to", "at").alias("at")).checkpoint()
        ends = edges.join(moves.toDF("one", "a"), "one").join(moves.toDF("other", "b"), "other")
        edges = ends.where("a <> b").select(F.col("a").alias("one"), F.col("b").alias("other")).distinct().checkpoint()
        step += 1
    return places.join(places.groupBy("at").agg(F.min("id").alias("group_id")), "at").select("id", "group_id")


def copy_groups(posts: DataFrame) -> DataFrame:
    """Add ``group_id``: rows with the same ``ids``, or the same text after light normalisation, belong together.

    So do rows linked through others.  Texts are compared without a leading
    retweet mark, case and doubled blanks; empty ones link nothing.  A text links all its ids to
    the smallest of them, so one copied by a third of all rows adds one link per id.
    """
    norm = normalised_text(strip_retweet_prefix(F.col("text")))
    held = posts.select("ids", norm.alias("norm")).where("norm <> ''").distinct()
    shared = held.groupBy("norm").agg(F.min("ids").alias("one"), F.max("ids").alias("last")).where("one < last")
    groups = linked_groups(held.join(shared, "norm").select("one", F.col("ids").alias("other"))).withColumnRenamed("id", "ids")
    return posts.join(groups, "ids", "left").withColumn("group_id", F.coalesce("group_id", "ids"))

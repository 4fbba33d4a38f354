"""Keyed merges: the labelled corpus and the predictions table.

Both merges reduce each side to one row per post id before joining -- with
``min``/``max`` over structs, which aggregate partially inside each task -- so
an id repeated by a third of all rows costs one row per task, and the join
itself is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlab.functions.text import emoticon_target, without_emoticons
from postlab.operators import model as M
from postlab.operators import versioned
from postlab.plans.scoring import saved_model
from postlab.session import job_location
from postlab.sources import tables
from postlab.sources.tables import POST_COLUMNS


def corpus_base(corpus: DataFrame) -> DataFrame:
    """One corpus row per ids: the smallest (text, user, date, flag, target), nulls last."""
    row = F.struct(*[x for c in ("text", "user", "date", "flag", "target") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    best = corpus.where(F.col("ids").isNotNull()).groupBy("ids").agg(F.min(row).alias("b"))
    return best.select(*[F.col(c if c == "ids" else f"b.{c}").alias(c) for c in POST_COLUMNS])


def latest_labelled_updates(incoming: DataFrame) -> DataFrame:
    """One labelled incoming row per ids: latest arrived_at, ties to the larger text, then larger other values."""
    rows = incoming.where(F.col("ids").isNotNull() & F.col("target").isin(0, 4))
    best = rows.groupBy("ids").agg(
        F.max(F.struct("arrived_at", "text", F.struct(*POST_COLUMNS).alias("row"))).alias("b")
    )
    return best.select(*[F.col("b.row").getField(c).alias(c) for c in POST_COLUMNS])


def changed_rows(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates with a new id ('inserted') or another target, user or text than the stored row ('updated')."""
    j = updates.alias("u").join(stored.alias("s"), F.col("s.ids") == F.col("u.ids"), "left")
    new = F.col("s.ids").isNull()
    return j.where(new | versioned.null_safe_differs(["target", "user", "text"], "s", "u")).select(
        *[F.col(f"u.{c}").alias(c) for c in POST_COLUMNS], F.when(new, F.lit("inserted")).otherwise(F.lit("updated")).alias("source")
    )


def apply_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The stored table, which has a ``source`` column, after its changed rows.

    Applying the same updates again changes nothing.
    """
    changes = changed_rows(stored, updates)
    return stored.join(changes.select("ids"), "ids", "left_anti").select(*POST_COLUMNS, "source").unionByName(changes)


def upsert_rows(corpus: DataFrame, incoming: DataFrame) -> DataFrame:
    base = corpus_base(corpus).withColumn("source", F.lit("corpus"))
    return apply_updates(base, latest_labelled_updates(incoming))


def stored_corpus(spark: SparkSession, base: str, location: str) -> DataFrame:
    """The corpus table at a location, one row per post id, made from the corpus on first use."""
    stored = versioned.read_current(spark, location)
    if stored is None:
        versioned.commit_version(corpus_base(tables.tweets(spark, base)).withColumn("source", F.lit("corpus")), location)
        stored = versioned.read_current(spark, location)
    return stored


def upsert_corpus(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Merge newly labelled incoming posts into the stored corpus table by post id.

    Each merge adds only the rows that it changes.
    """
    location = location or job_location(spark, "corpus_table", base)
    stored = stored_corpus(spark, base, location)
    versioned.commit_changes(changed_rows(stored, latest_labelled_updates(tables.incoming(spark, base))), location)
    return versioned.read_current(spark, location)


def label_by_emoticons(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Take the sentiment of feed posts from their emoticons, and add posts without any other code to the stored corpus.

    Each post counts at its first delivery.  Emoticons leave the text, or a model
    would learn nothing else.  ``given_target`` is the post's own code, to compare with.
    ``added`` marks posts without one whose id the corpus does not have; a
    repeated run adds none of them again.
    """
    location = location or job_location(spark, "emoticon_corpus", base)
    last = [x for c in ("text", "user", "target") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = tables.incoming(spark, base).where("ids IS NOT NULL AND user IS NOT NULL AND text IS NOT NULL").groupBy("ids").agg(
        F.min(F.struct("arrived_at", *last, "date", "flag")).alias("post")).select("ids", "post.*")
    labelled = first.select("ids", "user", "date", "flag", without_emoticons("text").alias("text"),
                            emoticon_target("text").alias("emoticon_target"), F.col("target").alias("given_target")).where(
        "emoticon_target IS NOT NULL AND text <> ''")
    held = tables.tweets(spark, base).where("ids IS NOT NULL").select("ids", F.lit(True).alias("held")).distinct()
    marked = labelled.join(held, "ids", "left").withColumn("added", F.col("given_target").isNull() & F.col("held").isNull())
    new = marked.where("added").withColumn("target", F.col("emoticon_target")).withColumn("source", F.lit("emoticon"))
    stored = stored_corpus(spark, base, location)
    versioned.commit_changes(new.select(*POST_COLUMNS, "source").join(stored.select("ids"), "ids", "left_anti").select(*stored.columns), location)
    return marked.select("ids", "user", "text", "emoticon_target", "given_target", "added")


PREDICTION_COLUMNS = ["ids", "user", "text", "arrived_at", "probability", "predicted_target"]


def latest_deliveries(batch: DataFrame) -> DataFrame:
    """Per ids, the row with the latest arrived_at (ties: larger text, then larger user)."""
    best = batch.groupBy("ids").agg(F.max(F.struct("arrived_at", "text", "user")).alias("b"))
    return best.select("ids", "b.user", "b.text", "b.arrived_at")


def merge_prediction_batch(spark: SparkSession, location: str, batch: DataFrame, model: M.TextModel) -> int:
    """Score the batch's rows that are later than the stored ones and add them to the predictions table."""
    latest = latest_deliveries(batch)
    stored = versioned.read_current(spark, location)
    if stored is not None:
        order = F.struct("arrived_at", "text", "user")
        held = stored.select("ids", order.alias("_held"))
        latest = latest.join(held, "ids", "left").where(F.col("_held").isNull() | (order > F.col("_held"))).drop("_held")
    return versioned.commit_changes(M.score(latest, model).select(*PREDICTION_COLUMNS), location)


def merge_predictions(spark: SparkSession, base: str, location: str | None = None,
                      batch_starts: tuple[str, ...] = ("2009-05-16 00:00:00",)) -> DataFrame:
    """Upsert scored incoming posts, batch by batch of arrival time, into a table keyed by ids."""
    location = location or job_location(spark, "predictions_table", base)
    model = saved_model(spark, base)
    rows = tables.incoming(spark, base).where(
        F.col("ids").isNotNull() & F.col("user").isNotNull() & F.col("text").isNotNull()
    )
    bounds = [None] + [F.lit(b).cast("timestamp_ntz") for b in batch_starts] + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("arrived_at") >= lo)
        if hi is not None:
            cond = cond & (F.col("arrived_at") < hi)
        merge_prediction_batch(spark, location, rows.where(cond), model)
    return versioned.read_current(spark, location)

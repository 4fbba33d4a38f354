"""Scoring the incoming feed, exporting predictions and the whole nightly command."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlab.operators import ordering, storage, training
from postlab.operators import model as M
from postlab.plans import files
from postlab.plans.scoring import saved_model
from postlab.session import job_location, storage_base
from postlab.sources import csv_folders, tables

EXPORT_COLUMNS = [
    "row_index", "target", "ids", "user", "text", "words", "cv", "features",
    "label", "raw_prediction", "probability", "prediction",
]
EXPORT_SCHEMA = (
    "row_index bigint, target tinyint, ids bigint, user string, text string, words string, cv string, "
    "features string, label double, raw_prediction string, probability double, prediction double"
)


def export_frame(scored: DataFrame) -> DataFrame:
    """Flatten scored rows for CSV: tokens as JSON, vectors as text, a dense row number.

    The row number follows ids, then text, user and target, and is computed
    without a single-task window (see ``ordering.with_position``).
    """
    flat = scored.select(
        "target", "ids", "user", "text",
        F.to_json("words").alias("words"),
        F.col("cv").cast("string").alias("cv"),
        F.col("features").cast("string").alias("features"),
        "label",
        F.to_json(F.array(-F.col("margin"), F.col("margin"))).alias("raw_prediction"),
        "probability", "prediction",
    )
    order = [F.col(c).asc_nulls_first() for c in ("ids", "text", "user", "target")]
    return ordering.with_position(flat, order, "row_index").select(*EXPORT_COLUMNS)


def export_predictions(scored: DataFrame, location: str) -> None:
    """Write the export as a committed folder of headered CSV part files."""
    spark = scored.sparkSession
    storage.mark(spark, location, "writing")
    csv_folders.write_csv(export_frame(scored), f"{location}/data", header=True)
    storage.mark(spark, location, "complete")


def read_export(spark: SparkSession, location: str) -> DataFrame:
    raw = csv_folders.read_header_csv(spark, f"{location}/data")
    types = dict(item.split(" ") for item in EXPORT_SCHEMA.split(", "))
    return raw.select(*[F.col(c).cast(types[c]).alias(c) for c in EXPORT_COLUMNS])


def publish_export(spark: SparkSession, location: str, name: str, base: str | None = None) -> str:
    """Publish the committed export under ``name`` at the storage base, replacing only that name."""
    target = f"{(base or storage_base(spark) + '/published').rstrip('/')}"
    storage.publish({name: read_export(spark, location)}, target, fmt="csv",
                    **dict(csv_folders.WRITE_OPTIONS, header="true"))
    return f"{target}/{name}"


def score_and_publish(spark: SparkSession, base: str, location: str | None = None,
                      name: str = "predictions") -> DataFrame:
    """Score the cleaned incoming feed, export it with row numbers and publish it; read back."""
    location = location or job_location(spark, "prediction_export", base)
    model = saved_model(spark, base)
    rows = tables.incoming(spark, base).where(
        "target IS NOT NULL AND ids IS NOT NULL AND user IS NOT NULL AND text IS NOT NULL"
    ).select("target", "ids", "user", "text")
    export_predictions(M.score(rows, model, keep_vectors=True), location)
    publish_export(spark, location, name)
    return read_export(spark, location)


def nightly_run(spark: SparkSession, base: str, location: str | None = None, n: int = 10000) -> DataFrame:
    """Prepare the corpus once, fit or reuse the model, evaluate it, score and publish the holdout.

    When the holdout takes every row there is nothing to fit on: no model is
    saved, nothing is exported and the metrics are null.
    """
    from postlab.plans.training import evaluate

    location = location or job_location(spark, "nightly", base)
    staged, _ = files.stage_split(tables.tweets(spark, base), f"{location}/corpus", n)
    staged = ordering.weighted_split(staged).select("part", "split", "target", "ids", "user", "text").persist()
    clean = staged.where("target IS NOT NULL AND ids IS NOT NULL AND user IS NOT NULL AND text IS NOT NULL")
    pool = clean.where(F.col("part") == "pool")
    incoming = clean.where(F.col("part") == "incoming")
    train = pool.where(F.col("split") == "train")
    reused = False
    quality = {"accuracy": None, "roc_auc": None}
    if storage.is_committed(spark, f"{location}/model") or train.limit(1).count() > 0:
        pipeline, reused = training.load_or_fit(train, f"{location}/model")
        quality = evaluate(pipeline, pool.where(F.col("split") == "test"))
        text_model = training.to_text_model(pipeline)
        export_loc = f"{location}/export"
        export_predictions(M.score(incoming.select("target", "ids", "user", "text"), text_model, keep_vectors=True), export_loc)
        publish_export(spark, export_loc, "predictions", f"{location}/published")
    counts = staged.groupBy().agg(
        F.count_if(F.col("part") == "pool").alias("n_pool"),
        F.count_if(F.col("part") == "incoming").alias("n_incoming"),
    ).first()
    split_counts = pool.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    ).first()
    n_scored = incoming.count()
    staged.unpersist()
    row = (counts["n_pool"], counts["n_incoming"], split_counts["n_train"], split_counts["n_test"], n_scored,
           quality["accuracy"], quality["roc_auc"], reused)
    return spark.createDataFrame(
        [row],
        "n_pool bigint, n_incoming bigint, n_train bigint, n_test bigint, n_scored bigint, "
        "accuracy double, roc_auc double, model_reused boolean",
    )

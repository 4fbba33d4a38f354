"""Choosing the saved model that serves.

Promotions go to a log; the newest entry names the serving model.  Scoring jobs
follow it when the session setting ``spark.postlab.serving`` holds the log's
location, and use the latest complete save otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlab.operators import metrics
from postlab.operators import model as M
from postlab.session import job_location
from postlab.sources import tables

SERVING_KEY = "spark.postlab.serving"

PROMOTION_SCHEMA = "model_id bigint, promoted_at timestamp_ntz"


def promoted_model_id(spark: SparkSession, log: str | None = None) -> int | None:
    """The serving model named in the log, by default the session's; None without one."""
    log = log or spark.conf.get(SERVING_KEY, None)
    if not log:
        return None
    try:
        row = spark.read.schema(PROMOTION_SCHEMA).json(log).orderBy(F.col("promoted_at").desc()).first()
    except AnalysisException:
        return None
    return None if row is None else row["model_id"]


def promote(spark: SparkSession, model_id: int, log: str) -> None:
    """Name the serving model.  Earlier entries stay, so there is a valid one at every moment."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(model_id, now)], PROMOTION_SCHEMA).coalesce(1).write.mode("append").json(log)


def compare_models(posts: DataFrame, models: list[M.TextModel]) -> DataFrame:
    """Accuracy and exact ROC-AUC of each model on posts with target 0 or 4, and the one to choose.

    Scores are turned so that a higher one means target 4.  The highest AUC wins,
    ties go to the later save, then to the larger id.
    """
    spark = posts.sparkSession
    rows = posts.where("ids IS NOT NULL AND user IS NOT NULL AND text IS NOT NULL AND target IN (0, 4)").select(
        "ids", "text", "target").distinct().persist()
    results = []
    for model in models:
        sign = -1.0 if model.label_order[1] == "0" else 1.0
        scored = M.score(rows, model).select(
            "target", "predicted_target", (F.col("margin") * sign).alias("margin"), (F.col("target") == 4).cast("double").alias("label"))
        right = metrics.accuracy(scored, "target", "predicted_target").first()
        auc = metrics.roc_auc(scored).first()["roc_auc"]
        results.append((model.model_id, right["n_rows"], right["n_correct"], right["accuracy"], auc))
    rows.unpersist()
    saved = {m.model_id: m.created_at for m in models}
    best = max(results, key=lambda r: (r[4] is not None, r[4] or 0.0, saved[r[0]], r[0]), default=(None,))[0]
    return spark.createDataFrame([(*r, r[0] == best) for r in results],
                                 "model_id bigint, n_rows bigint, n_correct bigint, accuracy double, roc_auc double, chosen boolean")


def promote_model(spark: SparkSession, base: str, log: str | None = None) -> DataFrame:
    """Compare all complete models on the labelled part of the feed and let the best one serve."""
    log = log or spark.conf.get(SERVING_KEY, None) or job_location(spark, "serving", base)
    compared = compare_models(tables.incoming(spark, base), M.all_complete_models(tables.models(spark, base), tables.model_terms(spark, base)))
    for row in compared.where("chosen").collect():
        promote(spark, row["model_id"], log)
    return compared

"""Fitting: label order, vocabulary ties, a closed-form classifier, saves and reuse."""

import math

import pytest
from pyspark.sql import functions as F
from postlab.operators import model as M
from postlab.plans import scoring
from postlab.sources import tables
from tests import compare

# made-up labelled posts for the test
DOCS = [
    (1, 4, "good day"), (2, 4, "Good good film"), (3, 4, "good day today"), (4, 4, "bad day good end"),
    (5, 4, "day"), (6, 0, "bad day"), (7, 0, "bad bad film"), (8, 0, "not good"),
]


def _docs(spark):
    return spark.createDataFrame(DOCS, "ids bigint, target tinyint, text string")


def test_latest_complete_model_is_chosen(spark, small_dir):
    models = tables.models(spark, small_dir)
    terms = tables.model_terms(spark, small_dir)
    chosen = M.latest_model_id(models, terms)
    complete = models.where(F.col("status") == "complete").orderBy(F.col("created_at").desc()).first()
    assert chosen == complete["model_id"]
    assert M.complete_models(models, terms).where(F.col("status") != "complete").count() == 0


def test_random_split_option_is_complete(spark, small_dir):
    from postlab.operators import ordering

    df = tables.tweets(spark, small_dir)
    out = ordering.weighted_split(df, method="random")
    assert out.count() == df.count()
    assert {r["split"] for r in out.select("split").distinct().collect()} <= {"train", "validation", "test"}


@pytest.mark.parametrize("job", ["predict", "tfidf", "term_counts", "explain_prediction", "oov_rate_by_day", "model_drift_by_day"])
def test_models_too_large_for_memory_score_alike(spark, small_dir, monkeypatch, job):
    want = compare.rows_of_spark(getattr(scoring, job)(spark, small_dir))
    monkeypatch.setattr(M, "MAX_VOCABULARY", 100)
    assert scoring.saved_model(spark, small_dir).terms == ()
    assert compare.rows_of_spark(getattr(scoring, job)(spark, small_dir)) == want

"""Saved text models given as values (vocabulary, idf, weights) as stock MLlib pipelines.

``to_pipeline`` turns the values into a fitted ``PipelineModel``, so that
``training.save_pipeline`` writes it and a plain ``PipelineModel.load`` reads
the same model back.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, StringIndexerModel, Tokenizer
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlab.operators.model import TextModel


def to_classifier(spark: SparkSession, model: TextModel) -> LogisticRegressionModel:
    """A fitted classifier with exactly the model's weights, intercept and threshold.

    MLlib has no public constructor for one, so it is fitted with equal lower
    and upper bounds.  The three rows give every feature a mean of 0 and a
    deviation of 1, which leaves the bounds unscaled.
    """
    n = model.vocab_size
    rows = [(DenseVector([x] * n), y) for x, y in ((-1.0, 0.0), (0.0, 1.0), (1.0, 0.0))]
    weights = DenseMatrix(1, n, list(model.coefficients))
    intercept = DenseVector([model.intercept])
    fixed = LogisticRegression(
        featuresCol="features", labelCol="label", family="binomial", maxIter=1, threshold=model.threshold,
        lowerBoundsOnCoefficients=weights, upperBoundsOnCoefficients=weights,
        lowerBoundsOnIntercepts=intercept, upperBoundsOnIntercepts=intercept,
    )
    return fixed.fit(spark.createDataFrame(rows, ["features", "label"]).coalesce(1))


def to_pipeline(spark: SparkSession, model: TextModel) -> PipelineModel:
    """The five fitted stages of a model given as values."""
    model = model.in_memory()
    return PipelineModel([
        Tokenizer(inputCol="text", outputCol="words"),
        CountVectorizerModel.from_vocabulary(list(model.terms), inputCol="words", outputCol="cv"),
        ElementwiseProduct(scalingVec=DenseVector(list(model.idf)), inputCol="cv", outputCol="features"),
        StringIndexerModel.from_labels(list(model.label_order), inputCol="target", outputCol="label"),
        to_classifier(spark, model),
    ])


def model_terms_frame(spark: SparkSession, model: TextModel) -> DataFrame:
    """One row per term with the intercept and threshold repeated."""
    rows = [
        (i, t, float(d), float(c)) for i, (t, d, c) in enumerate(zip(model.terms, model.idf, model.coefficients))
    ]
    return spark.createDataFrame(rows, "term_index int, term string, idf double, coefficient double").select(
        "*", F.lit(model.intercept).alias("intercept"), F.lit(model.threshold).alias("threshold")
    )

"""Text models: choosing a saved model and scoring rows with it.

A saved model is a header row (``models``: label order, intercept, threshold,
vocabulary size, status) plus one row per term (``model_terms``: index, term,
idf, coefficient).  Scoring keeps everything on the JVM and narrow: the
vocabulary lives in a stock ``CountVectorizerModel`` (which broadcasts it),
two stock ``ElementwiseProduct`` stages multiply counts by idf and then by the
coefficients, and the margin is the intercept plus the sum of the sparse
contribution values.  No shuffle and no Python runs per row.

Only model-sized data reaches the driver: the vocabulary of the chosen model,
whose size is checked against ``MAX_VOCABULARY`` before it is collected.  A model
with more terms stays a table, and rows find their terms in it by a join.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import DenseVector, SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlab.functions.text import tokens

#: Terms up to which a model is held in memory.
MAX_VOCABULARY = 1 << 18

TERM_COLUMNS = ["term_index", "term", "idf", "coefficient"]


@dataclass(frozen=True)
class TextModel:
    """A fitted TF-IDF logistic-regression text model, as plain values.

    A large model has no ``terms``, ``idf`` and ``coefficients`` here but a ``table`` of them, with ``table_size`` rows.
    """

    terms: tuple
    idf: tuple
    coefficients: tuple
    intercept: float
    threshold: float
    label_order: tuple
    model_id: int | None = None
    name: str | None = None
    created_at: object = None
    table: DataFrame | None = field(default=None, compare=False)
    table_size: int = 0

    @property
    def vocab_size(self) -> int:
        return self.table_size or len(self.terms)

    def term_table(self, spark: SparkSession) -> DataFrame:
        """One row per term with its index, idf and coefficient; marked for broadcasting while it is small."""
        if self.table is not None:
            return self.table
        rows = zip(range(len(self.terms)), self.terms, self.idf, self.coefficients)
        return F.broadcast(spark.createDataFrame(list(rows), "term_index int, term string, idf double, coefficient double"))

    def in_memory(self) -> TextModel:
        """The model with all its terms on the driver, as an MLlib pipeline needs them, whatever their number."""
        if self.table is None:
            return self
        rows = self.table.orderBy("term_index").toPandas()
        return replace(self, terms=tuple(rows["term"].tolist()), idf=tuple(map(float, rows["idf"])),
                       coefficients=tuple(map(float, rows["coefficient"])), table=None, table_size=0)


def complete_models(models: DataFrame, terms: DataFrame) -> DataFrame:
    """Models with status 'complete' whose terms cover 0..vocab_size-1 exactly."""
    coverage = (
        terms.select("model_id", "term_index").distinct()
        .groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("n_terms"), F.min("term_index").alias("lo"), F.max("term_index").alias("hi"))
    )
    return (
        models.where(F.col("status") == "complete")
        .join(coverage, "model_id", "left")
        .where((F.col("n_terms") == F.col("vocab_size")) & (F.col("lo") == 0) & (F.col("hi") == F.col("vocab_size") - 1))
        .drop("lo", "hi")
    )


def latest_model_id(models: DataFrame, terms: DataFrame) -> int | None:
    """Id of the latest complete model (ties to the larger id), or None."""
    row = (
        complete_models(models, terms)
        .orderBy(F.col("created_at").desc(), F.col("model_id").desc())
        .select("model_id").first()
    )
    return None if row is None else int(row["model_id"])


def load_text_model(models: DataFrame, terms: DataFrame, model_id: int | None = None) -> TextModel:
    """One saved model (the latest complete one by default); its terms are collected up to ``MAX_VOCABULARY`` of them."""
    if model_id is None:
        header = (
            complete_models(models, terms)
            .orderBy(F.col("created_at").desc(), F.col("model_id").desc())
            .first()
        )
        if header is None:
            raise LookupError("no complete saved model")
    else:
        header = models.where(F.col("model_id") == F.lit(model_id)).first()
        if header is None:
            raise LookupError(f"model {model_id} not found")
    model_id = int(header["model_id"])
    table = terms.where(F.col("model_id") == F.lit(model_id)).select(*TERM_COLUMNS).dropDuplicates(["term_index"])
    model = TextModel(
        terms=(), idf=(), coefficients=(), table=table, table_size=int(header["vocab_size"]),
        intercept=float(header["intercept"]),
        threshold=float(header["threshold"]),
        label_order=tuple(header["label_order"]),
        model_id=model_id,
        name=header["name"],
        created_at=header["created_at"],
    )
    return model if model.table_size > MAX_VOCABULARY else model.in_memory()


def all_complete_models(models: DataFrame, terms: DataFrame) -> list[TextModel]:
    ids = [int(r["model_id"]) for r in complete_models(models, terms).select("model_id").orderBy("model_id").collect()]
    return [load_text_model(models, terms, i) for i in ids]


def label_of(model: TextModel, target: Column | str = "target") -> Column:
    """Position of the target's decimal text in the label order, null when absent."""
    t = F.col(target) if isinstance(target, str) else target
    pos = F.array_position(F.array(*[F.lit(c) for c in model.label_order]), t.cast("string"))
    return F.when(pos > 0, (pos - 1).cast("double"))


def code_of(model: TextModel, prediction: Column | str) -> Column:
    """The class code of a predicted label index, as an integer."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.element_at(F.array(*[F.lit(c) for c in model.label_order]), p.cast("int") + 1).cast("int")


def positive_code_index(model: TextModel, code: str = "4") -> int:
    return list(model.label_order).index(code)


_COUNTERS: dict = {}


def _counter(model: TextModel, words: str, out: str) -> CountVectorizerModel:
    """The vocabulary stage for a model, built once per Spark application.

    Building it hands the vocabulary to the JVM one term at a time, which
    costs seconds for a large vocabulary, so the built stage is kept and only
    its columns are changed for later uses.
    """
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), model.terms)
    stage = _COUNTERS.get(key)
    if stage is None:
        stage = CountVectorizerModel.from_vocabulary(list(model.terms), inputCol=words, outputCol=out)
        if len(_COUNTERS) >= 4:
            _COUNTERS.pop(next(iter(_COUNTERS)))
        _COUNTERS[key] = stage
    return stage.copy({stage.inputCol: words, stage.outputCol: out})


def _look_up(df: DataFrame, model: TextModel, words: str, out: str) -> DataFrame:
    """Add the model's terms in each token array as (term_index, count, idf, coefficient), by a join with its table.

    Equal token arrays are looked up once, and a term's occurrences in one array meet the table as one row.
    """
    counts = df.select(words).distinct().select(words, F.explode(words).alias("term")).groupBy(words, "term").agg(
        F.count(F.lit(1)).cast("double").alias("count"))
    found = counts.join(model.table, "term").groupBy(words).agg(
        F.sort_array(F.collect_list(F.struct("term_index", "count", "idf", "coefficient"))).alias(out))
    return df.join(found, words, "left").withColumn(out, F.coalesce(out, F.array().cast(found.schema[out].dataType)))


_sparse = F.udf(lambda size, indices, values: SparseVector(size, indices, values), VectorUDT())


def _vectors(df: DataFrame, model: TextModel, found: str, prefix: str) -> DataFrame:
    """The vectors of ``vectorize`` from looked-up terms."""
    values = {"cv": lambda x: x["count"], "features": lambda x: x["count"] * x["idf"],
              "contrib": lambda x: x["count"] * x["idf"] * x["coefficient"]}
    return df.withColumns({prefix + name: _sparse(F.lit(model.vocab_size), F.col(found)["term_index"], F.transform(found, value))
                           for name, value in values.items()})


def vectorize(df: DataFrame, model: TextModel, words: str = "words", prefix: str = "") -> DataFrame:
    """Add ``cv`` (term counts), ``features`` (count * idf) and ``contrib``
    (count * idf * coefficient) sparse vectors from an existing token column."""
    if model.table is not None:
        return _vectors(_look_up(df, model, words, "_found"), model, "_found", prefix).drop("_found")
    cv = _counter(model, words, prefix + "cv")
    idf = ElementwiseProduct(scalingVec=DenseVector(list(model.idf)), inputCol=prefix + "cv", outputCol=prefix + "features")
    coef = ElementwiseProduct(
        scalingVec=DenseVector(list(model.coefficients)), inputCol=prefix + "features", outputCol=prefix + "contrib"
    )
    return coef.transform(idf.transform(cv.transform(df)))


def vector_sum(vec: Column | str) -> Column:
    v = F.unwrap_udt(F.col(vec) if isinstance(vec, str) else vec)
    return F.aggregate(v.getField("values"), F.lit(0.0), lambda acc, x: acc + x)


def score(df: DataFrame, model: TextModel, text: str = "text", keep_vectors: bool = False,
          prefix: str = "") -> DataFrame:
    """Append words, margin, probability, prediction and predicted_target.

    prediction is 1.0 when the probability is strictly above the threshold.
    A ``label`` column is added when the rows carry a ``target``.  A model held as
    a table is joined, which a stream can only do batch by batch.
    """
    words = prefix + "words"
    out = df.withColumn(words, tokens(text))
    if model.table is None:
        out = vectorize(out, model, words, prefix)
        total = vector_sum(prefix + "contrib")
    else:
        out = _look_up(out, model, words, "_found")
        total = F.aggregate("_found", F.lit(0.0), lambda acc, x: acc + x["count"] * x["idf"] * x["coefficient"])
    out = out.withColumn(prefix + "margin", F.lit(model.intercept) + total)
    if model.table is not None:
        out = (_vectors(out, model, "_found", prefix) if keep_vectors else out).drop("_found")
    out = out.withColumn(prefix + "probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col(prefix + "margin"))))
    out = out.withColumn(
        prefix + "prediction",
        F.when(F.col(prefix + "probability") > F.lit(model.threshold), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    out = out.withColumn(prefix + "predicted_target", code_of(model, prefix + "prediction"))
    if "target" in df.columns and not prefix:
        out = out.withColumn("label", label_of(model))
    if not keep_vectors:
        out = out.drop(prefix + "cv", prefix + "features", prefix + "contrib")
    return out


def term_vector_long(df: DataFrame, vector: str, value: str, keys: list[str]) -> DataFrame:
    """Long form of a sparse vector column: one row per stored (index, value)."""
    v = F.unwrap_udt(F.col(vector))
    pairs = F.arrays_zip(v.getField("indices").alias("term_index"), v.getField("values").alias(value))
    return df.select(*keys, F.inline(pairs)).withColumn("term_index", F.col("term_index").cast("int"))

"""Jobs that score rows with a saved text model.

The model is the one that the session's promotion log names (see ``serving``),
or else the latest complete save in the ``models`` / ``model_terms`` tables.  Up to ``MAX_VOCABULARY`` terms are the only data
collected to the driver, and scoring is a narrow, JVM-side projection; larger models are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlab.functions.text import is_blank, normalised_text, tokens
from postlab.functions.times import utc_date
from postlab.operators import metrics
from postlab.operators import model as M
from postlab.plans import serving
from postlab.sources import tables

CLEAN = ["target", "ids", "user", "text"]


def saved_model(spark: SparkSession, base: str, model_id: int | None = None) -> M.TextModel:
    if model_id is None:
        model_id = serving.promoted_model_id(spark)
    return M.load_text_model(tables.models(spark, base), tables.model_terms(spark, base), model_id)


def _not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def scored_corpus(spark: SparkSession, base: str, model: M.TextModel | None = None,
                  labelled_only: bool = True) -> DataFrame:
    """Clean corpus rows scored by the model; optionally only rows whose code the model knows."""
    model = model or saved_model(spark, base)
    rows = _not_null(tables.tweets(spark, base), CLEAN).select(*CLEAN)
    out = M.score(rows, model)
    return out.where(F.col("label").isNotNull()) if labelled_only else out


def predict(spark: SparkSession, base: str) -> DataFrame:
    out = scored_corpus(spark, base, labelled_only=False)
    return out.select("ids", "target", "margin", "probability", "prediction", "predicted_target")


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    return metrics.accuracy(scored_corpus(spark, base))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return metrics.roc_auc(scored_corpus(spark, base))


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return metrics.binned_roc_auc(scored_corpus(spark, base), num_bins=1000)


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    model = saved_model(spark, base)
    return metrics.confusion_matrix(scored_corpus(spark, base, model), list(model.label_order))


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    return metrics.threshold_sweep(scored_corpus(spark, base))


def calibration_table(spark: SparkSession, base: str) -> DataFrame:
    return metrics.calibration_table(scored_corpus(spark, base))


def filter_correct(spark: SparkSession, base: str) -> DataFrame:
    out = scored_corpus(spark, base)
    return out.where(F.col("label") == F.col("prediction")).select("ids", "target", "label", "prediction", "margin")


def term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Long form (ids, term_index, count) of the model-vocabulary counts per clean row."""
    model = saved_model(spark, base)
    rows = _not_null(tables.tweets(spark, base), CLEAN).select("ids", tokens("text").alias("words"))
    vec = M.vectorize(rows, model)
    return M.term_vector_long(vec, "cv", "count", ["ids"]).withColumn("count", F.col("count").cast("long"))


def tfidf(spark: SparkSession, base: str) -> DataFrame:
    """Long form (ids, term_index, weight = count * idf); zero-idf terms keep a zero row."""
    model = saved_model(spark, base)
    rows = _not_null(tables.tweets(spark, base), CLEAN).select("ids", tokens("text").alias("words"))
    vec = M.vectorize(rows, model)
    return M.term_vector_long(vec, "features", "weight", ["ids"])


def scored_incoming(spark: SparkSession, base: str, model: M.TextModel | None = None,
                    require_target: bool = True) -> DataFrame:
    model = model or saved_model(spark, base)
    cols = CLEAN if require_target else ["ids", "user", "text"]
    return M.score(_not_null(tables.incoming(spark, base), cols), model)


def score_incoming(spark: SparkSession, base: str) -> DataFrame:
    out = scored_incoming(spark, base)
    return out.select("target", "ids", "user", "text", "label", "margin", "probability", "prediction", "predicted_target")


def score_unlabelled_incoming(spark: SparkSession, base: str) -> DataFrame:
    out = scored_incoming(spark, base, require_target=False)
    return out.select("target", "ids", "user", "arrived_at", "probability", "predicted_target")


def explain_prediction(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """The ``top`` terms with the largest absolute contribution per distinct incoming post.

    Posts are made distinct by (ids, user, text) -- one shuffle -- and the
    per-term contributions are ranked inside that same partitioning, so the
    ranking adds no second shuffle.  The vocabulary table is broadcast
    while the model is small enough for memory.
    """
    model = saved_model(spark, base)
    posts = _not_null(tables.incoming(spark, base), ["ids", "user", "text"]).select("ids", "user", "text").distinct()
    toks = posts.select("ids", "user", "text", F.explode(tokens("text")).alias("term"))
    contrib = (
        toks.join(model.term_table(spark), "term")
        .groupBy("ids", "user", "text", "term")
        .agg((F.count(F.lit(1)) * F.first("idf") * F.first("coefficient")).alias("contribution"))
    )
    order = Window.partitionBy("ids", "user", "text").orderBy(F.abs("contribution").desc(), F.col("term").asc())
    return (
        contrib.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("ids", "user", "rank", "term", "contribution")
    )


def _oriented_weights(spark: SparkSession, base: str) -> DataFrame:
    """Per complete model term: coefficient * idf, oriented so positive favours code 4."""
    models = M.complete_models(tables.models(spark, base), tables.model_terms(spark, base))
    terms = tables.model_terms(spark, base).dropDuplicates(["model_id", "term_index"])
    sign = F.when(F.element_at("label_order", 2) == "0", F.lit(-1.0)).otherwise(F.lit(1.0))
    return terms.join(F.broadcast(models.select("model_id", sign.alias("_sign"))), "model_id").withColumn(
        "weight", F.col("coefficient") * F.col("idf") * F.col("_sign")
    )


def model_diff(spark: SparkSession, base: str, old: int = 101, new: int = 102) -> DataFrame:
    """Term-by-term comparison of two saved models, weights oriented toward code 4."""
    terms = tables.model_terms(spark, base).dropDuplicates(["model_id", "term_index"])
    hdr = tables.models(spark, base).select(
        "model_id", F.when(F.element_at("label_order", 2) == "0", F.lit(-1.0)).otherwise(F.lit(1.0)).alias("_sign")
    )
    w = terms.join(F.broadcast(hdr), "model_id").withColumn("w", F.col("coefficient") * F.col("_sign") * F.col("idf"))
    a = w.where(F.col("model_id") == old).select("term", F.col("term_index").alias("old_index"), F.col("w").alias("old_weight"))
    b = w.where(F.col("model_id") == new).select("term", F.col("term_index").alias("new_index"), F.col("w").alias("new_weight"))
    j = a.join(b, "term", "full_outer")
    change = (
        F.when(F.col("old_index").isNull(), F.lit("added"))
        .when(F.col("new_index").isNull(), F.lit("dropped"))
        .otherwise(F.lit("kept"))
    )
    return j.select(
        "term", "old_index", "new_index", "old_weight", "new_weight", change.alias("change"),
        F.when(change == "kept", F.col("new_weight") - F.col("old_weight")).alias("delta"),
    )


def top_weighted_terms(spark: SparkSession, base: str, k: int = 25) -> DataFrame:
    """Per complete model, the k most positive and k most negative oriented weights."""
    w = _oriented_weights(spark, base)
    zero_last = (F.col("weight") == 0).cast("int")
    pos = Window.partitionBy("model_id").orderBy(zero_last, F.col("weight").desc(), F.col("term").asc())
    neg = Window.partitionBy("model_id").orderBy(zero_last, F.col("weight").asc(), F.col("term").asc())
    positive = w.withColumn("rank", F.row_number().over(pos)).where(F.col("rank") <= k).withColumn("side", F.lit("positive"))
    negative = w.withColumn("rank", F.row_number().over(neg)).where(F.col("rank") <= k).withColumn("side", F.lit("negative"))
    return positive.unionByName(negative).select(
        "model_id", "side", F.col("rank").cast("int"), "term", "weight"
    )


def model_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Agreement of predicted codes between every pair of complete models, in one scan."""
    models = M.all_complete_models(tables.models(spark, base), tables.model_terms(spark, base))
    rows = _not_null(tables.incoming(spark, base), ["ids", "user", "text"]).select("text")
    for m in models:
        rows = M.score(rows, m, prefix=f"m{m.model_id}_").drop(
            *[f"m{m.model_id}_{c}" for c in ("words", "margin", "probability", "prediction")]
        )
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    pairs = []
    for i, a in enumerate(models):
        for b in models[i + 1:]:
            key = f"{a.model_id}_{b.model_id}"
            pairs.append((a.model_id, b.model_id, key))
            aggs.append(F.count_if(F.col(f"m{a.model_id}_predicted_target") == F.col(f"m{b.model_id}_predicted_target")).alias(key))
    wide = rows.agg(*aggs)
    if not pairs:
        return spark.createDataFrame([], "model_a bigint, model_b bigint, n_rows bigint, n_agree bigint, agreement double")
    stack = ", ".join(f"{a}L, {b}L, `{k}`" for a, b, k in pairs)
    long = wide.selectExpr("n_rows", f"stack({len(pairs)}, {stack}) AS (model_a, model_b, n_agree)")
    return long.select(
        "model_a", "model_b", "n_rows", "n_agree",
        F.when(F.col("n_rows") > 0, F.col("n_agree") / F.col("n_rows")).alias("agreement"),
    )


def oov_rate_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC arrival day: tokens, tokens outside the model vocabulary and their share."""
    model = saved_model(spark, base)
    rows = tables.incoming(spark, base).where(F.col("text").isNotNull()).select(
        utc_date("arrived_at").alias("day"), tokens("text").alias("words")
    )
    vec = M.vectorize(rows, model)
    per = vec.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.size("words")).cast("long").alias("n_tokens"),
        F.sum(F.size("words") - M.vector_sum("cv")).cast("long").alias("n_oov"),
    )
    return per.withColumn("oov_share", F.when(F.col("n_tokens") > 0, F.col("n_oov") / F.col("n_tokens")))


def feedback_accuracy_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy per arrival day on incoming posts whose code the model knows.

    Repeat deliveries of the same (ids, text, target) count once, at the
    earliest arrival; ``min_by`` is a partial aggregate.
    """
    model = saved_model(spark, base)
    rows = _not_null(tables.incoming(spark, base), ["ids", "user", "text"])
    rows = rows.where(M.label_of(model).isNotNull())
    first = rows.groupBy("ids", "text", "target").agg(F.min("arrived_at").alias("arrived_at"))
    scored = M.score(first, model)
    return scored.groupBy(utc_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def sentiment_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily volume, predicted positive share and labelled positive share of distinct posts."""
    model = saved_model(spark, base)
    rows = _not_null(tables.incoming(spark, base), ["ids", "user", "text"])
    # earliest delivery per post; a tie on arrival time goes to the missing code, then the smaller code
    first = rows.groupBy("ids", "user", "text").agg(F.min(F.struct("arrived_at", "target")).alias("_f")).select(
        "ids", "user", "text", "_f.arrived_at", "_f.target"
    )
    scored = M.score(first, model)
    per = scored.groupBy(utc_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("predicted_target") == 4).alias("n_predicted_positive"),
        F.count_if(F.col("target").isin(0, 4)).alias("n_labelled"),
        F.count_if(F.col("target") == 4).alias("_pos"),
    )
    return per.select(
        "day", "n_posts", "n_predicted_positive",
        (F.col("n_predicted_positive") / F.col("n_posts")).alias("predicted_positive_share"),
        "n_labelled",
        F.when(F.col("n_labelled") > 0, F.col("_pos") / F.col("n_labelled")).alias("labelled_positive_share"),
    )


def model_drift_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily drift signals on the incoming feed, from one scan.

    Per UTC arrival day: rows (ids, user and text present, repeat deliveries
    counted), the share on which the two latest complete models predict the
    same code, the latest model's mean probability of its label 1.0, and the
    share of tokens outside the latest model's vocabulary.  With a single
    complete model the agreement is null.
    """
    models = M.all_complete_models(tables.models(spark, base), tables.model_terms(spark, base))
    models = sorted(models, key=lambda m: (m.created_at, m.model_id), reverse=True)[:2]
    latest = models[0]
    rows = _not_null(tables.incoming(spark, base), ["ids", "user", "text"]).select("text", "arrived_at")
    scored = M.score(rows, latest, keep_vectors=True)
    scored = scored.withColumn("_in_vocab", M.vector_sum("cv")).drop("cv", "features", "contrib")
    agree = F.lit(None).cast("boolean")
    if len(models) > 1:
        other = models[1]
        scored = M.score(scored, other, prefix="o_").drop("o_words", "o_margin", "o_probability", "o_prediction")
        agree = F.col("predicted_target") == F.col("o_predicted_target")
    per = scored.groupBy(utc_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(agree.cast("double")).alias("agreement"),
        F.avg("probability").alias("mean_probability"),
        F.sum(F.size("words")).cast("long").alias("_tokens"),
        F.sum(F.size("words") - F.col("_in_vocab")).alias("_oov"),
    )
    return per.select(
        "day", "n_rows", "agreement", "mean_probability",
        F.when(F.col("_tokens") > 0, F.col("_oov") / F.col("_tokens")).alias("oov_share"),
    )


def label_noise_by_user(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """Authors whose labelled posts the saved model contradicts most often.

    Clean corpus rows whose code the latest complete model knows are scored;
    per normalised author (trimmed, lower-cased): labelled rows, rows whose
    predicted code differs from the label, and that share.  The ``k`` authors
    with the most disagreements (ties by author) are ranked; an author who
    writes a third of all rows is still one partially aggregated group.
    """
    from postlab.operators.activity import normalised_user

    rows = scored_corpus(spark, base)
    per = rows.groupBy(normalised_user().alias("user")).agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(F.col("prediction") != F.col("label")).alias("n_disagree"),
    )
    top = per.orderBy(F.col("n_disagree").desc(), F.col("user").asc()).limit(k)
    rank = Window.orderBy(F.col("n_disagree").desc(), F.col("user").asc())
    return top.select(
        F.row_number().over(rank).cast("int").alias("rank"), "user", "n_labelled", "n_disagree",
        (F.col("n_disagree") / F.col("n_labelled")).alias("disagree_share"),
    )


def label_noise_by_text(spark: SparkSession, base: str) -> DataFrame:
    """Texts whose copies in the labelled corpus carry a code that the saved model contradicts.

    Copies are told by their text in lower case with single blanks; each is
    scored on its own text.  Only texts held by two rows or more are listed.
    """
    wrong = F.col("predicted_target") != F.col("target")
    rows = scored_corpus(spark, base, labelled_only=False).where("target IN (0, 4)").withColumn("norm", normalised_text("text"))
    per = rows.where("norm <> ''").groupBy("norm").agg(
        F.count_if(F.col("target") == 0).alias("n_negative"), F.count_if(F.col("target") == 4).alias("n_positive"),
        F.count_if((F.col("target") == 0) & wrong).alias("n_negative_contradicted"),
        F.count_if((F.col("target") == 4) & wrong).alias("n_positive_contradicted"))
    return per.where("n_negative + n_positive >= 2 AND n_negative_contradicted + n_positive_contradicted > 0")


def labelling_queue(spark: SparkSession, base: str, k: int = 1000) -> DataFrame:
    """The ``k`` unlabelled texts of the feed whose probability lies nearest to the model's threshold.

    A post with a code on any row of the feed or the corpus is not asked for
    again.  Equal texts stand in the queue once, under their smallest id.
    """
    model = saved_model(spark, base)
    feed = tables.incoming(spark, base)
    known = tables.tweets(spark, base).select("ids", "target").unionByName(feed.select("ids", "target")).where("target IS NOT NULL")
    posts = _not_null(feed, ["ids", "user", "text"]).where(~is_blank("text")).join(known.select("ids").distinct(), "ids", "left_anti")
    scored = M.score(posts.groupBy("text").agg(F.min("ids").alias("ids")), model).withColumn(
        "unsure", F.round(F.abs(F.col("probability") - model.threshold), 9))
    order = [F.col("unsure"), F.col("ids"), F.col("text")]
    return scored.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ids", "text", "probability")


def explain_sentiment_change(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per day of the feed, the ``k`` terms that moved the mean score most since the last earlier day with posts.

    A term's occurrences over the number of posts, times its weight, are its part
    in a day's mean score.  They count for their day and against the next one, so
    one sum per day and term gives all effects, also of terms that are gone.
    """
    model = saved_model(spark, base)
    posts = _not_null(tables.incoming(spark, base), ["ids", "user", "text"]).groupBy("ids", "text").agg(
        utc_date(F.min("arrived_at")).alias("day"))
    days = posts.groupBy("day").agg(F.count(F.lit(1)).alias("n")).select(
        "day", "n", F.lead("day").over(Window.orderBy("day")).alias("next"), (F.row_number().over(Window.orderBy("day")) == 1).alias("first"))
    weight = F.col("idf") * F.col("coefficient") * (-1.0 if model.label_order[1] == "0" else 1.0)
    parts = posts.select("day", F.explode(tokens("text")).alias("term")).groupBy("day", "term").agg(F.count(F.lit(1)).alias("times"))
    parts = parts.join(model.term_table(spark), "term").join(days, "day").withColumn("part", weight * F.col("times") / F.col("n"))
    both = F.array(F.struct(F.when(~F.col("first"), F.col("day")).alias("day"), F.col("part").alias("part")),
                   F.struct(F.col("next").alias("day"), (-F.col("part")).alias("part")))
    effects = parts.select("term", F.inline(both)).where("day IS NOT NULL").groupBy("day", "term").agg(F.sum("part").alias("effect"))
    change = effects.groupBy("day").agg(F.sum("effect").alias("score_change"))
    size = F.round(F.abs("effect"), 9)
    rank = F.row_number().over(Window.partitionBy("day").orderBy(size.desc(), F.col("term")))
    return effects.where(size > 0).withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).join(change, "day").select(
        "day", "rank", "term", "effect", "score_change")

"""Jobs over the labelled corpus (the ``tweets`` table).

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing runs until the caller acts on it, except where a job needs
a small driver-side value (noted in its docstring).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlab.functions.text import clean_text as clean_text_col
from postlab.functions.text import nonempty_tokens, tokens
from postlab.functions import times
from postlab.operators import activity, clean, features, groups, ordering, quality, storage
from postlab.session import job_location
from postlab.sources import tables

CLEAN_FILTER = "target IS NOT NULL AND ids IS NOT NULL AND user IS NOT NULL AND text IS NOT NULL"


def clean_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows of the corpus: target, ids, user and text all present."""
    return clean.clean_posts(tables.tweets(spark, base))


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows on the 'train' side of the seeded 0.95/0.025/0.025 split."""
    return ordering.weighted_split(clean_corpus(spark, base)).where(F.col("split") == "train")


def clean_posts(spark: SparkSession, base: str) -> DataFrame:
    return clean_corpus(spark, base)


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    return tables.tweets(spark, base).where(F.col("text").isNotNull()).select("ids", "text", tokens("text").alias("words"))


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    return tables.tweets(spark, base).where(F.col("text").isNotNull()).select(
        "ids", "text", clean_text_col("text").alias("clean_text")
    )


def parse_post_time(spark: SparkSession, base: str) -> DataFrame:
    return tables.tweets(spark, base).select("ids", "date", _post_time().alias("post_time"))


def _post_time():
    return times.parse_post_time("date")


def truncate_to_minute(spark: SparkSession, base: str) -> DataFrame:
    t = times.truncate_to_minute(_post_time())
    return tables.tweets(spark, base).select("ids", t.alias("post_minute"), times.minute_text(t).alias("minute_text"))


def weighted_split(spark: SparkSession, base: str) -> DataFrame:
    return ordering.weighted_split(clean_corpus(spark, base)).select("ids", "target", "split")


def leak_free_split(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows with a split that keeps copies of a post, by id or by text, on one side."""
    grouped = groups.copy_groups(clean_corpus(spark, base))
    return ordering.weighted_split(grouped, key="group_id").select("ids", "text", "group_id", "split")


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows per (split, target) with each class's share of its split."""
    from pyspark.sql import Window

    counts = ordering.weighted_split(clean_corpus(spark, base)).groupBy("split", "target").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split")))


def stratified_sample(spark: SparkSession, base: str) -> DataFrame:
    sample = ordering.stratified_sample(clean_corpus(spark, base), {0: 0.10, 4: 0.05}, seed="sample")
    return sample.select("ids", "target", "user", "text")


def shuffle_rows(spark: SparkSession, base: str) -> DataFrame:
    out = ordering.shuffle_rows(tables.tweets(spark, base), seed="shuffle")
    return out.select("position", "target", "ids", "date", "flag", "user", "text")


def row_index(spark: SparkSession, base: str) -> DataFrame:
    return ordering.row_index(tables.tweets(spark, base)).select("row_index", "ids", "text")


def index_labels(spark: SparkSession, base: str) -> DataFrame:
    return features.index_labels(clean_corpus(spark, base))


def fit_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return features.fit_vocabulary(training_rows(spark, base))


def fit_idf(spark: SparkSession, base: str) -> DataFrame:
    """Document frequency and idf of the vocabulary terms over the training rows, from one pass over the texts."""
    return features.fit_idf(training_rows(spark, base)).select("term", "doc_freq", "idf")


def ngram_features(spark: SparkSession, base: str) -> DataFrame:
    return features.bigram_features(clean_corpus(spark, base))


def top_terms_by_class(spark: SparkSession, base: str) -> DataFrame:
    rows = clean_corpus(spark, base).where(F.col("target").isin(0, 4))
    return features.top_terms_by_class(rows)


def term_class_log_odds(spark: SparkSession, base: str) -> DataFrame:
    rows = clean_corpus(spark, base).where(F.col("target").isin(0, 4))
    return features.term_class_log_odds(rows)


#: Terms that each sketch of frequent terms holds; counts are off by less than a 25,000th of all tokens.
TRACKED_TERMS = 100_000


def heavy_hitter_terms(spark: SparkSession, base: str, support: float = 0.001, tracked: int = TRACKED_TERMS) -> DataFrame:
    """Every non-empty token that makes up more than ``support`` of all tokens, with approximate counts.

    Each task keeps a frequent-items sketch of at most ``tracked`` terms, and only
    sketches are merged, so memory does not grow with the vocabulary.  Counts
    are never too low, and exact while there are no more distinct terms than that.
    """
    terms = tables.tweets(spark, base).where("text IS NOT NULL").select(F.explode(nonempty_tokens("text")).alias("term"))
    found = terms.agg(F.expr(f"approx_top_k(term, {int(2 / support)}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select("total", F.inline("top").alias("term", "approx_count")).where(
        F.col("approx_count") > support * F.col("total")).select("term", "approx_count")


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    return quality.profile_columns(tables.tweets(spark, base))


def quarantine_invalid_rows(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Write valid rows to ``valid`` and rejected rows with their reason to ``quarantine``; read both back."""
    location = location or job_location(spark, "checked_corpus", base)
    valid, rejected = clean.split_valid(tables.tweets(spark, base))
    storage.publish({"valid": valid, "quarantine": rejected}, location)
    good = storage.read_committed(spark, f"{location}/valid").withColumn("reason", F.lit(None).cast("string"))
    return good.unionByName(storage.read_committed(spark, f"{location}/quarantine"))


def duplicate_rows_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_rows(tables.tweets(spark, base))


def conflicting_ids(spark: SparkSession, base: str) -> DataFrame:
    return quality.conflicting_ids(tables.tweets(spark, base))


def dedupe_posts(spark: SparkSession, base: str) -> DataFrame:
    return quality.dedupe_by_id(tables.tweets(spark, base))


def repeated_texts(spark: SparkSession, base: str) -> DataFrame:
    return quality.repeated_texts(tables.tweets(spark, base))


def conflicting_labels(spark: SparkSession, base: str) -> DataFrame:
    return quality.conflicting_labels(tables.tweets(spark, base))


def text_length_stats(spark: SparkSession, base: str) -> DataFrame:
    return activity.text_length_stats(tables.tweets(spark, base))


def approx_text_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return activity.approx_length_quantiles(tables.tweets(spark, base))


def approx_distinct_users(spark: SparkSession, base: str) -> DataFrame:
    return activity.approx_distinct_users(tables.tweets(spark, base))


def top_users_by_volume(spark: SparkSession, base: str) -> DataFrame:
    return activity.top_users(tables.tweets(spark, base), k=100)


def user_sentiment_profile(spark: SparkSession, base: str) -> DataFrame:
    return activity.user_profiles(tables.tweets(spark, base))


def hashtag_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return activity.hashtag_sentiment(tables.tweets(spark, base))


def mention_counts(spark: SparkSession, base: str) -> DataFrame:
    return activity.mention_edges(tables.tweets(spark, base))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    return activity.user_sessions(tables.tweets(spark, base))


def posting_rate_by_minute(spark: SparkSession, base: str) -> DataFrame:
    return activity.posting_rate_by_minute(tables.tweets(spark, base))


def sentiment_rollup_day_hour(spark: SparkSession, base: str) -> DataFrame:
    return activity.sentiment_rollup(tables.tweets(spark, base))


def feed_latency_by_day(spark: SparkSession, base: str) -> DataFrame:
    return activity.feed_latency_by_day(tables.incoming(spark, base))


def trending_terms(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of the feed, the 20 terms whose share of posts rose most against the seven days before."""
    return activity.trending_terms(tables.incoming(spark, base))


def train_incoming_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Incoming posts already in the corpus by id, by trimmed text, or by one row with both.

    The corpus side is reduced to one row per key before joining, so every
    join is one-to-one per incoming post however often a key repeats.
    """
    from postlab.functions.text import trim_wide

    corpus = tables.tweets(spark, base).withColumn("_t", trim_wide("text"))
    inc = tables.incoming(spark, base).select("ids", "text").distinct().withColumn("_t", trim_wide("text"))
    usable_t = F.col("_t").isNotNull() & (F.col("_t") != "")
    by_id = corpus.where(F.col("ids").isNotNull()).groupBy("ids").agg(F.count(F.lit(1)).alias("n_id"))
    by_text = corpus.where(usable_t).groupBy("_t").agg(F.count(F.lit(1)).alias("n_text"))
    by_both = corpus.where(F.col("ids").isNotNull() & usable_t).groupBy("ids", "_t").agg(
        F.count(F.lit(1)).alias("n_both")
    )
    j = (
        inc.join(by_id, "ids", "left")
        .join(by_text, "_t", "left")
        .join(by_both, ["ids", "_t"], "left")
        .fillna(0, ["n_id", "n_text", "n_both"])
    )
    match = (
        F.when(F.col("n_both") > 0, F.lit("both"))
        .when(F.col("n_id") > 0, F.lit("id"))
        .when(F.col("n_text") > 0, F.lit("text"))
    )
    return j.where(match.isNotNull()).select(
        "ids", "text", match.alias("match"),
        (F.col("n_id") + F.col("n_text") - F.col("n_both")).cast("long").alias("n_corpus_rows"),
    )


def near_duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of distinct post texts with token-set Jaccard similarity of at least 0.8."""
    from postlab.operators.similarity import near_duplicate_pairs

    return near_duplicate_pairs(tables.tweets(spark, base), threshold=0.8)

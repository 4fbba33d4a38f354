"""Quality rules: base checks of the text and a likelihood ratio of its n-grams.

Words and word pairs are hashed into buckets.  Two multinomials over the
buckets are counted, one from trusted documents and one from all documents.  A
document's score is the mean log ratio of the two over its n-grams, so long and
short texts compare.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlab.session import sql_settings

#: Hash buckets of the two multinomials.
BUCKETS = 1 << 14

#: N-grams per bucket that both multinomials are taken to share, so that rare ones say little.
PRIOR = 100

#: Mean log ratio per n-gram below which a document is rejected.
LEAST_RATIO = -0.1

#: Fewest words, and the largest share of words in repeated windows of three.
LEAST_WORDS, MOST_REPEATED = 50, 0.5

#: Spark's Bloom filter for joins, also for tables below its usual least size.  It has 8 MB for any
#: number of trusted documents, works best up to 16 million, and is left out where their table exceeds
#: 1 GB.  Spark adds it only to joins that it would not broadcast by size.
JOIN_FILTER = {"spark.sql.autoBroadcastJoinThreshold": "-1"} | {
    f"spark.sql.optimizer.runtime.bloomFilter.{key}": value for key, value in {
        "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1g",
        "numBits": str(1 << 26), "expectedNumItems": str(1 << 24), "maxNumItems": str(1 << 24)}.items()}

_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; an empty array for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def _next(array: Column) -> Column:
    return F.slice(array, F.lit(2), F.greatest(F.size(array), F.lit(1)))


def hash_words(documents: DataFrame) -> DataFrame:
    """Add ``_words``, their hashes ``_single`` and those of neighbouring pairs ``_pairs``.

    Each is a column of its own, so that a text is split and hashed once.
    """
    return (
        documents.withColumn("_words", words(F.col("text")))
        .withColumn("_single", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_pairs", F.slice(F.zip_with("_single", _next(F.col("_single")), lambda a, b: F.xxhash64(a, b)),
                                      F.lit(1), F.greatest(F.size("_single") - 1, F.lit(0))))
    )


def find_repeats(hashed: DataFrame) -> DataFrame:
    """Add ``_repeats``: sorted positions of windows of three words that occur at least twice in a text.

    A window's key is its hash with the lowest bits replaced by its position,
    as many as the text needs, so that sorting whole numbers puts equal windows
    side by side.  Neighbours with equal upper bits are compared by full hash.
    """
    room = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("_single") + 1))).cast("long")
    rest = F.slice("_single", F.lit(3), F.greatest(F.size("_single"), F.lit(1)))

    def same(a: Column, b: Column) -> Column:
        upper = a.bitwiseAND(-F.col("_room")) == b.bitwiseAND(-F.col("_room"))
        return upper & (_window(a) == _window(b))

    def _window(key: Column) -> Column:
        return F.get("_windows", key.bitwiseAND(F.col("_room") - 1).cast("int"))

    return (
        hashed.withColumn("_room", room)
        .withColumn("_windows", F.slice(F.zip_with("_pairs", rest, lambda ab, c: F.xxhash64(ab, c)),
                                        F.lit(1), F.greatest(F.size("_single") - 2, F.lit(0))))
        .withColumn("_sorted", F.sort_array(F.transform(
            "_windows", lambda h, i: h.bitwiseAND(-F.col("_room")).bitwiseOR(i.cast("long")))))
        .withColumn("_repeats", F.sort_array(F.transform(F.filter("_sorted", lambda x, i: F.coalesce(
            same(x, F.get("_sorted", i + 1)), F.lit(False)) | F.coalesce(
            same(x, F.get("_sorted", F.when(i > 0, i - 1))), F.lit(False))),
            lambda x: x.bitwiseAND(F.col("_room") - 1).cast("int"))))
    )


def _covered(positions: Column) -> Column:
    """Words under windows of three at sorted positions: each adds those up to the next, three at most."""
    steps = F.zip_with(positions, _next(positions), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda total, x: total + x)


def ngram_hashes() -> Column:
    """Hashes of all words and word pairs of a row from ``hash_words``."""
    return F.concat("_single", "_pairs")


def bucket(hash_: Column) -> Column:
    return hash_.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _bucket_counts(documents: DataFrame, name: str) -> DataFrame:
    grams = hash_words(documents).select(F.explode(ngram_hashes()).alias("hash")).select(bucket(F.col("hash")).alias("bucket"))
    return grams.groupBy("bucket").agg(F.count(F.lit(1)).alias(name))


def log_ratios(documents: DataFrame, trusted: DataFrame) -> Column:
    """An array constant: per bucket the log of trusted over raw probability, smoothed by ``PRIOR``.

    ``trusted`` lists the ``doc_id`` of trusted documents.  Both counts cover every
    n-gram of their documents; only ``BUCKETS`` numbers reach the driver.
    """
    # The hash join moves the texts once and does not sort them, which would write them to disk again.
    # With JOIN_FILTER, texts of most other documents are dropped before they are moved.
    own = documents.join(trusted.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    every = documents.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    full = every.join(_bucket_counts(documents, "n"), "bucket", "left").join(_bucket_counts(own, "own"), "bucket", "left").select(
        "bucket", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("own", F.lit(0)).alias("own"))
    one = full.agg(F.try_divide(F.sum("own"), F.sum("n")).alias("share"), F.array_sort(F.collect_list(F.struct("bucket", "n", "own"))).alias("all"))
    ratio = F.transform("all", lambda x: F.round(F.log(
        (x["own"] + PRIOR * F.col("share")) / (x["n"] + PRIOR) / F.col("share")), 5).cast("string"))
    with sql_settings(documents.sparkSession, JOIN_FILTER):
        numbers = one.select(F.when(F.col("share") > 0, F.array_join(ratio, ","))).first()[0] or ",".join(["0"] * BUCKETS)
    return F.split(F.lit(numbers), ",").cast("array<double>")


def quality_rules(documents: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The columns of ``documents`` with counts of the text, its score and the verdict.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long),
    ``ratio`` (mean log ratio per n-gram, 0 without words), ``base_failed`` and
    ``kept``; input columns of these names are replaced.  Null and empty texts
    have no words and fail the base checks; repeated rows get equal verdicts;
    an empty table stays empty.  Without trusted documents every ratio is 0.
    """
    ratios = log_ratios(documents.select("doc_id", "text"), trusted)
    text = F.coalesce(F.col("text"), F.lit(""))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "base_failed", "kept"]
    rows = find_repeats(hash_words(documents.drop(*added)))
    mean = F.try_divide(F.aggregate(ngram_hashes(), F.lit(0.0), lambda total, h: total + F.get(ratios, bucket(h))),
                        F.size("_single") + F.size("_pairs"))
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        _covered(F.col("_repeats")).cast("long").alias("n_repeat_words"),
        F.coalesce(mean, F.lit(0.0)).alias("ratio"),
    )
    # As a generated row, the measures are computed once: filters on them are not merged into their expressions.
    counted = rows.select(*[c for c in documents.columns if c not in added], F.inline(F.array(measures)))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))

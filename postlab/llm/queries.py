"""Jobs over the tables of a folder: each reads whole tables and returns one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlab.llm import cotraining, mixing, packing, quality, sharding, toxicity
from postlab.llm.centroids import cluster_vectors as cluster
from postlab.llm.near_duplicates import near_duplicates as near_duplicate_groups
from postlab.llm.repeated_lines import remove_common_lines
from postlab.llm.repeated_passages import remove_repeats
from postlab.llm.similar_vectors import similar_vectors as link_vectors
from postlab.llm.word_runs import collapse_runs
from postlab.sources.tables import read_table


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards with row counts at most one apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return sharding.shuffle_into_shards(read_table(spark, sf_dir, "documents"), 24).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of the documents that people marked as good."""
    return read_table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")


def rate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    rated = quality.quality_rules(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                                  trusted_documents(spark, sf_dir))
    return rated.drop("text")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 ids."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), 2048).drop("ids")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85 of their word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), 85)


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.98."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"), 0.98)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur elsewhere."""
    removed = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"), 400)
    return removed.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "text")


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged")


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by words and page together."""
    documents = read_table(spark, sf_dir, "documents")
    model = cotraining.fit_quality(documents, read_table(spark, sf_dir, "labels"))
    return cotraining.score_quality(documents, model)


def cluster_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding among 16, with sums of squared distances and a digest of its centroid."""
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return cluster(read_table(spark, sf_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256"))


def describe_runs(documents: DataFrame) -> DataFrame:
    """Per document, its stretches of words with a fixed period: their number, the most repetitive one, and digests
    of all of them and of the text without repetitions."""
    line = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, x: F.when(
        x["length"] * best["period"] > best["length"] * x["period"], x).otherwise(best))
    return collapse_runs(documents.select("doc_id", "text")).select("doc_id", "text", "runs", most.alias("most")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def drop_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without lines that ten documents or more have."""
    return remove_common_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"), 10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written before the next one reads it.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlab.llm import mixing, near_duplicates, packing, quality, repeated_passages
from postlab.llm.queries import trusted_documents
from postlab.llm.staging import stage
from postlab.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.quality_rules(docs, trusted_documents(spark, tables_dir)).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Documents are told apart by identifier and text, so different texts under
    one ``doc_id``, or under none, are judged each by itself.
    """
    named = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicates(named.select(F.col("_row").alias("doc_id"), "text"))
    kept = groups.where("kept").select(F.col("doc_id").alias("_row")).distinct()
    return named.join(kept, "_row").dropDuplicates(["_row", "doc_id"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 250 bytes or more, about 40 words, that occur elsewhere."""
    cut = repeated_passages.remove_repeats(docs, 250)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences of 2048."""
    return packing.pack_documents(docs, 2048)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

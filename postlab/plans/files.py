"""Ingest jobs: landed feed files, staged CSV folders and committed table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlab.functions.hashing import unit_hash
from postlab.operators import ordering, storage
from postlab.session import job_location
from postlab.sources import csv_folders, landed, tables
from postlab.sources.tables import POST_COLUMNS, POST_SCHEMA

FIELD_NAMES = dict(zip(["f1", "f2", "f3", "f4", "f5", "f6"], POST_COLUMNS))


def _fields_as_text() -> list:
    return [F.col(f).alias(n) for f, n in FIELD_NAMES.items()]


def scan_raw_csv(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the landed .csv files, decoded as Latin-1, six text fields."""
    files = tables.landed_files(spark, base).where(F.lower("path").endswith(".csv"))
    recs = landed.parse_records(files, encoding="latin-1", drop_header=False)
    return recs.select("path", "record_no", *_fields_as_text())


def scan_typed_csv(spark: SparkSession, base: str) -> DataFrame:
    """Landed .csv records under the post schema; non-integer or out-of-range numbers become null."""
    files = tables.landed_files(spark, base).where(F.lower("path").endswith(".csv"))
    recs = landed.parse_records(files, encoding="latin-1", drop_header=False)
    return recs.select(
        "path", "record_no", landed.typed_target("f1").alias("target"), landed.typed_ids("f2").alias("ids"),
        F.col("f3").alias("date"), F.col("f4").alias("flag"), F.col("f5").alias("user"), F.col("f6").alias("text"),
    )


def scan_zip_csv(spark: SparkSession, base: str) -> DataFrame:
    """Records of the CSV member of every landed .zip archive, many archives into one table."""
    files = tables.landed_files(spark, base).where(F.lower("path").endswith(".zip"))
    recs = landed.parse_records(files, encoding="detect", drop_header=False)
    return recs.select("path", "member", "record_no", *_fields_as_text())


def landed_records(files: DataFrame) -> DataFrame:
    """Parsed records of the files that do not repeat an earlier file, with a reason for bad ones."""
    recs = landed.parse_records(landed.fresh_files(files), encoding="detect", drop_header=True)
    return recs.withColumn("reason", landed.record_reason())


def typed_posts(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("reason").isNull()).select(
        "path", "record_no", landed.typed_target("f1").alias("target"), landed.typed_ids("f2").alias("ids"),
        F.col("f3").alias("date"), F.col("f4").alias("flag"), F.col("f5").alias("user"), F.col("f6").alias("text"),
    )


def quarantined(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("reason").isNotNull()).select("path", "record_no", "raw", "reason")


def ingest_batch(files: DataFrame, location: str, batch_id: int) -> None:
    """Ingest one batch of landed files into ``location`` (posts, quarantine, processed log).

    Files already in the log -- by path, or by identical bytes -- are skipped,
    as are later copies within the batch; each output goes to the batch's own
    folder, so rerunning a batch rewrites rather than duplicates it.
    """
    spark = files.sparkSession
    log_loc = f"{location}/processed"
    meta = files.select("path", "modification_time", F.sha2("content", 256).alias("digest"))
    done = storage.earlier_batches(spark, log_loc, batch_id)
    candidates = files
    if done is not None:
        candidates = candidates.join(done.select("path"), "path", "left_anti")
        seen = done.select("digest").distinct()
        fresh_meta = meta.join(seen, "digest", "left_anti").select("path")
        candidates = candidates.join(fresh_meta, "path", "left_semi")
    recs = landed_records(candidates).persist()
    typed_posts(recs).write.mode("overwrite").parquet(storage.batch_folder(f"{location}/posts", batch_id))
    quarantined(recs).write.mode("overwrite").parquet(storage.batch_folder(f"{location}/quarantine", batch_id))
    logged = meta if done is None else meta.join(done.select("path"), "path", "left_anti")
    logged.write.mode("overwrite").parquet(storage.batch_folder(log_loc, batch_id))
    recs.unpersist()


def ingest_files(files: DataFrame, location: str) -> DataFrame:
    """Append valid posts and quarantine bad records of files not processed before; read posts back."""
    spark = files.sparkSession
    ingest_batch(files, location, storage.next_batch_id(spark, f"{location}/processed"))
    return spark.read.parquet(f"{location}/posts").drop("batch_id")


def ingest_landed_files(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Typed post rows from landed plain or zipped CSV files, re-sent copies skipped."""
    location = location or job_location(spark, "landed_ingest", base)
    return ingest_files(tables.landed_files(spark, base), location)


def landed_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: kind, encoding, header, record counts and the file it repeats."""
    return file_report(tables.landed_files(spark, base))


def file_report(files: DataFrame) -> DataFrame:
    """Audit rows for files in the binary-file layout (path, modification_time, length, content)."""
    summary = landed.file_summaries(files)
    valid = (
        landed.parse_records(files, encoding="detect", drop_header=True)
        .where(landed.record_reason().isNull())
        .groupBy("path").agg(F.count(F.lit(1)).alias("n_valid"))
    )
    copies = landed.first_copies(files).select("path", "duplicate_of")
    kind = F.when(F.lower("path").endswith(".zip"), F.lit("zip")).otherwise(F.lit("csv"))
    return (
        summary.join(valid, "path", "left").join(copies, "path")
        .select("path", kind.alias("kind"), "encoding", "has_header", "n_records",
                F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"), "duplicate_of")
    )


def stage_split(corpus: DataFrame, location: str, n: int = 10000, seed: str = "holdout") -> tuple[DataFrame, bool]:
    """Write the pool and the incoming holdout as headerless CSV folders, unless both are committed.

    Returns the rows read back, tagged with ``part``, and whether the split ran.
    """
    spark = corpus.sparkSession
    own = f"{location}/{seed}-{n}"
    pool_loc, inc_loc = f"{own}/pool", f"{own}/incoming"
    ran = False
    if not (storage.is_committed(spark, pool_loc) and storage.is_committed(spark, inc_loc)):
        kept = corpus.select(*POST_COLUMNS, unit_hash(seed, "ids").alias("_hash")).persist()
        tagged = ordering.holdout_split(kept, n, seed, "_hash")
        for part, loc in (("pool", pool_loc), ("incoming", inc_loc)):
            storage.mark(spark, loc, "writing")
            csv_folders.write_csv(tagged.where(F.col("part") == part).select(*POST_COLUMNS), f"{loc}/data")
            storage.mark(spark, loc, "complete")
        kept.unpersist()
        ran = True
    pool = csv_folders.read_post_csv(spark, f"{pool_loc}/data").withColumn("part", F.lit("pool"))
    inc = csv_folders.read_post_csv(spark, f"{inc_loc}/data").withColumn("part", F.lit("incoming"))
    return pool.unionByName(inc), ran


def prepare_corpus(spark: SparkSession, base: str, location: str | None = None, n: int = 10000) -> DataFrame:
    """Split the corpus into the training pool and an incoming holdout of n rows, once."""
    location = location or job_location(spark, "prepared_corpus", base)
    rows, _ = stage_split(tables.tweets(spark, base), location, n)
    return rows


def ingest_if_absent(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Load the corpus into a Parquet table only when no committed copy exists; read it back."""
    location = location or job_location(spark, "corpus_load", base)
    rows, _ = storage.load_if_absent(tables.tweets(spark, base), location)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in POST_SCHEMA.fields])

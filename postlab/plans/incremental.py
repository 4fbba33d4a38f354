"""Jobs that continue where their last run stopped: the daily refresh and scoring of landed files.

Each run writes its data first and an entry in its ledger last.  Only what the
ledger lists counts, and a run replaces what an unfinished one left, so a stop at any point loses and
repeats nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlab.operators import model as M
from postlab.operators import storage
from postlab.plans.files import quarantined, typed_posts
from postlab.plans.scoring import saved_model
from postlab.session import job_location, storage_base
from postlab.sources import landed, tables

#: Local time of the daily refresh.
REFRESH_ZONE, REFRESH_HOUR = "Europe/Berlin", 1

PUBLISHED_SCHEMA = (
    "ids bigint, user string, text string, arrived_at timestamp_ntz, probability double, predicted_target int, "
    "refresh_at timestamp_ntz, refresh_day date"
)
REFRESH_SCHEMA = "refresh_at timestamp_ntz, n_new bigint, n_new_positive bigint, newest_arrival timestamp_ntz"


def _local(time: Column) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(REFRESH_ZONE), time)


def _at_refresh_hour(day: Column) -> Column:
    """The refresh on a local calendar day, as UTC wall-clock time."""
    local = day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(REFRESH_HOUR))
    return F.convert_timezone(F.lit(REFRESH_ZONE), F.lit("UTC"), local)


def next_refresh_day(time: Column) -> Column:
    """The local day of the first refresh later than a UTC wall-clock time."""
    return F.date_add(F.to_date(_local(time) - F.make_dt_interval(hours=F.lit(REFRESH_HOUR))), 1)


def _wall(time: dt.datetime) -> Column:
    """A UTC wall-clock time as a constant that does not depend on the session's zone."""
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def _read(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """The rows at a location, none before the first write."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def refresh(feed: DataFrame, model: M.TextModel, published: str, ledger: str, until: dt.datetime | None = None) -> DataFrame:
    """Make every refresh up to ``until`` (UTC) that is not yet in the ledger; return the ledger with running totals.

    Without ``until`` the feed counts as closed: the last refresh is the first one after its latest arrival.

    A refresh publishes the first delivery of each post that arrived before it
    and since the last one (ties: smallest text, then user).  Only rows that
    arrived since the last refresh are read and scored.  Published posts lie
    in one folder per refresh, which a repeated run replaces.
    """
    spark = feed.sparkSession
    done = _read(spark, ledger, REFRESH_SCHEMA).agg(F.max("refresh_at")).first()[0]
    rows = feed if done is None else feed.where(F.col("arrived_at") >= _wall(done))
    first = F.min("arrived_at") if done is None else _wall(done)
    in_time = F.lit(True) if until is None else F.col("refresh_at") <= _wall(until)
    due = rows.agg(F.sequence(next_refresh_day(first), next_refresh_day(F.max("arrived_at"))).alias("days")).select(
        F.explode("days").alias("refresh_day")).select("refresh_day", _at_refresh_hour(F.col("refresh_day")).alias("refresh_at")).where(in_time)
    posts = rows.where("ids IS NOT NULL AND user IS NOT NULL AND text IS NOT NULL").groupBy("ids").agg(
        F.min(F.struct("arrived_at", "text", "user")).alias("first")).select(
        "ids", "first.*", _at_refresh_hour(next_refresh_day(F.col("first.arrived_at"))).alias("refresh_at")).where(in_time)
    if done is not None:
        earlier = _read(spark, published, PUBLISHED_SCHEMA).where(F.col("refresh_at") <= _wall(done))
        posts = posts.join(earlier.select("ids"), "ids", "left_anti")
    scored = M.score(posts, model).select("ids", "user", "text", "arrived_at", "probability", "predicted_target", "refresh_at",
                                          next_refresh_day(F.col("arrived_at")).alias("refresh_day"))
    scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("refresh_day").parquet(published)
    new = _read(spark, published, PUBLISHED_SCHEMA)
    if done is not None:
        new = new.where(F.col("refresh_at") > _wall(done))
    counts = new.groupBy("refresh_day").agg(
        F.count(F.lit(1)).alias("n_new"), F.count_if(F.col("predicted_target") == 4).alias("n_new_positive"),
        F.max("arrived_at").alias("newest_arrival"))
    due.join(counts, "refresh_day", "left").select(
        "refresh_at", F.coalesce("n_new", F.lit(0)).alias("n_new"), F.coalesce("n_new_positive", F.lit(0)).alias("n_new_positive"),
        "newest_arrival").coalesce(1).write.mode("append").parquet(ledger)
    so_far = Window.orderBy("refresh_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _read(spark, ledger, REFRESH_SCHEMA).select(
        "refresh_at", "n_new", "n_new_positive", F.sum("n_new").over(so_far).alias("n_published"),
        F.max("newest_arrival").over(so_far).alias("newest_arrival"))


def daily_refresh(spark: SparkSession, base: str, location: str | None = None, name: str = "scored_posts") -> DataFrame:
    """The dashboard's refresh at 01:00 Berlin time: publish newly arrived posts with scores, report totals per refresh.

    The posts are readable as the table ``name`` under ``published``; other names there stay as they are.
    """
    location = location or job_location(spark, "daily_refresh", base)
    return refresh(tables.incoming(spark, base), saved_model(spark, base), f"{location}/published/{name}", f"{location}/ledger")


PROCESSED_SCHEMA = (
    "path string, digest string, skipped boolean, n_records bigint, n_invalid bigint, n_incomplete bigint, "
    "n_scored bigint, n_predicted_positive bigint, batch_id int"
)


def score_files(files: DataFrame, model: M.TextModel, location: str) -> DataFrame:
    """Score the posts of files not processed before; one row per processed file, of all runs.

    Under ``location``: ``predictions``, ``quarantine`` (invalid records with a reason)
    and ``processed``, each with one folder per run.  ``processed`` is written
    last and makes the run count; a run after an unfinished one has its number and
    replaces its folders.  A file with the bytes of an earlier one is skipped.
    """
    spark = files.sparkSession
    log = _read(spark, f"{location}/processed", PROCESSED_SCHEMA)
    run = log.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    new = files.join(log.select("path"), "path", "left_anti")
    seen = log.select("digest", F.lit(True).alias("seen")).distinct()
    copies = landed.first_copies(new).join(seen, "digest", "left").select(
        "path", "digest", (F.col("duplicate_of").isNotNull() | F.col("seen").isNotNull()).alias("skipped"))
    fresh = new.join(copies.where("not skipped"), "path", "left_semi")
    records = landed.parse_records(fresh, encoding="detect", drop_header=True).withColumn("reason", landed.record_reason()).persist()
    complete = typed_posts(records).where("user IS NOT NULL AND text IS NOT NULL")
    M.score(complete, model).drop("words").write.mode("overwrite").parquet(storage.batch_folder(f"{location}/predictions", run))
    quarantined(records).write.mode("overwrite").parquet(storage.batch_folder(f"{location}/quarantine", run))
    scored = spark.read.parquet(storage.batch_folder(f"{location}/predictions", run)).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(F.col("predicted_target") == 4).alias("n_predicted_positive"))
    counts = records.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("reason").isNotNull()).alias("n_invalid"),
        F.count_if(F.col("reason").isNull() & (F.col("f5").isNull() | F.col("f6").isNull())).alias("n_incomplete"))
    numbers = ["n_records", "n_invalid", "n_incomplete", "n_scored", "n_predicted_positive"]
    report = copies.join(counts, "path", "left").join(scored, "path", "left").fillna(0, numbers)
    report.select("path", "digest", "skipped", *numbers).write.mode("overwrite").parquet(
        storage.batch_folder(f"{location}/processed", run))
    records.unpersist()
    return _read(spark, f"{location}/processed", PROCESSED_SCHEMA).select("path", "skipped", *numbers)


def file_predictions(spark: SparkSession, location: str) -> DataFrame:
    """The scored posts of all finished runs of ``score_files``."""
    finished = _read(spark, f"{location}/processed", PROCESSED_SCHEMA).select("batch_id").distinct()
    return spark.read.parquet(f"{location}/predictions").join(F.broadcast(finished), "batch_id", "left_semi")


def score_landed_files(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """From raw feed files to predictions, with an account of every record of every file."""
    location = location or job_location(spark, "scored_files", base)
    return score_files(tables.landed_files(spark, base), saved_model(spark, base), location)

"""Jobs that continue after their last run: one run or many, finished or stopped, give the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlab.operators import storage
from postlab.operators import model as M
from postlab.plans import incremental, scoring, serving
from postlab.sources import tables


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def feed(spark, small_dir):
    return tables.incoming(spark, small_dir)


@pytest.fixture
def model(spark, small_dir):
    return M.load_text_model(tables.models(spark, small_dir), tables.model_terms(spark, small_dir))


def test_refreshes_follow_the_local_clock_across_summer_time(spark):
    times = ["2009-03-28 23:59:59", "2009-03-29 00:00:00", "2009-03-29 23:00:00", "2009-10-24 22:59:59", "2009-10-24 23:00:00", "2009-10-25 23:30:00"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string").select("i", F.col("t").cast("timestamp_ntz").alias("t"))
    got = frame.orderBy("i").select(incremental._at_refresh_hour(incremental.next_refresh_day(F.col("t"))).cast("string")).collect()
    assert [r[0] for r in got] == ["2009-03-29 00:00:00", "2009-03-29 23:00:00", "2009-03-30 23:00:00", "2009-10-24 23:00:00",
                                   "2009-10-26 00:00:00", "2009-10-26 00:00:00"]


def test_refreshing_in_steps_equals_catching_up(spark, feed, model, scratch_dir):
    once = rows_of(incremental.refresh(feed, model, f"{scratch_dir}/one/posts", f"{scratch_dir}/one-ledger"))
    storage.publish({"other": spark.range(3)}, f"{scratch_dir}/two")
    posts, ledger = f"{scratch_dir}/two/posts", f"{scratch_dir}/two-ledger"
    # The last step comes twice, and each step sees only what has arrived by then.
    for until in (dt.datetime(2009, 4, 20, 12), dt.datetime(2009, 5, 11, 23), dt.datetime(2009, 5, 12, 1), dt.datetime(2010, 1, 1), dt.datetime(2010, 1, 1)):
        now = F.lit(until.isoformat(" ")).cast("timestamp_ntz")
        steps = rows_of(incremental.refresh(feed.where(F.col("arrived_at") < now), model, posts, ledger, until))
    assert steps == once
    assert rows_of(spark.read.parquet(posts)) == rows_of(spark.read.parquet(f"{scratch_dir}/one/posts"))
    assert spark.read.parquet(posts).groupBy("ids").count().where("count > 1").isEmpty()
    assert storage.read_committed(spark, f"{scratch_dir}/two/other").count() == 3


def test_a_refresh_stopped_before_its_ledger_entry_is_repeated(spark, feed, model, scratch_dir):
    first = rows_of(incremental.refresh(feed, model, f"{scratch_dir}/posts", f"{scratch_dir}/lost-ledger"))
    assert rows_of(incremental.refresh(feed, model, f"{scratch_dir}/posts", f"{scratch_dir}/ledger")) == first
    assert spark.read.parquet(f"{scratch_dir}/posts").count() == max(r[3] for r in first)


@pytest.fixture
def landed(spark):
    # made-up feed files for the test: good, incomplete and invalid records, a copy and an empty file
    good = b'4,1,d,Q,ann,"good day"\n0,2,d,Q,bob,bad film\n4,3,d,Q,,no author\n2,4,d,Q,cy,x\nshort,record\n'
    more = b"target,ids,date,flag,user,text\n4,5,d,Q,dee,fine\n"
    files = [("a.csv", 1, good), ("b.csv", 2, more), ("c.csv", 3, good), ("d.csv", 4, b""), ("e.csv", 5, more), ("f.csv", 6, more + good)]
    made = [(p, dt.datetime(2009, 5, day), len(data), bytearray(data)) for p, day, data in files]
    return spark.createDataFrame(made, "path string, modification_time timestamp_ntz, length long, content binary")


def test_every_record_is_accounted_for_after_a_stop_between_writes(spark, landed, model, scratch_dir, monkeypatch):
    whole = f"{scratch_dir}/whole"
    want = rows_of(incremental.score_files(landed, model, whole))
    assert [r[:6] for r in want] == [("a.csv", False, 5, 2, 1, 2), ("b.csv", False, 1, 0, 0, 1), ("c.csv", True, 0, 0, 0, 0),
                                     ("d.csv", False, 0, 0, 0, 0), ("e.csv", True, 0, 0, 0, 0), ("f.csv", False, 6, 2, 1, 3)]
    parts, folder = f"{scratch_dir}/parts", storage.batch_folder
    incremental.score_files(landed.where("path < 'c'"), model, parts)
    for stopped_at in ("quarantine", "processed"):
        def stop(location, run, at=stopped_at):
            if location.endswith(at):
                raise InterruptedError
            return folder(location, run)

        monkeypatch.setattr(storage, "batch_folder", stop)
        with pytest.raises(InterruptedError):
            incremental.score_files(landed.where("path < 'f'"), model, parts)
        monkeypatch.setattr(storage, "batch_folder", folder)
    assert incremental.file_predictions(spark, parts).count() == 3
    for _ in range(2):
        assert rows_of(incremental.score_files(landed, model, parts)) == want
    columns = ["path", "record_no", "ids", "margin", "predicted_target"]
    assert rows_of(incremental.file_predictions(spark, parts).select(*columns)) == rows_of(incremental.file_predictions(spark, whole).select(*columns))
    bad = spark.read.parquet(f"{parts}/quarantine").select("path", "record_no", "reason")
    assert rows_of(bad) == rows_of(spark.read.parquet(f"{whole}/quarantine").select("path", "record_no", "reason"))
    assert bad.count() == 4


def test_scoring_follows_the_promoted_model(spark, small_dir, scratch_dir):
    log = f"{scratch_dir}/serving"
    latest = scoring.saved_model(spark, small_dir).model_id
    spark.conf.set(serving.SERVING_KEY, log)
    try:
        assert scoring.saved_model(spark, small_dir).model_id == latest
        chosen = serving.promote_model(spark, small_dir).where("chosen").first()["model_id"]
        assert scoring.saved_model(spark, small_dir).model_id == chosen
        other = tables.models(spark, small_dir).where(f"status = 'complete' AND model_id <> {chosen}").first()["model_id"]
        serving.promote(spark, other, log)
        assert scoring.saved_model(spark, small_dir).model_id == other
    finally:
        spark.conf.unset(serving.SERVING_KEY)
    assert scoring.saved_model(spark, small_dir).model_id == latest

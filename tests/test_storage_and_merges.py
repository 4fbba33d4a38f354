"""CSV round trips, committed outputs, publishing and keyed merges."""

import re

from pyspark.sql import functions as F

from postlab.functions import text
from postlab.operators import ordering, storage, versioned
from postlab.plans import merging
from postlab.sources import csv_folders, tables
from postlab.sources.tables import POST_SCHEMA


def _awkward(spark):
    # made-up rows for the test with blanks, quotes, commas, newlines and Latin-1 text
    rows = [
        (4, 1, " lead", "Q", "u", "  padded  "),
        (0, 2, None, "Q", "u", ""),
        (0, 3, "d", None, "u", None),
        (4, 4, "d", "Q", "u", 'say "hi", ok\nnext\r\nline\ttab'),
        (None, None, "d", "Q", "u", "café  naïve"),
    ]
    return spark.createDataFrame(rows, POST_SCHEMA)


def test_csv_round_trip_is_lossless(spark, scratch_dir):
    df = _awkward(spark)
    for _ in range(2):
        csv_folders.write_csv(df, f"{scratch_dir}/posts")
    back = csv_folders.read_post_csv(spark, f"{scratch_dir}/posts")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_corpus_round_trip_and_skip(spark, small_dir, scratch_dir):
    from postlab.plans import files

    corpus = tables.tweets(spark, small_dir)
    rows, ran = files.stage_split(corpus, f"{scratch_dir}/stage", n=100)
    assert ran
    got = sorted(map(tuple, rows.drop("part").collect()), key=repr)
    assert got == sorted(map(tuple, corpus.collect()), key=repr)
    assert rows.where(F.col("part") == "incoming").count() == 100
    _, ran_again = files.stage_split(corpus, f"{scratch_dir}/stage", n=100)
    assert not ran_again


def test_splitting_a_corpus_computes_each_row_once(spark, scratch_dir):
    from postlab.plans import files

    # made-up posts: one identifier for a quarter of them, missing values, and every row twice
    seen = spark.sparkContext.accumulator(0)
    rows = [(4, i if i % 4 else None, None if i % 9 == 0 else f"d{i % 3}", "Q", f"u{i % 4}", f" text {i}") for i in range(200)] * 2

    def count(text):
        seen.add(1)
        return text

    made = spark.createDataFrame(rows, POST_SCHEMA)
    got, _ = files.stage_split(made.withColumn("text", F.udf(count)("text")), f"{scratch_dir}/once", n=70)
    assert sorted(map(tuple, got.drop("part").collect()), key=repr) == sorted(rows, key=repr)
    held = got.where("part = 'incoming'").drop("part").collect()
    want = ordering.shuffle_rows(made, "holdout").where("position < 70").drop("position").collect()
    assert sorted(map(tuple, held), key=repr) == sorted(map(tuple, want), key=repr)
    assert seen.value == len(rows)


def test_uncommitted_folder_is_not_trusted(spark, scratch_dir):
    loc = f"{scratch_dir}/load"
    spark.range(3).write.parquet(f"{loc}/data")
    assert not storage.is_committed(spark, loc)
    rows, written = storage.load_if_absent(spark.range(5), loc)
    assert written and rows.count() == 5
    rows, written = storage.load_if_absent(spark.range(7), loc)
    assert not written and rows.count() == 5


def test_publish_replaces_only_named_tables(spark, scratch_dir):
    base = f"{scratch_dir}/pub"
    storage.publish({"keep": spark.range(2), "a": spark.range(10)}, base)
    storage.publish({"a": spark.range(4)}, base)
    assert storage.read_committed(spark, f"{base}/a").count() == 4
    assert storage.read_committed(spark, f"{base}/keep").count() == 2


def test_upsert_is_idempotent(spark, small_dir):
    base = merging.corpus_base(tables.tweets(spark, small_dir)).withColumn("source", F.lit("corpus"))
    updates = merging.latest_labelled_updates(tables.incoming(spark, small_dir))
    once = merging.apply_updates(base, updates)
    twice = merging.apply_updates(once, updates)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert once.groupBy("ids").count().where("count > 1").count() == 0


def test_versioned_table_reads_latest(spark, scratch_dir):
    loc = f"{scratch_dir}/versions"
    assert versioned.read_current(spark, loc) is None
    versioned.commit_version(spark.range(3), loc)
    versioned.commit_version(spark.range(6), loc)
    assert versioned.read_current(spark, loc).count() == 6


def test_merge_predictions_in_one_step_or_batches(spark, small_dir, scratch_dir):
    from postlab.operators import model as M

    model = M.load_text_model(tables.models(spark, small_dir), tables.model_terms(spark, small_dir))
    rows = tables.incoming(spark, small_dir).where("ids IS NOT NULL AND user IS NOT NULL AND text IS NOT NULL")
    merging.merge_prediction_batch(spark, f"{scratch_dir}/one", rows, model)
    cut = F.lit("2009-05-16 00:00:00").cast("timestamp_ntz")
    for part in (rows.where(F.col("arrived_at") < cut), rows.where(F.col("arrived_at") >= cut), rows.where(F.col("arrived_at") >= cut)):
        merging.merge_prediction_batch(spark, f"{scratch_dir}/two", part, model)
    one = versioned.read_current(spark, f"{scratch_dir}/one")
    two = versioned.read_current(spark, f"{scratch_dir}/two")
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, two.collect()), key=repr)


def test_merges_store_only_changes(spark, small_dir, scratch_dir):
    def table():
        return sorted(map(tuple, versioned.read_current(spark, scratch_dir).collect()), key=repr)

    want = merging.upsert_rows(tables.tweets(spark, small_dir), tables.incoming(spark, small_dir))
    merging.upsert_corpus(spark, small_dir, scratch_dir)
    version = versioned.current_version(spark, scratch_dir)
    assert table() == sorted(map(tuple, want.collect()), key=repr)
    assert spark.read.parquet(versioned.version_path(scratch_dir, version)).where("source = 'corpus'").isEmpty()
    merging.upsert_corpus(spark, small_dir, scratch_dir)
    assert versioned.current_version(spark, scratch_dir) == version


def test_many_changes_are_folded_into_a_whole_table(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGES", 2)
    for i in range(5):
        rows = spark.createDataFrame([(1, i), (10 + i, i)], "ids int, n int")
        versioned.commit_changes(rows, scratch_dir)
    got = {r["ids"]: r["n"] for r in versioned.read_current(spark, scratch_dir).collect()}
    assert got == {1: 4, 10: 0, 11: 1, 12: 2, 13: 3, 14: 4}


def test_valid_and_rejected_rows_get_their_own_tables(spark, odd_dir, scratch_dir):
    from postlab.plans import corpus

    out = corpus.quarantine_invalid_rows(spark, odd_dir, scratch_dir)
    assert sorted(map(tuple, out.drop("reason").collect()), key=repr) == sorted(
        map(tuple, tables.tweets(spark, odd_dir).collect()), key=repr)
    assert "reason" not in spark.read.parquet(f"{scratch_dir}/valid").columns
    assert spark.read.parquet(f"{scratch_dir}/quarantine").where("reason IS NULL").isEmpty()


def test_emoticons_label_posts_and_leave_their_text(spark):
    # made-up posts for the test
    want = {"so happy:)) today": ("so happy) today", 4), ":Done :-( \u00a0 =(": (":Done", 0), ":) and :(": (None, None), "a:D": ("a", 4),
            ":D9 :)é": (None, None), ":D:D :-)": ("", 4), "no": (None, None), "x :( \n y": ("x y", 0)}
    rows = spark.createDataFrame([(t,) for t in want], "text string").select(
        "text", text.without_emoticons("text").alias("plain"), text.emoticon_target("text").alias("target")).collect()
    assert {r["text"]: (r["plain"] if r["target"] is not None else None, r["target"]) for r in rows} == want


def test_posts_labelled_by_emoticons_join_the_corpus_once(spark, odd_dir, scratch_dir):
    first = merging.label_by_emoticons(spark, odd_dir, scratch_dir).collect()
    feed, best = tables.incoming(spark, odd_dir).where("ids IS NOT NULL AND user IS NOT NULL AND text IS NOT NULL").collect(), {}
    for r in feed:
        key = (r["arrived_at"], r["text"], r["user"], r["target"] is None, r["target"] or 0)
        best[r["ids"]] = min(best.get(r["ids"], key), key)
    held = {r["ids"] for r in tables.tweets(spark, odd_dir).select("ids").collect()}
    want = {}
    for ids, (_, post, _, unlabelled, target) in best.items():
        moods = {m[0][-1] in ")D" for m in re.finditer(r"(?::-?|=)[()](?![^\W_])|:D(?![^\W_])", post)}
        plain = re.sub(r"[ \t\n\r\f\v\u00a0]+", " ", re.sub(r"(?::-?|=)[()](?![^\W_])|:D(?![^\W_])", "", post)).strip(" ")
        if len(moods) == 1 and plain:
            want[ids] = (plain, 4 if True in moods else 0, None if unlabelled else target, unlabelled and ids not in held)
    assert {r["ids"]: (r["text"], r["emoticon_target"], r["given_target"], r["added"]) for r in first} == want and want
    version = versioned.current_version(spark, scratch_dir)
    assert versioned.read_current(spark, scratch_dir).where("source = 'emoticon'").count() == sum(x[3] for x in want.values()) > 0
    merging.label_by_emoticons(spark, odd_dir, scratch_dir)
    assert versioned.current_version(spark, scratch_dir) == version

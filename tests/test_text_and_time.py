"""Tokens, text normalisation, hashtags, mentions and post-time parsing on hand-made rows."""

import datetime as dt

from postlab.functions import text as T
from postlab.functions import times


def test_tokens_follow_the_whitespace_rule(spark):
    rows = [
        ("Good  DAY!", ["good", "", "day!"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        ("   ", []),
        ("a\tb\nc", ["a", "b", "c"]),
        ("a\x0bb\x0cc\rd", ["a", "b", "c", "d"]),
        ("a\xa0b", ["a\xa0b"]),
        ("ÉTÉ @Bob #x", ["été", "@bob", "#x"]),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "text string")
    got = [r["w"] for r in df.select(T.tokens("text").alias("w")).collect()]
    assert got == [r[1] for r in rows]


def test_clean_text_steps_and_idempotence(spark):
    rows = [
        ("&quot;Hi&quot; &lt;3 @Bob_1 see https://x.example/a?b=1  now\xa0 ", '"hi" <3 @user see url now'),
        ("  RT @a: x\t\ty  ", "rt @user: x y"),
        ("xhttp://a b", "xhttp://a b"),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "text string")
    once = df.select(T.clean_text("text").alias("c"))
    assert [r["c"] for r in once.collect()] == [r[1] for r in rows]
    twice = once.select(T.clean_text("c").alias("c"))
    assert [r["c"] for r in twice.collect()] == [r[1] for r in rows]


def test_clean_text_decodes_amp_last(spark):
    # &amp; is decoded after the other entities, so a double-encoded entity keeps one level
    df = spark.createDataFrame([("a &amp;lt; b",)], "text string")
    assert df.select(T.clean_text("text")).first()[0] == "a &lt; b"


def test_hashtags_and_mentions(spark):
    df = spark.createDataFrame([("#Été is #fun, x#no #fun @Al_1 and a@b.c @al_1",)], "text string")
    row = df.select(T.hashtags("text").alias("h"), T.mentions("text").alias("m")).first()
    assert sorted(row["h"]) == ["#fun", "#été"]
    assert row["m"] == ["al_1"]


def test_bigrams_skip_empty_tokens(spark):
    df = spark.createDataFrame([("a  b c",), ("solo",), ("",)], "text string")
    got = [r["b"] for r in df.select(T.bigrams("text").alias("b")).collect()]
    assert got == [["a b", "b c"], [], []]


def test_post_times(spark):
    rows = [
        ("Mon Apr 06 22:19:45 PDT 2009", dt.datetime(2009, 4, 7, 5, 19, 45), "07/04/09 05:19"),
        ("Mon Jan 01 00:00:07 UTC 2024", dt.datetime(2024, 1, 1, 0, 0, 7), "01/01/24 00:00"),
        ("Mon Jan 05 22:19:45 PDT 2009", dt.datetime(2009, 1, 6, 6, 19, 45), "06/01/09 06:19"),
        ("Sun Jan 04 10:00:00 PST 2009", dt.datetime(2009, 1, 4, 18, 0, 0), "04/01/09 18:00"),
        ("2009-05-02 13:04:11", dt.datetime(2009, 5, 2, 13, 4, 11), "02/05/09 13:04"),
        ("Mon Feb 30 22:19:45 PDT 2009", None, None),
        ("Mon Apr 06 25:19:45 PDT 2009", None, None),
        ("Sun Jun 07 PDT 2009", None, None),
        ("Mon Apr 06 22:19:45 PDT 2009\n", None, None),
        ("junk", None, None),
        ("", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "date string")
    t = times.parse_post_time("date")
    got = df.select(t.alias("t"), times.minute_text(times.truncate_to_minute(t)).alias("m")).collect()
    assert [r["t"] for r in got] == [r[1] for r in rows]
    assert [r["m"] for r in got] == [r[2] for r in rows]


def test_unit_hash_matches_reference_formula(spark):
    import hashlib

    from postlab.functions.hashing import unit_hash

    df = spark.createDataFrame([(1460134044,), (None,)], "ids bigint")
    got = [r["u"] for r in df.select(unit_hash("2000", "ids").alias("u")).collect()]
    want = [int(hashlib.md5(f"2000:{k}".encode()).hexdigest()[:8], 16) / 2**32 for k in ("1460134044", "null")]
    assert got == want

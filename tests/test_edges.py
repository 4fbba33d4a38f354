"""Line breaks, long fields, publishing, metrics and time zones at their edges. All texts are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from postlab.functions.times import parse_post_time
from postlab.operators import storage
from postlab.sources import csv_folders, landed
from postlab.sources.tables import POST_SCHEMA


@pytest.mark.parametrize("first", ["a\rb", "a\r\nb", "a\nb"])
def test_headerless_csv_keeps_rows_whatever_line_break_comes_first(spark, scratch_dir, first):
    rows = [(0, i, "d", "f", "u", text) for i, text in enumerate([first, "x\r\ny", "p\rq", "r\ns", "plain", " blank ", '"q"'])]
    csv_folders.write_csv(spark.createDataFrame(rows, POST_SCHEMA).coalesce(1), f"{scratch_dir}/csv")
    back = csv_folders.read_post_csv(spark, f"{scratch_dir}/csv")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_landed_records_with_lone_returns_long_fields_and_open_quotes():
    long = "x" * 200_000
    text = f'1,2,a\rb,f,u,t\r\n1,3,"c\rd",f,u,{long}\n1,4,e,f,u,"open\nto the end'
    records = [fields for fields, _ in landed.split_records(text)]
    assert [r[1] for r in records] == ["2", "3", "4"]
    assert records[0][2] == "a\rb" and records[1][2] == "c\rd" and records[1][5] == long
    assert records[2][5] == "open\nto the end"


def test_published_tables_are_read_by_a_plain_reader(spark, scratch_dir):
    storage.publish({"a": spark.range(5), "b": spark.range(2)}, scratch_dir)
    storage.publish({"a": spark.range(3)}, scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/a").count() == 3
    assert spark.read.parquet(f"{scratch_dir}/b").count() == 2


def test_post_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([("2009-11-01 05:30:00",), ("2009-11-01 06:30:00",)], "date string")
        got = [r[0] for r in rows.select(parse_post_time("date")).orderBy(F.col("date")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [datetime.datetime(2009, 11, 1, 5, 30), datetime.datetime(2009, 11, 1, 6, 30)]

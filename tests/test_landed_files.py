"""Landed CSV and zip files: record splitting, decoding, validity, re-sent copies, reruns."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from postlab.plans import files as jobs
from postlab.sources import landed

# made-up feed files for the test: quoted and unquoted fields, doubled quotes,
# a quoted newline, CRLF endings, a header, bad targets and ids, wrong widths
PLAIN = (
    b'"4","1","Mon Apr 06 22:19:45 PDT 2009","NO_QUERY","ann","caf\xe9, ""ok"""\r\n'
    b'0,2,x,Q,bob,"two\nlines"\n'
    b'300,3,x,Q,cy,t\n'
    b'4,abc,x,Q,dee,t\n'
    b'0,5,x,Q,eve\n'
    b'4,6,x,Q,fay,t,extra\n'
    b'0,7,x,Q,gus,a"b\n'
)
HEADED_UTF8 = "target,ids,date,flag,user,text\n4,8,x,Q,hal,naïve ❤\n".encode("utf-8")


def _zip(name, data):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(name, data)
    return buf.getvalue()


def _files(spark):
    t = dt.datetime(2009, 7, 1)
    rows = [
        ("landing/a.csv", t, len(PLAIN), bytearray(PLAIN)),
        ("landing/b.zip", t + dt.timedelta(hours=1), 0, bytearray(_zip("b.csv", HEADED_UTF8))),
        ("landing/resend_a.csv", t + dt.timedelta(hours=2), len(PLAIN), bytearray(PLAIN)),
        ("landing/empty.csv", t + dt.timedelta(hours=3), 0, bytearray(b"")),
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def test_split_records_rules():
    recs = list(landed.split_records(PLAIN.decode("latin-1")))
    fields = [f for f, _ in recs]
    assert fields[0] == ["4", "1", "Mon Apr 06 22:19:45 PDT 2009", "NO_QUERY", "ann", 'café, "ok"']
    assert fields[1][5] == "two\nlines"
    assert fields[4] == ["0", "5", "x", "Q", "eve"]
    assert fields[6][5] == 'a"b'
    assert recs[1][1] == '0,2,x,Q,bob,"two\nlines"'


def test_typed_scan_and_validity(spark):
    recs = landed.parse_records(_files(spark), encoding="latin-1", drop_header=False)
    typed = recs.where(F.col("path") == "landing/a.csv").select(
        "record_no", landed.typed_target("f1").alias("target"), landed.typed_ids("f2").alias("ids"),
        landed.record_reason().alias("reason"),
    ).orderBy("record_no").collect()
    assert [r["target"] for r in typed] == [4, 0, None, 4, 0, 4, 0]
    assert [r["ids"] for r in typed] == [1, 2, 3, None, 5, 6, 7]
    assert [r["reason"] is None for r in typed] == [True, True, False, False, False, False, True]


def test_ingest_skips_resent_and_reruns(spark, scratch_dir):
    location = f"{scratch_dir}/ingest"
    first = jobs.ingest_files(_files(spark), location)
    ids = sorted(r["ids"] for r in first.collect())
    assert ids == [1, 2, 7, 8]
    utf = first.where(F.col("ids") == 8).first()
    assert (utf["path"], utf["record_no"], utf["text"]) == ("landing/b.zip", 1, "naïve ❤")
    again = jobs.ingest_files(_files(spark), location)
    assert sorted(r["ids"] for r in again.collect()) == ids
    quarantine = spark.read.parquet(f"{location}/quarantine")
    assert quarantine.count() == 4


def test_report_per_file(spark):
    rep = {r["path"]: r for r in jobs.file_report(_files(spark)).collect()}
    assert rep["landing/a.csv"]["encoding"] == "latin-1"
    assert (rep["landing/a.csv"]["n_records"], rep["landing/a.csv"]["n_valid"]) == (7, 3)
    assert rep["landing/b.zip"]["has_header"] and rep["landing/b.zip"]["kind"] == "zip"
    assert rep["landing/b.zip"]["encoding"] == "utf-8"
    assert rep["landing/resend_a.csv"]["duplicate_of"] == "landing/a.csv"
    assert rep["landing/empty.csv"]["n_records"] == 0

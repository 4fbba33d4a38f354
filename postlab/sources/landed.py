"""Landed feed files (the layout of Spark's ``binaryFile`` source) to CSV records.

Spark's CSV reader cannot choose an encoding per file, open a zip archive or
report record numbers, so each file's bytes are parsed by a small Python
helper inside ``mapInPandas``: one file at a time, records streamed out in
bounded batches.  Files are the unit of parallelism -- a multi-line CSV file
cannot be split safely anyway -- and everything after the record split
(typing, validity, de-duplication, counts) is Spark SQL.

Record rules: comma-separated fields, a field may be enclosed in double
quotes, a doubled quote inside quotes is one quote, LF or CRLF ends a record
outside quotes (a quoted newline stays in the field), and a quote inside an
unquoted field is an ordinary character.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlab.sources.tables import POST_COLUMNS

HEADER = POST_COLUMNS
RECORD_SCHEMA = (
    "path string, member string, encoding string, has_header boolean, record_no int, "
    "n_fields int, raw string, f1 string, f2 string, f3 string, f4 string, f5 string, f6 string"
)
BATCH_RECORDS = 20000
LONGEST_FIELD = 2**31 - 1
LONE_CR = re.compile(r"\r(?!\n)")


def csv_bytes(path: str, content: bytes) -> tuple[str | None, bytes]:
    """(member name, CSV bytes): the single member of a zip, else the bytes themselves."""
    if path.lower().endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            names = [n for n in archive.namelist() if not n.endswith("/")]
            if not names:
                return None, b""
            return names[0], archive.read(names[0])
    return None, content


def decode(data: bytes, encoding: str) -> tuple[str, str]:
    """Decode as UTF-8 when valid (``encoding='detect'``), else Latin-1."""
    if encoding == "detect":
        try:
            return data.decode("utf-8"), "utf-8"
        except UnicodeDecodeError:
            return data.decode("latin-1"), "latin-1"
    return data.decode(encoding), encoding


def split_records(text: str):
    """Yield (fields, raw record text) for each CSV record of a decoded file.

    A carriage return without a line feed is ordinary text.  The parser would
    stop at it, so a character that the file lacks stands in for it meanwhile.
    """
    if not text:
        return
    csv.field_size_limit(LONGEST_FIELD)
    if LONE_CR.search(text):
        used = set(text)
        stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in used)
        for fields, raw in split_records(LONE_CR.sub(stand_in, text)):
            yield [f.replace(stand_in, "\r") for f in fields], raw.replace(stand_in, "\r")
        return
    pieces = text.split("\n")
    lines = [p + "\n" for p in pieces[:-1]] + ([pieces[-1]] if pieces[-1] else [])
    reader = csv.reader(iter(lines), strict=False)
    consumed = 0
    for fields in reader:
        raw = "".join(lines[consumed:reader.line_num])
        consumed = reader.line_num
        if raw.endswith("\n"):
            raw = raw[:-1]
        if raw.endswith("\r"):
            raw = raw[:-1]
        yield (fields if fields else [""]), raw


def _records_of_file(path: str, content: bytes, encoding: str, drop_header: bool):
    member, data = csv_bytes(path, content)
    text, used = decode(data, encoding)
    if not text:
        return
    has_header = False
    record_no = 0
    for i, (fields, raw) in enumerate(split_records(text)):
        if i == 0 and drop_header and fields == HEADER:
            has_header = True
            continue
        record_no += 1
        vals = [(f if f != "" else None) for f in fields[:6]] + [None] * max(0, 6 - len(fields))
        yield (path, member, used, has_header, record_no, len(fields), raw, *vals)


def parse_records(files: DataFrame, encoding: str = "detect", drop_header: bool = True) -> DataFrame:
    """One row per CSV record of each file: path, member, encoding, record_no, fields f1..f6.

    ``encoding`` is 'detect' (UTF-8 when valid, else Latin-1) or a codec name.
    """
    cols = ["path", "member", "encoding", "has_header", "record_no", "n_fields", "raw", "f1", "f2", "f3", "f4", "f5", "f6"]

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                for rec in _records_of_file(path, bytes(content), encoding, drop_header):
                    out.append(rec)
                    if len(out) >= BATCH_RECORDS:
                        yield pd.DataFrame(out, columns=cols)
                        out = []
            if out:
                yield pd.DataFrame(out, columns=cols)

    return files.select("path", "content").mapInPandas(parse, RECORD_SCHEMA)


def file_summaries(files: DataFrame) -> DataFrame:
    """Per file: encoding (detected), header flag and number of records after the header."""
    cols = ["path", "encoding", "has_header", "n_records"]

    def summarise(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                member, data = csv_bytes(path, bytes(content))
                text, used = decode(data, "detect")
                n = 0
                header = False
                for i, (fields, _) in enumerate(split_records(text)):
                    if i == 0 and fields == HEADER:
                        header = True
                        continue
                    n += 1
                out.append((path, used, header, n))
            yield pd.DataFrame(out, columns=cols)

    return files.select("path", "content").mapInPandas(
        summarise, "path string, encoding string, has_header boolean, n_records long"
    )


def plain_integer(field: Column | str) -> Column:
    c = F.col(field) if isinstance(field, str) else field
    return c.rlike(r"^-?[0-9]+\z")


def typed_target(field: str = "f1") -> Column:
    return F.when(plain_integer(field), F.expr(f"try_cast({field} AS TINYINT)"))


def typed_ids(field: str = "f2") -> Column:
    return F.when(plain_integer(field), F.expr(f"try_cast({field} AS BIGINT)"))


def record_reason() -> Column:
    """Why a parsed record is not a valid post, or null when it is."""
    return (
        F.when(F.col("n_fields") != 6, F.concat(F.lit("field_count_"), F.col("n_fields").cast("string")))
        .when(F.col("f1").isNull() | ~F.col("f1").isin("0", "4"), F.lit("bad_target"))
        .when(F.col("f2").isNull() | typed_ids("f2").isNull(), F.lit("bad_ids"))
    )


def first_copies(files: DataFrame) -> DataFrame:
    """Per file: ``duplicate_of`` = earliest file (modification_time, path) with identical bytes.

    Only a digest and the file metadata are shuffled, never the content.
    """
    meta = files.select("path", "modification_time", "length", F.sha2("content", 256).alias("digest"))
    first = meta.groupBy("digest", "length").agg(
        F.min(F.struct("modification_time", "path")).alias("_first")
    )
    return meta.join(first, ["digest", "length"]).select(
        "path", "modification_time", "digest",
        F.when(F.col("_first.path") != F.col("path"), F.col("_first.path")).alias("duplicate_of"),
    )


def fresh_files(files: DataFrame) -> DataFrame:
    """Files whose bytes no earlier file (by modification_time, then path) already had."""
    firsts = first_copies(files).where(F.col("duplicate_of").isNull()).select("path")
    return files.join(firsts, "path", "left_semi")

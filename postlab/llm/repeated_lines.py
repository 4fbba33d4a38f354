"""Removal of lines that many documents share, such as menus, licences and notices.

Lines are compared by key, hashed, and counted once per document.  Positions of
lines whose key is in too many documents come back to their document, which is
put together again from the stretches between them.  Everything runs as Spark
expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlab.llm.staging import stage

#: ASCII white space, which keys lose at both ends.
SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """The lines of a text without white space at both ends and with A-Z in lower case."""
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.transform(F.split(lower, "\n"), lambda line: F.trim(line, F.lit(SPACE)))


def _hashes(key: str) -> list[Column]:
    """Two hashes that together tell any number of keys apart."""
    return [F.xxhash64(key).alias("one"), F.xxhash64(F.lit("line"), key).alias("other")]


def common_lines(texts: DataFrame, least_documents: int, least_chars: int) -> DataFrame:
    """Hashes (``one, other``) of keys in at least ``least_documents`` rows of ``text``."""
    keys = F.filter(line_keys(F.col("text")), lambda key: F.char_length(key) >= least_chars)
    each = texts.select(F.explode(F.array_distinct(keys)).alias("key")).select(*_hashes("key"))
    return each.groupBy("one", "other").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_documents).select("one", "other")


def remove_common_lines(documents: DataFrame, least_documents: int = 10, least_chars: int = 1) -> DataFrame:
    """Drop every line (``doc_id``, ``text``) whose key is in ``least_documents`` documents or more.

    Returns the columns of ``documents``, one row per input row, with the other
    lines of ``text`` joined again, and adds ``n_lines`` (before) and ``n_dropped``;
    input columns of these names are replaced.  Keys shorter than ``least_chars``
    stay.  A null or empty text is one empty line.  Every row counts as a document,
    also one that repeats another; an empty table gives an empty result.
    """
    others = [documents[c] for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    text = F.coalesce(documents["text"], F.lit(""))
    rows = documents.select(F.struct(*others).alias("row"), text.alias("text"),
                            F.coalesce(documents["doc_id"].cast("string"), F.lit("-")).alias("id"), F.xxhash64(text).alias("mark"))
    # As a written table, the common keys have a known size: Spark broadcasts them only while they are few.
    common = stage(common_lines(rows, least_documents, least_chars), "common-lines")
    lines = rows.select("id", "mark", F.posexplode(line_keys(F.col("text"))).alias("at", "key")).select("id", "mark", "at", *_hashes("key"))
    dropped = lines.join(common, ["one", "other"], "left_semi").groupBy("id", "mark").agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    # As a generated row, the lines are split once and not again for every stretch.
    split = rows.join(dropped, ["id", "mark"], "left").select(
        "row", "dropped", F.inline(F.array(F.struct(F.split("text", "\n").alias("lines")))))
    none = F.array().cast("array<int>")
    gone = F.coalesce("dropped", none)
    stretches = F.zip_with(F.concat(F.array(F.lit(-1)), gone), F.concat(gone, F.array(F.size("lines"))),
                           lambda a, b: F.slice("lines", a + 2, b - a - 1))
    out = F.struct(F.array_join(F.flatten(stretches), "\n").alias("text"),
                   F.size("lines").cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped"))
    return split.select("row", out.alias("out")).select("row.*", "out.*")

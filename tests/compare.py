"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["tweets", "incoming_tweets", "models", "model_terms", "landed_files"]


def duck(base: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


class Row(tuple):
    """A result row whose floats compare equal within a small tolerance."""

    def __eq__(self, other):
        if len(self) != len(other):
            return False
        for a, b in zip(self, other):
            if isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6):
                    return False
            elif a != b:
                return False
        return True

    def __ne__(self, other):
        return not self.__eq__(other)

    __hash__ = tuple.__hash__


def _key(row, digits=4):
    return repr(tuple(round(v, digits) if isinstance(v, float) else v for v in row))


def rows_of_spark(df, digits=12):
    cols = df.columns
    return cols, sorted((Row(_norm(r[c], digits) for c in cols) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, cols, digits=12):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return sorted((Row(_norm(r[i], digits) for i in idx) for r in rel.fetchall()), key=_key)


def diff(spark_rows, sql_rows, limit=5):
    """Rows only on one side (multiset difference), for a readable assertion message."""
    pairs = [(x, y) for x, y in zip(spark_rows, sql_rows) if x != y]
    if len(spark_rows) != len(sql_rows):
        return f"{len(spark_rows)} rows against {len(sql_rows)}", pairs[:limit]
    return [p[0] for p in pairs[:limit]], [p[1] for p in pairs[:limit]]

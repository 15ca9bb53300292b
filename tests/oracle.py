"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from campaignflow.sources.tables import table_path


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[:-8]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(norm(x) for x in r) for r in rows)


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets with equal column names; else a report."""
    scols, srows = rows_of_spark(spark_df)
    qcols, qrows = rows_of_sql(con, sql)
    if scols != qcols:
        return f"columns differ: spark {scols} sql {qcols}"
    if srows == qrows:
        return None
    only_s = list((srows - qrows).elements())[:limit]
    only_q = list((qrows - srows).elements())[:limit]
    return (f"rows differ: spark {sum(srows.values())} sql {sum(qrows.values())}\n"
            f" only spark: {only_s}\n only sql: {only_q}")

"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, json_text=False):
    if v is None:
        return None
    if json_text and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (Decimal, float)) and not isinstance(v, bool):
        return str(Decimal(str(v)).quantize(Decimal("0.000001")))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    return v


def rows_of(columns, rows, json_cols=()):
    return Counter(tuple(norm(r[i], c in json_cols) for i, c in enumerate(columns)) for r in rows)


def assert_same(spark_df, con, sql, json_cols=()):
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.execute(sql)
    d_cols = [d[0] for d in rel.description]
    d_rows = rel.fetchall()
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = rows_of(s_cols, s_rows, json_cols), rows_of(d_cols, d_rows, json_cols)
    only_spark, only_sql = a - b, b - a
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, {sum(only_sql.values())} only in SQL; "
        f"e.g. {list(only_spark)[:2]} vs {list(only_sql)[:2]}")
    return sum(a.values())

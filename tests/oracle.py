"""Compare a Spark result with a DuckDB statement over the same tables."""

import math
from collections import Counter
from decimal import Decimal

import duckdb

from tests.conftest import TABLES


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return int(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records):
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_matches(spark_df, tables_dir, sql):
    expected_rel = duck(tables_dir).sql(sql)
    cols = list(expected_rel.columns)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns, cols)
    got = rows_of(tuple(r) for r in spark_df.collect())
    want = rows_of(expected_rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}")

"""Compare a Spark job's rows with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "property_site", "leasing_party", "party_member", "party_task", "communication_log",
    "unit_inventory", "unit_hold", "lease_quote", "quote_promotion", "lease_contract",
    "screening_request", "screening_response", "crm_user", "party_owner_log",
    "marketing_spend_upload", "team",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple") and not isinstance(v, tuple):  # Decimal
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(spark_df, con, sql, name=""):
    cols_spark = spark_df.columns
    rel = con.execute(f"SELECT * FROM ({sql}) LIMIT 0")
    cols_sql = [d[0] for d in rel.description]
    assert cols_spark == cols_sql, f"{name}: columns {cols_spark} != {cols_sql}"
    a = rows_of_spark(spark_df)
    b = rows_of_sql(con, sql)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = sorted(sa - sb, key=_key)[:5]
        only_b = sorted(sb - sa, key=_key)[:5]
        raise AssertionError(
            f"{name}: {len(a)} spark rows vs {len(b)} sql rows\n"
            f"only spark: {only_a}\nonly sql: {only_b}"
        )
    return len(a)

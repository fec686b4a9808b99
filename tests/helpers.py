"""Comparison helpers shared by the tests."""

import datetime as dt
import math
import os

import duckdb


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def rows_of(df):
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables_dir}/{name}'")
    result = con.sql(sql)
    return result.columns, sorted((tuple(norm(v) for v in row) for row in result.fetchall()), key=repr)

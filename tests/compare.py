"""Multiset comparison of Spark rows with DuckDB rows, tolerant of float rounding."""

import datetime
import decimal
import math

import duckdb


def duck(location: str):
    con = duckdb.connect()
    for t in ["aug_train", "aug_test", "movies", "ratings"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{location}/{t}.parquet'")
    con.execute("SET TimeZone='UTC'")
    return con


def _norm(v, places):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalised(rows, places=6):
    out = [tuple(_norm(x, places) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_rows, duck_rows, places=6):
    a = normalised(spark_rows, places)
    b = normalised(duck_rows, places)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if a != b:
        only_a = [r for r in a if r not in set(b)][:5]
        only_b = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"rows differ\nspark only: {only_a}\nduckdb only: {only_b}")

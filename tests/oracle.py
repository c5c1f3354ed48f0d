"""Compare a Spark result with DuckDB SQL over the same data folder."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, TimestampType

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _micros(v: dt.datetime) -> int:
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return (v - EPOCH) // dt.timedelta(microseconds=1)


def _norm(v):
    if isinstance(v, dt.datetime):
        return ("ts", _micros(v))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _spark_ready(df: DataFrame) -> DataFrame:
    """Timestamps as epoch microseconds, so no time zone enters the comparison."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def spark_rows(df: DataFrame) -> list[tuple]:
    ts_cols = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, TimestampType)}
    rows = []
    for r in _spark_ready(df).collect():
        rows.append(tuple(("ts", v) if i in ts_cols and v is not None else _norm(v) for i, v in enumerate(r)))
    return rows


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_matches(df: DataFrame, data_dir: str, sql: str) -> None:
    """``df`` equals the SQL result as a multiset, with the same column names."""
    names, expected = sql_rows(data_dir, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    got_sorted, exp_sorted = sorted(got, key=_key), sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert g == e, f"first difference: got {g!r}, expected {e!r}"


def is_struct(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (StructType, ArrayType))

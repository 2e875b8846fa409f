"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

RAW_TABLES = ["recruiters", "job_roles", "candidates", "pipeline_events", "offers", "offer_roles"]


def duckdb_result(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df: DataFrame) -> list[tuple]:
    return _rows([tuple(r) for r in df.collect()])


def pandas_rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return _rows([tuple(r) for r in pdf.itertuples(index=False, name=None)])


def assert_matches(df: DataFrame, sql: str, source_dir: str) -> None:
    expected = duckdb_result(sql, source_dir)
    assert list(expected.columns) == df.columns, (list(expected.columns), df.columns)
    got, want = spark_rows(df), pandas_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want, strict=True):
        assert g == w, (g, w)

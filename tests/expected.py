"""Compare a Spark DataFrame with a DuckDB statement of the expected result over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("telemetry_frames", "telemetry_messages", "journey_records", "alert_records")


def duck_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _cell(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer():
            return int(value)
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(_cell(v) for v in value.values())
    if isinstance(value, tuple):
        return tuple(_cell(v) for v in value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def canonical(df: pd.DataFrame) -> list[tuple]:
    frame = df.astype(object).where(df.notna(), None)
    rows = [tuple(_cell(v) for v in row) for row in frame.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple(str(v) for v in r))


def assert_matches_sql(spark_df, tables_dir: str, sql: str) -> None:
    ours = spark_df.toPandas()
    ref = duck_result(tables_dir, sql)
    assert list(ours.columns) == list(ref.columns), (list(ours.columns), list(ref.columns))
    left, right = canonical(ours), canonical(ref)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)

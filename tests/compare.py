"""Order-free comparison of Spark and DuckDB results."""

from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["pedidos_vendas", "clientes_cadastro", "produtos", "dim_produto", "event_messages",
          "consumer_offsets", "test_results", "alert_rules", "landing_files"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns, date_cols=()) -> Counter:
    out = Counter()
    for rec in df[list(columns)].itertuples(index=False, name=None):
        vals = []
        for c, v in zip(columns, rec):
            if c in date_cols and isinstance(v, (pd.Timestamp, datetime)):
                v = v.date()
            vals.append(_norm(v))
        out[tuple(vals)] += 1
    return out


def spark_rows(sdf, columns) -> Counter:
    out = Counter()
    for r in sdf.select(*columns).collect():
        out[tuple(_norm(v) for v in r)] += 1
    return out


def assert_same(spark_df, duck_df: pd.DataFrame):
    cols = spark_df.columns
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got, want = spark_rows(spark_df, cols), rows_of(duck_df, cols, dates)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"

"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import importlib
import math
import os
import pkgutil

import duckdb
from pyspark.sql import Row

import pitchside.plans


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, Row):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalize_rows(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list]:
    cols = df.columns
    return cols, normalize_rows([tuple(r[i] for i in range(len(cols))) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, normalize_rows(rel.fetchall())


def diff(a: list, b: list, limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark-only {only_a}\nsql-only {only_b}"


def close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not close(x, y):
                return False
        elif x != y:
            return False
    return True


def same_rows(a: list, b: list) -> bool:
    return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))


def discover() -> dict[str, tuple]:
    """Map job name -> (run function, reference SQL) over the ``pitchside.plans`` modules."""
    found = {}
    for info in pkgutil.iter_modules(pitchside.plans.__path__):
        mod = importlib.import_module(f"pitchside.plans.{info.name}")
        for attr in dir(mod):
            if attr.startswith("run_"):
                name = attr[len("run_"):]
                sql = getattr(mod, f"{name.upper()}_SQL", None)
                if isinstance(sql, str):
                    found[name] = (getattr(mod, attr), sql)
    return found

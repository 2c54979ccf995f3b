"""Compare a Spark job's rows with DuckDB expected-rows SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = (
    "lore_records",
    "lore_categories",
    "category_icons",
    "map_rings",
    "catalog_files",
    "shelf_snapshots",
    "star_toggles",
    "search_log",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((tuple(_norm(x) for x in r) for r in df.toLocalIterator()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)


def diff(spark_result, duck_result, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    scols, srows = spark_result
    dcols, drows = duck_result
    if list(scols) != list(dcols):
        return f"columns differ: spark {scols} duckdb {dcols}"
    if srows == drows:
        return None
    sset, dset = set(srows), set(drows)
    only_s = [r for r in srows if r not in dset][:limit]
    only_d = [r for r in drows if r not in sset][:limit]
    return (
        f"rows differ: spark {len(srows)} duckdb {len(drows)}\n"
        f"only in spark: {only_s}\nonly in duckdb: {only_d}"
    )

"""Helpers for comparing a report's Spark result with its reference SQL on DuckDB."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ("district_panel", "raw_sheet", "panel_revisions", "indicator_catalog", "district_population", "new_indicators", "documents", "mixture_plan")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 4)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def same_rows(a_rows, b_rows, rel=1e-6, abs_tol=1e-9) -> tuple[bool, str]:
    """Multiset equality; floats compared with a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in a_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in b_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} vs {y}"
            elif u != v:
                return False, f"{x} vs {y}"
    return True, ""


def compare_report(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    names, d_rows = duck_rows(data_dir, sql)
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        return False, f"columns differ: {spark_df.columns} vs {names}"
    s_rows = [tuple(r) for r in spark_df.collect()]
    ok, msg = same_rows(s_rows, d_rows)
    return ok, msg + f" (spark {len(s_rows)} rows)"

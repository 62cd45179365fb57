"""Comparing a Spark result with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("doc_master", "doc_cpt", "doc_icd10", "doc_code_map", "doc_gsp", "gsp_history",
          "audit_result", "archive_log", "purge_requests", "purge_attempts", "dx_codes",
          "dx_codes_next", "code_text")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        return (1, value.replace(tzinfo=None))
    if isinstance(value, datetime.date):
        return (1, datetime.datetime.combine(value, datetime.time()))
    if isinstance(value, (bool, np.bool_)):
        return (1, int(value))
    if isinstance(value, (int, np.integer)):
        return (1, int(value))
    if isinstance(value, decimal.Decimal) and value == value.to_integral_value():
        return (1, int(value))
    if isinstance(value, (float, np.floating, decimal.Decimal)):
        value = float(value)
        if math.isnan(value):
            return (0, "")
        return (1, round(value, 6))
    return (1, value)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (v is pd.NaT or (not isinstance(v, (str, bytes, list, tuple))
                                                          and pd.isna(v))) else v) for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, sql: str, root: str, ignore_columns=()):
    """The Spark result and the SQL result hold the same rows, as multisets."""
    # Rows as Python values: a data frame would turn integers with nulls into floating point.
    found = duck(root).execute(sql)
    names = [d[0] for d in found.description]
    assert spark_df.columns == names, (spark_df.columns, names)
    keep = [i for i, c in enumerate(names) if c not in ignore_columns]
    a, e = (sorted((tuple(_norm(r[i]) for i in keep) for r in rows), key=repr)
            for rows in (spark_df.collect(), found.fetchall()))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    diff = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diff, diff[:5]

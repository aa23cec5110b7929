"""Helpers shared by the tests: DuckDB views over a table folder, row normalising."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_for(folder: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(rows):
    """Rows as sorted tuples, floats rounded to 9 significant digits, nested values flattened."""

    def norm(v):
        if isinstance(v, float):
            return float(f"{v:.9g}") if not math.isnan(v) else "nan"
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        if hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)

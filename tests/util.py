"""Helpers comparing Spark results with reference SQL."""

import datetime as dt
import decimal
import os
from collections import Counter


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else str(v))
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(df, con, sql):
    got = df.collect()
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    exp = cur.fetchall()
    assert df.columns == cols
    a, b = bag(got), bag(exp)
    assert a == b, (f"spark-only {list((a - b).items())[:3]}, sql-only {list((b - a).items())[:3]}, "
                    f"{len(got)} vs {len(exp)} rows")


def rows_sorted(df):
    """The rows of ``df`` as tuples, in an order that tolerates NULLs."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(norm(x) for x in r).__repr__())


def stop_while_writing(monkeypatch, table):
    """Make the next write of ``table`` stop after one file, as when a job is killed."""
    from pyspark.sql import DataFrameWriter
    write = DataFrameWriter.parquet

    def stopped(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if path.rstrip("/").endswith(f"/{table}.parquet"):
            if os.path.exists(f"{path}/_SUCCESS"):  # a table written in two steps has none after the first
                os.remove(f"{path}/_SUCCESS")
            raise RuntimeError("stopped")

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)

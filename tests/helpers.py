"""Helpers shared by the tests: DuckDB views, row multisets, small frames."""

import datetime as dt
import os

import duckdb


def duck(tables_dir):
    con = duckdb.connect()
    for t in ("log_login", "log_register", "run_requests"):
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(rows):
    from collections import Counter

    def one(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, dt.datetime):
            return v.isoformat()
        if isinstance(v, dt.date):
            return v.isoformat()
        return v

    return Counter(tuple(one(v) for v in r) for r in rows)


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def logins_df(spark, rows):
    """Login rows (id, env, game, os, uid, created_dt text); item_id is null."""
    from playerpulse.schemas import LOGIN_SCHEMA

    data = [(i, None, e, g, o, u, ts(t)) for (i, e, g, o, u, t) in rows]
    return spark.createDataFrame(data, LOGIN_SCHEMA)


def registers_df(spark, rows):
    """Registration rows (id, env, game, country, uid, created_dt text)."""
    from playerpulse.schemas import REGISTER_SCHEMA

    data = [(i, None, e, g, c, u, ts(t)) for (i, e, g, c, u, t) in rows]
    return spark.createDataFrame(data, REGISTER_SCHEMA)

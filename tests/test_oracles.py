"""Jobs compared with their expected-result SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from aedes.plans import jobs, oracles

TABLES = ["requests", "wait_feed", "wait_pages", "rain_polls", "rain_days", "forecast_polls", "cluster_features",
          "gazetteer", "hospitals", "lookup_rules"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def duck(base_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.oracle_queries()))
def test_job_matches_its_sql(spark, data_root, folder, name):
    base = str(data_root / folder)
    cols, expected = duck(base, oracles.oracle_queries()[name])
    df = getattr(jobs, name)(spark, base)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

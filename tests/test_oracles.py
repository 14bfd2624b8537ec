"""Jobs compared with their DuckDB reference statements on the test tables."""

import math
import os

import duckdb
import pytest

from kvartal import jobs
from kvartal.oracles import ORACLE_SQL

TABLES = ["listings", "liveness_probes", "exchange_rates"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "quantize"):
        return round(float(v), 6)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, tables_root, name, sf):
    folder = os.path.join(tables_root, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    ref = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in ref.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in ref.fetchall()), key=repr)
    got_df = getattr(jobs, name)(spark, folder).select(*cols)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=repr)
    assert got == expected

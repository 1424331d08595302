"""Each query that has reference SQL beside its code must return the same rows.

The SQL runs in DuckDB over the same Parquet tables; rows are compared as
multisets (floats to 9 places).
"""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb
import pytest

from idstitch import jobs

PACKAGE = Path(jobs.__file__).resolve().parent
SQL_FILES = sorted(PACKAGE.rglob("*.sql"))
TABLES = ["id_pairs", "pair_uploads", "known_ids", "run_settings"]
# Query names whose job function carries another name.
JOB_NAMES = {"normalize_pairs": "normalized_pairs"}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_query_matches_reference_sql(spark, duck, sf001, sql_file):
    name = sql_file.stem
    job = getattr(jobs, JOB_NAMES.get(name, name))
    expected = duck.execute(sql_file.read_text()).fetchall()
    columns = [d[0] for d in duck.description]
    df = job(spark, sf001)
    assert df.columns == columns
    assert _rows(df.collect()) == _rows(expected)

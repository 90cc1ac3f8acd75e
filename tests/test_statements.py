"""Jobs compared with DuckDB statements that state their results independently."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb
import pytest

from orderloom.plans import queries as q
from orderloom.plans.sql import available, statement
from tests.conftest import ODD, SMALL


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _duck(root: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_equals_statement(spark, root, name):
    job = getattr(q, name)(spark, root)
    rel = _duck(root).sql(statement(name))
    assert job.columns == rel.columns
    got = sorted((tuple(_norm(x) for x in r) for r in job.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert got == want

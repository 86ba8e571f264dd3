"""Each job equals its reference SQL, run by DuckDB over the same tables, as a bag of rows."""

import math
from collections import Counter

import duckdb
import pytest

from ledgerlens.operators import reference_sql
from ledgerlens.plans import jobs


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 4) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, tables_root):
    folder = f"{tables_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("ledger", "ledger_drop", "alert_log", "partner_ledger", "accounts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", [n for n in reference_sql.names() if hasattr(jobs, n)])
def test_job_equals_reference_sql(spark, tables, name):
    folder, con = tables
    got = _bag(getattr(jobs, name)(spark, folder).collect())
    expected = _bag(con.execute(reference_sql.load(name)).fetchall())
    assert got == expected

"""Each job against its reference SQL, run by DuckDB over the same Parquet tables.

The SQL expands agreement registers into all their half hours before the
readings are attached, so it independently checks the readings-first plan.
"""

import os

import pytest

from tests.conftest import data_root
from tests.support import assert_same_rows, duck
from wattwise import streaming
from wattwise.plans import billing_sql, core, core_sql, refresh, refresh_sql, reports, reports_sql, settlement_sql
from wattwise.streaming import stream_sql

SQL = {**core_sql.SQL_BY_QUERY, **reports_sql.SQL_BY_QUERY, **refresh_sql.SQL_BY_QUERY,
       **settlement_sql.SQL_BY_QUERY, **billing_sql.SQL_BY_QUERY, **stream_sql.SQL_BY_QUERY}
MODULES = [core, reports, refresh, streaming]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def folders():
    out = [os.path.join(data_root(), "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root(), "odd")):
        odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=folders(), ids=lambda p: os.path.basename(p))
def folder(request):
    return request.param, duck(request.param)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, folder, name):
    root, con = folder
    got = job(name)(spark, root)
    assert_same_rows(got.collect(), con.execute(SQL[name]).fetchall(), name)

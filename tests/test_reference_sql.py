"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import datetime
import math
import os

import pytest

from skytriage.plans import models, operations, reviews, sql, tickets
from conftest import ODD, SMALL, duck

FUNCTIONS = {
    "ticket_state_refresh": tickets.ticket_state_refresh_query,
}


def query_function(name):
    if name in FUNCTIONS:
        return FUNCTIONS[name]
    for mod in (reviews, tickets, models, operations):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if v is not None and not isinstance(v, (int, str, bool)) and hasattr(v, "as_integer_ratio"):
        return float(v)
    return v


def sort_key(row):
    return repr(tuple(round(x, 6) if isinstance(x, float) else x for x in row))


def rows(it):
    return sorted((tuple(norm(x) for x in r) for r in it), key=sort_key)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


DATA_DIRS = [SMALL] + ([ODD] if os.path.isdir(ODD) else [])


@pytest.mark.parametrize("data_dir", DATA_DIRS, ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(sql.ALL))
def test_query_equals_reference_sql(spark, name, data_dir):
    con = duck(data_dir)
    expected = rows(con.sql(sql.ALL[name]).fetchall())
    got = rows(query_function(name)(spark, data_dir).collect())
    assert len(got) == len(expected)
    bad = [(g, e) for g, e in zip(got, expected) if not same(g, e)]
    assert not bad, bad[:3]

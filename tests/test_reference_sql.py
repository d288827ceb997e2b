"""Every query that has reference SQL equals it, row for row, on the
sf0.01 tables and on the small table copy with nulls and repeats."""

from __future__ import annotations

import os

import pytest

from eventlens import reference_sql
from eventlens.plans import behaviour, cars, customers, fraud, machines, numbered, orders, payments, streams, text

from .compare import diff, duck, duck_rows, spark_rows
from .conftest import data_dir

_PLANS = [fraud, behaviour, orders, payments, machines, numbered, text, cars, customers, streams]


def _job(name):
    for module in _PLANS:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


NAMES = sorted(n for n in reference_sql.ALL if _job(n) is not None)


def _folders():
    out = [os.path.join(data_dir(), "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    for candidate in (os.path.join(data_dir(), "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    df = _job(name)(spark, folder)
    got = spark_rows(df, df.columns)
    want = duck_rows(duck(folder), reference_sql.ALL[name], df.columns)
    assert sum(got.values()) > 0 or "odd" in folder
    assert got == want, diff(got, want)

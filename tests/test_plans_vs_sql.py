"""Every named plan that has a SQL definition beside it returns the same rows as that SQL.

Checked on a regular table folder and on the small table folder with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import avlkit.plans
from tests.compare import assert_same


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(avlkit.plans.__path__):
        m = importlib.import_module(f"avlkit.plans.{mod.name}")
        for attr in dir(m):
            if attr.endswith("_SQL") and not attr.startswith("_") and attr.isupper():
                fn = getattr(m, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(m, attr), id=f"{mod.name}.{fn.__name__}"))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("plan, sql", PAIRS)
def test_plan_matches_sql(spark, sf_mid, plan, sql):
    assert_same(plan(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("plan, sql", PAIRS)
def test_plan_matches_sql_on_odd_rows(spark, odd_dir, plan, sql):
    assert_same(plan(spark, odd_dir), odd_dir, sql)

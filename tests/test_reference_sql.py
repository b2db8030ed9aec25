"""Every query with reference SQL returns exactly the reference's rows (as a multiset)."""

from __future__ import annotations

import pytest

from lectern.plans import academic, admission, billing, dashboard, history, journeys, quality, reports, settlement
from lectern.plans.sql import reference_sql
from tests.compare import assert_same_rows

MODULES = (reports, academic, billing, quality, admission, settlement, journeys, dashboard, history)


def _job(name):
    for m in MODULES:
        f = getattr(m, f"{name}_job", None)
        if f is not None:
            return f
    raise LookupError(name)


SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_small_tables(spark, small_root, name):
    assert_same_rows(_job(name)(spark, small_root), small_root, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_odd_tables(spark, odd_root, name):
    assert_same_rows(_job(name)(spark, odd_root), odd_root, SQL[name])

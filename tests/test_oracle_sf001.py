"""Every job that has expected-result SQL matches it on the sf0.01 tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import chainlens.plans as plans
from chainlens.plans import has_oracle_sql, oracle_sql
from tests.oracle import assert_matches


def _jobs() -> dict:
    found = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        m = importlib.import_module(f"chainlens.plans.{mod.name}")
        for name in getattr(m, "JOBS", ()):
            found[name] = getattr(m, name)
    return found


JOBS = _jobs()
CHECKED = sorted(n for n in JOBS if has_oracle_sql(n))


def test_every_job_is_listed():
    assert len(JOBS) >= 20


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_expected_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    assert_matches(df, oracle_sql(name), sf001)

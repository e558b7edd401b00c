"""Jobs with expected-result SQL also match it on the small tables with nulls and repeated keys."""

from __future__ import annotations

import pytest

from chainlens.plans import oracle_sql
from tests.oracle import assert_matches
from tests.test_oracle_sf001 import CHECKED, JOBS

ITERATIVE = {"address_clusters", "coinbase_taint", "spend_depth"}


@pytest.mark.parametrize("name", [n for n in CHECKED if n not in ITERATIVE])
def test_job_matches_expected_sql_on_odd_tables(spark, odd_dir, name):
    assert_matches(JOBS[name](spark, odd_dir), oracle_sql(name), odd_dir)

"""Every query with a reference statement equals it, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from riskloom.operators.sql import available, reference_sql
from riskloom.plans import jobs
from tests.oracle import compare, duck

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    problem = compare(getattr(jobs, name)(spark, sf001), duck(sf001), reference_sql(name))
    assert problem is None, problem


ODD = NAMES


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_odd(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    problem = compare(getattr(jobs, name)(spark, odd), duck(odd), reference_sql(name))
    assert problem is None, problem

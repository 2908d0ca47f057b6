"""Every query with reference SQL returns the same rows as that SQL."""

import pytest

from spendscope.operators.sql import available, load
from spendscope.plans import jobs
from tests.oracle import assert_same, duck_result


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, sf001, name):
    result = getattr(jobs, name)(spark, sf001)
    assert_same(result, duck_result(sf001, load(name)))


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_on_odd_rows(spark, odd_folder, name):
    result = getattr(jobs, name)(spark, odd_folder)
    assert_same(result, duck_result(odd_folder, load(name)))

"""Each job with reference SQL returns the same rows as DuckDB over the same feeds."""

import pytest

from ridemart import jobs
from ridemart.plans.sql import available

from .compare import assert_same_rows, reference_rows
from .conftest import feeds_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, scale, name):
    folder = feeds_dir(scale)
    names, rows = reference_rows(folder, name)
    assert_same_rows(getattr(jobs, name)(spark, folder), names, rows)

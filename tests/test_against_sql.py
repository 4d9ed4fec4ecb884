"""Each job with a reference SQL statement returns the same rows as DuckDB at two scales."""

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck
from vouchgraph.plans import reference_sql, reference_sql_names
from vouchgraph.plans.catalog import JOBS

NAMES = reference_sql_names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = JOBS[name](spark, folder)
    assert_same_rows(df, duck(folder), reference_sql(name))

"""Plan checks: no Python in the hot path, no cartesian products, filters and columns pushed to scans."""

import pytest

from tests.conftest import data_dir
from vouchgraph.plans.catalog import JOBS


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns_and_push_filters(spark):
    text = plan_text(JOBS["user_roster"](spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<giver_id" not in text
    assert "ReadSchema: struct<receiver_id:bigint,is_deleted:boolean>" in text
    assert "PushedFilters: [IsNotNull(is_deleted), Not(EqualTo(is_deleted,true))" in text

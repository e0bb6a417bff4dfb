"""Plan shape: bar-level data never goes through a single partition; scans read only needed columns."""

import re

from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_joins_are_broadcast(spark):
    from tickframe.operators import ingest
    from tickframe.sources import tables

    root = data_dir("sf0.001")
    staged = ingest.stage_vendor_series(
        tables.read_vendor_series(spark, root),
        tables.read_symbol_universe(spark, root),
        tables.read_company_metadata(spark, root),
    )
    plan = _plan(staged)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

"""Every single-step job returns the rows its reference SQL states."""

import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir
from tickframe.plans import steps
from tickframe.plans.reference_sql import STEP_SQL


@pytest.mark.parametrize("name", sorted(STEP_SQL))
def test_step_matches_reference_sql(spark, name):
    root = data_dir("odd")
    got = spark_rows(getattr(steps, f"{name}_job")(spark, root))
    assert_same_rows(got, duck_rows(root, STEP_SQL[name]))

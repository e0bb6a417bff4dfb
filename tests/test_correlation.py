"""Blocked pair correlation gives the same pairs and values whatever the block size."""

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir
from tickframe.operators.clean import clean_bars
from tickframe.operators.correlation import industry_return_correlation
from tickframe.plans.reference_sql import INDUSTRY_RETURN_CORRELATION_SQL
from tickframe.sources import tables


def test_small_blocks_match_reference(spark):
    root = data_dir("sf0.1")
    clean = clean_bars(tables.read_raw_bars(spark, root))
    got = industry_return_correlation(clean, block_size=3)
    assert_same_rows(spark_rows(got), duck_rows(root, INDUSTRY_RETURN_CORRELATION_SQL))

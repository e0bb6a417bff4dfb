"""Every step over a small invented market of five usable bars, with values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators import history
from tickframe.plans import steps

ONE, TWO, THREE = (dt.date(2024, 1, d) for d in (1, 2, 3))
# A trades twice on the second day and not on the third; its close falls from 11 to 10 and rises to 12.
BARS = [
    ("2024-01-02", 10.0, 12.0, 10.0, 12.0, 300.0, "A"),
    ("2024-01-03", 10.0, 10.0, 9.5, 10.0, 70.0, "B"),
    ("2024-01-01", 10.0, 12.0, 9.0, 11.0, 100.0, "A"),
    ("2024-01-01", 20.0, 20.0, 18.0, 18.0, 50.0, "B"),
    ("2024-01-02", 10.0, 11.0, 10.0, 10.0, 200.0, "A"),
    ("N/A", 1.0, 1.0, 1.0, 1.0, 1.0, "A"),
    ("2024-01-05", 1.0, 1.0, 1.0, None, 1.0, "C"),
]
VENDOR = [
    ("A", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10.0),
    ("A", "2024-01-02", 1.0, 2.0, 0.5, 1.7, 10.0),
    ("A", "2024-01-01", 1.0, 2.0, 0.5, None, 10.0),
    ("A", "2023-12-29", 1.0, 2.0, 0.5, 1.1, 10.0),
    ("A", "bad", 1.0, 2.0, 0.5, 9.0, 10.0),
    ("B", "2024-01-01", 3.0, 3.0, 3.0, 3.0, 30.0),
    ("Z", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0),
]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("market"))
    tables = {
        "raw_bars": ([(*bar, f"{bar[6]} Corp", "Technology", None) for bar in BARS], schemas.RAW_BARS),
        "vendor_series": (VENDOR, schemas.VENDOR_SERIES),
        "company_metadata": ([("A", "A Corp", "Technology", "Software")], schemas.COMPANY_METADATA),
        "symbol_universe": ([("B", 1), ("A", 2), ("A", 3), ("a", 4)], schemas.SYMBOL_UNIVERSE),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_day(frame):
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


def by_bar(frame, column):
    """Values by symbol, day and close."""
    return {(r.symbol, r.trade_date.day, r.close_price): r[column] for r in frame.collect()}


def test_market_day(spark, market):
    averages = by_day(steps.market_averages_job(spark, market))
    assert averages == {ONE: (14.5, 75.0, 100.0, 2), TWO: (11.0, 250.0, pytest.approx(100 / 3), 2), THREE: (10.0, 70.0, 0.0, 1)}
    # Buy, sell, oversold and overbought: first bars hold and count as overbought.
    assert by_day(steps.signal_breadth_job(spark, market)) == {ONE: (0, 0, 0, 2), TWO: (1, 1, 1, 0), THREE: (0, 1, 1, 0)}


def test_staged_columns_lookback_and_union(spark, market):
    staged = steps.order_raw_columns_job(spark, market)
    assert staged.columns == ["Date", "Open", "High", "Low", "Close", "Volume", "Symbol", "Company_Name", "Sector", "Industry"]
    last = (TWO, 1.0, 2.0, 0.5, 1.5, 10.0, "A", "A Corp", "Technology", "Software")
    only = (ONE, 3.0, 3.0, 3.0, 3.0, 30.0, "B", "B", "Unknown", "Unknown")
    # Both rows of the latest date stay; the date itself counts once.
    assert sorted(map(tuple, steps.lookback_job(spark, market, n=1).collect()), key=str) == sorted([only, last, (*last[:4], 1.7, *last[5:])], key=str)
    both = steps.union_series_job(spark, market)
    assert both.columns == staged.columns and both.count() == 6 + 5
    assert history.latest_dates(both.unionByName(both), 9, key="Symbol", date="Date").count() == 22


def test_rows_lie_in_bar_order_within_each_symbol(spark, market):
    rows = steps.sort_chronological_job(spark, market).withColumn("part", F.spark_partition_id()).collect()
    assert [(r.trade_date, r.close_price) for r in rows if r.symbol == "A"] == [(ONE, 11.0), (TWO, 10.0), (TWO, 12.0)]
    assert [r.trade_date for r in rows if r.symbol == "B"] == [ONE, THREE]
    assert all(len({r.part for r in rows if r.symbol == symbol}) == 1 for symbol in "AB")

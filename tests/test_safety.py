"""Hand-worked cases: staging that fails safely, vendor files by header, compounding and missing prices."""

import os

import pytest
from pyspark.sql import functions as F

from tickframe.operators.clean import with_bar_measures
from tickframe.operators.portfolio import compounded_portfolio_index
from tickframe.sources.tables import read_vendor_landing, read_vendor_series


def write_inputs(spark, root, vendor, requested):
    spark.createDataFrame([(requested, 1)], "symbol string, requested_order long").write.mode("overwrite").parquet(f"{root}/symbol_universe.parquet")
    spark.createDataFrame([], "symbol string, name string, sector string, industry string").write.mode("overwrite").parquet(f"{root}/company_metadata.parquet")
    vendor.write.mode("overwrite").parquet(f"{root}/vendor_series.parquet")


def test_vendor_csv_columns_are_matched_by_header(spark, scratch):
    folder = os.path.join(scratch, "landing", "symbol=0700")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as file:
        file.write("date,4. close,2. high,3. low,1. open,5. volume\n2024-01-02,1.5,2.0,0.5,1.0,10\n")
    row = read_vendor_landing(spark, os.path.join(scratch, "landing")).first()
    assert (row.symbol, row.open, row.high, row.low, row.close, row.volume) == ("0700", 1.0, 2.0, 0.5, 1.5, 10.0)


def test_index_compounds_losses_beyond_everything(spark):
    days = spark.createDataFrame([("2024-01-02", -3.0), ("2024-01-03", None), ("2024-01-04", 0.5), ("2024-01-05", -1.0), ("2024-01-08", 0.5)], "d string, avg_daily_return double")
    days = days.select(F.to_date("d").alias("trade_date"), "avg_daily_return", F.lit(100.0).alias("portfolio_value_normalized"))
    values = [r.compounded_index for r in compounded_portfolio_index(days).orderBy("trade_date").collect()]
    assert values == pytest.approx([-200.0, -200.0, -300.0, 0.0, 0.0])


def test_price_range_is_null_for_a_missing_price(spark):
    bars = spark.createDataFrame([(1.0, float("nan"), 0.5, 1.0)], "open_price double, high_price double, low_price double, close_price double")
    assert with_bar_measures(bars).first().price_range is None

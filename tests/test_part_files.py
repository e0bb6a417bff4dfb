"""A vendor table whose part files differ, made up for the tests."""

import pytest

from tickframe import schemas
from tickframe.sources import tables

ROW = {"symbol": "AAA", "date": "2024-01-02", "open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 9.0}


def land(spark, folder, *parts):
    for columns in parts:
        frame = spark.createDataFrame([tuple(columns.values())], ", ".join(f"`{name}` {'double' if isinstance(v, float) else 'string'}" for name, v in columns.items()))
        frame.write.mode("append").parquet(f"{folder}/vendor_series.parquet")
    spark.createDataFrame([("AAA", 1)], schemas.SYMBOL_UNIVERSE).write.parquet(f"{folder}/symbol_universe.parquet")
    spark.createDataFrame([], schemas.COMPANY_METADATA).write.parquet(f"{folder}/company_metadata.parquet")


def test_part_files_may_name_and_order_fields_differently(spark, scratch):
    native = {"4. close": 7.0, "1. open": 6.5, "symbol": "AAA", "date": "2024-01-03", "2. high": 8.0, "3. low": 6.0, "5. volume": 3.0}
    land(spark, scratch, ROW, native)
    rows = sorted(tuple(r) for r in tables.read_complete_vendor_series(spark, scratch).collect())
    assert rows == [tuple(ROW.values()), ("AAA", "2024-01-03", 6.5, 8.0, 6.0, 7.0, 3.0)]

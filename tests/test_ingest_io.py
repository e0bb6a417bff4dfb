"""Staging, metadata fallback, failure rules, CSV round trips and the partitioned store."""

import os

import pytest
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators.ingest import (
    MissingColumnsError,
    NoDataError,
    ensure_some_data,
    missing_symbols,
    normalize_vendor_columns,
    require_columns,
    stage_vendor_series,
)
from tickframe.sources import sinks, tables


def _vendor(spark, rows):
    return spark.createDataFrame(rows, schemas.VENDOR_SERIES)


def test_stage_exact_symbols_and_metadata_fallback(spark):
    vendor = _vendor(
        spark,
        [
            ("ABCD", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10.0),
            ("ABCD", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10.0),
            ("ABCD", "2019-02-30", 1.0, 2.0, 0.5, 1.5, 10.0),
            ("0700", "2024-01-02", 3.0, 3.0, 3.0, None, 0.0),
            ("abcd", "2024-01-02", 9.0, 9.0, 9.0, 9.0, 9.0),
            ("ZZZZ", "2024-01-02", 9.0, 9.0, 9.0, 9.0, 9.0),
        ],
    )
    universe = spark.createDataFrame([("ABCD", 1), ("0700", 2), (" ABCD ", 3), ("NONE", 4), ("NONE", 5)],
                                     schemas.SYMBOL_UNIVERSE)
    meta = spark.createDataFrame([("ABCD", "Abcd, \"Inc\"", "Technology", None)], schemas.COMPANY_METADATA)
    staged = stage_vendor_series(vendor, universe, meta).orderBy("Symbol").collect()
    assert [r["Symbol"] for r in staged] == ["0700", "ABCD", "ABCD"]
    assert staged[0]["Company_Name"] == "0700" and staged[0]["Sector"] == "Unknown" and staged[0]["Industry"] == "Unknown"
    assert staged[1]["Company_Name"] == 'Abcd, "Inc"' and staged[1]["Industry"] is None
    assert staged[0]["Close"] is None and staged[0]["Volume"] == 0.0
    missing = {r["symbol"]: (r["first_requested_order"], r["times_requested"]) for r in missing_symbols(universe, vendor).collect()}
    assert missing == {" ABCD ": (3, 1), "NONE": (4, 2)}


def test_missing_columns_and_no_data(spark):
    df = spark.createDataFrame([("2024-01-02", 1.0)], "date string, `1. open` double")
    with pytest.raises(MissingColumnsError, match="High, Low, Close, Volume"):
        require_columns(normalize_vendor_columns(df))
    with pytest.raises(NoDataError):
        ensure_some_data(spark.createDataFrame([], schemas.STAGED_RAW_BARS))


def test_vendor_landing_keeps_ticker_text(spark, scratch):
    for sym in ("0700", "ABCD.B"):
        folder = os.path.join(scratch, "landing", f"symbol={sym}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part.csv"), "w") as f:
            f.write("date,open,high,low,close,volume\n2024-01-02,1,2,0.5,1.5,100\n")
    got = sorted(r["symbol"] for r in tables.read_vendor_landing(spark, os.path.join(scratch, "landing")).collect())
    assert got == ["0700", "ABCD.B"]


# Invented names with the characters a CSV export must survive.
NAMES = ['Comma, Inc.', 'Quote "Q" Ltd', "Tab\tCo", "  Leading spaces", "Trailing  ", "Zürich Ågren ß", "", None,
         "x" * 330]


def test_raw_csv_round_trip_is_lossless(spark, scratch):
    rows = [(f"2024-01-{i + 2:02d}", 1.0 / 3, float("nan"), None, 10.0, 2.0 ** 40, "004127", n, "S", n)
            for i, n in enumerate(NAMES)]
    df = spark.createDataFrame(rows, schemas.RAW_BARS)
    path = os.path.join(scratch, "raw")
    sinks.write_csv_table(df, path, null_value=sinks.DISTINCT_NULL)
    sinks.write_csv_table(df, path, null_value=sinks.DISTINCT_NULL)
    back = tables.read_raw_bars(spark, "", fmt="csv", path=path, null_value=sinks.DISTINCT_NULL)
    a = sorted(df.collect(), key=lambda r: r["Date"])
    b = sorted(back.collect(), key=lambda r: r["Date"])
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (u != u and v != v) or u == v


def test_partitioned_store_prunes_and_keeps_text(spark, scratch):
    from tests.builders import closes_frame

    df = closes_frame(spark, "004127", [1.0, 2.0]).unionByName(closes_frame(spark, "AB.C", [3.0]))
    path = os.path.join(scratch, "store")
    sinks.write_partitioned_store(df, path)
    back = sinks.read_partitioned_store(spark, path, schemas.CLEAN_BARS)
    one = back.where(F.col("symbol") == "004127")
    assert sorted(r["close_price"] for r in one.collect()) == [1.0, 2.0]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(symbol" in plan and "= 004127)" in plan
    assert sorted({r["symbol"] for r in back.collect()}) == ["004127", "AB.C"]

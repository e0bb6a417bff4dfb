"""Plans and files whose tasks stay small when the tables grow, on invented prices."""

import datetime as dt
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.builders import closes_frame
from tickframe.operators import correlation, history, splits, summaries
from tickframe.plans import incremental
from tickframe.sources import sinks


def plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def test_repeated_company_texts_fold_before_they_are_sorted(spark):
    assert "HashAggregate(keys=[symbol" in plan(incremental.symbol_metadata(closes_frame(spark, "A", [1.0, 2.0])))


def test_pairs_are_computed_from_one_row_per_symbol():
    days, falling = list(range(30)), [-float(i % 7) for i in range(30)]
    rows = {"industry": ["I"] * 2, "symbol": ["b", "a"], "days": [days, days[::-1]], "returns": [falling, [-x for x in falling[::-1]]]}
    group = pa.table(rows | {"_b": [0, 1], "_bi": [0, 0], "_bj": [1, 1]})
    (pair,) = correlation._pair_stats(group, 20).to_pylist()
    assert (pair["symbol_a"], pair["symbol_b"], pair["n_common_dates"]) == ("a", "b", 30)
    assert pair["correlation"] == pytest.approx(-1)


def test_technical_table_is_stored_where_it_was_computed(spark, scratch):
    rows = spark.range(0, 2, 1, 2).selectExpr("cast(id as string) AS symbol", "date'2024-01-02' AS trade_date")
    incremental.write_technical_store(rows, f"{scratch}/store")
    assert len(list(Path(scratch, "store/year=2024").glob("*.parquet"))) == 2


def test_candles_need_no_sorted_bars(spark):
    candles = summaries.price_candles(closes_frame(spark, "A", [1.0, 2.0]))
    assert "SortAggregate" not in plan(candles) and candles.where("period = 'year'").first().close_price == 2.0


def test_csv_parts_are_small_enough_to_be_read_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 3)
    sinks.write_csv_table(spark.range(0, 10, 1, 1), f"{scratch}/rows")
    assert len(list(Path(scratch, "rows").glob("*.csv"))) == 4
    assert sinks.read_csv_table(spark, f"{scratch}/rows", "id long").count() == 10


def test_latest_dates_neither_sort_nor_shuffle_the_rows(spark):
    rows = [(key, dt.date(2024, 1, 30) + dt.timedelta(days=i), i) for key in ("a", None) for i in range(40)]
    rows += [("b", dt.date(2024, 1, 31), 0), ("b", None, 1), ("a", None, 1)]
    table = spark.createDataFrame(rows + rows, "key string, day date, i int")
    for n in (1, 9, 10, 38, 39, 40, 41):
        latest = history.latest_dates(table, n, key="key", date="day")
        ranked = table.withColumn("_rank", F.dense_rank().over(Window.partitionBy("key").orderBy(F.desc("day"))))
        assert sorted(map(str, latest.collect())) == sorted(map(str, ranked.where(F.col("_rank") <= n).drop("_rank").collect()))
    assert "dense_rank" not in plan(latest)


def test_split_search_sorts_each_bar_once_and_hashes_none(spark):
    bars = closes_frame(spark, "A", [8.0, 8.0, 4.0, 4.0])
    found = splits.detect_splits(bars.unionByName(bars.withColumn("close_price", F.col("close_price") - 1)))
    assert "HashAggregate" not in plan(found) and plan(found).count("Sort [") == 1
    assert [(row.ratio, row.previous_close, row.close) for row in found.collect()] == [(2.0, 8.0, 4.0)]


def test_a_matrix_may_have_more_columns_than_the_reader_takes_by_default(spark, scratch):
    names = [f"c{i}" for i in range(20_500)]
    spark.createDataFrame([(",".join(names),), (",".join(["1.5"] * len(names)),)], "value string").coalesce(1).write.text(f"{scratch}/wide")
    wide = sinks.read_csv_by_position(spark, f"{scratch}/wide", T.StructType([T.StructField(name, T.DoubleType()) for name in names]))
    assert wide.select("c20499").collect() == [(1.5,)]

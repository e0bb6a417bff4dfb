"""Streaming ingest against the batch rule, restarts, MACD by brute force, incremental refresh."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import trading_days
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tickframe import schemas
from tickframe.operators.clean import clean_bars
from tickframe.operators.ema import macd
from tickframe.operators.indicators import technical_indicators
from tickframe.operators.revisions import latest_usable_revisions
from tickframe.plans.incremental import (
    apply_revisions,
    incremental_indicator_refresh,
    merged_clean_bars,
    read_technical_store,
    symbol_metadata,
    write_technical_store,
)
from tickframe.sources import tables
from tickframe.sources.sinks import finish_replacement, replace_partitions
from tickframe.streaming.bar_ingest import current_bars, current_daily_totals, run_bar_ingest, run_daily_totals, start_bar_ingest

T0 = dt.datetime(2026, 3, 2, 21, 5)


def _rev(rid, batch, sym, day, close, volume, minutes):
    base = 10.0 if close is None else close
    return (rid, batch, sym, dt.date(2026, 3, day), base - 1, base + 1, base - 2, close, volume,
            T0 + dt.timedelta(minutes=minutes))


# Invented deliveries: late arrivals, a correction, an exact repeat, an unusable correction and a tie.
DELIVERIES = [
    [_rev(1, 1, "AAA", 2, 10.0, 100.0, 0), _rev(2, 1, "BBB", 2, 20.0, 200.0, 1)],
    [_rev(3, 2, "AAA", 3, 11.0, 110.0, 60 * 24), _rev(1, 2, "AAA", 2, 10.0, 100.0, 0)],
    [_rev(4, 3, "AAA", 2, 12.5, 90.0, 60 * 30), _rev(5, 3, "BBB", 2, None, 200.0, 60 * 31)],
    [_rev(6, 4, "CCC", 2, 5.0, 50.0, 60 * 24 * 5), _rev(8, 4, "BBB", 3, 7.0, 70.0, 60 * 25),
     _rev(7, 4, "BBB", 3, 8.0, 80.0, 60 * 25)],
]


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.BAR_REVISIONS).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"batch-{i:03d}")
        )


def _landed(spark, folder):
    return spark.read.schema(schemas.BAR_REVISIONS).parquet(os.path.join(folder, "batch-*"))


def test_stream_matches_batch_rule_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    _land(spark, landing, DELIVERIES[:2])
    start_bar_ingest(spark, landing, "*.parquet", state, max_files_per_trigger=1).awaitTermination()
    _land(spark, landing, DELIVERIES)
    start_bar_ingest(spark, landing, "*.parquet", state, max_files_per_trigger=1).awaitTermination()
    start_bar_ingest(spark, landing, "*.parquet", state, max_files_per_trigger=1).awaitTermination()

    want = latest_usable_revisions(_landed(spark, landing))
    assert_same_rows(spark_rows(current_bars(spark, state)), spark_rows(want))
    got = {(r["symbol"], r["trade_date"].day): (r["close"], r["revision_id"], r["n_revisions"])
           for r in current_bars(spark, state).collect()}
    assert got[("AAA", 2)] == (12.5, 4, 2)
    assert got[("BBB", 2)] == (20.0, 2, 2)
    assert got[("BBB", 3)] == (7.0, 8, 2)
    totals = {r["trade_date"].day: (r["stocks_traded"], r["total_volume"], r["avg_close"])
              for r in current_daily_totals(spark, state).collect()}
    assert totals[2] == (3, 90 + 200 + 50, pytest.approx((12.5 + 20.0 + 5.0) / 3))
    assert totals[3] == (2, 110 + 70, pytest.approx((11.0 + 7.0) / 2))


def test_macd_matches_brute_force(spark):
    from tests.builders import closes_frame

    closes = [10.0, 10.5, 10.2, 11.0, 11.3, 10.9, 12.0, 12.4, 12.1, 13.0] * 5
    got = macd(closes_frame(spark, "M", closes)).orderBy("trade_date").collect()

    def ema(xs, n):
        a, out = 2.0 / (n + 1), []
        for i, x in enumerate(xs):
            out.append(x if i == 0 else a * x + (1 - a) * out[-1])
        return out

    e12, e26 = ema(closes, 12), ema(closes, 26)
    line = [a - b for a, b in zip(e12, e26)]
    sig = ema(line, 9)
    assert got[0]["macd_signal"] == 0.0
    for r, a, b, m, s in zip(got, e12, e26, line, sig):
        assert r["ema_12"] == pytest.approx(a, rel=1e-12)
        assert r["ema_26"] == pytest.approx(b, rel=1e-12)
        assert r["macd"] == pytest.approx(m, abs=1e-12)
        assert r["macd_signal"] == pytest.approx(s, abs=1e-12)
        assert r["macd_histogram"] == pytest.approx(m - s, abs=1e-12)


def test_incremental_refresh_equals_full_recompute(spark, scratch):
    root = data_dir("sf0.01")
    clean = clean_bars(tables.read_raw_bars(spark, root))
    revisions = tables.read_bar_revisions(spark, root)
    store = os.path.join(scratch, "technical")
    write_technical_store(technical_indicators(clean), store)
    apply_revisions(spark, store, revisions, symbol_metadata(clean))
    got = read_technical_store(spark, store)
    full = technical_indicators(merged_clean_bars(clean, revisions, symbol_metadata(clean)))
    assert_same_rows(spark_rows(got), spark_rows(full))
    # Rows before a symbol's first revised day equal its original technical rows.
    first = latest_usable_revisions(revisions).groupBy("symbol").agg(F.min("trade_date").alias("fc"))
    before = got.join(first, "symbol").where(F.col("trade_date") < F.col("fc")).drop("fc")
    orig = technical_indicators(clean).join(first, "symbol").where(F.col("trade_date") < F.col("fc")).drop("fc")
    assert_same_rows(spark_rows(before), spark_rows(orig))


def test_second_refresh_reuses_the_store_and_knows_old_metadata(spark, scratch):
    days = trading_days(dt.date(2025, 11, 3), 80)
    # The industry stands only on the ten oldest bars, far before the rows that indicators look back on.
    bars = [
        (d.isoformat(), 10.0, 11.0, 9.0, 10.0 + i % 7, 100.0, "AAA", "AAA Corp", "Technology", "Software" if i < 10 else None)
        for i, d in enumerate(days)
    ]
    spark.createDataFrame(bars, schemas.RAW_BARS).write.parquet(f"{scratch}/raw_bars.parquet")
    change = (1, 1, "AAA", days[-2], 10.0, 12.0, 9.0, 11.5, 70.0, dt.datetime(2026, 3, 2, 21, 5))
    spark.createDataFrame([change], schemas.BAR_REVISIONS).write.parquet(f"{scratch}/bar_revisions.parquet")

    first = spark_rows(incremental_indicator_refresh(spark, scratch, f"{scratch}/out"))
    oldest = sorted(glob.glob(f"{scratch}/out/stock_technical_data-*/year=2025/*.parquet"))
    second = spark_rows(incremental_indicator_refresh(spark, scratch, f"{scratch}/out"))
    assert_same_rows(second, first)
    assert oldest and oldest == sorted(glob.glob(f"{scratch}/out/stock_technical_data-*/year=2025/*.parquet"))
    revised = [dict(zip(first[0], row)) for row in first[1] if row[0] == days[-2]]
    assert [(r["close_price"], r["volume"], r["industry"]) for r in revised] == [(11.5, 70, "Software")]


def test_interrupted_replacement_is_finished(spark, scratch):
    path = f"{scratch}/table"
    replace_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "day int, value string"), path, "day")
    # As if the run had stopped after writing the new rows and before putting them in place.
    spark.createDataFrame([(2, "c")], "day int, value string").write.mode("overwrite").parquet(f"{path}-pending")
    finish_replacement(spark, path, "day")
    assert sorted((r.day, r.value) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "c")]


def _write_deliveries(spark, folder, rows):
    """The delivery table as one file, replaced as a whole."""
    spark.createDataFrame(rows, schemas.BAR_REVISIONS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/new")
    (part,) = glob.glob(f"{folder}/new/*.parquet")
    os.replace(part, f"{folder}/bar_revisions.parquet")


def test_streams_follow_a_delivery_file_that_is_rewritten(spark, scratch):
    source = f"{scratch}/bar_revisions.parquet"
    everything = [row for batch in DELIVERIES for row in batch]
    os.makedirs(f"{scratch}/backup")
    for rows in (everything[:3], everything, everything[4:]):
        _write_deliveries(spark, scratch, rows)
        # A file of the same name in a sub-folder is no part of the table.
        _write_deliveries(spark, f"{scratch}/backup", [_rev(99, 9, "OLD", 2, 1.0, 1.0, 0)])
        want = latest_usable_revisions(spark.createDataFrame(rows, schemas.BAR_REVISIONS))
        for _ in range(2):
            assert_same_rows(spark_rows(run_bar_ingest(spark, source, f"{scratch}/state")), spark_rows(want))
        totals = {r.trade_date: r.total_volume for r in run_daily_totals(spark, source, f"{scratch}/totals").collect()}
        assert totals == {r.trade_date: r.v for r in want.groupBy("trade_date").agg(F.sum("volume").alias("v")).collect()}


def test_refresh_follows_added_replaced_and_withdrawn_deliveries(spark, scratch):
    days = trading_days(dt.date(2023, 9, 1), 420)
    bars = [
        (d.isoformat(), 10.0, 11.0, 9.0, 10.0 + (i * 7 + k) % 5, 100.0 + i, s, f"{s} Corp", "Technology", None if i % 3 else f"I{i % 2}")
        for k, s in enumerate(("AAA", "BBB", "CCC"))
        for i, d in enumerate(days)
    ]
    raw = spark.createDataFrame(bars, schemas.RAW_BARS)
    raw.write.parquet(f"{scratch}/raw_bars.parquet")
    clean = clean_bars(raw)

    def change(revision, symbol, day, close, minutes=0):
        return (revision, 1, symbol, day, 10.0, 12.0, 9.0, close, 70.0, T0 + dt.timedelta(minutes=minutes))

    first = [change(1, "AAA", days[100], 20.0), change(2, "BBB", days[-2], 30.0)]
    added = [*first, change(3, "AAA", days[100], 21.0, 5), change(4, "CCC", dt.date(2024, 9, 7), 40.0), change(5, "BBB", days[-2], None, 9)]
    for rows in (first, added, added, added[1:], first[1:] + [change(1, "AAA", days[100], 22.0)], []):
        _write_deliveries(spark, scratch, rows)
        before = set(glob.glob(f"{scratch}/out/stock_technical_data-*/year=2023/*.parquet"))
        got = spark_rows(incremental_indicator_refresh(spark, scratch, f"{scratch}/out"))
        revisions = spark.createDataFrame(rows, schemas.BAR_REVISIONS)
        assert_same_rows(got, spark_rows(technical_indicators(merged_clean_bars(clean, revisions, symbol_metadata(clean)))))
        if rows is added:
            # No change reaches the first year, so its files stay.
            assert before == set(glob.glob(f"{scratch}/out/stock_technical_data-*/year=2023/*.parquet"))


def test_macd_carries_its_averages_between_batches(spark):
    from tests.builders import closes_frame

    bars = closes_frame(spark, "A", [10.0 + (i * 7) % 11 for i in range(300)]).unionByName(closes_frame(spark, "B", [5.0, 6.0]))
    whole = spark_rows(macd(bars))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        assert_same_rows(spark_rows(macd(bars)), whole)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

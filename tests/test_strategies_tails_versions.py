"""Splits, back-tests, tail risk, versions and period summaries, with values worked out by hand on invented rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import clean_frame, closes_frame, trading_days
from tickframe import schemas
from tickframe.operators import backtest, distribution, portfolio, revisions, splits, summaries, tail_risk
from tickframe.operators.indicators import technical_indicators
from tickframe.sources.sinks import update_partitions

DAY = dt.date(2024, 1, 1)


def days(n):
    return trading_days(DAY, n)


def test_prices_before_splits_are_restated(spark):
    bars = closes_frame(spark, "S", [80.0, 80.0, 20.0, 40.0], volume=3).unionByName(closes_frame(spark, "T", [5.0]))
    own = days(4)
    known = spark.createDataFrame([("S", own[2], 4.0), ("S", own[3], 0.5), ("U", own[0], 9.0)], "symbol string, ex_date date, ratio double")
    got = splits.adjust_for_splits(bars, known).orderBy("symbol", "trade_date").collect()
    assert [(r.split_factor, r.close_price, r.volume) for r in got] == [(2.0, 40.0, 6), (2.0, 40.0, 6), (0.5, 40.0, 1), (1.0, 40.0, 3), (1.0, 5.0, 1000)]
    assert technical_indicators(splits.adjust_for_splits(bars, known), keep=("split_factor",)).count() == 5


def test_splits_are_found_but_bad_prices_are_not(spark):
    closes = closes_frame(spark, "S", [100.0, 102.0, 25.4, 25.0, 50.0, 24.9, 25.0]).unionByName(closes_frame(spark, "T", [9.0, 9.5]))
    got = [(r.symbol, r.ex_date, r.ratio, r.previous_close, r.close) for r in splits.detect_splits(closes).collect()]
    assert got == [("S", days(3)[2], 4.0, 102.0, 25.4)]


def signals(spark, labels, closes):
    rows = [("S", i, c, ma, rsi) for i, ((ma, rsi), c) in enumerate(zip(labels, closes, strict=True), 1)]
    return spark.createDataFrame(rows, "symbol string, bar_index int, close_price double, ma_signal string, rsi_signal string")


def test_strategies_act_from_the_next_row_on(spark):
    labels = [("BUY", "NEUTRAL"), ("HOLD", "OVERSOLD"), ("SELL", "NEUTRAL"), ("SELL", "OVERBOUGHT"), ("BUY", "NEUTRAL")]
    got = {r.strategy: r for r in backtest.signal_strategy_backtest(signals(spark, labels, [10.0, 11.0, 22.0, 11.0, 12.0])).collect()}
    # MA holds rows 2 and 3 and enters again on the last row; RSI holds rows 3 and 4.
    assert (got["MA"].n_entries, got["MA"].bars_held, got["MA"].strategy_growth) == (2, 2, pytest.approx(2.2))
    assert (got["RSI"].n_entries, got["RSI"].bars_held, got["RSI"].strategy_growth) == (1, 2, pytest.approx(1.0))
    assert got["MA"].hold_growth == pytest.approx(1.2)


def test_a_strategy_that_never_enters_keeps_its_money(spark):
    got = backtest.signal_strategy_backtest(signals(spark, [("HOLD", "NEUTRAL"), ("SELL", "OVERBOUGHT")], [10.0, 5.0])).collect()
    assert [(r.n_entries, r.bars_held, r.strategy_growth, r.hold_growth) for r in got] == [(0, 0, 1.0, 0.5)] * 2


def rotation(spark, months):
    """Symbols A, B and C with one row a month; C has too few rows before March."""
    sharpe = {"A": [1.0, 3.0, 0.0], "B": [2.0, 3.0, 1.0], "C": [9.0, 9.0, 9.0]}
    earned = {"A": [0.0, 0.1, 0.5], "B": [0.0, 0.2, -0.5], "C": [0.0, 0.3, None]}
    first = [dt.date(2024, m, 1) for m in range(1, months + 1)]
    risk = [(s, d.replace(day=20), 1 + i + (s != "C") * 9, sharpe[s][i]) for s in sharpe for i, d in enumerate(first)]
    monthly = [(s, d, earned[s][i]) for s in earned for i, d in enumerate(first) if earned[s][i] is not None]
    return backtest.sharpe_rotation_backtest(
        spark.createDataFrame(risk, "symbol string, trade_date date, bar_index int, rolling_sharpe double"),
        spark.createDataFrame(monthly, "symbol string, month date, monthly_return double"),
        held=1,
        warm_up=2,
    ).orderBy("month")


def test_rotation_holds_last_months_best_and_does_not_look_ahead(spark):
    got = [tuple(r) for r in rotation(spark, 3).collect()]
    # B is best in January; in February C has its two rows and wins, but has no bar in March.
    assert got == [(dt.date(2024, 2, 1), 1, 0.2, 1.2), (dt.date(2024, 3, 1), 1, 0.0, 1.2)]
    assert [tuple(r) for r in rotation(spark, 2).collect()] == got[:1]


def series(spark, returns, symbol="S"):
    dates = trading_days(dt.date(2023, 1, 2), len(returns))
    return spark.createDataFrame([("symbol", symbol, d, r) for d, r in zip(dates, returns, strict=True)], "scope string, symbol string, trade_date date, ret double")


def test_tail_risk_takes_exact_places(spark):
    # 40 returns: the 5% place is the second lowest, the 1% place the lowest.
    got = tail_risk.tail_risk_report(series(spark, [0.01] * 37 + [-0.3, -0.1, -0.1])).first()
    assert (got.n_returns, got.var_95, got.var_99) == (40, 0.1, 0.3)
    assert (got.es_95, got.es_99) == (pytest.approx(0.2), 0.3)
    one = tail_risk.tail_risk_report(series(spark, [0.02])).first()
    assert (one.n_returns, one.var_95, one.var_99, one.es_95, one.es_99) == (1, -0.02, -0.02, -0.02, -0.02)
    # A third of 0.3 three times over is not 0.3 in doubles; the shortfall still is no less than the value at risk.
    same = tail_risk.tail_risk_report(series(spark, [-0.1] * 60)).first()
    assert same.es_95 >= same.var_95 == 0.1


def test_returns_below_the_forecast_are_exceptions(spark):
    # With four earlier returns the forecast is minus the lowest of them.
    got = tail_risk.var_backtest(series(spark, [0.0, -0.1, 0.0, 0.0, -0.1, -0.15, -0.3]), days=4).first()
    assert (got.year, got.n_forecasts, got.n_exceptions, got.zone) == (2023, 3, 2, "Green")
    assert got.worst_excess == pytest.approx(0.15)


def delivery(revision, hour, close, volume=5.5, day=DAY, high=9.0):
    return (revision, 1, "S", day, None, high, float("nan"), close, volume, dt.datetime(2024, 1, 2, hour))


# Invented deliveries: a repeat, an unusable one, two at one moment, and a return to an earlier price.
DELIVERIES = [delivery(1, 1, 3.0), delivery(1, 1, 3.0), delivery(2, 2, 3.0, 5.9), delivery(3, 3, None), delivery(5, 4, 4.0), delivery(4, 4, 8.0), delivery(6, 5, 3.0)]


def test_versions_of_a_bar(spark):
    rows = revisions.bar_versions(spark.createDataFrame(DELIVERIES, schemas.BAR_REVISIONS).repartition(3)).orderBy("version").collect()
    assert [(r.version, r.close, r.volume, r.revision_id, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in rows] == [
        (1, 3.0, 5, 1, 1, 4),
        (2, 4.0, 5, 5, 4, 5),
        (3, 3.0, 5, 6, 5, None),
    ]
    table = spark.createDataFrame(DELIVERIES, schemas.BAR_REVISIONS)
    for hour in range(7):
        moment = dt.datetime(2024, 1, 2, hour)
        now = [(r.close, r.volume) for r in revisions.bars_as_of(revisions.bar_versions(table), moment).collect()]
        latest = revisions.latest_usable_revisions(table.where(F.col("ingested_at") <= moment))
        assert now == [(r.close, r.volume) for r in latest.collect()]


def test_only_changed_partitions_of_a_table_are_written(spark, scratch):
    def files():
        return {f for f in spark.read.parquet(f"{scratch}/t").inputFiles()}

    other = DAY + dt.timedelta(days=1)
    first = revisions.bar_versions(spark.createDataFrame([*DELIVERIES, delivery(9, 1, 7.0, day=other)], schemas.BAR_REVISIONS))
    more = revisions.bar_versions(spark.createDataFrame([*DELIVERIES, delivery(9, 1, 7.0, day=other), delivery(10, 2, 7.5, day=other)], schemas.BAR_REVISIONS))
    fewer = first.where(F.col("trade_date") == other)
    assert update_partitions(first, f"{scratch}/t", "trade_date").count() == 4
    before = files()
    assert update_partitions(first, f"{scratch}/t", "trade_date").count() == 4 and files() == before
    assert update_partitions(more, f"{scratch}/t", "trade_date").count() == 5
    assert {f for f in before if str(DAY) in f} == {f for f in files() if str(DAY) in f}
    assert update_partitions(fewer, f"{scratch}/t", "trade_date").count() == 1


def test_candles_of_a_week_over_two_months(spark):
    rows = [("S", dt.date(2024, 1, 31), None, 6.0, 0.0, 5.0, 10), ("S", dt.date(2024, 2, 1), 4.0, 7.0, 3.0, 5.5, 20), ("S", dt.date(2024, 2, 1), 4.5, 7.0, 3.0, 5.0, 30)]
    got = {(r.period, str(r.period_start)): tuple(r)[3:] for r in summaries.price_candles(clean_frame(spark, rows)).collect()}
    assert got == {
        ("week", "2024-01-29"): (4.5, 7.0, 3.0, 5.5, 60, 3),
        ("month", "2024-01-01"): (None, 6.0, 5.0, 5.0, 10, 1),
        ("month", "2024-02-01"): (4.5, 7.0, 3.0, 5.5, 50, 2),
        ("year", "2024-01-01"): (4.5, 7.0, 3.0, 5.5, 60, 3),
    }


def test_horizons_start_at_the_last_close_before_them(spark):
    def bar(symbol, year, month, day, close):
        return (symbol, dt.date(year, month, day), close, close, close, close, 1)

    rows = [bar("A", 2023, 2, 20, 10.0), bar("A", 2024, 1, 5, 20.0), bar("A", 2024, 3, 31, 40.0), bar("B", 2024, 2, 29, 10.0), bar("B", 2024, 3, 1, 30.0)]
    got = {(r.symbol, r.horizon): (str(r.start_date), r.total_return, r.annualized_return, r.rank) for r in summaries.performance_summary(clean_frame(spark, rows)).collect()}
    assert got[("A", "1M")] == ("2024-01-05", 1.0, None, 2)
    assert got[("B", "1M")] == ("2024-02-29", 2.0, None, 1)
    assert got[("A", "YTD")] == ("2023-02-20", 3.0, None, 1)
    assert got[("A", "1Y")] == ("2023-02-20", 3.0, 3.0, 1)
    assert ("B", "YTD") not in got and ("A", "3Y") not in got


def test_volume_profile_by_weekday(spark):
    bars = [("S", dt.date(2024, 1, d), 1.0, 1.0, 1.0, 1.0, v) for d, v in ((1, 10), (8, 20), (15, 60), (15, 70), (6, 5))]
    got = {r.weekday: (r.n_bars, r.mean_volume, r.median_volume) for r in distribution.symbol_volume_profile(clean_frame(spark, bars)).collect()}
    assert got == {1: (4, 40.0, 40.0), 6: (1, 5.0, 5.0)}


def test_sector_ranks_and_benchmark(spark):
    daily = [(dt.date(2024, 1, 2), "X", 0.1), (dt.date(2024, 1, 3), "X", 0.1), (dt.date(2024, 1, 3), "Y", 0.2), (dt.date(2024, 1, 3), "Z", None), (dt.date(2024, 2, 1), "X", -0.1)]
    got = portfolio.sector_rotation(spark.createDataFrame(daily, "trade_date date, sector string, avg_daily_return double")).collect()
    assert {(r.month.month, r.sector): (r.n_days, r.sector_return, r.rank) for r in got} == {
        (1, "X"): (2, 0.2, 1), (1, "Y"): (1, 0.2, 1), (1, "Z"): (1, None, None), (2, "X"): (1, -0.1, 1)
    }
    one, two = days(2)
    bars = clean_frame(spark, [("A", one, 10.0, 11.0, 10.0, 11.0, 1), ("A", two, 10.0, 10.0, 9.0, 9.0, 1), ("B", one, 10.0, 13.0, 10.0, 13.0, 1)])
    rows = portfolio.benchmark_comparison(bars).orderBy("trade_date").collect()
    assert [r.benchmark_index for r in rows] == pytest.approx([110.0, 100.0])
    assert [r.portfolio_index for r in rows] == pytest.approx([120.0, 110.0])
    assert rows[0].tracking_error is None and rows[1].tracking_error == pytest.approx(0.1 / 2**0.5 * 252**0.5)
    assert [r.trade_date for r in portfolio.benchmark_comparison(bars, "B").collect()] == [one]

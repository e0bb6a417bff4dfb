"""Technical indicators: golden values, warm-up rules, ties and the plan shape."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import closes_frame
from tickframe.operators.indicators import technical_indicators, with_custom_indicators
from tickframe.functions import last_n

# Twenty consecutive closes, oldest first; the last row's indicators are known.
GOLDEN_CLOSES = [
    210.14, 211.21, 212.50, 213.32, 205.35, 198.89, 198.51, 196.25, 197.49, 198.53,
    210.79, 212.93, 212.33, 211.45, 211.26, 208.78, 206.86, 202.09, 201.36, 195.27,
]


def _rows(df):
    return df.orderBy("trade_date").collect()


def test_golden_last_row(spark):
    # Ten earlier closes so the 14-change RSI frame is full and ma_20 covers exactly the twenty.
    closes = [200.0] * 10 + GOLDEN_CLOSES
    last = _rows(technical_indicators(closes_frame(spark, "AAPL", closes)))[-1]
    assert math.isclose(last["ma_20"], 205.7655, rel_tol=1e-9)
    assert math.isclose(last["rsi"], 45.10546241211469, rel_tol=1e-9)
    assert last["ma_signal"] == "SELL"
    assert last["rsi_signal"] == "NEUTRAL"


def test_warm_up_rows(spark):
    rows = _rows(technical_indicators(closes_frame(spark, "W", [10.0, 11.0, 10.5, 10.5])))
    assert [r["ma_20"] for r in rows] == [10.0, 10.5, 10.5, 10.5]
    assert rows[0]["price_change_1d"] is None
    assert [r["price_change_1d"] for r in rows[1:]] == [1.0, -0.5, 0.0]
    assert [r["avg_gain_14"] for r in rows] == pytest.approx([0.0, 0.5, 1 / 3, 0.25])
    assert [r["avg_loss_14"] for r in rows] == pytest.approx([0.0, 0.0, 1 / 6, 0.125])
    assert [r["rsi"] for r in rows] == pytest.approx([100.0, 100.0, 200 / 3, 200 / 3])
    assert [r["ma_signal"] for r in rows] == ["HOLD", "BUY", "HOLD", "HOLD"]
    assert [r["rsi_signal"] for r in rows] == ["OVERBOUGHT", "OVERBOUGHT", "NEUTRAL", "NEUTRAL"]
    assert {r["trend_signal"] for r in rows} == {"SIDEWAYS"}


def test_flat_day_has_positive_zero_gain_and_loss(spark):
    rows = _rows(technical_indicators(closes_frame(spark, "F", [5.0, 5.0, 5.0])))
    for r in rows:
        assert math.copysign(1.0, r["price_gain"]) == 1.0
        assert math.copysign(1.0, r["price_loss"]) == 1.0


def test_falling_series(spark):
    rows = _rows(technical_indicators(closes_frame(spark, "D", [100.0 - i for i in range(30)])))
    assert all(r["rsi"] == 0.0 for r in rows[1:])
    assert all(r["rsi_signal"] == "OVERSOLD" for r in rows[1:])
    assert rows[20]["trend_signal"] == "DOWNTREND"
    assert all(r["trend_signal"] == "SIDEWAYS" for r in rows[:20])


def test_tie_within_tolerance_is_hold(spark):
    rows = _rows(technical_indicators(closes_frame(spark, "T", [0.1, 0.1, 0.1])))
    assert rows[2]["ma_signal"] == "HOLD"


def test_rsi_bounds_are_neutral(spark):
    # A gain of 3 and a loss of 7 give RSI exactly 30; a loss of 3 and a gain of 7 give 70.
    low = _rows(technical_indicators(closes_frame(spark, "L", [10.0, 13.0, 6.0])))[-1]
    high = _rows(technical_indicators(closes_frame(spark, "H", [10.0, 7.0, 14.0])))[-1]
    assert low["rsi"] == pytest.approx(30.0) and low["rsi_signal"] == "NEUTRAL"
    assert high["rsi"] == pytest.approx(70.0) and high["rsi_signal"] == "NEUTRAL"


def test_rsi_stays_in_range_and_input_order_does_not_matter(spark):
    rnd = random.Random(7)
    closes = [100.0]
    for _ in range(199):
        closes.append(round(closes[-1] * (1 + rnd.uniform(-0.03, 0.03)), 2))
    a = closes_frame(spark, "A", closes)
    b = closes_frame(spark, "B", list(reversed(closes)))
    both = a.unionByName(b)
    tech = technical_indicators(both)
    assert tech.where((F.col("rsi") < 0) | (F.col("rsi") > 100)).count() == 0
    shuffled = technical_indicators(both.repartition(7).orderBy(F.rand(3)))
    key = ["symbol", "trade_date"]
    assert sorted(map(tuple, tech.orderBy(key).collect())) == sorted(map(tuple, shuffled.orderBy(key).collect()))
    # Symbols do not affect each other.
    alone = technical_indicators(a).orderBy("trade_date").collect()
    assert alone == tech.where(F.col("symbol") == "A").orderBy("trade_date").collect()


def test_appending_later_bars_keeps_earlier_rows(spark):
    closes = [float(10 + (i * 7) % 5) for i in range(80)]
    short = technical_indicators(closes_frame(spark, "P", closes[:60])).orderBy("trade_date").collect()
    longer = technical_indicators(closes_frame(spark, "P", closes)).orderBy("trade_date").collect()[:60]
    assert short == longer


def test_one_exchange_and_no_python(spark):
    tech = technical_indicators(closes_frame(spark, "X", [1.0, 2.0, 3.0]))
    plan = tech._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_custom_indicator(spark):
    df = with_custom_indicators(
        technical_indicators(closes_frame(spark, "C", [1.0, 2.0, 3.0, 4.0])),
        {"ma_2": F.avg("close_price").over(last_n(2))},
    )
    assert [r["ma_2"] for r in df.orderBy("trade_date").collect()] == [1.0, 1.5, 2.5, 3.5]

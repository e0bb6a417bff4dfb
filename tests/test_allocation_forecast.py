"""Portfolio weights, return forecasts and the direction model on invented prices."""

import datetime as dt

import numpy as np
import pytest

from tests.builders import clean_frame, trading_days
from tickframe.operators import forecast
from tickframe.operators.indicators import technical_indicators


def bars(spark, returns, start=dt.date(2021, 1, 4)):
    """Clean bars from open-to-close returns by symbol; None leaves the day out."""
    rows = []
    for symbol, own in returns.items():
        for day, r in zip(trading_days(start, len(own)), own, strict=True):
            if r is not None:
                rows.append((symbol, day, 100.0, 200.0, 50.0, float(100 * (1 + r)), 10))
    return clean_frame(spark, rows)


def keep(table, name):
    return table


def test_fading_returns_are_recognised_and_others_get_their_mean(spark):
    draw = np.random.default_rng(7)
    turning, own = [0.02], draw.normal(0.001, 0.01, 700)
    for shock in draw.normal(0, 0.002, 699):
        turning.append(-0.8 * turning[-1] + shock)
    got = {(r.symbol, r.days_ahead): r for r in forecast.return_forecast(bars(spark, {"T": turning, "R": own, "ONE": [0.1]})).collect()}
    assert {symbol for symbol, _ in got} == {"T", "R"}
    next_day, second = got["T", 1], got["T", 2]
    assert next_day.model == "fading" and next_day.model_error < 0.7 * next_day.baseline_error
    assert next_day.forecast_return == pytest.approx(-0.8 * turning[-1], abs=2e-3)
    assert second.forecast_return == pytest.approx(0.64 * turning[-1], abs=2e-3)
    # The first year has no years before it, and the last day no day after it.
    assert next_day.n_measured == sum(day.year > 2021 for day in trading_days(dt.date(2021, 1, 4), 700)) - 1
    assert got["R", 5].forecast_return == pytest.approx(own.mean(), abs=1e-3)


def closes(spark, series):
    rows = []
    for symbol, prices in series.items():
        rows += [(symbol, day, p, p, p, p, 10) for day, p in zip(trading_days(dt.date(2022, 1, 3), len(prices)), prices, strict=True)]
    return technical_indicators(clean_frame(spark, rows), with_bar_index=True)


def test_direction_model_beats_the_baseline_where_prices_return(spark):
    draw = np.random.default_rng(3)
    # A price that jumps up and down around 100 mostly turns after each move.
    series = {f"S{k}": (100 + draw.normal(0, 3, 250)).tolist() for k in range(4)}
    got = forecast.next_day_direction(forecast.direction_rows(closes(spark, series))).collect()
    assert len(got) == 4 and {r.trade_date for r in got} == {trading_days(dt.date(2022, 1, 3), 250)[-1]}
    assert got[0].n_measured == 4 * 49 and got[0].accuracy > got[0].baseline_accuracy + 0.1
    for row in got:
        assert row.predicted_up == (series[row.symbol][-1] < 100 if abs(series[row.symbol][-1] - 100) > 2 else row.predicted_up)


def test_days_kept_for_measuring_are_not_learned_from(spark, monkeypatch):
    given = []
    fit = forecast.fit_direction
    monkeypatch.setattr(forecast, "fit_direction", lambda rows: given.append(rows.agg({"next_date": "max"}).first()[0]) or fit(rows))
    rows = forecast.direction_rows(closes(spark, {"A": [10.0 + i % 3 for i in range(100)]}))
    forecast.next_day_direction(rows)
    assert given == [trading_days(dt.date(2022, 1, 3), 100)[79]]
    assert forecast.next_day_direction(rows.where("false")).count() == 0

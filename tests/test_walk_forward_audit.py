"""Crossover lengths chosen on past years, and published signals against final ones, next to plain loops over invented prices."""

import datetime as dt
import math
import random

import pytest

from tests.builders import closes_frame, trading_days
from tickframe import schemas
from tickframe.operators.backtest import walk_forward_crossover
from tickframe.operators.signal_audit import published_signal_audit

START = dt.date(2024, 1, 1)


def mean(values):
    return sum(values) / len(values)


def crossover_by_hand(days, closes, lengths):
    pairs = [(f, s) for f in lengths for s in lengths if f < s]
    inside = {p: [mean(closes[max(0, i + 1 - p[0]) : i + 1]) - mean(closes[max(0, i + 1 - p[1]) : i + 1]) > 1e-9 for i in range(len(closes))] for p in pairs}

    def growth(rows, pair=None):
        return math.prod(closes[i] / closes[i - 1] for i in rows if i and (pair is None or inside[pair][i - 1]))

    found = []
    for year in sorted({d.year for d in days})[1:]:
        past = [i for i, d in enumerate(days) if d.year < year]
        own = [i for i, d in enumerate(days) if d.year == year]
        best = max(growth(past, p) for p in pairs)
        pair = min(p for p in pairs if growth(past, p) >= best * (1 - 1e-9))
        found.append((year, *pair, pytest.approx(growth(past, pair)), pytest.approx(growth(own, pair)), pytest.approx(growth(own))))
    return found


def test_lengths_are_chosen_on_past_years_only(spark):
    draw = random.Random(3)
    closes = [100.0]
    for _ in range(799):
        closes.append(round(closes[-1] * draw.uniform(0.96, 1.045), 2))
    days = trading_days(START, 800)
    bars = closes_frame(spark, "S", closes).unionByName(closes_frame(spark, "FLAT", [5.0] * 300)).unionByName(closes_frame(spark, "NEW", [5.0, 6.0]))
    lengths = (2, 5, 20, 50)
    got = walk_forward_crossover(bars, lengths).orderBy("symbol", "year").collect()
    assert [tuple(r)[1:] for r in got if r.symbol == "S"] == crossover_by_hand(days, closes, lengths)
    # Flat prices never enter: all pairs tie, and the smallest lengths win.  One year alone gives no row.
    assert [tuple(r) for r in got if r.symbol != "S"] == [("FLAT", 2025, 2, 5, 1.0, 1.0, 1.0)]
    early = closes_frame(spark, "S", closes[:500])
    whole_years = [tuple(r) for r in got if r.symbol == "S" and r.year < days[499].year]
    assert [tuple(r) for r in walk_forward_crossover(early, lengths).orderBy("year").collect()][: len(whole_years)] == whole_years


def signals_by_hand(closes):
    last, average = closes[-1], mean(closes[-20:])
    changes = [0.0, *(b - a for a, b in zip(closes, closes[1:]))][-14:]
    gain, loss = mean([max(c, 0.0) for c in changes]), mean([max(-c, 0.0) for c in changes])
    rsi = 100.0 if loss == 0 else 100 - 100 / (1 + gain / loss)
    moving = "BUY" if last - average > 1e-9 else "SELL" if last - average < -1e-9 else "HOLD"
    return moving, "OVERSOLD" if rsi < 30 - 1e-9 else "OVERBOUGHT" if rsi > 70 + 1e-9 else "NEUTRAL"


@pytest.mark.parametrize("staged", [0, 8, 45])
def test_published_signals_use_only_what_was_known(spark, staged):
    draw = random.Random(staged)
    days = trading_days(START, staged + 60)
    closes = [float(draw.randint(90, 110)) for _ in days]
    rows = []
    for day in days[staged:]:
        for _ in range(draw.choice([1, 1, 1, 2, 3])):
            hours = draw.choice([18, 18, 18, 30, 24 * 9, 24 * 70])
            at = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(hours=hours, minutes=len(rows))
            close = draw.choice([float(draw.randint(90, 110))] * 9 + [None])
            rows.append((len(rows), 1, "S", day, 1.0, 1.0, 1.0, close, 5.0, at))
    revisions = spark.createDataFrame([*rows, rows[3]], schemas.BAR_REVISIONS)

    def view(moment):
        known = {}
        for r in sorted(rows, key=lambda r: (r[9], r[0])):
            if r[7] is not None and (moment is None or r[9] < moment):
                known[r[3]] = r[7]
        return known

    expected = []
    final = view(None)
    for day in sorted(final):
        seen = view(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
        after = signals_by_hand(closes[:staged] + [final[d] for d in sorted(final) if d <= day])
        then = signals_by_hand(closes[:staged] + [seen[d] for d in sorted(seen) if d <= day]) if day in seen else (None, None)
        outcome = "late" if day not in seen else "same" if then == after else "changed"
        expected.append(("S", day, seen.get(day), final[day], then[0], after[0], then[1], after[1], outcome))
    # Clean bars from the first delivered day on do not count.
    got = published_signal_audit(closes_frame(spark, "S", closes), revisions).orderBy("trade_date").collect()
    assert [tuple(r) for r in got] == expected
    assert len({r.outcome for r in got}) == 3

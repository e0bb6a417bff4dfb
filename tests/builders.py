"""Small inputs built by the tests (invented prices, not market data)."""

import datetime as dt

from tickframe import schemas
from tickframe.operators.clean import with_bar_measures


def trading_days(start: dt.date, n: int):
    """n weekdays from ``start`` on."""
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def clean_frame(spark, rows):
    """Clean bars from (symbol, trade_date, open, high, low, close, volume) tuples."""
    full = [
        (d, o, h, lo, c, v, s, f"{s} Corp", "Technology", "Software")
        for (s, d, o, h, lo, c, v) in rows
    ]
    df = spark.createDataFrame(full, schemas.StructType(list(schemas.CLEAN_BARS.fields[:10])))
    return with_bar_measures(df).select(*schemas.CLEAN_COLUMNS)


def closes_frame(spark, symbol, closes, start=dt.date(2024, 1, 1), volume=1000):
    """Clean bars whose open, high and low equal the close."""
    days = trading_days(start, len(closes))
    return clean_frame(spark, [(symbol, d, c, c, c, c, volume) for d, c in zip(days, closes)])


def raw_frame(spark, rows):
    """Raw bars from (Date, Open, High, Low, Close, Volume, Symbol) tuples."""
    full = [(*r, f"{r[6]} Corp", "Technology", "Software") for r in rows]
    return spark.createDataFrame(full, schemas.RAW_BARS)

"""Exponential moving averages and MACD.

An EMA is a sequential recurrence (``ema = a*x + (1-a)*previous``), which no
built-in window aggregate expresses exactly.  Spark deals the bars by symbol and sorts
each partition.  Python then goes through it batch by batch and carries only the last
averages of the current symbol from one batch to the next, so a history of any length
takes no more memory than a short one.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's functions to Python workers by value, so workers need
# only numpy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MACD_SCHEMA = (
    "symbol string, trade_date date, close_price double, ema_12 double, ema_26 double, "
    "macd double, macd_signal double, macd_histogram double"
)
# Values that one matrix product takes a step over.
STRIDE = 64


def ema(values: np.ndarray, period: int, before: float | None = None) -> np.ndarray:
    """EMA with ``a = 2 / (period + 1)``, going on from the average ``before`` or seeded with the first value.

    Inside a stride every average is a fixed weighting of the values so far and of the
    average before the stride.
    """
    if before is None:
        return np.concatenate([values[:1], ema(values[1:], period, float(values[0]))]) if len(values) else values
    a = 2.0 / (period + 1.0)
    fading = (1.0 - a) ** np.arange(STRIDE + 1)
    apart = np.arange(STRIDE)[:, None] - np.arange(STRIDE)
    weights = np.where(apart >= 0, a * fading[np.maximum(apart, 0)], 0.0)
    strides = np.append(values, np.zeros(-len(values) % STRIDE)).reshape(-1, STRIDE) @ weights.T
    for stride in strides:
        stride += fading[1:] * before
        before = stride[-1]
    return strides.ravel()[: len(values)]


def _macd_batches(batches: Iterator[pd.DataFrame], fast: int, slow: int, signal: int) -> Iterator[pd.DataFrame]:
    """MACD columns for batches sorted by symbol and bar."""
    current, last = None, (None, None, None)
    for bars in batches:
        symbols, closes = bars["symbol"].to_numpy(), bars["close_price"].to_numpy()
        columns = np.empty((3, len(bars)))
        cuts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(bars)], strict=True):
            if start == stop:
                continue
            if symbols[start] != current:
                current, last = symbols[start], (None, None, None)
            own = columns[:, start:stop]
            own[0], own[1] = ema(closes[start:stop], fast, last[0]), ema(closes[start:stop], slow, last[1])
            own[2] = ema(own[0] - own[1], signal, last[2])
            last = tuple(own[:, -1])
        line = columns[0] - columns[1]
        yield bars.assign(ema_12=columns[0], ema_26=columns[1], macd=line, macd_signal=columns[2], macd_histogram=line - columns[2])


def macd(clean: DataFrame, fast=12, slow=26, signal=9) -> DataFrame:
    """Per symbol and bar: fast and slow EMAs of close, MACD, its signal line and histogram.

    Output columns keep the names ``ema_12``/``ema_26`` whatever the periods.  Bars of a
    symbol-day go by close; equal ones cannot change the result.
    """
    order = ["symbol", "trade_date", "close_price"]
    bars = clean.select(*order).repartition("symbol").sortWithinPartitions(*order)
    return bars.mapInPandas(lambda batches: _macd_batches(batches, fast, slow, signal), schema=MACD_SCHEMA)

"""Column builders shared by the operators.

Everything here returns a ``pyspark.sql.Column`` made of built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from tickframe.functions.columns import as_col, nan_to_null, ratio, usable_positive
from tickframe.functions.dates import days_seen, parse_iso_date, is_iso_date
from tickframe.functions.signals import (
    ma_signal,
    performance_category,
    risk_category,
    rsi_signal,
    trend_signal,
)
from tickframe.functions.windows import BAR_ORDER, PRICE_TIE_BREAK, SYMBOL_BARS, TIE_BREAK, BarWindow, bar_order, last_n, symbol_window

__all__ = [
    "as_col",
    "nan_to_null",
    "ratio",
    "usable_positive",
    "parse_iso_date",
    "is_iso_date",
    "days_seen",
    "ma_signal",
    "rsi_signal",
    "trend_signal",
    "risk_category",
    "performance_category",
    "BAR_ORDER",
    "PRICE_TIE_BREAK",
    "SYMBOL_BARS",
    "BarWindow",
    "TIE_BREAK",
    "bar_order",
    "last_n",
    "symbol_window",
]

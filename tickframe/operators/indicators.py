"""Per-symbol technical indicators over clean bars.

All indicators share one window: a symbol's bars ordered by trade date, then
close, then volume.  Frames count rows, not calendar days, and are shorter at
the start of a history instead of NULL.  Columns are added in a few layers
over the same window specification, so Spark plans one shuffle on ``symbol``,
one sort, and a couple of Window nodes for the whole table.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import SYMBOL_BARS, last_n, ma_signal, ratio, rsi_signal, trend_signal
from tickframe.functions.signals import DEFAULT_TOLERANCE


def with_moving_averages(df: DataFrame, periods=(5, 20, 50), price="close_price", win=SYMBOL_BARS) -> DataFrame:
    """Mean close over the last n rows for each period, as ``ma_<n>``."""
    return df.withColumns({f"ma_{n}": F.avg(price).over(win.last(n)) for n in periods})


def with_price_change(df: DataFrame, price="close_price", win=SYMBOL_BARS) -> DataFrame:
    """Change from the previous bar's close, absolute and as a fraction; NULL on the first bar."""
    prev = F.lag(price).over(win.spec())
    return (
        df.withColumn("_prev_close", prev)
        .withColumns(
            {
                "price_change_1d": F.col(price) - F.col("_prev_close"),
                "price_change_pct_1d": ratio(F.col(price) - F.col("_prev_close"), "_prev_close"),
            }
        )
        .drop("_prev_close")
    )


def with_rolling_volatility(df: DataFrame, n=20, returns="daily_return", name=None, win=SYMBOL_BARS) -> DataFrame:
    """Sample standard deviation of returns over the last n rows (NULL below two values)."""
    return df.withColumn(name or f"volatility_{n}d", F.stddev_samp(returns).over(win.last(n)))


def gain_loss(change="price_change_1d"):
    """Positive part of the change and size of its negative part; 0.0 (never -0.0) when flat or NULL."""
    d = F.col(change)
    return {
        "price_gain": F.when(d > 0, d).otherwise(F.lit(0.0)),
        "price_loss": F.when(d < 0, -d).otherwise(F.lit(0.0)),
    }


def rsi_from_means(avg_gain="avg_gain_14", avg_loss="avg_loss_14") -> Column:
    """Relative strength index from simple mean gain and loss: 100 when the mean loss is 0."""
    g, l_ = F.col(avg_gain), F.col(avg_loss)
    return F.when(l_ == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l_))


def with_rsi(df: DataFrame, n=14, win=SYMBOL_BARS) -> DataFrame:
    """Gain/loss split, their n-row simple means and the RSI."""
    return (
        df.withColumns(gain_loss())
        .withColumns(
            {
                f"avg_gain_{n}": F.avg("price_gain").over(win.last(n)),
                f"avg_loss_{n}": F.avg("price_loss").over(win.last(n)),
            }
        )
        .withColumn("rsi", rsi_from_means(f"avg_gain_{n}", f"avg_loss_{n}"))
    )


def with_signals(df: DataFrame, tolerance=DEFAULT_TOLERANCE, rsi_bounds=(30.0, 70.0)) -> DataFrame:
    """The three labels: moving-average signal, RSI signal and trend signal."""
    return df.withColumns(
        {
            "ma_signal": ma_signal("close_price", "ma_20", tolerance),
            "rsi_signal": rsi_signal("rsi", rsi_bounds[0], rsi_bounds[1], tolerance),
            "trend_signal": trend_signal("ma_5", "ma_20", "ma_50", tolerance),
        }
    )


def technical_indicators(
    clean: DataFrame, tolerance=DEFAULT_TOLERANCE, with_bar_index=False, win=SYMBOL_BARS, keep=()
) -> DataFrame:
    """The 27-column technical table: clean bars plus moving averages, momentum, volatility, RSI and signals.

    With ``with_bar_index`` a 28th column ``bar_index`` gives each row's
    1-based position in its symbol's bar order, computed in the same window
    pass, so rows that repeat a symbol-day can still be told apart by the
    position their indicators were computed at.  ``win`` says where frames
    are evaluated; ``keep`` names extra input columns to carry through.
    """
    out = clean
    if with_bar_index:
        out = out.withColumn("bar_index", F.row_number().over(win.spec()))
    out = with_moving_averages(out, win=win)
    out = with_price_change(out, win=win)
    out = with_rolling_volatility(out, 20, win=win)
    out = with_rsi(out, 14, win=win)
    out = with_signals(out, tolerance)
    return out.select(*schemas.TECHNICAL_COLUMNS, *(["bar_index"] if with_bar_index else []), *keep)


def with_custom_indicators(df: DataFrame, indicators: Mapping[str, Column]) -> DataFrame:
    """Add user-defined indicator columns.

    Each value is a Column, typically an aggregate or offset function over
    :func:`tickframe.functions.symbol_window` or :func:`tickframe.functions.last_n`,
    e.g. ``{"ma_10": F.avg("close_price").over(last_n(10))}``.
    """
    return df.withColumns(dict(indicators))


def rolling_risk(clean: DataFrame, n=252, periods_per_year=252, returns="daily_return", with_bar_index=False) -> DataFrame:
    """Trailing n-bar annualised return, volatility and Sharpe ratio per bar.

    ``with_bar_index`` adds each row's place in its symbol's bar order.
    """
    index = ["bar_index"] if with_bar_index else []
    frame = last_n(n)
    vol = F.stddev_samp(returns).over(frame) * F.sqrt(F.lit(float(periods_per_year)))
    ret = F.avg(returns).over(frame) * F.lit(float(periods_per_year))
    return (
        clean.select(
            "symbol",
            "trade_date",
            "close_price",
            "volume",
            F.count(returns).over(frame).alias("n_returns"),
            ret.alias("rolling_annualized_return"),
            vol.alias("rolling_annualized_volatility"),
            *(F.row_number().over(SYMBOL_BARS.spec()).alias(name) for name in index),
        )
        .withColumn(
            "rolling_sharpe",
            F.when(
                F.col("rolling_annualized_volatility") > 0,
                F.col("rolling_annualized_return") / F.col("rolling_annualized_volatility"),
            ).otherwise(F.lit(0.0)),
        )
        .select(
            "symbol",
            "trade_date",
            "close_price",
            "n_returns",
            "rolling_annualized_return",
            "rolling_annualized_volatility",
            "rolling_sharpe",
            *index,
        )
    )


def new_high_low_flags(clean: DataFrame, n=252) -> DataFrame:
    """Flag bars whose close is a trailing n-bar high or low (needs n bars of history)."""
    frame = last_n(n)
    enough = F.count(F.lit(1)).over(frame) >= n
    return clean.withColumns(
        {
            "is_new_high": enough & (F.col("close_price") >= F.max("close_price").over(frame)),
            "is_new_low": enough & (F.col("close_price") <= F.min("close_price").over(frame)),
        }
    )


def new_highs_lows(clean: DataFrame, n=252) -> DataFrame:
    """Per trading day: rows, and how many close at a new trailing n-bar high or low."""
    flagged = new_high_low_flags(clean, n)
    return flagged.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.count_if("is_new_high").alias("new_highs"),
        F.count_if("is_new_low").alias("new_lows"),
    )

"""Label columns: trading signals and risk/performance categories.

Signals compare doubles with a tolerance: a difference within ``tolerance``
counts as a tie, so prices that are equal in cents are not split by rounding
noise.  ``tolerance=0`` gives literal strict comparison.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.functions.columns import as_col

DEFAULT_TOLERANCE = 1e-9


def _gt(a, b, tol):
    return (as_col(a) - as_col(b)) > tol


def _lt(a, b, tol):
    return (as_col(a) - as_col(b)) < -tol


def ma_signal(close="close_price", ma="ma_20", tolerance=DEFAULT_TOLERANCE) -> Column:
    """'BUY' when close is above its moving average, 'SELL' below, else 'HOLD'."""
    return (
        F.when(_gt(close, ma, tolerance), F.lit("BUY"))
        .when(_lt(close, ma, tolerance), F.lit("SELL"))
        .otherwise(F.lit("HOLD"))
    )


def rsi_signal(rsi="rsi", lower=30.0, upper=70.0, tolerance=DEFAULT_TOLERANCE) -> Column:
    """'OVERSOLD' below ``lower``, 'OVERBOUGHT' above ``upper``, else 'NEUTRAL'."""
    return (
        F.when(_lt(rsi, F.lit(lower), tolerance), F.lit("OVERSOLD"))
        .when(_gt(rsi, F.lit(upper), tolerance), F.lit("OVERBOUGHT"))
        .otherwise(F.lit("NEUTRAL"))
    )


def trend_signal(fast="ma_5", mid="ma_20", slow="ma_50", tolerance=DEFAULT_TOLERANCE) -> Column:
    """'UPTREND' when fast > mid > slow, 'DOWNTREND' when fast < mid < slow, else 'SIDEWAYS'."""
    up = _gt(fast, mid, tolerance) & _gt(mid, slow, tolerance)
    down = _lt(fast, mid, tolerance) & _lt(mid, slow, tolerance)
    return (
        F.when(up, F.lit("UPTREND"))
        .when(down, F.lit("DOWNTREND"))
        .otherwise(F.lit("SIDEWAYS"))
    )


def risk_category(annualized_volatility="annualized_volatility", low=0.2, high=0.4) -> Column:
    """'Low Risk' below ``low``, 'Medium Risk' below ``high``, else (NULL too) 'High Risk'."""
    v = as_col(annualized_volatility)
    return (
        F.when(v < low, F.lit("Low Risk"))
        .when(v < high, F.lit("Medium Risk"))
        .otherwise(F.lit("High Risk"))
    )


def performance_category(annualized_return="annualized_return", high=0.15, average=0.05) -> Column:
    """'High Performer' above ``high``, 'Average Performer' above ``average``, else 'Underperformer'."""
    r = as_col(annualized_return)
    return (
        F.when(r > high, F.lit("High Performer"))
        .when(r > average, F.lit("Average Performer"))
        .otherwise(F.lit("Underperformer"))
    )

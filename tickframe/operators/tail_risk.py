"""Value at risk and expected shortfall from exact order statistics of daily returns.

A series is a symbol's returns, or those of the equal-weight portfolio.  A series is
no longer than its symbol's history, so sorting one stays small however many there are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["scope", "symbol"]


def return_series(clean: DataFrame, portfolio: DataFrame) -> DataFrame:
    """``scope``, ``symbol``, ``trade_date`` and ``ret``: every return of each symbol and of the portfolio."""
    symbols = clean.select(F.lit("symbol").alias("scope"), "symbol", "trade_date", F.col("daily_return").alias("ret"))
    whole = portfolio.select(
        F.lit("portfolio").alias("scope"), F.lit(None).cast("string").alias("symbol"), "trade_date", F.col("avg_daily_return").alias("ret")
    )
    return symbols.unionByName(whole).where("ret IS NOT NULL")


def tail_place(count: Column, one_in: int) -> Column:
    """The place, from 1, of the return that one in ``one_in`` is no better than; nothing is interpolated."""
    return F.ceil(count / one_in)


def tail_risk_report(series: DataFrame) -> DataFrame:
    """Per series, the losses that one day in 20 and one in 100 reaches, and the mean loss of those days.

    Equal returns keep their places, so the answer does not depend on their order.
    """
    own = Window.partitionBy(*SERIES)
    ranked = series.withColumns({"place": F.row_number().over(own.orderBy("ret")), "n": F.count(F.lit(1)).over(own)})

    def at_risk(one_in: int) -> Column:
        return -F.max(F.when(F.col("place") == tail_place(F.col("n"), one_in), F.col("ret")))

    def shortfall(one_in: int) -> Column:
        mean = -F.avg(F.when(F.col("place") <= tail_place(F.col("n"), one_in), F.col("ret")))
        # Rounding can put the mean of equal returns below them.
        return F.greatest(mean, at_risk(one_in))

    return ranked.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_returns"),
        at_risk(20).alias("var_95"),
        at_risk(100).alias("var_99"),
        shortfall(20).alias("es_95"),
        shortfall(100).alias("es_99"),
    )


def var_backtest(series: DataFrame, days=250, one_in=100) -> DataFrame:
    """Per series and year, how often the return fell below the value at risk of the ``days`` returns before it.

    Returns of one symbol on one date count as their mean.  ``zone`` is the traffic
    light that regulators show: up to 4 exceptions are green, up to 9 yellow.
    """
    daily = series.groupBy(*SERIES, "trade_date").agg(F.avg("ret").alias("ret"))
    before = Window.partitionBy(*SERIES).orderBy("trade_date").rowsBetween(-days, -1)
    window = F.collect_list("ret").over(before)
    place = -(-days // one_in)
    forecast = daily.withColumn("window", window).where(F.size("window") == days)
    forecast = forecast.withColumn("var_99", -F.sort_array("window")[place - 1])
    excess = -F.col("ret") - F.col("var_99")
    years = forecast.groupBy(*SERIES, F.year("trade_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.count_if(excess > 1e-9).alias("n_exceptions"),
        F.max(F.when(excess > 1e-9, excess)).alias("worst_excess"),
    )
    zone = F.when(F.col("n_exceptions") <= 4, "Green").when(F.col("n_exceptions") <= 9, "Yellow").otherwise("Red")
    return years.withColumn("zone", zone)

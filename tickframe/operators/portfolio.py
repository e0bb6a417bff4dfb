"""Equal-weight daily portfolio and market-breadth series.

Daily tables aggregate the per-symbol technical rows by trade date.  Spark
runs each as a partial aggregation before the shuffle, so the shuffle carries
one row per date per task.  Running measures (cumulative return, index, peak)
then need a single ordered pass over the dates; that pass happens after the
aggregation, over one row per trading day, whose number is fixed by the
calendar (about 252 a year) and does not grow with the number of symbols.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe import schemas

def _date_running():
    """All dates up to and including the current one, in date order."""
    return Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def portfolio_daily(technical: DataFrame) -> DataFrame:
    """Per date: mean close, total volume, mean and sample deviation of returns, row count, mean RSI."""
    return technical.groupBy("trade_date").agg(
        F.avg("close_price").alias("avg_portfolio_price"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.stddev_samp("daily_return").alias("portfolio_volatility"),
        F.count(F.lit(1)).alias("active_stocks"),
        F.avg("rsi").alias("avg_rsi"),
    )


def daily_mean_return(bars: DataFrame) -> DataFrame:
    """Per date: the equal-weight mean of the bars' daily returns (the portfolio's daily return)."""
    return bars.groupBy("trade_date").agg(F.avg("daily_return").alias("avg_daily_return"))


def with_cumulative_return(daily: DataFrame, returns="avg_daily_return", base=100.0) -> DataFrame:
    """Running sum of daily mean returns (added, not compounded) and the index ``base * (1 + sum)``."""
    return daily.withColumn("cumulative_return", F.sum(returns).over(_date_running())).withColumn(
        "portfolio_value_normalized", F.lit(base) * (F.lit(1.0) + F.col("cumulative_return"))
    )


def portfolio_performance(technical: DataFrame, base=100.0) -> DataFrame:
    """The 9-column portfolio_performance table."""
    return with_cumulative_return(portfolio_daily(technical), base=base).select(*schemas.PORTFOLIO_COLUMNS)


def market_summary(technical: DataFrame) -> DataFrame:
    """The 9-column daily_market_summary table: market averages and signal breadth per date."""
    return technical.groupBy("trade_date").agg(
        F.avg("close_price").alias("market_avg_price"),
        F.avg("volume").alias("market_avg_volume"),
        F.avg("rsi").alias("market_avg_rsi"),
        F.count(F.lit(1)).alias("stocks_traded"),
        F.count_if(F.col("ma_signal") == "BUY").alias("buy_signals"),
        F.count_if(F.col("ma_signal") == "SELL").alias("sell_signals"),
        F.count_if(F.col("rsi_signal") == "OVERSOLD").alias("oversold_count"),
        F.count_if(F.col("rsi_signal") == "OVERBOUGHT").alias("overbought_count"),
    )


def sector_daily_performance(clean: DataFrame) -> DataFrame:
    """Per date and sector: rows, mean close, mean and deviation of returns, total volume."""
    return clean.groupBy("trade_date", "sector").agg(
        F.count(F.lit(1)).alias("active_stocks"),
        F.avg("close_price").alias("avg_close"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.stddev_samp("daily_return").alias("return_volatility"),
        F.sum("volume").cast("bigint").alias("total_volume"),
    )


def sector_signal_breadth(technical: DataFrame) -> DataFrame:
    """Per date and sector: rows and counts of each buy/sell, RSI and trend label."""
    return technical.groupBy("trade_date", "sector").agg(
        F.count(F.lit(1)).alias("stocks_traded"),
        F.count_if(F.col("ma_signal") == "BUY").alias("buy_signals"),
        F.count_if(F.col("ma_signal") == "SELL").alias("sell_signals"),
        F.count_if(F.col("rsi_signal") == "OVERSOLD").alias("oversold_count"),
        F.count_if(F.col("rsi_signal") == "OVERBOUGHT").alias("overbought_count"),
        F.count_if(F.col("trend_signal") == "UPTREND").alias("uptrend_count"),
        F.count_if(F.col("trend_signal") == "DOWNTREND").alias("downtrend_count"),
    )


def advance_decline(technical: DataFrame) -> DataFrame:
    """Per date: rows up, down, unchanged and without a prior close; their ratio and net."""
    d = F.col("price_change_1d")
    return (
        technical.groupBy("trade_date")
        .agg(
            F.count_if(d > 0).alias("advancers"),
            F.count_if(d < 0).alias("decliners"),
            F.count_if(d == 0).alias("unchanged"),
            F.count_if(d.isNull()).alias("no_prior"),
        )
        .withColumn(
            "advance_decline_ratio",
            F.when(F.col("decliners") > 0, F.col("advancers") / F.col("decliners")),
        )
        .withColumn("net_advances", F.col("advancers") - F.col("decliners"))
    )


def portfolio_drawdown(portfolio: DataFrame) -> DataFrame:
    """Drawdown of the portfolio index from its running peak."""
    v = F.col("portfolio_value_normalized")
    peak = F.max(v).over(_date_running())
    return (
        portfolio.select("trade_date", "portfolio_value_normalized")
        .withColumn("running_peak", peak)
        .withColumn(
            "drawdown",
            F.when(F.col("running_peak") > 0, F.lit(1.0) - v / F.col("running_peak")),
        )
        .withColumn("is_new_peak", F.coalesce(v == F.col("running_peak"), F.lit(False)))
    )


def compounded_portfolio_index(portfolio: DataFrame, base=100.0) -> DataFrame:
    """Index compounding the daily mean returns, next to the summed index.

    The running product of ``1 + r`` is ``exp`` of a running sum of logarithms of
    the factors' sizes; the number of negative factors gives its sign, and a zero
    factor makes it zero from then on.  NULL returns count as a factor of 1.
    """
    factor = F.coalesce(1 + F.col("avg_daily_return"), F.lit(1.0))
    log_size = F.sum(F.when(factor != 0, F.log(F.abs(factor))).otherwise(0.0)).over(_date_running())
    flips = F.count_if(factor < 0).over(_date_running())
    sign = F.when(F.count_if(factor == 0).over(_date_running()) > 0, 0.0).when(flips % 2 == 1, -1.0).otherwise(1.0)
    return portfolio.select(
        "trade_date",
        "avg_daily_return",
        (F.lit(base) * sign * F.exp(log_size)).alias("compounded_index"),
        F.col("portfolio_value_normalized").alias("summed_index"),
    )


def sector_rotation(sector_daily: DataFrame) -> DataFrame:
    """Per month and sector: trading days, summed equal-weight return and its rank among the month's sectors."""
    monthly = sector_daily.groupBy(F.trunc("trade_date", "month").alias("month"), "sector").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("avg_daily_return").alias("sector_return")
    )
    place = F.rank().over(Window.partitionBy("month").orderBy(F.desc_nulls_last("sector_return")))
    return monthly.withColumn("rank", F.when(F.col("sector_return").isNotNull(), place))


def longest_history(clean: DataFrame) -> DataFrame:
    """The one symbol with the most trade dates, the smallest of several."""
    days = clean.groupBy("symbol").agg(F.count_distinct("trade_date").alias("days"))
    return days.orderBy(F.desc("days"), "symbol").limit(1).select("symbol")


def benchmark_comparison(clean: DataFrame, benchmark: str | None = None, base=100.0, periods_per_year=252) -> DataFrame:
    """The equal-weight portfolio next to a benchmark symbol, per date on which the benchmark has a return.

    Returns are added, not compounded, and both indices start on the same date.  The
    benchmark is the symbol with the longest history unless one is named.
    """
    own = clean.where(F.col("symbol") == benchmark) if benchmark else clean.join(longest_history(clean), "symbol", "left_semi")
    own = own.where("daily_return IS NOT NULL").groupBy("trade_date").agg(F.avg("daily_return").alias("benchmark_return"))
    both = own.join(daily_mean_return(clean).withColumnRenamed("avg_daily_return", "portfolio_return"), "trade_date")
    active = F.col("portfolio_return") - F.col("benchmark_return")
    last_year = Window.orderBy("trade_date").rowsBetween(1 - periods_per_year, Window.currentRow)
    return both.select(
        "trade_date",
        "portfolio_return",
        "benchmark_return",
        (base * (1 + F.sum("portfolio_return").over(_date_running()))).alias("portfolio_index"),
        (base * (1 + F.sum("benchmark_return").over(_date_running()))).alias("benchmark_index"),
        active.alias("active_return"),
        (F.stddev_samp(active).over(last_year) * F.sqrt(F.lit(float(periods_per_year)))).alias("tracking_error"),
    )

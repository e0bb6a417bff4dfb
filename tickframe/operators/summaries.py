"""Longer periods: weekly, monthly and yearly candles, and returns over the usual report horizons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import usable_positive

PERIODS = ("week", "month", "year")
# Months back from the report date, and the years to annualise over.
HORIZONS = {"1M": (1, None), "3M": (3, None), "6M": (6, None), "1Y": (12, 1), "3Y": (36, 3), "5Y": (60, 5), "10Y": (120, 10)}
YEAR_TO_DATE = "YTD"


def price_candles(clean: DataFrame, periods=PERIODS) -> DataFrame:
    """Per symbol and calendar period: first open, highest and lowest price, last close, total volume and bars.

    Prices that are NULL, NaN or not positive do not count.  Where a date repeats, its
    highest open or close is taken.  A symbol's bars are brought together once and reduced to
    one row per day; with one row per day, plain numbers tell the first open and the last close.
    """
    starts = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("trade_date", p).alias("period_start")) for p in periods))
    prices = {name: F.when(usable_positive(name), F.col(name)) for name in ("open_price", "high_price", "low_price", "close_price")}
    bars = clean.select("symbol", "trade_date", "volume", *(price.alias(name) for name, price in prices.items()))
    days = bars.repartition("symbol").groupBy("symbol", "trade_date").agg(
        F.max("open_price").alias("open_price"),
        F.max(F.greatest(*prices)).alias("high_price"),
        F.min(F.least(*prices)).alias("low_price"),
        F.max("close_price").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
    )
    return days.select("*", F.inline(starts)).groupBy("symbol", "period", "period_start").agg(
        F.min_by("open_price", F.when(F.col("open_price").isNotNull(), F.col("trade_date"))).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "trade_date").alias("close_price"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.sum("n_bars").alias("n_bars"),
    )


def performance_summary(clean: DataFrame) -> DataFrame:
    """Per symbol and horizon: the price return up to the latest market day, annualised from one year on, and its rank.

    A horizon starts at the symbol's last close up to its first day; a symbol needs bars
    on both sides of that day.
    """
    report = clean.agg(F.max("trade_date")).scalar()
    starts = {name: (F.add_months(report, -months), years) for name, (months, years) in HORIZONS.items()}
    starts[YEAR_TO_DATE] = (F.date_sub(F.trunc(report, "year"), 1), None)
    bars = clean.select("symbol", "trade_date", "close_price", *(start.alias(f"start_{name}") for name, (start, _) in starts.items()))
    bar = F.struct("trade_date", "close_price")
    found = bars.groupBy("symbol").agg(
        F.max(bar).alias("end"), *(F.max(F.when(F.col("trade_date") <= F.col(f"start_{name}"), bar)).alias(name) for name in starts),
        *(F.max(f"start_{name}").alias(f"start_{name}") for name in starts),
    )
    horizons = F.array(
        *(
            F.struct(F.lit(name).alias("horizon"), F.col(name).alias("begin"), F.col(f"start_{name}").alias("start"), F.lit(years).cast("double").alias("years"))
            for name, (_, years) in starts.items()
        )
    )
    rows = found.select("symbol", "end", F.inline(horizons)).where(F.col("begin").isNotNull() & (F.col("end.trade_date") > F.col("start")))
    total = F.col("end.close_price") / F.col("begin.close_price") - 1
    return rows.select(
        "symbol",
        "horizon",
        F.col("begin.trade_date").alias("start_date"),
        F.col("end.trade_date").alias("end_date"),
        total.alias("total_return"),
        (F.pow(1 + total, 1 / F.col("years")) - 1).alias("annualized_return"),
    ).withColumn("rank", F.rank().over(Window.partitionBy("horizon").orderBy(F.desc("total_return"))).cast("bigint"))

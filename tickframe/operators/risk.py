"""Per-symbol risk and return table and the reports built on it.

One grouped aggregation over clean bars (partial aggregation before the
shuffle, so a very large symbol or sector costs one partial row per task),
then row-level formulas: annualisation over a 252-day year, Sharpe ratio
without a risk-free rate, and risk and performance labels with strict bounds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import performance_category, ratio, risk_category


def symbol_risk_stats(clean: DataFrame, returns="daily_return", keep=()) -> DataFrame:
    """Per symbol: mean and sample deviation of returns, close range, mean volume and latest close.

    ``current_price`` is the close on the symbol's latest trade date (the
    highest close if that date repeats), independent of row order.
    """
    latest = F.max(F.struct("trade_date", "close_price"))
    return clean.groupBy("symbol").agg(
        *[F.min(c).alias(c) for c in keep],
        F.min("company_name").alias("company_name"),
        F.min("sector").alias("sector"),
        F.avg(returns).alias("avg_daily_return"),
        F.stddev_samp(returns).alias("volatility"),
        F.min("close_price").alias("min_price_period"),
        F.max("close_price").alias("max_price_period"),
        F.avg("volume").alias("avg_daily_volume"),
        latest.getField("close_price").alias("current_price"),
    )


def with_risk_measures(stats: DataFrame, periods_per_year=252) -> DataFrame:
    """Annualised return and volatility, Sharpe ratio, period price range and the two labels."""
    ann_ret = F.col("avg_daily_return") * F.lit(float(periods_per_year))
    ann_vol = F.col("volatility") * F.sqrt(F.lit(float(periods_per_year)))
    return (
        stats.withColumns({"annualized_return": ann_ret, "annualized_volatility": ann_vol})
        .withColumn(
            "sharpe_ratio",
            F.when(
                F.col("annualized_volatility") > 0,
                F.col("annualized_return") / F.col("annualized_volatility"),
            ).otherwise(F.lit(0.0)),
        )
        .withColumn(
            "price_range_pct",
            ratio(F.col("max_price_period") - F.col("min_price_period"), "min_price_period"),
        )
        .withColumns(
            {
                "risk_category": risk_category("annualized_volatility"),
                "performance_category": performance_category("annualized_return"),
            }
        )
    )


def risk_metrics(clean: DataFrame, returns="daily_return", periods_per_year=252, keep=()) -> DataFrame:
    """The 15-column risk_metrics table over each symbol's whole clean history.

    ``returns`` picks the return column: open-to-close ``daily_return`` by
    default, or ``price_change_pct_1d`` of the technical table for
    close-to-close returns.  ``keep`` adds per-symbol columns of the bars
    (their least value), e.g. ``("industry",)``.
    """
    return with_risk_measures(symbol_risk_stats(clean, returns, keep), periods_per_year).select(
        *schemas.RISK_COLUMNS, *keep
    )


def risk_performance_matrix(risk: DataFrame) -> DataFrame:
    """Symbols per (risk category, performance category) and their share of all symbols."""
    counts = risk.groupBy("risk_category", "performance_category").agg(
        F.count(F.lit(1)).alias("n_symbols")
    )
    # The grouped table has at most 3 x 3 rows, so the global total is a tiny window.
    total = F.sum("n_symbols").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n_symbols") / total)


def industry_risk_summary(risk: DataFrame, industries: DataFrame | None = None) -> DataFrame:
    """Per sector, industry and risk category: symbols, mean annualised figures and high performers.

    The industry comes from ``risk`` itself (``risk_metrics(..., keep=("industry",))``)
    or, when given, from a per-symbol ``industries`` table.
    """
    if industries is not None:
        risk = risk.join(industries, "symbol", "left")
    return (
        risk.groupBy("sector", "industry", "risk_category")
        .agg(
            F.count(F.lit(1)).alias("n_symbols"),
            F.avg("annualized_return").alias("avg_annualized_return"),
            F.avg("annualized_volatility").alias("avg_annualized_volatility"),
            F.avg("sharpe_ratio").alias("avg_sharpe_ratio"),
            F.count_if(F.col("performance_category") == "High Performer").alias("n_high_performers"),
        )
    )


def top_performers(risk: DataFrame, k=10) -> DataFrame:
    """The k symbols with the highest annualised return (NULLs last, ties by symbol)."""
    order = [F.col("annualized_return").desc_nulls_last(), F.col("symbol").asc()]
    return (
        risk.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "symbol", "annualized_return", "annualized_volatility", "sharpe_ratio", "risk_category")
    )

"""Small report tables: top-k views, latest rows, coverage and profiles.

Top-k views sort globally and keep k rows; Spark plans them as
``TakeOrderedAndProject``, which keeps only k rows per task before merging.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import parse_iso_date


def _top_k(df: DataFrame, order, k: int, columns) -> DataFrame:
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", *columns)
    )


def _latest_first() -> list:
    return [F.col("trade_date").desc(), F.col("symbol").asc(), F.col("close_price").desc()]


def latest_rows(bars: DataFrame, k=5) -> DataFrame:
    """The k most recent bars across symbols (date desc, symbol, close desc)."""
    return bars.orderBy(*_latest_first()).limit(k)


def latest_indicators(technical: DataFrame, k=5) -> DataFrame:
    """The technical rows of the k most recent bars, ranked."""
    cols = ["trade_date", "symbol", "close_price", "ma_20", "rsi", "ma_signal", "rsi_signal"]
    return _top_k(technical, _latest_first(), k, cols)


def recent_portfolio(portfolio: DataFrame, k=5) -> DataFrame:
    """The k latest days of the portfolio series."""
    order = [F.col("trade_date").desc()]
    cols = ["trade_date", "avg_portfolio_price", "avg_daily_return", "portfolio_volatility", "avg_rsi"]
    return _top_k(portfolio, order, k, cols)


def latest_signals_by_symbol(technical: DataFrame) -> DataFrame:
    """Each symbol's last technical row in bar order and whether it is on the latest market day.

    A grouped ``max`` over a struct led by the row's position picks the last
    row with partial aggregation, no per-symbol sort.  The position is the
    table's ``bar_index`` when present (exact even among repeated rows);
    otherwise the bar order itself (NULL smallest, NaN largest).
    """
    fields = ["close_price", "ma_5", "ma_20", "ma_50", "rsi", "ma_signal", "rsi_signal", "trend_signal"]
    order = ["trade_date", "close_price", "volume", "open_price", "high_price", "low_price",
             "company_name", "sector", "industry"]
    if "bar_index" in technical.columns:
        order = ["bar_index", *order]
    last = F.max(F.struct(*order, *[f for f in fields if f not in order])).alias("last")
    per_symbol = technical.groupBy("symbol").agg(last)
    market_last = technical.agg(F.max("trade_date")).scalar()
    return per_symbol.select(
        "symbol",
        F.col("last.trade_date").alias("trade_date"),
        *[F.col(f"last.{c}").alias(c) for c in fields],
        F.coalesce(F.col("last.trade_date") == market_last, F.lit(False)).alias("is_current"),
    )


def daily_top_movers(clean: DataFrame, k=5) -> DataFrame:
    """Per trading day, the k biggest intraday gainers and losers by open-to-close return.

    Each ranking is its own branch with its own limit, which lets Spark keep
    only k rows a day in each task before the shuffle.  Ties go to the smaller
    symbol, then the higher close.
    """
    rows = clean.where(F.col("daily_return").isNotNull())

    def ranked(direction: str, by) -> DataFrame:
        order = Window.partitionBy("trade_date").orderBy(by, F.col("symbol").asc(), F.col("close_price").desc())
        return (
            rows.select("trade_date", "symbol", "daily_return", "close_price", "volume")
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("trade_date", F.lit(direction).alias("direction"), "rank", "symbol", "daily_return", "close_price", "volume")
        )

    return ranked("gainer", F.col("daily_return").desc()).unionByName(ranked("loser", F.col("daily_return").asc()))


def symbol_coverage(clean: DataFrame) -> DataFrame:
    """Per symbol: clean rows, distinct trade dates, first and last trade date."""
    return clean.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("trade_date").alias("n_dates"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def dataset_profile(raw: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Rows, distinct symbols and valid date span of the raw and the clean bars, one row each.

    Both rows come from one aggregation over the raw bars: the clean figures
    are conditional aggregates over the rows the cleaning rules keep, so the
    input is scanned once.  ``clean`` is accepted for symmetry and not read.
    """
    from tickframe.functions import usable_positive

    day = parse_iso_date("Date") if dict(raw.dtypes).get("Date") != "date" else F.col("Date")
    kept = day.isNotNull() & usable_positive("Close") & usable_positive("Volume")
    both = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("Symbol").alias("raw_symbols"),
        F.min(day).alias("raw_first"),
        F.max(day).alias("raw_last"),
        F.count_if(kept).alias("clean_rows"),
        F.count_distinct(F.when(kept, F.col("Symbol"))).alias("clean_symbols"),
        F.min(F.when(kept, day)).alias("clean_first"),
        F.max(F.when(kept, day)).alias("clean_last"),
    )
    stages = F.explode(
        F.array(
            F.struct(F.lit("raw").alias("stage"), F.col("raw_rows").alias("n_rows"),
                     F.col("raw_symbols").alias("n_symbols"), F.col("raw_first").alias("first_date"),
                     F.col("raw_last").alias("last_date")),
            F.struct(F.lit("clean").alias("stage"), F.col("clean_rows").alias("n_rows"),
                     F.col("clean_symbols").alias("n_symbols"), F.col("clean_first").alias("first_date"),
                     F.col("clean_last").alias("last_date")),
        )
    ).alias("s")
    return both.select(stages).select("s.*")

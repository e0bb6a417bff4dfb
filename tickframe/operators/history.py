"""Per-symbol history measures: drawdowns, calendar periods, staleness and gaps.

Market days are the distinct trade dates of all symbols.  Their number is
fixed by the calendar (about 252 a year), so the market-day list is a small
table with a known bound and is broadcast where it is joined back to bars.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import days_seen, symbol_window

_RUNNING = (Window.unboundedPreceding, Window.currentRow)


def market_days(clean: DataFrame) -> DataFrame:
    """Distinct trade dates with their position (1-based) in the market calendar.

    The distinct step aggregates partially per task; the numbering is a
    single ordered pass over one row per trading day.
    """
    days = clean.select("trade_date").distinct()
    return days.withColumn("day_index", F.row_number().over(Window.orderBy("trade_date")).cast("bigint"))


def symbol_max_drawdown(clean: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of each symbol's close, with its peak and trough.

    A running maximum per symbol gives each row's drawdown; a grouped ``max``
    over (drawdown, earliest position) picks the first row reaching the
    largest fall, and a second grouped pass finds the first row at or before
    it whose close equals the running peak there.
    """
    w = symbol_window()
    base = clean.select(
        "symbol",
        "trade_date",
        "close_price",
        F.row_number().over(w).alias("_pos"),
        F.max("close_price").over(w.rowsBetween(*_RUNNING)).alias("_peak"),
    ).withColumn("_dd", F.lit(1.0) - F.col("close_price") / F.col("_peak"))
    trough = base.groupBy("symbol").agg(
        F.max(F.struct(F.col("_dd"), (-F.col("_pos")).alias("neg_pos"), "trade_date", "close_price", "_peak")).alias(
            "t"
        )
    ).select(
        "symbol",
        F.col("t._dd").alias("max_drawdown"),
        (-F.col("t.neg_pos")).alias("_trough_pos"),
        F.col("t.trade_date").alias("trough_date"),
        F.col("t.close_price").alias("trough_close"),
        F.col("t._peak").alias("_trough_peak"),
    )
    peak = (
        base.join(trough, "symbol")
        .where((F.col("_pos") <= F.col("_trough_pos")) & (F.col("close_price") == F.col("_trough_peak")))
        .groupBy("symbol")
        .agg(F.min(F.struct("_pos", "trade_date", "close_price")).alias("p"))
        .select("symbol", F.col("p.trade_date").alias("peak_date"), F.col("p.close_price").alias("peak_close"))
    )
    return trough.join(peak, "symbol").select(
        "symbol", "max_drawdown", "peak_date", "trough_date", "peak_close", "trough_close"
    )


def monthly_symbol_returns(clean: DataFrame) -> DataFrame:
    """Per symbol and calendar month: bars, last date, month-end close and return since the previous month-end."""
    month = F.trunc("trade_date", "month")
    per_month = (
        clean.withColumn("month", month)
        .groupBy("symbol", "month")
        .agg(
            F.count(F.lit(1)).alias("n_bars"),
            F.max(F.struct("trade_date", "close_price")).alias("_last"),
        )
        .select(
            "symbol",
            "month",
            "n_bars",
            F.col("_last.trade_date").alias("last_date"),
            F.col("_last.close_price").alias("month_close"),
        )
    )
    prev = F.lag("month_close").over(Window.partitionBy("symbol").orderBy("month"))
    return per_month.withColumn("monthly_return", F.col("month_close") / prev - F.lit(1.0))


def yearly_symbol_performance(clean: DataFrame, periods_per_year=252) -> DataFrame:
    """Per symbol and calendar year: first/last close, price return, mean return, annualised volatility, close range."""
    return (
        clean.withColumn("year", F.year("trade_date").cast("int"))
        .groupBy("symbol", "year")
        .agg(
            F.count(F.lit(1)).alias("n_bars"),
            # First close: least date, highest close on a repeated date.
            F.min(F.struct(F.col("trade_date"), (-F.col("close_price")).alias("neg_close"))).alias("_first"),
            F.max(F.struct("trade_date", "close_price")).alias("_last"),
            F.avg("daily_return").alias("avg_daily_return"),
            F.stddev_samp("daily_return").alias("_vol"),
            F.min("close_price").alias("min_close"),
            F.max("close_price").alias("max_close"),
        )
        .select(
            "symbol",
            "year",
            "n_bars",
            (-F.col("_first.neg_close")).alias("first_close"),
            F.col("_last.close_price").alias("last_close"),
            (F.col("_last.close_price") / -F.col("_first.neg_close") - F.lit(1.0)).alias("year_return"),
            "avg_daily_return",
            (F.col("_vol") * F.sqrt(F.lit(float(periods_per_year)))).alias("annualized_volatility"),
            "min_close",
            "max_close",
        )
    )


def stale_symbols(clean: DataFrame) -> DataFrame:
    """Symbols whose history ends before the latest market day, with the market days since."""
    days = market_days(clean)
    n_days = days.agg(F.max("day_index")).scalar()
    last = clean.groupBy("symbol").agg(F.max("trade_date").alias("last_date"))
    return (
        last.join(F.broadcast(days), last["last_date"] == days["trade_date"])
        .select("symbol", "last_date", (F.lit(n_days) - F.col("day_index")).alias("days_behind"))
        .where(F.col("days_behind") > 0)
    )


def _symbol_spans(clean: DataFrame, days: DataFrame) -> DataFrame:
    spans = clean.groupBy("symbol").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    b = F.broadcast(days)
    return (
        spans.join(b.select(F.col("trade_date").alias("first"), F.col("day_index").alias("first_idx")), "first")
        .join(b.select(F.col("trade_date").alias("last"), F.col("day_index").alias("last_idx")), "last")
        .select("symbol", "first_idx", "last_idx")
    )


def symbol_day_grid(clean: DataFrame, days: DataFrame) -> DataFrame:
    """Every (symbol, market day) from the symbol's first to its last trade date.

    Built as a range of day positions per symbol joined to the broadcast
    calendar; the grid is the output itself, one row per symbol-day of span.
    """
    spans = _symbol_spans(clean, days)
    grid = spans.select("symbol", F.explode(F.sequence("first_idx", "last_idx")).alias("day_index"))
    return grid.join(F.broadcast(days), "day_index")


def calendar_gaps(clean: DataFrame) -> DataFrame:
    """Market days inside a symbol's span on which it has no bar, with the length of each gap run."""
    days = market_days(clean)
    present = clean.select("symbol", "trade_date").distinct()
    grid = symbol_day_grid(clean, days)
    missing = grid.join(present, ["symbol", "trade_date"], "left_anti")
    # Consecutive missing positions share (day_index - row_number): gaps-and-islands.
    w = Window.partitionBy("symbol").orderBy("day_index")
    islands = missing.withColumn("_island", F.col("day_index") - F.row_number().over(w))
    return islands.withColumn(
        "gap_length", F.count(F.lit(1)).over(Window.partitionBy("symbol", "_island"))
    ).select("symbol", "trade_date", "gap_length")


def forward_filled_closes(clean: DataFrame) -> DataFrame:
    """Dense panel: each symbol on every market day of its span, gaps filled with the last close."""
    days = market_days(clean)
    daily_close = clean.groupBy("symbol", "trade_date").agg(F.max("close_price").alias("_close"))
    grid = symbol_day_grid(clean, days)
    panel = grid.join(daily_close, ["symbol", "trade_date"], "left")
    w = Window.partitionBy("symbol").orderBy("day_index").rowsBetween(*_RUNNING)
    last_bar = F.last(F.when(F.col("_close").isNotNull(), F.struct("day_index", "_close")), ignorenulls=True).over(w)
    return (
        panel.withColumn("_lb", last_bar)
        .select(
            "symbol",
            "trade_date",
            F.col("_lb._close").alias("close"),
            F.col("_close").isNull().alias("is_filled"),
            (F.col("day_index") - F.col("_lb.day_index")).alias("days_since_bar"),
        )
    )


def latest_dates(df: DataFrame, n: int, key="symbol", date="trade_date") -> DataFrame:
    """Rows of each key on its latest n distinct dates (all rows of those dates kept).

    Each key's n-th latest date is found from one row per month, then broadcast, one
    row per key, so the rows themselves are neither sorted nor shuffled.
    """
    months = df.where(F.col(date).isNotNull()).groupBy(F.col(key).alias("_key"), F.trunc(date, "month").alias("_month"))
    days = months.agg(days_seen(date).alias("_days")).withColumn("_n", F.bit_count("_days"))
    later = F.sum("_n").over(Window.partitionBy("_key").orderBy(F.desc("_month"))) - F.col("_n")
    reached = days.withColumn("_left", (F.lit(n) - later).cast("int")).where(F.col("_left").between(1, F.col("_n")))
    downward = F.filter(F.sequence(F.lit(31), F.lit(1)), lambda day: F.getbit("_days", day) == 1)
    first = reached.select("_key", F.date_add("_month", F.get(downward, F.col("_left") - 1) - 1).alias("_first"))
    # A key with fewer than n dates has no such row and keeps all its rows.
    return (
        df.join(F.broadcast(first), F.col(key).eqNullSafe(F.col("_key")), "left")
        .where(F.col("_first").isNull() | (F.col(date) >= F.col("_first")))
        .select(*df.columns)
    )

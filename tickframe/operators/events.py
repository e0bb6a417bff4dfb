"""Events on a symbol's ordered technical rows: label changes, runs and forward returns.

Each is a window over the per-symbol bar order (``lag``/``lead`` or a
running count), so all of them share the technical table's partitioning on
``symbol`` and add no shuffle of their own beyond it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import symbol_window


def label_changes(technical: DataFrame, label: str, previous_name: str, extra=()) -> DataFrame:
    """Rows whose ``label`` differs from the previous row's label for the same symbol."""
    prev = F.lag(label).over(symbol_window())
    return (
        technical.withColumn(previous_name, prev)
        .where(F.col(previous_name).isNotNull() & (F.col(previous_name) != F.col(label)))
        .select("symbol", "trade_date", previous_name, label, *extra)
    )


def ma_signal_changes(technical: DataFrame) -> DataFrame:
    """Moving-average signal changes (crossover events)."""
    return label_changes(technical, "ma_signal", "previous_signal", ("close_price", "ma_20"))


def trend_changes(technical: DataFrame) -> DataFrame:
    """Trend label changes."""
    return label_changes(technical, "trend_signal", "previous_trend", ("ma_5", "ma_20", "ma_50"))


def rsi_extreme_runs(technical: DataFrame, labels=("OVERSOLD", "OVERBOUGHT")) -> DataFrame:
    """Maximal runs of consecutive rows with the same extreme RSI label.

    A new run starts where the label differs from the previous row's; the
    running count of starts numbers the runs (gaps-and-islands), then one
    grouped aggregation summarises each run.
    """
    w = symbol_window()
    sig = F.col("rsi_signal")
    starts = technical.withColumn("_start", F.coalesce(F.lag("rsi_signal").over(w) != sig, F.lit(True)))
    numbered = starts.withColumn(
        "_run", F.sum(F.col("_start").cast("bigint")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        numbered.where(sig.isin(*labels))
        .groupBy("symbol", "_run", "rsi_signal")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("rsi").alias("min_rsi"),
            F.max("rsi").alias("max_rsi"),
        )
        .select("symbol", "rsi_signal", "start_date", "end_date", "n_rows", "min_rsi", "max_rsi")
    )


def signal_forward_returns(technical: DataFrame, horizons=(1, 5)) -> DataFrame:
    """For each BUY or SELL row, the close-to-close return to the 1st and 5th following rows."""
    w = symbol_window()
    fwd = {
        f"fwd_return_{h}d": F.lead("close_price", h).over(w) / F.col("close_price") - F.lit(1.0)
        for h in horizons
    }
    return (
        technical.withColumns(fwd)
        .where(F.col("ma_signal").isin("BUY", "SELL"))
        .select("symbol", "trade_date", "ma_signal", "rsi_signal", "close_price", *fwd.keys())
    )


def signal_hit_rate(forward: DataFrame) -> DataFrame:
    """Per signal: count, count with a next-bar return, mean forward returns and share moving its way."""
    r1 = F.col("fwd_return_1d")
    hit = F.when(F.col("ma_signal") == "BUY", r1 > 0).otherwise(r1 < 0)
    return (
        forward.groupBy("ma_signal")
        .agg(
            F.count(F.lit(1)).alias("n_signals"),
            F.count(r1).alias("n_with_forward"),
            F.avg(r1).alias("avg_fwd_return_1d"),
            F.avg("fwd_return_5d").alias("avg_fwd_return_5d"),
            F.count_if(r1.isNotNull() & hit).alias("_hits"),
        )
        .withColumn(
            "hit_rate",
            F.when(F.col("n_with_forward") > 0, F.col("_hits") / F.col("n_with_forward")),
        )
        .drop("_hits")
    )

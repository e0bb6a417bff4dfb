"""A board of each symbol's latest averages, RSI and signals, kept up to date while deliveries stream in.

The board rides on the delivery stream of :mod:`tickframe.streaming.bar_ingest`.  Once a
micro-batch's bars are in place, the symbols that it names are computed anew from their
stored history and all their current deliveries, so a correction of any age reaches every
later signal.  Other symbols keep their rows.  A replayed batch changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.indicators import technical_indicators
from tickframe.operators.revisions import usable_revision
from tickframe.plans.incremental import merged_clean_bars, symbol_metadata
from tickframe.sources.sinks import finish_replacement, replace_partitions
from tickframe.streaming.bar_ingest import current_bars, process_landed, stored_table

BOARD = """symbol STRING, trade_date DATE, close_price DOUBLE, ma_5 DOUBLE, ma_20 DOUBLE, ma_50 DOUBLE, rsi DOUBLE,
    ma_signal STRING, rsi_signal STRING, trend_signal STRING, signal_since DATE"""
VALUES = ["trade_date", "close_price", "ma_5", "ma_20", "ma_50", "rsi", "ma_signal", "rsi_signal", "trend_signal"]


def signal_board(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per symbol with a usable delivery: its last row of the technical table, and since when its moving-average signal holds.

    ``history`` has clean bars; the latest usable delivery of a day replaces them.
    """
    deliveries = deliveries.where(usable_revision())
    symbols = deliveries.select("symbol").distinct()
    history = history.join(symbols, "symbol", "left_semi")
    rows = technical_indicators(merged_clean_bars(history, deliveries, symbol_metadata(history)), with_bar_index=True)
    before = F.lag("ma_signal").over(Window.partitionBy("symbol").orderBy("bar_index"))
    rows = rows.withColumn("turned", ~F.col("ma_signal").eqNullSafe(before))
    board = rows.groupBy("symbol").agg(
        F.max(F.struct("bar_index", *VALUES)).alias("last"), F.max(F.when(F.col("turned"), F.struct("bar_index", "trade_date"))).alias("turn")
    )
    return board.select("symbol", *(f"last.{name}" for name in VALUES), F.col("turn.trade_date").alias("signal_since"))


def run_signal_board(spark: SparkSession, source: str, folder: str, history: DataFrame) -> DataFrame:
    """Process every delivery that has landed at ``source`` and return the board.

    ``folder`` holds the stream's state, and belongs to one state of ``history``.
    """

    def update(batch: DataFrame, state: str) -> None:
        finish_replacement(spark, f"{state}/board")
        named = batch.select("symbol").distinct()
        fresh = signal_board(history, current_bars(spark, state).join(named, "symbol", "left_semi"))
        others = stored_table(spark, f"{state}/board", BOARD).join(named, "symbol", "left_anti")
        replace_partitions(others.unionByName(fresh), f"{state}/board")

    state = process_landed(spark, source, folder, on_bars=update)
    return stored_table(spark, f"{state}/board", BOARD)

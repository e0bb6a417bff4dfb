"""Strategies tested on history, without looking ahead.

A decision made at a row's close earns from the next row on.  Growth is what one unit
of money becomes; there are no costs and no interest.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import last_n, symbol_window
from tickframe.functions.signals import DEFAULT_TOLERANCE

# Strategy name: signal column, the label to go in on, the label to go out on.
SIGNAL_STRATEGIES = {"MA": ("ma_signal", "BUY", "SELL"), "RSI": ("rsi_signal", "OVERSOLD", "OVERBOUGHT")}


def signal_strategy_backtest(technical: DataFrame, strategies=None) -> DataFrame:
    """Per symbol and strategy: entries, rows held, growth while in the market, and growth of simply holding.

    ``technical`` has ``bar_index``, each row's place in its symbol's order.  A strategy
    starts outside; labels other than its two keep the position.  A row is held if the
    strategy was in after the row before.
    """
    strategies = strategies or SIGNAL_STRATEGIES
    rows = Window.partitionBy("symbol").orderBy("bar_index")
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moves = {
        f"in_{name}": F.coalesce(
            F.last(F.when(F.col(signal) == enter, True).when(F.col(signal) == leave, False), ignorenulls=True).over(so_far), F.lit(False)
        )
        for name, (signal, enter, leave) in strategies.items()
    }
    out = technical.select("symbol", "bar_index", "close_price", *{signal for signal, _, _ in strategies.values()}).withColumns(moves)
    before = {f"held_{name}": F.lag(f"in_{name}", 1, False).over(rows) for name in strategies}
    out = out.withColumns({**before, "step": F.col("close_price") / F.lag("close_price").over(rows)})
    place = F.struct("bar_index", "close_price")
    results = [
        F.struct(
            F.lit(name).alias("strategy"),
            F.count_if(F.col(f"in_{name}") & ~F.col(f"held_{name}")).alias("n_entries"),
            F.count_if(F.col(f"held_{name}")).alias("bars_held"),
            F.coalesce(F.product(F.when(F.col(f"held_{name}"), F.col("step"))), F.lit(1.0)).alias("strategy_growth"),
            (F.max(place)["close_price"] / F.min(place)["close_price"]).alias("hold_growth"),
        )
        for name in strategies
    ]
    return out.groupBy("symbol").agg(F.array(*results).alias("results")).select("symbol", F.inline("results"))


def sharpe_rotation_backtest(risk: DataFrame, monthly: DataFrame, held=10, warm_up=252) -> DataFrame:
    """Per month: the mean return of the symbols that had the best trailing Sharpe ratio at the last month's end.

    ``risk`` has ``bar_index`` and ``rolling_sharpe`` for every bar, ``monthly`` each
    symbol's ``monthly_return``.  Symbols need ``warm_up`` rows to qualify; ties go to the
    smaller symbol, and a symbol without bars in the month earns nothing.
    """
    ends = (
        risk.groupBy("symbol", F.trunc("trade_date", "month").alias("chosen_in"))
        .agg(F.max(F.struct("bar_index", "rolling_sharpe")).alias("last"))
        .where(F.col("last.bar_index") >= warm_up)
    )
    best = Window.partitionBy("chosen_in").orderBy(F.desc("last.rolling_sharpe"), "symbol")
    chosen = ends.withColumn("place", F.row_number().over(best)).where(F.col("place") <= held)
    # One row per month of the calendar, so the ordered windows over months stay small.
    months = monthly.select(F.col("month").alias("chosen_in")).distinct()
    months = months.withColumn("month", F.lead("chosen_in").over(Window.orderBy("chosen_in"))).where("month IS NOT NULL")
    earned = chosen.join(months, "chosen_in").join(monthly.select("symbol", "month", "monthly_return"), ["symbol", "month"], "left")
    results = earned.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_held"), F.avg(F.coalesce("monthly_return", F.lit(0.0))).alias("portfolio_return")
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return results.withColumn("growth", F.product(1 + F.col("portfolio_return")).over(so_far))


def walk_forward_crossover(clean: DataFrame, lengths=(5, 10, 20, 50, 100, 200), tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Per symbol and year: the pair of moving averages that did best in all earlier years, and how it does this year.

    A pair is in the market while its fast mean is above its slow one.  A row is held if the
    pair was in after the row before.  Pairs whose past growth differs by no more than the
    relative ``tolerance`` tie; the smaller lengths win.  Later years change no row.
    """
    pairs = list(combinations(sorted(lengths), 2))
    rows = symbol_window()
    means = clean.withColumns({f"mean_{n}": F.avg("close_price").over(last_n(n)) for n in lengths})
    inside = F.array(*((F.col(f"mean_{fast}") - F.col(f"mean_{slow}")) > tolerance for fast, slow in pairs))
    steps = means.withColumn("inside", inside).select(
        "symbol",
        F.year("trade_date").alias("year"),
        F.lag("inside").over(rows).alias("held"),
        (F.col("close_price") / F.lag("close_price").over(rows)).alias("step"),
    )
    growth = [F.coalesce(F.product(F.when(F.col("held")[i], F.col("step"))), F.lit(1.0)).alias(f"growth_{i}") for i in range(len(pairs))]
    years = steps.groupBy("symbol", "year").agg(*growth, F.coalesce(F.product("step"), F.lit(1.0)).alias("hold_growth"))
    earlier = Window.partitionBy("symbol").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    results = [
        F.struct(
            F.lit(fast).alias("fast"),
            F.lit(slow).alias("slow"),
            F.product(f"growth_{i}").over(earlier).alias("past_growth"),
            F.col(f"growth_{i}").alias("year_growth"),
        )
        for i, (fast, slow) in enumerate(pairs)
    ]
    tested = years.select("symbol", "year", "hold_growth", F.array(*results).alias("pairs"))
    tested = tested.withColumn("best", F.array_max(F.transform("pairs", lambda pair: pair["past_growth"]))).where("best IS NOT NULL")
    chosen = F.filter("pairs", lambda pair: pair["past_growth"] >= F.col("best") * (1 - tolerance))[0]
    return tested.withColumn("chosen", chosen).select("symbol", "year", "chosen.*", "hold_growth")

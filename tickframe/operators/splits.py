"""Stock splits: restating bars for known splits, and finding unknown ones in the prices.

A split gives ``ratio`` new shares for each old one, from its ``ex_date`` on.  Prices
before that day are too high next to later ones, by the product of the ratios of all
splits still to come.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.clean import with_bar_measures

PRICES = ("open_price", "high_price", "low_price", "close_price")
# New shares per old share of the splits that companies make; each occurs the other way round too.
KNOWN_RATIOS = (1.5, 2.0, 3.0, 4.0, 5.0, 7.0, 10.0, 20.0)


def with_split_factor(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``split_factor``: the product of the ratios of the symbol's splits after the bar's date, 1 if none.

    ``splits`` has ``symbol``, ``ex_date`` and ``ratio``.  A reverse running product gives
    each split the factor of the bars just before it.  A symbol's splits travel as one
    short list, so a bar meets one row and repeated bars stay as they are.
    """
    onward = Window.partitionBy("symbol").orderBy(F.desc("ex_date"))
    steps = splits.groupBy("symbol", "ex_date").agg(F.product("ratio").alias("ratio"))
    steps = steps.withColumn("factor", F.product("ratio").over(onward.rowsBetween(Window.unboundedPreceding, 0)))
    lists = steps.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("ex_date", "factor"))).alias("_splits"))
    later = F.filter("_splits", lambda split: split["ex_date"] > F.col("trade_date"))
    return (
        bars.join(lists, "symbol", "left")
        .withColumn("split_factor", F.coalesce(F.get(later, F.lit(0))["factor"], F.lit(1.0)))
        .drop("_splits")
    )


def adjust_for_splits(clean: DataFrame, splits: DataFrame) -> DataFrame:
    """Clean bars in today's shares, with ``split_factor``: prices divided by it, volume multiplied and truncated."""
    factor = F.col("split_factor")
    restated = {name: F.col(name) / factor for name in PRICES}
    restated["volume"] = (F.col("volume") * factor).try_cast("bigint")
    return with_bar_measures(with_split_factor(clean, splits).withColumns(restated))


def matched_ratio(jump: Column, known=KNOWN_RATIOS, tolerance=0.1) -> Column:
    """The known ratio that a price jump lies within ``tolerance`` of, or NULL."""
    ratios = F.array(*(F.lit(r) for ratio in known for r in (ratio, 1.0 / ratio)))
    return F.get(F.filter(ratios, lambda r: F.abs(jump / r - 1.0) <= tolerance + 1e-9), F.lit(0))


def detect_splits(closes: DataFrame, known=KNOWN_RATIOS, tolerance=0.1) -> DataFrame:
    """Dates on which a symbol's price jumps by a known split ratio and does not jump back the day before or after.

    ``closes`` has ``symbol``, ``trade_date`` and ``close_price``; of several closes on a
    date the highest counts.  A jump and its inverse on neighbouring dates are a bad price.
    One sort serves both the choice of the highest close and the look at neighbouring dates.
    """
    order = Window.partitionBy("symbol").orderBy("trade_date")
    date = F.struct("trade_date")
    highest_first = Window.partitionBy("symbol").orderBy("trade_date", F.desc("close_price"))
    days = closes.select("symbol", "trade_date", F.col("close_price").alias("close"), F.lag(date).over(highest_first).alias("_before"))
    days = days.where(~F.col("_before").eqNullSafe(date)).drop("_before")
    jumps = days.withColumn("previous_close", F.lag("close").over(order)).withColumn("jump", F.col("previous_close") / F.col("close"))
    found = jumps.withColumn("ratio", matched_ratio(F.col("jump"), known, tolerance))

    def undone(neighbour: Column) -> Column:
        return F.coalesce(F.abs(neighbour * F.col("ratio") - 1.0) < 1e-9, F.lit(False))

    found = found.withColumn("_undone", undone(F.lag("ratio").over(order)) | undone(F.lead("ratio").over(order)))
    return found.where(F.col("ratio").isNotNull() & ~F.col("_undone")).select(
        "symbol", F.col("trade_date").alias("ex_date"), "ratio", "previous_close", "close", "jump"
    )

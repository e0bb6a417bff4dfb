"""Signals as they could be published each evening, next to those after late and corrected bars."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import BAR_ORDER, TIE_BREAK, BarWindow, ma_signal, rsi_signal
from tickframe.operators.indicators import with_moving_averages, with_price_change, with_rsi
from tickframe.operators.revisions import bar_versions

# Rows that the 20-row mean and the 14-row strength index look back on.
LOOKBACK = 20
DAY_MICROS = 86_400_000_000


def evening(trade_date="trade_date") -> Column:
    """00:00 UTC of the day after ``trade_date``, in microseconds."""
    return (F.unix_date(trade_date).cast("bigint") + 1) * F.lit(DAY_MICROS)


def delivered_bars(clean: DataFrame, revisions: DataFrame, first_day: dt.date | None) -> DataFrame:
    """Each delivered bar with all its versions, after the last clean bars before the deliveries began.

    ``place`` orders bars of one day; it is 0 for delivered bars and negative for clean ones,
    which were always known.  ``on_time`` tells whether a bar was there on its own evening.
    """
    latest_first = [F.col(c).desc_nulls_last() for c in (*BAR_ORDER, *TIE_BREAK)]
    place = -F.row_number().over(Window.partitionBy("symbol").orderBy(*latest_first))
    always = F.struct(F.lit(None).cast("bigint").alias("since"), F.lit(None).cast("bigint").alias("until"), F.col("close_price").alias("close"))
    before = clean.where(F.col("trade_date") < F.lit(first_day)).withColumn("place", place).where(F.col("place") >= -LOOKBACK)
    before = before.select("symbol", "trade_date", "place", F.array(always).alias("versions"), F.lit(True).alias("on_time"))
    version = F.struct(F.unix_micros("valid_from").alias("since"), F.unix_micros("valid_to").alias("until"), "close")
    delivered = bar_versions(revisions).groupBy("symbol", "trade_date").agg(F.collect_list(version).alias("versions"))
    on_time = F.array_min(F.transform("versions", lambda v: v["since"])) < evening()
    return before.unionByName(delivered.select("symbol", "trade_date", F.lit(0).alias("place"), "versions", on_time.alias("on_time")))


def with_evening_signals(bars: DataFrame, keys: tuple) -> DataFrame:
    rows = BarWindow(keys=keys, order=("trade_date", "place"))
    out = with_rsi(with_price_change(with_moving_averages(bars, (20,), win=rows), win=rows), win=rows)
    return out.withColumns({"ma_signal": ma_signal(), "rsi_signal": rsi_signal()})


def published_signal_audit(clean: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per delivered symbol-day: close and signals known that evening, the final ones, and how they compare.

    ``outcome`` is 'late' when the bar was not there by midnight UTC, 'changed' when a signal
    differs in the end, else 'same'.  Clean bars count up to the first delivered day; from
    then on only deliveries do.  Bars that come later change no published value.

    The bars known on an evening are looked up among the last ``LOOKBACK`` that came on time
    and the late ones between them, so the work for a bar does not grow with the history.
    """
    first_day = revisions.agg(F.min("trade_date").alias("day")).first().day
    bars = delivered_bars(clean, revisions, first_day)
    in_order = Window.partitionBy("symbol").orderBy("trade_date", "place")
    bars = bars.withColumn("n_on_time", F.sum(F.col("on_time").cast("int")).over(in_order))
    recent = Window.partitionBy("symbol").orderBy("n_on_time").rangeBetween(-LOOKBACK, 0)

    def known(version: Column) -> Column:
        begun = version["since"].isNull() | (version["since"] < evening("as_of"))
        return begun & (version["until"].isNull() | (version["until"] >= evening("as_of")))

    def as_known(bar: Column) -> Column:
        close = F.get(F.filter(bar["versions"], known), F.lit(0))["close"]
        return F.struct(bar["trade_date"].alias("trade_date"), bar["place"].alias("place"), close.alias("close_price"))

    seen = bars.withColumn("recent", F.collect_list(F.struct("trade_date", "place", "versions")).over(recent))
    seen = seen.where((F.col("place") == 0) & F.col("on_time")).withColumnRenamed("trade_date", "as_of")
    earlier = F.filter("recent", lambda bar: bar["trade_date"] <= F.col("as_of"))
    views = seen.select("symbol", "as_of", F.inline(F.transform(earlier, as_known))).where("close_price IS NOT NULL")
    published = with_evening_signals(views, ("symbol", "as_of")).where("trade_date = as_of")
    last = F.get(F.filter("versions", lambda version: version["until"].isNull()), F.lit(0))["close"]
    final = with_evening_signals(bars.withColumn("close_price", last), ("symbol",)).where("place = 0")

    def named(frame: DataFrame, prefix: str) -> DataFrame:
        values = {"close": "close_price", "ma_signal": "ma_signal", "rsi_signal": "rsi_signal"}
        return frame.select("symbol", "trade_date", *(F.col(column).alias(f"{prefix}_{name}") for name, column in values.items()))

    both = named(final, "final").join(named(published, "published"), ["symbol", "trade_date"], "left")
    changed = (F.col("published_ma_signal") != F.col("final_ma_signal")) | (F.col("published_rsi_signal") != F.col("final_rsi_signal"))
    outcome = F.when(F.col("published_close").isNull(), "late").when(changed, "changed").otherwise("same")
    pairs = [f"{prefix}_{name}" for name in ("close", "ma_signal", "rsi_signal") for prefix in ("published", "final")]
    return both.select("symbol", "trade_date", *pairs, outcome.alias("outcome"))

"""Cleaning of staged raw bars.

A raw bar is kept when its Date is a valid ISO day, its Close is non-NULL,
not NaN and positive, and its Volume is non-NULL, not NaN and positive.  Open,
High and Low are not checked: a zero or missing open leaves the bar in place
with NULL ratios.  Repeated rows stay repeated (uniqueness of symbol-day is a
precondition the operators document, not something they enforce silently).

The same three rules, tested in order, name the reason a rejected bar is set
aside, so the quarantine and quality report always agree with the clean table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import nan_to_null, parse_iso_date, ratio, usable_positive

REJECT_REASONS = ("bad_date", "bad_close", "bad_volume")


def reject_reason(date="Date", close="Close", volume="Volume"):
    """The first cleaning rule a raw bar fails, or NULL when it passes all three."""
    return (
        F.when(parse_iso_date(date).isNull(), F.lit("bad_date"))
        .when(~usable_positive(close), F.lit("bad_close"))
        .when(~usable_positive(volume), F.lit("bad_volume"))
    )


def valid_bar(date="Date", close="Close", volume="Volume"):
    """True when a raw bar passes all cleaning rules."""
    return parse_iso_date(date).isNotNull() & usable_positive(close) & usable_positive(volume)


def cast_bars(raw: DataFrame) -> DataFrame:
    """Type and rename raw-bar columns to the clean-bar names (no filtering)."""
    date = F.col("Date")
    trade_date = date if dict(raw.dtypes).get("Date") == "date" else parse_iso_date(date)
    return raw.select(
        trade_date.alias("trade_date"),
        F.col("Open").cast("double").alias("open_price"),
        F.col("High").cast("double").alias("high_price"),
        F.col("Low").cast("double").alias("low_price"),
        F.col("Close").cast("double").alias("close_price"),
        # Volume is a whole number stored as double; truncate toward zero.
        F.col("Volume").try_cast("bigint").alias("volume"),
        F.col("Symbol").alias("symbol"),
        F.col("Company_Name").alias("company_name"),
        F.col("Sector").alias("sector"),
        F.col("Industry").alias("industry"),
    )


def with_bar_measures(bars: DataFrame) -> DataFrame:
    """Add per-bar measures: open-to-close return and the high-low range, absolute and over open."""
    return bars.withColumns(
        {
            "daily_return": ratio(F.col("close_price") - F.col("open_price"), "open_price"),
            "price_range": nan_to_null(F.col("high_price") - F.col("low_price")),
            "price_range_pct": ratio(F.col("high_price") - F.col("low_price"), "open_price"),
        }
    )


def clean_bars(raw: DataFrame) -> DataFrame:
    """Clean bars (13 columns) from raw bars: filter first, then type, rename and derive.

    Raw ``Date`` may be text (parsed strictly) or already a DATE (staged rows).
    """
    date_is_text = dict(raw.dtypes).get("Date") != "date"
    rule = valid_bar() if date_is_text else (F.col("Date").isNotNull() & usable_positive("Close") & usable_positive("Volume"))
    return with_bar_measures(cast_bars(raw.where(rule))).select(*schemas.CLEAN_COLUMNS)


def quarantine_bars(raw: DataFrame) -> DataFrame:
    """Raw bars that cleaning rejects, unchanged, with the first rule each one fails."""
    return (
        raw.withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select(*schemas.RAW_COLUMNS, "reason")
    )


def bar_quality_report(raw: DataFrame) -> DataFrame:
    """Per symbol: raw rows, rows dropped for each reason, rows kept, and kept rows with a zero/NULL open.

    One aggregation pass with map-side partial aggregation, so a very large
    symbol costs one partial row per task before the shuffle.
    """
    reason = reject_reason()
    kept = reason.isNull()
    return raw.groupBy(F.col("Symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(reason == "bad_date").alias("bad_date"),
        F.count_if(reason == "bad_close").alias("bad_close"),
        F.count_if(reason == "bad_volume").alias("bad_volume"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & (F.col("Open").isNull() | (F.col("Open") == 0))).alias("zero_open"),
    )


def ohlc_inconsistent_bars(clean: DataFrame) -> DataFrame:
    """Clean bars whose prices contradict each other, with the first violated check.

    Checks use only non-NULL prices, in order: low above high, high below the
    open/close body, low above the body, zero open.
    """
    o, h, l, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    violation = (
        F.when(l > h, F.lit("low_above_high"))
        .when((h < o) | (h < c), F.lit("high_below_body"))
        .when((l > o) | (l > c), F.lit("low_above_body"))
        .when(o == 0, F.lit("zero_open"))
    )
    return (
        clean.withColumn("violation", violation)
        .where(F.col("violation").isNotNull())
        .select("symbol", "trade_date", "open_price", "high_price", "low_price", "close_price", "violation")
    )

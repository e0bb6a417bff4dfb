"""Approximate distribution summaries of the cross-section.

Percentiles use Spark's ``percentile_approx`` (a mergeable quantile sketch)
and distinct counts use HyperLogLog++ (``approx_count_distinct``); both
aggregate partially per task and never gather a group's values in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def daily_return_quantiles(clean: DataFrame, probabilities=(0.05, 0.5, 0.95), accuracy=QUANTILE_ACCURACY) -> DataFrame:
    """Per date: exact count of returns and approximate 5th, 50th and 95th percentiles."""
    rows = clean.where(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", list(probabilities), accuracy)
    return (
        rows.groupBy("trade_date")
        .agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
        .select(
            "trade_date",
            "n_returns",
            *[F.col("_q")[i].alias(f"p{int(round(p * 100)):02d}") for i, p in enumerate(probabilities)],
        )
    )


def approx_symbols_per_sector_year(clean: DataFrame, rsd=0.01) -> DataFrame:
    """Per sector and calendar year: exact bar count and approximate distinct symbols (HyperLogLog++)."""
    return (
        clean.withColumn("year", F.year("trade_date").cast("int"))
        .groupBy("sector", "year")
        .agg(
            F.count(F.lit(1)).alias("n_bars"),
            F.approx_count_distinct("symbol", rsd).alias("approx_symbols"),
        )
    )


def symbol_volume_profile(clean: DataFrame) -> DataFrame:
    """Per symbol and weekday (1 is Monday): bars, mean volume and exact median volume."""
    return clean.groupBy("symbol", (F.weekday("trade_date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("n_bars"), F.avg("volume").alias("mean_volume"), F.median("volume").alias("median_volume")
    )

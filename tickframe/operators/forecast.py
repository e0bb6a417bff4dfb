"""Forecasts of daily returns and of the next day's direction, measured on days they did not learn from."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.attribution import symbol_daily_returns

DAYS_AHEAD = 5


def _fit(n: Column, x: Column, y: Column, xx: Column, xy: Column) -> Column:
    """Mean return and how much of a day's distance from it lasts until the next day, from sums."""
    spread = xx - x * x / n
    lasting = F.when(spread > 0, (xy - x * y / n) / spread).otherwise(0.0)
    return F.struct((y / n).alias("mean"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), lasting)).alias("lasting"))


def return_forecast(clean: DataFrame, days_ahead=DAYS_AHEAD) -> DataFrame:
    """Per symbol, the return of each of the next days, with the error that such forecasts had in earlier years.

    The model: a return's distance from the symbol's mean fades by the same factor every day.
    The baseline: the mean itself.  Both are fitted from sums, at the start of each year from
    the years before it, and measured on that year.  ``model`` names the one with the smaller
    error, which gives the forecast.  Symbols need two returns; without a measured day the
    baseline is taken.
    """
    order = Window.partitionBy("symbol").orderBy("trade_date")
    ahead = range(1, days_ahead + 1)
    days = symbol_daily_returns(clean).withColumns({f"next_{i}": F.lead("ret", i).over(order) for i in ahead})
    days = days.withColumn("year", F.year("trade_date"))
    x, y = F.when(F.col("next_1").isNotNull(), F.col("ret")), F.col("next_1")
    sums = {"n": F.count(y), "x": F.sum(x), "y": F.sum(y), "xx": F.sum(x * x), "xy": F.sum(x * y)}
    years = days.groupBy("symbol", "year").agg(*(total.alias(name) for name, total in sums.items()), F.max(F.struct("trade_date", "ret")).alias("last"))
    # The last pair of the earlier years ends in this year's first return, which is known on the first day that is measured.
    earlier = Window.partitionBy("symbol").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    fitted = years.select("symbol", "year", _fit(*(F.sum(name).over(earlier) for name in sums)).alias("fit"), F.sum("n").over(earlier).alias("seen"))
    tested = days.join(fitted.where("seen > 1"), ["symbol", "year"])
    distance = F.col("ret") - F.col("fit.mean")
    errors = F.array(
        *(
            F.struct(
                F.lit(i).alias("days_ahead"),
                F.pow(F.col(f"next_{i}") - F.col("fit.mean") - F.pow("fit.lasting", F.lit(float(i))) * distance, 2).alias("model"),
                F.pow(F.col(f"next_{i}") - F.col("fit.mean"), 2).alias("baseline"),
            )
            for i in ahead
        )
    )
    measured = tested.select("symbol", F.inline(errors)).groupBy("symbol", "days_ahead").agg(
        F.count("model").alias("n_measured"), F.sqrt(F.avg("model")).alias("model_error"), F.sqrt(F.avg("baseline")).alias("baseline_error")
    )
    now = years.groupBy("symbol").agg(_fit(*(F.sum(name) for name in sums)).alias("fit"), F.max("last").alias("last"), F.sum("n").alias("n"))
    now = now.where("n > 0").withColumn("days_ahead", F.explode(F.array(*map(F.lit, ahead)))).join(measured, ["symbol", "days_ahead"], "left")
    better = F.coalesce(F.col("model_error") < F.col("baseline_error"), F.lit(False))
    fading = F.pow("fit.lasting", F.col("days_ahead").cast("double")) * (F.col("last.ret") - F.col("fit.mean"))
    return now.select(
        "symbol",
        F.col("last.trade_date").alias("last_date"),
        "days_ahead",
        (F.col("fit.mean") + F.when(better, fading).otherwise(0.0)).alias("forecast_return"),
        F.when(better, "fading").otherwise("mean").alias("model"),
        F.coalesce("n_measured", F.lit(0)).cast("long").alias("n_measured"),
        "model_error",
        "baseline_error",
    )


# What the direction model sees of a bar, as SQL over the technical table.
FEATURES = {
    "to_ma_5": "try_divide(close_price, ma_5) - 1",
    "to_ma_20": "try_divide(close_price, ma_20) - 1",
    "to_ma_50": "try_divide(close_price, ma_50) - 1",
    "change": "price_change_pct_1d",
    "day_return": "daily_return",
    "volatility": "volatility_20d",
    "strength": "rsi / 100",
    "oversold": "double(rsi_signal = 'OVERSOLD')",
    "overbought": "double(rsi_signal = 'OVERBOUGHT')",
    "uptrend": "double(trend_signal = 'UPTREND')",
    "downtrend": "double(trend_signal = 'DOWNTREND')",
}


def direction_rows(technical: DataFrame) -> DataFrame:
    """Each bar's features, the date of its symbol's next bar, and ``up``: 1 if that one closes higher.

    ``technical`` has ``bar_index``.  A missing feature counts as 0, its neutral value.
    """
    order = Window.partitionBy("symbol").orderBy("bar_index")
    following = F.lead("close_price").over(order)
    return technical.select(
        "symbol",
        "bar_index",
        "trade_date",
        *(F.coalesce(F.expr(value), F.lit(0.0)).alias(name) for name, value in FEATURES.items()),
        F.lead("trade_date").over(order).alias("next_date"),
        F.when(following.isNotNull(), (following > F.col("close_price")).cast("double")).alias("up"),
    )


def fit_direction(rows: DataFrame) -> PipelineModel:
    """A logistic regression over the features, fitted on all rows that have an outcome."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="up", maxIter=25, regParam=1e-3)
    return Pipeline(stages=[assembler, model]).fit(rows.where("up IS NOT NULL"))


def next_day_direction(rows: DataFrame, measured_share=0.2) -> DataFrame:
    """Each symbol's latest bar with the chance that its next close is higher, and how often such calls were right.

    The latest ``measured_share`` of the dates is kept for measuring: the model learns only from
    bars whose next bar lies before them.  ``baseline_accuracy`` is what always naming the more
    frequent direction of the learned days would have got on the measured ones.
    """
    dates = rows.select("trade_date").distinct().withColumn("share", F.percent_rank().over(Window.orderBy("trade_date")))
    cut = dates.where(F.col("share") >= 1 - measured_share).agg(F.min("trade_date")).first()[0]
    learned = rows.where(F.col("next_date") < F.lit(cut))
    usual = learned.agg(F.avg("up")).first()[0]
    columns = "symbol string, trade_date date, probability_up double, predicted_up boolean, n_measured long, accuracy double, baseline_accuracy double"
    if usual is None:
        return rows.sparkSession.createDataFrame([], columns)
    scored = fit_direction(learned).transform(rows).withColumn("probability_up", vector_to_array("probability")[1])
    called = F.col("probability_up") > 0.5
    known = scored.where((F.col("trade_date") >= F.lit(cut)) & F.col("up").isNotNull())
    quality = known.agg(
        F.count(F.lit(1)).alias("n_measured"),
        F.avg((called == (F.col("up") == 1)).cast("double")).alias("accuracy"),
        F.avg((F.col("up") == (1.0 if usual > 0.5 else 0.0)).cast("double")).alias("baseline_accuracy"),
    ).first()
    latest = scored.where("next_date IS NULL").select("symbol", "trade_date", "probability_up", called.alias("predicted_up"))
    kinds = {"n_measured": "bigint", "accuracy": "double", "baseline_accuracy": "double"}
    return latest.withColumns({name: F.lit(quality[name]).cast(kind) for name, kind in kinds.items()})

"""Single-step jobs: each runs one pipeline step over the tables of a folder.

These expose the individual operators (scans, projections, joins,
aggregations, windows, labels, sorts and sinks) the larger jobs chain, so
each can be run and checked on its own.  Each takes a SparkSession and the
input folder and returns a DataFrame.
"""

from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import bar_order, parse_iso_date
from tickframe.operators import clean, history, ingest, matrix, portfolio, risk
from tickframe.plans.jobs import load_clean, load_technical
from tickframe.session import job_folder
from tickframe.sources import sinks, tables

# ---------------------------------------------------------------- vendor staging steps


def select_universe_job(spark, root):
    """Vendor rows whose symbol is requested (exact text)."""
    return ingest.select_universe(tables.read_vendor_series(spark, root), tables.read_symbol_universe(spark, root))


def normalize_columns_job(spark, root):
    """Vendor rows with raw-bar field names."""
    return ingest.normalize_vendor_columns(tables.read_vendor_series(spark, root))


def require_columns_job(spark, root):
    """Vendor rows checked for the required fields and projected to them plus Symbol."""
    return ingest.require_columns(
        ingest.normalize_vendor_columns(tables.read_complete_vendor_series(spark, root)), keep_extra=("Symbol",)
    )


def parse_dates_job(spark, root):
    """Vendor date text with its parsed trade date (NULL when not a valid ISO day)."""
    return tables.read_vendor_series(spark, root).select(
        "symbol", "date", parse_iso_date("date").alias("trade_date")
    )


def enrich_metadata_job(spark, root):
    """Every vendor row with a valid date, in raw layout, with company metadata or its fallback."""
    return ingest.vendor_to_raw(tables.read_vendor_series(spark, root), tables.read_company_metadata(spark, root))


def order_raw_columns_job(spark, root):
    """Staged raw bars for the requested symbols in the ten-column raw order."""
    return ingest.stage_vendor_series(
        tables.read_vendor_series(spark, root),
        tables.read_symbol_universe(spark, root),
        tables.read_company_metadata(spark, root),
    ).select(*schemas.RAW_COLUMNS)


def lookback_job(spark, root, n=100):
    """Staged raw bars on each symbol's latest ``n`` trade dates (compact mode)."""
    staged = order_raw_columns_job(spark, root)
    return history.latest_dates(staged, n, key="Symbol", date="Date")


def union_series_job(spark, root):
    """Staged raw bars (valid dates) stacked with the staged vendor rows by column name, duplicates kept."""
    raw = tables.read_raw_bars(spark, root)
    raw = raw.withColumn("Date", parse_iso_date("Date")).where(F.col("Date").isNotNull())
    return raw.select(*schemas.RAW_COLUMNS).unionByName(order_raw_columns_job(spark, root))


def close_series_job(spark, root):
    """Requested symbols' vendor closes on each one's latest 100 valid dates."""
    return matrix.close_series(tables.read_vendor_series(spark, root), tables.read_symbol_universe(spark, root))


def close_matrix_job(spark, root):
    """Wide date x symbol close matrix, symbol columns in request order."""
    series = close_series_job(spark, root)
    order = series.select("symbol", "requested_order").distinct().orderBy("requested_order", "symbol")
    symbols = [r["symbol"] for r in order.collect()]
    return matrix.close_matrix_wide(matrix.close_matrix_long(series), symbols)


# ---------------------------------------------------------------- cleaning steps


def filter_valid_bars_job(spark, root):
    """Raw bars passing the date, close and volume rules, unchanged."""
    return tables.read_raw_bars(spark, root).where(clean.valid_bar())


def cast_bars_job(spark, root):
    """Valid raw bars typed and renamed to the clean-bar names (ten columns)."""
    return clean.cast_bars(filter_valid_bars_job(spark, root))


def intraday_return_job(spark, root):
    """Open-to-close return per clean bar."""
    return load_clean(spark, root).select("symbol", "trade_date", "open_price", "close_price", "daily_return")


def price_range_job(spark, root):
    """High minus low per clean bar."""
    return load_clean(spark, root).select("symbol", "trade_date", "high_price", "low_price", "price_range")


def price_range_pct_job(spark, root):
    """High-low range over open per clean bar."""
    return load_clean(spark, root).select(
        "symbol", "trade_date", "high_price", "low_price", "open_price", "price_range_pct"
    )


# ---------------------------------------------------------------- indicator steps


def _technical_columns(spark, root, *cols):
    return load_technical(spark, root).select("symbol", "trade_date", *cols)


def moving_averages_job(spark, root):
    """5, 20 and 50-row mean close per bar."""
    return _technical_columns(spark, root, "close_price", "ma_5", "ma_20", "ma_50")


def price_change_job(spark, root):
    """Change from the previous bar's close."""
    return _technical_columns(spark, root, "close_price", "price_change_1d")


def price_change_pct_job(spark, root):
    """Change from the previous bar's close, as a fraction of it."""
    return _technical_columns(spark, root, "close_price", "price_change_pct_1d")


def rolling_volatility_job(spark, root):
    """20-row sample deviation of open-to-close returns."""
    return _technical_columns(spark, root, "daily_return", "volatility_20d")


def gain_loss_job(spark, root):
    """Positive part and size of the negative part of each change."""
    return _technical_columns(spark, root, "price_change_1d", "price_gain", "price_loss")


def average_gain_loss_job(spark, root):
    """14-row simple means of gains and losses."""
    return _technical_columns(spark, root, "avg_gain_14", "avg_loss_14")


def rsi_job(spark, root):
    """Relative strength index from the 14-row mean gain and loss."""
    return _technical_columns(spark, root, "avg_gain_14", "avg_loss_14", "rsi")


def ma_signal_job(spark, root):
    """BUY / SELL / HOLD from close against the 20-row mean."""
    return _technical_columns(spark, root, "close_price", "ma_20", "ma_signal")


def rsi_signal_job(spark, root):
    """OVERSOLD / OVERBOUGHT / NEUTRAL from the RSI."""
    return _technical_columns(spark, root, "rsi", "rsi_signal")


def trend_signal_job(spark, root):
    """UPTREND / DOWNTREND / SIDEWAYS from the three moving averages."""
    return _technical_columns(spark, root, "ma_5", "ma_20", "ma_50", "trend_signal")


def sort_chronological_job(spark, root):
    """The technical table laid out per symbol in date order (each partition holds whole symbols, sorted)."""
    return load_technical(spark, root).repartition("symbol").sortWithinPartitions("symbol", *bar_order())


# ---------------------------------------------------------------- portfolio and market steps


def portfolio_daily_job(spark, root):
    """Per date mean close, total volume, mean and deviation of returns, rows and mean RSI."""
    return portfolio.portfolio_daily(load_technical(spark, root))


def cumulative_return_job(spark, root):
    """Running sum of the daily mean return."""
    return portfolio.portfolio_performance(load_technical(spark, root)).select(
        "trade_date", "avg_daily_return", "cumulative_return"
    )


def portfolio_index_job(spark, root):
    """Portfolio index 100 x (1 + cumulative return)."""
    return portfolio.portfolio_performance(load_technical(spark, root)).select(
        "trade_date", "cumulative_return", "portfolio_value_normalized"
    )


def market_averages_job(spark, root):
    """Per date market mean close, volume and RSI and rows traded."""
    return portfolio.market_summary(load_technical(spark, root)).select(
        "trade_date", "market_avg_price", "market_avg_volume", "market_avg_rsi", "stocks_traded"
    )


def signal_breadth_job(spark, root):
    """Per date counts of buy, sell, oversold and overbought labels."""
    return portfolio.market_summary(load_technical(spark, root)).select(
        "trade_date", "buy_signals", "sell_signals", "oversold_count", "overbought_count"
    )


# ---------------------------------------------------------------- risk steps


def _risk_columns(spark, root, *cols):
    return risk.risk_metrics(load_clean(spark, root)).select("symbol", *cols)


def symbol_risk_stats_job(spark, root):
    """Per symbol mean and deviation of returns, close range and mean volume."""
    return risk.symbol_risk_stats(load_clean(spark, root)).select(
        "symbol",
        "company_name",
        "sector",
        "avg_daily_return",
        "volatility",
        "min_price_period",
        "max_price_period",
        "avg_daily_volume",
    )


def latest_price_job(spark, root):
    """Per symbol close on its latest trade date."""
    return risk.symbol_risk_stats(load_clean(spark, root)).select("symbol", "current_price")


def annualized_return_job(spark, root):
    """Per symbol mean daily return and its annualised value (x 252)."""
    return _risk_columns(spark, root, "avg_daily_return", "annualized_return")


def annualized_volatility_job(spark, root):
    """Per symbol return deviation and its annualised value (x sqrt 252)."""
    return _risk_columns(spark, root, "volatility", "annualized_volatility")


def sharpe_ratio_job(spark, root):
    """Per symbol annualised return over annualised volatility (0 without volatility)."""
    return _risk_columns(spark, root, "annualized_return", "annualized_volatility", "sharpe_ratio")


def period_price_range_job(spark, root):
    """Per symbol lowest and highest close and their range over the low."""
    return _risk_columns(spark, root, "min_price_period", "max_price_period", "price_range_pct")


def risk_category_job(spark, root):
    """Per symbol risk label from annualised volatility."""
    return _risk_columns(spark, root, "annualized_volatility", "risk_category")


def performance_category_job(spark, root):
    """Per symbol performance label from annualised return."""
    return _risk_columns(spark, root, "annualized_return", "performance_category")


# ---------------------------------------------------------------- scans and sinks


def sink_raw_bars_job(spark, root):
    """Stage the vendor landing and save it as headed CSV (replacing the old file); return it as read back."""
    path = f"{job_folder(spark, 'raw_sink', root)}/raw_stock_data"
    sinks.write_csv_table(order_raw_columns_job(spark, root), path, sort_by=["Symbol", "Date"])
    return sinks.read_csv_table(spark, path, schemas.STAGED_RAW_BARS)


def sink_single_csv_job(spark, root):
    """The risk table written as one headed, sorted CSV part file; returned as read back."""
    table = risk.risk_metrics(load_clean(spark, root))
    path = f"{job_folder(spark, 'single_csv', root)}/risk_metrics"
    sinks.write_csv_table(table, path, sort_by=["symbol"], single_file=True)
    return sinks.read_csv_table(spark, path, table.schema)

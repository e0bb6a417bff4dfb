"""Declared schemas and column orders of every table the package reads or writes."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# Staged raw bars as a previous ingest wrote them; Date is still text.
RAW_BARS = _struct(
    [
        ("Date", StringType()),
        ("Open", DoubleType()),
        ("High", DoubleType()),
        ("Low", DoubleType()),
        ("Close", DoubleType()),
        ("Volume", DoubleType()),
        ("Symbol", StringType()),
        ("Company_Name", StringType()),
        ("Sector", StringType()),
        ("Industry", StringType()),
    ]
)

# Raw bars as staging writes them, with Date already parsed.
STAGED_RAW_BARS = StructType(
    [StructField("Date", DateType(), True)] + list(RAW_BARS.fields[1:])
)

RAW_COLUMNS = [f.name for f in RAW_BARS.fields]

# Vendor daily series as landed, one block per fetched symbol.
VENDOR_SERIES = _struct(
    [
        ("symbol", StringType()),
        ("date", StringType()),
        ("open", DoubleType()),
        ("high", DoubleType()),
        ("low", DoubleType()),
        ("close", DoubleType()),
        ("volume", DoubleType()),
    ]
)

COMPANY_METADATA = _struct(
    [
        ("symbol", StringType()),
        ("name", StringType()),
        ("sector", StringType()),
        ("industry", StringType()),
    ]
)

SYMBOL_UNIVERSE = _struct([("symbol", StringType()), ("requested_order", LongType())])

# Stream of bar deliveries.
BAR_REVISIONS = _struct(
    [
        ("revision_id", LongType()),
        ("batch_id", LongType()),
        ("symbol", StringType()),
        ("trade_date", DateType()),
        ("open", DoubleType()),
        ("high", DoubleType()),
        ("low", DoubleType()),
        ("close", DoubleType()),
        ("volume", DoubleType()),
        ("ingested_at", TimestampType()),
    ]
)

CLEAN_BARS = _struct(
    [
        ("trade_date", DateType()),
        ("open_price", DoubleType()),
        ("high_price", DoubleType()),
        ("low_price", DoubleType()),
        ("close_price", DoubleType()),
        ("volume", LongType()),
        ("symbol", StringType()),
        ("company_name", StringType()),
        ("sector", StringType()),
        ("industry", StringType()),
        ("daily_return", DoubleType()),
        ("price_range", DoubleType()),
        ("price_range_pct", DoubleType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_BARS.fields]

TECHNICAL_EXTRA = [
    "ma_5",
    "ma_20",
    "ma_50",
    "price_change_1d",
    "price_change_pct_1d",
    "volatility_20d",
    "price_gain",
    "price_loss",
    "avg_gain_14",
    "avg_loss_14",
    "rsi",
    "ma_signal",
    "rsi_signal",
    "trend_signal",
]
TECHNICAL_COLUMNS = CLEAN_COLUMNS + TECHNICAL_EXTRA

PORTFOLIO_COLUMNS = [
    "trade_date",
    "avg_portfolio_price",
    "total_volume",
    "avg_daily_return",
    "portfolio_volatility",
    "active_stocks",
    "avg_rsi",
    "cumulative_return",
    "portfolio_value_normalized",
]

RISK_COLUMNS = [
    "symbol",
    "company_name",
    "sector",
    "avg_daily_return",
    "volatility",
    "min_price_period",
    "max_price_period",
    "avg_daily_volume",
    "current_price",
    "annualized_return",
    "annualized_volatility",
    "sharpe_ratio",
    "price_range_pct",
    "risk_category",
    "performance_category",
]

SUMMARY_COLUMNS = [
    "trade_date",
    "market_avg_price",
    "market_avg_volume",
    "market_avg_rsi",
    "stocks_traded",
    "buy_signals",
    "sell_signals",
    "oversold_count",
    "overbought_count",
]

__all__ = [
    "RAW_BARS",
    "STAGED_RAW_BARS",
    "RAW_COLUMNS",
    "VENDOR_SERIES",
    "COMPANY_METADATA",
    "SYMBOL_UNIVERSE",
    "BAR_REVISIONS",
    "CLEAN_BARS",
    "CLEAN_COLUMNS",
    "TECHNICAL_EXTRA",
    "TECHNICAL_COLUMNS",
    "PORTFOLIO_COLUMNS",
    "RISK_COLUMNS",
    "SUMMARY_COLUMNS",
]

"""Reference SQL for the jobs, in DuckDB's dialect.

Each constant states, in plain SQL over the input tables (``raw_bars``,
``vendor_series``, ``company_metadata``, ``symbol_universe``,
``bar_revisions``), what the job of the same name returns.  The test suite
runs them in DuckDB and compares the Spark jobs' results with them.  Shared
steps are written once and composed as common table expressions.
"""

# A date text is valid when it is exactly YYYY-MM-DD and names a real day.
VALID_DATE_SQL = """CASE WHEN length({c}) = 10 AND regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  THEN TRY_CAST({c} AS DATE) END"""


def _valid_date(column: str) -> str:
    return VALID_DATE_SQL.format(c=column)


def _usable(column: str) -> str:
    return f"({column} IS NOT NULL AND NOT isnan({column}) AND {column} > 0)"


def clean_sql(source: str = "raw_bars") -> str:
    """Clean bars over ``source`` (a table name or parenthesised query with the raw-bar columns)."""
    return f"""
SELECT trade_date, open_price, high_price, low_price, close_price, volume, symbol, company_name,
       sector, industry,
       (close_price - open_price) / NULLIF(open_price, 0) AS daily_return,
       high_price - low_price AS price_range,
       (high_price - low_price) / NULLIF(open_price, 0) AS price_range_pct
FROM (
  SELECT {_valid_date('"Date"')} AS trade_date, "Open" AS open_price, "High" AS high_price,
         "Low" AS low_price, "Close" AS close_price, CAST(trunc("Volume") AS BIGINT) AS volume,
         "Symbol" AS symbol, "Company_Name" AS company_name, "Sector" AS sector, "Industry" AS industry
  FROM {source}
  WHERE {_valid_date('"Date"')} IS NOT NULL AND {_usable('"Close"')} AND {_usable('"Volume"')}
)
"""


CLEAN_BARS_SQL = clean_sql()

_ORDER = (
    "trade_date, close_price, volume, open_price NULLS FIRST, high_price NULLS FIRST, low_price NULLS FIRST, "
    "company_name NULLS FIRST, sector NULLS FIRST, industry NULLS FIRST"
)
_W = f"PARTITION BY symbol ORDER BY {_ORDER}"

def technical_sql(clean_source: str, bar_index: bool = False) -> str:
    """The technical table over the clean bars that the query ``clean_source`` returns."""
    return f"""
WITH clean AS ({clean_source}),
l1 AS (
  SELECT *,
    row_number() OVER w AS bar_index,
    avg(close_price) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma_5,
    avg(close_price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma_20,
    avg(close_price) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma_50,
    close_price - lag(close_price) OVER w AS price_change_1d,
    (close_price - lag(close_price) OVER w) / NULLIF(lag(close_price) OVER w, 0) AS price_change_pct_1d,
    stddev_samp(daily_return) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS volatility_20d
  FROM clean WINDOW w AS ({_W})
),
l2 AS (
  SELECT *,
    CASE WHEN price_change_1d > 0 THEN price_change_1d ELSE 0.0 END AS price_gain,
    CASE WHEN price_change_1d < 0 THEN -price_change_1d ELSE 0.0 END AS price_loss
  FROM l1
),
l3 AS (
  SELECT *,
    avg(price_gain) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_gain_14,
    avg(price_loss) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_loss_14
  FROM l2 WINDOW w AS ({_W})
),
l4 AS (
  SELECT *, CASE WHEN avg_loss_14 = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + avg_gain_14 / avg_loss_14) END AS rsi
  FROM l3
)
SELECT trade_date, open_price, high_price, low_price, close_price, volume, symbol, company_name, sector,
  industry, daily_return, price_range, price_range_pct, ma_5, ma_20, ma_50, price_change_1d,{" bar_index," if bar_index else ""}
  price_change_pct_1d, volatility_20d, price_gain, price_loss, avg_gain_14, avg_loss_14, rsi,
  CASE WHEN close_price - ma_20 > 1e-9 THEN 'BUY' WHEN close_price - ma_20 < -1e-9 THEN 'SELL' ELSE 'HOLD' END AS ma_signal,
  CASE WHEN rsi - 30 < -1e-9 THEN 'OVERSOLD' WHEN rsi - 70 > 1e-9 THEN 'OVERBOUGHT' ELSE 'NEUTRAL' END AS rsi_signal,
  CASE WHEN ma_5 - ma_20 > 1e-9 AND ma_20 - ma_50 > 1e-9 THEN 'UPTREND'
       WHEN ma_5 - ma_20 < -1e-9 AND ma_20 - ma_50 < -1e-9 THEN 'DOWNTREND' ELSE 'SIDEWAYS' END AS trend_signal
FROM l4
"""

TECHNICAL_INDICATORS_SQL = technical_sql(CLEAN_BARS_SQL)

# The technical table plus each row's position in its symbol's bar order.
TECHNICAL_WITH_BAR_INDEX_SQL = technical_sql(CLEAN_BARS_SQL, bar_index=True)

PORTFOLIO_PERFORMANCE_SQL = f"""
WITH technical AS ({TECHNICAL_INDICATORS_SQL}),
daily AS (
  SELECT trade_date, avg(close_price) AS avg_portfolio_price, CAST(sum(volume) AS BIGINT) AS total_volume,
         avg(daily_return) AS avg_daily_return, stddev_samp(daily_return) AS portfolio_volatility,
         count(*) AS active_stocks, avg(rsi) AS avg_rsi
  FROM technical GROUP BY trade_date
)
SELECT *, 100.0 * (1.0 + cumulative_return) AS portfolio_value_normalized
FROM (
  SELECT *, sum(avg_daily_return) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS cumulative_return
  FROM daily
)
"""

RISK_METRICS_SQL_TEMPLATE = """
WITH src AS ({source}),
stats AS (
  SELECT symbol, min(company_name) AS company_name, min(sector) AS sector,
         avg({ret}) AS avg_daily_return, stddev_samp({ret}) AS volatility,
         min(close_price) AS min_price_period, max(close_price) AS max_price_period,
         avg(volume) AS avg_daily_volume,
         arg_max(close_price, (trade_date, close_price)) AS current_price
  FROM src GROUP BY symbol
),
ann AS (
  SELECT *, avg_daily_return * 252 AS annualized_return, volatility * sqrt(252.0) AS annualized_volatility
  FROM stats
)
SELECT symbol, company_name, sector, avg_daily_return, volatility, min_price_period, max_price_period,
  avg_daily_volume, current_price, annualized_return, annualized_volatility,
  CASE WHEN annualized_volatility > 0 THEN annualized_return / annualized_volatility ELSE 0.0 END AS sharpe_ratio,
  (max_price_period - min_price_period) / NULLIF(min_price_period, 0) AS price_range_pct,
  CASE WHEN annualized_volatility < 0.2 THEN 'Low Risk' WHEN annualized_volatility < 0.4 THEN 'Medium Risk'
       ELSE 'High Risk' END AS risk_category,
  CASE WHEN annualized_return > 0.15 THEN 'High Performer' WHEN annualized_return > 0.05 THEN 'Average Performer'
       ELSE 'Underperformer' END AS performance_category
FROM ann
"""

RISK_METRICS_SQL = RISK_METRICS_SQL_TEMPLATE.format(source=CLEAN_BARS_SQL, ret="daily_return")

RISK_METRICS_CLOSE_TO_CLOSE_SQL = RISK_METRICS_SQL_TEMPLATE.format(
    source=TECHNICAL_INDICATORS_SQL, ret="price_change_pct_1d"
)

DAILY_MARKET_SUMMARY_SQL = f"""
WITH technical AS ({TECHNICAL_INDICATORS_SQL})
SELECT trade_date, avg(close_price) AS market_avg_price, avg(volume) AS market_avg_volume,
       avg(rsi) AS market_avg_rsi, count(*) AS stocks_traded,
       count(*) FILTER (WHERE ma_signal = 'BUY') AS buy_signals,
       count(*) FILTER (WHERE ma_signal = 'SELL') AS sell_signals,
       count(*) FILTER (WHERE rsi_signal = 'OVERSOLD') AS oversold_count,
       count(*) FILTER (WHERE rsi_signal = 'OVERBOUGHT') AS overbought_count
FROM technical GROUP BY trade_date
"""

LATEST_INDICATORS_SQL = f"""
WITH technical AS ({TECHNICAL_INDICATORS_SQL})
SELECT CAST(row_number() OVER (ORDER BY trade_date DESC, symbol, close_price DESC) AS INTEGER) AS rank,
       trade_date, symbol, close_price, ma_20, rsi, ma_signal, rsi_signal
FROM technical
ORDER BY trade_date DESC, symbol, close_price DESC LIMIT 5
"""

TOP_PERFORMERS_SQL = f"""
WITH risk AS ({RISK_METRICS_SQL})
SELECT CAST(row_number() OVER (ORDER BY annualized_return DESC NULLS LAST, symbol) AS INTEGER) AS rank,
       symbol, annualized_return, annualized_volatility, sharpe_ratio, risk_category
FROM risk ORDER BY annualized_return DESC NULLS LAST, symbol LIMIT 10
"""

RECENT_PORTFOLIO_SQL = f"""
WITH p AS ({PORTFOLIO_PERFORMANCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY trade_date DESC) AS INTEGER) AS rank, trade_date,
       avg_portfolio_price, avg_daily_return, portfolio_volatility, avg_rsi
FROM p ORDER BY trade_date DESC LIMIT 5
"""

DATASET_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT 'raw' AS stage, count(*) AS n_rows, count(DISTINCT "Symbol") AS n_symbols,
       min({_valid_date('"Date"')}) AS first_date, max({_valid_date('"Date"')}) AS last_date
FROM raw_bars
UNION ALL
SELECT 'clean', count(*), count(DISTINCT symbol), min(trade_date), max(trade_date) FROM clean
"""

SYMBOL_COVERAGE_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, count(*) AS n_rows, count(DISTINCT trade_date) AS n_dates, min(trade_date) AS first_date,
       max(trade_date) AS last_date
FROM clean GROUP BY symbol
"""

_REASON_SQL = f"""CASE WHEN {_valid_date('"Date"')} IS NULL THEN 'bad_date'
  WHEN NOT {_usable('"Close"')} THEN 'bad_close'
  WHEN NOT {_usable('"Volume"')} THEN 'bad_volume' END"""

BAR_QUALITY_REPORT_SQL = f"""
WITH judged AS (SELECT *, {_REASON_SQL} AS reason FROM raw_bars)
SELECT "Symbol" AS symbol, count(*) AS raw_rows,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reason = 'bad_close') AS bad_close,
       count(*) FILTER (WHERE reason = 'bad_volume') AS bad_volume,
       count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason IS NULL AND ("Open" IS NULL OR "Open" = 0)) AS zero_open
FROM judged GROUP BY "Symbol"
"""

QUARANTINE_INVALID_BARS_SQL = f"""
SELECT * FROM (
  SELECT "Date", "Open", "High", "Low", "Close", "Volume", "Symbol", "Company_Name", "Sector", "Industry",
         {_REASON_SQL} AS reason
  FROM raw_bars
) WHERE reason IS NOT NULL
"""

OHLC_INCONSISTENT_BARS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT * FROM (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price,
    CASE WHEN low_price > high_price THEN 'low_above_high'
         WHEN high_price < open_price OR high_price < close_price THEN 'high_below_body'
         WHEN low_price > open_price OR low_price > close_price THEN 'low_above_body'
         WHEN open_price = 0 THEN 'zero_open' END AS violation
  FROM clean
) WHERE violation IS NOT NULL
"""

DUPLICATE_BAR_KEYS_SQL = f"""
WITH rows AS (SELECT *, {_valid_date('"Date"')} AS d FROM raw_bars),
versions AS (
  SELECT "Symbol", d, count(*) AS copies, any_value("Close") AS close
  FROM rows WHERE d IS NOT NULL
  GROUP BY "Symbol", d, "Date", "Open", "High", "Low", "Close", "Volume", "Company_Name", "Sector", "Industry"
)
SELECT "Symbol" AS symbol, d AS trade_date, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions,
       count(*) = 1 AS all_identical,
       min(close) AS min_close, max(close) AS max_close
FROM versions GROUP BY "Symbol", d HAVING sum(copies) > 1
"""

SECTOR_DAILY_PERFORMANCE_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT trade_date, sector, count(*) AS active_stocks, avg(close_price) AS avg_close,
       avg(daily_return) AS avg_daily_return, stddev_samp(daily_return) AS return_volatility,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM clean GROUP BY trade_date, sector
"""

SECTOR_SIGNAL_BREADTH_SQL = f"""
WITH technical AS ({TECHNICAL_INDICATORS_SQL})
SELECT trade_date, sector, count(*) AS stocks_traded,
       count(*) FILTER (WHERE ma_signal = 'BUY') AS buy_signals,
       count(*) FILTER (WHERE ma_signal = 'SELL') AS sell_signals,
       count(*) FILTER (WHERE rsi_signal = 'OVERSOLD') AS oversold_count,
       count(*) FILTER (WHERE rsi_signal = 'OVERBOUGHT') AS overbought_count,
       count(*) FILTER (WHERE trend_signal = 'UPTREND') AS uptrend_count,
       count(*) FILTER (WHERE trend_signal = 'DOWNTREND') AS downtrend_count
FROM technical GROUP BY trade_date, sector
"""

ADVANCE_DECLINE_SQL = f"""
WITH technical AS ({TECHNICAL_INDICATORS_SQL}),
c AS (
  SELECT trade_date,
         count(*) FILTER (WHERE price_change_1d > 0) AS advancers,
         count(*) FILTER (WHERE price_change_1d < 0) AS decliners,
         count(*) FILTER (WHERE price_change_1d = 0) AS unchanged,
         count(*) FILTER (WHERE price_change_1d IS NULL) AS no_prior
  FROM technical GROUP BY trade_date
)
SELECT *, CASE WHEN decliners > 0 THEN advancers / decliners END AS advance_decline_ratio,
       advancers - decliners AS net_advances
FROM c
"""

PORTFOLIO_DRAWDOWN_SQL = f"""
WITH p AS ({PORTFOLIO_PERFORMANCE_SQL}),
r AS (
  SELECT trade_date, portfolio_value_normalized,
         max(portfolio_value_normalized) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_peak
  FROM p
)
SELECT *, CASE WHEN running_peak > 0 THEN 1.0 - portfolio_value_normalized / running_peak END AS drawdown,
       coalesce(portfolio_value_normalized = running_peak, false) AS is_new_peak
FROM r
"""

COMPOUNDED_PORTFOLIO_INDEX_SQL = f"""
WITH p AS ({PORTFOLIO_PERFORMANCE_SQL})
SELECT trade_date, avg_daily_return,
       100.0 * exp(sum(coalesce(ln(1.0 + avg_daily_return), 0.0))
         OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS compounded_index,
       portfolio_value_normalized AS summed_index
FROM p
"""

RISK_PERFORMANCE_MATRIX_SQL = f"""
WITH risk AS ({RISK_METRICS_SQL}),
c AS (SELECT risk_category, performance_category, count(*) AS n_symbols FROM risk GROUP BY 1, 2)
SELECT *, n_symbols / sum(n_symbols) OVER () AS share FROM c
"""

INDUSTRY_RISK_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
risk AS ({RISK_METRICS_SQL}),
ind AS (SELECT symbol, min(industry) AS industry FROM clean GROUP BY symbol)
SELECT sector, industry, risk_category, count(*) AS n_symbols,
       avg(annualized_return) AS avg_annualized_return, avg(annualized_volatility) AS avg_annualized_volatility,
       avg(sharpe_ratio) AS avg_sharpe_ratio,
       count(*) FILTER (WHERE performance_category = 'High Performer') AS n_high_performers
FROM risk LEFT JOIN ind USING (symbol)
GROUP BY sector, industry, risk_category
"""

LATEST_SIGNALS_BY_SYMBOL_SQL = f"""
WITH technical AS ({TECHNICAL_WITH_BAR_INDEX_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_index DESC) AS rn FROM technical)
SELECT symbol, trade_date, close_price, ma_5, ma_20, ma_50, rsi, ma_signal, rsi_signal, trend_signal,
       trade_date = (SELECT max(trade_date) FROM technical) AS is_current
FROM ranked WHERE rn = 1
"""

DAILY_TOP_MOVERS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
r AS (SELECT * FROM clean WHERE daily_return IS NOT NULL),
g AS (
  SELECT trade_date, 'gainer' AS direction,
         CAST(row_number() OVER (PARTITION BY trade_date ORDER BY daily_return DESC, symbol, close_price DESC)
              AS INTEGER) AS rank,
         symbol, daily_return, close_price, volume
  FROM r
),
l AS (
  SELECT trade_date, 'loser' AS direction,
         CAST(row_number() OVER (PARTITION BY trade_date ORDER BY daily_return ASC, symbol, close_price DESC)
              AS INTEGER) AS rank,
         symbol, daily_return, close_price, volume
  FROM r
)
SELECT * FROM g WHERE rank <= 5 UNION ALL SELECT * FROM l WHERE rank <= 5
"""

MA_SIGNAL_CHANGES_SQL = f"""
WITH technical AS ({TECHNICAL_INDICATORS_SQL}),
c AS (SELECT *, lag(ma_signal) OVER ({_W}) AS previous_signal
      FROM technical)
SELECT symbol, trade_date, previous_signal, ma_signal, close_price, ma_20
FROM c WHERE previous_signal IS NOT NULL AND previous_signal <> ma_signal
"""

TREND_CHANGES_SQL = f"""
WITH technical AS ({TECHNICAL_INDICATORS_SQL}),
c AS (SELECT *, lag(trend_signal) OVER ({_W})
               AS previous_trend
      FROM technical)
SELECT symbol, trade_date, previous_trend, trend_signal, ma_5, ma_20, ma_50
FROM c WHERE previous_trend IS NOT NULL AND previous_trend <> trend_signal
"""

RSI_EXTREME_RUNS_SQL = f"""
WITH technical AS ({TECHNICAL_INDICATORS_SQL}),
s AS (
  SELECT *, CASE WHEN lag(rsi_signal) OVER ({_W})
                      IS DISTINCT FROM rsi_signal THEN 1 ELSE 0 END AS start
  FROM technical
),
n AS (
  SELECT *, sum(start) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s
)
SELECT symbol, rsi_signal, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_rows,
       min(rsi) AS min_rsi, max(rsi) AS max_rsi
FROM n WHERE rsi_signal IN ('OVERSOLD', 'OVERBOUGHT')
GROUP BY symbol, run, rsi_signal
"""

SIGNAL_FORWARD_RETURNS_SQL = f"""
WITH technical AS ({TECHNICAL_INDICATORS_SQL}),
f AS (
  SELECT *,
    lead(close_price, 1) OVER ({_W}) / close_price - 1.0
      AS fwd_return_1d,
    lead(close_price, 5) OVER ({_W}) / close_price - 1.0
      AS fwd_return_5d
  FROM technical
)
SELECT symbol, trade_date, ma_signal, rsi_signal, close_price, fwd_return_1d, fwd_return_5d
FROM f WHERE ma_signal IN ('BUY', 'SELL')
"""

SIGNAL_HIT_RATE_SQL = f"""
WITH f AS ({SIGNAL_FORWARD_RETURNS_SQL})
SELECT ma_signal, count(*) AS n_signals, count(fwd_return_1d) AS n_with_forward,
       avg(fwd_return_1d) AS avg_fwd_return_1d, avg(fwd_return_5d) AS avg_fwd_return_5d,
       CASE WHEN count(fwd_return_1d) > 0 THEN
         count(*) FILTER (WHERE (ma_signal = 'BUY' AND fwd_return_1d > 0) OR (ma_signal = 'SELL' AND fwd_return_1d < 0))
         / count(fwd_return_1d) END AS hit_rate
FROM f GROUP BY ma_signal
"""

MONTHLY_SYMBOL_RETURNS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
m AS (
  SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS n_bars,
         max(trade_date) AS last_date, arg_max(close_price, (trade_date, close_price)) AS month_close
  FROM clean GROUP BY symbol, month
)
SELECT *, month_close / lag(month_close) OVER (PARTITION BY symbol ORDER BY month) - 1.0 AS monthly_return
FROM m
"""

YEARLY_SYMBOL_PERFORMANCE_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
y AS (
  SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n_bars,
         arg_min(close_price, (trade_date, -close_price)) AS first_close,
         arg_max(close_price, (trade_date, close_price)) AS last_close,
         avg(daily_return) AS avg_daily_return, stddev_samp(daily_return) * sqrt(252.0) AS annualized_volatility,
         min(close_price) AS min_close, max(close_price) AS max_close
  FROM clean GROUP BY symbol, year
)
SELECT symbol, year, n_bars, first_close, last_close, last_close / first_close - 1.0 AS year_return,
       avg_daily_return, annualized_volatility, min_close, max_close
FROM y
"""

_MARKET_DAYS_SQL = """
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_index
         FROM (SELECT DISTINCT trade_date FROM clean))
"""

STALE_SYMBOLS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}), {_MARKET_DAYS_SQL},
last AS (SELECT symbol, max(trade_date) AS last_date FROM clean GROUP BY symbol)
SELECT symbol, last_date, (SELECT max(day_index) FROM days) - day_index AS days_behind
FROM last JOIN days ON days.trade_date = last.last_date
WHERE last_date < (SELECT max(trade_date) FROM clean)
"""

_GRID_SQL = """
spans AS (SELECT symbol, min(trade_date) AS first, max(trade_date) AS last FROM clean GROUP BY symbol),
grid AS (
  SELECT spans.symbol, days.trade_date, days.day_index
  FROM spans JOIN days ON days.trade_date BETWEEN spans.first AND spans.last
)
"""

CALENDAR_GAPS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}), {_MARKET_DAYS_SQL}, {_GRID_SQL},
missing AS (
  SELECT g.* FROM grid g
  WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.symbol = g.symbol AND c.trade_date = g.trade_date)
),
islands AS (
  SELECT *, day_index - row_number() OVER (PARTITION BY symbol ORDER BY day_index) AS island FROM missing
)
SELECT symbol, trade_date, count(*) OVER (PARTITION BY symbol, island) AS gap_length FROM islands
"""

FORWARD_FILLED_CLOSES_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}), {_MARKET_DAYS_SQL}, {_GRID_SQL},
daily AS (SELECT symbol, trade_date, max(close_price) AS c FROM clean GROUP BY symbol, trade_date),
panel AS (
  SELECT g.symbol, g.trade_date, g.day_index, d.c,
         max(CASE WHEN d.c IS NOT NULL THEN g.day_index END)
           OVER (PARTITION BY g.symbol ORDER BY g.day_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lb
  FROM grid g LEFT JOIN daily d ON d.symbol = g.symbol AND d.trade_date = g.trade_date
)
SELECT p.symbol, p.trade_date, d2.c AS close, p.c IS NULL AS is_filled, p.day_index - p.lb AS days_since_bar
FROM panel p JOIN grid g2 ON g2.symbol = p.symbol AND g2.day_index = p.lb
JOIN daily d2 ON d2.symbol = g2.symbol AND d2.trade_date = g2.trade_date
"""

NEW_HIGHS_LOWS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
f AS (
  SELECT *,
    count(*) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS n,
    max(close_price) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS hi,
    min(close_price) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS lo
  FROM clean WINDOW w AS ({_W})
)
SELECT trade_date, count(*) AS n_symbols,
       count(*) FILTER (WHERE n >= 252 AND close_price >= hi) AS new_highs,
       count(*) FILTER (WHERE n >= 252 AND close_price <= lo) AS new_lows
FROM f GROUP BY trade_date
"""

ROLLING_RISK_252_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
f AS (
  SELECT symbol, trade_date, close_price,
    count(daily_return) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS n_returns,
    avg(daily_return) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) * 252 AS rolling_annualized_return,
    stddev_samp(daily_return) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) * sqrt(252.0)
      AS rolling_annualized_volatility
  FROM clean WINDOW w AS ({_W})
)
SELECT *, CASE WHEN rolling_annualized_volatility > 0
               THEN rolling_annualized_return / rolling_annualized_volatility ELSE 0.0 END AS rolling_sharpe
FROM f
"""

SYMBOL_MAX_DRAWDOWN_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
b AS (
  SELECT symbol, trade_date, close_price,
         row_number() OVER ({_W}) AS pos,
         max(close_price) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM clean
),
d AS (SELECT *, 1.0 - close_price / peak AS dd FROM b),
t AS (SELECT symbol, arg_max((dd, -pos, trade_date, close_price, peak), (dd, -pos)) AS t FROM d GROUP BY symbol),
tt AS (SELECT symbol, t[1] AS max_drawdown, -t[2] AS tpos, t[3] AS trough_date, t[4] AS trough_close,
              t[5] AS tpeak FROM t),
p AS (
  SELECT tt.symbol, arg_min((d.trade_date, d.close_price), d.pos) AS p
  FROM tt JOIN d ON d.symbol = tt.symbol AND d.pos <= tt.tpos AND d.close_price = tt.tpeak
  GROUP BY tt.symbol
)
SELECT tt.symbol, max_drawdown, p.p[1] AS peak_date, trough_date, p.p[2] AS peak_close, trough_close
FROM tt JOIN p USING (symbol)
"""

SYMBOL_RETURN_CONTRIBUTION_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
r AS (SELECT symbol, trade_date, daily_return FROM clean WHERE daily_return IS NOT NULL),
c AS (SELECT *, daily_return / count(*) OVER (PARTITION BY trade_date) AS contribution FROM r)
SELECT symbol, count(DISTINCT trade_date) AS n_days, sum(contribution) AS contribution,
       count(*) FILTER (WHERE contribution > 0) / count(*) AS share_positive
FROM c GROUP BY symbol
"""

SYMBOL_BETA_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
mkt AS (SELECT trade_date, avg(daily_return) AS m FROM clean GROUP BY trade_date),
s AS (SELECT symbol, trade_date, avg(daily_return) AS r FROM clean WHERE daily_return IS NOT NULL
      GROUP BY symbol, trade_date),
j AS (SELECT s.symbol, s.r, mkt.m FROM s JOIN mkt USING (trade_date)),
st AS (SELECT symbol, count(*) AS n_dates, covar_samp(r, m) AS cov, var_samp(m) AS vm, var_samp(r) AS vs,
              corr(r, m) AS c FROM j GROUP BY symbol)
SELECT symbol, n_dates,
       CASE WHEN n_dates >= 2 AND vm > 0 AND vs > 0 THEN cov / vm END AS beta,
       CASE WHEN n_dates >= 2 AND vm > 0 AND vs > 0 THEN c END AS correlation
FROM st
"""

RECENT_BARS_FULL_WARMUP_SQL = f"""
WITH technical AS ({TECHNICAL_INDICATORS_SQL}),
r AS (SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS dr FROM technical)
SELECT * EXCLUDE (dr) FROM r WHERE dr <= 100
"""

MISSING_SYMBOLS_SQL = """
SELECT symbol, min(requested_order) AS first_requested_order, count(*) AS times_requested
FROM symbol_universe u
WHERE NOT EXISTS (SELECT 1 FROM vendor_series v WHERE v.symbol = u.symbol)
GROUP BY symbol
"""

STAGE_VENDOR_SERIES_SQL = f"""
SELECT {_valid_date('v.date')} AS "Date", v.open AS "Open", v.high AS "High", v.low AS "Low",
       v.close AS "Close", v.volume AS "Volume", v.symbol AS "Symbol",
       CASE WHEN m.symbol IS NULL THEN v.symbol ELSE m.name END AS "Company_Name",
       CASE WHEN m.symbol IS NULL THEN 'Unknown' ELSE m.sector END AS "Sector",
       CASE WHEN m.symbol IS NULL THEN 'Unknown' ELSE m.industry END AS "Industry"
FROM vendor_series v LEFT JOIN company_metadata m ON m.symbol = v.symbol
WHERE v.symbol IN (SELECT symbol FROM symbol_universe) AND {_valid_date('v.date')} IS NOT NULL
"""

CLOSE_MATRIX_LONG_SQL = f"""
WITH req AS (SELECT symbol, min(requested_order) AS requested_order FROM symbol_universe GROUP BY symbol),
rows AS (
  SELECT v.symbol, {_valid_date('v.date')} AS date, v.close FROM vendor_series v
  WHERE v.symbol IN (SELECT symbol FROM req)
),
per_day AS (SELECT symbol, date, max(close) AS close FROM rows WHERE date IS NOT NULL GROUP BY symbol, date),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM per_day)
  WHERE rn <= 100
),
dates AS (SELECT DISTINCT date FROM kept),
syms AS (SELECT DISTINCT symbol FROM kept)
SELECT d.date, s.symbol, k.close, req.requested_order
FROM dates d CROSS JOIN syms s
JOIN req ON req.symbol = s.symbol
LEFT JOIN kept k ON k.symbol = s.symbol AND k.date = d.date
"""

BAR_CORRECTIONS_SQL = """
WITH g AS (
  SELECT symbol, trade_date, count(DISTINCT revision_id) AS n_revisions,
         arg_min((ingested_at, close), (ingested_at, revision_id)) AS f,
         arg_max((ingested_at, close), (ingested_at, revision_id)) AS l
  FROM bar_revisions GROUP BY symbol, trade_date
)
SELECT symbol, trade_date, n_revisions, f[1] AS first_ingested_at, l[1] AS last_ingested_at,
       f[2] AS first_close, l[2] AS last_close, l[2] - f[2] AS close_change
FROM g WHERE n_revisions >= 2
"""

DELIVERY_LATENCY_SQL = """
WITH f AS (
  SELECT symbol, trade_date,
         (epoch_us(min(ingested_at)) - epoch_us(CAST(trade_date AS TIMESTAMP))) / 3600000000.0 AS h
  FROM bar_revisions GROUP BY symbol, trade_date
)
SELECT trade_date, count(*) AS n_keys, avg(h) AS avg_latency_hours, max(h) AS max_latency_hours,
       count(*) FILTER (WHERE h > 48) AS n_late
FROM f GROUP BY trade_date
"""

_LATEST_USABLE_SQL = f"""
latest AS (
  SELECT symbol, trade_date,
         arg_max((open, high, low, close, volume, revision_id, ingested_at), (ingested_at, revision_id))
           FILTER (WHERE {_usable('close')} AND {_usable('volume')}) AS b,
         count(DISTINCT revision_id) AS n_revisions
  FROM bar_revisions GROUP BY symbol, trade_date
)
"""

STREAMING_BAR_INGEST_SQL = f"""
WITH {_LATEST_USABLE_SQL}
SELECT symbol, trade_date, b[1] AS open, b[2] AS high, b[3] AS low, b[4] AS close,
       CAST(trunc(b[5]) AS BIGINT) AS volume, b[6] AS revision_id, b[7] AS ingested_at, n_revisions
FROM latest WHERE b IS NOT NULL
"""

STREAMING_DAILY_TOTALS_SQL = f"""
WITH cur AS ({STREAMING_BAR_INGEST_SQL})
SELECT trade_date, count(*) AS stocks_traded, CAST(sum(volume) AS BIGINT) AS total_volume, avg(close) AS avg_close
FROM cur GROUP BY trade_date
"""

REVISION_UPSERT_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}), cur AS ({STREAMING_BAR_INGEST_SQL})
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, 'clean' AS source,
       CAST(NULL AS BIGINT) AS revision_id
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.symbol = c.symbol AND cur.trade_date = c.trade_date)
UNION ALL
SELECT symbol, trade_date, open, high, low, close, volume, 'revision', revision_id FROM cur
"""

MERGE_VENDOR_FETCH_SQL = f"""
WITH fresh AS (
  SELECT DISTINCT {_valid_date('v.date')} AS "Date", v.open AS "Open", v.high AS "High", v.low AS "Low",
         v.close AS "Close", v.volume AS "Volume", v.symbol AS "Symbol",
         CASE WHEN m.symbol IS NULL THEN v.symbol ELSE m.name END AS "Company_Name",
         CASE WHEN m.symbol IS NULL THEN 'Unknown' ELSE m.sector END AS "Sector",
         CASE WHEN m.symbol IS NULL THEN 'Unknown' ELSE m.industry END AS "Industry"
  FROM vendor_series v LEFT JOIN company_metadata m ON m.symbol = v.symbol
  WHERE {_valid_date('v.date')} IS NOT NULL
),
staged AS (
  SELECT {_valid_date('"Date"')} AS "Date", "Open", "High", "Low", "Close", "Volume", "Symbol", "Company_Name",
         "Sector", "Industry"
  FROM raw_bars WHERE {_valid_date('"Date"')} IS NOT NULL
)
SELECT * FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f."Symbol" = s."Symbol" AND f."Date" = s."Date")
UNION ALL
SELECT * FROM fresh
"""

APPROX_SYMBOLS_EXACT_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT sector, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n_bars, count(DISTINCT symbol) AS approx_symbols
FROM clean GROUP BY sector, year
"""

INDUSTRY_RETURN_CORRELATION_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
r AS (
  SELECT symbol, industry, trade_date, avg(daily_return) AS ret FROM clean
  WHERE daily_return IS NOT NULL AND industry IS NOT NULL GROUP BY symbol, industry, trade_date
)
SELECT a.industry, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_common_dates,
       CASE WHEN var_pop(a.ret) > 0 AND var_pop(b.ret) > 0 THEN greatest(-1.0, least(1.0, corr(a.ret, b.ret))) END
         AS correlation
FROM r a JOIN r b ON a.industry = b.industry AND a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY a.industry, a.symbol, b.symbol
HAVING count(*) >= 20
"""

VENDOR_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT "Symbol" AS symbol, {_valid_date('"Date"')} AS trade_date, "Close" AS close, "Open" AS open,
         "Volume" AS volume
  FROM raw_bars WHERE {_valid_date('"Date"')} IS NOT NULL
),
v AS (
  SELECT symbol, {_valid_date('date')} AS trade_date, close, open, volume
  FROM vendor_series WHERE {_valid_date('date')} IS NOT NULL
),
rs AS (
  SELECT symbol, trade_date, count(*) > 1 AS conflict, any_value(close) AS close, any_value(open) AS open,
         any_value(volume) AS volume
  FROM (SELECT DISTINCT * FROM r) GROUP BY symbol, trade_date
),
vs AS (
  SELECT symbol, trade_date, count(*) > 1 AS conflict, any_value(close) AS close, any_value(open) AS open,
         any_value(volume) AS volume
  FROM (SELECT DISTINCT * FROM v) GROUP BY symbol, trade_date
),
j AS (
  SELECT rs.symbol, rs.trade_date, rs.conflict AS rc, vs.conflict AS vc,
         rs.close AS r_close, vs.close AS v_close, rs.volume AS r_volume, vs.volume AS v_volume,
         (rs.close IS DISTINCT FROM vs.close OR coalesce(isnan(rs.close) OR isnan(vs.close), false)
          OR rs.open IS DISTINCT FROM vs.open OR coalesce(isnan(rs.open) OR isnan(vs.open), false)
          OR rs.volume IS DISTINCT FROM vs.volume OR coalesce(isnan(rs.volume) OR isnan(vs.volume), false)) AS mism
  FROM rs JOIN vs USING (symbol, trade_date)
)
SELECT symbol, trade_date,
       CASE WHEN NOT rc THEN r_close END AS raw_close, CASE WHEN NOT vc THEN v_close END AS vendor_close,
       CASE WHEN NOT rc THEN r_volume END AS raw_volume, CASE WHEN NOT vc THEN v_volume END AS vendor_volume,
       CASE WHEN rc THEN 'conflict_raw' WHEN vc THEN 'conflict_vendor' ELSE 'mismatch' END AS status
FROM j WHERE rc OR vc OR mism
"""

COMPACT_MODE_INDICATORS_SQL = technical_sql(
    clean_sql(
        f"""(SELECT * EXCLUDE (d, dr) FROM (
  SELECT *, dense_rank() OVER (PARTITION BY "Symbol" ORDER BY d DESC) AS dr
  FROM (SELECT *, {_valid_date('"Date"')} AS d FROM raw_bars) WHERE d IS NOT NULL
) WHERE dr <= 100)"""
    )
)

_MERGED_CLEAN_SQL = f"""
WITH c AS ({CLEAN_BARS_SQL}),
cur AS ({STREAMING_BAR_INGEST_SQL}),
meta AS (SELECT symbol, min(company_name) AS company_name, min(sector) AS sector, min(industry) AS industry
         FROM c GROUP BY symbol)
SELECT * FROM c
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.symbol = c.symbol AND cur.trade_date = c.trade_date)
UNION ALL
SELECT trade_date, open, high, low, close, volume, symbol, meta.company_name, meta.sector, meta.industry,
       (close - open) / NULLIF(open, 0), high - low, (high - low) / NULLIF(open, 0)
FROM cur LEFT JOIN meta USING (symbol)
"""

INCREMENTAL_INDICATOR_REFRESH_SQL = technical_sql(_MERGED_CLEAN_SQL)

DASHBOARD_EXPORT_SQL = f"""
SELECT 'stock_technical_data' AS dataset, (SELECT count(*) FROM ({CLEAN_BARS_SQL})) AS row_count
UNION ALL SELECT 'portfolio_performance', (SELECT count(DISTINCT trade_date) FROM ({CLEAN_BARS_SQL}))
UNION ALL SELECT 'risk_metrics', (SELECT count(DISTINCT symbol) FROM ({CLEAN_BARS_SQL}))
UNION ALL SELECT 'daily_market_summary', (SELECT count(DISTINCT trade_date) FROM ({CLEAN_BARS_SQL}))
"""

# Queries whose result this SQL states exactly, by job name.
_RETURN_SERIES_SQL = f"""clean AS ({CLEAN_BARS_SQL}),
series AS (
  SELECT 'symbol' AS scope, symbol, trade_date, daily_return AS ret FROM clean WHERE daily_return IS NOT NULL
  UNION ALL
  SELECT 'portfolio', NULL, trade_date, avg(daily_return) FROM clean GROUP BY trade_date HAVING count(daily_return) > 0
)"""

TAIL_RISK_REPORT_SQL = f"""
WITH {_RETURN_SERIES_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scope, symbol ORDER BY ret) AS place,
         count(*) OVER (PARTITION BY scope, symbol) AS n
  FROM series
)
SELECT scope, symbol, count(*) AS n_returns,
       -max(ret) FILTER (WHERE place <= ceil(n / 20)) AS var_95, -max(ret) FILTER (WHERE place <= ceil(n / 100)) AS var_99,
       -avg(ret) FILTER (WHERE place <= ceil(n / 20)) AS es_95, -avg(ret) FILTER (WHERE place <= ceil(n / 100)) AS es_99
FROM ranked GROUP BY scope, symbol
"""

VAR_BACKTEST_SQL = f"""
WITH {_RETURN_SERIES_SQL},
daily AS (SELECT scope, symbol, trade_date, avg(ret) AS ret FROM series GROUP BY ALL),
f AS (
  SELECT *, list(ret) OVER (PARTITION BY scope, symbol ORDER BY trade_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) AS past
  FROM daily
),
e AS (SELECT scope, symbol, CAST(year(trade_date) AS INTEGER) AS year, -ret + list_sort(past)[3] AS excess FROM f WHERE len(past) = 250)
SELECT scope, symbol, year, count(*) AS n_forecasts, count(*) FILTER (WHERE excess > 1e-9) AS n_exceptions,
       max(excess) FILTER (WHERE excess > 1e-9) AS worst_excess,
       CASE WHEN n_exceptions <= 4 THEN 'Green' WHEN n_exceptions <= 9 THEN 'Yellow' ELSE 'Red' END AS zone
FROM e GROUP BY scope, symbol, year
"""

SIGNAL_STRATEGY_BACKTEST_SQL = f"""
WITH t AS ({TECHNICAL_WITH_BAR_INDEX_SQL}),
moves AS (
  SELECT symbol, bar_index, close_price, 'MA' AS strategy,
         CASE ma_signal WHEN 'BUY' THEN 1 WHEN 'SELL' THEN 0 END AS move FROM t
  UNION ALL
  SELECT symbol, bar_index, close_price, 'RSI', CASE rsi_signal WHEN 'OVERSOLD' THEN 1 WHEN 'OVERBOUGHT' THEN 0 END FROM t
),
positions AS (
  SELECT *, coalesce(last_value(move IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS inside,
         coalesce(last_value(move IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held,
         close_price / lag(close_price) OVER w AS step
  FROM moves WINDOW w AS (PARTITION BY symbol, strategy ORDER BY bar_index)
)
SELECT symbol, strategy, count(*) FILTER (WHERE inside = 1 AND held = 0) AS n_entries, count(*) FILTER (WHERE held = 1) AS bars_held,
       coalesce(product(step) FILTER (WHERE held = 1), 1.0) AS strategy_growth,
       arg_max(close_price, bar_index) / arg_min(close_price, bar_index) AS hold_growth
FROM positions GROUP BY symbol, strategy
"""

SHARPE_ROTATION_BACKTEST_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}), monthly AS ({MONTHLY_SYMBOL_RETURNS_SQL}),
last_year AS (
  SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS chosen_in, row_number() OVER ({_W}) AS n,
         avg(daily_return) OVER ({_W} ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) * 252 AS ret,
         stddev_samp(daily_return) OVER ({_W} ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) * sqrt(252.0) AS vol
  FROM clean
),
ends AS (SELECT * FROM last_year QUALIFY row_number() OVER (PARTITION BY symbol, chosen_in ORDER BY n DESC) = 1),
chosen AS (
  SELECT symbol, chosen_in FROM ends WHERE n >= 252
  QUALIFY row_number() OVER (PARTITION BY chosen_in ORDER BY CASE WHEN vol > 0 THEN ret / vol ELSE 0.0 END DESC, symbol) <= 10
),
months AS (SELECT month AS chosen_in, lead(month) OVER (ORDER BY month) AS month FROM (SELECT DISTINCT month FROM monthly)),
earned AS (
  SELECT months.month, count(*) AS n_held, avg(coalesce(monthly_return, 0.0)) AS portfolio_return
  FROM chosen JOIN months USING (chosen_in) LEFT JOIN monthly ON monthly.symbol = chosen.symbol AND monthly.month = months.month
  WHERE months.month IS NOT NULL GROUP BY months.month
)
SELECT *, product(1 + portfolio_return) OVER (ORDER BY month) AS growth FROM earned
"""

BAR_VERSION_HISTORY_SQL = f"""
WITH usable AS (
  SELECT DISTINCT symbol, trade_date, open, high, low, close, CAST(trunc(volume) AS BIGINT) AS volume, revision_id, ingested_at
  FROM bar_revisions WHERE {_usable("close")} AND {_usable("volume")}
),
arrived AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, ingested_at ORDER BY revision_id DESC) = 1
),
compared AS (
  SELECT *, row_number() OVER w AS place, row(open, high, low, close, volume) IS DISTINCT FROM lag(row(open, high, low, close, volume)) OVER w AS changed
  FROM arrived WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY ingested_at)
)
SELECT symbol, trade_date, row_number() OVER w AS version, open, high, low, close, volume, revision_id,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM compared WHERE changed OR place = 1 WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY ingested_at)
"""

BENCHMARK_COMPARISON_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
benchmark AS (SELECT symbol FROM clean GROUP BY symbol ORDER BY count(DISTINCT trade_date) DESC, symbol LIMIT 1),
b AS (SELECT trade_date, avg(daily_return) AS benchmark_return FROM clean WHERE symbol IN (FROM benchmark) GROUP BY trade_date),
p AS (SELECT trade_date, avg(daily_return) AS portfolio_return FROM clean GROUP BY trade_date)
SELECT trade_date, portfolio_return, benchmark_return, 100 * (1 + sum(portfolio_return) OVER w) AS portfolio_index,
       100 * (1 + sum(benchmark_return) OVER w) AS benchmark_index, portfolio_return - benchmark_return AS active_return,
       stddev_samp(portfolio_return - benchmark_return) OVER (ORDER BY trade_date ROWS 251 PRECEDING) * sqrt(252) AS tracking_error
FROM b JOIN p USING (trade_date) WHERE benchmark_return IS NOT NULL WINDOW w AS (ORDER BY trade_date)
"""

SECTOR_ROTATION_SQL = f"""
WITH d AS ({SECTOR_DAILY_PERFORMANCE_SQL}),
m AS (
  SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month, sector, count(*) AS n_days, sum(avg_daily_return) AS sector_return
  FROM d GROUP BY month, sector
)
SELECT *, CASE WHEN sector_return IS NOT NULL THEN
  CAST(1 + (SELECT count(*) FROM m AS o WHERE o.month = m.month AND o.sector_return > m.sector_return) AS INTEGER) END AS rank
FROM m
"""

SYMBOL_VOLUME_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, CAST(isodow(trade_date) AS INTEGER) AS weekday, count(*) AS n_bars, avg(volume) AS mean_volume,
       CAST(median(volume) AS DOUBLE) AS median_volume
FROM clean GROUP BY symbol, weekday
"""

PRICE_CANDLES_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
rows AS (
  SELECT symbol, period, CAST(date_trunc(period, trade_date) AS DATE) AS period_start, trade_date, volume, close_price AS c,
         CASE WHEN {_usable("open_price")} THEN open_price END AS o, CASE WHEN {_usable("high_price")} THEN high_price END AS h,
         CASE WHEN {_usable("low_price")} THEN low_price END AS l
  FROM clean, (VALUES ('week'), ('month'), ('year')) AS p(period)
)
SELECT symbol, period, period_start, arg_min(o, (trade_date, -o)) FILTER (WHERE o IS NOT NULL) AS open_price,
       max(greatest(o, h, l, c)) AS high_price, min(least(o, h, l, c)) AS low_price, arg_max(c, (trade_date, c)) AS close_price,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars
FROM rows GROUP BY symbol, period, period_start
"""

PERFORMANCE_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}), closes AS (SELECT symbol, trade_date, max(close_price) AS close FROM clean GROUP BY ALL),
report AS (SELECT max(trade_date) AS day FROM clean),
horizons AS (
  SELECT horizon, CAST(day - to_months(months) AS DATE) AS start, years
  FROM report, (VALUES ('1M', 1, NULL), ('3M', 3, NULL), ('6M', 6, NULL), ('1Y', 12, 1), ('3Y', 36, 3), ('5Y', 60, 5), ('10Y', 120, 10))
    AS h(horizon, months, years)
  UNION ALL SELECT 'YTD', CAST(date_trunc('year', day) AS DATE) - 1, NULL FROM report
),
found AS (
  SELECT symbol, horizon, years, max(trade_date) FILTER (WHERE trade_date <= start) AS start_date, max(trade_date) AS end_date,
         arg_max(close, trade_date) / arg_max(close, trade_date) FILTER (WHERE trade_date <= start) - 1 AS total_return
  FROM closes, horizons GROUP BY symbol, horizon, years, start HAVING start_date IS NOT NULL AND end_date > start
)
SELECT symbol, horizon, start_date, end_date, total_return, pow(1 + total_return, 1.0 / years) - 1 AS annualized_return,
       rank() OVER (PARTITION BY horizon ORDER BY total_return DESC) AS rank
FROM found
"""

REFERENCE_SQL = {
}


def _from(source_sql: str, name: str, columns: str) -> str:
    return f"WITH {name} AS ({source_sql}) SELECT {columns} FROM {name}"


_VENDOR_RAW_SQL = f"""
SELECT {_valid_date('v.date')} AS "Date", v.open AS "Open", v.high AS "High", v.low AS "Low",
       v.close AS "Close", v.volume AS "Volume", v.symbol AS "Symbol",
       CASE WHEN m.symbol IS NULL THEN v.symbol ELSE m.name END AS "Company_Name",
       CASE WHEN m.symbol IS NULL THEN 'Unknown' ELSE m.sector END AS "Sector",
       CASE WHEN m.symbol IS NULL THEN 'Unknown' ELSE m.industry END AS "Industry"
FROM vendor_series v LEFT JOIN company_metadata m ON m.symbol = v.symbol
WHERE {_valid_date('v.date')} IS NOT NULL
"""

_CLOSE_SERIES_SQL = f"""
WITH req AS (SELECT symbol, min(requested_order) AS requested_order FROM symbol_universe GROUP BY symbol),
per_day AS (
  SELECT v.symbol, req.requested_order, {_valid_date('v.date')} AS date, max(v.close) AS close
  FROM vendor_series v JOIN req ON req.symbol = v.symbol
  WHERE {_valid_date('v.date')} IS NOT NULL
  GROUP BY v.symbol, req.requested_order, date
)
SELECT symbol, requested_order, date, close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM per_day
) WHERE rn <= 100
"""

_RISK_STATS_COLUMNS = (
    "symbol, company_name, sector, avg_daily_return, volatility, min_price_period, max_price_period, "
    "avg_daily_volume"
)

# Single pipeline steps whose result this SQL states exactly, by job name.
STEP_SQL = {
    "select_universe": "SELECT * FROM vendor_series WHERE symbol IN (SELECT symbol FROM symbol_universe)",
    "normalize_columns": 'SELECT symbol AS "Symbol", date AS "Date", open AS "Open", high AS "High", '
    'low AS "Low", close AS "Close", volume AS "Volume" FROM vendor_series',
    "require_columns": 'SELECT date AS "Date", open AS "Open", high AS "High", low AS "Low", close AS "Close", '
    'volume AS "Volume", symbol AS "Symbol" FROM vendor_series',
    "parse_dates": f"SELECT symbol, date, {_valid_date('date')} AS trade_date FROM vendor_series",
    "enrich_metadata": _VENDOR_RAW_SQL,
    "order_raw_columns": STAGE_VENDOR_SERIES_SQL,
    "lookback": f"""WITH s AS ({STAGE_VENDOR_SERIES_SQL})
SELECT * EXCLUDE (dr) FROM (SELECT *, dense_rank() OVER (PARTITION BY "Symbol" ORDER BY "Date" DESC) AS dr FROM s)
WHERE dr <= 100""",
    "union_series": f"""SELECT {_valid_date('"Date"')} AS "Date", "Open", "High", "Low", "Close", "Volume", "Symbol",
  "Company_Name", "Sector", "Industry" FROM raw_bars WHERE {_valid_date('"Date"')} IS NOT NULL
UNION ALL {STAGE_VENDOR_SERIES_SQL}""",
    "close_series": _CLOSE_SERIES_SQL,
    "filter_valid_bars": f"""SELECT * FROM raw_bars
WHERE {_valid_date('"Date"')} IS NOT NULL AND {_usable('"Close"')} AND {_usable('"Volume"')}""",
    "cast_bars": _from(
        CLEAN_BARS_SQL,
        "clean",
        "trade_date, open_price, high_price, low_price, close_price, volume, symbol, company_name, sector, industry",
    ),
    "intraday_return": _from(CLEAN_BARS_SQL, "clean", "symbol, trade_date, open_price, close_price, daily_return"),
    "price_range": _from(CLEAN_BARS_SQL, "clean", "symbol, trade_date, high_price, low_price, price_range"),
    "price_range_pct": _from(
        CLEAN_BARS_SQL, "clean", "symbol, trade_date, high_price, low_price, open_price, price_range_pct"
    ),
    "moving_averages": _from(TECHNICAL_INDICATORS_SQL, "t", "symbol, trade_date, close_price, ma_5, ma_20, ma_50"),
    "price_change": _from(TECHNICAL_INDICATORS_SQL, "t", "symbol, trade_date, close_price, price_change_1d"),
    "price_change_pct": _from(TECHNICAL_INDICATORS_SQL, "t", "symbol, trade_date, close_price, price_change_pct_1d"),
    "rolling_volatility": _from(TECHNICAL_INDICATORS_SQL, "t", "symbol, trade_date, daily_return, volatility_20d"),
    "gain_loss": _from(TECHNICAL_INDICATORS_SQL, "t", "symbol, trade_date, price_change_1d, price_gain, price_loss"),
    "average_gain_loss": _from(TECHNICAL_INDICATORS_SQL, "t", "symbol, trade_date, avg_gain_14, avg_loss_14"),
    "rsi": _from(TECHNICAL_INDICATORS_SQL, "t", "symbol, trade_date, avg_gain_14, avg_loss_14, rsi"),
    "ma_signal": _from(TECHNICAL_INDICATORS_SQL, "t", "symbol, trade_date, close_price, ma_20, ma_signal"),
    "rsi_signal": _from(TECHNICAL_INDICATORS_SQL, "t", "symbol, trade_date, rsi, rsi_signal"),
    "trend_signal": _from(TECHNICAL_INDICATORS_SQL, "t", "symbol, trade_date, ma_5, ma_20, ma_50, trend_signal"),
    "sort_chronological": TECHNICAL_INDICATORS_SQL,
    "portfolio_daily": _from(
        PORTFOLIO_PERFORMANCE_SQL,
        "p",
        "trade_date, avg_portfolio_price, total_volume, avg_daily_return, portfolio_volatility, active_stocks, avg_rsi",
    ),
    "cumulative_return": _from(PORTFOLIO_PERFORMANCE_SQL, "p", "trade_date, avg_daily_return, cumulative_return"),
    "portfolio_index": _from(PORTFOLIO_PERFORMANCE_SQL, "p", "trade_date, cumulative_return, portfolio_value_normalized"),
    "market_averages": _from(
        DAILY_MARKET_SUMMARY_SQL, "m", "trade_date, market_avg_price, market_avg_volume, market_avg_rsi, stocks_traded"
    ),
    "signal_breadth": _from(
        DAILY_MARKET_SUMMARY_SQL, "m", "trade_date, buy_signals, sell_signals, oversold_count, overbought_count"
    ),
    "symbol_risk_stats": _from(RISK_METRICS_SQL, "r", _RISK_STATS_COLUMNS),
    "latest_price": _from(RISK_METRICS_SQL, "r", "symbol, current_price"),
    "annualized_return": _from(RISK_METRICS_SQL, "r", "symbol, avg_daily_return, annualized_return"),
    "annualized_volatility": _from(RISK_METRICS_SQL, "r", "symbol, volatility, annualized_volatility"),
    "sharpe_ratio": _from(RISK_METRICS_SQL, "r", "symbol, annualized_return, annualized_volatility, sharpe_ratio"),
    "period_price_range": _from(RISK_METRICS_SQL, "r", "symbol, min_price_period, max_price_period, price_range_pct"),
    "risk_category": _from(RISK_METRICS_SQL, "r", "symbol, annualized_volatility, risk_category"),
    "performance_category": _from(RISK_METRICS_SQL, "r", "symbol, annualized_return, performance_category"),
    "sink_raw_bars": STAGE_VENDOR_SERIES_SQL,
    "sink_single_csv": RISK_METRICS_SQL,
}

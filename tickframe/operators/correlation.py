"""Pairwise correlation of daily returns between symbols of the same industry.

All pairs of an industry's symbols are wanted, so the work is quadratic in
the industry's size by nature; what must not happen is materialising one row
per pair and per day, nor gathering a whole (possibly very large) industry in
one task.  Instead each symbol's returns become one row with two arrays, and
each industry's symbols are hashed into blocks of about ``block_size``
symbols.  Every block pair of an industry is one group: the series of both
blocks are routed to it (each series is replicated once per block of its
industry), laid out as two dates x symbols matrices and reduced with matrix
products to the six pair sums (common dates, sums, sums of squares and cross
products).  A group holds at most two blocks' series, bounded by
``2 * block_size`` symbols times the trading calendar, however skewed the
industries are.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.attribution import symbol_daily_returns

# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "industry string, symbol_a string, symbol_b string, n_common_dates bigint, correlation double"

# A variance below this fraction of the sum of squares is treated as zero.
ZERO_VARIANCE = 1e-12


def _centred(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each column around its own mean, 0 where missing, and which values are there."""
    there = ~np.isnan(values)
    mean = np.where(there, values, 0.0).sum(axis=0) / np.maximum(there.sum(axis=0), 1)
    return np.where(there, values - mean, 0.0), there.astype("float64")


def _pair_stats(series: pa.Table, min_common: int) -> pa.Table:
    """Correlations between the symbols of a group's two blocks, or among those of its only one."""
    series = series.combine_chunks()
    symbols = series["symbol"].combine_chunks()
    lists = series["days"].combine_chunks()
    days, row = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    wide = np.full((len(days), len(symbols)), np.nan)
    wide[row, np.repeat(np.arange(len(symbols)), lists.value_lengths())] = series["returns"].combine_chunks().flatten().to_numpy()
    # Correlation does not change around the mean, and precision improves.
    x, m = _centred(wide)
    place = np.empty(len(symbols), dtype="int64")
    place[np.argsort(np.array(symbols.to_pylist(), dtype=object))] = np.arange(len(symbols))
    block, first, second = (series[name].to_numpy() for name in ("_b", "_bi", "_bj"))
    left, right = np.flatnonzero(block == first[0]), np.flatnonzero(block == second[0])
    xa, ma, xb, mb = x[:, left], m[:, left], x[:, right], m[:, right]
    n = ma.T @ mb
    sx, sy = xa.T @ mb, ma.T @ xb
    sxx, syy = (xa * xa).T @ mb, ma.T @ (xb * xb)
    with np.errstate(invalid="ignore", divide="ignore"):
        vx, vy = sxx - sx * sx / n, syy - sy * sy / n
        corr = np.clip((xa.T @ xb - sx * sy / n) / np.sqrt(vx * vy), -1.0, 1.0)
    corr[(vx <= ZERO_VARIANCE * sxx) | (vy <= ZERO_VARIANCE * syy)] = np.nan
    wanted = n >= min_common
    if first[0] == second[0]:
        wanted &= place[left][:, None] < place[right]
    i, j = np.nonzero(wanted)
    a, b = left[i], right[j]
    # Each pair once, as (smaller, larger) by code point.
    a, b = np.where(place[a] < place[b], a, b), np.where(place[a] < place[b], b, a)
    return pa.table(
        {
            "industry": pa.repeat(series["industry"][0], len(a)),
            "symbol_a": symbols.take(pa.array(a)),
            "symbol_b": symbols.take(pa.array(b)),
            "n_common_dates": n[i, j].astype("int64"),
            "correlation": pa.array(corr[i, j], from_pandas=True),
        }
    )


def industry_return_correlation(clean: DataFrame, min_common=20, block_size=1024) -> DataFrame:
    """Per pair of same-industry symbols with at least ``min_common`` common return dates: count and correlation.

    Rows need a return and an industry; a symbol's return on a date is the
    mean of its rows that date.
    """
    clean = clean.where(F.col("industry").isNotNull())
    rets = symbol_daily_returns(clean).groupBy("symbol").agg(F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), "ret")).alias("r"))
    industries = clean.select("symbol", "industry").distinct()
    counts = industries.groupBy("industry").agg(F.count(F.lit(1)).alias("_n"))
    n_blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int")
    blocked = rets.join(industries.join(counts, "industry"), "symbol").withColumns(
        {"_nb": n_blocks, "_b": F.pmod(F.xxhash64("symbol"), n_blocks.cast("bigint")).cast("int")}
    )
    other = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_k")
    series = [F.col("r.day").alias("days"), F.col("r.ret").alias("returns")]
    routed = blocked.select("industry", "symbol", *series, "_b", other)
    routed = routed.withColumns({"_bi": F.least("_b", "_k"), "_bj": F.greatest("_b", "_k")}).drop("_k")
    return routed.groupBy("industry", "_bi", "_bj").applyInArrow(lambda group: _pair_stats(group, min_common), schema=OUTPUT_SCHEMA)
